"""Workbook decoding and extraction, on packages built by the test."""

from __future__ import annotations

import datetime
import os

import pytest

from relform.crash_model import REQUIRED_HEADERS
from relform.plans import jobs
from relform.sources import workbook_cells as wc
from relform.sources.staging import read_parquet
from relform.sources.workbooks import workbook_cells, workbook_row_counts

from workbook_files import workbook

HEADERS = {i + 1: h for i, h in enumerate(REQUIRED_HEADERS)}
POS = {h: i for i, h in HEADERS.items()}


def casualty_row(**cells):
    return {POS[h]: v for h, v in cells.items()}


def listing(spark, files: dict[str, bytes]):
    now = datetime.datetime(2024, 1, 1)
    rows = [(p, now, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def sample_files():
    # made-up casualty rows for the test
    a = workbook({
        1: HEADERS,
        2: casualty_row(**{"Crash ID": 7, "State": "NSW", "Month": 3, "Year": 2020, "Time": ("time", 0.34375),
                           "Speed Limit": 80, "Gender": "Male", "Age": 25, "National Road Type": "LOCAL ROAD"}),
        3: casualty_row(**{"Crash ID": 7, "Speed Limit": "Unspecified", "Time": "N/A", "Gender": ("inline", "Female"),
                           "Age": "NA"}),
        5: casualty_row(**{"Crash ID": 0, "Speed Limit": 60.5, "Time": ("time", 0.9999999)}),
    })
    extra = dict(HEADERS)
    extra[len(HEADERS) + 1] = "Comments"
    b = workbook({1: extra, 2: {**casualty_row(**{"Crash ID": 9, "Speed Limit": " 60"}), len(HEADERS) + 1: "late entry"}})
    header_only = workbook({1: HEADERS})
    return {"landing/2020-01/a.xlsx": a, "landing/2020-02/b.xlsx": b, "landing/2020-03/c.xlsx": header_only}


def test_render_number_and_time():
    assert wc.render_number(80.0) == "80" and wc.render_number(-9.0) == "-9" and wc.render_number(60.5) == "60.5"
    assert wc.render_time_of_day(0.34375) == "08:15:00"
    assert wc.render_time_of_day(0.9999999) == "00:00:00"


def test_extracted_rows(spark):
    rows = jobs.extracted_rows(listing(spark, sample_files())).orderBy("src_file", "src_row").collect()
    got = [(r["src_file"], r["src_row"], r["crash_id"], r["speed_limit"], r["time_text"], r["gender"], r["age"],
            r["road_type"], r["comments"]) for r in rows]
    assert got == [
        ("landing/2020-01/a.xlsx", 2, 7, "80", "08:15:00", "Male", 25, "LOCAL ROAD", None),
        ("landing/2020-01/a.xlsx", 3, 7, "Unspecified", "nan", "Female", None, None, None),
        ("landing/2020-01/a.xlsx", 5, 0, "60.5", "00:00:00", None, None, None, None),
        ("landing/2020-02/b.xlsx", 2, 9, " 60", "nan", None, None, None, "late entry"),
    ]


def test_cells_and_counts(spark):
    files = listing(spark, sample_files())
    cells = workbook_cells(files)
    assert cells.where("src_file = 'landing/2020-03/c.xlsx'").count() == 0
    assert cells.where("value = 'N/A' OR value = 'NA'").count() == 0
    counts = {r["src_file"]: r["n_data_rows"] for r in workbook_row_counts(files).collect()}
    assert counts == {"landing/2020-01/a.xlsx": 3, "landing/2020-02/b.xlsx": 1, "landing/2020-03/c.xlsx": 0}


def test_missing_header_fails_the_extract(spark, scratch):
    headers = dict(HEADERS)
    del headers[POS["Gender"]]
    files = listing(spark, {"landing/x.xlsx": workbook({1: headers, 2: {1: 5}})})
    problems = [tuple(r) for r in jobs.header_problems(files).collect()]
    assert problems == [("landing/x.xlsx", "Gender", "missing")]
    with pytest.raises(jobs.HeaderError):
        jobs.extract_workbooks(spark, files, f"{scratch}/staging")


def test_unreadable_file_fails(spark):
    # deliberately broken bytes, made up for the test
    files = listing(spark, {"landing/bad.xlsx": b"not a zip at all"})
    with pytest.raises(Exception, match="not a readable workbook"):
        workbook_cells(files).collect()


def test_extract_replaces_staging_and_skips_empty_input(spark, scratch):
    staging = f"{scratch}/staging"
    first = jobs.extract_workbooks(spark, listing(spark, sample_files()), staging)
    assert (first.staged_rows, first.skipped) == (4, False)
    assert read_parquet(spark, staging).count() == 4
    empty = listing(spark, {"landing/e.xlsx": workbook({1: HEADERS})})
    second = jobs.extract_workbooks(spark, empty, staging)
    assert second.skipped and read_parquet(spark, staging).count() == 4


def test_landed_folder_through_binary_file_source(spark, scratch):
    from relform.sources.workbooks import read_landed_files

    for path, content in sample_files().items():
        target = f"{scratch}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
    files = read_landed_files(spark, f"{scratch}/landing")
    plan = jobs.extracted_rows(files)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan  # files are decoded where they are read
    rows = jobs.extracted_rows(files).select("src_row", "crash_id", "speed_limit").collect()
    assert sorted(tuple(r) for r in rows) == [(2, 7, "80"), (2, 9, " 60"), (3, 7, "Unspecified"), (5, 0, "60.5")]


def test_plain_number_in_time_column_is_a_day_fraction(spark):
    files = listing(spark, {"landing/t.xlsx": workbook({
        1: HEADERS,
        2: casualty_row(**{"Crash ID": 1, "Time": 0.5, "Speed Limit": 0.5}),
        3: casualty_row(**{"Crash ID": 2, "Time": "7:05 pm"}),
    })})
    got = sorted(tuple(r) for r in jobs.extracted_rows(files).select("src_row", "time_text", "speed_limit").collect())
    assert got == [(2, "12:00:00", "0.5"), (3, "7:05 pm", "nan")]


def test_undeclared_headers_become_columns(spark, scratch):
    # made-up casualty rows for the test; "NA" as a header is a name, not a missing value
    n = len(HEADERS)
    a = workbook({1: {**HEADERS, n + 1: "Bus Involvement", n + 2: "NA"}, 2: {**casualty_row(**{"Crash ID": 1}), n + 1: "Yes", n + 2: "x"}})
    b = workbook({1: HEADERS, 2: casualty_row(**{"Crash ID": 2})})
    jobs.extract_workbooks(spark, listing(spark, {"landing/a.xlsx": a, "landing/b.xlsx": b}), f"{scratch}/staging")
    got = read_parquet(spark, f"{scratch}/staging", jobs.EXTRACT_SCHEMA).orderBy("crash_id")
    assert [tuple(r) for r in got.select("crash_id", "bus_involvement", "na", "comments").collect()] == [(1, "Yes", "x", None), (2, None, None, None)]


def test_repeated_undeclared_headers_keep_all_columns(spark, scratch):
    # made-up casualty rows for the test
    n = len(HEADERS)
    more = {n + 1: "Note", n + 2: "note ", n + 3: "Comments", n + 4: "comments", n + 5: "crash_id"}
    a = workbook({1: {**HEADERS, **more}, 2: {**casualty_row(**{"Crash ID": 1}), **{n + i: f"v{i}" for i in range(1, 6)}}})
    jobs.extract_workbooks(spark, listing(spark, {"landing/a.xlsx": a}), f"{scratch}/staging")
    row = spark.read.parquet(f"{scratch}/staging").first()
    names = ["crash_id", "note", f"note_{n + 2}", "comments", f"comments_{n + 4}", f"crash_id_{n + 5}"]
    assert [row[name] for name in names] == [1, "v1", "v2", "v3", "v4", "v5"]
