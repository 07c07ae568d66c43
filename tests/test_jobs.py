"""Whole runs from workbooks to a loaded target, and the steps' smaller reports."""

from __future__ import annotations

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from relform.crash import queries as q
from relform.crash_model import HEADER_COLUMNS, REQUIRED_HEADERS, STAGING_SCHEMA
from relform.plans import jobs, reports
from relform.sources.staging import MissingTableError, scan_staging, write_parquet
from relform.sources.workbooks import header_columns, header_to_column, workbook_headers

from test_golden import fixture_rows
from workbook_files import workbook

HEADERS = {i + 1: h for i, h in enumerate(REQUIRED_HEADERS)}


def casualty(crash, gender, **cells):
    """A complete sheet row, made up for the test."""
    usual = {"Crash ID": crash, "State": "NSW", "Month": 3, "Year": 2021, "Dayweek": "Monday", "Speed Limit": 60, "Road User": "Driver",
             "Gender": gender, "Age": 30, "National Road Type": "LOCAL ROAD", "SA4 Name 2016": "Sydney", "National LGA Name 2017": "Ryde (C)"}
    named = usual | {k.replace("_", " "): v for k, v in cells.items()}
    return {position: named[h] for position, h in HEADERS.items() if h in named}


def landed(spark, sheets):
    now = datetime.datetime(2024, 1, 1)
    rows = [(path, now, len(c), bytearray(c)) for path, c in ((p, workbook(s)) for p, s in sheets.items())]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


@pytest.fixture
def refresh(spark, scratch):
    database = f"test_run_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{scratch}/db'")

    def run(sheets, **options):
        return jobs.refresh_from_workbooks(spark, landed(spark, sheets), f"{scratch}/staging", f"{scratch}/model", database, **options)

    return run


def test_a_run_loads_rejects_and_skips(refresh):
    sheets = {"landing/a.xlsx": {1: HEADERS, 2: casualty(7, "Male"), 3: casualty(7, "Female"), 4: casualty(8, "Male")}}
    loaded = dict(genders=2, road_users=1, road_types=1, areas=1, crashes=2, persons=3)
    first = refresh(sheets)
    assert first.status == "loaded" and dict(first.counts.collect()) == loaded

    too_old = {"landing/b.xlsx": {1: HEADERS, 2: casualty(9, "Male", Age=40_000)}}
    with pytest.raises(jobs.LoadRejected):
        refresh(too_old)
    rejected = refresh(too_old, raise_on_reject=False)
    assert rejected.status == "rejected" and dict(rejected.counts.collect()) == loaded
    assert [tuple(r) for r in rejected.violations.collect()] == [("persons", "per_age", "range", 1)]

    skipped = refresh({"landing/c.xlsx": {1: HEADERS}})
    assert skipped.status == "skipped" and dict(skipped.counts.collect()) == loaded


def test_headers_are_named_alike_by_spark_and_python(spark):
    odd = ["Comments", " Crash ID", "Straße (m²)", "a--b__c", "Größe", "2nd Note", "ÉTAT", "x\ty", "%"]
    headers = {i + 1: h for i, h in enumerate([*REQUIRED_HEADERS, *odd])}
    got = header_columns(workbook_headers(landed(spark, {"a.xlsx": {1: headers}})), HEADER_COLUMNS).orderBy("position").collect()
    assert [(r["position"], r["header"]) for r in got] == sorted(headers.items())
    assert [r["column_name"] for r in got] == [header_to_column(h, HEADER_COLUMNS) for h in headers.values()]


def test_scanned_staging_has_its_source_order(spark, scratch):
    with pytest.raises(MissingTableError):
        scan_staging(spark, f"{scratch}/none")
    write_parquet(spark.createDataFrame(fixture_rows(), STAGING_SCHEMA).repartition(4), f"{scratch}/staging")
    rows = scan_staging(spark, f"{scratch}/staging").collect()
    places = [(r["src_file"], r["src_row"]) for r in sorted(rows, key=lambda r: r["src_ord"])]
    assert places == sorted((r[-2], r[-1]) for r in fixture_rows()) and len({r["src_ord"] for r in rows}) == len(rows)


def test_every_stage_reports_its_rows(spark, scratch):
    staged = spark.createDataFrame(fixture_rows(), STAGING_SCHEMA)
    write_parquet(staged, f"{scratch}/crash_people.parquet")
    files = landed(spark, {"a.xlsx": {1: HEADERS, 2: casualty(1, "Male"), 4: casualty(2, "Male")}, "b.xlsx": {1: HEADERS}})
    write_parquet(files, f"{scratch}/crash_workbooks.parquet")
    assert dict(q.stage_row_counts(spark, scratch).collect()) == dict(
        extracted=2, staged=5, genders=3, road_users=4, road_types=4, areas=4, crashes=3, persons=5
    )


def test_differences_count_surplus_rows_on_both_sides(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id long, name string")
    b = spark.createDataFrame([(1, None), (3, "x"), (3, "x")], "id long, name string")
    assert reports.count_differences(a, b).first()[0] == 4
    assert reports.count_differences(a, a.orderBy(F.desc("id"))).first()[0] == 0
    assert reports.count_differences(a.limit(0), a.limit(0)).first()[0] == 0
