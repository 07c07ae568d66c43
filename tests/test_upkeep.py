"""Live summaries, crash versions, council spelling, safe counts and repaired tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from relform.crash_model import STAGING_SCHEMA
from relform.operators import ordering
from relform.operators.spelling import nearest_names
from relform.plans import deliveries, history, repair, reports
from relform.sources.staging import MissingTableError
from relform.streaming import crash_summary

from helpers import as_multiset, staged_row


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def made_up_rows(n=300):
    """Made-up casualties of a few crashes over several deliveries, with NULLs, copies and a file without a month."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        month = rng.choice(["inbox/2020-01/", "inbox/2020-02/", "inbox/2021-07/", "odd/"])
        rows.append(staged_row(
            f"{month}{rng.choice('ab')}.xlsx", i + 2, crash_id=rng.choice([0, 0, 0, *range(1, 25)]),
            state=rng.choice(["VIC", "NSW", None]), crash_year=2020, crash_month=rng.choice([1, 2]), age=rng.choice([None, -9, 0, 17, 95]),
            road_type=rng.choice(["LOCAL road", "Local Road", None]), speed_limit=rng.choice(["60", "60.0", "nan"]),
        ))
    return rows + rows[:3]


# ------------------------------------------------------------------------ live summary


def test_summary_follows_a_stream_in_any_order_through_restarts(spark, scratch, monkeypatch):
    rows = made_up_rows()
    inbox, live = f"{scratch}/staging", f"{scratch}/live"
    with pytest.raises(MissingTableError):
        crash_summary.read_summary(spark, live)

    def arrive(part):
        staged(spark, part).coalesce(1).write.mode("append").parquet(inbox)

    def update():
        return crash_summary.update_summary(crash_summary.follow_staging(spark, inbox, files_per_batch=1), live)

    def rebuilt(known):
        return as_multiset(crash_summary.summarize_crashes(staged(spark, known)).collect())

    shuffled = random.Random(1).sample(rows, len(rows))
    arrive(shuffled[:100])
    arrive(shuffled[100:150])
    assert as_multiset(update().collect()) == rebuilt(shuffled[:150])
    assert as_multiset(update().collect()) == rebuilt(shuffled[:150])

    write = crash_summary._write_batch

    def stop_after_writing(changed, batch, folder):
        write(changed, batch, folder)
        raise RuntimeError("stopped for the test")

    arrive(shuffled[150:])
    monkeypatch.setattr(crash_summary, "_write_batch", stop_after_writing)
    with pytest.raises(Exception, match="stopped for the test"):
        update()
    monkeypatch.setattr(crash_summary, "_write_batch", write)
    assert as_multiset(update().collect()) == rebuilt(rows)


# ---------------------------------------------------------------------------- versions


def test_versions_change_only_with_an_attribute(spark):
    place = dict(crash_id=7, state="VIC", crash_year=2020, crash_month=1, road_type="LOCAL ROAD", speed_limit="60")
    rows = [
        staged_row("odd.xlsx", 2, **place),
        staged_row("inbox/2020-01/a.xlsx", 2, **dict(place, road_type="local road", speed_limit="60.0")),
        staged_row("inbox/2020-01/a.xlsx", 3, **dict(place, state="NSW")),
        staged_row("inbox/2020-02/a.xlsx", 2, **dict(place, speed_limit="nan")),
        staged_row("inbox/2020-03/a.xlsx", 2, **place),
    ]
    versions = history.crash_versions(staged(spark, rows))
    got = versions.select("crash_id", "version", "valid_from", "valid_to", "speed_limit").orderBy("version").collect()
    assert [tuple(r) for r in got] == [
        (7, 1, None, "2020-02", 60.0), (7, 2, "2020-02", "2020-03", None), (7, 3, "2020-03", None, 60.0),
    ]
    earlier = history.crash_versions(staged(spark, rows[:4])).collect()
    assert {tuple(r)[:3] for r in earlier} == {tuple(r)[:3] for r in got[:2]}


# ---------------------------------------------------------------------------- spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abāB (") for _ in range(rng.randint(0, 9)))
    known = {(g, word()) for g in "xy" for _ in range(60)} | {("x", "Ab"), ("x", "aB"), ("x", None)}
    asked = {(g, word()) for g in "xyz" for _ in range(80)} | {("x", "ab"), ("x", ""), (None, "ab")}
    columns = "state string, name string"
    found = nearest_names(spark.createDataFrame(list(asked), columns), spark.createDataFrame(list(known), columns), "state", "name")
    expected = set()
    for group, name in asked:
        near = [(edits(name.lower(), k.lower()), k) for g, k in known if g == group and k is not None]
        least = min((d for d, _ in near if d <= 2), default=None)
        names = [k for d, k in near if d == least]
        expected.add((group, name, least, names[0] if len(names) == 1 else None))
    assert {tuple(r) for r in found.collect()} == expected


def test_misspelt_councils_are_corrected_in_the_delivery(spark):
    areas = spark.createDataFrame(
        [("VIC", "Yarra (C)"), ("VIC", None), ("NSW", "Sydney (C)")], "are_state string, are_national_lga_name_2017 string")
    names = [("VIC", "Yarra (C)"), ("VIC", "YARA (C)"), ("VIC", "YARA (C)"), ("VIC", "Sydney (C)"), ("VIC", None)]
    rows = [staged_row("inbox/2026-01/a.xlsx", i, crash_id=i, state=s, lga_name=n) for i, (s, n) in enumerate(names)]
    report, corrected = deliveries.correct_area_names(staged(spark, rows), areas)
    assert {tuple(r) for r in report.collect()} == {("VIC", "YARA (C)", 2, 1, "Yarra (C)"), ("VIC", "Sydney (C)", 1, None, None)}
    assert corrected.columns == STAGING_SCHEMA.names
    by_row = {r["src_row"]: r["lga_name"] for r in corrected.collect()}
    assert by_row == {0: "Yarra (C)", 1: "Yarra (C)", 2: "Yarra (C)", 3: "Sydney (C)", 4: None}


# ------------------------------------------------------------------------- safe counts


def test_small_groups_are_published_with_less_detail(spark):
    people = [("a", "x")] * 3 + [("a", "y")] * 2 + [("a", None)] * 1 + [("b", "x")] * 2 + [(None, "x")] * 3
    df = spark.createDataFrame(people, "place string, kind string")
    got = {tuple(r) for r in reports.safe_counts(df, ("place", "kind"), ("kind",), 3).collect()}
    assert got == {(1, "a", "x", 3), (1, None, "x", 3), (2, "a", None, 3)}
    assert reports.safe_counts(df.limit(0), ("place", "kind"), ("kind",), 3).isEmpty()


# ------------------------------------------------------------------------------ repair


def test_larger_summaries_are_read_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    spark.range(6000).selectExpr("id AS crash_id", "'VIC' AS state").write.parquet(f"{scratch}/changed/batch=0")
    sizes = crash_summary.read_summary(spark, scratch).groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] < 250
