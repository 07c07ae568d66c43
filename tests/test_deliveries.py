"""Versioned table sets, rows set aside, merged members and added deliveries."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from relform.crash_model import CRASH_MODEL, STAGING_SCHEMA
from relform.plans import changes, deliveries, jobs
from relform.plans.normalize import build_model
from relform.sources import targets
from relform.sources.staging import MissingTableError
from relform.sources.table_sets import append_table_set, read_table_set, write_table_set

from helpers import as_multiset, staged_row
from test_golden import fixture_rows


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def rows(df):
    return as_multiset(df.collect())


def snapshot(tables):
    return {name: rows(df) for name, df in tables.items()}


# ------------------------------------------------------------------------ table sets


def test_a_failed_write_leaves_the_set_as_it_was(spark, scratch):
    folder = f"{scratch}/set"
    with pytest.raises(MissingTableError):
        read_table_set(spark, folder)
    write_table_set({"a": spark.range(3), "b": spark.range(2)}, folder)
    before = snapshot(read_table_set(spark, folder))
    failing = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    for write in (write_table_set, append_table_set):
        with pytest.raises(Exception, match="made to fail"):
            write({"a": spark.range(9), "b": failing}, folder)
        assert snapshot(read_table_set(spark, folder)) == before


def test_sets_are_replaced_as_a_whole_and_appended_to(spark, scratch):
    folder = f"{scratch}/set"
    write_table_set({"a": spark.range(3), "b": spark.range(2)}, folder)
    write_table_set({"a": spark.range(1).withColumn("x", F.lit(1).cast("short"))}, folder)
    added = spark.createDataFrame([(2, 7)], "x int, id long")
    now = append_table_set({"a": added, "c": spark.range(0)}, folder)
    assert snapshot(now) == {"a": [(0, 1), (7, 2)], "c": []}
    assert dict(now["a"].dtypes)["x"] == "smallint"


def test_normalizing_again_replaces_the_set(spark, scratch):
    jobs.normalize_staging(staged(spark, fixture_rows()), scratch)
    counts = jobs.normalize_staging(staged(spark, fixture_rows()[:1]), scratch)
    assert {tuple(r) for r in counts.collect()} == {(name, 1) for name in CRASH_MODEL.load_order}


# ------------------------------------------------------------------------ quarantine


@pytest.fixture
def database(spark, scratch):
    name = f"test_delivery_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch}/db'")
    return name


def bad_rows():
    # made up: one row breaks several rules, the other only in a column that its crash takes from row 2
    place = dict(state="QLD", crash_year=2021, crash_month=3, road_type="local road", road_user="Driver", speed_limit="50")
    return [
        staged_row("inbox/2022-08/c.xlsx", 2, **place, crash_id=31, age=40000, lga_name="x" * 31),
        staged_row("inbox/2022-08/c.xlsx", 3, **place, crash_id=31, age=20, gender="Male", dayweek="Monday" + "!" * 7),
    ]


def test_bad_rows_are_set_aside_with_all_reasons(spark, scratch, database):
    good, bad = deliveries.split_staged(staged(spark, fixture_rows() + bad_rows()))
    assert rows(good) == as_multiset(fixture_rows())
    reasons = {r["src_row"]: {tuple(x) for x in r["reasons"]} for r in bad.collect()}
    assert reasons == {
        2: {("genders", "gen_name", "not_null"), ("areas", "are_national_lga_name_2017", "length"),
            ("crashes", "cra_dayweek", "not_null"), ("persons", "per_age", "range")},
        3: {("crashes", "cra_dayweek", "length")},
    }
    for _ in range(2):
        counts = deliveries.quarantine_and_load(spark, staged(spark, fixture_rows() + bad_rows()), f"{scratch}/q", database)
        assert {tuple(r) for r in counts.collect()} == {
            ("genders", 3), ("road_users", 4), ("road_types", 4), ("areas", 4), ("crashes", 3), ("persons", 5), ("quarantine", 2)
        }
    with pytest.raises(ValueError, match="no staged row"):
        deliveries.quarantine_and_load(spark, staged(spark, bad_rows()), f"{scratch}/q", database)
    assert targets.read_tables(spark, database, CRASH_MODEL)["persons"].count() == 5


# ------------------------------------------------------------------------ deliveries


def loaded_model(spark):
    built = build_model(staged(spark, fixture_rows())).tables()
    return {name: deliveries_ready(df) for name, df in built.items()}


def deliveries_ready(df):
    return df.withColumn("cra_speed_limit", F.round("cra_speed_limit").cast("short")) if "cra_speed_limit" in df.columns else df


def next_delivery():
    # made up: a new council and road user, a crash that is loaded already, and a bad row
    new = dict(crash_id=90, state="QLD", sa4_name="Cairns", lga_name="Douglas (S)", crash_year=2022, crash_month=8,
               dayweek="Friday", speed_limit="59.5", road_type="LOCAL road", gender="Male", age=30)
    return [
        staged_row("inbox/2022-08/c.xlsx", 2, **new, road_user="Driver"),
        staged_row("inbox/2022-08/c.xlsx", 3, **dict(new, crash_id=8, gender="Female"), road_user="Rider"),
        staged_row("inbox/2022-08/c.xlsx", 4, **dict(new, age=None), road_user="Driver"),
    ]


def test_merging_again_adds_nothing(spark):
    loaded = loaded_model(spark)
    loaded["areas"] = loaded["areas"].unionByName(loaded["areas"].withColumn("are_id", F.col("are_id") + 10))
    merged, _ = deliveries.merge_dimensions(loaded, staged(spark, next_delivery()))
    assert {name: rows(m.added) for name, m in merged.items()} == {
        "genders": [], "road_users": [(5, "Rider")], "road_types": [], "areas": [(15, "QLD", None, "Cairns", "Douglas (S)")],
    }
    again, _ = deliveries.merge_dimensions({n: m.table for n, m in merged.items()}, staged(spark, next_delivery()))
    assert all(m.added.isEmpty() for m in again.values())


def test_a_delivery_adds_its_rows_once(spark, scratch):
    write_table_set(loaded_model(spark), scratch)
    before = snapshot(read_table_set(spark, scratch))
    added = deliveries.load_delivery(staged(spark, next_delivery()), scratch)
    assert rows(added) == as_multiset([(6, 2, 2, 90, 30, 5, 3), (7, 5, 1, 8, 30, None, None)])
    after = snapshot(read_table_set(spark, scratch))
    assert all(set(before[name]) <= set(after[name]) for name in before)
    assert set(after["crashes"]) - set(before["crashes"]) == {(90, 5, 3, 2022, 8, 60, "Friday")}
    assert [r[-3:-1] for r in after["quarantine"]] == [("inbox/2022-08/c.xlsx", 4)]
    assert deliveries.load_delivery(staged(spark, next_delivery()), scratch).isEmpty()
    assert snapshot(read_table_set(spark, scratch)) == after


def test_changes_of_a_refresh(spark):
    target = loaded_model(spark)
    # Made up: crash 0 refers to an area id that two different rows have, 8 to no road type, 5 is only loaded.
    other = target["areas"].where("are_id = 3").withColumn("are_id", F.lit(4))
    target["areas"] = target["areas"].unionByName(other)
    crashes = target["crashes"].withColumn("cra_rdt_id", F.when(F.col("cra_id") == 8, 99).otherwise(F.col("cra_rdt_id")))
    gone = target["crashes"].where("cra_id = 8").withColumn("cra_id", F.lit(5).cast("long"))
    target["crashes"] = crashes.unionByName(gone)
    got = changes.refresh_changes(staged(spark, fixture_rows() + next_delivery()), target)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        0: ("changed", ["area"], 2, 2), 5: ("removed", [], 0, 0), 8: ("changed", ["road_type"], 1, 2),
        31: ("same", [], 2, 2), 90: ("added", [], 0, 2),
    }
