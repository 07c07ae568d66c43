"""Catalog targets: create, empty, ordered append and the validated full refresh."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from relform.crash_model import CRASH_MODEL, STAGING_SCHEMA
from relform.plans import jobs
from relform.plans.normalize import build_model
from relform.sources import targets

from test_golden import fixture_rows


@pytest.fixture
def database(spark, scratch):
    name = f"test_target_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch}/db'")
    return name


def counts(spark, database):
    return {r["table_name"]: r["row_count"] for r in targets.target_counts(spark, database, CRASH_MODEL).collect()}


def golden_model(spark):
    return build_model(spark.createDataFrame(fixture_rows(), STAGING_SCHEMA)).tables()


def test_create_is_idempotent_and_typed(spark, database):
    targets.create_tables(spark, database, CRASH_MODEL)
    targets.create_tables(spark, database, CRASH_MODEL)
    assert counts(spark, database) == {n: 0 for n in CRASH_MODEL.load_order}
    types = dict(spark.table(targets.qualified(database, "crashes")).dtypes)
    assert types["cra_rdt_id"] == "smallint" and types["cra_id"] == "int"


def test_full_refresh_loads_and_reruns_to_the_same_target(spark, database):
    first = jobs.full_refresh(spark, golden_model(spark), database, CRASH_MODEL)
    assert first.accepted
    expected = {"genders": 3, "road_users": 4, "road_types": 4, "areas": 4, "crashes": 3, "persons": 5}
    assert counts(spark, database) == expected
    snapshot = sorted(map(tuple, spark.table(targets.qualified(database, "persons")).collect()))
    jobs.full_refresh(spark, golden_model(spark), database, CRASH_MODEL)
    assert counts(spark, database) == expected
    assert sorted(map(tuple, spark.table(targets.qualified(database, "persons")).collect())) == snapshot
    crashes = sorted(map(tuple, spark.table(targets.qualified(database, "crashes")).collect()))
    assert crashes[1] == (8, 2, 1, 2022, 2, 51, "Thursday")


def test_readers_keep_the_old_rows_while_new_ones_load(spark, database):
    jobs.full_refresh(spark, golden_model(spark), database, CRASH_MODEL)
    reader = spark.table(targets.qualified(database, "persons"))
    assert reader.count() == 5
    fewer = golden_model(spark)
    fewer["persons"] = fewer["persons"].where("per_id < 3")
    jobs.full_refresh(spark, fewer, database, CRASH_MODEL)
    assert reader.count() == 5
    assert counts(spark, database)["persons"] == 2
    assert {t.name for t in spark.catalog.listTables(database)} == set(CRASH_MODEL.load_order)


def test_rejected_load_leaves_target_unchanged(spark, database):
    jobs.full_refresh(spark, golden_model(spark), database, CRASH_MODEL)
    before = counts(spark, database)
    bad = golden_model(spark)
    bad["persons"] = bad["persons"].withColumn("per_age", F.lit(40000))
    with pytest.raises(jobs.LoadRejected):
        jobs.full_refresh(spark, bad, database, CRASH_MODEL)
    assert counts(spark, database) == before
    result = jobs.full_refresh(spark, bad, database, CRASH_MODEL, raise_on_reject=False)
    assert not result.accepted
    assert {tuple(r) for r in result.violations.collect()} == {("persons", "per_age", "range", 5)}


def test_verify_reports_counts_and_preview(spark, database):
    jobs.full_refresh(spark, golden_model(spark), database, CRASH_MODEL)
    v = jobs.verify_load(spark, database, CRASH_MODEL)
    assert {r["table_name"]: r["row_count"] for r in v.counts.collect()}["persons"] == 5
    assert [r["per_id"] for r in v.preview.collect()] == [1, 2, 3, 4, 5]
