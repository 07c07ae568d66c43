"""Steps that send rows by key read few files in each task."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from relform.crash_model import CRASH_MODEL
from relform.operators.ordering import sequential_ids
from relform.plans.reports import references
from relform.sources import targets
from relform.sources.table_sets import write_table_set

OPEN_COST = "spark.sql.files.openCostInBytes"


@pytest.fixture
def genders(spark, scratch):
    """Made-up genders in 32 files that count as 8 MB each: four to a task, two where tasks read little."""
    rows = spark.range(32).select(F.col("id").cast("int").alias("gen_id"), F.lit("Female").alias("gen_name"))
    rows.repartitionByRange(32, "gen_id").write.parquet(f"{scratch}/genders")
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "8m")
    yield spark.read.parquet(f"{scratch}/genders")
    spark.conf.set(OPEN_COST, before)


def most_tasks(spark, step) -> int:
    """Tasks of the widest stage that a step runs."""
    sc, group = spark.sparkContext, uuid.uuid4().hex
    sc.setJobGroup(group, "task sizes")
    try:
        step()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_tables_are_written_from_small_reads(spark, scratch, genders):
    assert len(write_table_set({"genders": genders}, f"{scratch}/set")["genders"].inputFiles()) == 16


def test_rows_are_numbered_from_small_reads(spark, genders):
    assert most_tasks(spark, lambda: sequential_ids(genders, ["gen_id"], "row_id")) == 16


def test_references_are_found_by_small_reads(spark, genders):
    assert most_tasks(spark, lambda: references(genders, ["gen_id"])) == 16


def test_targets_are_appended_from_small_reads(spark, scratch, genders):
    database = f"test_appended_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{scratch}/db'")
    targets.create_tables(spark, database, CRASH_MODEL)
    assert most_tasks(spark, lambda: targets.append_in_order(spark, {"genders": genders}, database, CRASH_MODEL)) == 16
