"""Deliveries into a loaded target: rows set aside, members merged, rows added.

A staged row is bad if any of its cleaned values breaks the rules of the target column it feeds.
Bad rows are kept whole with all their reasons, and the target is loaded from the others, either
anew (:func:`quarantine_and_load`) or on top of what it has (:func:`load_delivery`). Ids of loaded
rows never change when a delivery is added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.crash_model import CRASH_MODEL, FEEDS
from relform.functions import round_half_away
from relform.model import Model
from relform.operators.checks import column_faults
from relform.operators.ordering import sorted_positions
from relform.operators.sizes import broadcast_if_small, measured_bytes
from relform.operators.spelling import nearest_names
from relform.plans.jobs import full_refresh
from relform.plans.normalize import (
    Dimension,
    build_crashes,
    build_dimensions,
    build_model,
    build_persons,
    cleaned,
    spelling_ids,
)
from relform.plans.reports import table_counts
from relform.session import scratch_path
from relform.sources.staging import read_parquet, write_parquet
from relform.sources.table_sets import append_table_set, read_table_set, write_table_set

DIMENSIONS = ("genders", "road_users", "road_types", "areas")
REASONS = "reasons"


def with_reasons(staged: DataFrame, model: Model = CRASH_MODEL) -> DataFrame:
    """Add ``reasons``: every target column and rule (table_name, column_name, check) that a row breaks.

    Each staged value is judged for itself, also where the crash would take that column from
    another row. It is cleaned once, however many rules there are for it.
    """
    names = {source: f"__rf_{source}" for feeds in FEEDS.values() for source in feeds.values()}
    values = staged.withColumns({name: cleaned(source) for source, name in names.items()})
    broken = [
        F.when(fault, F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(check).alias("check")))
        for table, feeds in FEEDS.items()
        for name, source in feeds.items()
        for check, fault in column_faults(model.table(table).column(name), F.col(names[source])).items()
    ]
    return values.withColumn(REASONS, F.array_compact(F.array(*broken))).drop(*names.values())


def split_staged(staged: DataFrame, model: Model = CRASH_MODEL) -> tuple[DataFrame, DataFrame]:
    """(rows that the target can hold, bad rows with their reasons).

    A load reads its rows several times, so they are judged once, into a scratch table.
    """
    path = scratch_path(staged.sparkSession, "judged")
    write_parquet(with_reasons(staged, model), path)
    judged = read_parquet(staged.sparkSession, path)
    bad = F.size(REASONS) > 0
    return judged.where(~bad).drop(REASONS), judged.where(bad)


def quarantine_and_load(
    spark: SparkSession, staged: DataFrame, quarantine_folder: str, database: str, model: Model = CRASH_MODEL
) -> DataFrame:
    """Set bad rows aside and replace the target's contents by the model built from the others.

    The quarantine is a table set at ``quarantine_folder``, replaced on each run. If no row remains
    (``ValueError``), or the model fails its gate (``LoadRejected``), the target stays as it was.
    Returns ``(table_name, row_count)`` of the six target tables and of ``quarantine``.
    """
    good, bad = split_staged(staged, model)
    quarantined = write_table_set({"quarantine": bad}, quarantine_folder)
    if good.isEmpty():
        raise ValueError(f"no staged row fits the target; all are in {quarantine_folder}")
    built = build_model(good)
    try:
        loaded = full_refresh(spark, built.tables(), database, model)
    finally:
        built.release()
    return loaded.counts.unionByName(table_counts(quarantined))


# ------------------------------------------------------------------- merging members


@dataclass
class Merged:
    """A loaded dimension with a delivery's new members.

    ``added`` are the new rows; their ids are above ``highest``, the highest id before.
    """

    table: DataFrame
    added: DataFrame
    highest: int


def merge_members(loaded: DataFrame, members: Dimension, key: str, names: Sequence[str]) -> Merged:
    """Add the members that equal no loaded row, numbered on from the highest loaded id.

    They come in the order of their own ids. Values compare exactly, and NULL equals NULL. Loaded
    rows stay as they are, repeated ids and values included.
    """
    highest = loaded.agg(F.max(key)).first()[0] or 0
    known = loaded.select(*[F.col(name).alias(f"__rf_{name}") for name in names]).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"__rf_{name}")) for name in names]
    missing = members.table.join(known, same, "left_anti")
    numbered = sorted_positions(missing, [key], "__rf_place", row_count=members.rows)
    new_id = (F.col("__rf_place") + highest).cast(loaded.schema[key].dataType)
    added = numbered.select(new_id.alias(key), *names)
    return Merged(loaded.unionByName(added), added, highest)


def merge_dimensions(
    loaded: Mapping[str, DataFrame], staged: DataFrame, model: Model = CRASH_MODEL
) -> tuple[dict[str, Merged], DataFrame]:
    """Merge the members of staged rows into the loaded dimensions.

    Also returns the members as staged, from which spellings are looked up.
    """
    members, genders, road_users, road_types, _, areas = build_dimensions(staged)
    built = dict(zip(DIMENSIONS, (genders, road_users, road_types, areas)))
    merged = {
        name: merge_members(loaded[name], built[name], model.table(name).key, model.table(name).natural_key)
        for name in DIMENSIONS
    }
    return merged, members


# ------------------------------------------------------------------- misspelt councils


def correct_area_names(staged: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(council names that are new in their state, the delivery with the misspelt ones corrected).

    The first table has a row per ``(state, lga_name)`` without an equal row in the loaded
    ``areas``, with ``n_rows`` of the delivery and the ``distance`` and ``suggestion`` of
    :func:`relform.operators.spelling.nearest_names`. Names without a suggestion stay as they are.
    """
    known = areas.select(F.col("are_state").alias("state"), F.col("are_national_lga_name_2017").alias("lga_name"))
    named = staged.where(F.col("lga_name").isNotNull()).groupBy("state", "lga_name").agg(F.count(F.lit(1)).alias("n_rows"))
    new = named.join(known, ["state", "lga_name"], "left_anti").checkpoint()
    report = nearest_names(new, known, "state", "lga_name").checkpoint()
    slips = report.where(F.col("suggestion").isNotNull()).select(
        F.col("state").alias("__rf_state"), F.col("lga_name").alias("__rf_name"), F.col("suggestion").alias("__rf_suggestion")
    )
    same = (F.col("state") == F.col("__rf_state")) & (F.col("lga_name") == F.col("__rf_name"))
    joined = staged.join(broadcast_if_small(slips), same, "left")
    name = F.coalesce("__rf_suggestion", "lga_name")
    return report, joined.select(*[name.alias(c) if c == "lga_name" else F.col(c) for c in staged.columns])


# ------------------------------------------------------------------ adding a delivery


def _lowest_ids(merged: Merged, key: str, names: Sequence[str]) -> Dimension:
    """One row per value, with the lowest id that has it."""
    table = merged.table.groupBy(*names).agg(F.min(key).alias(key)).checkpoint()
    return Dimension(table, table.count(), measured_bytes(table))


def load_delivery(staged: DataFrame, folder: str, model: Model = CRASH_MODEL) -> DataFrame:
    """Add staged rows to the target, a table set at ``folder``, keeping every loaded row and id.

    Bad rows go to the set's table ``quarantine``. New dimension members and crashes are added; a
    crash that is there already stays as it is. Every other row becomes a person, numbered on in
    source order. All additions, and the delivery's source files in ``deliveries``, appear in one
    step or not at all. Rows from source files that are in ``deliveries`` were loaded before and
    add nothing.

    Returns the added persons, with the area and road type of their crash if it was added too.
    """
    spark = staged.sparkSession
    loaded = read_table_set(spark, folder)
    if "deliveries" in loaded:
        seen = broadcast_if_small(loaded["deliveries"].select(F.col("src_file").alias("__rf_file")).distinct())
        staged = staged.join(seen, F.col("src_file").eqNullSafe(F.col("__rf_file")), "left_anti")
    highest = loaded["persons"].agg(F.max("per_id")).first()[0] or 0
    if staged.isEmpty():
        return _added_persons(loaded, loaded["crashes"].limit(0), highest)
    good, bad = split_staged(staged, model)
    merged, members = merge_dimensions(loaded, good, model)
    genders, road_users, road_types, areas = (
        _lowest_ids(merged[name], model.table(name).key, model.table(name).natural_key) for name in DIMENSIONS
    )
    crashes = build_crashes(good, areas, spelling_ids(members, road_types), road_types)
    crashes = crashes.withColumn("cra_speed_limit", round_half_away(F.col("cra_speed_limit")))
    crashes = crashes.join(loaded["crashes"].select("cra_id"), "cra_id", "left_anti").checkpoint()
    persons = build_persons(good, genders, road_users).withColumn("per_id", F.col("per_id") + highest)
    added = {name: merged[name].added for name in DIMENSIONS} | {"crashes": crashes, "persons": persons}
    files = staged.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
    now = append_table_set(added | {"quarantine": bad, "deliveries": files}, folder)
    return _added_persons(now, crashes, highest)


def _added_persons(target: Mapping[str, DataFrame], new_crashes: DataFrame, highest: int) -> DataFrame:
    references = {f.name: f.dataType for f in target["crashes"].schema.fields if f.name in ("cra_are_id", "cra_rdt_id")}
    keys = new_crashes.select(F.col("cra_id").alias("per_cra_id"), *[F.col(c).cast(t) for c, t in references.items()])
    persons = target["persons"].where(F.col("per_id") > highest)
    return persons.join(keys, "per_cra_id", "left").select(*target["persons"].columns, *references)
