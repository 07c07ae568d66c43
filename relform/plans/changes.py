"""What a full refresh would change in a loaded target, crash by crash."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.crash_model import AREA_COLUMNS, SOURCE_ORDER
from relform.functions import round_half_away
from relform.plans.normalize import AREA_NAMES, cleaned

#: Compared attributes, in the order in which differences are listed.
ATTRIBUTES = ("area", "road_type", "year", "month", "dayweek", "speed_limit")


def _area(columns: list[Column]) -> Column:
    return F.struct(*[c.alias(f"part{i}") for i, c in enumerate(columns)])


def _staged_crashes(staged: DataFrame) -> DataFrame:
    """Each crash as a refresh would load it, by content: the cleaned values of its first row."""
    first = F.struct(
        _area([cleaned(c) for c in AREA_COLUMNS]).alias("area"),
        cleaned("road_type").alias("road_type"),
        F.col("crash_year").cast("long").alias("year"),
        F.col("crash_month").cast("long").alias("month"),
        F.col("dayweek").alias("dayweek"),
        round_half_away(cleaned("speed_limit")).alias("speed_limit"),
    )
    return staged.groupBy(F.col("crash_id").cast("long").alias("cra_id")).agg(
        F.min_by(first, F.struct(*SOURCE_ORDER)).alias("new"), F.count(F.lit(1)).alias("new_persons")
    )


def _parents(table: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """One row per id with the least and greatest value of its rows; they are equal if all rows are."""
    return table.groupBy(F.col(key).alias(f"{name}_id")).agg(
        F.min(F.struct(value)).alias(f"{name}_low"), F.max(F.struct(value)).alias(f"{name}_high")
    )


def _loaded_crashes(target: Mapping[str, DataFrame]) -> DataFrame:
    """Every loaded crash row by content; a reference without a parent row has NULL values."""
    area = _area([F.col(c) for c in AREA_NAMES])
    areas = _parents(target["areas"], "are_id", area.alias("value"), "area")
    types = _parents(target["road_types"], "rdt_id", F.col("rdt_name").alias("value"), "road_type")
    nowhere = _area([F.lit(None).cast("string") for _ in AREA_NAMES])
    joined = target["crashes"].join(areas, F.col("cra_are_id") == F.col("area_id"), "left")
    joined = joined.join(types, F.col("cra_rdt_id") == F.col("road_type_id"), "left")
    return joined.select(
        F.col("cra_id").cast("long").alias("cra_id"),
        *[F.coalesce(f"area_{end}.value", nowhere).alias(f"area_{end}") for end in ("low", "high")],
        *[F.col(f"road_type_{end}.value").alias(f"road_type_{end}") for end in ("low", "high")],
        F.col("cra_year").cast("long").alias("year"),
        F.col("cra_month").cast("long").alias("month"),
        F.col("cra_dayweek").alias("dayweek"),
        F.col("cra_speed_limit").cast("double").alias("speed_limit"),
    )


def refresh_changes(staged: DataFrame, target: Mapping[str, DataFrame]) -> DataFrame:
    """One row per crash of the target or of staging: added, removed, changed or same.

    Crashes are compared by content, since ids are numbered anew on every build. ``differs`` lists
    the attributes for which some loaded row of the crash has another value than the new one; of
    several parent rows with one id, all must have the new value. ``old_persons`` and
    ``new_persons`` count the crash's people on each side. A crash that holds a large share of all
    people is counted where its rows are read.
    """
    new = _staged_crashes(staged)
    old = _loaded_crashes(target)
    unlike = {
        name: ~(F.col(f"new.{name}").eqNullSafe(F.col(f"{name}_low")) & F.col(f"new.{name}").eqNullSafe(F.col(f"{name}_high")))
        if name in ("area", "road_type")
        else ~F.col(f"new.{name}").eqNullSafe(F.col(name))
        for name in ATTRIBUTES
    }
    both = old.join(new, "cra_id", "left")
    compared = both.groupBy("cra_id").agg(*[F.max(condition).alias(name) for name, condition in unlike.items()])
    differs = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in ATTRIBUTES]))
    loaded = compared.select("cra_id", differs.alias("found"))
    people = target["persons"].groupBy(F.col("per_cra_id").cast("long").alias("cra_id")).agg(F.count(F.lit(1)).alias("old_persons"))
    counts = new.select("cra_id", "new_persons")
    every = loaded.join(counts, "cra_id", "full").join(people, "cra_id", "left")
    change = (
        F.when(F.col("found").isNull(), "added").when(F.col("new_persons").isNull(), "removed")
        .when(F.size("found") > 0, "changed").otherwise("same")
    )
    return every.select(
        "cra_id",
        change.alias("change"),
        F.when(change == "changed", F.col("found")).otherwise(F.array().cast("array<string>")).alias("differs"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("old_persons", "new_persons")],
    )
