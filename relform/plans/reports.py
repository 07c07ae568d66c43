"""Read-side reports over staging, the built model and a loaded target.

Counts, distinct members, sorted positions, spelling merges, attribute
conflicts and the joined person preview.  All of them are aggregates or
joins planned by Catalyst; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relform.operators.ordering import sorted_positions, task_count
from relform.session import SMALL_READS, bounded_tasks, checkpoint_dir


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, ``(table_name, row_count)``; an empty table reports 0.

    Each count is a global aggregate (partial counts per task, one row
    shuffled); the union runs them as one job.
    """
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column, compared exactly: ``(column_name, value)``.

    NULL is one value.  All columns share one scan.  Distinct runs with partial
    aggregation, so a value held by most rows costs one row per map task.
    """
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return texts.unpivot([], list(columns), "column_name", "value").distinct()


def distinct_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL equals NULL) with their row counts, ``n_rows``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))


def sorted_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column sorted by code point, NULL last, with 1-based positions.

    Output ``(column_name, value, position)``.  Each column's members are
    numbered on their own; the member sets are small, and a large one is
    numbered by the distributed range method.  They are checkpointed, so ``df`` is scanned once.
    """
    checkpoint_dir(df.sparkSession)
    found = distinct_values(df, columns).checkpoint()
    sizes = dict(found.groupBy("column_name").count().collect())  # a row per column
    frames = []
    for c in columns:
        members = found.where(F.col("column_name") == c).select("value")
        numbered = sorted_positions(members, [F.col("value").asc_nulls_last()], "position", row_count=sizes.get(c, 0))
        frames.append(
            numbered.select(
                F.lit(c).alias("column_name"), "value", F.col("position").cast("int")
            )
        )
    return reduce(DataFrame.unionByName, frames)


def sorted_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns`` sorted on all of them (NULLs last), with ``position`` first."""
    checkpoint_dir(df.sparkSession)
    members = df.select(*columns).distinct().checkpoint()
    numbered = sorted_positions(members, [F.col(c).asc_nulls_last() for c in columns], "position")
    return numbered.select(F.col("position").cast("int"), *columns)


def spelling_merge(df: DataFrame, raw_col: str, clean: F.Column, out_col: str) -> DataFrame:
    """How raw spellings merge under a cleaner: ``(out_col, n_spellings, n_rows)``.

    The raw values are first reduced to their row counts (one row per
    spelling), so the cleaner runs once per spelling rather than per row.
    A NULL spelling is a spelling of its own.
    """
    spellings = df.groupBy(raw_col).agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.select(clean.alias(out_col), "n")
        .groupBy(out_col)
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
    )


def distinct_count_with_null(c: str) -> F.Column:
    """Distinct values of ``c`` in a group, NULL counting as one value."""
    return F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))


def attribute_conflicts(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Keys whose rows disagree on any of ``attributes`` (NULL counts as a value).

    Output ``(key, n_rows, n_<attribute>s...)``, only keys with a conflict.
    Rows are first counted by key and attributes, so a key held by many rows is
    pre-reduced in every map task, and a row is held there once, not once per attribute.
    """
    names = {a: f"n_{a}s" for a in attributes}
    agg = df.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("__rf_n")).groupBy(key).agg(
        F.sum("__rf_n").alias("n_rows"),
        *[distinct_count_with_null(a).cast("bigint").alias(names[a]) for a in attributes],
    )
    conflict = reduce(lambda x, y: x | y, [F.col(n) > 1 for n in names.values()])
    return agg.where(conflict)


def references(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ids in each of ``columns`` as (column_name, id), from one scan of the facts."""
    checkpoint_dir(facts.sparkSession)
    ids = facts.select(*[F.col(c).cast("long").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "id")
    with bounded_tasks(facts.sparkSession, SMALL_READS):
        return ids.where(F.col("id").isNotNull()).distinct().checkpoint()


def unreferenced(dim: DataFrame, id_col: str, referenced: DataFrame, ref_col: str) -> DataFrame:
    """Rows of ``dim`` whose id is not among the :func:`references` of ``ref_col``."""
    known = referenced.where(F.col("column_name") == ref_col).select(F.col("id").alias(id_col))
    return dim.join(known, id_col, "left_anti")


def count_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """``n_differences``: rows that one table has more often than the other, NULL equal to NULL.

    Each table is read once; equal rows are counted before the shuffle.
    """
    both = a.withColumn("__rf_side", F.lit(1)).unionByName(b.withColumn("__rf_side", F.lit(-1)))
    surplus = both.groupBy(*a.columns).agg(F.abs(F.sum("__rf_side")).alias("__rf_n"))
    return surplus.agg(F.coalesce(F.sum("__rf_n"), F.lit(0)).cast("bigint").alias("n_differences"))


def snowflake_join(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per person with its gender, road user, crash, road type and area.

    Inner equi-joins on the keys, so a person whose reference is NULL or
    missing is dropped and repeated keys multiply rows.  No side is forced
    into a broadcast: the planner broadcasts a dimension only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
    persons and crashes, which both grow with the data, are joined on the
    crash id by a shuffled join whose hot key (the placeholder crash) AQE's
    skew rule splits.
    """
    p, g, u = tables["persons"], tables["genders"], tables["road_users"]
    c, t, a = tables["crashes"], tables["road_types"], tables["areas"]
    crashes = (
        c.select("cra_id", "cra_year", "cra_month", "cra_rdt_id", "cra_are_id")
        .join(t.select("rdt_id", "rdt_name"), F.col("cra_rdt_id") == F.col("rdt_id"))
        .join(a.select("are_id", "are_state"), F.col("cra_are_id") == F.col("are_id"))
        .select("cra_id", "cra_year", "cra_month", "rdt_name", "are_state")
    )
    persons = (
        p.select("per_id", "per_gen_id", "per_rdu_id", "per_cra_id")
        .join(g.select("gen_id", "gen_name"), F.col("per_gen_id") == F.col("gen_id"))
        .join(u.select("rdu_id", "rdu_name"), F.col("per_rdu_id") == F.col("rdu_id"))
    )
    return persons.join(crashes, F.col("per_cra_id") == F.col("cra_id")).select(
        "per_id", "gen_name", "rdu_name", "cra_year", "cra_month", "rdt_name", "are_state"
    )


def preview(joined: DataFrame, order_col: str, n: int = 10) -> DataFrame:
    """The ``n`` rows lowest in ``order_col``: a top-k, planned as TakeOrderedAndProject."""
    return joined.orderBy(order_col).limit(n)


def delivery(src_file: Column) -> Column:
    """The YYYY-MM folder of a source path; empty without one, which sorts first."""
    return F.regexp_extract(src_file, r"(?:^|/)(\d{4}-\d{2})/", 1)


def named_delivery(value: Column) -> Column:
    """A delivery as reported: NULL where a source path has none."""
    return F.when(value != "", value)


def area_coverage(areas: DataFrame, crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """(state, remoteness, n_crashes, n_persons) for every pair that an area has.

    Persons are counted per crash first, so a crash with many casualties is one row in the join.
    """
    per_crash = persons.groupBy(F.col("per_cra_id").alias("cra_id")).agg(F.count(F.lit(1)).alias("n"))
    per_area = (
        crashes.select("cra_id", F.col("cra_are_id").alias("are_id"))
        .join(per_crash, "cra_id", "left")
        .groupBy("are_id")
        .agg(F.count(F.lit(1)).alias("crashes"), F.sum("n").alias("persons"))
    )
    return (
        areas.join(per_area, "are_id", "left")
        .groupBy(F.col("are_state").alias("state"), F.col("are_national_remoteness_areas").alias("remoteness"))
        .agg(
            F.coalesce(F.sum("crashes"), F.lit(0)).alias("n_crashes"),
            F.coalesce(F.sum("persons"), F.lit(0)).alias("n_persons"),
        )
    )


def _digest(columns: Sequence[str]) -> Column:
    """SHA-256 of all values of a row; each has its length before it, and NULL is a value of its own."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _sent_before(staged: DataFrame, position: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Position and ``columns`` of staged rows, their delivery, whether they are a further copy, and whether an
    earlier delivery has them.

    Rows equal in ``position`` (file and row) are copies of one another, equal in all columns. Rows
    with the same values meet in one place, copies included, so every row is sent over the network once.
    Unless all values are asked for, a digest stands for them on the way.
    """
    values = [c for c in staged.columns if c not in position]
    same, rows = values, staged
    if not set(values) <= set(columns):
        same = ["__rf_values"]
        rows = staged.select(*position, *[c for c in columns if c not in position], _digest(values).alias(*same))
    sent = rows.repartition(task_count(staged.sparkSession, staged.count()), *same)
    equal = Window.partitionBy(*same).orderBy("__rf_delivery", *position)
    place = F.struct(*position)
    return sent.withColumn("__rf_delivery", delivery(F.col(position[0]))).select(
        "*",
        place.eqNullSafe(F.lag(place).over(equal)).alias("__rf_copy"),
        (F.col("__rf_delivery") > F.first("__rf_delivery").over(equal)).alias("__rf_resent"),
    )


def resent_rows(staged: DataFrame, position: Sequence[str]) -> DataFrame:
    """(delivery, n_rows, n_copies, n_resent) per delivery month.

    Rows equal in ``position`` (file and row) are copies of one another. A row is re-sent when an
    earlier delivery has one with the same values; its copies are counted as copies only.
    """
    counts = _sent_before(staged, position, []).groupBy("__rf_delivery").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("__rf_copy").alias("n_copies"),
        F.count_if(F.col("__rf_resent") & ~F.col("__rf_copy")).alias("n_resent"),
    )
    return counts.select(named_delivery(F.col("__rf_delivery")).alias("delivery"), "n_rows", "n_copies", "n_resent")


def split_keys(staged: DataFrame, key: str) -> DataFrame:
    """(key, first_delivery, last_delivery, n_deliveries) of keys whose rows span several deliveries."""
    seen = staged.select(key, delivery(F.col("src_file")).alias("delivery")).distinct()
    spans = seen.groupBy(key).agg(
        named_delivery(F.min("delivery")).alias("first_delivery"), F.max("delivery").alias("last_delivery"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return spans.where("n_deliveries > 1")


def without_resent(staged: DataFrame, position: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``position`` (file and row), without rows that an earlier delivery has too.

    Equal rows of one delivery are different people and stay. Rows are compared in all their values,
    but only ``columns`` are returned, if given; the fewer, the less is sent over the network.
    """
    columns = columns or staged.columns
    return _sent_before(staged, position, columns).where("not __rf_copy and not __rf_resent").select(*columns)


def casualty_trend(casualties: DataFrame) -> DataFrame:
    """Persons and crashes per (crash_year, state, road_user), with the change from the year before.

    ``change`` is NULL without a year and in the first year of all. Crash 0 is a placeholder and
    not counted as a crash.
    """
    group = ["crash_year", "state", "road_user"]
    dealt = casualties.repartition(task_count(casualties.sparkSession, casualties.count()), *group, "crash_id")
    per_crash = dealt.groupBy(*group, "crash_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_crash.groupBy(*group).agg(
        F.sum("n").alias("n_persons"), F.count_if(F.col("crash_id") != 0).alias("n_crashes")
    )
    by_year = Window.partitionBy("state", "road_user").orderBy("crash_year")
    follows = F.lag("crash_year").over(by_year) == F.col("crash_year") - 1
    before = F.when(follows, F.lag("n_persons").over(by_year)).otherwise(0)
    first_year = casualties.select(F.min("crash_year")).scalar()
    return counts.withColumn("before", before).select(
        "crash_year", "state", "road_user", "n_persons", "n_crashes",
        F.when(F.col("crash_year") > first_year, F.col("n_persons") - F.col("before")).alias("change"),
    )


def safe_counts(people: DataFrame, columns: Sequence[str], optional: Sequence[str], smallest: int) -> DataFrame:
    """Counts in as much detail as possible, no group being smaller than ``smallest``.

    People are grouped by all ``columns`` first. Groups that are large enough are published with
    ``detail`` 1; the people of the others are grouped again without the first of the ``optional``
    columns (``detail`` 2), then without the second too, and so on. People in groups that stay too
    small are left out. NULL is a value of its own; columns left out of a group are NULL as well.
    """
    left = people.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_persons")).checkpoint()
    kept, published = list(columns), []
    for detail, dropped in enumerate([None, *optional], start=1):
        if dropped:
            kept.remove(dropped)
            left = left.groupBy(*kept).agg(F.sum("n_persons").alias("n_persons"))
        shown = [F.col(c) if c in kept else F.lit(None).cast(people.schema[c].dataType).alias(c) for c in columns]
        published.append(left.where(F.col("n_persons") >= smallest).select(F.lit(detail).alias("detail"), *shown, "n_persons"))
        left = left.where(F.col("n_persons") < smallest)
    return reduce(DataFrame.unionByName, published)
