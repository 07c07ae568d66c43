"""Clean loaded tables so that their declared keys, references and lengths hold.

Tables that were loaded without constraints can have repeated rows and ids, values that break the
rules of their column, and references to nothing. A repair takes the offending rows out, says why,
and keeps them whole beside the repaired tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.model import Model, Table
from relform.operators.checks import column_faults
from relform.operators.sizes import broadcast_if_small
from relform.sources.table_sets import write_table_set

REASON = "reason"
_COPIES, _LOWEST = "__rf_copies", "__rf_lowest"
_BLOCK = 10_000  # copies of a row are listed in blocks of this many


def _new(column: str) -> str:
    return f"__rf_new_{column}"


def _invalid(table: Table) -> Column:
    """Whether a row breaks the NULL or length rule of a column."""
    faults = [
        fault for column in table.columns
        for check, fault in column_faults(column, F.col(column.name)).items() if check in ("not_null", "length")
    ]
    return F.coalesce(F.greatest(*[F.coalesce(f, F.lit(False)) for f in faults], F.lit(False)), F.lit(False))


def _judge(df: DataFrame, table: Table, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Each different row once, with its number of copies, its reason to leave, and new references.

    ``parents`` hold the ids that may be referred to and the ids that these become.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    shared = rows.groupBy(F.col(table.key).alias("__rf_id")).agg(F.count(F.lit(1)).alias("__rf_n")).where("__rf_n > 1")
    rows = rows.join(shared, F.col(table.key) == F.col("__rf_id"), "left")
    reason = F.when(F.col("__rf_n").isNotNull(), "repeated_id").when(_invalid(table), "invalid")
    for i, ref in enumerate(table.references):
        ids = parents[ref.parent].select(F.col("id").alias(f"__rf_parent{i}"), F.col("new_id").alias(_new(ref.column)))
        rows = rows.join(ids, F.col(ref.column) == F.col(f"__rf_parent{i}"), "left").drop(f"__rf_parent{i}")
        reason = reason.when(F.col(_new(ref.column)).isNull(), "orphan")
    judged = rows.withColumn(REASON, reason).drop("__rf_id", "__rf_n")
    if table.natural_key:
        good = judged.where(F.col(REASON).isNull())
        lowest = good.groupBy(*[F.col(c).alias(f"__rf_{c}") for c in table.natural_key]).agg(F.min(table.key).alias(_LOWEST))
        same = [F.col(c).eqNullSafe(F.col(f"__rf_{c}")) for c in table.natural_key]
        judged = judged.join(lowest, same, "left").drop(*[f"__rf_{c}" for c in table.natural_key])
        merged = F.when(F.col(_LOWEST) < F.col(table.key), "merged")
        judged = judged.withColumn(REASON, F.coalesce(REASON, merged))
    else:
        judged = judged.withColumn(_LOWEST, F.col(table.key))
    return judged.checkpoint()


def _copies(judged: DataFrame) -> DataFrame:
    """A row for each copy beyond the first; no array is longer than a block or the number of blocks."""
    more = judged.where(F.col(_COPIES) > 1).withColumn(_COPIES, F.col(_COPIES) - 1)
    blocks = more.withColumn("__rf_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(_COPIES) - 1, F.lit(_BLOCK).cast("long"))))
    size = F.least(F.lit(_BLOCK), F.col(_COPIES) - F.col("__rf_from")).cast("int")
    listed = blocks.withColumn("__rf_each", F.explode(F.array_repeat(F.lit(0), size)))
    return listed.withColumn(REASON, F.lit("copy"))


def repair_tables(tables: Mapping[str, DataFrame], model: Model, folder: str) -> DataFrame:
    """Write repaired ``tables`` as a table set at ``folder``, and list the rows that left.

    A row leaves for the first of these reasons that fits:

    - ``copy``: it equals another row; one of them stays in the running.
    - ``repeated_id``: different rows have its id, so references to it are ambiguous.
    - ``invalid``: a value breaks the NULL or length rule of its column.
    - ``orphan``: it refers to an id that is missing or whose row left for a reason so far.
    - ``merged``: a row with a lower id has the same natural key; references move to that one.

    The set also has a table ``removed_<name>`` for each table, with the rows that left as they
    were, and their reason. Returns ``(table_name, id, reason)``, one row per row that left.
    """
    kept_ids: dict[str, DataFrame] = {}
    written: dict[str, DataFrame] = {}
    for name in model.load_order:
        table, df = model.table(name), tables[name]
        judged = _judge(df, table, kept_ids)
        stays = judged.where(F.col(REASON).isNull())
        usable = judged.where(F.col(REASON).isNull() | (F.col(REASON) == "merged"))
        kept_ids[name] = broadcast_if_small(usable.select(F.col(table.key).alias("id"), F.col(_LOWEST).alias("new_id")))
        moved = {ref.column: F.col(_new(ref.column)) for ref in table.references}
        written[name] = stays.select(*[
            moved.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields
        ])
        left = judged.where(F.col(REASON).isNotNull()).select(*df.columns, REASON)
        written[f"removed_{name}"] = left.unionByName(_copies(judged).select(*df.columns, REASON))
    repaired = write_table_set(written, folder)
    return reduce(DataFrame.unionByName, [
        repaired[f"removed_{name}"].select(
            F.lit(name).alias("table_name"), F.col(model.table(name).key).cast("long").alias("id"), REASON
        )
        for name in model.load_order
    ])
