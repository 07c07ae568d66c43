"""Row order as data: sorted positions, gapless row ids and keep-first dedup.

Spark DataFrames have no row order, so every order-dependent result here
takes its order as explicit sort columns.  Nothing collects rows to the
driver, and no window runs over an unbounded set in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.session import SMALL_READS, bounded_tasks, checkpoint_dir

# Above this many rows a sorted set is numbered with the distributed
# range method instead of one single-partition window.
SINGLE_TASK_ROW_LIMIT = 200_000

# Rows that one task sorts or groups, at most about; larger tables get more tasks, not larger ones.
TASK_ROWS = 500_000

# A key with a larger share of all rows is frequent; there are at most 500 such keys.
FREQUENT_SHARE = 1 / 500

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _target_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, rows: int) -> int:
    """Partitions for a shuffle of ``rows`` rows, so that a task's share doesn't grow with the table.

    Given as a number to ``repartition``, it also holds where small shuffled files would be merged:
    staged rows take many times their compressed size once they are sorted.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def sequential_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order`` without gaps, in parallel.

    Rows are range-partitioned on the order (plus a per-row tiebreak, so a
    large group of identical keys still spreads over many tasks), sorted
    inside each partition and tagged with (partition, local index).  The
    tagged rows are checkpointed to the shared checkpoint folder, so the
    count pass and the numbering pass see the same placement even if an
    executor is lost.  Per-partition counts (one row per partition, so a
    proven-small table) are turned into offsets and broadcast back.

    Rows that tie on every order column get consecutive ids in an
    unspecified order; give a total order where that matters.
    """
    checkpoint_dir(df.sparkSession)
    tie, tag = "__rf_tie", "__rf_tag"
    order_cols = _cols(order)
    n = partitions or max(_target_partitions(df), task_count(df.sparkSession, df.count()))
    tagged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *order_cols, F.col(tie))
        .sortWithinPartitions(*order_cols, F.col(tie))
        .withColumn(tag, F.monotonically_increasing_id())
        .drop(tie)
    )
    with bounded_tasks(df.sparkSession, SMALL_READS):
        tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col(tag), _LOCAL_BITS)
    local = F.col(tag).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("__rf_part")).agg(F.count(F.lit(1)).alias("__rf_n"))
    offsets = counts.select(
        "__rf_part",
        F.coalesce(
            F.sum("__rf_n").over(
                Window.orderBy("__rf_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__rf_off"),
    )
    return (
        tagged.withColumn("__rf_part", part)
        .join(F.broadcast(offsets), "__rf_part")
        .withColumn(id_col, (F.col("__rf_off") + local + F.lit(1)).cast("bigint"))
        .drop("__rf_part", "__rf_off", tag)
    )


def sorted_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    position_col: str,
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Number a (usually small) set 1..N in ``order``.

    A set of known small size is numbered by one window; a large or unknown
    set uses :func:`sequential_ids`, so no task ever holds an unbounded set.
    """
    if row_count is None:
        row_count = df.count()
    if row_count <= SINGLE_TASK_ROW_LIMIT:
        w = Window.orderBy(*_cols(order))
        return df.withColumn(position_col, F.row_number().over(w))
    return sequential_ids(df, order, position_col).withColumn(
        position_col, F.col(position_col).cast("int")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the whole first row of each key in ``order``.

    Rows are dealt by key before they are sorted, to more tasks the more rows
    there are, so a task sorts a bounded share of the keys.  Rows of frequent keys, found by
    one pass over the keys, are dealt evenly instead and reduced to one per key
    and task (``row_number() == 1`` plans as a WindowGroupLimit) before each key
    is gathered, so no task gets a large share of all rows.  Unlike
    ``dropDuplicates`` the surviving row is the first one, and unlike
    ``first(ignorenulls=True)`` it is never mixed from several rows.
    """
    key = F.xxhash64(*keys)
    n = task_count(df.sparkSession, df.count())
    found = df.select(key.alias("__rf_key")).stat.freqItems(["__rf_key"], FREQUENT_SHARE).first()
    frequent = key.isin(found[0] or [])
    w = Window.partitionBy(*keys).orderBy(*_cols(order))

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__rf_rn", F.row_number().over(w)).where(F.col("__rf_rn") == 1).drop("__rf_rn")

    rare = df.where(~frequent).repartition(n, *keys)
    return first(rare).unionByName(first(df.where(frequent).repartition(n, *df.columns)))
