"""Exact duplicates by content hash.

Rows are grouped by the 128-bit hash of their text, and one stable id of each group stays. Within a
group texts are compared byte by byte; should different texts share a hash, their bytes become part
of the key, so that they are never taken for copies. Copies are counted where they are read, so a
text is sent over the network once for each task that reads it, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.operators.sizes import broadcast_if_small
from relform.session import checkpoint_dir

#: A text that holds a larger share of all rows is matched without a shuffle. There are at most
#: 10,000 such texts, whatever the number of rows.
HOT_SHARE = 1 / 10_000


def content_hash(text: Column) -> Column:
    """The 128-bit hash (binary) of a text's bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def _repeated(rows: DataFrame, text: Column, largest: bool) -> DataFrame:
    """Row count, staying id and number of different texts of each content that several rows have."""
    stays = (F.max if largest else F.min)("__stays").alias("__stays")
    own = rows.select("__content", text.alias("__text"), F.col("__id").alias("__stays"))
    equal = own.groupBy("__content", "__text").agg(F.count(F.lit(1)).alias("__n"), stays)
    groups = equal.groupBy("__content").agg(F.sum("__n").alias("__n"), stays, F.count(F.lit(1)).alias("__texts"))
    return groups.where("__n > 1").checkpoint()


def _match(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Add ``__n`` and ``__stays`` of each row's group, NULL where the content occurs once.

    Copies of a very frequent text meet their group in a broadcast. In the shuffle that follows they
    have keys of at most 8 bytes, which equal no content and spread over all tasks.
    """
    often = F.col("__n") > total * HOT_SHARE
    hot = groups.where(often).select("__content", F.col("__n").alias("__hot_n"), F.col("__stays").alias("__hot_stays"))
    rest = groups.where(~often).select(F.col("__content").alias("__key"), "__n", "__stays")
    spread = F.unhex(F.hex(F.xxhash64("__id")))
    keyed = rows.join(F.broadcast(hot), "__content", "left").withColumn(
        "__key", F.when(F.col("__hot_n").isNull(), F.col("__content")).otherwise(spread)
    )
    matched = keyed.join(rest, "__key", "left")
    return matched.withColumns({
        "__n": F.coalesce("__hot_n", "__n"), "__stays": F.coalesce("__hot_stays", "__stays"),
    }).drop("__key", "__hot_n", "__hot_stays")


def mark_duplicates(df: DataFrame, key: str, text: str = "text", *, largest: bool = False) -> DataFrame:
    """All rows with ``keep_id``, ``group_size`` and ``kept``: which row of equal texts stays.

    The smallest ``key`` of a group stays, or the largest. A NULL text equals an empty one. Keys
    identify rows: rows that repeat a staying key are all marked as kept, and a row without a key
    stays only if no copy has one. Other columns are kept, but earlier ones of the three names are
    replaced.
    """
    checkpoint_dir(df.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = df.withColumns({"__id": F.col(key), "__content": content_hash(whole)})
    groups = _repeated(rows, whole, largest)
    unlike = groups.where("__texts > 1").select("__content", "__texts")
    if not unlike.isEmpty():
        content = F.when(F.col("__texts").isNull(), F.col("__content")).otherwise(F.concat("__content", whole.cast("binary")))
        rows = rows.join(broadcast_if_small(unlike), "__content", "left").withColumn("__content", content).drop("__texts")
        groups = _repeated(rows, whole, largest)
    matched = _match(rows, groups, df.count())
    alone = F.col("__n").isNull()
    return matched.withColumns({
        "keep_id": F.when(alone, F.col("__id")).otherwise(F.col("__stays")),
        "group_size": F.coalesce("__n", F.lit(1)).cast("long"),
        "kept": alone | F.col("__id").eqNullSafe(F.col("__stays")),
    }).drop("__id", "__content", "__n", "__stays")
