"""Mixing sources to target weights by subset-sum budget fitting.

Documents are counted by source and exact length. A source's budget is filled from these counts:
each length gives the same share of its documents, and a bounded-knapsack dynamic program over
the lengths left fits the rest, to the word where the lengths allow it. Which documents of a
length are taken is then settled by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: The dynamic program fits the last part of a budget, of about this many words.
EXACT_WORDS = 1 << 15
#: Documents of one source and length are ranked in this many separate ranges of their hash.
HASH_RANGES = 256


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``, a row per source.

    Sources take the weights in code-point order, NULL last, repeating them. They share ``share`` times all sizes by weight;
    a target stops at ``most`` times its source's size, and the excess is shared again by weight
    among the others. That leaves every uncapped target at one level per unit of weight: the
    highest level that any number of capped sources gives. The windows see a row per source.
    """
    everything = W.partitionBy(F.lit(0))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped_before = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = lambda total, part: total - F.coalesce(F.sum(part).over(capped_before), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * F.lit(share)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", left(budget, "cap") / left(F.sum("weight").over(everything), "weight"))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "cap", "level")
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come close below a budget.

    Lengths are distinct. Takes the same share of each length first, then long documents until
    about ``EXACT_WORDS`` are left, and fits those by dynamic programming over the counts left.
    A small budget that this misses by a thousandth is fitted from nothing instead.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    rest = budget - int((taken * lengths).sum())
    order = [i for i in np.argsort(-lengths) if 0 < lengths[i]]
    for most in (1, None):  # at first one more of each length, so that no length is used up
        for i in order:
            size, left = int(lengths[i]), int(counts[i] - taken[i])
            more = min(left if most is None else min(left, most), max(rest - EXACT_WORDS, 0) // size)
            taken[i] += more
            rest -= more * size
    taken += _knapsack(lengths, counts - taken, order, rest)
    if budget <= 4 * EXACT_WORDS and 1000 * (budget - int((taken * lengths).sum())) > budget:
        return _knapsack(lengths, counts, order, budget)
    return taken


def _knapsack(lengths: np.ndarray, counts: np.ndarray, order: list[int], rest: int) -> np.ndarray:
    """The choice of at most ``counts`` documents whose words come closest below ``rest``."""
    taken = np.zeros_like(counts)
    # Bit s of `reach` says that some choice of the items so far has s words.
    reach, full, items = 1, (1 << rest + 1) - 1, []
    for i in order:
        left, part = min(int(counts[i]), rest // int(lengths[i])), 1
        while left and not reach >> rest & 1:
            part = min(part, left)
            items.append((i, part, reach))
            reach = (reach | reach << part * int(lengths[i])) & full
            left, part = left - part, part * 2
    words = reach.bit_length() - 1
    for i, part, before in reversed(items):
        if not before >> words & 1:
            taken[i] += part
            words -= part * int(lengths[i])
    return taken


def _plan(rows: pa.Table) -> pa.Table:
    """For one source: copies that every document gets, and how many of each length get one more."""
    lengths, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    target, total = round(rows["target"][0].as_py()), int((lengths * counts).sum())
    copies = target // total if total else 0
    extra = fit_budget(lengths, counts, target - copies * total) if total else np.zeros_like(counts)
    return pa.table({"__source": rows["__source"], "size": rows["size"], "copies": np.full_like(counts, copies), "extra": extra})


def mix(
    df: DataFrame, size: Column, source: str, key: str,
    weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0,
) -> DataFrame:
    """Say how often the mix takes each document, by the sources' target sizes.

    Adds ``size`` (words), ``source_size`` and ``target`` (of the document's source) and
    ``copies``, from 0 to ``most``; earlier columns of these names are replaced. Equal input
    gives equal copies: within a length, documents are ranked by a seeded hash of ``key``.
    Repeated rows are documents of their own. A NULL source is a source like any other. An empty
    table stays empty.

    Counts by length and hash range come first, so a source or length that holds most rows is
    ranked in ``HASH_RANGES`` parts.
    """
    draw = F.xxhash64(F.col(key), F.lit(seed))
    named = df.withColumns({
        "__size": size,
        "__name": F.col(source),
        "__key": F.col(key),
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "__draw": draw,
        "__range": F.shiftrightunsigned(draw, 56).cast("int"),
    })
    rows = named.drop("size", "source_size", "target", "copies").withColumnRenamed("__size", "size")
    group = ["__source", "size", "__range"]
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.first("__name").alias("source")).checkpoint()
    sizes = counts.groupBy("__source").agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, most).checkpoint()
    lengths = counts.groupBy("__source", "size").agg(F.sum("n").alias("n")).join(targets, "__source")
    plan = lengths.select("__source", "size", "n", "target").groupBy("__source").applyInArrow(
        _plan, "__source string, size long, copies long, extra long"
    )
    earlier = F.coalesce(F.sum("n").over(W.partitionBy("__source", "size").orderBy("__range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    granted = (
        counts.select(*group, (-earlier).alias("__granted"))
        .join(plan, ["__source", "size"])
        .withColumn("__granted", F.col("__granted") + F.col("extra"))
        .join(targets.drop("source"), "__source")
        .select(*group, "source_size", "target", "copies", "__granted")
    )
    rank = F.row_number().over(W.partitionBy(*group).orderBy("__draw", "__key"))
    taken = F.col("copies") + F.when(F.col("__rank") <= F.col("__granted"), 1).otherwise(0)
    return (
        rows.withColumn("__rank", rank).join(granted, group).withColumn("copies", taken.cast("int"))
        .drop("__name", "__key", "__source", "__draw", "__range", "__rank", "__granted")
    )
