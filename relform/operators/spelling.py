"""Likely meant names for misspelt ones, found without comparing all pairs.

If at most ``k`` edits turn one text into another, and the second is cut into ``k + 1`` pieces, then
one piece is untouched and stands in the first text, at most ``k`` characters from its place. So
only names that share such a piece are compared, and no near name is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the pieces into which a text of ``length`` is cut."""
    start = F.floor(part * length / parts)
    return start, F.floor((part + 1) * length / parts) - start


def _text_at(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def nearest_names(unknown: DataFrame, known: DataFrame, group: str, name: str, max_edits: int = 2) -> DataFrame:
    """Add ``distance`` and ``suggestion`` to ``unknown``, one row per (``group``, ``name``).

    ``distance`` is the smallest number of edits (one character inserted, deleted or replaced) that
    turn the name into one of ``known`` in the same group, upper and lower case being equal; NULL
    if that takes more than ``max_edits``. ``suggestion`` is the known name at that distance, as
    spelt there; NULL if several are equally near. NULL names and groups match nothing.
    """
    parts = max_edits + 1
    every_part = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    wanted = known.select(F.col(group).alias("group"), F.col(name).alias("known")).dropna().distinct()
    wanted = wanted.select("*", F.lower("known").alias("text"), every_part)
    wanted = wanted.withColumn("length", F.char_length("text"))
    start, size = _piece(F.col("length"), F.col("part"), parts)
    wanted = wanted.withColumn("piece", _text_at(F.col("text"), start, size))

    asked = unknown.select(F.col(group).alias("group"), F.col(name).alias("asked"), F.lower(name).alias("asked_text"))
    own = F.char_length("asked_text")
    asked = asked.select("*", every_part, F.explode(F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)).alias("length"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift"))
    start, size = _piece(F.col("length"), F.col("part"), parts)
    start = start + F.col("shift")
    asked = asked.where((start >= 0) & (start + size <= own)).withColumn("piece", _text_at(F.col("asked_text"), start, size))

    pairs = asked.join(wanted, ["group", "part", "length", "piece"]).select("group", "asked", "known", "asked_text", "text").distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked_text", "text", max_edits)).where("distance >= 0")
    ties = near.groupBy("group", "asked", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("known").alias("known"))
    best = ties.groupBy("group", "asked").agg(F.min(F.struct("distance", "n", "known")).alias("best"))
    found = best.select(
        F.col("group").alias("__rf_group"), F.col("asked").alias("__rf_name"), F.col("best.distance").alias("distance"),
        F.when(F.col("best.n") == 1, F.col("best.known")).alias("suggestion"),
    )
    same = (F.col(group) == F.col("__rf_group")) & (F.col(name) == F.col("__rf_name"))
    return unknown.join(found, same, "left").drop("__rf_group", "__rf_name")
