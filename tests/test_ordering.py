"""Row order as data: gapless ids, sorted positions and keep-first dedup."""

from __future__ import annotations

from pyspark.sql import functions as F

from relform.operators import ordering
from relform.operators.ordering import first_row_per_key, sequential_ids, sorted_positions


def test_sequential_ids_are_gapless_and_follow_order(spark):
    # one hot key holding half the rows, plus exact repeats
    rows = [("hot", i % 50) for i in range(2000)] + [(f"f{i % 7}", i) for i in range(2000)] + [("dup", 1)] * 5
    df = spark.createDataFrame(rows, "src_file string, src_row int")
    ids = sequential_ids(df, ["src_file", "src_row"], "row_id").collect()
    assert sorted(r["row_id"] for r in ids) == list(range(1, len(rows) + 1))
    by_id = sorted(ids, key=lambda r: r["row_id"])
    keys = [(r["src_file"], r["src_row"]) for r in by_id]
    assert keys == sorted(keys)


def test_sequential_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"f{i % 13}", i % 97) for i in range(3000)]
    df = spark.createDataFrame(rows, "src_file string, src_row int")
    a = sequential_ids(df.repartition(3), ["src_file", "src_row"], "row_id")
    b = sequential_ids(df.repartition(17, F.rand(3)), ["src_file", "src_row"], "row_id", partitions=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sorted_positions_code_point_order_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("é",), (None,), ("Z",), ("a",), ("B",)], "v string")
    got = sorted_positions(df, [F.col("v").asc_nulls_last()], "pos").orderBy("pos").collect()
    assert [(r["pos"], r["v"]) for r in got] == [(1, "B"), (2, "Z"), (3, "a"), (4, "b"), (5, "é"), (6, None)]


def test_sorted_positions_large_set_uses_distributed_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v"))
    got = sorted_positions(df, ["v"], "pos", row_count=10**9).collect()
    assert sorted((r["pos"], r["v"]) for r in got) == [(i + 1, i) for i in range(5000)]


def test_first_row_keeps_whole_first_row(spark):
    rows = [
        (1, "b.xlsx", 2, None, "later"),
        (1, "a.xlsx", 9, None, "first"),  # first row wins even with a NULL attribute
        (1, "a.xlsx", 3, "x", "earliest"),
        (2, "a.xlsx", 4, "y", "only"),
    ]
    df = spark.createDataFrame(rows, "k long, src_file string, src_row int, attr string, tag string")
    got = {r["k"]: (r["attr"], r["tag"]) for r in first_row_per_key(df, ["k"], ["src_file", "src_row"]).collect()}
    assert got == {1: ("x", "earliest"), 2: ("y", "only")}


def test_first_row_of_frequent_and_rare_keys(spark):
    rows = [(k, f"f{i % 9}", i) for i in range(3000) for k in ([0, None] if i % 2 else [i])]
    df = spark.createDataFrame(rows, "k long, src_file string, src_row int").repartition(7)
    expected = {k: min(r[1:] for r in rows if r[0] == k) for k in {r[0] for r in rows}}
    got = first_row_per_key(df, ["k"], ["src_file", "src_row"]).collect()
    assert len(got) == len(expected) and {r["k"]: (r["src_file"], r["src_row"]) for r in got} == expected


def largest_partition(df) -> int:
    return max(r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect())


def test_more_rows_get_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    df = spark.range(6000).select(F.col("id").alias("k"), F.lit("a.xlsx").alias("src_file"), F.col("id").alias("src_row"))
    # keys that may be frequent, 500 at most, can end in one task
    assert largest_partition(first_row_per_key(df, ["k"], ["src_file", "src_row"])) <= 500
    assert largest_partition(sequential_ids(df, ["src_file", "src_row"], "row_id")) < 250
