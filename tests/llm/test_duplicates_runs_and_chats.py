"""Exact duplicates, periodic runs and conversation repair on small rows made for the tests."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from relform.llm import conversation_repair, exact_duplicates, periodic_runs

def marked(df, **how):
    out = exact_duplicates.mark_duplicates(df, "id", **how)
    return {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in out.collect()}


def test_one_of_equal_texts_stays(spark):
    texts = [None, "", "a", "a ", "A", "a", "é", "é"] + ["copy"] * 900 + [f"own {i}" for i in range(50)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, kept string")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for largest, pick in ((False, min), (True, max)):
        expected = {i: (pick(ids), len(ids), i == pick(ids)) for ids in groups.values() for i in ids}
        assert marked(df, largest=largest) == expected
    assert marked(df.limit(0)) == {}


def test_texts_with_one_hash_are_told_apart(spark, monkeypatch):
    by_length = lambda text: F.unhex(F.lpad(F.hex(F.length(text)), 32, "0"))  # texts of one length collide
    monkeypatch.setattr(exact_duplicates, "content_hash", by_length)
    df = spark.createDataFrame(list(enumerate(["abc", "xyz", "abc", "other", "other", "x"])), "id long, text string")
    assert marked(df) == {0: (0, 2, True), 1: (1, 1, True), 2: (0, 2, False), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True)}


def every_run(words):
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(12, 2 * period):
                found.setdefault((start, stop - start), period)
            start = max(start + 1, stop - period + (stop > start + period))
    return sorted((*k, period) for k, period in found.items())


def random_texts():
    rng = random.Random(8)
    fibonacci = "a", "ab"
    while len(fibonacci[1]) < 80:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for _ in range(1500):
        parts = ["".join(rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(1, 9))) * rng.randrange(1, 6) for _ in range(6)]
        yield "".join(parts) * rng.randrange(1, 3)
        yield fibonacci[1][: rng.randrange(60)] * rng.randrange(1, 3) + "c" + fibonacci[1][: rng.randrange(60)]


def test_runs_equal_brute_force():
    for text in random_texts():
        words = [c.encode() for c in text]
        assert periodic_runs.find_runs(words) == every_run(words)


def test_constant_texts_take_time_in_proportion():
    assert periodic_runs.find_runs([b"x"] * 200_000) == [(0, 200_000, 1)]


def test_runs_collapse_to_one_period(spark):
    texts = [None, "", " \n", "one", "say " + "a b c " * 5 + "end", "x " * 12, "x " * 11, "nb sp " * 12]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = df.select("id", periodic_runs.periodic_runs(F.col("text")).alias("found")).orderBy("id").collect()
    assert [[tuple(r) for r in g["found"]["runs"]] for g in got] == [[], [], [], [], [(1, 15, 3)], [(0, 12, 1)], [], [(0, 12, 1)]]
    assert [g["found"]["collapsed"] for g in got] == ["", "", "", "one", "say a b c end", "x", " ".join("x" * 11), "nb sp"]
    assert df.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def cheapest(symbols):
    """Least cost and first edits by trying every edit at every place."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        steps = [(2, "I", i, after[last], inserted + 1)] if inserted < 3 else []
        if i < len(symbols):
            steps.append((3, "D", i + 1, last, 0))
            if symbols[i]:
                role, extra = "?sua"[(symbols[i] - 1) // 2], (symbols[i] - 1) % 2
                steps.append((2 + extra, "R", i + 1, after[last], 0))
                if role == after[last] or role == "s" and not last:
                    steps.append((extra, "K", i + 1, role, 0))
        for cost, edit, *then in steps:
            rest = best(*then)
            ways.append((cost + rest[0], edit + rest[1]))
        return min(ways, default=(10**6, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 8, 13])
def test_cheapest_edits_equal_brute_force(length):
    rng = random.Random(length)
    for _ in range(300):
        symbols = [rng.randrange(conversation_repair.SYMBOLS) for _ in range(length)]
        assert conversation_repair.block_tables().repair(symbols) == cheapest(tuple(symbols))


def test_conversations_are_repaired(spark):
    # Made-up chats: one in order, one with every fault, one that has only a NULL message.
    rows = [(1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 3, "assistant", "So."),
            (2, None, "user", "Hi."), (2, 2, "user", "Hi."), (2, 5, "assistant", "Well"), (2, 6, "user", " "), (2, 7, "tool", "Ok."), (3, None, None, None)]
    df = spark.createDataFrame(rows, "conv long, turn long, role string, text string").withColumn("cost", F.lit("clash"))
    got = {r["conv"]: r for r in conversation_repair.repair_conversations(df, "conv").collect()}
    faults = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["edits"])
    assert faults(got[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert [tuple(m) for m in got[1]["messages"]] == [r[2:] for r in rows[:3]]
    assert faults(got[2]) == (2, 1, 1, 1, 2, 10, "KDKDD")
    assert [tuple(m) for m in got[2]["messages"]] == [("user", "Hi."), ("assistant", "Well")]
    assert faults(got[3]) == (0, 1, 0, 0, 0, 3, "D") and got[3]["messages"] == []
    assert conversation_repair.repair_conversations(df.limit(0), "conv").count() == 0
