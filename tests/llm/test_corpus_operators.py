"""The corpus operators on small rows made for the tests, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from relform.llm import byte_bpe, fingerprints, language_id, line_dedup, mixing, near_duplicates, quality, token_counts, token_files, vector_search

# Made-up texts: NULL, empty, blank, marks, many scripts, special strings, long runs.
ODD = [None, "", " ", "\n\n", "'s's 're''ll", "a  b\t　c  d", "é漢字😀 ½٣", "x<|endoftext|>y. <|ENDOFTEXT|>", "ab" * 3000, "İ. Σ, The the THE."]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", None, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens string")


def library_counts(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_token_counts_equal_the_library(odd):
    got = token_counts.count_tokens(odd, vocabulary("byte_bpe_50k.json"), 4).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == [len(x) for x in library_counts("byte_bpe_50k.json")]
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in ODD]


def test_byte_bpe_equals_the_library_and_decodes(odd):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(odd, path)
    decoded = encoded.withColumn("back", byte_bpe.decode(F.col("tokens.ids"), F.col("tokens.offsets"), path, encoded))
    for row in decoded.collect():
        assert row["tokens"]["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_checked_encoding_equals_plain_encoding(odd):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = {r["doc_id"]: r["tokens"]["ids"] for r in byte_bpe.encode(odd, path).collect()}
    checked = byte_bpe.encode_checked(odd.withColumn("ids", F.lit("clash")), path)
    assert {r["doc_id"]: (r["ids"], r["exact"]) for r in checked.collect()} == {k: (ids, True) for k, ids in plain.items()}
    assert byte_bpe.encode_checked(odd.limit(0), path).count() == 0


def test_classes_of_code_points_take_little_memory_to_build():
    tracemalloc.start()
    try:
        classes = byte_bpe._classes.__wrapped__()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [int(classes[ord(c)]) for c in "é٣\x85!"] == [byte_bpe.LETTER, byte_bpe.NUMBER, byte_bpe.GAP, byte_bpe.OTHER]
    assert classes[0xD800] == byte_bpe.OTHER
    assert peak < 30_000_000


def test_short_and_long_pieces_merge_as_in_the_library():
    raw = Path(vocabulary("byte_bpe_multi_50k.tiktoken")).read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaeinstré漢", k=n)) for n in range(1, 2 * byte_bpe.SHORT_PIECE) for _ in range(5)]
    ids, _, begins = byte_bpe.ByteBpe(raw).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [library.encode_ordinary(t) for t in texts]


def test_boundaries_by_scan_equal_the_pattern():
    import regex

    rng = random.Random(3)
    parts = ["'", "'s", "'ll", "r", "e", "é", "7", " ", "  ", "\n", "\x85", "!", "漢", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    assert list(byte_bpe.split_texts(texts)) == [regex.findall(PATTERN, t) for t in texts]


def test_records_round_trip_in_key_order(spark, odd, scratch):
    folder = f"{scratch}/records"
    token_files.write_records(odd, folder, vocabulary("word_bpe_49k.json"), end_id=1, key="doc_id")
    expected = [x + [1] for x in library_counts("word_bpe_49k.json")]
    records = token_files.scan_records(spark, folder).join(token_files.file_starts(spark, folder), "file").collect()
    start = 0
    for row, ids in zip(sorted(records, key=lambda r: r["key"]), expected, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["before"] + row["start_in_file"] == start
        start += len(ids)
    picks = spark.read.parquet(f"{folder}/index").where("key % 3 = 1")
    assert {r["key"]: r["ids"] for r in token_files.pick_records(spark, folder, picks).collect()} == {i: expected[i] for i in (1, 4, 7)}


def test_a_damaged_record_is_refused():
    data = bytearray(token_files.frame(5, np.array([1, 70_000], "<u4")) + b"\n")
    assert token_files.read_frame(memoryview(data), 0)[1].tolist() == [1, 70_000]
    data[20] ^= 1
    with pytest.raises(token_files.CorruptRecordError):
        token_files.read_frame(memoryview(data), 0)


def test_likeness_is_near_the_share_of_spans_in_common(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)]
    texts = {"repeats": "x" * 5000, "lines": "one line again and again\n" * 300, "prose": " ".join(words[:1500])}
    other = " ".join(words[2000:])

    def spans(text):
        return Counter((k, text[i : i + k]) for k in fingerprints.SPANS for i in range(len(text) - k + 1))

    pairs = [(name, t, t[: len(t) * 3 // 4] + other[: len(t) // 4]) for name, t in texts.items()]
    pairs += [("unlike", texts["repeats"], other), ("empty", "", other), ("same", other, other), ("short", "ab", "ab")]
    df = spark.createDataFrame(pairs, "name string, a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = {r["name"]: r["x"] for r in df.select("name", near.alias("x")).collect()}
    for name, a, b in pairs:
        x, y = spans(a), spans(b)
        exact = 2 * (x & y).total() / max(x.total() + y.total(), 1) if a != b else 1.0
        assert abs(got[name] - exact) < 0.2, (name, got[name], exact)


def test_fingerprints(spark, odd):
    a, b = "the quick brown fox jumps over the lazy dog " * 9, "the quick brown fox jumps over the lazy cat " * 9
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    assert fingerprints.common_extension(x, 0, y, 0) == len(os.path.commonprefix([a, b]))
    assert x.span(0, 44) == x.span(44, 88) and x.span(0, 44) != x.span(1, 45)
    own = odd.select("text", fingerprints.fingerprint(F.col("text")).alias("f"))
    assert own.select("f").distinct().count() == len({t or "" for t in ODD})
    alike = own.select(fingerprints.likeness(F.col("f"), F.col("f")).alias("x")).agg(F.min("x")).first()[0]
    assert alike == 1.0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = [None, "", "one two", "ONE  two", " ".join(base), " ".join(base)]
    for _ in range(120):  # a group of near copies, some altered too much to be linked
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sets = [set(near_duplicates.shingles(t, 5).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    got = near_duplicates.components(docs, "id").orderBy("id").collect()
    assert [r["component_id"] for r in got] == expected
    assert [r["kept"] for r in got] == [i == x for i, x in enumerate(expected)]


def test_repeated_keys_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (2, text + " more"), (3, None), (3, "z only"), (4, ""), (4, ""), (None, text), (None, "else")]
    docs = spark.createDataFrame(rows, "id long, text string")
    got = near_duplicates.components(docs, "id").collect()
    assert sorted(((r["id"] or 0, r["component_id"] or 0, r["kept"]) for r in got)) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True)
    ]
    assert near_duplicates.components(docs.limit(0), "id").count() == 0


def test_boilerplate_goes_by_host(spark):
    pages = [("a.org", f"menu\nown {i}\n menu ") for i in range(20)] + [("b.org", f"menu\nown {i}") for i in range(3)] + [(None, None), ("a.org", "")]
    pages += [("c.org", f"own {i}" + "\nmenu" * (i < 2)) for i in range(9)]
    df = spark.createDataFrame(pages, "host string, text string")
    got = line_dedup.drop_boilerplate(df, F.col("host"), line_dedup.text_lines(F.col("text"))).collect()
    assert len(got) == len(pages)
    assert {r["text"] for r in got if r["host"] == "a.org"} == {f"own {i}" for i in range(20)} | {""}
    assert {r["text"] for r in got if r["host"] == "b.org"} == {f"own {i}" for i in range(3)}
    assert {r["n_dropped"] for r in got if r["host"] == "c.org"} == {0}
    assert [(r["text"], r["n_lines"]) for r in got if r["host"] is None] == [(None, 0)]


def test_copies_of_a_page_are_not_boilerplate(spark):
    clean = "\n".join(" ".join(f"word{7 * i + j}" for j in range(12)) for i in range(4))
    texts = [clean] * 20 + ["menu\n" + " ".join(f"own{i}x{j}" for j in range(12)) for i in range(40)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    lines = corpus_pipeline.drop_boilerplate_lines(spark, docs, "")
    assert {r["text"] for r in lines.where("doc_id < 20").collect()} == {clean}
    assert lines.where("text LIKE '%menu%'").isEmpty()
    kept = corpus_pipeline.drop_near_duplicates(spark, lines, "")
    assert [r["text"] for r in kept.where("doc_id < 20").collect()] == [clean] and kept.count() == 41


def test_lines_on_a_few_percent_of_a_source_go(spark):
    texts = [f"own {i}" + "\nnotice" * (i % 40 == 0) + "\nrare" * (i % 250 == 1) for i in range(1000)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_boilerplate_lines(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: t.replace("\nnotice", "") for i, t in enumerate(texts)}


def test_html_lines(spark):
    html = "<head><title>t</title></head><p>A &amp;lt; <b>b</b></p><script>x('</p>')</script><li> c<li>d<!-- e -->"
    got = spark.createDataFrame([(html,)], "html string").select(line_dedup.html_lines(F.col("html"))).first()[0]
    assert got == ["A &lt; b", "c", "d"]


def test_mixing_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randrange(40)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, source string, words int")
    mixed = mixing.mix(df, F.col("words").cast("long"), "source", "id")
    again = mixing.mix(df.repartition(5), F.col("words").cast("long"), "source", "id")
    assert mixed.exceptAll(again).isEmpty()
    per = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(per) == 4 and all(abs(r["taken"] - r["target"]) <= 1 and r["most"] <= 2 for r in per)
    clashing = df.select(F.col("id").alias("copies"), F.col("source").alias("target"), F.col("words").alias("size"))
    renamed = mixing.mix(clashing, F.col("size").cast("long"), "target", "copies")
    assert sorted(r["copies"] for r in renamed.collect()) == sorted(r["copies"] for r in mixed.collect())
    assert mixing.mix(df.limit(0), F.col("words").cast("long"), "source", "id").count() == 0


def test_budget_is_fitted_to_the_word():
    lengths, counts = np.array([3, 50, 700, 20_000]), np.array([9, 7, 5, 4])
    for budget in (0, 3, 47, 1_400, 61_234):
        taken = mixing.fit_budget(lengths, counts, budget)
        best = max(s for s in (3 * a + 50 * b + 700 * c + 20_000 * d for a in range(10) for b in range(8) for c in range(6) for d in range(5)) if s <= budget)
        assert (taken <= counts).all() and best - (taken * lengths).sum() in range(0, 50)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-9, 9, (40, 1, 6)) * 40 + rng.integers(-3, 3, (40, 30, 6))]).reshape(-1, 6).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [1.0, None]), (5002, [float("nan")])]
    df = spark.createDataFrame(rows, "id long, v array<double>").withColumn("v", vector_search.scaled(F.col("v"), 1))
    got = vector_search.top_k(df.where("id % 50 = 0"), df, 7, "id", "v").collect()
    expected = []
    for q in range(0, 1200, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:7]
        expected += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_far_groups_are_ruled_out_and_results_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 40)
    met, search = [], vector_search._search
    monkeypatch.setattr(vector_search, "_search", lambda *args: met.append(len(args[3])) or search(*args))
    rng = np.random.default_rng(6)
    vectors = np.repeat(900 * np.eye(4, 8), 300, axis=0) + rng.integers(-4, 4, (1200, 8)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "score long, v array<double>")  # the key's name is also a result's
    got = vector_search.top_k(df.where("score % 5 = 0"), df, 6, "score", "v").toDF("query_id", "rank", "id", "score").collect()
    expected = []
    for q in range(0, 1200, 5):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:6]
        expected += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(met) < 6 * 30 / 2  # of the pairs of 6 groups of queries and 30 of candidates
    assert vector_search.top_k(df.limit(0), df, 6, "score", "v").count() == 0
    assert vector_search.top_k(df, df.limit(0), 6, "score", "v").count() == 0


def test_quality_on_held_out_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    model = quality.learn(docs, labels.where(~held), "doc_id", "quality")
    scored = docs.join(labels.where(held), "doc_id").select("quality", quality.quality(F.col("text"), model).alias("score"))
    assert scored.select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    empty = quality.fit([], [])
    assert odd_scores(spark, empty) == [0.5, 0.5]


def odd_scores(spark, model):
    rows = spark.createDataFrame([(None,), ("",)], "text string")
    return [r[0] for r in rows.select(quality.quality(F.col("text"), model)).collect()]


def test_languages_on_held_out_rows(spark, data_dir, odd):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    held = F.col("doc_id") % 4 == 0
    profiles = language_id.learn_profiles(docs.where(~held))
    right = docs.where(held).select((language_id.language(F.col("text"), profiles)["lang"] == F.col("lang")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97
    got = odd.orderBy("doc_id").select(language_id.language(F.col("text"), profiles)["lang"]).collect()
    assert [r[0] for r in got[:4]] == ["und"] * 4


def test_copies_count_once_in_language_profiles(spark):
    texts = [("en", f"the and of {chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(200)] + [(f"x{i}", f"only text {i}") for i in range(8)]
    df = spark.createDataFrame(texts, "lang string, text string")
    copies = df.where("lang LIKE 'x%' OR text = 'the and of aa'").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000))))
    profiles = language_id.learn_profiles(df.unionByName(copies.drop("copy")))
    assert profiles.languages == ("en", *(f"x{i}" for i in range(8)))
    assert profiles == language_id.learn_profiles(df)


def test_many_languages_have_more_n_grams_than_16_bits_can_number():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 20_000)]  # made-up languages with letters of their own
    grams = tuple(tuple(letters[50 * i : 50 * i + 50]) + tuple(a + b for a in letters[50 * i : 50 * i + 18] for b in letters[50 * i : 50 * i + 18]) for i in range(400))
    profiles = language_id.Profiles(tuple(f"l{i:03}" for i in range(400)), grams)
    identifier = language_id.Identifier(profiles)
    assert len({g for own in grams for g in own}) > 1 << 16
    assert [identifier.identify("".join(letters[50 * i : 50 * i + 12]))[0] for i in (0, 7, 399)] == ["l000", "l007", "l399"]


def test_words_encode_as_the_tokenizer_does():
    raw = Path(vocabulary("word_bpe_49k.json")).read_bytes()
    encoder, whole = token_files.WordEncoder(raw), Tokenizer.from_str(raw.decode())
    for text in ("Größe!! ŒUVRES, naïve... it's 'S! don'!t", "İstanbul ŉa ΣΑΣ. ½. ﬁ. )... a<|endoftext|>b.!", "the. the. The, thE! \x85a. Ⅷ,"):
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
