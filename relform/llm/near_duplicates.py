"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of word shingles have a Jaccard similarity of at least
a threshold. Documents with equal sets form a class, of which one member goes on. MinHash bands
bring candidates together; their signatures are compared in batches, and a pair is given up once
the posterior probability that it reaches the threshold falls below a chosen miss probability.
What survives is checked on the full sets, and links are joined into components.

No group is expanded into all its pairs. In each round a bucket compares its members with one of
them only, and only members of other components; what those rounds leave apart is then compared
in full, component against component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.llm.pair_merging import PieceCache
from relform.session import lean_steps

#: Signature: BANDS x ROWS hash values. A pair at similarity 0.8 shares no band with probability 3e-6.
BANDS, ROWS = 32, 5
#: Signature values compared before each pruning decision.
BATCH = 32
#: Probability of giving up a pair that reaches the threshold.
MISS = 1e-6
#: Rounds in which a bucket compares its members with one of them.
STAR_ROUNDS = 2
#: Members of a bucket that are compared in one group at most, about; two such blocks meet at a time.
BLOCK = 2048

_SIZE = BANDS * ROWS
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, _SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FAR = np.uint64(32)

_word_hashes = PieceCache(xxhash.xxh3_64_intdigest, 200_000)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes, ascending, of a text's runs of ``width`` words.

    Words are separated by ASCII white space and compared without regard to the case of A to Z.
    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ out >> _FAR) * _STEP + hashes[i : i + len(out)]
    return np.unique((out ^ out >> _FAR) * _STEP)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set that is not empty, as 32-bit values."""
    least = np.full(_SIZE, np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[None, part : part + 1024] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> _FAR).astype(np.uint32)


@lru_cache(maxsize=8)
def least_matches(compared: int, threshold: float) -> int:
    """Matches among so many compared values below which a pair is given up.

    With a uniform prior, the probability that a pair with m of n matches reaches similarity t
    is that of at most m successes in n + 1 trials of chance t.
    """
    chance, n = 0.0, compared + 1
    for m in range(compared + 1):
        chance += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= MISS:
            return m
    return compared


def agreement(threshold: float):
    """A function of two signature columns: matching values, or NULL for pairs given up early."""

    @F.arrow_udf("int")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, _SIZE) for x in (left, right))
        alive, matches = np.arange(len(a)), np.zeros(len(a), np.int32)
        for first in range(0, _SIZE, BATCH):
            part = slice(first, first + BATCH)
            matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1, dtype=np.int32)
            alive = alive[matches[alive] >= least_matches(min(first + BATCH, _SIZE), threshold)]
        gone = np.ones(len(a), bool)
        gone[alive] = False
        return pa.array(matches, pa.int32(), mask=gone)

    return compare


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, set_id, bands, signature) per document; the last three are NULL for empty sets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        PieceCache.clear_all(but=_word_hashes)
        for batch in batches:
            sizes, sets, bands, signatures = [], [], [], []
            for text in batch["text"].to_pylist():
                hashes = shingles(text, width)
                sizes.append(len(hashes))
                if not len(hashes):
                    sets.append(None), bands.append(None), signatures.append(None)
                    continue
                values = signature(hashes)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in values.reshape(BANDS, ROWS).T:
                    keys = (keys ^ keys >> _FAR) * _STEP + column
                sets.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                bands.append(((keys ^ keys >> _FAR) * _STEP).view(np.int64))
                signatures.append(values.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["id", "n", "set_id", "bands", "signature"],
            )
        PieceCache.clear_all()

    return docs.mapInArrow(sketch, "id long, n long, set_id binary, bands array<long>, signature binary")


def _shingle_sets(width: int):
    @F.arrow_udf("array<long>")
    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([shingles(t, width).view(np.int64) for t in texts.to_pylist()], pa.list_(pa.int64()))
        PieceCache.clear_all()

    return sets


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of each bucket's chosen member with its members in other components."""
    member = F.struct("id", "part", "n")
    chosen = members.groupBy("bucket").agg(
        F.min_by(member, F.xxhash64("id", F.lit(turn))).alias("b"), F.min("part").alias("low"), F.max("part").alias("high")
    )
    return members.join(chosen.where("low < high"), "bucket").where("part <> b.part").select(member.alias("a"), "b")


def _link_block(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the parts of one bucket, or of two blocks of it, as (low, high) parts.

    A pair that shares several buckets is compared in that of its first shared band only.
    """
    sizes, common, part, block = (rows[c].to_numpy() for c in ("n", "common", "part", "block"))
    values = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
    shingles, starts = rows["shingles"].combine_chunks().flatten().to_numpy(), np.cumsum(sizes) - sizes
    band = (values == values[0]).all(axis=(0, 2)).argmax()  # the first that all members share
    apart, found = len(np.unique(block)) > 1, set()
    labels, counts = np.unique(part, return_counts=True)
    largest = labels[counts.argmax()]  # its members are only met from the other side
    turn = np.where(part == largest, np.iinfo(np.int64).max, part)
    for i in np.flatnonzero(part != largest).tolist():
        able = similar(sizes[i], sizes, np.minimum(common[i], common), percent)
        others = np.flatnonzero(able & (turn > turn[i]) & ((block != block[i]) if apart else True))
        matches = np.zeros(len(others), np.int32)
        for first in range(0, _SIZE, BATCH):
            batch = slice(first, first + BATCH)
            matches += (values.reshape(-1, _SIZE)[others, batch] == values[i].ravel()[batch]).sum(axis=1, dtype=np.int32)
            alive = matches >= least_matches(min(first + BATCH, _SIZE), percent / 100)
            others, matches = others[alive], matches[alive]
        others = others[(values[others] == values[i]).all(axis=2).argmax(axis=1) == band]
        if len(others):
            own = np.sort(shingles[starts[i] : starts[i] + sizes[i]])
            theirs = np.concatenate([shingles[starts[j] : starts[j] + sizes[j]] for j in others])
            held = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            both = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            linked = part[others[similar(sizes[i], sizes[others], both, percent)]]
            found |= {(min(int(part[i]), p), max(int(part[i]), p)) for p in linked.tolist()}
    return pa.table({"low": pa.array([x for x, _ in found], pa.int64()), "high": pa.array([x for _, x in found], pa.int64())})


def _open_links(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link that is left between a bucket's members in different components.

    Two sets can only share shingles that more than one document has. Members altered in many
    places have few of those, which settles most of them before any comparison. The others are
    compared in blocks of about ``BLOCK`` members.
    """
    is_open = lambda df: df.join(df.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high").select("bucket", "size"), "bucket")
    left = is_open(members).drop("size").checkpoint()
    holders = sets.join(left.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    alone = holders.groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("df")).where("df = 1")
    own = alone.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    known = left.join(own, "id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")
    able = is_open(known.where(similar(F.col("n"), F.col("common"), F.col("common"), percent)).checkpoint())

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("x"), F.greatest("block", other).alias("y")))
    placed = able.withColumn("blocks", blocks).withColumn("block", block).withColumn("at", F.explode(meetings))
    full = placed.join(signatures, "id").join(sets, "id")
    return full.groupBy("bucket", "at").applyInArrow(lambda rows: _link_block(rows, percent), "low long, high long").distinct()


def _roots(parents: DataFrame) -> DataFrame:
    """(part, root) for a forest given as (part, parent) with every parent smaller, by pointer jumping."""
    roots = parents.select("part", F.col("parent").alias("root"))
    while True:
        above = roots.select(F.col("part").alias("root"), F.col("root").alias("higher"))
        jumped = roots.join(above, "root", "left").select(
            "part", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")
        ).checkpoint()
        roots = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return roots


def _merge(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel (id, n, part) so that parts joined by ``links`` (low < high) get their smallest label."""
    while not links.isEmpty():
        roots = _roots(links.groupBy("high").agg(F.min("low").alias("parent")).withColumnRenamed("high", "part").checkpoint())
        parts = parts.join(roots, "part", "left").select("id", "n", F.coalesce("root", "part").alias("part")).checkpoint()
        for end in ("low", "high"):
            links = links.join(roots.withColumnRenamed("part", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).where("low < high").distinct().checkpoint()
    return parts


def similar(size_a, size_b, shared, percent: int):
    """Whether two sets reach a similarity, in whole numbers; for columns and for arrays."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def components(docs: DataFrame, key: str, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate documents: (``key``, n_shingles, component_id, kept).

    ``component_id`` is the smallest key reachable over links of at least ``percent`` similarity;
    that document is the one kept. Documents without words, and NULL texts, are linked with
    nothing. ``width`` is the number of words in a shingle.

    Keys are longs. Rows that repeat a key are one document, with one row in the result; of
    different texts the first by code point counts. A row without a key is only linked with
    documents of equal shingles, and not kept if one of them has a key.
    """
    with lean_steps(docs.sparkSession):
        return _components(docs, key, text, width, percent)


def _components(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = _sketches(rows, width).checkpoint()
    if not sketches.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty():
        keyed = rows.where("id IS NOT NULL").groupBy("id").agg(F.min("text").alias("text"))
        rows = keyed.union(rows.where("id IS NULL")).checkpoint()
        sketches = _sketches(rows, width).checkpoint()
    full = sketches.where("n > 0")
    classes = full.groupBy("set_id").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    # Members of a class have equal signatures, so the first document's own row serves for all.
    firsts = full.join(classes.select("id"), "id", "left_semi").select("id", "n", "bands", "signature")

    bands = firsts.select("id", F.explode("bands").alias("bucket"))
    busy = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    buckets = bands.join(busy, "bucket").checkpoint()
    met = buckets.select("id").distinct()
    signatures = firsts.join(met, "id", "left_semi").select("id", "signature").checkpoint()
    sets = rows.join(met, "id", "left_semi").select("id", _shingle_sets(width)("text").alias("shingles")).checkpoint()

    compare = agreement(percent / 100)
    side = lambda df, name, value: df.select(F.col("id").alias(name), F.col(value).alias(f"{name}_{value}"))
    parts = firsts.join(met, "id", "left_semi").select("id", "n", F.col("id").alias("part")).checkpoint()
    for turn in range(STAR_ROUNDS):
        pairs = _star_pairs(buckets.join(parts, "id"), turn)
        pairs = pairs.where(100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")).select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b"),
            F.least("a.part", "b.part").alias("low"), F.greatest("a.part", "b.part").alias("high"),
        ).distinct()
        alike = (
            pairs.join(side(signatures, "a", "signature"), "a").join(side(signatures, "b", "signature"), "b")
            .withColumn("matches", compare("a_signature", "b_signature")).where("matches IS NOT NULL")
        )
        # The likeliest link of each component; the others come up again.
        best = F.max_by(F.struct("a", "b", "low"), F.struct("matches", -F.col("a"), -F.col("b")))
        likely = alike.groupBy("high").agg(best.alias("best")).select("high", "best.*")
        shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
        links = (
            likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
            .where(similar(F.size("a_shingles"), F.size("b_shingles"), shared, percent))
            .select("low", "high").distinct()
        )
        parts = _merge(parts, links.checkpoint())
    parts = _merge(parts, _open_links(buckets.join(parts, "id"), signatures, sets, percent).checkpoint())

    of_class = classes.join(parts, "id", "left").select("set_id", F.coalesce("part", "id").alias("component_id"))
    # Empty sets have no class. Their ids, shorter than a class's digest, spread them over the join.
    found = sketches.select("id", "n", F.coalesce("set_id", F.unhex(F.hex("id"))).alias("set_id")).join(of_class, "set_id", "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
