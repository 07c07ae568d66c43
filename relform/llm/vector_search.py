"""Exact top-k search by inner product with two cover trees.

Both sides are indexed by a cover tree: a node's children cover its vectors within a smaller
radius. The search visits pairs of nodes together. The centres' product and the covering radii
bound every score of such a pair, and a pair that cannot reach the worst k-th score among its
queries is skipped.

The trees' top level spans the cluster: vectors are grouped around the nearest of a few pivots.
Each group of queries first searches the most promising group of candidates. The scores found
there rule out other groups before any of their vectors is sent, and whole branches after that.
Groups meet in blocks of bounded size, within which the lower levels are built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from relform.session import checkpoint_dir

#: Vectors of either side in a block, about.
BLOCK = 4096
#: Groups of either side at most. The driver holds their pivots, sizes and radii, and which pairs meet.
GROUPS = 256
#: Vectors from which each group's pivot is chosen.
DRAWN = 4
#: Nodes of at most this many vectors are not split.
LEAF = 64
#: The highest score that a long can hold, as a double.
LIMIT = float((1 << 63) - 1024)
#: A node's radius over that within which its children cover its vectors.
SHRINK = 1.3


@dataclass
class Node:
    """Vectors ``rows`` within ``radius`` of ``centre``; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    norm: float
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """The cover tree of some rows; vectors too far apart to group stay one leaf."""
    away = np.linalg.norm(vectors[rows] - vectors[centre], axis=1)
    node = Node(rows, vectors[centre], float(np.linalg.norm(vectors[centre])), float(away.max()))
    reach, most = node.radius / SHRINK, len(rows) // 8
    if len(rows) <= LEAF or reach == 0:
        return node
    groups, left = [(centre, rows[away <= reach])], rows[away > reach]
    while len(left) and len(groups) <= most:
        away = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1)
        groups.append((left[0], left[away <= reach]))
        left = left[away > reach]
    if not len(left):
        node.children = [cover_tree(vectors, part, first) for first, part in groups]
    return node


class TopK:
    """The k best candidates so far of each query: higher scores first, then smaller ids.

    Scores below a query's ``floor`` are not wanted.
    """

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor, queries = k, floor, len(floor)
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def least(self, rows: np.ndarray) -> np.ndarray:
        """The score that a further candidate of each query must reach."""
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.least(rows)
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, candidate = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if not len(query):
            return
        changed, query_at = np.unique(query, return_inverse=True)
        owner = np.concatenate([np.repeat(np.arange(len(changed)), self.k), query_at])
        score = np.concatenate([self.scores[rows[changed]].ravel(), scores[query, candidate]])
        found = np.concatenate([self.ids[rows[changed]].ravel(), ids[candidate]])
        order = np.lexsort((found, -score, owner))
        first = np.searchsorted(owner[order], np.arange(len(changed)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[rows[changed]], self.ids[rows[changed]] = score[best], found[best]


def dual_search(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> TopK:
    """The k best candidates of each query by inner product, from its floor on, its own id left out."""
    top = TopK(floor, k)
    if not len(queries) or not len(vectors):
        return top
    bound = lambda q, c: float(q.centre @ c.centre) + q.radius * c.norm + c.radius * q.norm + q.radius * c.radius
    slack = lambda q, c: 1e-9 * (q.norm + q.radius) * (c.norm + c.radius)
    roots = [cover_tree(x, np.arange(len(x)), 0) for x in (queries, vectors)]
    stack = [tuple(roots)]
    while stack:
        q, c = stack.pop()
        if bound(q, c) + slack(q, c) < top.least(q.rows).min():
            continue
        if not q.children and not c.children:
            scores = queries[q.rows] @ vectors[c.rows].T
            scores[query_ids[q.rows][:, None] == ids[c.rows]] = -np.inf
            top.add(q.rows, ids[c.rows], scores)
        elif c.children and (c.radius >= q.radius or not q.children):
            stack += sorted(((q, child) for child in c.children), key=lambda pair: bound(*pair))
        else:
            stack += [(child, c) for child in q.children]
    return top


def scaled(vector: Column, factor: int) -> Column:
    """Each component times a factor, rounded down, as doubles.

    NULL for a NULL vector and for one with a NULL or non-finite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: _floor(x.cast("double") * factor)))


def _floor(x: Column) -> Column:
    """The largest whole double up to x. Doubles beyond 2**52 are whole; floor() would make them longs."""
    return F.when(F.abs(x) < float(1 << 52), F.floor(x).cast("double")).otherwise(x)


def _matrix(vectors: pa.Array, width: int = 1) -> np.ndarray:
    """Lists of numbers as rows, padded with zeros to the longest, or to ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max([width, *sizes.tolist()])))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass
class Side:
    """Vectors (id, vector, group); each group lies within its radius of its pivot."""

    rows: DataFrame
    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray


def _grouped(vectors: DataFrame) -> Side:
    """Group (id, vector) around as many pivots as there are blocks, up to ``GROUPS``.

    Pivots come from ``DRAWN`` times as many vectors: each is the one furthest from those before.
    """
    wanted = min(GROUPS, ceil(vectors.count() / BLOCK))
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(DRAWN * wanted).select("vector").collect() if wanted > 1 else []
    drawn = _matrix(pa.array([r[0] for r in drawn] or [[0.0]], pa.list_(pa.float64())))
    chosen, away = [0], np.linalg.norm(drawn - drawn[0], axis=1)
    while len(chosen) < wanted and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(drawn - drawn[chosen[-1]], axis=1))
    pivots = drawn[chosen]

    @F.arrow_udf("group int, away double")
    def nearest(column: pa.Array) -> pa.Array:
        x = _matrix(column, pivots.shape[1])
        centres = np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))
        group = ((centres**2).sum(axis=1) - 2 * (x @ centres.T)).argmin(axis=1)
        away = np.linalg.norm(x - centres[group], axis=1)
        return pa.StructArray.from_arrays([pa.array(group, pa.int32()), pa.array(away, pa.float64())], ["group", "away"])

    placed = vectors.withColumn("place", nearest("vector")).select("id", "vector", "place.*")
    sizes, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for group, size, radius in placed.groupBy("group").agg(F.count(F.lit(1)), F.max("away")).collect():
        sizes[group], radii[group] = size, radius
    return Side(placed.drop("away"), pivots, sizes, radii)


def _search(asked: DataFrame, queries: Side, given: Side, pairs: np.ndarray, k: int) -> DataFrame:
    """The best candidates (query_id, found, score) of ``asked`` within pairs of groups, at most k for each block."""
    parts = [np.ceil(side.sizes / BLOCK).astype(int) for side in (queries, given)]
    rows = [(int(q), int(c), int(parts[0][q]), int(parts[1][c])) for q, c in pairs]
    meet = F.broadcast(asked.sparkSession.createDataFrame(rows, "q int, c int, q_parts int, c_parts int"))  # GROUPS ** 2 at most
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = [
        asked.withColumnRenamed("group", "q").join(meet, "q").select("id", "vector", "floor", F.lit(True).alias("asks"), "q", "c", own("q_parts").alias("i"), every("c_parts").alias("j")),
        given.rows.withColumnRenamed("group", "c").join(meet, "c").select("id", "vector", F.lit(0.0).alias("floor"), F.lit(False).alias("asks"), "q", "c", every("q_parts").alias("i"), own("c_parts").alias("j")),
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, asks, floor = (table[c].to_numpy() for c in ("id", "asks", "floor"))
        vectors = _matrix(table["vector"].combine_chunks())
        top = dual_search(vectors[asks], ids[asks], floor[asks], vectors[~asks], ids[~asks], k)
        query, place = np.nonzero(top.scores > -np.inf)
        scores = np.clip(top.scores[query, place], -LIMIT, LIMIT).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"query_id": ids[asks][query], "found": top.ids[query, place], "score": scores})

    return sides[0].union(sides[1]).groupBy("q", "c", "i", "j").applyInArrow(search, "query_id long, found long, score long")


def top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """Each query's k candidates of highest inner product: (query_id, rank, ``key``, score).

    Ties go to the smaller key; a query never finds its own key; with fewer candidates all are
    returned. Keys are unique longs, of any column name. ``vector`` is an array<double> of whole
    numbers; rows where it is NULL take no part, and shorter vectors count as padded with zeros.
    Scores beyond 2**53 are rounded as doubles and stop at the limits of a long.
    """
    checkpoint_dir(queries.sparkSession)
    asked, given = (
        _grouped(df.where(F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")))
        for df in (queries, candidates)
    )
    width = max(asked.pivots.shape[1], given.pivots.shape[1])
    a, b = (np.pad(side.pivots, ((0, 0), (0, width - side.pivots.shape[1]))) for side in (asked, given))
    product, far = a @ b.T, [np.linalg.norm(x, axis=1) for x in (a, b)]
    reach = [far[0] + asked.radii, far[1] + given.radii]
    bound = product + np.outer(asked.radii, reach[1]) + np.outer(far[0], given.radii) + 1e-9 * np.outer(*reach)
    open_pairs = np.outer(asked.sizes > 0, given.sizes > 0)

    likely = np.where(given.sizes > k, product, -np.inf).argmax(axis=1)
    first = np.zeros_like(open_pairs)
    first[np.arange(len(a)), likely] = True
    found = _search(asked.rows.withColumn("floor", F.lit(float("-inf"))), asked, given, np.argwhere(first & open_pairs), k)
    if (open_pairs & ~first).any():
        found = found.checkpoint()
        place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score")))
        kth = found.withColumn("place", place).where((F.col("place") == k) & (F.col("score") > -int(LIMIT)))
        floors = kth.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
        asking = asked.rows.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        least = np.full(len(a), -np.inf)
        for group, floor in asking.groupBy("group").agg(F.min("floor")).collect():
            least[group] = floor
        rest = open_pairs & ~first & ~(bound < least[:, None])
        if rest.any():
            found = found.union(_search(asking, asked, given, np.argwhere(rest), k))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")
