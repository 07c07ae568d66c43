"""Byte-level BPE encoding and decoding of whole texts.

Token boundaries are found without a regular expression. Each code point becomes a symbol
(letter, number, white space, ...), each symbol is a function from scanner state to scanner
state, and functions compose associatively. So the state before every code point of a batch
comes from a scan over arrays: within blocks first, then over the blocks' totals. The slices
between boundaries are merged by rank, once per distinct slice, and the byte offset of each
token is kept beside its id, so that any token range can be decoded by itself.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.llm.pair_merging import PieceCache, merge_pairs

#: Code points scanned together; a longer text is scanned as a whole.
BATCH_CHARS = 250_000
#: Rows of an Arrow batch worked on at a time, to bound the arrays in between.
ROWS = 500
#: Pieces whose ids a worker remembers; about 250 bytes each.
PIECES = 200_000
#: Bytes up to which a piece is merged by plain search, which is faster there than a heap.
SHORT_PIECE = 64
_BLOCK = 256

# Symbols. SHORT and LONG are apostrophes before a contraction's one or two letters ('s, 're);
# LAST_SPACE and LAST_BREAK are white space right before something else; GAP is other white
# space; END stands between two texts.
LETTER, NUMBER, OTHER, SHORT, LONG, LAST_SPACE, LAST_BREAK, GAP, END = range(9)
# States: FRESH starts a new token in any case; IN_* is a run of that class; JOIN is a single
# space that belongs to the next token; ONE_LEFT and TWO_LEFT are inside a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_GAP, JOIN, ONE_LEFT, TWO_LEFT = range(8)
_STATES = 8
_ENTERS = {
    LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
    LAST_SPACE: JOIN, LAST_BREAK: FRESH, GAP: IN_GAP, END: FRESH,
}
_CONTINUES = {
    (IN_LETTERS, LETTER): IN_LETTERS, (IN_NUMBERS, NUMBER): IN_NUMBERS, (IN_GAP, GAP): IN_GAP,
    (JOIN, LETTER): IN_LETTERS, (JOIN, NUMBER): IN_NUMBERS,
    (ONE_LEFT, LETTER): FRESH, (TWO_LEFT, LETTER): ONE_LEFT,
} | {(state, symbol): IN_OTHERS for state in (IN_OTHERS, JOIN) for symbol in (OTHER, SHORT, LONG)}


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions.

    Returns (own, results, products, starts): ``own[symbol]`` is the symbol's function,
    ``results[f, s]`` the state that f leads to from s, ``products[f, symbol]`` is f followed
    by the symbol's function, and ``starts[s, symbol]`` says whether a token begins.
    """
    step = [tuple(_CONTINUES.get((s, c), _ENTERS[c]) for s in range(_STATES)) for c in range(END + 1)]
    known = list(dict.fromkeys(step))
    number, rows = {f: i for i, f in enumerate(known)}, []
    for f in known:  # grows while it is read
        row = []
        for g in step:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(known)
                known.append(both)
            row.append(number[both])
        rows.append(row)
    starts = np.array([[(s, c) not in _CONTINUES for c in range(END + 1)] for s in range(_STATES)])
    own = np.array([number[f] for f in step], np.uint16)
    return own, np.array(known, np.uint8), np.array(rows, np.uint16), starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The symbol of each code point: LETTER, NUMBER, GAP (white space) or OTHER."""
    out = np.full(0x110000, OTHER, np.uint8)
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0xFFFD  # surrogates are no characters
    every = points.tobytes().decode("utf-32-le")  # built at once: a string for each would take 100 MB
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (GAP, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            out[run.start() : run.end()] = kind
    return out


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbols of a batch; ``ends`` are the places between its texts."""
    out = _classes()[points]
    out[ends] = END
    follower = np.append(out[1:], END)
    last = (out == GAP) & (follower != GAP) & (follower != END)
    out[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BREAK)
    marks = np.flatnonzero(points == 0x27)
    marks = marks[(marks < len(points) - 1) & (out[marks] == OTHER)]
    one = points[marks + 1]
    two = points[np.minimum(marks + 2, len(points) - 1)]
    code = {c: ord(c) for c in "stmdrevl"}
    out[marks[np.isin(one, [code[c] for c in "stmd"])]] = SHORT
    pairs = ((one == code["r"]) | (one == code["v"])) & (two == code["e"]) | (one == code["l"]) & (two == code["l"])
    out[marks[pairs]] = LONG
    return out


def token_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ascending places where a piece, or the gap between two texts, begins."""
    own, results, products, starts = _functions()
    symbols = _symbols(points, ends)
    blocks = -(-len(symbols) // _BLOCK)
    padded = np.full(blocks * _BLOCK, END, np.uint8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T)
    flat, width = products.ravel(), products.shape[1]
    scanned = np.empty((_BLOCK, blocks), np.uint16)  # composition from the block's start
    scanned[0] = own[columns[0]]
    for i in range(1, _BLOCK):
        np.take(flat, scanned[i - 1].astype(np.int32) * width + columns[i], out=scanned[i])
    enter, state = np.empty(blocks, np.uint8), FRESH
    for b, f in enumerate(scanned[-1].tolist()):
        enter[b] = state
        state = results[f, state]
    before = np.empty((_BLOCK, blocks), np.uint8)
    before[0] = enter
    before[1:] = results.ravel()[scanned[:-1].astype(np.int32) * _STATES + enter]
    begins = starts.ravel()[before.astype(np.int16) * (END + 1) + columns]
    return np.flatnonzero(begins.T.ravel()[: len(symbols)])


def split_texts(texts: list[str]) -> Iterator[list[str]]:
    """The pieces of each text, in order."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= BATCH_CHARS):
            size += len(texts[last]) + 1
            last += 1
        joined = "\n".join(texts[first:last]) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts[first:last]]) - 1
        begins = token_starts(points, ends)
        cuts = np.searchsorted(begins, ends)  # the gap after each text begins there
        places, low = begins.tolist(), 0
        for high in cuts.tolist():
            yield [joined[a:b] for a, b in zip(places[low:high], places[low + 1 : high + 1], strict=True)]
            low = high + 1
        first = last


class ByteBpe:
    """Encodes and decodes by a rank file: a base64 token and its rank on each line."""

    def __init__(self, raw: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}
        self._rank = ranks
        self._bytes = [bytes([b]) for b in range(256)]
        self._ids = PieceCache(self._piece, PIECES)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array([len(t) for t in tokens], np.int32)

    def _piece(self, piece: str) -> bytes:
        """The piece's ids as 32-bit integers; in this form they take little memory and join fast."""
        data = piece.encode("utf-8", "surrogatepass")
        if (whole := self._rank.get(data)) is not None:
            return np.int32(whole).tobytes()
        symbols = [self._bytes[b] for b in data]
        if len(data) <= SHORT_PIECE:
            self._merge_short(symbols)
        else:
            merge_pairs(symbols, lambda pair: self._rank.get(pair[0] + pair[1]))
        return array("i", [self._rank[s] for s in symbols if s is not None]).tobytes()

    def _merge_short(self, symbols: list[bytes]) -> None:
        """Merge adjacent symbols in place, lowest rank first and leftmost among equals."""
        rank, none = self._rank.get, len(self._tokens)
        ranks = [rank(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            symbols[i] += symbols.pop(i + 1)
            ranks.pop(i)
            if i < len(ranks):
                ranks[i] = rank(symbols[i] + symbols[i + 1], none)
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + symbols[i], none)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the byte offset of each token in its text, and where texts begin."""
        ids, begins, find = [], [0], self._ids.__getitem__
        for pieces in split_texts(texts):
            ids.append(np.frombuffer(b"".join(map(find, pieces)), np.int32))
            begins.append(begins[-1] + len(ids[-1]))
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        begins = np.array(begins, np.int32)
        ends = np.concatenate([[0], np.cumsum(self._lengths[flat], dtype=np.int64)])
        offsets = ends[:-1] - np.repeat(ends[begins[:-1]], np.diff(begins))
        return flat, offsets.astype(np.int32), begins

    def decode(self, ids: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> pa.Array:
        """Bytes of each text, from ids and token offsets; the inverse of ``encode``.

        A text may hold any token range of an encoded one: offsets count from its first token.
        """
        data = self._tokens.take(pa.array(ids))
        last = np.maximum(begins[1:] - 1, 0)
        sizes = np.zeros(len(begins) - 1, np.int64)
        full = np.diff(begins) > 0
        sizes[full] = offsets[last[full]] + self._lengths[ids[last[full]]] - offsets[begins[:-1][full]]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        if ends[-1] != self._lengths[ids].sum():
            raise ValueError("Token offsets do not belong to these ids")
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), data.buffers()[2]])


@lru_cache(maxsize=1)
def _codec(raw: bytes) -> ByteBpe:
    """The worker's codec. What earlier operators remembered in this worker goes."""
    PieceCache.clear_all()
    return ByteBpe(raw)


def encode(df: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``tokens``: a struct of ``ids`` and ``offsets`` (both array<int>) and
    ``decoded``, the bytes (binary) that the ids decode to, for each text.

    ``ranks`` is the path of a rank file, read by the driver and broadcast; its size does not
    depend on the data. Special tokens' strings are ordinary text. NULL and empty texts have
    empty arrays. An earlier column named ``tokens`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    # One function for both directions, so that a task needs one Python worker with one cache.
    @F.arrow_udf("struct<ids array<int>, offsets array<int>, decoded binary>")
    def tokens(texts: pa.Array) -> pa.Array:
        parts = []
        for first in range(0, max(len(texts), 1), ROWS):
            codec = _codec(shared.value)
            ids, offsets, begins = codec.encode([t or "" for t in texts.slice(first, ROWS).to_pylist()])
            lists = [pa.ListArray.from_arrays(pa.array(begins), pa.array(x)) for x in (ids, offsets)]
            parts.append(pa.StructArray.from_arrays([*lists, codec.decode(ids, offsets, begins)], ["ids", "offsets", "decoded"]))
        return pa.concat_arrays(parts)

    return df.withColumn("tokens", tokens(F.col(text)))


def encode_checked(df: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array<int>) and ``exact``: whether they decode to the very bytes of the text.

    As :func:`encode`, but each text is decoded and compared where it is encoded, so neither offsets
    nor decoded bytes leave the worker. Earlier columns of the two names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    @F.arrow_udf("struct<ids array<int>, exact boolean>")
    def tokens(texts: pa.Array) -> pa.Array:
        parts = []
        for first in range(0, max(len(texts), 1), ROWS):
            own = pc.fill_null(texts.slice(first, ROWS), "")
            codec = _codec(shared.value)
            ids, offsets, begins = codec.encode(own.to_pylist())
            exact = pc.equal(codec.decode(ids, offsets, begins), own.cast(pa.binary()))
            lists = pa.ListArray.from_arrays(pa.array(begins), pa.array(ids))
            parts.append(pa.StructArray.from_arrays([lists, exact], ["ids", "exact"]))
        return pa.concat_arrays(parts)

    found = df.withColumn("__tokens", tokens(F.col(text)))
    return found.withColumns({"ids": F.col("__tokens.ids"), "exact": F.col("__tokens.exact")}).drop("__tokens")


def decode(ids: Column, offsets: Column, ranks: str, df: DataFrame) -> Column:
    """The bytes (binary) that the ids and offsets of an encoded text stand for."""
    shared = df.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    @F.arrow_udf("binary")
    def data(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        parts = []
        for first in range(0, max(len(ids), 1), ROWS):
            own = [x.slice(first, ROWS) for x in (ids, offsets)]
            begins = np.concatenate([[0], np.cumsum(own[0].value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            parts.append(_codec(shared.value).decode(*(np.asarray(x.flatten(), np.int32) for x in own), begins))
        return pa.concat_arrays(parts)

    return data(ids, offsets)
