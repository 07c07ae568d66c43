"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime, give the hash of any span by one
subtraction. So two spans are compared in constant time, and the longest common extension of two
places is found by binary search. A fingerprint holds the hash of the whole text and a sketch of
the hashes of all its short and long spans, so that fingerprints of similar texts are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spans whose hashes the sketch samples: short ones tell brief texts apart, long ones the rest.
SPANS = (3, 16)
#: Cells of the sketch; the likeness of two fingerprints has a standard error of about 0.06.
CELLS = 64

_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_000_003, 911_382_323)
_SHIFT, _ONE = np.uint64(31), np.uint64(1)
_WIDTH = 10 + 16 + 4 * CELLS


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for x below 2**62."""
    x = (x & _PRIME) + (x >> _SHIFT)
    return np.where(x >= _PRIME, x - _PRIME, x)


class _Powers:
    """Powers of a base and of its inverse, grown to the longest text seen."""

    def __init__(self, base: int):
        self._steps = base, pow(base, -1, int(_PRIME))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            by = [np.uint64(pow(step, size, int(_PRIME))) for step in self._steps]
            self.up = np.concatenate([self.up, _reduce(self.up * by[0])])
            self.down = np.concatenate([self.down, _reduce(self.down * by[1])])


_POWERS = [_Powers(b) for b in _BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text, by code point."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + _ONE
        self.size = len(points)
        self.prefixes = []
        for powers in _POWERS:
            powers.reach(self.size + 1)
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(_reduce(points * powers.up[: self.size]), out=sums[1:])
            self.prefixes.append(_reduce(sums))

    def spans(self, length: int) -> np.ndarray:
        """The hash of each span of a length, by its first code point; none if the text is shorter."""
        last = max(self.size - length + 1, 0)
        sums, down = self.prefixes[0], _POWERS[0].down
        return _reduce(_reduce(sums[length : length + last] + _PRIME - sums[:last]) * down[:last])

    def span(self, first: int, last: int) -> tuple[int, ...]:
        """The hash of the code points from ``first`` up to, not including, ``last``."""
        prime = int(_PRIME)
        return tuple(
            (int(sums[last]) - int(sums[first])) * int(powers.down[first]) % prime
            for sums, powers in zip(self.prefixes, _POWERS, strict=True)
        )

    def whole(self) -> int:
        high, low = self.span(0, self.size)
        return high << 31 | low


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points agree from place i of one text and place j of another."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


#: The first value of each cell; a cell is a range of 32-bit values.
_EDGES = (np.arange(CELLS, dtype=np.uint64) * np.uint64((1 << 32) // CELLS)).astype(np.uint32)
_NOTHING = np.uint64(1 << 32)


def _repeats(values: np.ndarray) -> np.ndarray:
    """A value of its own for each repeat in sorted ``values``, sorted, by its number.

    So a sketch also tells how often a span occurs, as it must for texts that repeat a lot.
    """
    at = np.flatnonzero(values[1:] == values[:-1]) + 1
    places = np.arange(len(at), dtype=np.int64)
    starts = np.append(True, at[1:] != at[:-1] + 1)[: len(at)]
    number = (places - np.maximum.accumulate(np.where(starts, places, 0)) + 1).astype(np.uint64)
    mixed = (values[at] + (number << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return np.sort(((mixed ^ (mixed >> _SHIFT)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32))


def _least(values: np.ndarray) -> np.ndarray:
    """The least of the sorted values in each cell; ``_NOTHING`` in an empty one."""
    first = np.searchsorted(values, _EDGES)
    ends = np.append(first[1:], len(values))
    return np.where(first < ends, np.append(values, np.uint32(0))[first].astype(np.uint64), _NOTHING)


def fingerprint_text(hashes: PrefixHashes) -> str:
    """Length, whole hash and sketch in hexadecimal, always of the same width."""
    spans = np.concatenate([hashes.spans(k) + np.uint64(k << 32) for k in SPANS])
    mixed = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    mixed = np.sort((mixed * np.uint64(0x85EBCA6B)).astype(np.uint32))
    least = np.minimum(_least(mixed), _least(_repeats(mixed)))
    # 0xFFFF marks an empty cell.
    short = (least.astype(np.uint32) * np.uint32(0xC2B2AE35) >> np.uint32(16)) % np.uint32(0xFFFF)
    cells = np.where(least < _NOTHING, short, 0xFFFF)
    return f"{hashes.size:010x}{hashes.whole():016x}" + cells.astype(">u2").tobytes().hex()


def _likeness(a: list[str | None], b: list[str | None]) -> np.ndarray:
    blank = "0" * _WIDTH
    raw = [np.frombuffer(bytes.fromhex("".join(x or blank for x in s)), np.uint8).reshape(-1, _WIDTH // 2) for s in (a, b)]
    left, right = (x[:, 13:].copy().view(">u2") for x in raw)
    filled = (left != 0xFFFF) | (right != 0xFFFF)
    share = ((left == right) & filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1)
    same = (raw[0][:, :13] == raw[1][:, :13]).all(axis=1)
    return np.where(same, 1.0, 2 * share / (1 + share))


def fingerprint(text: Column) -> Column:
    """The fingerprint (string) of each whole text; a NULL text counts as empty.

    Equal texts have equal fingerprints.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(PrefixHashes(t or "")) for t in texts.to_pylist()], pa.string())

    return of(text)


def compare_texts(left: Column, right: Column) -> Column:
    """Fingerprints of two texts, and how many code points they share from their start.

    A struct of ``left`` and ``right`` (string) and ``common_prefix`` (long). The prefix hashes
    of each text are built once for both purposes. NULL texts count as empty.
    """

    @F.arrow_udf("struct<left string, right string, common_prefix long>")
    def both(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(lefts.to_pylist(), rights.to_pylist(), strict=True):
            x, y = PrefixHashes(a or ""), PrefixHashes(b or "")
            out.append((fingerprint_text(x), fingerprint_text(y), common_extension(x, 0, y, 0)))
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.int64())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["left", "right", "common_prefix"])

    return both(left, right)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: about the share of spans in common.

    1 for equal texts. NULL where either fingerprint is NULL.
    """

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_likeness(a.to_pylist(), b.to_pylist()), pa.float64())

    return F.when(left.isNotNull() & right.isNotNull(), of(left, right))
