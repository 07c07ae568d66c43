"""Periodic runs: stretches of words that repeat with a fixed period.

Two words match at a lag if they are equal and that many words apart. A text is read once. Each
word's earlier occurrences start or continue matches at their lags, and a lag whose matches end
after filling a whole period gives a run at once. A run has at least ``SHORTEST`` words, so half as
many match in a row; words are therefore looked up with those that follow, and only lags that can
grow into a run become active.

While a lag has matches, longer ones need not start: a run of theirs that lies within those matches
has the shorter period too. When matches end, longer lags are looked up again and followed back to
where they began. So constant or periodic texts take time in proportion to their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that a run has at least, besides two whole periods.
SHORTEST = 12
_ROW = SHORTEST // 2  # matches in a row that any run has

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) | 1 for k in range(_ROW)], np.uint64)


def _repeated_places(words: np.ndarray) -> list[int]:
    """Places whose next ``_ROW`` words occur elsewhere too, in order.

    Places are found by a hash. A false one does no harm, since words are compared later.
    """
    last = len(words) - _ROW + 1
    if last < 2:
        return []
    mixed = words.astype(np.uint64)
    hashes = sum((mixed[k : k + last] * f for k, f in enumerate(_FACTORS)), np.zeros(last, np.uint64))
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(np.isin(hashes, again)).tolist() if len(again) else []


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period.

    A run can't be extended on either side, and its period is the smallest that it has.
    """
    first_places: dict[bytes, int] = {}
    numbers = list(map(first_places.setdefault, words, range(len(words))))
    array = np.array(numbers, np.int32)
    places = _repeated_places(array)
    if not places:
        return []
    raw, width = array.tobytes(), array.itemsize
    seen: dict[bytes, list[int]] = {}
    active: dict[int, int] = {}  # lag: place of its first match
    found: dict[tuple[int, int], int] = {}  # (start, length): period

    def end(lag: int, stop: int) -> None:
        start = active.pop(lag) - lag
        length = stop - start
        if length >= max(SHORTEST, 2 * lag):
            found[start, length] = min(lag, found.get((start, length), lag))

    before = -2
    for place in places:
        new = place + _ROW - 1
        if place == before + 1:
            over = [lag for lag in active if numbers[new] != numbers[new - lag]]
        else:
            over = list(active)
        for lag in over:
            end(lag, before + _ROW)
        shortest = min(active, default=len(numbers))
        earlier = seen.setdefault(raw[place * width : (place + _ROW) * width], [])
        for other in reversed(earlier):
            lag = place - other
            if lag >= shortest and not over:
                break
            if lag in active:
                continue
            start = place
            while start > lag and numbers[start - 1] == numbers[start - 1 - lag]:
                start -= 1
            # A longer lag must fill its first period, or it would only be carried along in vain.
            if lag < shortest or start < place and raw[start * width : (start + lag) * width] == raw[(start - lag) * width : start * width]:
                active[lag] = start
                shortest = min(lag, shortest)
        earlier.append(place)
        before = place
    for lag in list(active):
        end(lag, before + _ROW)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats, joined by single spaces; each first period stays."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int32)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()])


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` (array of start, length and period, in words) and ``collapsed`` for each text.

    Words are separated by spaces, tabs and line breaks (ASCII). NULL and blank texts have no run and
    an empty ``collapsed``. Each text is worked on as a whole, in memory in proportion to its length.
    """

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def of(texts: pa.Array) -> pa.Array:
        begins, runs, kept = [0], [], []
        for t in texts:
            words = (t.as_py() or "").encode("utf-8", "surrogatepass").split()
            own = find_runs(words)
            runs += own
            begins.append(len(runs))
            kept.append(collapse(words, own))
        parts = list(zip(*runs, strict=True)) or [()] * 3
        spans = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), spans)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return of(text)
