"""Byte-pair merging of one short piece of text, shared by counting and encoding."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from heapq import heapify, heappop, heappush
from weakref import WeakValueDictionary

import pyarrow as pa

#: Pieces remembered by a worker before its cache starts anew.
CACHE_SIZE = 1_000_000


class PieceCache(dict):
    """Results by piece of text. It empties itself when full, which changes no result."""

    _all: WeakValueDictionary[int, PieceCache] = WeakValueDictionary()

    def __init__(self, compute: Callable[[str], Hashable], size: int = CACHE_SIZE):
        super().__init__()
        self._compute, self._size = compute, size
        self._all[id(self)] = self

    @classmethod
    def clear_all(cls, but: PieceCache | None = None) -> None:
        """Empty every other cache of this process and give free memory back.

        For a worker that goes on with another operator, or that may stay idle while others work.
        """
        for cache in list(cls._all.values()):
            if cache is not but:
                cache.clear()
        pa.default_memory_pool().release_unused()

    def __missing__(self, piece: str):
        if len(self) >= self._size:
            self.clear()
        self[piece] = out = self._compute(piece)
        return out


def merge_pairs(symbols: list[bytes], rank: Callable[[tuple[bytes, bytes]], int | None]) -> int:
    """Merge adjacent symbols in place, lowest rank first and leftmost among equals.

    The symbols form a linked list; a heap holds the ranked pairs, with entries whose
    symbols have changed skipped when popped. Symbols merged into their left neighbour
    become None. Returns the number of merges, in O(n log n) for n symbols.
    """
    n = len(symbols)
    heap = [(r, i, i + 1) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
    if not heap:
        return 0
    heapify(heap)
    after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
    while heap:
        r, i, j = heappop(heap)
        left, right = symbols[i], symbols[j] if j < n else None
        if left is None or right is None or after[i] != j or rank((left, right)) != r:
            continue
        symbols[i], symbols[j] = left + right, None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank((symbols[i], symbols[k]))) is not None:
                heappush(heap, (r, i, k))
        if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
            heappush(heap, (r, h, i))
    return merges
