"""Token counts by byte-pair merging, without producing token ids.

A text is cut into pieces as a byte-level tokenizer does. Within a piece, the adjacent pair
of lowest rank is merged until none is left, so its token count is its number of bytes less
the number of merges. Equal pieces are merged once per worker.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.llm.pair_merging import PieceCache, merge_pairs

#: How byte-level vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class TokenCounter:
    """Counts tokens by the merges of a byte-level vocabulary file (JSON)."""

    def __init__(self, raw: bytes):
        spec = json.loads(raw)
        letters = byte_letters()
        word = lambda s: bytes(letters[c] for c in s)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._ranks = {(word(a), word(b)): i for i, (a, b) in enumerate(pairs)}
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._bytes = [bytes([b]) for b in range(256)]
        self._counts = PieceCache(self._piece)

    def _piece(self, piece: str) -> int:
        symbols = [self._bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return len(symbols) - merge_pairs(symbols, self._ranks.get)

    def count(self, text: str) -> int:
        """Tokens of the text. A special token's string counts as that one token."""
        parts = [text]
        if self._special and self._special.search(text):
            parts = self._special.split(text)
        count = self._counts.__getitem__
        return len(parts) - 1 + sum(sum(map(count, self._pieces(p))) for p in parts)


@lru_cache(maxsize=2)
def _counter(raw: bytes) -> TokenCounter:
    return TokenCounter(raw)


def token_count(text: Column, vocabulary: str, df: DataFrame) -> Column:
    """Number of tokens (long) of a text column; NULL and empty texts have none.

    ``vocabulary`` is the path of a byte-level vocabulary in JSON, read once by the driver
    and broadcast: its size does not depend on the data.
    """
    shared = df.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(df: DataFrame, vocabulary: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every other column stays as it is, but for columns that already have one of these names,
    which are replaced. NULL and empty texts have 0 bytes and 0 tokens.
    """
    counted = df.withColumn("n_tokens", token_count(F.col(text), vocabulary, df))
    return counted.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
