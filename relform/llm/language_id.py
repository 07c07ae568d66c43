"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A text's own most frequent
n-grams are compared with each profile by the out-of-place distance: the sum of how far each
n-gram's rank is from its rank in the profile. The nearest language wins.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation as PUNCTUATION

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from relform.llm.pair_merging import PieceCache

#: N-grams of up to this many letters, word edges included.
LONGEST = 3
#: N-grams in a profile.
PROFILE = 400
#: About this many distinct texts of each language are read to learn its profile.
TEXTS_PER_LANGUAGE = 500
UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}+")


def bare(token: str) -> str:
    """A token in lower case, without the punctuation around it."""
    return token.strip(PUNCTUATION).lower()


def ngrams(token: str) -> list[str]:
    """The n-grams of a bare token's runs of letters, with a space at word edges."""
    out = []
    for word in (token,) if token.isalpha() else _LETTERS.findall(token):
        padded = f" {word} "
        out += word
        out += [padded[i : i + n] for n in range(2, LONGEST + 1) for i in range(len(padded) - n + 1)]
    return out


@dataclass(frozen=True)
class Profiles:
    """Languages in code-point order, and the ranked n-grams of each."""

    languages: tuple[str, ...]
    grams: tuple[tuple[str, ...], ...]


def learn_profiles(df: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Learn a profile per language from the rows whose language is given.

    Reads a sample of about ``TEXTS_PER_LANGUAGE`` distinct texts per language, chosen by a hash of
    the text, so the same texts give the same profiles, however often each occurs. Ties of frequency go to the smaller n-gram.
    Only the profiles, ``PROFILE`` n-grams per language, reach the driver.
    """
    rows = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counted = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {r["lang"]: r["texts"] for r in counted.collect()}
    if not sizes:
        return Profiles((), ())
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TEXTS_PER_LANGUAGE / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        cached = PieceCache(ngrams, 100_000)
        for batch in batches:
            for t, k in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                own = found.setdefault(k, Counter())
                for token, times in Counter(map(bare, t.split())).items():
                    for gram in cached[token]:
                        own[gram] += times
        for k, own in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([k] * len(own), pa.string()),
                "gram": pa.array(list(own), pa.string()), "n": pa.array(list(own.values()), pa.int64()),
            })

    counts = rows.where(drawn).distinct().mapInArrow(count, "lang string, gram string, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).collect()
    languages = tuple(sorted({r["lang"] for r in top}))
    by = {k: [r for r in top if r["lang"] == k] for k in languages}
    return Profiles(languages, tuple(tuple(r["gram"] for r in sorted(by[k], key=lambda r: r["rank"])) for k in languages))


class Identifier:
    """Scores texts against profiles. N-grams in no profile are equally far from all, so they are left out."""

    def __init__(self, profiles: Profiles):
        self._languages = profiles.languages
        known = sorted({g for grams in profiles.grams for g in grams})
        self._number = {g: i for i, g in enumerate(known)}
        self._ranks = np.full((len(profiles.grams), len(known)), PROFILE, np.int32)
        for row, grams in zip(self._ranks, profiles.grams, strict=True):
            row[[self._number[g] for g in grams]] = np.arange(len(grams))
        self._tokens = PieceCache(self._token)

    def _token(self, token: str) -> bytes:
        word = bare(token)
        if word != token:
            return self._tokens[word]
        return array("I", [n for n in map(self._number.get, ngrams(word)) if n is not None]).tobytes()

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 to 1; ties go to the smaller language code."""
        numbers = np.frombuffer(b"".join(map(self._tokens.__getitem__, (text or "").split())), np.uint32)
        if not len(numbers):
            if not self._languages or not _LETTERS.search(text or ""):
                return UNDETERMINED, 0.0
            return self._languages[0], 0.0
        counts = np.bincount(numbers, minlength=len(self._number))
        top = np.argsort(-counts, kind="stable")[: min(PROFILE, np.count_nonzero(counts))]
        distances = np.abs(self._ranks[:, top] - np.arange(len(top))).sum(axis=1)
        best = int(distances.argmin())
        return self._languages[best], 1 - float(distances[best]) / (PROFILE * len(top))


def language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    ``lang`` is a learned language, or ``und`` for NULL and for texts without a letter.
    """

    @F.arrow_udf("struct<lang string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        identifier = _identifier(profiles)
        found = [identifier.identify(t) for t in texts.to_pylist()]
        columns = [pa.array([x[i] for x in found], kind) for i, kind in ((0, pa.string()), (1, pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return identify(text)


_KNOWN: dict[Profiles, Identifier] = {}


def _identifier(profiles: Profiles) -> Identifier:
    """The worker's identifier for these profiles, kept between tasks with its cache."""
    if profiles not in _KNOWN:
        _KNOWN.clear()
        _KNOWN[profiles] = Identifier(profiles)
    return _KNOWN[profiles]
