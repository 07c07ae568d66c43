"""Text quality by compression.

Two Zstandard dictionaries are trained, one from text labelled good and one from text labelled
bad. A text that resembles good text shrinks more with the good dictionary. The normalised
difference of the two compressed sizes, with how far the text shrinks at all (repetition) and
its length, goes through a logistic function fitted on further labelled rows, which makes it a
calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About this many labelled rows of each class are read by the driver to fit a classifier;
#: half train the dictionary, half calibrate the score.
ROWS_PER_CLASS = 2000
DICTIONARY_BYTES = 112 << 10
_LEVEL = 3


class Compressors:
    """Compressed-size features of a text under a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._sizes = []
        for raw in (good, bad):
            shared = zstd.ZstdCompressionDict(raw) if raw else None
            if shared:
                shared.precompute_compress(level=_LEVEL)
            self._sizes.append(zstd.ZstdCompressor(level=_LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False))

    def features(self, text: str | None) -> list[float]:
        data = (text or "").encode("utf-8", "surrogatepass")
        good, bad = (len(c.compress(data)) for c in self._sizes)
        apart = (bad - good) / max(good, bad)
        shrunk = np.log((min(good, bad) + 8) / (len(data) + 8))
        long = np.log(len(data) + 8) / 8
        return [1.0, apart, shrunk, long, apart * apart, apart * shrunk, apart * long, shrunk * shrunk, long * long]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the calibration's weights; its size does not depend on the data."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode("utf-8", "surrogatepass") for t in texts if t]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if samples else b""
    except zstd.ZstdError:  # too little text to train on: compress without a dictionary
        return b""


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    weights, ridge = np.zeros(x.shape[1]), 1e-2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(texts: list[str | None], good: list[bool]) -> QualityModel:
    """Fit on texts in a fixed order: the first half of each class trains its dictionary.

    Scores keep the share of good texts in the calibration rows. Without rows of both classes
    every score is that share (0.5 without any row).
    """
    by = {k: [t for t, g in zip(texts, good, strict=True) if g == k] for k in (True, False)}
    halves = {k: (v[: len(v) // 2], v[len(v) // 2 :]) for k, v in by.items()}
    dictionaries = [_dictionary(halves[k][0]) for k in (True, False)]
    features = Compressors(*dictionaries).features
    rows = [(features(t), k) for k in (True, False) for t in halves[k][1]]
    if not rows:
        return QualityModel(*dictionaries, (0.0,) * len(features("")))
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    return QualityModel(*dictionaries, tuple(_calibrate(x, y)))


def learn(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text") -> QualityModel:
    """Fit on a sample of the labelled documents: about ``ROWS_PER_CLASS`` rows of each class.

    ``labels`` has a row per labelled ``key`` with 1 for good in ``label``; other rows are
    ignored. The sample is chosen by a hash of the key, so the same tables give the same model.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).alias("good"))
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = lambda k: min(1.0, ROWS_PER_CLASS / max(sizes.get(k, 0), 1))
    limit = F.when(F.col("good") == 1, share(1)).otherwise(share(0)) * (1 << 20)
    drawn = known.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 20)) < limit)
    # The drawn labels are bounded by ROWS_PER_CLASS, so every task can hold them.
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key).collect()
    rows = sorted(rows, key=lambda r: (r[key] * 0x9E3779B97F4A7C15 % (1 << 64), r["text"] or "")) if rows else []
    return fit([r["text"] for r in rows], [r["good"] == 1 for r in rows])


_KNOWN: dict[QualityModel, Compressors] = {}


def quality(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1 for each whole text; higher: more like text labelled good.

    NULL texts score as empty ones.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[model] = Compressors(model.good, model.bad)
        features = _KNOWN[model].features
        if not len(texts):
            return pa.array([], pa.float64())
        x = np.array([features(t) for t in texts.to_pylist()]) @ np.array(model.weights)
        return pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))), pa.float64())

    return score(text)
