"""Token ids as length-delimited binary records, with an offset index beside them.

A record is framed as

    length of the payload (8 bytes) | its masked checksum (4) | payload | masked checksum (4) | newline

with little-endian numbers. The payload holds a flag byte (bytes per id, plus 128 where the key
is NULL), the document's key (8 bytes) and the ids. Records are written in ascending key order
by Spark's own file writer, so any storage that Spark can write to will do. The index, a Parquet
table, has the place of each record, for reads in another order than the written one.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relform.llm.pair_merging import PieceCache

#: Records in a file at most; files are read whole, so this bounds a reader's memory.
RECORDS_PER_FILE = 20_000
#: Words whose ids a worker remembers.
WORDS = 500_000
#: Marks taken off the end of a word; none of them ends a special token's string.
_MARKS = ".,;:!?#$%&*"
#: Words below this length, marks included, are few and frequent, so they are kept as written.
_SHORT = 7
#: Byte-level vocabularies write bytes that do not print as the code points from 256 on.
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: The first code point after the precomposed Latin letters.
_AFTER_LATIN = "\u0250"
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<Bq")
_NULL_KEY = 0x80
_RECORD = "file string, offset long, size long, key long, n_tokens long, start_in_file long"


class CorruptRecordError(ValueError):
    """A record's length or checksum does not fit its bytes."""


def masked(data: bytes | memoryview) -> int:
    """CRC-32, rotated and shifted so that a checksum of data holding checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray) -> bytes:
    """The record of one document, without the newline that the file writer adds."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    flags = width | (_NULL_KEY if key is None else 0)
    payload = _KEY.pack(flags, key or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def read_frame(content: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Key and ids (unsigned 32-bit) of the record at an offset, and where the next one begins."""
    if offset + _HEAD.size > len(content):
        raise CorruptRecordError(f"No whole record at {offset}")
    length, check = _HEAD.unpack_from(content, offset)
    first = offset + _HEAD.size
    if check != masked(content[offset : offset + 8]) or first + length + 5 > len(content):
        raise CorruptRecordError(f"Bad length at {offset}")
    payload = content[first : first + length]
    if masked(payload) != struct.unpack_from("<I", content, first + length)[0]:
        raise CorruptRecordError(f"Bad payload at {offset}")
    flags, key = _KEY.unpack_from(payload)
    ids = np.frombuffer(payload[_KEY.size :], f"<u{flags & ~_NULL_KEY}").astype("<u4")
    return None if flags & _NULL_KEY else key, ids, first + length + 5


class WordEncoder(PieceCache):
    """Ids, as bytes, of words under a vocabulary that drops white space.

    Long words are kept without marks at their end and, where case does not matter, in lower case.
    """

    def __init__(self, raw: bytes):
        super().__init__(self._word_ids, WORDS)
        self._tokenizer = Tokenizer.from_str(raw.decode())
        self._model = self._tokenizer.model
        self._folds_case = self._ids("A") == self._ids("a")
        if self._ids("a b.") != self._ids("a") + self._ids("b") + self._ids("."):
            raise ValueError("This vocabulary does not encode words one by one")
        self._by_bytes = self._folds_case and all(self._ids(w) == self._letter_ids(w) for w in ("word", "größe", "œuvres"))

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letter_ids(self, word: str) -> bytes:
        """Ids of lower-case Latin letters, which normalising and splitting would leave as they are."""
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        ids = [token.id for token in self._model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, word: str) -> bytes:
        plain = self._by_bytes and word.isalpha() and max(word) < _AFTER_LATIN and word == word.lower()
        return self._letter_ids(word) if plain else self._ids(word)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        # Marks after a letter are a piece of their own, unless the letter unfolds to end in a mark.
        if stem != word and normalize("NFC", stem[-1:].lower())[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
            if len(word) < _SHORT:
                self[word] = ids
            return ids
        if self._folds_case and word.isalpha() and max(word) < _AFTER_LATIN and word != (lower := word.lower()) and lower.isalpha():
            return self[lower]
        return super().__missing__(word)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@lru_cache(maxsize=2)
def _encoder(raw: bytes) -> WordEncoder:
    return WordEncoder(raw)


def write_records(df: DataFrame, folder: str, vocabulary: str, end_id: int, key: str, text: str = "text") -> None:
    """Write each text's ids, then ``end_id``, as records under ``folder`` with their index.

    ``vocabulary`` is the path of a tokenizer file (JSON) that drops white space; it is broadcast,
    and its size does not depend on the data. Special tokens' strings inside a text become those
    tokens; NULL and empty texts have the end id alone. Records are in ascending order of ``key``
    (a long, NULL first). The folder must not exist yet.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value), np.array([end_id], "<u4")
        for batch in batches:
            out = [
                frame(k, np.concatenate([encoder.encode(t or ""), end]))
                for k, t in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    # A cast to text keeps the bytes as they are; the text writer adds the newline.
    records = ordered.mapInArrow(frames, "record binary").select(F.col("record").cast("string"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", "\n").text(f"{folder}/records")
    scan_records(spark, folder).drop("ids").write.parquet(f"{folder}/index")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records as (file, offset, size, key, n_tokens, start_in_file, ids).

    ``ids`` are the document's token ids as little-endian unsigned 32-bit integers;
    ``start_in_file`` counts the ids before it in its file. A damaged record fails the job.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
                data, offset, start, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    key, ids, after = read_frame(data, offset)
                    rows.append((name, offset, after - offset, key, len(ids), start, ids.tobytes()))
                    offset, start = after, start + len(ids)
                    if len(rows) == 2000 or offset >= len(data):
                        columns = zip(schema.types, zip(*rows, strict=True), strict=True)
                        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for kind, c in columns], schema=schema)
                        rows = []

    long = pa.int64()
    schema = pa.schema({"file": pa.string(), "offset": long, "size": long, "key": long, "n_tokens": long, "start_in_file": long, "ids": pa.binary()})
    return _files(spark, folder).mapInArrow(parse, f"{_RECORD}, ids binary")


def pick_records(spark: SparkSession, folder: str, picks: DataFrame) -> DataFrame:
    """The records at chosen index rows (file, offset), as (file, offset, key, ids array<long>).

    For shuffled reads: give a sample or a seeded order of the index. Only those records are
    parsed. ``picks`` may name a record several times; it is then returned as often.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offsets, content in zip(batch["file"], batch["offsets"], batch["content"], strict=True):
                data = memoryview(content.as_buffer())
                got = [(o, *read_frame(data, o)[:2]) for o in offsets.as_py()]
                yield pa.RecordBatch.from_pydict({
                    "file": [name.as_py()] * len(got), "offset": [o for o, _, _ in got],
                    "key": pa.array([k for _, k, _ in got], pa.int64()),
                    "ids": pa.array([i.astype(np.int64) for _, _, i in got], pa.list_(pa.int64())),
                })

    by_file = picks.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    joined = _files(spark, folder).join(by_file, "file").select("file", "offsets", "content")
    return joined.mapInArrow(parse, "file string, offset long, key long, ids array<long>")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of ids before each file, as (file, before), from the index alone.

    Files sort by name as they were written. The running sum sees one row per file.
    """
    totals = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("long")
    order = W.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)")).rowsBetween(W.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
