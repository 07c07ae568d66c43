"""The corpus operators applied to whole tables, each a function of (spark, data folder).

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabularies are read
from the folder that TOKENIZER_DIR names unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm import (
    byte_bpe, exact_duplicates, language_id, line_dedup, mixing, near_duplicates, quality, token_counts, token_files, vector_search,
)
from relform.session import scratch_path

#: Texts that score lower are predicted to be of bad quality.
GOOD_SCORE = 0.7
#: Tokens that a training window holds.
WINDOW_TOKENS = 512


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(key: Column) -> Column:
    """A fixed quarter of all documents that no model is learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model of the labelled documents not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.learn(docs, labels.where(~held_out(F.col("doc_id"))), "doc_id", "quality")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it overflows a training window."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), WINDOW_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of each vector whose id 20 divides."""
    vectors = table(spark, folder, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding"), 64).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20, "vec_id", "vector")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates by four-word shingles."""
    return near_duplicates.components(table(spark, folder, "documents"), "doc_id", width=4)


def drop_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible text without the lines that a tenth of its site's pages share."""
    pages = table(spark, folder, "pages").withColumn("host", F.lower(F.try_parse_url("url", F.lit("HOST"))))
    kept = line_dedup.drop_boilerplate(pages, F.col("host"), line_dedup.html_lines(F.col("html")))
    return kept.select("page_id", "host", "text", "n_lines", "n_dropped")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from profiles of the documents not held out."""
    docs = table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records, and describe what reading them gives."""
    files = scratch_path(spark, "token-records")
    token_files.write_records(table(spark, folder, "documents"), files, vocabulary("word_bpe_49k.json"), end_id=1, key="doc_id")
    records = token_files.scan_records(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    start = (F.col("before") + F.col("start_in_file")).alias("start")
    return records.join(token_files.file_starts(spark, files), "file").select(F.col("key").alias("doc_id"), start, "n_tokens", "ids_crc32")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, by its source's target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    mixed = mixing.mix(docs, F.col("size"), "source", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    listed = F.concat_ws(",", F.col("tokens.ids").cast("array<string>"))
    return docs.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def mark_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of equal texts stays (the latest), for every document."""
    whole = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", "text", F.sha2(whole, 256).alias("text_sha256"))
    marked = exact_duplicates.mark_duplicates(docs, "doc_id", largest=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
