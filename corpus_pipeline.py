"""From raw documents to token ids for training, in five stages.

Each stage takes and returns the columns of ``documents`` (doc_id, text, lang, source, n_chars);
the last returns token ids. Between stages the table is written and read again, so that a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality
from relform.llm.queries import GOOD_SCORE, held_out, table, vocabulary
from relform.operators.sizes import broadcast_if_small
from relform.session import lean_steps, scratch_path

#: Lines in more than this share of a source's distinct texts are boilerplate. Lines above it stand in
#: texts that are otherwise unlike; of those in under half a percent, many come from near copies.
SOURCE_RATIO = 0.01


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.learn(docs, labels, "doc_id", "quality")
    return docs.where(quality.quality(F.col("text"), model) >= GOOD_SCORE)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that more than ``SOURCE_RATIO`` of a source's texts share; documents stay."""
    kept = line_dedup.drop_boilerplate(docs, F.col("source"), line_dedup.text_lines(F.col("text")), max_ratio=SOURCE_RATIO)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.components(docs, "doc_id").where("NOT kept").select("doc_id").checkpoint()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target size asks: never, once or twice."""
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), "source", "doc_id").where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and say whether its ids decode to the same text."""
    encoded = byte_bpe.encode_checked(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "ids", "exact")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the last stage's table."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        with lean_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
