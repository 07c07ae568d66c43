"""One summary row per crash, kept up to date while deliveries stream in.

A streaming aggregate holds the summary of every crash in Spark's state store, so a batch reads its
own rows and the state of the crashes that they touch, never earlier rows. Every part of a summary
is a minimum, a maximum or a count: the order of arrival and the division into batches don't matter.

Each batch writes the crashes it changed to a folder named after its number. If a stopped batch runs
again, it has the same number and the same rows, and replaces that folder. The summary's readers take
each crash from the latest batch that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.crash_model import SOURCE_ORDER
from relform.operators.ordering import task_count
from relform.plans.normalize import cleaned
from relform.plans.reports import delivery, named_delivery
from relform.sources.staging import read_parquet, write_parquet

#: Taken from a crash's first row in source order, NULLs included.
FIRST_ROW_COLUMNS = ("state", "crash_year", "crash_month", "road_type", "speed_limit")

#: Session settings while a batch runs. RocksDB keeps state on disk, so it may outgrow memory. A task sorts
#: the rows that it reads by crash, and staged files take many times their size then, so it reads few of them.
_BATCH_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def summarize_crashes(staged: DataFrame) -> DataFrame:
    """The summary of each crash, from a table or a stream of staged rows.

    ``n_persons`` counts all rows. Ages that are NULL or negative are left out of ``youngest`` and
    ``oldest``. ``last_delivery`` is the latest YYYY-MM folder of a source file. A crash with many
    rows, such as the placeholder 0, is summed up where its rows are read.
    """
    age = F.when(F.col("age") >= 0, F.col("age"))
    summed = staged.groupBy("crash_id").agg(
        F.min(F.struct(*SOURCE_ORDER, *FIRST_ROW_COLUMNS)).alias("first"),
        F.count(F.lit(1)).alias("n_persons"),
        F.min(age).alias("youngest"),
        F.max(age).alias("oldest"),
        F.max(delivery(F.col("src_file"))).alias("last"),
    )
    others = ("n_persons", "youngest", "oldest")
    raw = summed.select("crash_id", *[f"first.{c}" for c in FIRST_ROW_COLUMNS], *others, "last")
    return raw.select(
        "crash_id",
        *[cleaned(c).alias(c) for c in FIRST_ROW_COLUMNS],
        *others,
        named_delivery(F.col("last")).alias("last_delivery"),
    )


def follow_staging(spark: SparkSession, path: str, *, files_per_batch: int = 1000) -> DataFrame:
    """The staging table at ``path`` as a stream of its files, those that arrive later included."""
    columns = read_parquet(spark, path).schema
    folder, name = path.rstrip("/").rsplit("/", 1)
    # Spark streams a plain path only if it is a folder; as a pattern it may also be a single file.
    return spark.readStream.schema(columns).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/{{{name}}}")


def _write_batch(changed: DataFrame, batch: int, folder: str) -> None:
    write_parquet(changed, f"{folder}/changed/batch={batch}")


def update_summary(staged: DataFrame, folder: str) -> DataFrame:
    """Bring the summary at ``folder`` up to date with the stream ``staged``, and read it.

    Works through all rows that have arrived since the last call, then stops; run it on a schedule
    or after each delivery. ``folder`` also holds the stream's progress and state, so it must be on
    storage that all executors share, and only one job at a time may update it. The number of state
    partitions is that of ``spark.sql.shuffle.partitions`` at the first call.
    """
    spark, folder = staged.sparkSession, folder.rstrip("/")
    before = {name: spark.conf.get(name) for name in _BATCH_CONF}
    for name, value in _BATCH_CONF.items():
        spark.conf.set(name, value)
    try:
        query = (
            summarize_crashes(staged).writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch: _write_batch(changed, batch, folder))
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return read_summary(spark, folder)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The latest summary row of every crash; ``MissingTableError`` before the first batch."""
    changed = read_parquet(spark, f"{folder.rstrip('/')}/changed")
    columns = [c for c in changed.columns if c != "batch"]
    dealt = changed.repartition(task_count(spark, changed.count()), "crash_id")
    latest = dealt.groupBy("crash_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return latest.select("row.*")
