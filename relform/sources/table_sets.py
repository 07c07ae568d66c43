"""Sets of tables that change as a whole.

A set's folder holds ``data``, with a folder for each write, and ``versions``, a small table with
a row per version that says which files make up each table. A write adds its files first and its
version last. That last step adds one file, so readers see the whole new version or the whole old
one, and a failed write leaves the old one as it was.

Appending writes only the added rows; the new version names the earlier files too. Files of
earlier versions stay, for readers that still use them, until the folder's owner deletes them. One
job at a time may write to a set.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.session import SMALL_READS, bounded_tasks
from relform.sources.staging import MissingTableError, read_parquet, write_parquet

# Table writes of one set that run at the same time.
_WRITERS = 6
_VERSION = "version long, tables map<string, array<string>>"


def _latest(spark: SparkSession, folder: str) -> tuple[int, dict[str, list[str]]]:
    """Number and files of the newest version; 0 and none before the first."""
    try:
        versions = read_parquet(spark, f"{folder}/versions", files_schema=_VERSION)
    except MissingTableError:
        return 0, {}
    row = versions.orderBy(F.col("version").desc()).first()
    return (row["version"], row["tables"]) if row else (0, {})


def _publish(
    tables: Mapping[str, DataFrame], folder: str, number: int, earlier: Mapping[str, list[str]]
) -> dict[str, DataFrame]:
    """Write tables, then a version that has ``earlier`` files and theirs."""
    spark = next(iter(tables.values())).sparkSession
    run = f"data/{uuid.uuid4().hex}"
    with bounded_tasks(spark, SMALL_READS), ThreadPoolExecutor(max_workers=min(len(tables), _WRITERS)) as pool:
        for done in [pool.submit(write_parquet, df, f"{folder}/{run}/{name}") for name, df in tables.items()]:
            done.result()
    files = dict(earlier) | {name: [*earlier.get(name, []), f"{run}/{name}"] for name in tables}
    version = spark.createDataFrame([(number, files)], _VERSION)
    version.coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return read_table_set(spark, folder)


def write_table_set(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace the whole set at ``folder`` by ``tables``, and read it back.

    The writes are submitted together from a few threads, so small tables share the cluster with
    large ones instead of queueing behind them. Any failed write raises.
    """
    folder = folder.rstrip("/")
    number, _ = _latest(next(iter(tables.values())).sparkSession, folder)
    return _publish(tables, folder, number + 1, {})


def append_table_set(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Add rows to several tables of the set at once, and read the set back.

    Columns are matched by name and take the types that the set's table has. A table that is new to
    the set is added to it.
    """
    folder = folder.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    number, files = _latest(spark, folder)
    before = read_table_set(spark, folder) if files else {}
    typed = {
        name: df.select(*[F.col(f.name).cast(f.dataType) for f in before[name].schema.fields]) if name in before else df
        for name, df in tables.items()
    }
    return _publish(typed, folder, number + 1, files)


def read_table_set(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the newest version; without one, :class:`MissingTableError`."""
    folder = folder.rstrip("/")
    number, files = _latest(spark, folder)
    if not number:
        raise MissingTableError(folder)
    return {name: spark.read.parquet(*[f"{folder}/{path}" for path in paths]) for name, paths in files.items()}
