"""Target sinks: typed catalog tables and JDBC databases, loaded in key order.

A target is a set of tables declared by a :class:`relform.model.Model`.
Catalog targets live in a Spark database (``CREATE TABLE ... USING
parquet``); JDBC targets in an external relational database reached with
options the caller passes.  Writes always go parents before children and
empties children before parents, so a database that enforces foreign keys
never sees an orphan.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.model import Model
from relform.plans.reports import table_counts
from relform.session import SMALL_READS, bounded_tasks


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_tables(spark: SparkSession, database: str, model: Model) -> None:
    """Create every model table in ``database`` unless it exists; existing tables keep their rows.

    The DDL comes from the model: declared integer widths, VARCHAR(n) text
    (Spark enforces the length on insert) and NOT NULL markers.
    """
    for name in model.load_order:
        spark.sql(model.table(name).ddl(qualified(database, name)))


def truncate_tables(spark: SparkSession, database: str, model: Model) -> None:
    """Empty the model's tables, children first; definitions and other tables stay."""
    for name in model.empty_order:
        spark.sql(f"TRUNCATE TABLE {qualified(database, name)}")


def read_tables(spark: SparkSession, database: str, model: Model) -> dict[str, DataFrame]:
    return {name: spark.table(qualified(database, name)) for name in model.load_order}


def target_counts(spark: SparkSession, database: str, model: Model) -> DataFrame:
    """``(table_name, row_count)`` of each target table, read back from the catalog."""
    for name in model.load_order:
        spark.catalog.refreshTable(qualified(database, name))
    return table_counts(read_tables(spark, database, model))


def append_in_order(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, model: Model
) -> None:
    """Append each table to the target table of the same name, parents before children.

    Columns are matched by name: the frame is projected onto the target's
    column list before ``insertInto``, which itself matches by position.
    """
    with bounded_tasks(spark, SMALL_READS):
        for name in model.load_order:
            if name not in tables:
                continue
            target_cols = model.table(name).column_names
            tables[name].select(*[F.col(c) for c in target_cols]).write.insertInto(
                qualified(database, name)
            )


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, model: Model
) -> None:
    """Give existing target tables new contents, without a time in which they are empty.

    The rows go to new tables of the same columns, parents first, where Spark enforces declared text
    lengths. When all are written, each target table is pointed at its new files. The old files stay
    for readers that began before; the database's owner may delete them later.
    """
    run = uuid.uuid4().hex
    base = spark.catalog.getDatabase(database).locationUri.rstrip("/").replace("'", "\\'")
    beside = {name: qualified(database, f"{name}_{run}") for name in model.load_order if name in tables}
    try:
        for name, table in beside.items():
            spark.sql(f"CREATE TABLE {table} LIKE {qualified(database, name)} LOCATION '{base}/load-{run}/{name}'")
            tables[name].select(*model.table(name).column_names).write.insertInto(table)
        for name in beside:
            spark.sql(f"ALTER TABLE {qualified(database, name)} SET LOCATION '{base}/load-{run}/{name}'")
            spark.catalog.refreshTable(qualified(database, name))
    finally:
        for table in beside.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")  # it has a location of its own, so its files stay


def jdbc_append(
    tables: Mapping[str, DataFrame],
    url: str,
    model: Model,
    properties: Mapping[str, str] | None = None,
    *,
    num_partitions: int = 8,
    batch_size: int = 10_000,
    table_prefix: str = "",
) -> None:
    """Append the model tables to an external database, parents before children.

    Each table is written by up to ``num_partitions`` parallel connections
    in batched inserts of ``batch_size`` rows; the tables are expected to
    exist with their keys and references declared in the database.
    """
    props = dict(properties or {})
    for name in model.load_order:
        if name not in tables:
            continue
        df = tables[name].select(*model.table(name).column_names)
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", f"{table_prefix}{name}")
            .option("numPartitions", str(num_partitions))
            .option("batchsize", str(batch_size))
            .options(**props)
            .mode("append")
            .save()
        )


def jdbc_counts(
    spark: SparkSession,
    url: str,
    model: Model,
    properties: Mapping[str, str] | None = None,
    table_prefix: str = "",
) -> DataFrame:
    """``(table_name, row_count)`` of each table in the database, counted by the database."""
    frames = []
    for name in model.load_order:
        counted = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", f"SELECT COUNT(*) AS row_count FROM {table_prefix}{name}")
            .options(**dict(properties or {}))
            .load()
        )
        frames.append(
            counted.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
