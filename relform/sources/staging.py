"""Staging table I/O: typed staging rows from workbooks, Parquet write and scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from relform.operators.ordering import sequential_ids


class MissingTableError(FileNotFoundError):
    """A table location that must exist does not."""


def typed_staging(
    text_rows: DataFrame,
    schema: T.StructType,
    nan_text_columns: tuple[str, ...],
) -> DataFrame:
    """Cast decoded text columns to the staging schema.

    Integer columns parse with ``try_cast`` (a cell that is not a whole
    number becomes NULL rather than failing the job).  Missing cells of
    ``nan_text_columns`` become the text ``nan``, as a spreadsheet reader
    renders a missing value in a mixed column.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.name in nan_text_columns:
            c = F.coalesce(c, F.lit("nan"))
        if not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return text_rows.select(*out)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing whatever was there."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType | None = None, *, files_schema: str | None = None
) -> DataFrame:
    """Read a Parquet table; a missing location raises :class:`MissingTableError`.

    Columns that ``schema`` declares come first, cast to its types; any others follow as they are.
    With ``files_schema``, the columns that the files have, a folder without files reads as empty.
    """
    try:
        reader = spark.read.schema(files_schema) if files_schema else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(path) from exc
        raise
    if schema is not None:
        others = [c for c in df.columns if c not in schema.names]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *others)
    return df


def with_source_order(
    df: DataFrame, order: tuple[str, ...], out_col: str = "src_ord"
) -> DataFrame:
    """Add a unique bigint that sorts like ``order``.

    Numbered in parallel by :func:`relform.operators.ordering.sequential_ids`,
    so no bit packing limits how many files or rows per file there may be;
    rows that tie on ``order`` get consecutive values in either order.
    """
    return sequential_ids(df, list(order), out_col)


def scan_staging(
    spark: SparkSession,
    path: str,
    order: tuple[str, str] = ("src_file", "src_row"),
    schema: T.StructType | None = None,
) -> DataFrame:
    """All staged rows plus ``src_ord``, an explicit source-order column."""
    return with_source_order(read_parquet(spark, path, schema), order)
