"""End-to-end jobs: extract workbooks, normalize staging, reload a target, verify it.

Each job is a short sequence of Spark actions.  Intermediate results are
written as tables under the session's shared checkpoint folder, so a lost
executor recomputes from a written table rather than from the workbooks,
and what a check validated is exactly what gets loaded.  Failures raise;
nothing is swallowed.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.crash_model import (
    CRASH_MODEL,
    EXTRACT_SCHEMA,
    EXTRACT_TEXT_SCHEMA,
    HEADER_COLUMNS,
    NAN_TEXT_COLUMNS,
    REQUIRED_HEADERS,
    SOURCE_ORDER,
    TIME_HEADERS,
)
from relform.model import Model
from relform.operators.checks import gate_violations, narrow_to_target
from relform.plans.normalize import build_model
from relform.plans.reports import preview, snowflake_join, table_counts
from relform.session import scratch_path
from relform.sources.staging import read_parquet, typed_staging, write_parquet
from relform.sources.table_sets import write_table_set
from relform.sources.targets import (
    create_tables,
    qualified,
    read_tables,
    replace_tables,
    target_counts,
)
from relform.sources.workbooks import (
    files_with_issues,
    workbook_headers,
    workbook_rows,
    workbook_rows_and_headers,
)

log = logging.getLogger(__name__)

# How many header problems an error message quotes; the error carries the full set.
_QUOTED = 20


class HeaderError(ValueError):
    """Some workbook lacks a required header or carries one twice.

    ``problems`` has every such header as (src_file, header, issue).
    """

    def __init__(self, message: str, problems: DataFrame):
        super().__init__(message)
        self.problems = problems


class LoadRejected(RuntimeError):
    """The validation gate found violations; the target was not touched."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


# --------------------------------------------------------------------------- extract


def extracted_rows(files: DataFrame) -> DataFrame:
    """Typed staging rows decoded from a listing of workbook files (path, content).

    Missing speed-limit and time cells become the text ``nan``; integer
    columns parse from their cell text.  Lazy: nothing runs until an action.
    """
    text = workbook_rows(files, HEADER_COLUMNS, EXTRACT_TEXT_SCHEMA, TIME_HEADERS)
    return typed_staging(text, EXTRACT_SCHEMA, NAN_TEXT_COLUMNS)


def header_problems(files: DataFrame) -> DataFrame:
    """``(src_file, header, issue)`` for each required header a workbook lacks or repeats."""
    return files_with_issues(files, workbook_headers(files), REQUIRED_HEADERS)


def _extra_names(decoded: DataFrame) -> list[str]:
    """Columns beyond the declared ones; there are as many as distinct headers."""
    headers = decoded.where(F.col("header_position").isNotNull())
    return sorted(r[0] for r in headers.select(F.explode(F.map_keys("extra"))).distinct().collect())


def extract_schema(names: list[str]) -> T.StructType:
    """The staging layout with further text columns before the source position."""
    extra = [T.StructField(name, T.StringType()) for name in names]
    declared = EXTRACT_SCHEMA.fields
    return T.StructType(declared[: -len(SOURCE_ORDER)] + extra + declared[-len(SOURCE_ORDER) :])


@dataclass
class ExtractResult:
    staged_rows: int
    skipped: bool
    staging_path: str


def extract_workbooks(spark: SparkSession, files: DataFrame, staging_path: str) -> ExtractResult:
    """Decode every workbook into staged rows and replace the staging table with them.

    Each file is decoded once, into a scratch table holding both its header
    cells and its data rows.  A missing or repeated required header (or an
    unreadable file) fails the job before staging is touched.  When no
    workbook has a data row the write is skipped and the previous staging
    stays as it was.  Otherwise the staging table is replaced from the
    scratch table.
    """
    scratch = scratch_path(spark, "extract")
    write_parquet(workbook_rows_and_headers(files, HEADER_COLUMNS, EXTRACT_TEXT_SCHEMA, TIME_HEADERS), scratch)
    decoded = read_parquet(spark, scratch)
    headers = decoded.where(F.col("header_position").isNotNull()).select(
        "src_file", F.col("header_position").alias("position"), "header"
    )
    problems = files_with_issues(files.select("path"), headers, REQUIRED_HEADERS)
    if not problems.isEmpty():
        quoted = [tuple(r) for r in problems.orderBy("src_file", "header").limit(_QUOTED).collect()]
        raise HeaderError(f"workbooks with header problems, first {_QUOTED}: {quoted}", problems)
    names = _extra_names(decoded)
    cells = decoded.where(F.col("header_position").isNull())
    cells = cells.withColumns({name: F.element_at("extra", F.lit(name)) for name in names})
    rows = typed_staging(cells, extract_schema(names), NAN_TEXT_COLUMNS)
    n = rows.count()
    if n == 0:
        log.warning("no data rows in any workbook; staging at %s left as it was", staging_path)
        return ExtractResult(0, True, staging_path)
    write_parquet(rows, staging_path)
    log.info("staged %d rows at %s", n, staging_path)
    return ExtractResult(n, False, staging_path)


# ------------------------------------------------------------------------- normalize


def normalize_staging(staged: DataFrame, folder: str) -> DataFrame:
    """Clean staging, build the six model tables and write them as the table set at ``folder``.

    An earlier set is replaced as a whole, once all six tables are written.
    Returns ``(table_name, row_count)`` read back from the written tables.
    """
    model = build_model(staged)
    try:
        written = write_table_set(model.tables(), folder)
    finally:
        model.release()
    return table_counts(written)


# ------------------------------------------------------------------------------ load


@dataclass
class LoadResult:
    accepted: bool
    violations: DataFrame
    counts: DataFrame


def _existing_counts(spark: SparkSession, database: str, model: Model) -> DataFrame:
    frames = {}
    for name in model.load_order:
        if spark.catalog.tableExists(qualified(database, name)):
            spark.catalog.refreshTable(qualified(database, name))
            frames[name] = spark.table(qualified(database, name))
        else:
            frames[name] = spark.createDataFrame([], model.table(name).schema)
    return table_counts(frames)


def full_refresh(
    spark: SparkSession,
    built: Mapping[str, DataFrame],
    database: str,
    model: Model = CRASH_MODEL,
    *,
    raise_on_reject: bool = True,
) -> LoadResult:
    """Write the model tables to a scratch folder, then :func:`load_written` them."""
    written = write_table_set(built, scratch_path(spark, "load"))
    return load_written(spark, written, database, model, raise_on_reject=raise_on_reject)


def load_written(
    spark: SparkSession,
    written: Mapping[str, DataFrame],
    database: str,
    model: Model = CRASH_MODEL,
    *,
    raise_on_reject: bool = True,
) -> LoadResult:
    """Validate written model tables, then replace the target tables' contents with them.

    1. The gate runs every key, NULL, reference, length and range check; any
       violation rejects the load before the target is touched.
    2. Missing target tables are created. The new rows, narrowed to the target
       types, are written beside the old ones, parents first, and each target
       table is then switched to its new rows. Readers never see an empty table.
    3. The target is read back for its row counts.

    Rerunning after a stop anywhere in step 2 writes and switches again, so
    the final target is the same as after an uninterrupted run.
    """
    violations = gate_violations(written, model)
    # The gate's summary has at most a few rows per column of the model.
    found = [tuple(r) for r in violations.orderBy("table_name", "column_name", "check").collect()]
    if found:
        log.error("load rejected, target unchanged; violations: %s", found)
        if raise_on_reject:
            raise LoadRejected(f"load rejected, target unchanged; violations: {found}", violations)
        return LoadResult(False, violations, _existing_counts(spark, database, model))
    create_tables(spark, database, model)
    narrowed = {name: narrow_to_target(df, name, model) for name, df in written.items()}
    replace_tables(spark, narrowed, database, model)
    return LoadResult(True, violations, target_counts(spark, database, model))


@dataclass
class Verification:
    counts: DataFrame
    preview: DataFrame


def verify_tables(tables: Mapping[str, DataFrame], n: int = 10) -> Verification:
    """Row counts of the loaded tables and the ``n`` lowest-id joined person rows."""
    return Verification(table_counts(tables), preview(snowflake_join(tables), "per_id", n))


def report_verification(verification: Verification) -> None:
    """Log the counts and the preview; both are a few rows."""
    log.info("verified load: %s", [tuple(r) for r in verification.counts.collect()])
    log.info("first persons: %s", [tuple(r) for r in verification.preview.collect()])


def verify_load(spark: SparkSession, database: str, model: Model = CRASH_MODEL) -> Verification:
    """Read the target back: per-table row counts and the joined ten-row preview."""
    for name in model.load_order:
        spark.catalog.refreshTable(qualified(database, name))
    return verify_tables(read_tables(spark, database, model))


# ------------------------------------------------------------------------ whole run


@dataclass
class RunResult:
    status: str  # loaded, rejected or skipped
    counts: DataFrame
    violations: DataFrame | None = None


def refresh_from_workbooks(
    spark: SparkSession,
    files: DataFrame,
    staging_path: str,
    model_folder: str,
    database: str,
    model: Model = CRASH_MODEL,
    *,
    raise_on_reject: bool = True,
) -> RunResult:
    """Extract, normalize and load in sequence, stopping on an empty extract.

    Errors propagate.  With ``raise_on_reject`` false a rejected load is
    returned as status ``rejected`` with the target's unchanged counts.
    """
    extract = extract_workbooks(spark, files, staging_path)
    if extract.skipped:
        log.warning("extract found no data rows; normalize and load skipped")
        return RunResult("skipped", _existing_counts(spark, database, model))
    staged = read_parquet(spark, staging_path)
    built = build_model(staged)
    try:
        written = write_table_set(built.tables(), model_folder)
    finally:
        built.release()
    result = load_written(spark, written, database, model, raise_on_reject=raise_on_reject)
    status = "loaded" if result.accepted else "rejected"
    if result.accepted:
        report_verification(verify_load(spark, database, model))
    else:
        log.error("load rejected; target left unchanged")
    return RunResult(status, result.counts, None if result.accepted else result.violations)
