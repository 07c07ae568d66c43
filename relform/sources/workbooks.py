"""Distributed spreadsheet ingest: many landed workbooks decoded in parallel.

The landed files arrive as a listing with one row per file (path and
bytes, the layout of Spark's ``binaryFile`` source).  A workbook cannot be
split, so the work scales with the number of files.  Each task reads its
share of the landed files itself and hands them to
:mod:`relform.sources.workbook_cells` through ``mapInArrow`` (Arrow batches,
no per-row Python UDF), which gives rows back as it reads them.  Everything
after decoding -- typing, header checks, counts -- is plain DataFrame work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.sources import workbook_cells as wc

# Output rows per Arrow batch handed back to the JVM.
_BATCH_ROWS = 8192
# Workbooks per decoding task, used to size the spread of the listing.
FILES_PER_TASK = 8


def header_to_column(header: str, known: Mapping[str, str]) -> str:
    """Staging column name of a header: the declared name, else a snake_case form.

    Unknown headers are lower-cased, every run of characters other than
    letters and digits becomes one underscore, and leading or trailing
    underscores are removed (``Comments`` -> ``comments``).
    """
    if header in known:
        return known[header]
    return re.sub(r"[\W_]+", "_", header.lower()).strip("_")


def read_landed_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """List landed workbook files with Spark's binaryFile source (path, bytes, ...)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def spread_files(files: DataFrame) -> DataFrame:
    """Path and bytes of the files, in enough partitions to keep all cores decoding.

    Spark already spreads the files of a landed folder, so they are decoded where they are read.
    Only a table that holds many files' bytes in few row groups is dealt anew, by path.
    """
    listing = files.select(F.col("path").cast("string"), F.col("content"))
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    partitions = listing.rdd.getNumPartitions()
    if partitions >= parallelism:
        return listing
    n_files = listing.select("path").count()
    if partitions >= n_files:
        return listing
    n = min(n_files, max(parallelism, -(-n_files // FILES_PER_TASK)))
    return listing.repartition(n, "path")


def _batches(schema: pa.Schema, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = schema.names
    buffer: list[tuple] = []
    for row in rows:
        buffer.append(row)
        if len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in buffer], type=schema.field(i).type) for i in range(len(names))],
                schema=schema,
            )
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in buffer], type=schema.field(i).type) for i in range(len(names))],
            schema=schema,
        )


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            yield path, content


@contextmanager
def _naming(path: str) -> Iterator[None]:
    """Say which file it was if decoding fails."""
    try:
        yield
    except wc.WorkbookError as exc:
        raise wc.WorkbookError(f"{path}: not a readable workbook ({exc})") from exc


CELL_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("src_row", T.IntegerType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("header", T.StringType(), True),
        T.StructField("value", T.StringType(), False),
    ]
)


def workbook_cells(files: DataFrame) -> DataFrame:
    """One row per non-missing data cell of each file's first sheet.

    Columns: src_file, src_row (sheet row number), position (1 for column
    A), header (row 1 text of that column, NULL if it has none) and value
    as rendered text.  Header-only files give no rows; unreadable files
    fail the job.
    """
    arrow_schema = pa.schema(
        [
            ("src_file", pa.string()),
            ("src_row", pa.int32()),
            ("position", pa.int32()),
            ("header", pa.string()),
            ("value", pa.string()),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for path, content in _files(batches):
                with _naming(path):
                    sheet = wc.read_first_sheet(content)
                    for row_number, values in sheet.rows:
                        for position in sorted(values):
                            value = values[position]
                            if value is not None:
                                yield (path, row_number, position, sheet.headers.get(position), value)

        yield from _batches(arrow_schema, rows())

    return spread_files(files).mapInArrow(decode, CELL_SCHEMA)


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("header", T.StringType(), False),
    ]
)


def workbook_headers(files: DataFrame) -> DataFrame:
    """One row per header cell of row 1 of each file's first sheet (src_file, position, header).

    Only the first row of each sheet is parsed.
    """
    arrow_schema = pa.schema(
        [("src_file", pa.string()), ("position", pa.int32()), ("header", pa.string())]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for path, content in _files(batches):
                with _naming(path):
                    headers = wc.read_headers(content)
                    for position in sorted(headers):
                        yield (path, position, headers[position])

        yield from _batches(arrow_schema, rows())

    return spread_files(files).mapInArrow(decode, HEADER_SCHEMA)


ROW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("n_data_rows", T.LongType(), False),
    ]
)


def workbook_row_counts(files: DataFrame) -> DataFrame:
    """Per file: the number of rows after the header that hold any cell."""
    arrow_schema = pa.schema([("src_file", pa.string()), ("n_data_rows", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for path, content in _files(batches):
                with _naming(path):
                    n = sum(
                        1
                        for row_number, _, any_cell in wc.iter_first_sheet(content)
                        if row_number > 1 and any_cell
                    )
                    yield (path, n)

        yield from _batches(arrow_schema, rows())

    return spread_files(files).mapInArrow(decode, ROW_COUNT_SCHEMA)


def header_columns(headers: DataFrame, known: Mapping[str, str]) -> DataFrame:
    """Map each header cell to its staging column name (src_file, position, header, column_name)."""
    known_map = F.create_map(*[F.lit(x) for kv in known.items() for x in kv])
    snake = F.regexp_replace(
        F.regexp_replace(F.lower("header"), r"[^\p{L}\p{N}]+", "_"), r"^_+|_+$", ""
    )
    return headers.select(
        "src_file",
        "position",
        "header",
        F.coalesce(F.element_at(known_map, F.col("header")), snake).alias("column_name"),
    )


def header_issues(headers: DataFrame, required: Sequence[str]) -> DataFrame:
    """Required headers that a file lacks ('missing') or carries twice ('repeated').

    One small aggregate per file: the required headers are a literal array,
    so no cross join with the listing is needed.
    """
    per_file = headers.groupBy("src_file").agg(F.collect_list("header").alias("headers"))
    needed = F.array(*[F.lit(h) for h in required])
    per_header = per_file.select(
        "src_file",
        F.explode(
            F.transform(
                needed,
                lambda h: F.struct(
                    h.alias("header"),
                    F.size(F.filter(F.col("headers"), lambda x: x == h)).alias("n"),
                ),
            )
        ).alias("h"),
    )
    return per_header.where(F.col("h.n") != 1).select(
        "src_file",
        F.col("h.header").alias("header"),
        F.when(F.col("h.n") == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
    )


def files_with_issues(files_listing: DataFrame, headers: DataFrame, required: Sequence[str]) -> DataFrame:
    """Like :func:`header_issues`, but a file with no header cell at all lacks every header."""
    issues = header_issues(headers, required)
    headless = files_listing.select(F.col("path").alias("src_file")).join(
        headers.select("src_file").distinct(), "src_file", "left_anti"
    )
    missing_all = headless.select(
        "src_file",
        F.explode(F.array(*[F.lit(h) for h in required])).alias("header"),
        F.lit("missing").alias("issue"),
    )
    return issues.unionByName(missing_all)


def workbook_rows(
    files: DataFrame,
    known: Mapping[str, str],
    text_schema: T.StructType,
    time_headers: Sequence[str] = (),
) -> DataFrame:
    """One row per data row of each file's first sheet, as text columns.

    ``text_schema`` lists the wanted staging columns (all strings); each
    header maps to a column by :func:`header_to_column`, and a column with
    no header in a file is NULL.  src_file and src_row are appended.
    Numbers under a header in ``time_headers`` print as a time of day.
    """
    columns = [f.name for f in text_schema.fields]
    arrow_schema = pa.schema(
        [(c, pa.string()) for c in columns] + [("src_file", pa.string()), ("src_row", pa.int32())]
    )
    out_schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField("src_file", T.StringType(), False), T.StructField("src_row", T.IntegerType(), False)]
    )
    index = {c: i for i, c in enumerate(columns)}
    known = dict(known)
    times = frozenset(time_headers)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for path, content in _files(batches):
                with _naming(path):
                    sheet = wc.read_first_sheet(content, times)
                    slots, _ = sheet_columns(sheet.headers, known, index)
                    for row_number, values in sheet.rows:
                        out: list = [None] * len(columns)
                        for position, value in values.items():
                            slot = slots.get(position)
                            if slot is not None:
                                out[slot] = value
                        yield (*out, path, row_number)

        yield from _batches(arrow_schema, rows())

    return spread_files(files).mapInArrow(decode, out_schema)


def extra_column(header: str, position: int, known: Mapping[str, str], taken: Mapping[str, int]) -> str:
    """Column name of an undeclared header; never that of a source column, never empty."""
    name = header_to_column(header, known) or f"column_{position}"
    return f"{name}_text" if name in ("src_file", "src_row") or name in taken else name


def sheet_columns(
    headers: Mapping[int, str], known: Mapping[str, str], index: Mapping[str, int]
) -> tuple[dict[int, int], dict[int, str]]:
    """Where a sheet's columns go, by position: slots of the staging columns in ``index``, and names of further ones.

    Of several headers that give one column name, a known header gets it, else the leftmost;
    each other one is a further column with its position added to the name.
    """
    order = sorted(headers, key=lambda p: (headers[p] not in known, p))
    plain = {p: header_to_column(headers[p], known) for p in order}
    plain = {p: name if name in index else extra_column(headers[p], p, known, index) for p, name in plain.items()}
    taken = {*plain.values(), *index, "src_file", "src_row"}
    slots: dict[int, int] = {}
    names: dict[int, str] = {}
    given: set[str] = set()
    for position, name in plain.items():
        if name in given:
            name = f"{name}_{position}"
            while name in taken:
                name += "_"
            taken.add(name)
        given.add(name)
        if name in index:
            slots[position] = index[name]
        else:
            names[position] = name
    return slots, names


def workbook_rows_and_headers(
    files: DataFrame,
    known: Mapping[str, str],
    text_schema: T.StructType,
    time_headers: Sequence[str] = (),
) -> DataFrame:
    """Data rows and header cells of every file's first sheet, from one decoding pass.

    Like :func:`workbook_rows`, plus ``header_position`` and ``header``: a
    record with a header position is a header cell of row 1 (its text
    columns are NULL), any other record is a data row.  Cells under headers
    outside ``text_schema`` are kept in the map ``extra``, by column name
    (see :func:`sheet_columns`).  Writing this once lets a job validate
    headers and stage rows without reading the file bytes twice.
    """
    columns = [f.name for f in text_schema.fields]
    arrow_schema = pa.schema(
        [(c, pa.string()) for c in columns]
        + [("extra", pa.map_(pa.string(), pa.string()))]
        + [("src_file", pa.string()), ("src_row", pa.int32()), ("header_position", pa.int32()), ("header", pa.string())]
    )
    out_schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [
            T.StructField("extra", T.MapType(T.StringType(), T.StringType()), True),
            T.StructField("src_file", T.StringType(), False),
            T.StructField("src_row", T.IntegerType(), False),
            T.StructField("header_position", T.IntegerType(), True),
            T.StructField("header", T.StringType(), True),
        ]
    )
    index = {c: i for i, c in enumerate(columns)}
    known = dict(known)
    times = frozenset(time_headers)
    blank = [None] * len(columns)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for path, content in _files(batches):
                with _naming(path):
                    sheet = wc.read_first_sheet(content, times)
                    slots, names = sheet_columns(sheet.headers, known, index)
                    for position in sorted(sheet.headers):
                        extra = [(names[position], None)] if position in names else None
                        yield (*blank, extra, path, 1, position, sheet.headers[position])
                    for row_number, values in sheet.rows:
                        out: list = [None] * len(columns)
                        for position, value in values.items():
                            slot = slots.get(position)
                            if slot is not None:
                                out[slot] = value
                        extra = {names[p]: v for p, v in values.items() if p in names and v is not None}
                        yield (*out, list(extra.items()), path, row_number, None, None)

        yield from _batches(arrow_schema, rows())

    return spread_files(files).mapInArrow(decode, out_schema)
