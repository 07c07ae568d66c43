"""The road-crash jobs and reports, each a function of (spark, data folder).

Every function reads the landed tables from ``folder`` (``crash_people``
staging, ``crash_workbooks`` landed files and the ``target_*`` tables as
last loaded) and returns a DataFrame; nothing is collected.  Jobs that
write (staging, the table set) write under the session's shared
checkpoint folder and return what they read back.

Beside this module, ``<name>.sql`` files state the same results in plain
SQL over the same tables, for cross-checking with another engine.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.crash_model import (
    AREA_COLUMNS,
    CRASH_MODEL,
    HEADER_COLUMNS,
    SOURCE_ORDER,
    STAGING_SCHEMA,
    TABLE_NAMES,
)
from relform.operators.lookups import lookup_id
from relform.operators.ordering import sequential_ids
from relform.plans import changes, deliveries, history, jobs, repair, reports
from relform.plans.normalize import (
    AREA_NAMES,
    build_dimensions,
    build_model,
    clean_remoteness,
    clean_road_type,
    clean_speed_limit,
    clean_staging as clean_rows,
    clean_time,
    first_crash_rows,
    with_label_ids,
)
from relform.session import SMALL_READS, bounded_tasks, scratch_path
from relform.sources import table_sets
from relform.sources.staging import read_parquet, with_source_order, write_parquet
from relform.sources.workbooks import header_columns, workbook_cells, workbook_headers, workbook_row_counts
from relform.streaming import crash_summary

SQL_DIR = Path(__file__).parent
LABELS = ("gender", "road_user", "road_type")

TREND_COLUMNS = ("crash_year", "state", "road_user", "crash_id")

# Published casualty counts: grouping columns, those given up for larger groups, and the least group.
PUBLISHED_COLUMNS = ("crash_year", "state", "road_user", "gender", "age_from", "lga_name")
PUBLISHED_IF_LARGE = ("lga_name", "age_from", "gender")
SMALLEST_PUBLISHED = 5


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staged casualty rows, typed as the staging schema."""
    return read_parquet(spark, table_path(folder, "crash_people"), STAGING_SCHEMA)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed workbook listing (path, modification_time, length, content)."""
    return read_parquet(spark, table_path(folder, "crash_workbooks"))


def target(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six target tables as last loaded, keyed by model table name."""
    return {name: read_parquet(spark, table_path(folder, f"target_{name}")) for name in TABLE_NAMES}


# ---------------------------------------------------------------- model tables


def build_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct gender labels numbered from 1 in code-point order, NULL last."""
    _, genders, *_ = build_dimensions(staging(spark, folder))
    return genders.table


def build_road_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct road-user labels numbered from 1 in code-point order, NULL last."""
    _, _, road_users, *_ = build_dimensions(staging(spark, folder))
    return road_users.table


def build_road_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct title-cased road types of all rows, numbered from 1, NULL last."""
    _, _, _, road_types, *_ = build_dimensions(staging(spark, folder))
    return road_types.table


def build_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (state, remoteness, region, council) tuples numbered from 1, NULLs last."""
    *_, areas = build_dimensions(staging(spark, folder))
    return areas.table


def build_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crash id from its first staged row, area and road-type keys resolved."""
    return build_model(staging(spark, folder)).crashes


def build_persons(spark: SparkSession, folder: str) -> DataFrame:
    """One row per staged row, numbered 1..N in source order, label keys resolved."""
    return build_model(staging(spark, folder)).persons


def built_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six model tables built from staging, with lineage cut for repeated scans.

    Checks scan each table several times.  Dimensions read the checkpointed
    members and persons read their checkpointed numbering, so only the
    crash dedup is checkpointed here; no check recomputes a fact from
    staging.
    """
    built = build_model(staging(spark, folder)).tables()
    with bounded_tasks(spark, SMALL_READS):
        built["crashes"] = built["crashes"].checkpoint(eager=True)
    return built


# ------------------------------------------------------------------- checks


# ----------------------------------------------------------------- cleaners


def parse_speed_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged speed limit as text and as a number (NULL when not a number)."""
    return staging(spark, folder).select(
        "src_file",
        "src_row",
        F.col("speed_limit").alias("raw_speed_limit"),
        clean_speed_limit().alias("speed_limit"),
    )


def _distinct_cleaned(df: DataFrame, column: str, cleaned: Column) -> DataFrame:
    return (
        df.select(column)
        .distinct()
        .select(F.col(column).alias(f"raw_{column}"), cleaned.alias(column))
    )


def title_case_road_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw road type and its title-cased spelling."""
    return _distinct_cleaned(staging(spark, folder), "road_type", clean_road_type())


def replace_not_registered(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw remoteness and its text with the untranslated phrase replaced."""
    return _distinct_cleaned(staging(spark, folder), "remoteness", clean_remoteness())


def slice_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw time text and its first five characters."""
    return _distinct_cleaned(staging(spark, folder), "time_text", clean_time())


def clean_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row with the four value cleaners applied."""
    return clean_rows(staging(spark, folder))


# ------------------------------------------------------------ spreadsheet ingest


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-missing data cell of each landed workbook's first sheet."""
    return workbook_cells(landed_files(spark, folder)).select("src_file", "src_row", "header", "value")


def stringify_mixed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The speed-limit column of each workbook row rendered as text."""
    return jobs.extracted_rows(landed_files(spark, folder)).select("src_file", "src_row", "speed_limit")


def stringify_time_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The time column of each workbook row rendered as HH:MM:SS text."""
    return jobs.extracted_rows(landed_files(spark, folder)).select("src_file", "src_row", "time_text")


def rename_source_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook header cell with its position and staging column name."""
    return header_columns(workbook_headers(landed_files(spark, folder)), HEADER_COLUMNS)


def check_required_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Required headers that a workbook lacks or repeats."""
    return jobs.header_problems(landed_files(spark, folder))


def empty_input_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Data-row count of each workbook and whether it is empty."""
    return workbook_row_counts(landed_files(spark, folder)).select(
        "src_file", "n_data_rows", (F.col("n_data_rows") == 0).alias("is_empty")
    )


def extract_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every landed workbook into a fresh staging table and return its rows."""
    staging_path = scratch_path(spark, "staging")
    result = jobs.extract_workbooks(spark, landed_files(spark, folder), staging_path)
    if result.skipped:
        return spark.createDataFrame([], jobs.EXTRACT_SCHEMA)
    return read_parquet(spark, staging_path)


# ------------------------------------------------------------- staging I/O


def write_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged rows as a staging table, replacing it, and read them back."""
    path = scratch_path(spark, "staging")
    write_parquet(staging(spark, folder), path)
    return read_parquet(spark, path)


def scan_staging(spark: SparkSession, folder: str) -> DataFrame:
    """All staged rows plus src_ord, a unique bigint in source order."""
    return with_source_order(staging(spark, folder), SOURCE_ORDER)


def write_table_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six built tables under one folder and report the counts read back."""
    built = build_model(staging(spark, folder))
    try:
        written = table_sets.write_table_set(built.tables(), scratch_path(spark, "tables"))
    finally:
        built.release()
    return reports.table_counts(written)


def normalize_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Clean staging, write the six model tables as one set and report their counts."""
    return jobs.normalize_staging(staging(spark, folder), scratch_path(spark, "model"))


# ------------------------------------------------------------- keys and order


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values of gender, road_user and road_type."""
    return reports.distinct_values(staging(spark, folder), LABELS)


def distinct_area_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw area tuples with their row counts."""
    return reports.distinct_tuples(staging(spark, folder), AREA_COLUMNS)


def sort_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw label values with their code-point positions, NULL last."""
    return reports.sorted_values(staging(spark, folder), LABELS)


def sort_area_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw area tuples with their sorted positions, NULLs last."""
    return reports.sorted_tuples(staging(spark, folder), AREA_COLUMNS)


def first_row_per_crash(spark: SparkSession, folder: str) -> DataFrame:
    """The whole first staged row of each crash id."""
    return first_crash_rows(staging(spark, folder))


def sequential_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row numbered 1..N in source order."""
    rows = staging(spark, folder).select(*SOURCE_ORDER)
    return sequential_ids(rows, list(SOURCE_ORDER), "row_id").select("row_id", *SOURCE_ORDER)


def crash_areas(staged: DataFrame) -> DataFrame:
    """Each crash's area id and how many area parts are NULL in its first row."""
    *_, areas = build_dimensions(staged)
    first = first_crash_rows(staged.select("crash_id", *AREA_COLUMNS, *SOURCE_ORDER))
    first = first.withColumn("remoteness", clean_remoteness())
    found = lookup_id(
        first, areas.table, dict(zip(AREA_COLUMNS, AREA_NAMES)), "are_id",
        null_safe=True, dim_bytes=areas.bytes,
    )
    n_null = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in AREA_COLUMNS])
    return found.select("crash_id", n_null.alias("n_null_parts"), "are_id")


def _written_crash_areas(spark: SparkSession, folder: str) -> DataFrame:
    areas = {"crash_areas": crash_areas(staging(spark, folder))}
    return table_sets.write_table_set(areas, scratch_path(spark, "crash-areas"))["crash_areas"]


def lookup_area_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write each crash's area id, matched on four columns with NULL equal to NULL, and read it back."""
    return _written_crash_areas(spark, folder).select("crash_id", "are_id")


def null_area_key_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes whose first row has NULL area parts, with the area they resolve to."""
    return _written_crash_areas(spark, folder).where(F.col("n_null_parts") > 0)


def lookup_label_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged row's gender and road-user ids (NULL for an unknown label)."""
    staged = staging(spark, folder)
    _, genders, road_users, *_ = build_dimensions(staged)
    rows = staged.select("src_file", "src_row", "gender", "road_user")
    return with_label_ids(rows, genders, road_users).select("src_file", "src_row", "gen_id", "rdu_id")


# ------------------------------------------------------------------ reports


def road_type_spelling_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Each title-cased road type with its number of raw spellings and rows."""
    return reports.spelling_merge(staging(spark, folder), "road_type", clean_road_type(), "road_type")


def count_distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL cleaned road types against the road_types dimension size."""
    staged = staging(spark, folder)
    _, _, _, road_types, *_ = build_dimensions(staged)
    cleaned = staged.select(clean_road_type().alias("road_type")).agg(
        F.count_distinct("road_type").alias("n_distinct"),
        F.max(F.col("road_type").isNull()).alias("has_null"),
    )
    members = road_types.table.agg(F.count(F.lit(1)).alias("n_members"))
    return cleaned.join(members).select(  # one row on either side
        "n_distinct",
        "n_members",
        F.coalesce("has_null", F.lit(False)).alias("has_null"),
    )


def crash_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes whose rows disagree on cleaned road type or speed limit."""
    cleaned = staging(spark, folder).select(
        "crash_id", clean_road_type().alias("road_type"), clean_speed_limit().alias("speed_limit")
    )
    return reports.attribute_conflicts(cleaned, "crash_id", ["road_type", "speed_limit"]).select(
        "crash_id",
        F.col("n_rows").cast("bigint"),
        F.col("n_road_types").cast("bigint"),
        F.col("n_speed_limits").cast("bigint"),
    )


def area_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes and casualties of the built model per state and remoteness class, unused ones included."""
    model = build_model(staging(spark, folder))
    return reports.area_coverage(model.areas.table, model.crashes, model.persons)


def delivery_resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact copies and rows sent again, per delivery month."""
    return reports.resent_rows(staging(spark, folder), SOURCE_ORDER)


def crash_split_across_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes whose rows arrive in more than one delivery month, with the first and last."""
    return reports.split_keys(staging(spark, folder), "crash_id")


def remove_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write a staging table in which each casualty counts once, and read it back."""
    path = scratch_path(spark, "casualties")
    write_parquet(reports.without_resent(staging(spark, folder), SOURCE_ORDER), path)
    return read_parquet(spark, path)


def casualty_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Casualties and crashes per year, state and road user, with the change from the year before.

    Only the columns that it counts are written of each casualty; it reads them several times.
    """
    path = scratch_path(spark, "casualties")
    write_parquet(reports.without_resent(staging(spark, folder), SOURCE_ORDER, TREND_COLUMNS), path)
    return reports.casualty_trend(read_parquet(spark, path))


def publish_safe_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Casualty counts in as much detail as groups of at least five people allow; ages by decade."""
    columns = ["age" if c == "age_from" else c for c in PUBLISHED_COLUMNS]
    casualties = reports.without_resent(staging(spark, folder), SOURCE_ORDER, columns)
    decade = F.when(F.col("age") >= 0, F.col("age") - F.col("age") % 10)
    people = casualties.withColumn("age_from", decade)
    return reports.safe_counts(people, PUBLISHED_COLUMNS, PUBLISHED_IF_LARGE, SMALLEST_PUBLISHED)


def crash_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each crash's attributes, with its deliveries, and read them back."""
    versions = {"crash_history": history.crash_versions(staging(spark, folder))}
    return table_sets.write_table_set(versions, scratch_path(spark, "history"))["crash_history"]


def live_crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per crash, from staging read as a stream."""
    arriving = crash_summary.follow_staging(spark, table_path(folder, "crash_people"))
    return crash_summary.update_summary(arriving, scratch_path(spark, "live-summary"))


def unreferenced_members(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension members of the built model that no crash or person references."""
    model = build_model(staging(spark, folder))
    people = with_label_ids(model.staged.select("gender", "road_user"), model.genders, model.road_users)
    used = reports.references(people, ["gen_id", "rdu_id"])  # those of persons, without numbering them
    used_by_crashes = reports.references(model.crashes, ["cra_are_id", "cra_rdt_id"])

    def unused(table_name, dim, id_col, names, referenced, ref_col):
        return reports.unreferenced(dim.table, id_col, referenced, ref_col).select(
            F.lit(table_name).alias("table_name"), F.col(id_col).cast("int").alias("id"), member_name(names).alias("name")
        )

    return (
        unused("genders", model.genders, "gen_id", ["gen_name"], used, "gen_id")
        .unionByName(unused("road_users", model.road_users, "rdu_id", ["rdu_name"], used, "rdu_id"))
        .unionByName(unused("road_types", model.road_types, "rdt_id", ["rdt_name"], used_by_crashes, "cra_rdt_id"))
        .unionByName(unused("areas", model.areas, "are_id", AREA_NAMES, used_by_crashes, "cra_are_id"))
    )


def rerun_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between two builds of the model from differently partitioned staging."""
    staged = staging(spark, folder)
    first = build_model(staged).tables()
    n = max(2, staged.rdd.getNumPartitions() * 3 + 1)
    # a deterministic redistribution (safe to recompute after a lost executor),
    # in reverse source order inside each partition
    shuffled = staged.repartition(n, F.xxhash64(*staged.columns)).sortWithinPartitions(
        F.col("src_file").desc(), F.col("src_row").desc()
    )
    path = scratch_path(spark, "redistributed")  # written once; a build reads its rows several times
    write_parquet(shuffled, path)
    second = build_model(read_parquet(spark, path)).tables()
    frames = []
    for name in TABLE_NAMES:
        differences = reports.count_differences(first[name], second[name])
        frames.append(differences.select(F.lit(name).alias("table_name"), "n_differences"))
    return reduce(DataFrame.unionByName, frames)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each stage: workbook rows, staging and the six model tables."""
    extracted = workbook_row_counts(landed_files(spark, folder)).agg(
        F.coalesce(F.sum("n_data_rows"), F.lit(0)).cast("bigint").alias("row_count")
    ).select(F.lit("extracted").alias("stage"), "row_count")
    staged = staging(spark, folder)
    tables = {"staged": staged, **build_model(staged).tables()}
    counts = reports.table_counts(tables).select(F.col("table_name").alias("stage"), "row_count")
    return extracted.unionByName(counts)


# ----------------------------------------------------------- loaded target


def member_name(columns: list[str]) -> Column:
    """A dimension member's label, or its several values joined by ' | ' with NULL as nothing."""
    if len(columns) == 1:
        return F.col(columns[0])
    return F.concat_ws(" | ", *[F.coalesce(c, F.lit("")) for c in columns])


def merge_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loaded dimensions with the staged rows' new members, and list all of their rows."""
    loaded = {name: df for name, df in target(spark, folder).items() if name in deliveries.DIMENSIONS}
    merged, _ = deliveries.merge_dimensions(loaded, staging(spark, folder))
    written = table_sets.write_table_set({name: m.table for name, m in merged.items()}, scratch_path(spark, "dimensions"))
    frames = []
    for name, df in written.items():
        table = CRASH_MODEL.table(name)
        frames.append(df.select(
            F.lit(name).alias("table_name"),
            F.col(table.key).cast("int").alias("id"),
            member_name(list(table.natural_key)).alias("name"),
            (F.col(table.key) > merged[name].highest).alias("is_new"),
        ))
    return reduce(DataFrame.unionByName, frames)


def correct_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivery with misspelt council names corrected, and list its unknown names."""
    delivery = read_parquet(spark, table_path(folder, "crash_delivery"), STAGING_SCHEMA)
    report, corrected = deliveries.correct_area_names(delivery, target(spark, folder)["areas"])
    write_parquet(corrected, scratch_path(spark, "corrected-delivery"))
    return report


def repair_target(spark: SparkSession, folder: str) -> DataFrame:
    """Write the target tables without rows that break a key, reference or length, and list those."""
    return repair.repair_tables(target(spark, folder), CRASH_MODEL, scratch_path(spark, "repaired"))


def refresh_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes that a full refresh from staging would add, remove or change in the loaded target."""
    return changes.refresh_changes(staging(spark, folder), target(spark, folder))


def snowflake_join(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loaded person joined to its gender, road user, crash, road type and area."""
    return reports.snowflake_join(target(spark, folder))


def preview_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten joined person rows with the lowest person ids."""
    return reports.preview(reports.snowflake_join(target(spark, folder)), "per_id", 10)


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the loaded target tables; they and the joined preview are logged."""
    verification = jobs.verify_tables(target(spark, folder))
    jobs.report_verification(verification)
    return verification.counts


def plain_sql(name: str) -> str:
    """The plain-SQL statement of a report, from ``<name>.sql`` beside this module."""
    return (SQL_DIR / f"{name}.sql").read_text()
