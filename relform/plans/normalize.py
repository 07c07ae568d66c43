"""Normalize staged casualty rows into the six model tables.

The plan reads staging three times, each pass a single parallel job:

1. one grouping-sets aggregate collects the members of all four
   dimensions (partial aggregation in every map task, so only distinct
   values cross the network);
2. a keep-first window picks each crash's first row in source order;
3. a range-partitioned numbering gives every person a gapless id.

Dimension members are checkpointed once; dimensions are broadcast only
behind a check of their bytes.  Fact rows never reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.crash_model import (
    AREA_COLUMNS,
    NOT_REGISTERED_EN,
    NOT_REGISTERED_PT,
    SOURCE_ORDER,
    TIME_TEXT_LENGTH,
)
from relform.functions import parse_number, replace_text, slice_text, title_case
from relform.operators.lookups import lookup_id
from relform.operators.ordering import first_row_per_key, sequential_ids, sorted_positions
from relform.operators.sizes import measured_bytes, row_bytes
from relform.session import checkpoint_dir

LABEL_COLUMNS = ("gender", "road_user", "road_type")
_GROUPING_COLUMNS = LABEL_COLUMNS + AREA_COLUMNS


def clean_speed_limit(c="speed_limit"):
    return parse_number(c)


def clean_road_type(c="road_type"):
    return title_case(c)


def clean_remoteness(c="remoteness"):
    return replace_text(c, NOT_REGISTERED_PT, NOT_REGISTERED_EN)


def clean_time(c="time_text"):
    return slice_text(c, TIME_TEXT_LENGTH)


_CLEANERS = {
    "speed_limit": clean_speed_limit,
    "road_type": clean_road_type,
    "remoteness": clean_remoteness,
    "time_text": clean_time,
}


def cleaned(column: str) -> Column:
    """A staged column's cleaned value; most columns have no cleaner and stay as they are."""
    return _CLEANERS[column]() if column in _CLEANERS else F.col(column)


def clean_staging(staged: DataFrame) -> DataFrame:
    """All staged rows and columns with the four value cleaners applied."""
    return staged.select(*[cleaned(c).alias(c) for c in staged.columns])


def _grouping_id(columns: tuple[str, ...]) -> int:
    """grouping_id() of a grouping set: one bit per absent column, first column highest."""
    n = len(_GROUPING_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_GROUPING_COLUMNS) if c not in columns)


def label_members(staged: DataFrame) -> DataFrame:
    """Distinct values of the three labels and the area tuple, with row counts.

    One scan and one small shuffle for all four dimensions: a grouping-sets
    aggregate with partial aggregation in every map task, so only distinct
    values cross the network however skewed the labels are.  Road types are
    grouped by their raw spelling (cleaned later, once per spelling);
    remoteness is cleaned before grouping, as the area key uses the cleaned
    text.  NULL is a value like any other here; ``set_id`` tells the sets
    apart, since a set's absent columns read as NULL.
    """
    sets = [[c] for c in LABEL_COLUMNS] + [list(AREA_COLUMNS)]
    rows = staged.select(
        *[clean_remoteness().alias(c) if c == "remoteness" else F.col(c) for c in _GROUPING_COLUMNS]
    )
    return rows.groupingSets(sets, *_GROUPING_COLUMNS).agg(
        F.grouping_id().alias("set_id"), F.count(F.lit(1)).alias("n_rows")
    )


def members_of(members: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return members.where(F.col("set_id") == _grouping_id(columns)).select(*columns, "n_rows")


@dataclass
class Dimension:
    """A numbered dimension, its (exactly known) row count and its bytes in memory, about."""

    table: DataFrame
    rows: int
    bytes: int


def dimension_sizes(members: DataFrame) -> dict[str, tuple[int, int]]:
    """(rows, bytes) of all four dimensions from one small job over the members.

    The result has one row per grouping set, so collecting it is bounded.
    Road types count distinct *cleaned* spellings, NULL included; their
    bytes are those of all raw spellings.
    """
    rt_set = _grouping_id(("road_type",))
    keyed = members.select(
        "set_id",
        F.when(F.col("set_id") == rt_set, clean_road_type()).alias("rt"),
        row_bytes(members.schema).alias("bytes"),
    )
    counted = keyed.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct("rt") + F.max(F.col("rt").isNull().cast("int"))).alias("n_rt"),
        F.sum("bytes").alias("bytes"),
    )
    by_set = {r["set_id"]: (r["n_rt"] if r["set_id"] == rt_set else r["n"], r["bytes"]) for r in counted.collect()}
    sets = {"genders": ("gender",), "road_users": ("road_user",), "road_types": ("road_type",), "areas": AREA_COLUMNS}
    return {name: by_set.get(_grouping_id(columns), (0, 0)) for name, columns in sets.items()}


def number_members(
    values: DataFrame, columns: list[str], id_col: str, names: list[str], size: tuple[int, int]
) -> Dimension:
    """Number distinct members 1..N by code point, NULLs last, with the id first."""
    numbered = sorted_positions(
        values, [F.col(c).asc_nulls_last() for c in columns], id_col, row_count=size[0]
    )
    table = numbered.select(
        F.col(id_col).cast("int"), *[F.col(c).alias(n) for c, n in zip(columns, names)]
    )
    return Dimension(table, *size)


class ModelTables:
    """The six model tables of one staging input.

    Dimensions are numbered at construction (one small job); the two facts
    are planned on first use, so a caller that needs only crashes never
    pays for numbering the persons.
    """

    def __init__(self, staged: DataFrame):
        self.staged = staged
        (
            self.members,
            self.genders,
            self.road_users,
            self.road_types,
            self.road_type_ids,
            self.areas,
        ) = build_dimensions(staged)

    @cached_property
    def crashes(self) -> DataFrame:
        return build_crashes(self.staged, self.areas, self.road_type_ids, self.road_types)

    @cached_property
    def persons(self) -> DataFrame:
        return build_persons(self.staged, self.genders, self.road_users)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "genders": self.genders.table,
            "road_users": self.road_users.table,
            "road_types": self.road_types.table,
            "areas": self.areas.table,
            "crashes": self.crashes,
            "persons": self.persons,
        }

    def release(self) -> None:
        """Drop cached copies of the members, if any (checkpoint files stay with the session)."""
        self.members.unpersist()


AREA_NAMES = [
    "are_state",
    "are_national_remoteness_areas",
    "are_sa4_name_2016",
    "are_national_lga_name_2017",
]


def build_dimensions(staged: DataFrame):
    """The four dimensions, numbered, from one aggregate over staging.

    The members are few; they are checkpointed to the session's shared
    checkpoint folder, so every dimension is a cheap projection and window
    over a written result, staging is scanned once for all four, and a lost
    executor does not send the work back to staging.  Returns ``(members,
    genders, road_users, road_types, road_type_ids, areas)``.
    """
    checkpoint_dir(staged.sparkSession)
    members = label_members(staged).checkpoint(eager=True)
    sizes = dimension_sizes(members)
    genders = number_members(
        members_of(members, ("gender",)).select("gender"), ["gender"], "gen_id", ["gen_name"],
        sizes["genders"],
    )
    road_users = number_members(
        members_of(members, ("road_user",)).select("road_user"), ["road_user"], "rdu_id",
        ["rdu_name"], sizes["road_users"],
    )
    road_types = number_members(
        members_of(members, ("road_type",)).select(clean_road_type().alias("road_type")).distinct(),
        ["road_type"], "rdt_id", ["rdt_name"], sizes["road_types"],
    )
    road_type_ids = spelling_ids(members, road_types)
    areas = number_members(
        members_of(members, AREA_COLUMNS).select(*AREA_COLUMNS), list(AREA_COLUMNS), "are_id",
        AREA_NAMES, sizes["areas"],
    )
    return members, genders, road_users, road_types, road_type_ids, areas


def spelling_ids(members: DataFrame, road_types: Dimension) -> DataFrame:
    """Each raw road-type spelling of the members with its id.

    A NULL label has none, so a crash without a road type keeps a NULL id, as a plain lookup would give.
    """
    spellings = members_of(members, ("road_type",)).select("road_type", clean_road_type().alias("clean_road_type"))
    return lookup_id(
        spellings.where(F.col("road_type").isNotNull()),
        road_types.table,
        {"clean_road_type": "rdt_name"},
        "rdt_id",
        dim_bytes=road_types.bytes,
    ).select("road_type", "rdt_id")


CRASH_COLUMNS = (
    "crash_id",
    "state",
    "remoteness",
    "sa4_name",
    "lga_name",
    "road_type",
    "crash_year",
    "crash_month",
    "speed_limit",
    "dayweek",
) + SOURCE_ORDER


def first_crash_rows(staged: DataFrame) -> DataFrame:
    """The whole first staged row of each crash id, in source order."""
    return first_row_per_key(staged, ["crash_id"], list(SOURCE_ORDER))


def build_crashes(
    staged: DataFrame, areas: Dimension, road_type_ids: DataFrame, road_types: Dimension
) -> DataFrame:
    first = first_crash_rows(staged.select(*CRASH_COLUMNS)).withColumn(
        "remoteness", clean_remoteness()
    )
    with_area = lookup_id(
        first,
        areas.table,
        dict(zip(AREA_COLUMNS, AREA_NAMES)),
        "are_id",
        null_safe=True,
        dim_bytes=areas.bytes,
    )
    with_type = lookup_id(
        with_area, road_type_ids, {"road_type": "road_type"}, "rdt_id", dim_bytes=measured_bytes(road_type_ids)
    )
    return with_type.select(
        F.col("crash_id").cast("bigint").alias("cra_id"),
        F.col("are_id").cast("int").alias("cra_are_id"),
        F.col("rdt_id").cast("int").alias("cra_rdt_id"),
        F.col("crash_year").cast("int").alias("cra_year"),
        F.col("crash_month").cast("int").alias("cra_month"),
        clean_speed_limit().alias("cra_speed_limit"),
        F.col("dayweek").alias("cra_dayweek"),
    )


def with_label_ids(rows: DataFrame, genders: Dimension, road_users: Dimension) -> DataFrame:
    """Rows with the ids of their gender and road user; an unknown or NULL label has none."""
    rows = lookup_id(rows, genders.table, {"gender": "gen_name"}, "gen_id", dim_bytes=genders.bytes)
    return lookup_id(rows, road_users.table, {"road_user": "rdu_name"}, "rdu_id", dim_bytes=road_users.bytes)


def build_persons(staged: DataFrame, genders: Dimension, road_users: Dimension) -> DataFrame:
    # Numbered before the joins: range partitioning reads its input twice.
    columns = staged.select("crash_id", "age", "gender", "road_user", *SOURCE_ORDER)
    rows = with_label_ids(sequential_ids(columns, list(SOURCE_ORDER), "per_id"), genders, road_users)
    return rows.select(
        "per_id",
        F.col("rdu_id").cast("int").alias("per_rdu_id"),
        F.col("gen_id").cast("int").alias("per_gen_id"),
        F.col("crash_id").cast("bigint").alias("per_cra_id"),
        F.col("age").cast("int").alias("per_age"),
    )


def build_model(staged: DataFrame) -> ModelTables:
    """All six model tables from staged rows; facts are planned lazily, on first use."""
    return ModelTables(staged)
