"""The road-crash casualty model: staging layout, workbook headers and six target tables.

Staging holds one row per person in a crash, with the crash's attributes
repeated on each of its rows.  Normalization splits it into four
dimensions (genders, road_users, road_types, areas) and two facts
(crashes, persons).  Only this module knows about crashes; the operators
it is built from take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

from relform.model import Column, Model, Reference, Table

# Staging columns and their Spark types, in staging order.  src_file and
# src_row locate the row in its extract; (src_file, src_row) is source order.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("crash_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("crash_month", T.IntegerType()),
        T.StructField("crash_year", T.IntegerType()),
        T.StructField("dayweek", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("crash_type", T.StringType()),
        T.StructField("heavy_vehicle", T.StringType()),
        T.StructField("speed_limit", T.StringType()),
        T.StructField("road_user", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("remoteness", T.StringType()),
        T.StructField("sa4_name", T.StringType()),
        T.StructField("lga_name", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_row", T.IntegerType()),
    ]
)

SOURCE_ORDER = ("src_file", "src_row")

# Workbook header text -> staging column name, for the sixteen headers the
# normalization needs (all of them are required on row 1 of the first sheet).
HEADER_COLUMNS = {
    "Crash ID": "crash_id",
    "State": "state",
    "Month": "crash_month",
    "Year": "crash_year",
    "Dayweek": "dayweek",
    "Time": "time_text",
    "Crash Type": "crash_type",
    "Heavy Vehicle": "heavy_vehicle",
    "Speed Limit": "speed_limit",
    "Road User": "road_user",
    "Gender": "gender",
    "Age": "age",
    "National Remoteness Areas": "remoteness",
    "SA4 Name 2016": "sa4_name",
    "National LGA Name 2017": "lga_name",
    "National Road Type": "road_type",
}
REQUIRED_HEADERS = tuple(HEADER_COLUMNS)

# Headers whose numeric cells hold a fraction of a day, printed as HH:MM:SS.
TIME_HEADERS = ("Time",)

# Optional workbook columns kept in staging when present (NULL otherwise).
EXTRA_COLUMNS = ("comments",)

# Layout of freshly extracted rows: the staging columns with the optional
# columns placed before the source position.
EXTRACT_SCHEMA = T.StructType(
    [f for f in STAGING_SCHEMA.fields if f.name not in SOURCE_ORDER]
    + [T.StructField(c, T.StringType()) for c in EXTRA_COLUMNS]
    + [f for f in STAGING_SCHEMA.fields if f.name in SOURCE_ORDER]
)

# The decoded cell text of every extracted column, before typing.
EXTRACT_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in EXTRACT_SCHEMA.fields if f.name not in SOURCE_ORDER]
)

# Staging columns whose missing cells are stored as the text 'nan' rather
# than NULL, as the spreadsheet reader renders them.
NAN_TEXT_COLUMNS = ("speed_limit", "time_text")

# The remoteness phrase that arrives untranslated, and its English form.
NOT_REGISTERED_PT = "não registrado"
NOT_REGISTERED_EN = "Not Registered"

TIME_TEXT_LENGTH = 5  # HH:MM

AREA_COLUMNS = ("state", "remoteness", "sa4_name", "lga_name")

CRASH_MODEL = Model(
    (
        Table(
            "genders",
            (Column("gen_id", "smallint"), Column("gen_name", "string", max_length=15)),
            key="gen_id",
            natural_key=("gen_name",),
        ),
        Table(
            "road_users",
            (Column("rdu_id", "smallint"), Column("rdu_name", "string", max_length=30)),
            key="rdu_id",
            natural_key=("rdu_name",),
        ),
        Table(
            "road_types",
            (Column("rdt_id", "smallint"), Column("rdt_name", "string", max_length=30)),
            key="rdt_id",
            natural_key=("rdt_name",),
        ),
        Table(
            "areas",
            (
                Column("are_id", "int"),
                Column("are_state", "string", max_length=3),
                Column("are_national_remoteness_areas", "string", nullable=True, max_length=30),
                Column("are_sa4_name_2016", "string", nullable=True, max_length=45),
                Column("are_national_lga_name_2017", "string", nullable=True, max_length=30),
            ),
            key="are_id",
            natural_key=(
                "are_state",
                "are_national_remoteness_areas",
                "are_sa4_name_2016",
                "are_national_lga_name_2017",
            ),
        ),
        Table(
            "crashes",
            (
                Column("cra_id", "int"),
                Column("cra_are_id", "int"),
                Column("cra_rdt_id", "smallint"),
                Column("cra_year", "smallint"),
                Column("cra_month", "smallint"),
                Column("cra_speed_limit", "smallint", nullable=True),
                Column("cra_dayweek", "string", max_length=12),
            ),
            key="cra_id",
            references=(
                Reference("cra_are_id", "areas", "are_id"),
                Reference("cra_rdt_id", "road_types", "rdt_id"),
            ),
        ),
        Table(
            "persons",
            (
                Column("per_id", "int"),
                Column("per_rdu_id", "smallint"),
                Column("per_gen_id", "smallint"),
                Column("per_cra_id", "int"),
                Column("per_age", "smallint"),
            ),
            key="per_id",
            references=(
                Reference("per_rdu_id", "road_users", "rdu_id"),
                Reference("per_gen_id", "genders", "gen_id"),
                Reference("per_cra_id", "crashes", "cra_id"),
            ),
        ),
    )
)

TABLE_NAMES = tuple(CRASH_MODEL.load_order)

# Target columns <- the staging column whose cleaned values they hold. Ids that a build numbers are left out.
FEEDS = {
    "genders": {"gen_name": "gender"},
    "road_users": {"rdu_name": "road_user"},
    "road_types": {"rdt_name": "road_type"},
    "areas": dict(zip(CRASH_MODEL.table("areas").natural_key, AREA_COLUMNS)),
    "crashes": {
        "cra_id": "crash_id",
        "cra_year": "crash_year",
        "cra_month": "crash_month",
        "cra_speed_limit": "speed_limit",
        "cra_dayweek": "dayweek",
    },
    "persons": {"per_cra_id": "crash_id", "per_age": "age"},
}
