"""A few casualty rows through the whole model, checked table by table."""

from __future__ import annotations

import pytest

from relform.crash_model import STAGING_SCHEMA
from relform.plans.normalize import build_model, clean_staging
from relform.plans.reports import area_coverage, resent_rows, snowflake_join, split_keys, without_resent

from helpers import staged_row


def fixture_rows():
    # Made up for the test: the first row of crash 31 has NULLs and disagrees with the second, areas
    # differ by a NULL only, and the placeholder crash 0 is in both files.
    cairns = dict(crash_id=31, state="QLD", sa4_name="Cairns", lga_name="Cairns (R)", crash_year=2021, crash_month=3, dayweek="Monday")
    west = dict(crash_id=0, state="VIC", remoteness="Major Cities", sa4_name="Melbourne - West", road_type="Undetermined")
    first, second = "inbox/2022-06/b.xlsx", "inbox/2022-07/a.xlsx"
    return [
        staged_row(second, 3, **dict(cairns, crash_id=8, crash_year=2022, crash_month=2, dayweek="Thursday"), road_type="busway",
                   speed_limit=" 50.5", gender="Female", age=67, road_user="Driver"),
        staged_row(first, 2, **cairns, road_type="LOCAL ROAD", speed_limit="<40", gender="Male", age=44, road_user="Driver"),
        staged_row(first, 3, **cairns, remoteness="não registrado", road_type="collector road", speed_limit="60", gender="Female",
                   age=41, road_user="Passenger"),
        staged_row(second, 2, **west, lga_name="Wyndham (C)", speed_limit="80", crash_year=2022, crash_month=1, dayweek="Sunday",
                   gender="Unspecified", age=-9, road_user="Pedestrian"),
        staged_row(first, 4, **west, speed_limit="1e2", crash_year=2021, crash_month=5, dayweek="Friday", time_text="23:59:30",
                   gender="Male", age=23, road_user="Cyclist"),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return build_model(spark.createDataFrame(fixture_rows(), STAGING_SCHEMA))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaned(spark):
    staged = spark.createDataFrame(fixture_rows(), STAGING_SCHEMA)
    got = clean_staging(staged).select("speed_limit", "road_type", "remoteness", "time_text").orderBy("src_file", "src_row")
    assert rows(got) == [
        (None, "Local Road", None, "nan"),
        (60.0, "Collector Road", "Not Registered", "nan"),
        (100.0, "Undetermined", "Major Cities", "23:59"),
        (80.0, "Undetermined", "Major Cities", "nan"),
        (50.5, "Busway", None, "nan"),
    ]


def test_dimensions(model):
    assert rows(model.genders.table.orderBy("gen_id")) == [(1, "Female"), (2, "Male"), (3, "Unspecified")]
    assert rows(model.road_users.table.orderBy("rdu_id")) == [(1, "Cyclist"), (2, "Driver"), (3, "Passenger"), (4, "Pedestrian")]
    assert rows(model.road_types.table.orderBy("rdt_id")) == [(1, "Busway"), (2, "Collector Road"), (3, "Local Road"), (4, "Undetermined")]
    assert rows(model.areas.table.orderBy("are_id")) == [
        (1, "QLD", "Not Registered", "Cairns", "Cairns (R)"),
        (2, "QLD", None, "Cairns", "Cairns (R)"),
        (3, "VIC", "Major Cities", "Melbourne - West", "Wyndham (C)"),
        (4, "VIC", "Major Cities", "Melbourne - West", None),
    ]
    assert model.genders.table.columns == ["gen_id", "gen_name"]


def test_crashes_keep_first_row(model):
    assert rows(model.crashes.orderBy("cra_id")) == [
        (0, 4, 4, 2021, 5, 100.0, "Friday"),
        (8, 2, 1, 2022, 2, 50.5, "Thursday"),
        (31, 2, 3, 2021, 3, None, "Monday"),
    ]
    assert model.crashes.columns == [
        "cra_id", "cra_are_id", "cra_rdt_id", "cra_year", "cra_month", "cra_speed_limit", "cra_dayweek"
    ]


def test_persons(model):
    assert rows(model.persons.orderBy("per_id")) == [
        (1, 2, 2, 31, 44), (2, 3, 1, 31, 41), (3, 1, 2, 0, 23), (4, 4, 3, 0, -9), (5, 2, 1, 8, 67)
    ]


def test_snowflake_join(model):
    got = rows(snowflake_join(model.tables()).orderBy("per_id"))
    assert got == [
        (1, "Male", "Driver", 2021, 3, "Local Road", "QLD"),
        (2, "Female", "Passenger", 2021, 3, "Local Road", "QLD"),
        (3, "Male", "Cyclist", 2021, 5, "Undetermined", "VIC"),
        (4, "Unspecified", "Pedestrian", 2021, 5, "Undetermined", "VIC"),
        (5, "Female", "Driver", 2022, 2, "Busway", "QLD"),
    ]


def test_area_coverage(model):
    got = area_coverage(model.areas.table, model.crashes, model.persons)
    assert set(rows(got)) == {("QLD", None, 2, 3), ("QLD", "Not Registered", 0, 0), ("VIC", "Major Cities", 1, 2)}


def test_deliveries(spark):
    # made-up rows: the second delivery sends the first one's row again, and one row is there twice
    sent = [(1, "a", "inbox/2020-01/x.xlsx", 2), (1, "a", "inbox/2020-02/y.xlsx", 2), (2, "b", "inbox/2020-02/y.xlsx", 3),
            (2, "b", "inbox/2020-02/y.xlsx", 3), (3, "c", "x.xlsx", 2)]
    staged = spark.createDataFrame(sent, "crash_id long, state string, src_file string, src_row int")
    assert set(rows(resent_rows(staged, ["src_file", "src_row"]))) == {(None, 1, 0, 0), ("2020-01", 1, 0, 0), ("2020-02", 3, 1, 1)}
    assert rows(split_keys(staged, "crash_id")) == [(1, "2020-01", "2020-02", 2)]


def test_rows_differ_by_any_value_also_where_few_columns_are_returned(spark):
    values = [("ab", "c", 1), ("a", "bc", 1), (None, "c", 1), ("-", "c", 1), ("", "c", 1), ("ab", "c", None)]
    sent = [(*v, f"2020-0{month}/a.xlsx", i) for month, v in enumerate(values, 1) for i in (month, month)]
    sent.append(("ab", "c", 1, "2020-09/a.xlsx", 1))  # the first row again
    staged = spark.createDataFrame(sent, "x string, y string, n int, src_file string, src_row int")
    kept = without_resent(staged, ["src_file", "src_row"], ["x"])
    assert kept.columns == ["x"]
    assert sorted(map(str, (r["x"] for r in kept.collect()))) == sorted(map(str, (v[0] for v in values)))
