"""Value cleaners on hand-made rows, odd values included."""

from __future__ import annotations

import random
import re

import pytest

from relform.functions import parse_number, replace_text, round_half_away, slice_text, title_case


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("80", 80.0), ("80.0", 80.0), (" 80 ", 80.0), ("1e2", 100.0), ("-9", -9.0), ("+7", 7.0),
        (".5", 0.5), ("5.", 5.0), ("2E-1", 0.2), ("\t60\n", 60.0),
        ("Unspecified", None), ("<40", None), ("nan", None), ("None", None), ("inf", None),
        ("", None), ("0x1p3", None), ("80d", None), ("1,000", None), ("60 km", None), (None, None),
    ],
)
def test_parse_number(spark, raw, expected):
    got = one_column(spark, [raw]).select(parse_number("x").alias("y")).first()["y"]
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("ARTERIAL ROAD", "Arterial Road"), ("arterial road", "Arterial Road"),
        ("SUB-ARTERIAL ROAD", "Sub-Arterial Road"), ("o'neil 3rd/x", "O'Neil 3Rd/X"),
        ("Local Road ", "Local Road "), ("  leading", "  Leading"), ("ÉCOLE é", "École É"),
        ("", ""), (None, None),
    ],
)
def test_title_case(spark, raw, expected):
    got = one_column(spark, [raw]).select(title_case("x").alias("y")).first()["y"]
    assert got == expected


def test_title_case_is_idempotent(spark):
    values = ["SUB-ARTERIAL ROAD", "o'neil 3rd/x", "mIxEd CaSe-tExt 9lives"]
    df = one_column(spark, values).select(title_case("x").alias("once"))
    twice = df.select("once", title_case("once").alias("twice")).collect()
    assert all(r["once"] == r["twice"] for r in twice)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("não registrado", "Not Registered"), ("x não registrado", "x Not Registered"),
        ("Não Registrado", "Não Registrado"), ("Major Cities", "Major Cities"), (None, None),
        ("não registrado / não registrado", "Not Registered / Not Registered"),
    ],
)
def test_replace_text(spark, raw, expected):
    got = one_column(spark, [raw]).select(replace_text("x", "não registrado", "Not Registered").alias("y")).first()["y"]
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("14:30:00", "14:30"), ("8:15:00", "8:15:"), ("nan", "nan"), ("None", "None"), ("1:2", "1:2"), (None, None)],
)
def test_slice_text(spark, raw, expected):
    assert one_column(spark, [raw]).select(slice_text("x", 5).alias("y")).first()["y"] == expected


@pytest.mark.parametrize("raw, expected", [(60.5, 61.0), (-60.5, -61.0), (2.4, 2.0), (-0.4, -0.0), (None, None)])
def test_round_half_away(spark, raw, expected):
    got = one_column(spark, [raw], "double").select(round_half_away("x").alias("y")).first()["y"]
    assert got == expected


def test_title_case_matches_python_title_on_random_text(spark):
    rng = random.Random(11)
    alphabet = "abzABZ -'3/éÉ_."
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    got = one_column(spark, values).select("x", title_case("x").alias("y")).collect()
    assert all(r["y"] == r["x"].title() for r in got)


def test_parse_number_matches_a_python_parse_on_random_text(spark):
    rng = random.Random(5)
    alphabet = "0123456789..+-eE x\t"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(500)]
    pattern = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")

    def expected(text):
        return float(text.strip()) if pattern.fullmatch(text) else None

    got = one_column(spark, values).select("x", parse_number("x").alias("y")).collect()
    assert all(r["y"] == expected(r["x"]) for r in got)
