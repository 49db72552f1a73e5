"""Cleaning functions against the cast edge cases they must honour."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling.functions.cleaning import (
    clean_count,
    clean_decimal,
    clean_percent,
    parse_year,
    rollup_flag,
    school_year_label,
    uncastable,
)

# (text, safe int cast, safe decimal(5,2) cast), nothing stripped first.
CASTS = [
    ("", None, None), (" ", None, None), ("-", None, None), ("*", None, None),
    ("NaN", None, None), ("$5", None, None), ("1,103", None, None), ("94.9%", None, None),
    (" 12 ", 12, Decimal("12.00")), ("+7", 7, Decimal("7.00")), ("007", 7, Decimal("7.00")),
    ("12.0", None, Decimal("12.00")), ("12.5", None, Decimal("12.50")),
    ("1e2", None, Decimal("100.00")), ("94.995", None, Decimal("95.00")),
    ("-0.005", None, Decimal("-0.01")), ("999.994", None, Decimal("999.99")),
    ("999.995", None, None), ("2147483648", None, None), ("1_000", None, None),
    ("0x10", None, None), (None, None, None),
]


def test_safe_casts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASTS], "s string")
    got = df.select("s", parse_year("s").alias("i"),
                    F.col("s").try_cast("decimal(5,2)").alias("d")).collect()
    assert [(r.s, r.i, r.d) for r in got] == CASTS


def test_year_parsing_and_label(spark):
    df = spark.createDataFrame([(" 2019 ",), ("2018-19",), ("SY2019",), ("",), ("2026",)], "SY string")
    rows = df.select(parse_year("SY").alias("y")).select(
        "y", school_year_label("y").alias("label")).collect()
    assert [(r.y, r.label) for r in rows] == [
        (2019, "2018-2019"), (None, None), (None, None), (None, None), (2026, "2025-2026")]


@pytest.mark.parametrize("text,count", [
    ("1,103", 1103), ("-5", -5), (" 49 ", 49), ("0", 0), ("*", None), ("N/A", None),
    ("", None), ("12.0", None), ("$5", None), ("1,2,3", 123), (None, None)])
def test_clean_count(spark, text, count):
    got = spark.createDataFrame([(text,)], "v string").select(clean_count("v").alias("c")).first()
    assert got.c == count


def test_clean_percent_keeps_the_0_100_scale(spark):
    df = spark.createDataFrame([("94.9%",), ("1000.0%",), ("-1.5%",), ("101.5",), ("*",),
                                ("12,5%",)], "v string")
    got = [r.p for r in df.select(clean_percent("v").alias("p")).collect()]
    assert got == [Decimal("94.90"), None, Decimal("-1.50"), Decimal("101.50"), None, None]


def test_clean_decimal_strips_commas_only(spark):
    df = spark.createDataFrame([("1,234.56",), ("23,722.9",), ("12.5%",), ("$5",), ("-0.5",)],
                               "v string")
    got = df.select(clean_decimal("v", 10, 1).alias("a"), clean_decimal("v", 18, 2).alias("b"))
    assert [(r.a, r.b) for r in got.collect()] == [
        (Decimal("1234.6"), Decimal("1234.56")), (Decimal("23722.9"), Decimal("23722.90")),
        (None, None), (None, None), (Decimal("-0.5"), Decimal("-0.50"))]


def test_uncastable_ignores_null(spark):
    df = spark.createDataFrame([("1,103",), (None,), ("7",)], "v string")
    assert [r.v for r in df.where(uncastable("v", "int")).collect()] == ["1,103"]


def test_rollup_flag_is_never_null(spark):
    df = spark.createDataFrame([("All", "All"), ("All", None), (None, None), ("all", "All"),
                                ("All ", "All")], "a string, b string")
    got = [r.f for r in df.select(rollup_flag({"a": "All", "b": "All"}).alias("f")).collect()]
    assert got == [True, False, False, False, False]
