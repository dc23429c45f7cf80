"""Parsing rules on hand-picked odd values (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.functions.labels import category_label, elapsed_days, months_apart
from shopstar.functions.parse import parse_double, parse_int, parse_timestamp

TIMESTAMPS = [
    ("2020-05-06 10:11:12", dt.datetime(2020, 5, 6, 10, 11, 12)),
    ("2020/05/06 10:11:12", dt.datetime(2020, 5, 6, 10, 11, 12)),
    ("2020-05-06", dt.datetime(2020, 5, 6)),
    ("2020-05-06 10:11:12.250", dt.datetime(2020, 5, 6, 10, 11, 12, 250000)),
    ("not a date", None),
    ("", None),
    (None, None),
    ("2021-02-30 00:00:00", None),
    ("2020-01-01 24:00:00", None),
    ("2018", None),
    ("2018-01", None),
    (" 2020-05-06", None),
    ("2020-05-06T10:11:12", None),
    ("2020-05-06\n", None),
    ("2020-05-06 10:11:12\r\n", None),
]

NUMBERS = [
    ("129.90", 129.9), ("-3.5", -3.5), ("007", 7.0), ("0", 0.0),
    ("1.299,90", None), ("R$ 10.00", None), ("n/d", None), ("", None), (None, None),
    ("-23,55", None), ("1e2", None), (" 1.0", None), ("1.", None), (".5", None),
    ("12.5\n", None), ("12.5\r\n", None),
]

INTEGERS = [
    ("4", 4), ("4.0", 4), ("2.5", 3), ("-2.5", -3), ("1.49", 1), ("0", 0),
    ("x", None), ("", None), (None, None), ("99999999999", None), ("12", 12),
    ("12\n", None), ("12\r\n", None),
]


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_timestamp_rule(spark):
    got = _eval(spark, [v for v, _ in TIMESTAMPS], parse_timestamp)
    assert got == [e for _, e in TIMESTAMPS]


def test_number_rule(spark):
    got = _eval(spark, [v for v, _ in NUMBERS], parse_double)
    assert got == [e for _, e in NUMBERS]


def test_integer_rule(spark):
    got = _eval(spark, [v for v, _ in INTEGERS], parse_int)
    assert got == [e for _, e in INTEGERS]


@pytest.mark.parametrize(
    "raw, label",
    [
        ("toys", "toys"), ("  toys ", "toys"), (" toys　", "toys"), ("\ttoys", "\ttoys"),
        ("", "unknown"), ("   ", "unknown"), (None, "unknown"),
    ],
)
def test_category_label(spark, raw, label):
    df = spark.createDataFrame([(raw,)], "c string")
    assert df.select(category_label(F.col("c"))).first()[0] == label


def test_months_apart_counts_calendar_months(spark):
    df = spark.createDataFrame(
        [(dt.date(2018, 1, 1), dt.date(2018, 2, 1)), (dt.date(2017, 12, 1), dt.date(2019, 1, 1))], "a date, b date"
    )
    assert [r[0] for r in df.select(months_apart(F.col("a"), F.col("b"))).collect()] == [1, 13]


def test_elapsed_days_ignores_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 11, 3, 12, 0), dt.datetime(2018, 11, 5, 12, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(elapsed_days(F.col("b"), F.col("a"))).first()[0] == pytest.approx(2.0, abs=1e-12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
