"""Value vectors for every parsing and revenue rule."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import column_values
from salesline.functions import decimals, parsing, text

D = Decimal


def run(spark, fn, values, **kw):
    df = column_values(spark, values)
    return [r.v for r in df.select(fn(F.col("s"), **kw).alias("v")).collect()]


MONEY = [
    ("89.90", D("89.90")), ("R$ 89,90", D("89.90")), ("R$ 1.234,56", D("1234.56")),
    ("1,234.56", D("1.23456")), ("1.234", D("1.234")), ("R$ 1.234", D("1.234")),
    ("(5.00)", D("5")), ("1e3", D("13")), ("-5,00", D("-5")), ("1,2,3", None),
    ("gratis", None), ("N/A", None), ("--", None), ("12.5.0", None), ("", None), (None, None),
    ("\u00a0 89.90\t", D("89.90")), ("999999999.99", D("999999999.99")), ("1000000000", None),
]

PERCENT = [
    ("0.10", D("0.10")), ("10%", D("0.10")), ("5 %", D("0.05")), ("0,15", D("0.15")),
    ("7.5%", D("0.075")), ("7,5%", D("0.75")), ("100%", D("1")), ("12,5%", D("1.25")),
    ("10", D("10")), ("-5%", D("-0.05")), ("%", None), ("abc", None), ("0.1.0", None),
    ("", None), (None, None), ("\u300010%\u3000", D("0.10")),
]

INTEGER = [
    ("3", 3), ("+3", 3), (" +3 ", 3), ("0", 0), ("-1", -1), ("dois", None), ("2.0", None),
    ("1e2", None), ("1 0", None), ("9223372036854775808", None),
    ("9223372036854775807", 9223372036854775807), ("", None), (None, None), ("\u30007\u3000", 7),
]

DATES = [
    ("2024-01-05", "2024-01-05"), ("2024-1-5", "2024-01-05"), ("2024-02-30", None),
    ("05/01/2024", None), ("2024-01", None), ("20240105", None), ("0000-00-00", None),
    ("0000-01-01", None), ("2024-01-05 10:00:00", None), ("2204-03-01", "2204-03-01"),
    ("\u00a02024-01-05 ", "2024-01-05"), ("\ufeff2024-01-05", None), (None, None),
]

FLAGS = [
    ("TRUE", True), ("true", True), ("False", False), (" false\u00a0", False), ("1", None),
    ("0", None), ("yes", None), ("sim", None), ("N", None), ("", None), (None, None),
]


@pytest.mark.parametrize("fn,cases", [
    (parsing.parse_money, MONEY), (parsing.parse_percent, PERCENT),
    (parsing.parse_integer, INTEGER), (parsing.parse_flag, FLAGS),
])
def test_value_vectors(spark, fn, cases):
    got = run(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_dates(spark):
    got = run(spark, parsing.parse_date, [c[0] for c in DATES])
    assert [g.isoformat() if g else None for g in got] == [c[1] for c in DATES]


def test_percent_decimal_comma(spark):
    got = run(spark, parsing.parse_percent, ["7,5%", "12,5%", "10%", "0,15", "5 %"], decimal_comma=True)
    assert got == [D("0.075"), D("0.125"), D("0.10"), D("0.15"), D("0.05")]


def test_trim_and_blank(spark):
    values = ["  a ", "\ta\u00a0", "   ", "", None, "\ufeffa", "\u3000b\u2003", "a b"]
    got = run(spark, text.clean_text, values)
    assert got == ["a", "a", None, None, None, "\ufeffa", "b", "a b"]


REVENUE = [
    (3, "89.90", "0.10", "242.73"),
    (2, "1234.56", "0.05", "2345.66"),
    (1, "0.05", "0.5", "0.03"),
    (1, "10.01", "0.5", "5.01"),
    (5, "10", "1", "0.00"),
    (1, "0.0049996", "0", "0.00"),
    (10**18, "5", "1", "0.00"),
    (10**18, "0.5", "0.9", "50000000000000000.00"),
    (9 * 10**18, "999999999", "1", "0.00"),
    (9 * 10**18, "0.123456789", "0.999999999", "1111111101.00"),
]


def test_net_revenue_exact(spark):
    rows = [(q, D(p), D(d)) for q, p, d, _ in REVENUE]
    df = spark.createDataFrame(rows, "q bigint, p decimal(18,9), d decimal(18,9)")
    got = [r.v for r in df.select(decimals.row_net_revenue("q", "p", "d").alias("v")).collect()]
    assert got == [D(e) for *_, e in REVENUE]


def test_net_revenue_that_does_not_fit_names_the_order(spark):
    df = spark.createDataFrame([(10**18, D("5"), D("0.5"), "SO-9")], "q bigint, p decimal(18,9), d decimal(18,9), o string")
    with pytest.raises(Exception, match="SO-9"):
        df.select(decimals.row_net_revenue("q", "p", "d", "o")).collect()


def test_ratio_rounds_exactly(spark):
    # (total, count, expected): halves go away from zero, first to 9 places then to 2.
    cases = [
        ("10.00", 3, "3.33"), ("10.00", 6, "1.67"), ("0.01", 2, "0.01"), ("0.01", 3, "0.00"),
        ("-0.05", 2, "-0.03"), ("5.00", 0, None), ("1234567.89", 7, "176366.84"),
    ]
    df = spark.createDataFrame([(D(t), n) for t, n, _ in cases], "t decimal(30,2), n bigint")
    got = [r.v for r in df.select(decimals.ratio_9_then_2("t", "n").alias("v")).collect()]
    assert got == [D(e) if e else None for *_, e in cases]


def test_return_rate_in_doubles(spark):
    df = spark.createDataFrame([(23, 160), (1, 1), (0, 5), (1, 0)], "r bigint, t bigint")
    got = [r.v for r in df.select(decimals.percent_rate("r", "t").alias("v")).collect()]
    assert got == [14.37, 100.0, 0.0, None]
