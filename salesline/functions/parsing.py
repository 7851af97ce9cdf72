"""Typed parsing of staging text: dates, integers, money, percentages, flags.

Each parser takes the raw text column and returns a typed Column that is NULL
when the text does not follow the rule. Every rule trims Unicode white space
first. Shapes are checked with a regular expression before casting, because
Spark's casts accept more than the rules allow (a date cast takes `2024-01`,
an integer cast takes `2.0`, a boolean cast takes `yes`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesline.functions.text import col, trim_ws
from salesline.schema import INPUT_DECIMAL

# Year, month and day separated by dashes, month and day with one or two digits.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# An optional sign followed by decimal digits only.
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
# Money after clean-up: an optional minus, digits, optionally a dot and digits.
MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"
# A plain decimal literal: optional sign, digits with an optional fraction, or
# a fraction alone. No exponent, no thousands separators.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_DEC = f"decimal({INPUT_DECIMAL.precision},{INPUT_DECIMAL.scale})"
# Wider intermediate for percentages, so `5000000000%` still divides to a value.
_WIDE_DEC = "decimal(28,9)"


def parse_date_trimmed(t: Column) -> Column:
    return F.when(t.rlike(DATE_SHAPE) & ~t.startswith("0000"), t.try_cast("date"))


def parse_date(c: str | Column) -> Column:
    """`YYYY-M-D` text naming a real calendar date, year 0001 or later."""
    return parse_date_trimmed(trim_ws(c))


def parse_integer_trimmed(t: Column) -> Column:
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("bigint"))


def parse_integer(c: str | Column) -> Column:
    """An optional sign and decimal digits within the signed 64-bit range."""
    return parse_integer_trimmed(trim_ws(c))


def clean_money_text(c: str | Column) -> Column:
    """Reduce money text to a plain number string.

    With a comma anywhere, the comma is the decimal point: keep digits, commas,
    dots and minus signs, drop the dots, then turn the comma into a dot
    (`R$ 1.234,56` becomes `1234.56`, `1,234.56` becomes `1.23456`).
    Without a comma, keep digits, dots and minus signs (`(5.00)` becomes `5.00`,
    `1e3` becomes `13`).
    """
    return clean_money_text_trimmed(trim_ws(c))


def clean_money_text_trimmed(t: Column) -> Column:
    with_comma = F.translate(F.regexp_replace(t, r"[^0-9,.\-]", ""), ",.", ".")
    without_comma = F.regexp_replace(t, r"[^0-9.\-]", "")
    return F.when(t.contains(","), with_comma).otherwise(without_comma)


def parse_money_trimmed(t: Column) -> Column:
    s = clean_money_text_trimmed(t)
    return F.when(s.rlike(MONEY_SHAPE), s.try_cast(_DEC))


def parse_money(c: str | Column) -> Column:
    """Money text as decimal(18,9); NULL when unreadable or 10^9 or more."""
    return parse_money_trimmed(trim_ws(c))


def parse_percent(c: str | Column, decimal_comma: bool = False) -> Column:
    """Discount text as a fraction in decimal(18,9).

    Text containing `%` keeps only digits, dots and minus signs and is divided
    by 100; commas are deleted there, so `7,5%` reads as 75% (the rule of the
    original feed). With `decimal_comma=True` a comma in that branch is read
    as a decimal point instead, so `7,5%` is 7.5%. Text without `%` is already
    a fraction; its commas become dots (`0,15` is 0.15).
    """
    return parse_percent_trimmed(trim_ws(c), decimal_comma)


def parse_percent_trimmed(t: Column, decimal_comma: bool = False) -> Column:
    if decimal_comma:
        pct_text = F.regexp_replace(F.translate(t, ",", "."), r"[^0-9.\-]", "")
    else:
        pct_text = F.regexp_replace(t, r"[^0-9.\-]", "")
    pct_value = (pct_text.try_cast(_WIDE_DEC) / F.lit(100)).try_cast(_DEC)
    frac_text = F.translate(t, ",", ".")
    frac_value = frac_text.try_cast(_DEC)
    return F.when(
        t.contains("%"), F.when(pct_text.rlike(DECIMAL_SHAPE), pct_value)
    ).otherwise(F.when(frac_text.rlike(DECIMAL_SHAPE), frac_value))


def parse_flag(c: str | Column) -> Column:
    """`TRUE` or `FALSE` in any case to a boolean; anything else NULL."""
    return parse_flag_trimmed(trim_ws(c))


def parse_flag_trimmed(t: Column) -> Column:
    u = F.upper(t)
    return F.when(u == F.lit("TRUE"), F.lit(True)).when(u == F.lit("FALSE"), F.lit(False))


def has_nonstandard_money_chars(c: str | Column) -> Column:
    """The untrimmed text holds a character other than ASCII digits, `.` or `-`."""
    return col(c).rlike(r"[^0-9.\-]")
