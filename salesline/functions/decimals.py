"""Exact decimal arithmetic for revenue and averages.

Spark reduces the scale of a decimal product or quotient that would need more
than 38 digits, which silently rounds at six places. These helpers choose
operand types whose results fit, so every value is exact before the final
rounding, and round half away from zero first to nine places and then to two,
the way a nine-place decimal type stores intermediate results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesline.functions.text import col
from salesline.schema import ROW_REVENUE, TOTAL_REVENUE


def row_net_revenue(
    quantity: str | Column, unit_price: str | Column, discount: str | Column, order: str | Column | None = None
) -> Column:
    """quantity * unit_price * (1 - discount), rounded to 9 then 2 places.

    quantity (19,0) times price (18,9) is exact at (38,9). A product below
    10^18 fits (27,9) and is multiplied by `1 - discount` at once. A larger
    one would need more than 38 digits, so only then its whole part and its
    fraction are multiplied apart. A result that does not fit the fact's
    decimal(20,2) stops the job with an error that names the order.
    """
    gross = col(quantity).cast("decimal(19,0)") * col(unit_price)
    factor = (F.lit(1) - col(discount)).cast("decimal(10,9)")
    usual = F.round(F.round(gross.try_cast("decimal(27,9)") * factor, 9), 2).try_cast(ROW_REVENUE)
    fraction = gross % F.lit(1).cast("decimal(1,0)")
    whole = ((gross - fraction).try_cast("decimal(27,0)") * factor).try_cast("decimal(30,9)")
    large = F.round(whole + F.round(fraction * factor, 9), 2).try_cast(ROW_REVENUE)
    name = F.lit("") if order is None else F.coalesce(col(order), F.lit(""))
    too_large = F.raise_error(F.concat(F.lit("net revenue does not fit decimal(20,2), order "), name)).cast(ROW_REVENUE)
    nothing = F.when(factor == 0, F.lit(0).cast(ROW_REVENUE))
    return F.coalesce(usual, F.when(gross.isNotNull() & factor.isNotNull(), F.coalesce(nothing, large, too_large)))


def _floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for non-negative integral decimals, exactly."""
    return ((num - num % den) / den).cast("decimal(38,0)")


def ratio_9_then_2(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half away from zero to 9 places, then to 2.

    `total` carries two decimal places and `count` is a whole number. The
    quotient is formed in integer cents with floor divisions, so no step
    rounds early. NULL when count is 0 or NULL.
    """
    t = col(total)
    n = col(count).cast("decimal(20,0)")
    cents = (t * F.lit(100)).cast("decimal(38,0)")
    a = F.abs(cents)
    # q9 = round(a / (100 n), 9) * 10^9 = floor((2 a 10^7 + n) / (2 n))
    q9 = _floor_div(a * F.lit(20_000_000) + n, n * F.lit(2))
    # q2 = round(q9 / 10^9, 2) * 100 = floor((2 q9 + 10^7) / (2 10^7))
    q2 = _floor_div(q9 * F.lit(2) + F.lit(10_000_000), F.lit(20_000_000).cast("decimal(20,0)"))
    signed = F.when(cents < 0, -q2).otherwise(q2)
    return F.when(n > 0, (signed / F.lit(100)).cast(TOTAL_REVENUE))


def share_9_then_2(total: str | Column, part: str | Column, whole: str | Column) -> Column:
    """total * part / whole rounded half away from zero to 9 places, then to 2.

    For a non-negative total with two decimal places and whole numbers `part`
    and `whole`; NULL when one of them is NULL. Whole cents and the remainder
    are scaled apart, which leaves room for large totals.
    """
    w = col(whole).cast("decimal(29,0)")
    product = (col(total) * F.lit(100)).cast("decimal(38,0)") * col(part).cast("decimal(29,0)")
    rest = (product % w).cast("decimal(29,0)")
    billionths = _floor_div(product - rest, w) * F.lit(10_000_000) + _floor_div(rest * F.lit(20_000_000) + w, w * F.lit(2))
    cents = _floor_div(billionths * F.lit(2) + F.lit(10_000_000), F.lit(20_000_000).cast("decimal(20,0)"))
    return (cents / F.lit(100)).cast(TOTAL_REVENUE)


def percent_rate(part: str | Column, whole: str | Column) -> Column:
    """100 * (part / whole) in double precision, rounded to two places."""
    p, w = col(part), col(whole)
    return F.when(w != 0, F.round(F.lit(100.0) * (p.cast("double") / w.cast("double")), 2))


def revenue_total(c: str | Column) -> Column:
    """Exact sum of two-place revenue values as decimal(30,2)."""
    return F.round(F.sum(col(c)), 2).cast(TOTAL_REVENUE)
