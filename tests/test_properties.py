"""Properties over generated dirty staging tables, and parsers against plain Python."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import column_values
from oracle import normalized
from salesline.functions import parsing
from salesline.operators import checks, clean, marts, profile
from salesline.schema import STAGING_COLUMNS, STAGING_SCHEMA

# Pools of made-up raw values per column, clean and dirty.
POOLS = {
    "order_id": ["SO-1", "SO-2", " SO-2", "so-3", "", None, "   "],
    "order_date": ["2024-01-05", "2024-1-5", "2023-12-31 ", "2024-02-30", "05/01/2024", None, "2204-03-01"],
    "customer_id": ["CUS-1", "", None, "\u00a0CUS-2"],
    "customer_name": ["Ana", "Bo Ltd", None, " "],
    "region": ["South", "North", " South", "", None],
    "state": ["sp", "SP", "rj", None, ""],
    "channel": ["Online", "online", "Store", None],
    "product_category": ["Books", "Toys", "", None],
    "product_name": ["Book", "Car", "Book\t", None],
    "quantity": ["1", "3", "+2", "0", "-1", "dois", "2.0", None, " 4 "],
    "unit_price": ["89.90", "R$ 89,90", "R$ 1.234,56", "1,234.56", "-1.00", "gratis", "(5.00)", None, "0"],
    "discount_pct": ["0.10", "10%", "5 %", "0,05", "7,5%", "150%", "10", "abc", None, "1"],
    "shipping_cost": ["5.00", "5,00", "-1.00", None, "0"],
    "payment_status": ["paid", "Paid", " PAID", "pending", "cancelled", "canceled", "refunded", None],
    "returned": ["FALSE", "true", "False ", "sim", "1", None],
    "salesperson": ["Seller", None, ""],
}

row_strategy = st.fixed_dictionaries({c: st.sampled_from(v) for c, v in POOLS.items()})
table_strategy = st.lists(row_strategy, min_size=1, max_size=25).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=len(rows), max_size=len(rows) + 8)
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(table_strategy)
def test_funnel_conservation_and_mart_totals(spark, rows):
    raw = spark.createDataFrame([tuple(r[c] for c in STAGING_COLUMNS) for r in rows], STAGING_SCHEMA)
    fact = clean.build_fact(raw)
    funnel = checks.volume_funnel(raw, fact).first()
    rejected = clean.rejects(clean.dedup_exact(raw)).count()
    assert funnel.raw_rows == len(rows)
    assert funnel.raw_rows == funnel.exact_duplicate_rows + rejected + funnel.clean_rows
    assert funnel.clean_rows <= funnel.unique_raw_rows <= funnel.raw_rows
    m = {name: build(fact) for name, build in marts.MART_BUILDERS.items()}
    statuses = [r.validation_status for r in checks.reconcile_totals(fact, m).collect()]
    assert statuses == (["PASS"] * 5 if funnel.clean_rows else ["FAIL"] * 5)
    assert fact.where(F.col("recognized_net_revenue") > F.col("net_revenue")).count() == 0
    again = clean.build_fact(raw.repartition(3))
    assert normalized(again.collect()) == normalized(fact.collect())
    totals = profile.all_value_counts(raw).groupBy("column_name").agg(F.sum("total_rows").alias("n"))
    assert {r.n for r in totals.collect()} == {len(rows)}


def py_trim(s):
    return s.strip(" \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                   "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def py_money(s):
    """The money rule written directly in Python, for comparison."""
    if s is None:
        return None
    t = py_trim(s)
    if "," in t:
        x = re.sub(r"[^0-9,.\-]", "", t).replace(".", "").replace(",", ".")
    else:
        x = re.sub(r"[^0-9.\-]", "", t)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x):
        return None
    v = Decimal(x).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 9 else None


def py_percent(s):
    if s is None:
        return None
    t = py_trim(s)
    shape = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    try:
        if "%" in t:
            x = re.sub(r"[^0-9.\-]", "", t)
            if not re.fullmatch(shape, x):
                return None
            v = (Decimal(x) / 100).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
        else:
            x = t.replace(",", ".")
            if not re.fullmatch(shape, x):
                return None
            v = Decimal(x).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 9 else None


def py_integer(s):
    if s is None:
        return None
    t = py_trim(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


text_strategy = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789.,-+% R$()e\u00a0\u3000\tabc", max_size=12),
    ),
    min_size=50,
    max_size=200,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(text_strategy)
def test_parsers_match_plain_python(spark, values):
    df = column_values(spark, values)
    got = df.select(
        "s",
        parsing.parse_money("s").alias("m"),
        parsing.parse_percent("s").alias("p"),
        parsing.parse_integer("s").alias("i"),
    ).collect()
    for r in got:
        assert r.m == py_money(r.s), r.s
        assert r.p == py_percent(r.s), r.s
        assert r.i == py_integer(r.s), r.s
