"""Data-quality checks and reconciliation between raw, fact and marts.

Every check computes its metrics in one aggregate and then fans the single
row out into labelled result rows, so each input is scanned once per check.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesline.functions.decimals import revenue_total
from salesline.operators import clean, marts
from salesline.operators.profile import duplicate_profile


class MetricGateError(RuntimeError):
    """A fact failed its expected-metrics gate and must not be published."""


@dataclass(frozen=True)
class FactExpectations:
    """Expected sizes of a fact build; a caller gives all of them or none."""

    clean_rows: int
    eligible_rows: int
    months: int


@dataclass(frozen=True)
class ScorecardExpectations:
    """Expected volumes of raw table and fact; a caller gives all of them or none."""

    raw_rows: int
    exact_duplicate_rows: int
    clean_rows: int
    revenue_eligible_rows: int


# The first export of the feed, against which a build is measured unless the caller expects other sizes.
FIRST_EXPORT_FACT = FactExpectations(clean_rows=4998, eligible_rows=4895, months=6)
FIRST_EXPORT = ScorecardExpectations(raw_rows=5000, exact_duplicate_rows=1, clean_rows=4998, revenue_eligible_rows=4895)


def fact_metrics(fact: DataFrame, expected: FactExpectations = FIRST_EXPORT_FACT) -> DataFrame:
    """One row: clean rows, eligible rows, distinct months and `passed`."""
    m = fact.agg(
        F.count("*").alias("clean_rows"),
        F.count_if(F.col("is_revenue_eligible")).alias("revenue_eligible_rows"),
        F.count_distinct(F.date_format("order_date", "yyyy-MM")).alias("total_months"),
    )
    passed = (
        (F.col("clean_rows") == F.lit(expected.clean_rows))
        & (F.col("revenue_eligible_rows") == F.lit(expected.eligible_rows))
        & (F.col("total_months") == F.lit(expected.months))
    )
    return m.withColumn("passed", passed)


def enforce_fact_metrics(metrics: DataFrame, expected: FactExpectations) -> dict:
    """Raise `MetricGateError` naming each failed metric; return the metrics otherwise."""
    row = metrics.first().asDict()
    wanted = {
        "clean_rows": expected.clean_rows,
        "revenue_eligible_rows": expected.eligible_rows,
        "total_months": expected.months,
    }
    failed = [f"{k}: expected {v}, got {row[k]}" for k, v in wanted.items() if row[k] != v]
    if failed:
        raise MetricGateError("fact gate failed; " + "; ".join(failed))
    return row


def _fact_volume(fact: DataFrame, clean_name: str = "clean_rows") -> DataFrame:
    return fact.agg(
        F.count("*").alias(clean_name),
        F.count_if(F.col("is_revenue_eligible")).alias("revenue_eligible_rows"),
    )


def volume_funnel(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw, distinct, duplicate, clean and revenue-eligible row counts."""
    return duplicate_profile(raw).crossJoin(_fact_volume(fact))


def null_counts(
    fact: DataFrame,
    cols=("order_id", "order_date", "quantity", "unit_price", "discount_pct", "net_revenue"),
) -> DataFrame:
    """One row of `null_<column>` counts."""
    return fact.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def range_violations(fact: DataFrame) -> DataFrame:
    """Out-of-range numeric values; a NULL value is not counted."""
    c = F.col
    return fact.agg(
        F.count_if(c("quantity") <= 0).alias("invalid_quantity"),
        F.count_if(c("unit_price") < 0).alias("invalid_unit_price"),
        F.count_if(~c("discount_pct").between(0, 1)).alias("invalid_discount"),
        F.count_if(c("shipping_cost") < 0).alias("invalid_shipping_cost"),
    )


def status_breakdown(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("payment_status", "returned")
        .agg(F.count("*").alias("total_rows"))
        .orderBy(F.asc_nulls_first("payment_status"), F.asc_nulls_first("returned"))
    )


def _fan_out(one_row: DataFrame, items: list[tuple[str, ...]], fields: list[str]) -> DataFrame:
    """Turn one metrics row into labelled rows, keeping the given order."""
    structs = [
        F.struct(F.lit(i).alias("_order"), *[v.alias(f) for f, v in zip(fields, values)])
        for i, values in enumerate(items)
    ]
    return one_row.select(F.inline(F.array(*structs))).orderBy("_order").drop("_order")


def _text(c: Column) -> Column:
    return c.cast("string")


def scorecard(
    raw: DataFrame, fact: DataFrame, expected: ScorecardExpectations = FIRST_EXPORT
) -> DataFrame:
    """Six ordered PASS/FAIL checks; values are decimal integer text.

    Rows five and six count NULLs as violations (unlike `range_violations`),
    and row six sums violations over four columns rather than counting rows.
    """
    c = F.col
    fact_stats = fact.agg(
        F.count("*").alias("clean_rows"),
        F.count_if(c("is_revenue_eligible")).alias("revenue_eligible_rows"),
        (F.count_if(c("order_id").isNull()) + F.count_if(c("order_date").isNull())).alias(
            "required_nulls"
        ),
        (
            F.count_if(c("quantity").isNull() | (c("quantity") <= 0))
            + F.count_if(c("unit_price").isNull() | (c("unit_price") < 0))
            + F.count_if(c("discount_pct").isNull() | ~c("discount_pct").between(0, 1))
            + F.count_if(c("shipping_cost").isNull() | (c("shipping_cost") < 0))
        ).alias("invalid_numbers"),
    )
    metrics = duplicate_profile(raw).crossJoin(fact_stats)
    checks = [
        ("raw_rows", expected.raw_rows),
        ("exact_duplicate_rows", expected.exact_duplicate_rows),
        ("clean_rows", expected.clean_rows),
        ("revenue_eligible_rows", expected.revenue_eligible_rows),
        ("required_nulls", 0),
        ("invalid_numbers", 0),
    ]
    items = [
        (
            F.lit(name),
            _text(c(name)),
            F.lit(str(want)),
            F.when(c(name) == F.lit(want), F.lit("PASS")).otherwise(F.lit("FAIL")),
        )
        for name, want in checks
    ]
    return _fan_out(
        metrics, items, ["validation_name", "actual_value", "expected_value", "validation_status"]
    )


def _status(difference: Column, tolerance) -> Column:
    ok = F.abs(difference) < F.lit(tolerance).cast("decimal(10,2)")
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def reconcile_totals(
    fact: DataFrame, mart_tables: Mapping[str, DataFrame], tolerance: str = "0.01"
) -> DataFrame:
    """Five checks of mart revenue totals against the fact, within a tolerance.

    `difference` is mart minus fact; a NULL total (empty input) fails.
    """
    f = fact.agg(
        revenue_total("net_revenue").alias("fact_net"),
        revenue_total("recognized_net_revenue").alias("fact_recognized"),
    )
    checks = [
        ("monthly_net", "agg_monthly_sales", "net_revenue", "fact_net"),
        ("category_net", "agg_category_sales", "net_revenue", "fact_net"),
        ("product_net", "agg_product_sales", "net_revenue", "fact_net"),
        ("region_channel_net", "agg_region_channel_sales", "net_revenue", "fact_net"),
        ("monthly_recognized", "agg_monthly_sales", "recognized_net_revenue", "fact_recognized"),
    ]
    # Each mart is summed once; the monthly mart gives both of its totals.
    sums: dict[str, DataFrame] = {}
    for table in dict.fromkeys(t for _, t, _, _ in checks):
        cols = sorted({m for _, t, m, _ in checks if t == table})
        sums[table] = mart_tables[table].agg(
            *[revenue_total(m).alias(f"{table}__{m}") for m in cols]
        )
    totals = f
    for s in sums.values():
        totals = totals.crossJoin(s)
    items = []
    for name, table, measure, fact_col in checks:
        fact_v = F.col(fact_col)
        mart_v = F.col(f"{table}__{measure}")
        diff = F.round(mart_v - fact_v, 2).cast("decimal(30,2)")
        items.append((F.lit(name), fact_v, mart_v, diff, _status(mart_v - fact_v, tolerance)))
    return _fan_out(
        totals,
        items,
        ["validation_name", "fact_value", "aggregate_value", "difference", "validation_status"],
    )


# The grain each mart promises, reported next to its size.
MART_GRAIN = {
    "agg_category_returns": "one row per category",
    "agg_category_sales": "one row per category",
    "agg_monthly_sales": "one row per month",
    "agg_product_sales": "one row per category and product",
    "agg_region_channel_sales": "one row per region and channel",
}


def table_row_counts(mart_tables: Mapping[str, DataFrame]) -> DataFrame:
    """`table_name, row_count, expected_description` for each mart, by name."""
    parts = [
        mart_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(MART_GRAIN[name]).alias("expected_description"),
        )
        for name in sorted(MART_GRAIN)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def reconcile_returns(stored: DataFrame, fact: DataFrame, how: str = "inner", tolerance: float = 0.01) -> DataFrame:
    """Recompute category returns from the fact and compare with the stored mart.

    The default inner match hides a category missing on either side, as the
    original check did; `how="full"` reports such a category as FAIL.
    """
    measures = ["total_orders", "returned_orders", "return_rate_pct"]
    a = stored.select("product_category", *[F.col(m).alias(f"aggregate_{m}") for m in measures])
    r = marts.category_returns(fact).select(
        "product_category", *[F.col(m).alias(f"recalculated_{m}") for m in measures]
    )
    joined = a.join(r, ["product_category"], how)
    ok = (
        (F.col("aggregate_total_orders") == F.col("recalculated_total_orders"))
        & (F.col("aggregate_returned_orders") == F.col("recalculated_returned_orders"))
        & (F.abs(F.col("aggregate_return_rate_pct") - F.col("recalculated_return_rate_pct")) < tolerance)
    )
    return joined.select(
        "product_category",
        "aggregate_total_orders",
        "recalculated_total_orders",
        "aggregate_returned_orders",
        "recalculated_returned_orders",
        "aggregate_return_rate_pct",
        "recalculated_return_rate_pct",
        F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias(
            "validation_status"
        ),
    ).orderBy("product_category")


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected distinct rows per first failing rule, largest first."""
    return (
        rejected.groupBy(clean.REJECTION_REASON)
        .agg(F.count("*").alias("rejected_rows"))
        .orderBy(F.desc("rejected_rows"), F.asc(clean.REJECTION_REASON))
    )


def normalized_duplicates(fact: DataFrame) -> DataFrame:
    """Fact rows equal in all nineteen columns although their raw rows differed."""
    return (
        fact.groupBy(*fact.columns)
        .agg(F.count("*").alias("fact_copies"))
        .where(F.col("fact_copies") >= 2)
        .select("order_id", "product_name", "order_date", "fact_copies")
    )
