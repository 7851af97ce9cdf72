"""The five aggregate marts and the fact summary.

Every distinct order count is computed in two steps: the fact is first grouped
by the mart key and `order_id` (partially aggregated before its shuffle, so a
hot key or order costs one row per map task), then by the mart key alone,
where `count(*)` and `count_if(flag)` count distinct orders. This replaces
Spark's `Expand` plan for two distinct counts in one aggregate, which would
copy every fact row once per distinct expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.functions.decimals import percent_rate, ratio_9_then_2, revenue_total


def _per_order(fact: DataFrame, keys: list, **measures) -> DataFrame:
    return fact.groupBy(*keys, "order_id").agg(*[e.alias(n) for n, e in measures.items()])


def monthly_sales(fact: DataFrame) -> DataFrame:
    """One row per calendar month with fact rows; `order_month` is its first day."""
    per_order = _per_order(
        fact,
        [F.trunc("order_date", "month").alias("order_month")],
        net=F.sum("net_revenue"),
        recognized=F.sum("recognized_net_revenue"),
        eligible=F.max("is_revenue_eligible"),
    )
    return per_order.groupBy("order_month").agg(
        revenue_total("net").alias("net_revenue"),
        F.count("*").alias("order_count"),
        revenue_total("recognized").alias("recognized_net_revenue"),
        F.count_if(F.col("eligible")).alias("eligible_order_count"),
    )


def category_totals(fact: DataFrame) -> DataFrame:
    """What both category marts are made of: revenue and distinct orders per category.

    An order counts as returned in a category when any of its rows there is.
    """
    per_order = _per_order(
        fact,
        ["product_category"],
        net=F.sum("net_revenue"),
        recognized=F.sum("recognized_net_revenue"),
        any_returned=F.max("returned"),
    )
    return per_order.groupBy("product_category").agg(
        revenue_total("net").alias("net_revenue"),
        F.count("*").alias("order_count"),
        revenue_total("recognized").alias("recognized_net_revenue"),
        F.count_if(F.col("any_returned")).alias("returned_orders"),
    )


def category_sales(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders, average ticket and recognized revenue per category."""
    return sales_from_totals(category_totals(fact))


def sales_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "product_category",
        "net_revenue",
        "order_count",
        ratio_9_then_2("net_revenue", "order_count").alias("average_ticket"),
        "recognized_net_revenue",
    )


def product_sales(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders, units sold and recognized revenue per category and product."""
    per_order = _per_order(
        fact,
        ["product_category", "product_name"],
        net=F.sum("net_revenue"),
        recognized=F.sum("recognized_net_revenue"),
        units=F.sum("quantity"),
    )
    return per_order.groupBy("product_category", "product_name").agg(
        revenue_total("net").alias("net_revenue"),
        F.count("*").alias("order_count"),
        F.sum("units").cast("bigint").alias("quantity_sold"),
        revenue_total("recognized").alias("recognized_net_revenue"),
    )


def region_channel_sales(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and recognized revenue per region and channel."""
    per_order = _per_order(
        fact,
        ["region", "channel"],
        net=F.sum("net_revenue"),
        recognized=F.sum("recognized_net_revenue"),
    )
    return per_order.groupBy("region", "channel").agg(
        revenue_total("net").alias("net_revenue"),
        F.count("*").alias("order_count"),
        revenue_total("recognized").alias("recognized_net_revenue"),
    )


def category_returns(fact: DataFrame) -> DataFrame:
    """Distinct orders, returned orders and return rate per category."""
    return returns_from_totals(category_totals(fact))


def returns_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "product_category",
        F.col("order_count").alias("total_orders"),
        "returned_orders",
        percent_rate("returned_orders", "order_count").alias("return_rate_pct"),
    )


def fact_summary(fact: DataFrame) -> DataFrame:
    """One row: rows, eligible rows, date range, distinct months and revenue totals."""
    return fact.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("is_revenue_eligible")).alias("revenue_eligible_rows"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.count_distinct(F.trunc("order_date", "month")).alias("total_months"),
        revenue_total("net_revenue").alias("total_net_revenue"),
        revenue_total("recognized_net_revenue").alias("total_recognized_net_revenue"),
    )


# What the marts group by. `all_totals` tells the groupings apart by name.
GROUPINGS = {
    "month": ("order_month",),
    "category": ("product_category",),
    "product": ("product_category", "product_name"),
    "region_channel": ("region", "channel"),
}
GROUPING_KEYS = ("order_month", "product_category", "product_name", "region", "channel")
# Rows of an order stay together in parts of about this many rows, which bounds a task's memory.
ROWS_PER_PART = 250_000


def all_totals(fact: DataFrame) -> DataFrame:
    """The totals of all groupings in one table, from one shuffle of the fact by order.

    A row has the keys of its own grouping; the others are NULL.
    """
    measures = ("net_revenue", "recognized_net_revenue", "quantity", "is_revenue_eligible", "returned")
    rows = fact.withColumn("order_month", F.trunc("order_date", "month")).select("order_id", *GROUPING_KEYS, *measures)
    rows = rows.repartition(1 + fact.count() // ROWS_PER_PART, "order_id")
    types = dict(rows.dtypes)
    places = [
        F.struct(F.lit(name).alias("grouping"), *[(F.col(k) if k in keys else F.lit(None).cast(types[k])).alias(k) for k in GROUPING_KEYS])
        for name, keys in GROUPINGS.items()
    ]
    lines = rows.select("order_id", *measures, F.inline(F.array(*places)))
    per_order = _per_order(
        lines,
        ["grouping", *GROUPING_KEYS],
        net=F.sum("net_revenue"),
        recognized=F.sum("recognized_net_revenue"),
        units=F.sum("quantity"),
        eligible=F.max("is_revenue_eligible"),
        any_returned=F.max("returned"),
    )
    return per_order.groupBy("grouping", *GROUPING_KEYS).agg(
        revenue_total("net").alias("net_revenue"),
        F.count("*").alias("order_count"),
        revenue_total("recognized").alias("recognized_net_revenue"),
        F.count_if(F.col("eligible")).alias("eligible_order_count"),
        F.sum("units").cast("bigint").alias("quantity_sold"),
        F.count_if(F.col("any_returned")).alias("returned_orders"),
    )


def mart_from_totals(totals: DataFrame, mart: str) -> DataFrame:
    """A mart with the columns that its builder gives, read off `all_totals`."""
    grouping, shape = FROM_TOTALS[mart]
    return shape(totals.where(F.col("grouping") == grouping))


# Mart table name -> builder, in the order the mart job writes them.
MART_BUILDERS = {
    "agg_monthly_sales": monthly_sales,
    "agg_category_sales": category_sales,
    "agg_product_sales": product_sales,
    "agg_region_channel_sales": region_channel_sales,
    "agg_category_returns": category_returns,
}
# Mart table name -> its grouping in `all_totals`, and how its columns follow from the totals.
FROM_TOTALS = {
    "agg_monthly_sales": ("month", lambda t: t.select("order_month", "net_revenue", "order_count", "recognized_net_revenue", "eligible_order_count")),
    "agg_category_sales": ("category", sales_from_totals),
    "agg_product_sales": ("product", lambda t: t.select("product_category", "product_name", "net_revenue", "order_count", "quantity_sold", "recognized_net_revenue")),
    "agg_region_channel_sales": ("region_channel", lambda t: t.select("region", "channel", "net_revenue", "order_count", "recognized_net_revenue")),
    "agg_category_returns": ("category", returns_from_totals),
}


def customer_concentration(fact: DataFrame) -> DataFrame:
    """Net revenue, distinct orders and revenue share per customer, largest first.

    Rows without a customer id form one group. The share divides by the
    total of the per-customer sums (equal to the fact total), a one-row
    aggregate joined to every customer row, so the fact is read once.
    """
    per_order = _per_order(fact, ["customer_id"], net=F.sum("net_revenue"))
    per_customer = per_order.groupBy("customer_id").agg(
        revenue_total("net").alias("net_revenue"), F.count("*").alias("order_count")
    )
    total = per_customer.agg(revenue_total("net_revenue").alias("_total"))
    share = F.when(
        F.col("_total") != 0,
        F.round(F.lit(100.0) * (F.col("net_revenue").cast("double") / F.col("_total").cast("double")), 4),
    )
    return (
        per_customer.crossJoin(total)
        .select("customer_id", "net_revenue", "order_count", share.alias("revenue_share_pct"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_first("customer_id"))
    )
