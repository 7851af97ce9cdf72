"""Ranked answers to the six business questions, read from the marts.

Revenue in every answer is `net_revenue`, which includes pending, cancelled
and returned sales; recognized revenue is a separate, complementary figure.
Sorts add the remaining group keys as tie-breakers so the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.operators.profile import duplicate_profile


def volume_report(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows, surplus exact copies, clean rows and revenue-eligible rows."""
    clean = fact.agg(
        F.count("*").alias("valid_clean_rows"),
        F.count_if(F.col("is_revenue_eligible")).alias("revenue_eligible_rows"),
    )
    return duplicate_profile(raw).crossJoin(clean).select(
        "raw_rows", "exact_duplicate_rows", "valid_clean_rows", "revenue_eligible_rows"
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    return monthly.select("order_month", "net_revenue", "order_count").orderBy("order_month")


def category_ranking(category: DataFrame) -> DataFrame:
    return category.select(
        "product_category", "net_revenue", "order_count", "average_ticket"
    ).orderBy(F.desc("net_revenue"), F.asc("product_category"))


def top_products(product: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest net revenue across all categories.

    `orderBy` followed by `limit` plans as a per-partition top-k with one
    small merge, never a full sort.
    """
    return (
        product.select(
            "product_category", "product_name", "net_revenue", "order_count", "quantity_sold"
        )
        .orderBy(F.desc("net_revenue"), F.asc("product_name"), F.asc("product_category"))
        .limit(k)
    )


def region_channel_ranking(region_channel: DataFrame) -> DataFrame:
    return region_channel.select("region", "channel", "net_revenue", "order_count").orderBy(
        F.asc("region"), F.desc("net_revenue"), F.asc("channel")
    )


def return_ranking(returns: DataFrame) -> DataFrame:
    return returns.select(
        "product_category", "total_orders", "returned_orders", "return_rate_pct"
    ).orderBy(F.desc_nulls_last("return_rate_pct"), F.asc("product_category"))
