"""Approximate distinct order counts for feeds too large for exact distincts.

Each group builds a DataSketches HyperLogLog sketch per partition; sketches
are merged after the shuffle, so no order id is shuffled and the cost is one
fixed-size sketch per group and partition instead of one row per distinct
(group, order). Sketches hold their registers as one binary value, which keeps
the aggregate inside generated code. With 2^16 registers the standard error
is about 0.4%, so estimates stay within 2% of the exact count with a wide
margin; small groups are counted exactly by the sketch's list mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 16


def approx_distinct(c, lg_k: int = DEFAULT_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_monthly_orders(fact: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    return fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        approx_distinct(F.col("order_id"), lg_k).alias("approx_order_count")
    )


def approx_category_orders(fact: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    return fact.groupBy("product_category").agg(
        approx_distinct(F.col("order_id"), lg_k).alias("approx_total_orders"),
        approx_distinct(F.when(F.col("returned"), F.col("order_id")), lg_k).alias(
            "approx_returned_orders"
        ),
    )
