"""Column lists and types shared by every layer of the sales feed.

The staging layer keeps every field as text exactly as it arrived; the fact
layer holds typed, validated rows; the marts hold one row per group key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen staging columns, in the order the staging table stores them.
STAGING_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "state",
    "channel",
    "product_category",
    "product_name",
    "quantity",
    "unit_price",
    "discount_pct",
    "shipping_cost",
    "payment_status",
    "returned",
    "salesperson",
)

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

# Decimal types: parsed inputs, per-row revenue and group totals.
INPUT_DECIMAL = T.DecimalType(18, 9)
ROW_REVENUE = T.DecimalType(20, 2)
TOTAL_REVENUE = T.DecimalType(30, 2)

# Free-text columns: trimmed, empty turned into NULL, case kept.
TEXT_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "customer_name",
    "region",
    "channel",
    "product_category",
    "product_name",
    "salesperson",
)

# Columns the fact may hold as NULL; every other fact column is required.
OPTIONAL_COLUMNS: tuple[str, ...] = ("customer_id", "customer_name", "state", "salesperson")

# Payment statuses a fact row may carry after normalising.
ALLOWED_PAYMENT_STATUSES: tuple[str, ...] = ("paid", "pending", "cancelled")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("unit_price", INPUT_DECIMAL, True),
        T.StructField("discount_pct", INPUT_DECIMAL, True),
        T.StructField("shipping_cost", INPUT_DECIMAL, True),
        T.StructField("payment_status", T.StringType(), True),
        T.StructField("returned", T.BooleanType(), True),
        T.StructField("salesperson", T.StringType(), True),
        T.StructField("net_revenue", ROW_REVENUE, True),
        T.StructField("is_revenue_eligible", T.BooleanType(), True),
        T.StructField("recognized_net_revenue", ROW_REVENUE, True),
    ]
)

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)
PARSED_COLUMNS: tuple[str, ...] = FACT_COLUMNS[:16]

# Fact clustering keys: the columns most reports filter and group on.
FACT_CLUSTER_KEYS: tuple[str, ...] = ("product_category", "region", "channel")

# Names of the stored layers.
STAGING_TABLE = "stg_sales_raw"
FACT_TABLE = "fact_sales_clean"
MART_TABLES: tuple[str, ...] = (
    "agg_monthly_sales",
    "agg_category_sales",
    "agg_product_sales",
    "agg_region_channel_sales",
    "agg_category_returns",
)
