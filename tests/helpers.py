"""Small builders for test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesline.schema import STAGING_COLUMNS, STAGING_SCHEMA

# A valid raw row; tests override single fields. All values are made up.
BASE_ROW = {
    "order_id": "SO-1",
    "order_date": "2024-01-05",
    "customer_id": "CUS-1",
    "customer_name": "Test Buyer",
    "region": "South",
    "state": "SP",
    "channel": "Online",
    "product_category": "Books",
    "product_name": "Test Book",
    "quantity": "3",
    "unit_price": "89.90",
    "discount_pct": "0.10",
    "shipping_cost": "5.00",
    "payment_status": "paid",
    "returned": "FALSE",
    "salesperson": "Test Seller",
}


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [tuple({**BASE_ROW, **r}[c] for c in STAGING_COLUMNS) for r in rows]
    return spark.createDataFrame(data, STAGING_SCHEMA)


def column_values(spark: SparkSession, values: list) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "s string")
