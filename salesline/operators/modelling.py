"""Other forms of the fact: completed, split into dimensions, and safe to share."""

from __future__ import annotations

import base64
import hmac
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.schema import FACT_COLUMNS

# ---------------------------------------------------------------- completing

COMPLETED_COLUMNS = ("customer_id", "customer_name", "state", "salesperson")


def complete_lines(fact: DataFrame) -> DataFrame:
    """The fact with missing buyers, states and sellers filled in, and `filled`: column_name and value of each.

    A missing value is taken from the other lines of the order if these agree
    on one. A name that is still missing is the one that most rows have for
    the same customer, the first of equally common ones.
    """
    # Only rows with a gap are joined; all others go straight to the copy.
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in COMPLETED_COLUMNS])
    one = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"order_{c}") for c in COMPLETED_COLUMNS]
    orders = fact.groupBy("order_id").agg(F.count_if(~whole).alias("gaps"), *one).where("gaps > 0").drop("gaps")
    rows = fact.where(~whole).join(orders, "order_id", "left")
    rows = rows.select(*fact.columns, *[F.coalesce(c, f"order_{c}").alias(f"new_{c}") for c in COMPLETED_COLUMNS])
    untouched = fact.where(whole).select(*fact.columns, *[F.col(c).alias(f"new_{c}") for c in COMPLETED_COLUMNS])
    known = untouched.unionByName(rows).where("new_customer_id IS NOT NULL AND new_customer_name IS NOT NULL")
    names = known.groupBy("new_customer_id", "new_customer_name").agg(F.count("*").alias("n"))
    order = Window.partitionBy("new_customer_id").orderBy(F.desc("n"), "new_customer_name")
    usual = names.withColumn("place", F.row_number().over(order)).where("place = 1").select("new_customer_id", F.col("new_customer_name").alias("usual_name"))
    rows = rows.join(usual, "new_customer_id", "left").withColumn("new_customer_name", F.coalesce("new_customer_name", "usual_name"))
    filled = [F.when(F.col(c).isNull() & F.col(f"new_{c}").isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(f"new_{c}").alias("filled_value"))) for c in COMPLETED_COLUMNS]
    columns = [F.col(f"new_{c}").alias(c) if c in COMPLETED_COLUMNS else F.col(c) for c in fact.columns]
    return untouched.unionByName(rows.drop("usual_name")).select(*columns, F.array_compact(F.array(*filled)).alias("filled"))


def filled_values(completed: DataFrame) -> DataFrame:
    return completed.select("order_id", F.inline("filled")).groupBy("order_id", "column_name", "filled_value").agg(F.count("*").alias("filled_rows"))


# ---------------------------------------------------------------- dimensions

DIMENSIONS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id", "customer_name"),
    "dim_place": ("region", "state"),
    "dim_product": ("product_category", "product_name"),
    "dim_channel": ("channel",),
    "dim_salesperson": ("salesperson",),
}


def dimension_key(dimension: str) -> str:
    return dimension.removeprefix("dim_") + "_key"


def dimension(fact: DataFrame, name: str) -> DataFrame:
    """Each combination of the dimension's attributes once, with a key. Store it before use: the keys are numbered anew each time."""
    return fact.select(*DIMENSIONS[name]).distinct().withColumn(dimension_key(name), F.monotonically_increasing_id())


def keyed_fact(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The fact with the attributes of all dimensions replaced by their keys; NULL is a value like any other.

    Customers come last: their table can be too large to send to every task,
    and the rows shuffled for them then have keys in place of the other texts.
    """
    replaced = {a for name in dimensions for a in DIMENSIONS[name]}
    columns = [*[c for c in fact.columns if c not in replaced], *map(dimension_key, dimensions)]
    for name, table in sorted(dimensions.items(), key=lambda d: d[0] == "dim_customer"):
        attributes = DIMENSIONS[name]
        other = table.withColumnsRenamed({a: f"dim_{a}" for a in attributes})
        same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"dim_{a}")) for a in attributes])
        fact = fact.join(other, same).drop(*attributes, *[f"dim_{a}" for a in attributes])
    return fact.select(*columns)


def dimension_sizes(dimensions: dict[str, DataFrame], keyed: DataFrame) -> DataFrame:
    """table_name, attribute_1, attribute_2 and fact_rows of every row of every dimension."""
    parts = []
    for name, table in dimensions.items():
        key = dimension_key(name)
        attributes = [F.col(a) for a in DIMENSIONS[name]] + [F.lit(None).cast("string")]
        rows = table.join(keyed.groupBy(key).agg(F.count("*").alias("fact_rows")), key, "left")
        parts.append(rows.select(F.lit(name).alias("table_name"), attributes[0].alias("attribute_1"), attributes[1].alias("attribute_2"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- sharing

STAND_INS = {"order_id": "order_key", "customer_id": "customer_key", "salesperson": "salesperson_key"}


def as_text(digest: bytes) -> str:
    """The whole digest in 43 letters, digits, `-` and `_`: stand-ins are most of the shared table."""
    return base64.urlsafe_b64encode(digest).rstrip(b"=").decode()


def pseudonymous(fact: DataFrame, secret: bytes) -> DataFrame:
    """The fact without names, its orders, customers and sellers replaced by keyed digests.

    The secret travels to the tasks inside the function, never as a value of
    the query, so it appears in no plan and no event log.
    """

    def stand_in(column: str) -> Column:
        @F.arrow_udf("string")
        def digest(values: pa.Array) -> pa.Array:
            kind = hmac.digest(secret, column.encode(), "sha256")
            return pa.array([None if v is None else as_text(hmac.digest(kind, v.encode(), "sha256")) for v in values.to_pylist()], pa.string())

        return digest(F.col(column)).alias(STAND_INS[column])

    return fact.select(*[stand_in(c) if c in STAND_INS else F.col(c) for c in FACT_COLUMNS if c != "customer_name"])
