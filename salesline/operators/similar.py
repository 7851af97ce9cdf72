"""Rows and values that are almost equal: lines entered again with one change, and misspelt values.

Both are found by equality joins. Two rows that differ in one column are equal
without it, and two values that are one edit apart are equal once the right
character is left out of each.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesline.functions.text import clean_lower
from salesline.schema import STAGING_COLUMNS

SPELT_COLUMNS = ("region", "channel", "product_category", "product_name", "payment_status", "salesperson")
# A value is probably meant if it stands on at least so many times as many rows.
TIMES_AS_COMMON = 5
# Either half tells most rows apart: one has order and product, the other customer, date and amounts.
ORDER_HALF = ("order_id", "customer_name", "region", "product_name", "quantity", "discount_pct", "payment_status")
HALVES = (ORDER_HALF, tuple(c for c in STAGING_COLUMNS if c not in ORDER_HALF))


def alike_rows(distinct_rows: DataFrame) -> DataFrame:
    """Rows that agree with another one on either half of the columns, among them all near duplicates.

    Two rows that differ in one column are equal in the half without it. Other
    rows need no comparison by every single column.
    """
    digests = [F.xxhash64(F.lit(k), *half) for k, half in enumerate(HALVES)]
    halves = distinct_rows.select("row", F.explode(F.array(*digests)).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("rows")).where("rows > 1")
    rows = halves.join(shared, "half", "left_semi").select("row").distinct()
    return distinct_rows.join(rows, "row", "left_semi")


def masked_digests(distinct_rows: DataFrame) -> DataFrame:
    """(row, changed, digest) for each row and column: a digest of the other fifteen columns."""
    digests = [F.xxhash64(*[c for c in STAGING_COLUMNS if c != left_out]) for left_out in STAGING_COLUMNS]
    return distinct_rows.select("row", F.posexplode(F.array(*digests)).alias("changed", "digest"))


def near_duplicates(distinct_rows: DataFrame) -> DataFrame:
    """Pairs of rows that differ in exactly one column.

    `distinct_rows` has the sixteen staging columns and `row`, a fixed number
    for each. Each pair is returned once, as the row whose differing value
    comes first (NULL before any text), the column's name and the other value.
    Only digests of rows with a partner reach the join of the rows themselves,
    which then compares the columns.
    """
    digests = masked_digests(distinct_rows)
    shared = digests.groupBy("changed", "digest").agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")
    whole = distinct_rows.select("row", F.struct(*STAGING_COLUMNS).alias("r"))
    members = digests.join(shared, ["changed", "digest"]).join(whole, "row")
    value = F.get(F.array(*[F.col(f"r.{c}") for c in STAGING_COLUMNS]), F.col("changed"))
    members = members.select("changed", "digest", "r", value.alias("value"))
    others = members.select("changed", "digest", F.col("r").alias("other"), F.col("value").alias("other_value"))
    first = (F.col("value") < F.col("other_value")) | (F.col("value").isNull() & F.col("other_value").isNotNull())
    pairs = members.join(others, ["changed", "digest"]).where(first)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"other.{c}")) | (F.col("changed") == k) for k, c in enumerate(STAGING_COLUMNS)]
    name = F.get(F.array(*map(F.lit, STAGING_COLUMNS)), F.col("changed"))
    return pairs.where(reduce(and_, same)).select("r.*", name.alias("column_name"), "other_value")


def value_rows(raw: DataFrame, columns: tuple[str, ...] = SPELT_COLUMNS) -> DataFrame:
    """Rows for each trimmed, lower-cased value of the columns; missing values are left out."""
    lowered = raw.select(*[clean_lower(c).alias(c) for c in columns])
    # Equal rows are merged before each becomes one line for every column.
    counted = lowered.groupBy(*columns).agg(F.count("*").alias("rows"))
    long = counted.unpivot(["rows"], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.sum("rows").alias("total_rows"))


def _without(value: Column, at: Column) -> Column:
    """`value` without the character at a place counted from 1; place 0 leaves it whole."""
    return F.when(at == 0, value).otherwise(F.concat(F.substring(value, F.lit(1), at - 1), F.substring(value, at + 1, F.length(value))))


def misspelt_values(counts: DataFrame, times: int = TIMES_AS_COMMON) -> DataFrame:
    """Rare values with a common one that is one edit away.

    `counts` has column_name, value and total_rows. An edit inserts, deletes or
    replaces one character or swaps two neighbours. Edits that involve a digit
    do not count, so no digit is ever left out of a value.
    """
    value, at = F.col("value"), F.col("at")
    known = counts.withColumn("id", F.xxhash64("column_name", "value"))
    places = known.select("*", F.explode(F.sequence(F.lit(0), F.length(value))).alias("at"))
    places = places.withColumn("out", F.when(at > 0, F.substring(value, at, F.lit(1))).otherwise(""))
    # A value as long as a page has thousands of places, so it is not carried along with them.
    places = places.where(~F.col("out").rlike("^[0-9]$")).select("id", "total_rows", "at", "out", F.xxhash64("column_name", _without(value, at)).alias("rest"))
    left, right = (places.select("rest", F.struct("id", "total_rows", "at", "out").alias(side)) for side in "ab")
    near = left.join(right, "rest").where((F.col("b.total_rows") >= times * F.col("a.total_rows")) & (F.col("a.id") != F.col("b.id")))
    names = known.select("id", "column_name", "value")
    pairs = near.join(names.select(F.col("id").alias("a_id"), "column_name", F.col("value").alias("a_value")), F.col("a.id") == F.col("a_id"))
    pairs = pairs.join(names.select(F.col("id").alias("b_id"), F.col("value").alias("b_value")), F.col("b.id") == F.col("b_id"))
    pairs = pairs.withColumns({side: F.struct(F.col(f"{side}_value").alias("value"), f"{side}.total_rows", f"{side}.at", f"{side}.out") for side in "ab"})
    a, b = F.col("a"), F.col("b")
    pairs = pairs.where(_without(a["value"], a["at"]) == _without(b["value"], b["at"]))
    inserted = (a["at"] == 0) | (b["at"] == 0)
    # The same character left out one place apart means that it changed places with the one between.
    between = F.substring(_without(a["value"], a["at"]), F.least(a["at"], b["at"]), F.lit(1))
    swapped = (a["out"] == b["out"]) & (F.abs(a["at"] - b["at"]) == 1) & ~between.rlike("^[0-9]$")
    near = pairs.where(inserted | (a["at"] == b["at"]) | swapped)
    order = Window.partitionBy("column_name", "a.value").orderBy(F.desc("b.total_rows"), "b.value")
    best = near.withColumn("place", F.row_number().over(order)).where("place = 1")
    return best.select(
        "column_name",
        F.col("a.value").alias("value"),
        F.col("a.total_rows").alias("total_rows"),
        F.col("b.value").alias("suggested_value"),
        F.col("b.total_rows").alias("suggested_rows"),
    )
