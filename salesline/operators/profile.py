"""Profiling the raw staging table before any cleaning.

Profiles read the text exactly as stored: no trimming, case kept, NULL its
own value. Whole-row comparisons treat NULL as equal to NULL and `''` as
different from NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesline.functions import parsing
from salesline.operators import clean
from salesline.functions.text import is_blank
from salesline.schema import STAGING_COLUMNS


def row_count(raw: DataFrame) -> DataFrame:
    """One row: `raw_rows`, every row counted, copies included."""
    return raw.agg(F.count("*").alias("raw_rows"))


def row_copies(raw: DataFrame, cols: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Each distinct raw row with its number of occurrences as `copies`."""
    if tuple(cols) == STAGING_COLUMNS:
        return clean.row_copies(raw)
    return raw.groupBy(*cols).agg(F.count("*").alias("copies"))


def duplicate_profile(raw: DataFrame, cols: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """`raw_rows, unique_raw_rows, exact_duplicate_rows` (surplus copies).

    Rows are told apart by 128 bits of digests, which keep NULL equal to NULL,
    so the rows themselves are not shuffled for a count.
    """
    copies = raw.select(*clean.row_digests(cols)).groupBy("digest_1", "digest_2").agg(F.count("*").alias("copies"))
    counts = copies.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"), F.count("*").alias("unique_raw_rows"))
    return counts.select(
        "raw_rows",
        "unique_raw_rows",
        (F.col("raw_rows") - F.col("unique_raw_rows")).alias("exact_duplicate_rows"),
    )


def exact_duplicate_groups(raw: DataFrame, cols: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Distinct raw rows stored more than once, with their number of copies."""
    return row_copies(raw, cols).where(F.col("copies") >= 2)


def value_counts(raw: DataFrame, column: str) -> DataFrame:
    """Frequency of each raw spelling of one column, most frequent first."""
    return (
        raw.groupBy(column)
        .agg(F.count("*").alias("total_rows"))
        .orderBy(F.desc("total_rows"), F.asc_nulls_first(column))
    )


def all_value_counts(raw: DataFrame, cols: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """`column_name, value, total_rows` for every column and raw value.

    One scan: the table is unpivoted into (column, value) pairs and counted in
    a single partially-aggregated group-by.
    """
    pairs = raw.select(*cols).unpivot(
        ids=[], values=list(cols), variableColumnName="column_name", valueColumnName="value"
    )
    return pairs.groupBy("column_name", "value").agg(F.count("*").alias("total_rows"))


def missing_counts(raw: DataFrame, cols: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Per column: position, NULL rows and blank (empty after trimming) rows.

    A single global aggregate computes all counts, then one row per column is
    unfolded from it.
    """
    measures = []
    for c in cols:
        measures.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        measures.append(F.count_if(is_blank(c)).alias(f"b__{c}"))
    counts = raw.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).cast("bigint").alias("ordinal_position"),
                F.col(f"n__{c}").alias("null_rows"),
                F.col(f"b__{c}").alias("blank_rows"),
            )
            for i, c in enumerate(cols, start=1)
        ]
    )
    return counts.select(F.inline(rows))


def uncastable_rows(raw: DataFrame, column: str = "quantity", keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Raw key and value where the trimmed value is not a 64-bit integer (NULL included)."""
    return raw.where(parsing.parse_integer(column).isNull()).select(*keys, column)


def nonstandard_money_rows(
    raw: DataFrame, column: str = "unit_price", keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Raw key and value where the untrimmed text has a character besides digits, `.`, `-`."""
    return raw.where(parsing.has_nonstandard_money_chars(column)).select(*keys, column)


def percent_sign_rows(
    raw: DataFrame, column: str = "discount_pct", keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Raw key and value where the value contains `%`."""
    return raw.where(F.col(column).contains("%")).select(*keys, column)


SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("is_nullable", T.StringType(), False),
        T.StructField("ordinal_position", T.LongType(), False),
    ]
)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """`column_name, data_type, is_nullable, ordinal_position` of a table, in order.

    Read from the table's schema, so no data is scanned.
    """
    rows = [
        (f.name, f.dataType.simpleString().upper(), "YES" if f.nullable else "NO", i)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def profile_summary(raw: DataFrame) -> DataFrame:
    """One row: duplicate profile and the row counts of the three format probes.

    Each row is probed where it is read. Only its digests and the three answers
    are shuffled, and a task keeps no text of the rows that it counts.
    """
    probes = {
        "uncastable_quantity_rows": parsing.parse_integer("quantity").isNull(),
        "nonstandard_price_rows": parsing.has_nonstandard_money_chars("unit_price"),
        "percent_discount_rows": F.col("discount_pct").contains("%"),
    }
    probed = raw.select(*clean.row_digests(STAGING_COLUMNS), *[F.coalesce(p, F.lit(False)).alias(n) for n, p in probes.items()])
    copies = probed.repartition(*clean.DIGESTS).groupBy(*clean.DIGESTS, *probes).agg(F.count("*").alias("copies"))
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count("*").alias("unique_raw_rows"),
        *[F.coalesce(F.sum(F.when(F.col(n), F.col("copies"))), F.lit(0)).cast("bigint").alias(n) for n in probes],
    ).select(
        "raw_rows",
        "unique_raw_rows",
        (F.col("raw_rows") - F.col("unique_raw_rows")).alias("exact_duplicate_rows"),
        "uncastable_quantity_rows",
        "nonstandard_price_rows",
        "percent_discount_rows",
    )
