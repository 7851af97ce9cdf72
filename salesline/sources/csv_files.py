"""Loading CSV files straight into the all-string staging table, and writing them.

Every field stays text exactly as typed: no type inference, no trimming. An
unquoted empty field loads as NULL and a quoted empty field as `''`, so the
two stay different rows for the exact deduplication. Column order comes from
the header, which must name the sixteen staging columns; every file's header
is checked against it, and a malformed record stops the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesline.schema import STAGING_COLUMNS

# A value no field holds, so that only unquoted empty fields become NULL.
_NO_NULL_TEXT = "\u0000"
_BOM = "\ufeff"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NO_NULL_TEXT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of the first file under `path`."""
    first = spark.read.options(**{**CSV_OPTIONS, "enforceSchema": "true"}).csv(path).columns
    return [c.removeprefix(_BOM) for c in first]


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sixteen staging columns of the CSV files under `path`, all as strings."""
    names = header_columns(spark, path)
    missing = [c for c in STAGING_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"CSV header lacks staging columns: {missing}")
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path).select(*STAGING_COLUMNS)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write staging rows as CSV with a header; NULL as an empty field, `''` quoted."""
    df.select(*STAGING_COLUMNS).write.mode("errorifexists").options(
        header="true",
        quote='"',
        escape='"',
        emptyValue='""',
        nullValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)
