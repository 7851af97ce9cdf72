"""Compare a Spark query with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "stg_sales_raw",
    "csv_upload_lines",
    "uploads",
    "upload_controls",
    "lineitem",
    "orders",
    "part",
    "supplier",
    "customer",
    "nation",
    "region",
)


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        try:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        except duckdb.Error:
            pass
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, con) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against DuckDB SQL."""
    srows = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    drows = cur.fetchall()
    dcols = [d[0] for d in cur.description]
    if list(dcols) != list(spark_df.columns):
        return False, f"columns differ: spark {spark_df.columns} duckdb {dcols}"
    a, b = normalized(srows), normalized(drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"spark {len(srows)} rows, duckdb {len(drows)}; only spark {only_s}; only duckdb {only_d}"
