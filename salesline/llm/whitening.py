"""Whitening of vectors: uncorrelated components of equal spread.

The covariance is added up over all rows in two passes, the second on rows
that are already centred. Its eigenvectors are few and small, so every task
gets them and turns its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.llm.spectral import eigenvectors
from salesline.llm.tables import saved
from salesline.llm.vectors import as_matrix

COMPONENTS = 32
# Vectors that are turned into one matrix at a time.
ROWS_AT_ONCE = 4_096


def _chunks(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    return (as_matrix(vectors.slice(k, ROWS_AT_ONCE), width) for k in range(0, len(vectors), ROWS_AT_ONCE))


def _totals(rows: DataFrame, width: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the matrix that `products` gives for a part of them.

    Each task adds up its own rows; the sums meet line by line of the matrix.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for chunk in _chunks(batch["vector"], width):
                new = products(chunk)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def added(lines: pa.Table) -> pa.Table:
        return pa.table({"line": lines["line"][:1], "sums": pa.array([np.sum(as_matrix(lines["sums"], len(lines["sums"][0])), axis=0)], pa.list_(pa.float64()))})

    schema = "line int, sums array<double>"
    lines = rows.select("vector").mapInArrow(partial, schema).groupBy("line").applyInArrow(added, schema)
    return np.array([r.sums for r in lines.orderBy("line").collect()])


def _with_one(rows: np.ndarray) -> np.ndarray:
    """Products of a matrix that has a column of ones in front: number of rows, sums and products of columns."""
    rows = np.concatenate((np.ones((len(rows), 1)), rows), axis=1)
    return rows.T @ rows


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, up to `most` of them by falling variance.

    `vectors` has vec_id and vector, whose entries are whole numbers. One row
    for each vector and component: vec_id, component (from 1), n (vectors),
    deviation (squared distance of the vector times n from the sum of all
    vectors, exact; null beyond 64 bits), whitened, explained (the component's
    share of all variance) and identity_error (how far the covariance of the
    whitened rows is from the identity at most). Vectors that are missing or
    hold missing entries are left out, shorter ones count as followed by
    zeros, and repeated rows all count. Directions in which nothing varies are
    no components, so equal vectors alone give no rows.
    """
    rows = vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = saved(rows.select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "whole-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    n, *sums = _totals(rows, width, lambda x: np.concatenate(([len(x)], x.sum(axis=0)))[None].astype(float))[0]
    centre = np.rint(np.array(sums) / n).astype(np.int64)
    # Rows less the nearest whole centre are small, so their sums and products are exact.
    products = _totals(rows, width, lambda x: _with_one((x - centre).astype(float)))
    rest = products[0, 1:]
    covariance = (products[1:, 1:] - np.outer(rest, rest) / n) / n
    variances, axes = eigenvectors(covariance)
    kept = min(most, int((variances > variances[0] * width * np.finfo(float).eps).sum()))
    turn = axes[:, :kept] / np.sqrt(variances[:kept])

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ turn

    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    check = _totals(rows, width, lambda x: _with_one(whitened(x)))
    error = float(np.abs(check[1:, 1:] / n - np.outer(check[0, 1:], check[0, 1:]) / n**2 - np.eye(kept)).max())

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def turned(vectors: pa.Array) -> pa.Array:
        distances, components = [], []
        for chunk in _chunks(vectors, width):
            apart = int(n) * (chunk - centre) - rest.astype(np.int64)
            rough = (apart.astype(float) ** 2).sum(axis=1)
            exact = (apart * apart).sum(axis=1)
            distances += [int(d) if r < 2.0**62 else _exact(a) for d, r, a in zip(exact, rough, apart)]
            components += list(whitened(chunk))
        return pa.StructArray.from_arrays([pa.array(distances, pa.int64()), pa.array(components, pa.list_(pa.float64()))], ["deviation", "whitened"])

    out = rows.select("vec_id", turned("vector").alias("t")).select("vec_id", "t.deviation", F.posexplode("t.whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v)) for v in variances[:kept] / np.trace(covariance)])
    return out.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(int(n)).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _exact(entries: np.ndarray) -> int | None:
    """Sum of squares beyond the range in which 64-bit sums are safe; None if it does not fit."""
    total = sum(int(e) ** 2 for e in entries)
    return total if total < 1 << 63 else None
