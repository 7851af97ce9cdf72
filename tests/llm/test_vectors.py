"""Exact search, eigenvectors and whitening against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesline.llm.sliced_search import search_exact, signed_digits
from salesline.llm.spectral import eigenvectors
from salesline.llm.whitening import whiten

ODD = [None, [], [float("nan"), 1.0, 0.0], [None, 1.0, 0.0], [float("inf"), 0.0, 0.0], [1e30, 0.0, 0.0]]


def best(rows, query, most):
    """Matches of one (id, vector) row among all rows, by comparing every vector."""
    steps = [(i, np.floor(np.float32(v).astype(float) * 64).astype(int)) for i, v in rows]
    scores = [(-int(v @ steps[query][1]), i) for k, (i, v) in enumerate(steps) if k != query]
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most])]


@pytest.mark.parametrize("block_entries, most", [(1 << 21, 20), (100, 3)])
def test_search(spark, block_entries, most):
    pick = np.random.default_rng(1)
    rows = [(i, (pick.normal(size=3) * 10.0 ** pick.integers(-2, 3)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)] + [(400, [0.0, 0.0, 0.0]), (401, [0.5, -0.5, 0.0])]
    odd = [(1000 + i * 5, v) for i, v in enumerate(ODD) if v != []] + [(None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumns({"row": F.lit("x"), "score": F.lit(1)})
    found = search_exact(table, F.col("vec_id") % 5 == 0, most, block_entries).collect()
    expected = {(i, *match) for k, (i, _) in enumerate(rows) if i % 5 == 0 for match in best(rows, k, most)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_search_with_repeated_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [2.0]), (3, [])], "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in search_exact(table, F.col("vec_id") == 1).collect())
    assert found == sorted([(1, 1, 1, 8192), (1, 2, 2, 8192), (1, 3, 3, 0)] * 2)
    assert search_exact(table.limit(0), F.lit(True)).collect() == []


def test_signed_digits():
    values = np.array([0, 1, -1, 3, -37, 1 << 40, -(1 << 30) + 1])
    digits = signed_digits(values)
    assert (digits.T @ (1 << np.arange(len(digits))) == values).all()
    assert not (digits[1:] * digits[:-1]).any()


@pytest.mark.parametrize("spectrum", [[3, 2, 1], [5, 5, 5, 1, 0, 0], [4, 4], [0, 0], [1, -1], list(np.logspace(3, -9, 40)), list(np.linspace(1, 1.001, 64))])
def test_eigenvectors(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = eigenvectors((matrix + matrix.T) / 2)
    scale = max(np.abs(spectrum)) or 1
    assert np.abs(values - sorted(spectrum, reverse=True)).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale


@pytest.mark.parametrize("offset", [0, 1_000_000, 10**12])
def test_whitening(spark, offset):
    pick = np.random.default_rng(3)
    x = np.rint(pick.normal(size=(500, 5)) @ pick.normal(size=(5, 5)) * 20).astype(int)
    rows = [(i, (v + offset).tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("component", F.lit("x"))
    found = whiten(table, 3).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(500) for c in (1, 2, 3)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - x.mean(axis=0)) @ vectors[:, :3] / np.sqrt(values[:3])
    white = np.array([r.whitened for r in found]).reshape(-1, 3)
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-9
    apart = 500 * x - x.sum(axis=0)
    assert [r.deviation for r in found[::3]] == (apart * apart).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:3]], values[:3] / values.sum(), rtol=1e-9)
    assert {r.n for r in found} == {500} and max(r.identity_error for r in found) < 1e-9


def test_whitening_of_little(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [4, 5])], [(1, [4, 5]), (1, [4, 5])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1, 7]), (1, [1, 7]), (2, [3, 7])], schema)).collect()
    assert sorted(round(abs(r.whitened), 9) for r in flat) == [0.707106781, 0.707106781, 1.414213562]
