"""Steady levels, forecasts, and other forms of the fact."""

from __future__ import annotations

import base64
import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from salesline.operators import clean, dependencies, marts, modelling
from salesline.plans import jobs, queries
from salesline.schema import FACT_COLUMNS
from salesline.session import scratch_dir
from salesline.sources.tables import TableStore


def cost(values, cuts):
    jumps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = 2 * math.log(len(values)) * sum(jumps) / len(jumps) / 2 if jumps else 0
    runs = [values[a : b + 1] for a, b in cuts]
    return sum(sum((v - sum(r) / len(r)) ** 2 for v in r) + price for r in runs)


def test_shared_fact(spark, sf0001, odd):
    for folder in (sf0001, odd):
        fact = queries.fact(spark, folder).cache()
        shared = modelling.pseudonymous(fact, b"made-up secret for this test").cache()
        assert shared.columns == [modelling.STAND_INS.get(c, c) for c in FACT_COLUMNS if c != "customer_name"]
        renamed = shared.withColumnRenamed("order_key", "order_id")
        for builder in marts.MART_BUILDERS.values():
            a, b = builder(fact), builder(renamed)
            assert a.exceptAll(b).count() == 0 == b.exceptAll(a).count()
        for column, key in modelling.STAND_INS.items():
            counts = lambda df, c: sorted(r[1] for r in df.where(F.col(c).isNotNull()).groupBy(c).count().collect())
            assert counts(fact, column) == counts(shared, key)
        again, other = (modelling.pseudonymous(fact, s) for s in (b"made-up secret for this test", b"another"))
        assert shared.exceptAll(again).count() == 0 and shared.select("order_key").intersect(other.select("order_key")).count() == 0


def test_stand_ins_hold_the_whole_digest_in_few_characters(spark):
    row = modelling.pseudonymous(clean.build_fact(raw_rows(spark, [{}])), b"made-up secret for this test").first()
    for key in modelling.STAND_INS.values():
        assert len(row[key]) == 43 and len(base64.urlsafe_b64decode(row[key] + "=")) == 32


def test_secret_is_in_no_plan_and_no_file(spark):
    secret = b"made-up secret for this test"
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "share")), "r")
    written = jobs.publish_pseudonymous_fact(run, clean.build_fact(raw_rows(spark, [{}])), secret)
    plans = modelling.pseudonymous(clean.build_fact(raw_rows(spark, [{}])), secret)._jdf.queryExecution().toString()
    assert secret.decode() not in plans and secret.hex() not in plans
    assert not any(secret in open(f.removeprefix("file:"), "rb").read() for f in (r[0].replace("file://", "") for r in written.select(F.input_file_name()).collect()))


def test_dimensions_join_back_to_the_fact(spark, odd):
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "model")), "r")
    fact = jobs.build_clean_fact(run, queries.staging(spark, odd))
    jobs.publish_dimensional_model(run, fact)
    joined = run.store.read("fact_sales")
    assert not set(joined.columns) & {a for attributes in modelling.DIMENSIONS.values() for a in attributes}
    for name in modelling.DIMENSIONS:
        joined = joined.join(run.store.read(name), modelling.dimension_key(name))
    joined = joined.select(*FACT_COLUMNS)
    assert joined.exceptAll(fact).count() == 0 == fact.exceptAll(joined).count()


def test_fact_has_other_keys_when_it_is_joined_with_customers(spark):
    fact = clean.build_fact(raw_rows(spark, [{}, {"customer_id": None}])).localCheckpoint()
    keyed = modelling.keyed_fact(fact, {name: modelling.dimension(fact, name) for name in modelling.DIMENSIONS})
    assert "customer_id" in next(line for line in plan_lines(keyed) if "Join" in line)
    assert keyed.columns[-5:] == [modelling.dimension_key(name) for name in modelling.DIMENSIONS] and keyed.count() == 2


def test_completed_copy_changes_nothing_else(spark, odd):
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "complete")), "r")
    fact = jobs.build_clean_fact(run, queries.staging(spark, odd))
    filled = jobs.complete_order_lines(run, fact)
    completed = run.store.read("fact_sales_completed")
    others = [c for c in FACT_COLUMNS if c not in modelling.COMPLETED_COLUMNS]
    assert completed.columns == fact.columns and completed.count() == fact.count()
    assert completed.select(*others).exceptAll(fact.select(*others)).count() == 0
    missing = lambda df: sum(df.select([F.count_if(F.col(c).isNull()) for c in modelling.COMPLETED_COLUMNS]).first())
    assert missing(fact) - missing(completed) == filled.agg(F.sum("filled_rows")).first()[0] > 0


def plan_lines(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_rows_without_gaps_are_copied_without_a_join(spark):
    fact = clean.build_fact(raw_rows(spark, [{}, {"salesperson": None}, {"order_id": "SO-2", "customer_name": None}])).localCheckpoint()
    completed = modelling.complete_lines(fact)
    copied = [line for line in plan_lines(completed) if line.startswith(":")]
    assert copied and not any("Join" in line for line in copied)
    assert sorted((r.order_id, len(r.filled), r.salesperson, r.customer_name) for r in completed.collect()) == [
        ("SO-1", 0, "Test Seller", "Test Buyer"), ("SO-1", 1, "Test Seller", "Test Buyer"), ("SO-2", 1, "Test Seller", "Test Buyer")
    ]


def test_dependencies_with_exceptions(spark):
    # b follows from a but for two rows, and c from a and d together.
    rows = [(k % 20, (k % 20) // 2, (k % 20 + k % 7) % 5, k % 7, None if k % 3 else k) for k in range(2_000)]
    rows += [(1, 99, None, None, None), (2, 98, None, None, None)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int").cache()
    found = {tuple(r) for r in dependencies.column_dependencies(table, list("abcde")).collect()}
    assert {("a", None, "b", 2_002, 2), ("a", "d", "c", 2_000, 0)} <= found
    assert not any(r[1] and "a" in r[:2] and r[2] == "b" for r in found)


def test_exceptions_as_by_counting_every_candidate(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(k := pick.randrange(90), pick.choice([None, k % 7, k % 7, 3]), pick.randrange(4), k // 9 if pick.random() < 0.9 else None) for _ in range(700)]
    candidates = {p: [d for d in range(4) if d not in p] for n in (1, 2) for p in combinations(range(4), n)}
    expected = {}
    for place, (determinant, dependents) in enumerate(candidates.items()):
        for d in dependents:
            groups = {}
            for row in rows:
                if None not in (key := tuple(row[c] for c in determinant)) and row[d] is not None:
                    groups.setdefault(key, Counter())[row[d]] += 1
            counted = [g for g in groups.values() if g.total() > 1]
            expected[place, d] = (sum(g.total() for g in counted), sum(g.total() - max(g.values()) for g in counted))
    hashed = dependencies._hashed(spark.createDataFrame(rows, "a int, b int, c int, d int"), list("abcd"))
    # Groups that go on in the next batch count as one.
    monkeypatch.setattr(dependencies, "FEW_VALUES", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        look = lambda one_in: {(r.determinant, r.dependent): (r.counted_rows, r.exceptions) for r in dependencies.count_exceptions(hashed, candidates, [90, 7, 4, 10], one_in).collect()}
        found, part = look(1), look(2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected
    assert part and all(exceptions <= expected[k][1] for k, (_, exceptions) in part.items())
