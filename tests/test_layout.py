"""The fact's file layout: same rows, fewer files for a filter on any key."""

from __future__ import annotations

from collections import Counter

from helpers import raw_rows

from salesline.operators import analysis, clean, layout
from salesline.plans import jobs, queries
from salesline.schema import FACT_CLUSTER_KEYS, FACT_TABLE, STAGING_TABLE
from salesline.session import scratch_dir
from salesline.sources.tables import TableStore


def test_arranged_fact_has_the_same_rows_and_filters_read_fewer_of_them(spark, sf001):
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "layout")), "r")
    fact = jobs.build_clean_fact(run, clean.staging_only(queries.table(spark, sf001, STAGING_TABLE)))
    report = jobs.arrange_fact(run).collect()
    arranged = run.store.read(FACT_TABLE)
    assert arranged.schema == fact.schema and run.store.describe(FACT_TABLE).description == jobs.FACT_DESCRIPTION
    assert arranged.exceptAll(fact).isEmpty() and fact.exceptAll(arranged).isEmpty()
    assert len(arranged.inputFiles()) >= 60
    total = arranged.count()
    assert {r.key for r in report} == set(FACT_CLUSTER_KEYS)
    for key in FACT_CLUSTER_KEYS:
        rows = [r for r in report if r.key == key]
        assert all(r.row_count <= r.rows_read_after <= r.rows_read_before for r in rows)
        assert sum(r.rows_read_after for r in rows) < 0.6 * total * len(rows)
        assert arranged.where(arranged[key] == rows[0].value).count() == rows[0].row_count
    assert jobs.arrange_fact(run).count() == len(report)
    assert len(run.store.commits(FACT_TABLE)) == 2


def test_ranks_follow_the_order_of_values(spark):
    values = [None, "", "a", "b", "bb", "c", "é", "\U0001f600"]
    rows = spark.createDataFrame([(v,) for v in values], "k string")
    for common in ([], ["b"], ["é", "b", "a"]):
        ranks = [r[0] for r in rows.select(layout.curve_position({"k": common})).collect()]
        assert ranks == sorted(ranks) and 0 <= ranks[0] and ranks[-1] < 2**layout.BITS
        assert len({ranks[values.index(v)] for v in common}) == len(common)


def test_common_values_hold_their_share(spark):
    rows = spark.createDataFrame([("x", None)] * 99 + [("y", "z")], "a string, b string")
    assert {tuple(r) for r in layout.common_values(rows, ["a", "b"]).collect()} == {("a", "x", 99)}
    assert layout.common_values(rows.limit(0), ["a", "b"]).count() == 0


def test_an_empty_fact_can_be_arranged(spark):
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "layout")), "r")
    jobs.build_clean_fact(run, raw_rows(spark, [{"quantity": "none"}]))
    assert jobs.arrange_fact(run).count() == 0
    assert run.store.read(FACT_TABLE).count() == 0


def test_large_orders_are_paired_in_parts(spark):
    names = {"1": "abcdefg", "2": "ab", "3": "a", "4": "ceg"}
    rows = [{"order_id": o, "product_name": p, "quantity": q} for o, products in names.items() for p in products for q in ("1", "2")]
    baskets = analysis.order_products(clean.build_fact(raw_rows(spark, rows)))
    expected = Counter((p, q) for products in names.values() for p in products for q in products if p < q)
    for at_once in (1, 2, 500):
        pairs = analysis.bought_together(baskets, at_once).select("product_a", "product_b", "orders_together").collect()
        assert Counter({(r[0], r[1]): r[2] for r in pairs}) == expected and len(pairs) == len(expected)
