"""Repair of rejected rows, conformed spellings and publication by name."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import raw_rows
from oracle import normalized
from salesline.operators import analysis, clean, marts
from salesline.plans import jobs, queries
from salesline.schema import FACT_TABLE, MART_TABLES, STAGING_TABLE
from salesline.session import scratch_dir
from salesline.sources.tables import TableStore, new_version


def new_run(spark, root=None):
    return jobs.Run(TableStore(spark, root or scratch_dir(spark, "analysis")), new_version())


def test_wider_formats_recover_rejected_rows(spark):
    # Made-up rows in formats that the first reading rejects; the last four fail again.
    wider = {
        "A": {"order_date": " 05/01/2024 "},
        "B": {"order_date": "20240105"},
        "C": {"order_date": "2024-01-05 23:59:59", "quantity": "3.00"},
        "D": {"payment_status": "PAGO", "returned": "Sim"},
        "E": {"payment_status": "canceled", "returned": "0"},
        "F": {"order_date": "2024-01-05 24:00:00"},
        "G": {"order_date": "5/1/2024"},
        "H": {"quantity": "2.5"},
        "I": {"order_date": "31/02/2024"},
    }
    raw = raw_rows(spark, [{"order_id": k, **v} for k, v in wider.items()] + [{"order_id": "valid"}])
    run = new_run(spark)
    got = {r.order_id: r for r in jobs.reprocess_rejects(run, raw).collect()}
    assert set(got) == set("ABCDE")
    assert all(str(got[k].order_date) == "2024-01-05" for k in "ABC") and got["C"].quantity == 3
    assert got["D"].payment_status == "paid" and got["D"].returned is True
    assert got["E"].payment_status == "cancelled" and got["E"].returned is False
    assert got["D"].rejection_reason == "invalid_payment_status" and got["A"].rejection_reason == "invalid_date"
    again = {r.order_id: r for r in run.store.read("still_rejected_sales_rows").collect()}
    assert set(again) == set("FGHI") and again["G"].order_date == "5/1/2024"


def test_repair_covers_every_rejected_row(spark, odd):
    raw = queries.staging(spark, odd)
    run = new_run(spark)
    recovered = jobs.reprocess_rejects(run, raw).count()
    rejected = clean.rejects(clean.dedup_exact(raw)).count()
    assert recovered + run.store.read("still_rejected_sales_rows").count() == rejected


def test_conformed_fact_keeps_rows_and_revenue(spark):
    raw = raw_rows(spark, [{"order_id": str(i), "region": r} for i, r in enumerate(["South", "South", "SOUTH", "south", "Sul"])])
    fact = clean.build_fact(raw)
    run = new_run(spark)
    changed = {r.spelling: r.main_spelling for r in jobs.conform_spellings(run, fact).collect()}
    assert changed == {"SOUTH": "South", "south": "South"}
    copy = run.store.read("fact_sales_conformed")
    assert copy.columns == fact.columns
    assert sorted(r.region for r in copy.collect()) == ["South"] * 4 + ["Sul"]
    assert normalized(marts.monthly_sales(copy).collect()) == normalized(marts.monthly_sales(fact).collect())


def test_publication_by_name(spark):
    names = {STAGING_TABLE, FACT_TABLE, *MART_TABLES}
    for ids in (["1", "2"], ["3"]):
        raw = raw_rows(spark, [{"order_id": i} for i in ids])
        got = {r.table_name: r for r in jobs.publish_named_tables(new_run(spark), raw).collect()}
        assert set(got) == names and got[FACT_TABLE].description
        assert got[FACT_TABLE].row_count == len(ids) and got[FACT_TABLE].column_count == 19
        assert [r[0] for r in spark.sql(f"SELECT order_id FROM {FACT_TABLE} ORDER BY 1").collect()] == ids
    with pytest.raises(Exception):
        jobs.publish_named_tables(new_run(spark), raw_rows(spark, [{"quantity": str(10**18), "unit_price": "900"}]))
    assert [r.order_id for r in spark.table(FACT_TABLE).collect()] == ["3"]


def test_orders_whose_lines_disagree(spark):
    rows = [{}, {"quantity": "4"}, {"order_id": "SO-2"}, {"order_id": "SO-2", "state": "RJ", "customer_id": None}, {"order_id": "SO-2", "state": "MG"}]
    versions = analysis.order_versions(clean.build_fact(raw_rows(spark, rows))).cache()
    assert sorted((r.order_id, r.lines) for r in versions.collect()) == [("SO-1", 2), ("SO-2", 1), ("SO-2", 1), ("SO-2", 1)]
    assert [tuple(r) for r in analysis.conflicting_orders(versions).collect()] == [("SO-2", "state", 3, 3)]
