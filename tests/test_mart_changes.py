"""Marts kept current from changes against full rebuilds."""

from __future__ import annotations

import random

from helpers import raw_rows
from pyspark.sql import functions as F

from salesline.operators import clean, marts
from salesline.plans import jobs, queries
from salesline.session import scratch_dir
from salesline.sources.tables import TableStore


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def random_rows(pick, n):
    """Made-up raw rows with few orders and groups, so that most changes meet existing ones."""
    return [
        {
            "order_id": f"SO-{pick.randrange(40)}",
            "order_date": f"2024-{pick.randrange(1, 5):02}-10",
            "region": pick.choice(["North", "South"]),
            "product_category": pick.choice(["Books", "Toys", "Games"]),
            "product_name": f"P{pick.randrange(5)}",
            "payment_status": pick.choice(["paid", "pending"]),
            "returned": pick.choice(["TRUE", "FALSE"]),
            "quantity": str(pick.randrange(1, 500)),
        }
        for _ in range(n)
    ]


def test_random_changes_equal_a_rebuild(spark):
    pick = random.Random(2)
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "ledger")), "r")
    fact = [random_rows(pick, 150)]
    build = lambda rows: clean.fact_from_valid(clean.parse_staging(raw_rows(spark, rows)))
    rows = fact[0]
    jobs.open_ledgers(run, build(rows))
    for step in range(3):
        pick.shuffle(rows)
        gone, rows = rows[: 70 * step], rows[70 * step :]
        new = random_rows(pick, 60 if step < 2 else 0)
        rows = rows + new
        changes = {"added": build(new) if new else None, "withdrawn": build(gone) if gone else None}
        jobs.update_marts(run, **changes, stage=f"step{step}")
        jobs.update_marts(run, **changes, stage=f"step{step}")
        for mart, builder in marts.MART_BUILDERS.items():
            full, kept = builder(build(rows)), run.store.read(mart)
            assert kept.columns == full.columns and as_set(kept) == as_set(full), (step, mart)


def test_untouched_groups_are_not_read(spark):
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "ledger")), "r")
    build = lambda rows: clean.build_fact(raw_rows(spark, rows))
    jobs.open_ledgers(run, build([{"product_category": f"C{k}", "order_id": f"SO-{k}"} for k in range(40)]))
    jobs.update_marts(run, added=build([{"product_category": "C7", "order_id": "SO-new"}]))
    read = run.store.read("ledger_categories_balance")
    assert as_set(read.select("product_category", "order_id")) == {("C7", "SO-7"), ("C7", "SO-new")}
    assert run.store.read("agg_category_sales").count() == 40


def test_nothing_to_withdraw(spark, sf0001):
    lines, manifest = queries._upload_inputs(spark, sf0001)
    controls = queries.table(spark, sf0001, "upload_controls").where(F.lit(False))
    run = jobs.Run(TableStore(spark, scratch_dir(spark, "withdraw")), "r")
    jobs.ensure_staging(run, queries.table_path(sf0001, "stg_sales_raw"))
    jobs.ingest_csv_uploads(run, lines, manifest)
    jobs.open_ledgers(run, jobs.build_clean_fact(run, jobs.staging_table(run.store)))
    assert jobs.withdraw_truncated_uploads(run, lines, manifest, controls).collect() == []
