"""Whole jobs: gated publication, idempotent reruns, restarts and upload loading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_rows
from salesline.operators import checks, clean
from salesline.plans import jobs, queries
from salesline.schema import FACT_TABLE, MART_TABLES, STAGING_COLUMNS, STAGING_TABLE
from salesline.session import scratch_dir
from salesline.sources.tables import TableStore


def new_run(spark, run_id="r1", store=None):
    return jobs.Run(store or TableStore(spark, scratch_dir(spark, "jobtest")), run_id)


def test_gate_failure_keeps_previous_fact(spark):
    run = new_run(spark)
    raw = raw_rows(spark, [{}, {"order_id": "SO-2"}, {"quantity": "x"}])
    fact = jobs.build_clean_fact(run, raw)
    assert fact.count() == 2
    first = run.store.describe(FACT_TABLE)
    assert first.description == jobs.FACT_DESCRIPTION
    assert first.cluster_by == ("product_category", "region", "channel")
    later = jobs.Run(run.store, "r2")
    bigger = raw_rows(spark, [{}, {"order_id": "SO-2"}, {"order_id": "SO-3"}])
    with pytest.raises(checks.MetricGateError):
        jobs.build_clean_fact(later, bigger, checks.FactExpectations(4998, 4895, 6))
    assert run.store.describe(FACT_TABLE).version == first.version
    assert run.store.read(FACT_TABLE).count() == 2
    passing = checks.FactExpectations(clean_rows=3, eligible_rows=3, months=1)
    assert jobs.build_clean_fact(later, bigger, passing).count() == 3


@pytest.mark.parametrize("column", ["region", "returned", "shipping_cost", "recognized_net_revenue"])
def test_gate_refuses_missing_values_in_any_required_column(spark, monkeypatch, column):
    whole = clean.classified_output
    monkeypatch.setattr(clean, "classified_output", lambda rows: whole(rows).withColumn(column, F.lit(None).cast(whole(rows).schema[column].dataType)))
    with pytest.raises(checks.MetricGateError, match="required_nulls: expected 0, got 2"):
        jobs.build_clean_fact(new_run(spark), raw_rows(spark, [{}, {"order_id": "SO-2"}]))


def test_expected_counts_come_together():
    with pytest.raises(TypeError):
        checks.FactExpectations(clean_rows=3)


def test_final_validation_takes_expected_values(spark, sf0001):
    card = queries.run_final_validation(spark, sf0001, checks.ScorecardExpectations(1, 2, 3, 4)).collect()
    assert [str(r.expected_value) for r in card[:4]] == ["1", "2", "3", "4"]


def test_rerun_reuses_committed_output(spark):
    run = new_run(spark)
    raw = raw_rows(spark, [{}, {"order_id": "SO-2"}])
    jobs.build_clean_fact(run, raw)
    jobs.refresh_aggregate_marts(run, run.store.read(FACT_TABLE))
    before = {t: len(run.store.commits(t)) for t in (FACT_TABLE, *MART_TABLES)}
    jobs.build_clean_fact(run, raw)
    counts = jobs.refresh_aggregate_marts(run, run.store.read(FACT_TABLE)).collect()
    assert {t: len(run.store.commits(t)) for t in before} == before
    assert dict((r.table_name, r.row_count) for r in counts)["agg_monthly_sales"] == 1


def test_store_hides_uncommitted_files(spark):
    store = TableStore(spark, scratch_dir(spark, "store"))
    df = raw_rows(spark, [{}])
    store.write("t", df)
    store.write_files("t", raw_rows(spark, [{}, {}, {}]))
    assert store.read("t").count() == 1
    store.write("t", raw_rows(spark, [{}, {}]), mode="append")
    assert store.read("t").count() == 3
    store.write("t", df)
    assert store.read("t").count() == 1
    fresh = TableStore(spark, store.root)
    assert fresh.read("t").count() == 1


# Made-up upload lines: reordered header with byte-order mark and carriage
# returns, quoted commas and quotes, an unclosed quote, a short line, an empty
# line, a comma-only line, and an upload missing from the manifest.
HEADER = ",".join(STAGING_COLUMNS)
REORDERED = ",".join(reversed(STAGING_COLUMNS))
GOOD = 'SO-9,2024-01-05,CUS-1,"Buyer, Ltd",South,SP,Online,Books,"Book ""One""",3,"R$ 89,90",10%,5.00,paid,FALSE,'
GOOD_REVERSED = ",".join(reversed(
    ["SO-8", "2024-02-01", "", '""', "North", "RJ", "Store", "Toys", "Car", "1", "10.00", "0.10", "1.00",
     "pending", "TRUE", "Seller"]))
LINES = [
    (1, 1, 1, "\ufeff" + HEADER + "\r"),
    (2, 1, 2, GOOD + "\r"),
    (3, 1, 3, 'SO-7,"2024-01-05,CUS-1'),
    (4, 1, 4, "SO-6,2024-01-05"),
    (5, 1, 5, ""),
    (6, 1, 6, "," * 15),
    (7, 2, 1, REORDERED),
    (8, 2, 2, GOOD_REVERSED),
    (9, 3, 1, HEADER),
    (10, 3, 2, GOOD),
]


def upload_inputs(spark, lines=LINES, ids=(1, 2)):
    lines_df = spark.createDataFrame(lines, "line_id bigint, upload_id bigint, line_number bigint, line string")
    manifest = spark.createDataFrame(
        [(i, f"file_{i}.csv", dt.datetime(2024, 1, i), None, "manual") for i in ids],
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, uploaded_by string, source_system string")
    return lines_df, manifest


def test_ingest_loads_each_upload_once(spark):
    store = TableStore(spark, scratch_dir(spark, "ingest"))
    base = raw_rows(spark, [{}])
    base_path = store.write_files("base", base)
    lines, manifest = upload_inputs(spark)
    run = new_run(spark, "a", store)
    jobs.ensure_staging(run, base_path)
    assert jobs.ingest_csv_uploads(run, lines, manifest).count() == 3
    assert jobs.staging_table(store).count() == 4
    again = new_run(spark, "b", store)
    assert jobs.ingest_csv_uploads(again, lines, manifest).count() == 0
    assert jobs.staging_table(store).count() == 4
    assert store.read(jobs.UPLOAD_LOG_TABLE).count() == 2
    assert store.read(jobs.UPLOAD_QUARANTINE_TABLE).count() == 3
    more_lines, more_manifest = upload_inputs(spark, ids=(1, 2, 3))
    third = new_run(spark, "c", store)
    assert jobs.ingest_csv_uploads(third, more_lines, more_manifest).count() == 1
    assert jobs.staging_table(store).count() == 5


def test_lines_of_unknown_uploads_are_quarantined_on_every_load(spark):
    store = TableStore(spark, scratch_dir(spark, "unknown-uploads"))
    jobs.ensure_staging(new_run(spark, "a", store), store.write_files("base", raw_rows(spark, [{}])))
    lines, manifest = upload_inputs(spark)
    jobs.ingest_csv_uploads(new_run(spark, "a", store), lines, manifest)
    # A made-up upload that is not listed yet: a copy of the lines of upload 2 under new ids.
    late = lines.where("upload_id = 2").withColumns({"upload_id": F.lit(77).cast("long"), "line_id": F.col("line_id") + 1000})
    both = lines.unionByName(late)
    expected = 3 + late.where("line_number > 1").count()
    for run in ("b", "c"):
        jobs.ingest_csv_uploads(new_run(spark, run, store), both, manifest)
        assert store.read(jobs.UPLOAD_QUARANTINE_TABLE).count() == expected
    listed = manifest.unionByName(manifest.where("upload_id = 2").withColumn("upload_id", F.lit(77).cast("long")))
    assert jobs.ingest_csv_uploads(new_run(spark, "d", store), both, listed).count() == 1
    assert jobs.ingest_csv_uploads(new_run(spark, "e", store), both, listed).count() == 0


def test_rejects_fill_several_partitions(spark, sf0001):
    output = clean.classified_output(clean.classify(clean.dedup_exact(spark.read.parquet(f"{sf0001}/stg_sales_raw.parquet"))))
    spread = output.repartition(8, *clean.spread_keys(("product_category", "region", "channel")))
    assert spread.where("kind = 'reject'").select(F.spark_partition_id()).distinct().count() == 8


def test_expected_counts_are_enforced_by_the_queries(spark, sf0001):
    right = queries.assert_fact_metrics(spark, sf0001).first()
    met = checks.FactExpectations(right.clean_rows, right.revenue_eligible_rows, right.total_months)
    assert queries.assert_fact_metrics(spark, sf0001, met).first().passed
    missed = checks.FactExpectations(right.clean_rows + 1, right.revenue_eligible_rows, right.total_months)
    for query in (queries.assert_fact_metrics, queries.build_clean_fact):
        with pytest.raises(checks.MetricGateError, match="clean_rows"):
            query(spark, sf0001, missed)


def test_ingest_restart_after_commit_completes_logs(spark, monkeypatch):
    store = TableStore(spark, scratch_dir(spark, "ingest-restart"))
    jobs.ensure_staging(new_run(spark, "a", store), store.write_files("base", raw_rows(spark, [{}])))
    lines, manifest = upload_inputs(spark)
    real = jobs._finish_loads
    calls = {"n": 0}

    def stop_once(s):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped")
        return real(s)

    monkeypatch.setattr(jobs, "_finish_loads", stop_once)
    with pytest.raises(RuntimeError):
        jobs.ingest_csv_uploads(new_run(spark, "a", store), lines, manifest)
    restarted = TableStore(spark, store.root)
    jobs.ingest_csv_uploads(new_run(spark, "b", restarted), lines, manifest)
    assert jobs.staging_table(restarted).count() == 4
    assert restarted.read(jobs.UPLOAD_LOG_TABLE).count() == 2


def test_full_rebuild_restarts_after_stop(spark, monkeypatch, sf0001):
    store = TableStore(spark, scratch_dir(spark, "rebuild"))
    lines = spark.read.parquet(f"{sf0001}/csv_upload_lines.parquet")
    manifest = spark.read.parquet(f"{sf0001}/uploads.parquet")
    staging = f"{sf0001}/stg_sales_raw.parquet"
    real = jobs.run_quality_review

    def stop(*a, **k):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "run_quality_review", stop)
    with pytest.raises(RuntimeError):
        jobs.full_rebuild(jobs.Run(store, "run1"), staging, lines, manifest)
    monkeypatch.setattr(jobs, "run_quality_review", real)
    restarted = TableStore(spark, store.root)
    out = jobs.full_rebuild(jobs.Run(restarted, "run1"), staging, lines, manifest).collect()
    assert [r.validation_status for r in out] == ["PASS"] * 5
    for table in (FACT_TABLE, *MART_TABLES, "validation_scorecard"):
        assert len(restarted.commits(table)) == 1, table
    assert len([c for c in restarted.commits(STAGING_TABLE) if c.mode == "append"]) == 1
    raw_rows_n = spark.read.parquet(staging).count()
    loaded = restarted.read(jobs.UPLOAD_LOG_TABLE).agg(F.sum("loaded_rows")).first()[0]
    assert jobs.staging_table(restarted).count() == raw_rows_n + loaded
