"""Named queries over a folder of input tables.

Every function takes a Spark session and the folder holding the input Parquet
tables (`stg_sales_raw`, `csv_upload_lines`, `uploads`) and returns a
DataFrame. Queries that are whole jobs write their tables into a new folder
under the session's work folder (`spark.checkpoint.dir`) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.functions import parsing
from salesline.functions.text import clean_lower, clean_text, clean_upper
from salesline.operators import analysis, approx, checks, clean, dependencies, hotspots, marts, profile, reports, similar
from salesline.plans import jobs
from salesline.schema import PARSED_COLUMNS, STAGING_TABLE, TEXT_COLUMNS
from salesline.session import scratch_dir
from salesline.sources.tables import TableStore, new_version
from salesline.streaming import uploads as streaming


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.staging_only(table(spark, data_dir, STAGING_TABLE))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.build_fact(staging(spark, data_dir))


def new_run(spark: SparkSession, label: str) -> jobs.Run:
    return jobs.Run(TableStore(spark, scratch_dir(spark, label)), new_version())


# ------------------------------------------------------------------ profiling


def staging_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_report(spark, table(spark, data_dir, STAGING_TABLE))


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.row_count(staging(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_profile(staging(spark, data_dir))


def payment_status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(staging(spark, data_dir), "payment_status")


def uncastable_quantity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.uncastable_rows(staging(spark, data_dir), "quantity")


def nonstandard_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nonstandard_money_rows(staging(spark, data_dir), "unit_price")


def percent_discount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.percent_sign_rows(staging(spark, data_dir), "discount_pct")


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.all_value_counts(staging(spark, data_dir))


def raw_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(staging(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.exact_duplicate_groups(staging(spark, data_dir))


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.profile_staging(new_run(spark, "profile"), staging(spark, data_dir))


# ------------------------------------------------------------------ cleaning


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_exact(staging(spark, data_dir))


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(*[clean_text(c).alias(c) for c in TEXT_COLUMNS])


def normalize_state_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        clean_text("order_id").alias("order_id"),
        clean_upper("state").alias("state"),
        clean_lower("payment_status").alias("payment_status"),
    )


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        F.col("order_date").alias("order_date_raw"), parsing.parse_date("order_date").alias("order_date")
    )


def parse_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        F.col("quantity").alias("quantity_raw"), parsing.parse_integer("quantity").alias("quantity")
    )


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        F.col("unit_price").alias("unit_price_raw"),
        parsing.parse_money("unit_price").alias("unit_price"),
        F.col("shipping_cost").alias("shipping_cost_raw"),
        parsing.parse_money("shipping_cost").alias("shipping_cost"),
    )


def parse_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        F.col("discount_pct").alias("discount_pct_raw"),
        parsing.parse_percent("discount_pct").alias("discount_pct"),
    )


def parse_discount_pct_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        F.col("discount_pct").alias("discount_pct_raw"),
        parsing.parse_percent("discount_pct", decimal_comma=True).alias("discount_pct"),
    )


def parse_returned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir).select(
        F.col("returned").alias("returned_raw"), parsing.parse_flag("returned").alias("returned")
    )


def valid_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.valid_rows(staging(spark, data_dir))


def net_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.with_net_revenue(valid_fact_rows(spark, data_dir)).select(
        "order_id", "quantity", "unit_price", "discount_pct", "net_revenue"
    )


def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.with_recognition(clean.with_net_revenue(valid_fact_rows(spark, data_dir))).select(
        "order_id",
        "payment_status",
        "returned",
        "net_revenue",
        "is_revenue_eligible",
        "recognized_net_revenue",
    )


def build_clean_fact(
    spark: SparkSession, data_dir: str, expected: checks.FactExpectations | None = None
) -> DataFrame:
    """Gated, clustered publication of the fact; returns the published table.

    A fact that misses one of the `expected` counts stops the job unpublished.
    """
    return jobs.build_clean_fact(new_run(spark, "fact"), staging(spark, data_dir), expected)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cast_failure_rejects(staging(spark, data_dir))


def reject_report_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the reject quarantine table and returns it."""
    return jobs.reject_quarantine(new_run(spark, "rejects"), staging(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.reject_reason_counts(clean.rejects(clean.dedup_exact(staging(spark, data_dir))))


def normalized_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.normalized_duplicates(fact(spark, data_dir))


# ------------------------------------------------------------------ marts


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_summary(fact(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_sales(fact(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_sales(fact(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_sales(fact(spark, data_dir))


def region_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.region_channel_sales(fact(spark, data_dir))


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_returns(fact(spark, data_dir))


def approx_monthly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_orders(fact(spark, data_dir))


def approx_category_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_category_orders(fact(spark, data_dir))


def refresh_aggregate_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the fact, then rebuilds the five marts from that one snapshot."""
    run = new_run(spark, "marts")
    published = jobs.build_clean_fact(run, staging(spark, data_dir))
    return jobs.refresh_aggregate_marts(run, published)


# ------------------------------------------------------------------ answers


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir)
    return reports.volume_report(raw, clean.build_fact(raw))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(monthly_sales(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_ranking(category_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(product_sales(spark, data_dir), k=3)


def region_channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_channel_ranking(region_channel_sales(spark, data_dir))


def return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.return_ranking(category_returns(spark, data_dir))


def answer_case_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes fact and marts, then writes the six answers; returns their sizes."""
    run = new_run(spark, "answers")
    raw = staging(spark, data_dir)
    published = jobs.build_clean_fact(run, raw)
    jobs.refresh_aggregate_marts(run, published)
    return jobs.answer_case_questions(run, raw, published)


# ------------------------------------------------------------------ checks


def assert_fact_metrics(
    spark: SparkSession, data_dir: str, expected: checks.FactExpectations | None = None
) -> DataFrame:
    """The gate's metrics row.

    Counts that the caller expects are enforced: an error names each one that
    is missed. Without them `passed` compares with the default counts.
    """
    metrics = checks.fact_metrics(fact(spark, data_dir), expected or checks.FIRST_EXPORT_FACT)
    if expected is not None:
        checks.enforce_fact_metrics(metrics, expected)
    return metrics


def volume_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = staging(spark, data_dir)
    return checks.volume_funnel(raw, clean.build_fact(raw))


def fact_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.null_counts(fact(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.range_violations(fact(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.status_breakdown(fact(spark, data_dir))


def validation_scorecard(
    spark: SparkSession, data_dir: str, expected: checks.ScorecardExpectations = checks.FIRST_EXPORT
) -> DataFrame:
    raw = staging(spark, data_dir)
    return checks.scorecard(raw, clean.build_fact(raw), expected)


def _stored_fact_and_marts(spark: SparkSession, data_dir: str, label: str):
    """Publish the fact and the five marts once, and read them back.

    Checks that read the fact and several marts then scan stored columns
    instead of cleaning the staging table once per mart.
    """
    run = new_run(spark, label)
    published = jobs.build_clean_fact(run, staging(spark, data_dir))
    jobs.refresh_aggregate_marts(run, published)
    return published, jobs.stored_marts(run)


def reconcile_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    f, m = _stored_fact_and_marts(spark, data_dir, "reconcile")
    return checks.reconcile_totals(f, m)


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, m = _stored_fact_and_marts(spark, data_dir, "mart-sizes")
    return checks.table_row_counts(m)


def reconcile_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    f, m = _stored_fact_and_marts(spark, data_dir, "returns-check")
    return checks.reconcile_returns(m["agg_category_returns"], f)


def run_quality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, "quality")
    raw = staging(spark, data_dir)
    published = jobs.build_clean_fact(run, raw)
    return jobs.run_quality_review(run, raw, published)


def run_final_validation(
    spark: SparkSession, data_dir: str, expected: checks.ScorecardExpectations = checks.FIRST_EXPORT
) -> DataFrame:
    run = new_run(spark, "validation")
    raw = staging(spark, data_dir)
    published = jobs.build_clean_fact(run, raw)
    jobs.refresh_aggregate_marts(run, published)
    return jobs.run_final_validation(run, raw, published, expected)


# ------------------------------------------------------------------ uploads


def _upload_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "csv_upload_lines"), table(spark, data_dir, "uploads")


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every upload into a staging table and returns the parsed rows."""
    lines, manifest = _upload_inputs(spark, data_dir)
    run = new_run(spark, "ingest")
    jobs.ensure_staging(run, table_path(data_dir, STAGING_TABLE))
    return jobs.ingest_csv_uploads(run, lines, manifest)


def staging_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every upload once to the existing staging table; returns the table."""
    lines, manifest = _upload_inputs(spark, data_dir)
    run = new_run(spark, "staging")
    jobs.ensure_staging(run, table_path(data_dir, STAGING_TABLE))
    jobs.ingest_csv_uploads(run, lines, manifest)
    return jobs.staging_table(run.store)


def full_rebuild_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads uploads, rebuilds fact and marts, answers and validates; returns the reconciliation."""
    lines, manifest = _upload_inputs(spark, data_dir)
    run = new_run(spark, "rebuild")
    return jobs.full_rebuild(run, table_path(data_dir, STAGING_TABLE), lines, manifest)


def verify_upload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received against announced size of every upload; writes the list to request again."""
    controls = table(spark, data_dir, "upload_controls")
    return jobs.check_completeness(new_run(spark, "completeness"), *_upload_inputs(spark, data_dir), controls)


def withdraw_truncated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes truncated uploads out of staging, fact and marts; returns the mart values that change."""
    lines, manifest = _upload_inputs(spark, data_dir)
    run = new_run(spark, "withdrawal")
    jobs.ensure_staging(run, table_path(data_dir, STAGING_TABLE))
    jobs.ingest_csv_uploads(run, lines, manifest)
    jobs.open_ledgers(run, jobs.build_clean_fact(run, jobs.staging_table(run.store)))
    return jobs.withdraw_truncated_uploads(run, lines, manifest, table(spark, data_dir, "upload_controls"))


def arrange_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the fact so that filters on any key skip files; returns the rows each filter reads before and after."""
    run = new_run(spark, "arrangement")
    jobs.build_clean_fact(run, staging(spark, data_dir))
    return jobs.arrange_fact(run)


# ------------------------------------------------------------------ analyses


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines disagree on what an order should have once."""
    versions = new_run(spark, "conflicts").write("order_versions", analysis.order_versions(fact(spark, data_dir)))
    return analysis.conflicting_orders(versions)


def conform_dimension_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a copy of the fact with one spelling per value; returns the replaced spellings."""
    run = new_run(spark, "spellings")
    return jobs.conform_spellings(run, jobs.build_clean_fact(run, staging(spark, data_dir)))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first order, and how many order again later."""
    return analysis.cohort_retention(fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same orders."""
    baskets = new_run(spark, "baskets").write("order_products", analysis.order_products(fact(spark, data_dir)))
    return analysis.bought_together(baskets)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue change on the same month last year, by cause."""
    return analysis.revenue_change_drivers(fact(spark, data_dir))


def suspicious_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows priced ten times above or below their product's median."""
    priced = new_run(spark, "prices").write("priced_rows", analysis.priced_rows(staging(spark, data_dir)))
    return analysis.suspicious_prices(priced)


def reprocess_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the rejected rows that pass with wider format rules."""
    return jobs.reprocess_rejects(new_run(spark, "repair"), staging(spark, data_dir))


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes staging, fact and marts under their names in SQL; returns their sizes."""
    return jobs.publish_named_tables(new_run(spark, "named"), staging(spark, data_dir))


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of raw rows that differ in one column only."""
    rows = clean.dedup_exact(staging(spark, data_dir)).withColumn("row", F.monotonically_increasing_id())
    run = new_run(spark, "near-duplicates")
    return similar.near_duplicates(run.write("alike_rows", similar.alike_rows(run.write("numbered_rows", rows))))


def misspelt_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare values one edit away from a common one, which is probably meant."""
    return similar.misspelt_values(new_run(spark, "spelling").write("value_rows", similar.value_rows(staging(spark, data_dir))))


def reject_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values and combinations of values whose rows fail cleaning far more often than others."""
    run = new_run(spark, "hotspots")
    outcomes = run.write("outcome_counts", hotspots.outcome_counts(clean.dedup_exact(staging(spark, data_dir))))
    return hotspots.reject_hotspots(outcomes, run.write("combination_counts", hotspots.combination_counts(outcomes)))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the fact that determine others, with the number of exceptions."""
    rows = new_run(spark, "dependencies").write("parsed_columns", fact(spark, data_dir).select(*PARSED_COLUMNS))
    return dependencies.column_dependencies(rows, list(PARSED_COLUMNS))


def complete_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the fact with missing buyers, states and sellers filled in; returns what was filled."""
    run = new_run(spark, "completion")
    return jobs.complete_order_lines(run, jobs.build_clean_fact(run, staging(spark, data_dir)))


def publish_dimensional_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes dimension tables and a fact with their keys; returns the dimensions' rows."""
    run = new_run(spark, "model")
    return jobs.publish_dimensional_model(run, jobs.build_clean_fact(run, staging(spark, data_dir)))


def publish_pseudonymous_fact(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Writes and returns the fact with stand-ins for orders, customers and sellers."""
    run = new_run(spark, "sharing")
    return jobs.publish_pseudonymous_fact(run, jobs.build_clean_fact(run, staging(spark, data_dir)), secret)


# ------------------------------------------------------------------ streaming


def stream_glob(path: str) -> str:
    """A one-name glob for a stored table, so the streaming file source accepts
    a table kept as a single file as well as a folder of files."""
    return f"{path[:-1]}[{path[-1]}]"


def _stream_run(spark: SparkSession, label: str) -> streaming.StreamRun:
    return streaming.StreamRun(TableStore(spark, scratch_dir(spark, label)))


def _stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.read_lines(spark, stream_glob(table_path(data_dir, "csv_upload_lines")))


def _stream_table(run: streaming.StreamRun, name: str, empty: DataFrame) -> DataFrame:
    return run.store.read(name) if run.store.exists(name) else empty.limit(0)


def _clean_stream(spark: SparkSession, data_dir: str, label: str) -> streaming.StreamRun:
    run = _stream_run(spark, label)
    manifest = table(spark, data_dir, "uploads")
    streaming.run_to_end(streaming.start_clean_stream(run, _stream_lines(spark, data_dir), manifest))
    return run


def streaming_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _clean_stream(spark, data_dir, "stream-dedup")
    return _stream_table(run, streaming.DISTINCT_TABLE, staging(spark, data_dir))


def streaming_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _clean_stream(spark, data_dir, "stream-rejects")
    return _stream_table(run, streaming.REJECTS_TABLE, clean.rejects(staging(spark, data_dir)))


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _clean_stream(spark, data_dir, "stream-monthly")
    return _stream_table(run, streaming.MONTHLY_TABLE, marts.monthly_sales(fact(spark, data_dir)))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of every customer, to size the largest accounts against the rest."""
    return marts.customer_concentration(fact(spark, data_dir))
