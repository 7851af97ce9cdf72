"""Small and negative cases: hand-built staging rows with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import raw_rows
from salesline.operators import checks, clean, marts, profile, reports


def test_case_variants_stay_separate_rows(spark):
    raw = raw_rows(spark, [{"payment_status": "Paid"}, {"payment_status": "paid"}])
    fact = clean.build_fact(raw)
    assert fact.count() == 2
    assert marts.monthly_sales(fact).first().order_count == 1
    dup = checks.normalized_duplicates(fact).collect()
    assert [(r.order_id, r.fact_copies) for r in dup] == [("SO-1", 2)]


def test_identical_rows_with_null_are_duplicates(spark):
    raw = raw_rows(spark, [{"customer_id": None}, {"customer_id": None}, {"customer_id": ""}])
    row = profile.duplicate_profile(raw).first()
    assert (row.raw_rows, row.unique_raw_rows, row.exact_duplicate_rows) == (3, 2, 1)
    assert clean.dedup_exact(raw).count() == 2


def test_quantity_reported_before_date(spark):
    raw = raw_rows(spark, [{"quantity": "x", "order_date": "2024-02-30"}, {"order_date": "bad"},
                           {"quantity": "0"}])
    rows = {r.quantity: r.rejection_reason for r in clean.cast_failure_rejects(raw).collect()}
    assert rows == {"x": "invalid_quantity", "3": "invalid_date"}
    reasons = sorted(r.rejection_reason for r in clean.rejects(clean.dedup_exact(raw)).collect())
    assert reasons == ["invalid_date", "invalid_quantity", "invalid_quantity"]


def test_first_failed_rule_order(spark):
    raw = raw_rows(spark, [
        {"order_id": " ", "quantity": "0"},
        {"product_category": "", "unit_price": "-1"},
        {"unit_price": "-1", "discount_pct": "150%"},
        {"discount_pct": "150%", "payment_status": "refunded"},
        {"payment_status": "refunded", "returned": "sim"},
        {"returned": "sim"},
        {"shipping_cost": "-1.00"},
        {"region": "\u00a0"}, {"channel": "\t"}, {"product_name": None},
    ])
    got = sorted(r.rejection_reason for r in clean.rejects(clean.dedup_exact(raw)).collect())
    assert got == sorted([
        "missing_order_id", "missing_category", "invalid_unit_price", "invalid_discount",
        "invalid_payment_status", "invalid_returned", "invalid_shipping_cost", "missing_region",
        "missing_channel", "missing_product",
    ])


def test_order_returned_if_any_row_returned(spark):
    raw = raw_rows(spark, [{"returned": "TRUE"}, {"returned": "FALSE", "product_name": "Other"}])
    r = marts.category_returns(clean.build_fact(raw)).first()
    assert (r.total_orders, r.returned_orders, r.return_rate_pct) == (1, 1, 100.0)


def test_return_rate_23_of_160(spark):
    rows = [{"order_id": f"SO-{i}", "returned": "TRUE" if i < 23 else "FALSE"} for i in range(160)]
    r = marts.category_returns(clean.build_fact(raw_rows(spark, rows))).first()
    assert (r.total_orders, r.returned_orders, r.return_rate_pct) == (160, 23, 14.37)


def test_top_products_tie_breaks_by_name_then_category(spark):
    rows = [
        {"order_id": "A", "product_name": "Zeta", "unit_price": "100"},
        {"order_id": "B", "product_name": "Beta", "unit_price": "50"},
        {"order_id": "C", "product_name": "Alpha", "unit_price": "50", "product_category": "Toys"},
        {"order_id": "D", "product_name": "Alpha", "unit_price": "50", "product_category": "Books"},
    ]
    top = reports.top_products(marts.product_sales(clean.build_fact(raw_rows(spark, rows))), k=3).collect()
    assert [(r.product_category, r.product_name) for r in top] == [
        ("Books", "Zeta"), ("Books", "Alpha"), ("Toys", "Alpha")]


def test_checks_see_unfiltered_rows(spark):
    raw = raw_rows(spark, [{"quantity": "0"}, {"unit_price": "-1"}, {"discount_pct": "150%"},
                           {"shipping_cost": "-2"}, {"quantity": "x"}])
    parsed = clean.parse_staging(raw)
    nulls = checks.null_counts(parsed.withColumn("net_revenue", F.lit(None))).first()
    assert nulls.null_quantity == 1 and nulls.null_net_revenue == 5
    v = checks.range_violations(parsed).first()
    assert (v.invalid_quantity, v.invalid_unit_price, v.invalid_discount, v.invalid_shipping_cost) == (1, 1, 1, 1)


def _marts(fact):
    return {name: build(fact) for name, build in marts.MART_BUILDERS.items()}


def test_reconcile_fails_on_tampered_and_empty_marts(spark):
    fact = clean.build_fact(raw_rows(spark, [{}, {"order_id": "SO-2", "unit_price": "10"}]))
    m = _marts(fact)
    ok = checks.reconcile_totals(fact, m).collect()
    assert [r.validation_status for r in ok] == ["PASS"] * 5
    m["agg_product_sales"] = m["agg_product_sales"].withColumn(
        "net_revenue", (F.col("net_revenue") + F.lit(Decimal("0.01"))).cast("decimal(30,2)"))
    bad = {r.validation_name: r.validation_status for r in checks.reconcile_totals(fact, m).collect()}
    assert bad["product_net"] == "FAIL" and bad["monthly_net"] == "PASS"
    empty = fact.limit(0)
    rows = checks.reconcile_totals(empty, _marts(empty)).collect()
    assert all(r.validation_status == "FAIL" and r.fact_value is None for r in rows)


def test_return_recomputation_fails_on_tampered_mart(spark):
    rows = [{"order_id": f"SO-{i}", "returned": "TRUE" if i % 2 else "FALSE",
             "product_category": "Books" if i < 4 else "Toys"} for i in range(8)]
    fact = clean.build_fact(raw_rows(spark, rows))
    stored = marts.category_returns(fact)
    assert {r.validation_status for r in checks.reconcile_returns(stored, fact).collect()} == {"PASS"}
    tampered = stored.withColumn(
        "returned_orders", F.when(F.col("product_category") == "Books", F.col("returned_orders") + 1)
        .otherwise(F.col("returned_orders")))
    got = {r.product_category: r.validation_status for r in checks.reconcile_returns(tampered, fact).collect()}
    assert got == {"Books": "FAIL", "Toys": "PASS"}
    missing = stored.where(F.col("product_category") == "Toys")
    assert [r.product_category for r in checks.reconcile_returns(missing, fact).collect()] == ["Toys"]
    full = checks.reconcile_returns(missing, fact, how="full").collect()
    assert {r.product_category: r.validation_status for r in full} == {"Books": "FAIL", "Toys": "PASS"}


def test_gate_and_scorecard_fail_on_wrong_expectations(spark):
    raw = raw_rows(spark, [{}, {}, {"order_id": "SO-2"}])
    fact = clean.build_fact(raw)
    expected = checks.FactExpectations(clean_rows=2, eligible_rows=2, months=1)
    m = checks.fact_metrics(fact, expected).first()
    assert (m.clean_rows, m.revenue_eligible_rows, m.total_months, m.passed) == (2, 2, 1, True)
    wrong = checks.FactExpectations(clean_rows=3, eligible_rows=2, months=6)
    with pytest.raises(checks.MetricGateError, match="clean_rows: expected 3, got 2.*total_months: expected 6, got 1"):
        checks.enforce_fact_metrics(checks.fact_metrics(fact, wrong), wrong)
    card = checks.scorecard(raw, fact, checks.ScorecardExpectations(3, 1, 2, 2)).collect()
    assert [r.validation_name for r in card] == [
        "raw_rows", "exact_duplicate_rows", "clean_rows", "revenue_eligible_rows",
        "required_nulls", "invalid_numbers"]
    assert [r.validation_status for r in card] == ["PASS"] * 6
    card = checks.scorecard(raw, fact, checks.ScorecardExpectations(5000, 1, 4998, 4895)).collect()
    assert [r.validation_status for r in card] == ["FAIL", "PASS", "FAIL", "FAIL", "PASS", "PASS"]
    assert card[0].actual_value == "3" and card[0].expected_value == "5000"


def test_average_ticket_and_order_counts(spark):
    rows = [{"order_id": "A", "unit_price": "10.00", "quantity": "1", "discount_pct": "0"},
            {"order_id": "A", "unit_price": "10.00", "quantity": "1", "discount_pct": "0", "product_name": "B"},
            {"order_id": "B", "unit_price": "0.01", "quantity": "1", "discount_pct": "0"},
            {"order_id": "C", "unit_price": "0.00", "quantity": "1", "discount_pct": "0"}]
    r = marts.category_sales(clean.build_fact(raw_rows(spark, rows))).first()
    assert (r.net_revenue, r.order_count, r.average_ticket) == (Decimal("20.01"), 3, Decimal("6.67"))


def test_equal_rows_meet_before_they_are_compared(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/stg_sales_raw.parquet")
    clustered = clean.dedup_clustered(raw, ("product_category", "region"))
    for distinct in (clean.dedup_exact(raw), clean.row_copies(raw), clustered):
        prepared = distinct._jdf.queryExecution().executedPlan().toString()
        assert prepared.count("Exchange ") == 1 and "Aggregate" not in prepared.split("Exchange ")[1]
    assert clustered.exceptAll(clean.dedup_exact(raw)).count() == 0 and clustered.count() == clean.dedup_exact(raw).count()


def test_null_and_empty_text_are_told_apart(spark):
    rows = [{"state": None, "region": "a"}, {"state": "a", "region": None}, {"state": "", "region": "a"}, {"state": None, "region": "a"}]
    row = profile.duplicate_profile(raw_rows(spark, rows)).first()
    assert (row.raw_rows, row.unique_raw_rows, row.exact_duplicate_rows) == (4, 3, 1)


def shuffled_columns(df) -> str:
    """The columns of the rows that the first exchange moves."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return plan.split(") Exchange\n")[1].splitlines()[0]


def test_fact_shuffles_only_the_columns_in_use(spark):
    rows = [{}, {}, {"payment_status": " Paid"}, {"salesperson": None}, {"salesperson": ""}, {"quantity": "none"}]
    fact = clean.build_fact(raw_rows(spark, rows))
    assert fact.count() == clean.build_fact(raw_rows(spark, rows), whole=True).count() == 4
    columns = shuffled_columns(fact.groupBy("region").agg(F.count_distinct("order_id")))
    assert "order_id" in columns and "digest_1" in columns
    assert "customer_name" not in columns and "quantity" not in columns


def test_profile_shuffles_no_text(spark):
    rows = [{"quantity": None}, {"quantity": None}, {"unit_price": "R$ 1"}, {"discount_pct": None}, {"discount_pct": "5%"}]
    summary = profile.profile_summary(raw_rows(spark, rows))
    assert tuple(summary.first()) == (5, 4, 1, 2, 1, 1)
    assert "order_id" not in shuffled_columns(summary) and "digest_1" in shuffled_columns(summary)


def test_clustered_rows_carry_no_text_twice(spark):
    columns = shuffled_columns(clean.dedup_clustered(raw_rows(spark, [{}]), ("product_category", "region", "channel")))
    assert columns.startswith("Input [17]")


def test_orders_are_added_up_where_copies_are_removed(spark):
    rows = [{}, {}, {"quantity": "1"}, {"order_id": " SO-1"}, {"order_id": "SO-2", "product_name": "B"}]
    fact = clean.build_fact(raw_rows(spark, rows))
    for builder in (marts.monthly_sales, marts.product_sales, marts.region_channel_sales):
        mart = builder(fact)
        assert mart._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
        assert sum(r.order_count for r in mart.collect()) == 2


def test_all_marts_come_from_one_shuffle_of_the_fact(spark, sf0001, monkeypatch):
    monkeypatch.setattr(marts, "ROWS_PER_PART", 500)
    fact = clean.build_fact(spark.read.parquet(f"{sf0001}/stg_sales_raw.parquet"))
    exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange ") for df in (fact, marts.all_totals(fact))]
    assert exchanges == [1, 3]
    fact = fact.cache()
    totals = marts.all_totals(fact).cache()
    for name, builder in marts.MART_BUILDERS.items():
        whole, read = builder(fact), marts.mart_from_totals(totals, name)
        assert whole.dtypes == read.dtypes
        assert whole.exceptAll(read).count() == 0 == read.exceptAll(whole).count()
    assert marts.all_totals(fact.limit(0)).count() == 0


def test_fact_can_be_compared_with_its_stored_copy(spark, tmp_path):
    fact = clean.build_fact(raw_rows(spark, [{}, {}, {"order_id": "SO-2"}]))
    fact.write.parquet(f"{tmp_path}/fact")
    stored = spark.read.parquet(f"{tmp_path}/fact")
    assert fact.exceptAll(stored).count() == 0 == stored.exceptAll(fact).count()
