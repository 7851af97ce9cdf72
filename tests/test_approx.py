"""Approximate order counts stay within their error bounds of the exact counts."""

from __future__ import annotations

from salesline.operators import approx, clean, marts
from salesline.plans import queries


def rel(a, b):
    return abs(a - b) / b if b else abs(a - b)


def test_monthly_estimates(spark, sf001):
    fact = queries.fact(spark, sf001)
    est = {r.order_month: r.approx_order_count for r in approx.approx_monthly_orders(fact).collect()}
    exact = {r.order_month: r.order_count for r in marts.monthly_sales(fact).collect()}
    assert est.keys() == exact.keys()
    errors = [rel(est[m], exact[m]) for m in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_category_estimates(spark, sf001, odd):
    for data in (sf001, odd):
        fact = clean.build_fact(queries.staging(spark, data))
        est = {r.product_category: r for r in approx.approx_category_orders(fact).collect()}
        exact = {r.product_category: r for r in marts.category_returns(fact).collect()}
        assert est.keys() == exact.keys()
        for k, e in exact.items():
            for a, b in ((est[k].approx_total_orders, e.total_orders), (est[k].approx_returned_orders, e.returned_orders)):
                assert (abs(a - b) <= 2) if b < 100 else rel(a, b) <= 0.02
