"""Approximate queries stay within their promised bounds of the exact values."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.operators import approx, cohorts, kpis, measures, rfm
from orderlens.sources.tables import read_order_lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_root):
    return read_order_lines(spark, f"{data_root}/{request.param}")


def _within(estimate, exact, bound):
    return abs(estimate - exact) <= bound * exact


def test_kpi_estimates_within_two_percent(lines):
    est = approx.approx_kpi_summary(lines).first()
    exact = kpis.kpi_summary(lines).first()
    assert _within(est.total_customers, exact.total_customers, 0.02)
    assert _within(est.total_orders, exact.total_orders, 0.02)
    assert est.total_revenue == exact.total_revenue


def test_monthly_estimates_within_five_percent(lines):
    est = {r.ym: r for r in approx.approx_monthly_active_customers(lines).collect()}
    exact = {r.ym: r for r in cohorts.monthly_active_customers(lines).collect()}
    assert est.keys() == exact.keys()
    for ym, row in exact.items():
        assert _within(est[ym].active_customers, row.active_customers, 0.05)
        assert est[ym].revenue == row.revenue


def test_product_buyers_within_five_percent(lines):
    est = approx.approx_product_buyers(lines)
    exact = lines.groupBy("description").agg(
        F.count(F.lit(1)).alias("lines_x"), F.count_distinct("customer_id").alias("buyers_x")
    )
    rows = est.join(exact, est["description"].eqNullSafe(exact["description"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.lines == r.lines_x and _within(r.buyers, r.buyers_x, 0.05)


def test_clv_percentiles_rank_within_one_percent(lines):
    clv = [r.clv for r in measures.customer_clv(lines).collect()]
    n = len(clv)
    for row in approx.approx_clv_percentiles(lines).collect():
        below = sum(1 for v in clv if v < row.clv)
        at_or_below = sum(1 for v in clv if v <= row.clv)
        target = row.percentile * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_approximate_rfm_close_to_exact(lines):
    est = {r.customer_id: r for r in approx_rows(lines)}
    exact = {r.customer_id: r for r in rfm.rfm_scores(lines).collect()}
    assert est.keys() == exact.keys()
    for cid, row in exact.items():
        for score in ("r_score", "f_score", "m_score"):
            assert abs(getattr(est[cid], score) - getattr(row, score)) <= 1
    # No customer's value repeats often enough in recency and revenue to prevent even scores.
    for score in ("r_score", "m_score"):
        held = Counter(getattr(r, score) for r in est.values())
        assert all(0.15 <= held[s] / len(est) <= 0.25 for s in range(1, 6)), held


def test_cuts_are_as_even_as_ties_allow():
    assert rfm.best_cuts([10] * 10) == [2, 4, 6, 8]
    assert rfm.best_cuts([5, 15, 18, 2, 20, 20, 1, 19]) == [2, 4, 5, 6]
    assert len(rfm.best_cuts([100])) == 4


def approx_rows(lines):
    return rfm.approx_rfm_scores(lines).collect()
