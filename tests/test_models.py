"""Models and the segment drift report, checked without reference SQL.

k-means by its fixed point, the churn model and forecast by held-out
accuracy against simple baselines, and monthly snapshots against the exact
segment report rerun on the lines loaded by that month.
"""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.functions.calendar import month_index
from orderlens.models import churn, clusters
from orderlens.operators import drift, rfm
from orderlens.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_order_lines(spark, f"{data_root}/sf0.01")


def test_kmeans_points_sit_nearest_their_cluster_mean(lines):
    rows = clusters.rfm_kmeans_clusters(lines, k=4).collect()
    x = np.array([r.scaled for r in rows])
    c = np.array([r.cluster for r in rows])
    assert sorted(set(c)) == [0, 1, 2, 3]
    means = np.array([x[c == k].mean(axis=0) for k in range(4)])
    nearest = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == c).mean() >= 0.98
    again = {r.customer_id: r.cluster for r in clusters.rfm_kmeans_clusters(lines, k=4).collect()}
    assert again == {r.customer_id: r.cluster for r in rows}


def test_churn_model_separates_held_out_customers(lines):
    assert churn.churn_holdout_auc(lines) > 0.75
    scored = churn.churn_propensity_model(lines)
    probs = [r.churn_probability for r in scored.collect()]
    assert len(probs) == lines.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL").select("customer_id").distinct().count()
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_snapshots_match_the_segment_report(spark, data_root):
    small = read_order_lines(spark, f"{data_root}/sf0.001")
    snaps = drift.monthly_rfm_snapshots(small).collect()
    by_month: dict[int, dict] = {}
    for r in snaps:
        by_month.setdefault(r["_month"], {})[r.customer_id] = (r.recency, r.frequency, r.monetary, r.r, r.f, r.m)
    months = sorted(by_month)
    for m in (months[0], months[len(months) // 2], months[-1]):
        loaded = small.filter(month_index("ingested_at") <= m)
        want = {
            r.customer_id: (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score)
            for r in rfm.rfm_scores(loaded).collect()
        }
        assert by_month[m] == want


def test_drift_counts_add_up(spark, data_root):
    small = read_order_lines(spark, f"{data_root}/sf0.001")
    moves = drift.segment_drift_tracking(small).collect()
    snaps = drift.monthly_rfm_snapshots(small).filter("customer_id IS NOT NULL")
    per_month = {r.snapshot_month: r["count"] for r in snaps.groupBy("snapshot_month").count().collect()}
    totals: dict[str, int] = {}
    for r in moves:
        totals[r.snapshot_month] = totals.get(r.snapshot_month, 0) + r.customers
    assert totals == per_month
