"""Hand-worked results on a 16-line table of edge cases.

The rows are made up for the test: a two-line invoice at midnight on New
Year's Eve, two orders in a day, a tie in revenue, a customer in two
countries, tied first orders with a zero-value one, a return, the first
churned day and an anonymous guest line. The latest invoice (the anchor) is
2024-12-31.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import (
    cohorts,
    customers,
    geography,
    journeys,
    kpis,
    measures,
    products,
    rfm,
    survival,
)
from orderlens.sources.tables import conform_order_lines

ROWS = [
    ("I01", 1, "2023-12-31 23:59:00", "mug", 2, "5.00", "A"),
    ("I01", 1, "2023-12-31 23:59:00", "pen", 10, "1.00", "A"),
    ("I02", 1, "2024-01-01 00:01:00", "mug", 4, "5.00", "A"),
    ("I03", 1, "2024-12-31 10:00:00", "lamp", 3, "20.00", "A"),
    ("I04", 2, "2024-09-22 09:00:00", "mug", 1, "5.00", "A"),
    ("I05", 2, "2024-09-22 15:00:00", "pen", 5, "1.00", "A"),
    ("I06", 2, "2024-10-02 12:00:00", "lamp", 2, "20.00", "A"),
    ("I07", 3, "2024-12-01 12:00:00", "mug", 10, "5.00", "A"),
    ("I08", 4, "2024-06-01 12:00:00", "pen", 3, "1.00", "A"),
    ("I09", 4, "2024-11-30 12:00:00", "lamp", 1, "20.00", "B"),
    ("I10", 5, "2024-10-01 12:00:00", "pen", 1, "0.00", "B"),
    ("I11", 5, "2024-10-01 12:00:00", "mug", 3, "5.00", "B"),
    ("I12", 6, "2024-04-10 12:00:00", "lamp", 2, "20.00", "B"),
    ("I13", 6, "2024-07-04 12:00:00", "lamp", -1, "20.00", "B"),
    ("I14", 7, "2024-07-03 12:00:00", "mug", 1, "5.00", "B"),
    ("I15", None, "2024-08-15 12:00:00", "pen", 7, "1.00", "B"),
]


@pytest.fixture(scope="module")
def lines(spark):
    data = [
        (inv, cust, dt.datetime.fromisoformat(ts), desc, qty, Decimal(price), country)
        for inv, cust, ts, desc, qty, price, country in ROWS
    ]
    schema = (
        "invoice_no string, customer_id bigint, invoice_date timestamp_ntz, description string, "
        "quantity int, unit_price decimal(12,2), country string"
    )
    return conform_order_lines(spark.createDataFrame(data, schema))


def by_customer(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_headline_figures(lines):
    row = kpis.kpi_summary(lines).first()
    assert (row.total_customers, row.total_orders) == (7, 15)
    assert row.total_revenue == Decimal("270.00")
    assert row.avg_order_value == Decimal("18.00")
    assert row.avg_revenue_per_customer == Decimal("38.57")
    assert kpis.repeat_purchase_rate(lines).first()[0] == Decimal("62.50")


def test_churn_states_and_signal(lines):
    got = by_customer(customers.churn_status(lines), "date_inactive", "churn_flag")
    assert got == {
        1: (0, "Active"),
        2: (90, "cooling"),
        3: (30, "Active"),
        4: (31, "cooling"),
        5: (91, "At-risk"),
        6: (180, "At-risk"),
        7: (181, "Churned"),
        None: (138, "At-risk"),
    }
    signal = customers.churn_signal(lines).collect()
    assert [(r.customer_id, r.date_inactive, r.total_order) for r in signal] == [(2, 90, 3)]


def test_lifetime_value(lines):
    got = by_customer(customers.customer_lifetime_value(lines), "orders", "clv", "lifespan_days")
    assert got[1] == (3, Decimal("100.00"), 366)
    assert got[4] == (2, Decimal("23.00"), 182)
    assert got[6] == (2, Decimal("20.00"), 85)


def test_rfm_scores_and_segments(lines):
    got = by_customer(rfm.rfm_scores(lines), "r_score", "f_score", "m_score")
    assert got == {
        1: (5, 4, 5),
        2: (3, 5, 3),
        3: (4, 1, 4),
        4: (3, 2, 3),
        5: (2, 3, 2),
        6: (1, 3, 2),
        7: (1, 2, 1),
        None: (2, 1, 1),
    }
    seg = by_customer(rfm.rfm_segments(lines), "segment")
    assert seg[1] == ("VIP / Champions",)
    assert seg[3] == ("New Customers",)
    assert seg[6] == ("Lost",) and seg[7] == ("Lost",)


def test_purchase_rhythm(lines):
    day = by_customer(journeys.avg_days_between_orders(lines), "avg_days_btw_orders")
    ts = by_customer(journeys.avg_days_between_orders_by_timestamp(lines), "avg_days_btw_orders")
    assert day == {1: (183.0,), 2: (10.0,), 4: (182.0,), 6: (85.0,)}
    assert ts == {1: (183.0,), 2: (5.0,), 4: (182.0,), 6: (85.0,)}


def test_first_order_against_lifetime(lines):
    got = by_customer(
        journeys.first_order_vs_lifetime(lines), "first_order_value", "ltv_to_fov_ratio"
    )
    assert got[1] == (Decimal("20.00"), Decimal("5.00"))
    assert got[2] == (Decimal("5.00"), Decimal("10.00"))
    assert got[4] == (Decimal("3.00"), Decimal("7.67"))
    assert got[5] == (Decimal("0.00"), None)
    assert got[6] == (Decimal("40.00"), Decimal("0.50"))
    assert None not in got


def test_countries_and_ranks(lines):
    rows = {r.country: r for r in geography.revenue_by_country(lines).collect()}
    assert (rows["A"].total_revenue, rows["A"].total_customers, rows["A"].total_orders) == (
        Decimal("203.00"), 4, 8,
    )
    assert (rows["B"].total_revenue, rows["B"].total_customers, rows["B"].total_orders) == (
        Decimal("67.00"), 4, 7,
    )
    ranks = {
        r.customer_id: r.customer_rank
        for r in geography.customer_rank_in_country(lines).collect()
        if r.country == "A"
    }
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4}


def test_products(lines):
    assert [tuple(r) for r in products.one_and_done_products(lines, min_buyers=1).collect()] == [
        ("mug", 2)
    ]
    drivers = products.repeat_driver_products(lines, min_customers=1).collect()
    assert [(r.description, round(r.orders_per_customer, 2)) for r in drivers] == [
        ("lamp", 1.25), ("pen", 1.25), ("mug", 1.2),
    ]


def test_monthly_series_and_cohorts(lines):
    nvr = cohorts.new_vs_repeat_monthly(lines).collect()
    assert len(nvr) == 9 and "2024-08" not in [r.ym for r in nvr]
    assert [tuple(r)[1:] for r in nvr if r.ym == "2023-12"] == [(2, 0)]
    nvr_c = cohorts.new_vs_repeat_monthly_customers(lines).collect()
    assert [tuple(r)[1:] for r in nvr_c if r.ym == "2023-12"] == [(1, 0)]
    activity = cohorts.cohort_activity(lines).collect()
    assert len(activity) == 12 and all(r.active_customers == 1 for r in activity)
    assert [r.month_number for r in activity if r.cohort_month == "2023-12"] == [0, 1, 12]
    mac = {r.ym: r for r in cohorts.monthly_active_customers(lines).collect()}
    assert len(mac) == 10
    assert mac["2024-07"].revenue == Decimal("-15.00")
    assert (mac["2024-08"].active_customers, mac["2024-08"].revenue) == (0, Decimal("7.00"))


def test_aov_bands(lines):
    got = {r.segment: (r.orders, r.aov) for r in customers.aov_by_frequency_segment(lines).collect()}
    assert got["One-Time"] == (2, Decimal("27.50"))
    assert got["Casual"] == (12, Decimal("17.33"))


def test_bands_and_limits_can_be_set(lines):
    bands = {r.customer_id: r.frequency_flag for r in customers.order_frequency_bands(lines, [("few", 1, 2)], "many").collect()}
    assert (bands[1], bands[2], bands[4], bands[None]) == ("many", "many", "few", "few")
    states = {r.customer_id: r.churn_flag for r in customers.churn_status(lines, [("here", 90)], "gone").collect()}
    assert (states[1], states[2], states[7]) == ("here", "here", "gone")
    values = {r.segment: r.orders for r in customers.aov_by_frequency_segment(lines, [("one", 1, 1)], "more").collect()}
    assert values == {"one": 2, "more": 12}


def test_survival_counts_those_still_watched(lines):
    # Followed up to 3 July: customers 1, 4 and 6 still buy later on, customer 7 never again.
    assert [tuple(r) for r in survival.customer_survival_curve(lines).collect()] == [(0, 4, 1, 0.75)]
    # Followed up to 30 October, customer 7 is lost after 0 days, 6 after 85, 5 after 0, 2 after 10.
    found = [tuple(r) for r in survival.customer_survival_curve(lines, 62).collect()]
    assert [r[:3] for r in found] == [(0, 6, 2), (10, 4, 1), (85, 3, 1)]
    assert [r[3] for r in found] == pytest.approx([4 / 6, 1 / 2, 1 / 3])


def test_customer_mart_grain(lines):
    mart = rfm.customer_mart(lines).collect()
    assert len(mart) == 9
    seg = {(r.customer_id, r.country): r.segment for r in mart}
    assert seg[(4, "A")] == "Lost" and seg[(4, "B")] == "New"
    assert seg[(6, "B")] == "At-Risk"


def test_dashboard_measures(lines):
    milestones = [tuple(r) for r in cohorts.retention_milestones(lines).collect()]
    assert milestones == [
        (1, 6, 2, Decimal("33.33")),
        (3, 5, 1, Decimal("20.00")),
        (6, 3, 0, Decimal("0.00")),
    ]
    assert tuple(measures.clv_summary(lines).first()) == (Decimal("37.57"), Decimal("23.00"))
    assert measures.vip_aov(lines).first()[0] == Decimal("33.33")
    assert tuple(measures.top_decile_revenue_share(lines).first()) == (
        1, Decimal("100.00"), Decimal("38.02"),
    )
    churn = {r.churn_flag: (r.customers, r.revenue) for r in customers.churn_summary(lines).collect()}
    assert churn == {
        "Active": (2, Decimal("150.00")),
        "cooling": (2, Decimal("73.00")),
        "At-risk": (2, Decimal("35.00")),
        "Churned": (1, Decimal("5.00")),
    }


def test_empty_input(spark, lines):
    empty = lines.limit(0)
    assert tuple(kpis.kpi_summary(empty).first()) == (0, 0, None, None, None)
    assert kpis.repeat_purchase_rate(empty).first()[0] is None
    assert tuple(measures.clv_summary(empty).first()) == (None, None)
