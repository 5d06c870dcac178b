"""Analyses over the ``order_lines`` table of a folder of Parquet tables.

Each takes a session and the folder holding ``order_lines.parquet`` and returns the lazy
result of the analysis it is made of.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import baskets, churn, clusters, forecast
from orderlens.operators import (
    amounts,
    approx,
    catalogue,
    cohorts,
    customers,
    drift,
    geography,
    health,
    journeys,
    kpis,
    measures,
    movements,
    products,
    quality,
    returns,
    rfm,
    survival,
)
from orderlens.sources.tables import read_order_lines

Report = Callable[[SparkSession, str], DataFrame]


def report(analysis: Callable[[DataFrame], DataFrame]) -> Report:
    """``analysis`` over the order lines of a folder of tables."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return analysis(read_order_lines(spark, tables_dir))

    run.__name__, run.__doc__ = analysis.__name__, analysis.__doc__
    return run


line_amounts = report(amounts.line_amounts)
recompute_total_amount = report(amounts.recompute_total_amount)
distinct_order_count = report(amounts.distinct_order_count)
kpi_summary = report(kpis.kpi_summary)
kpi_summary_unrounded = report(kpis.kpi_summary_unrounded)
repeat_purchase_rate = report(kpis.repeat_purchase_rate)
executive_summary = report(kpis.executive_summary)
customer_profile = report(customers.customer_profile)
top_customers = report(customers.top_customers)
order_frequency_bands = report(customers.order_frequency_bands)
churn_signal = report(customers.churn_signal)
churn_status = report(customers.churn_status)
churn_summary = report(customers.churn_summary)
customer_lifetime_value = report(customers.customer_lifetime_value)
aov_by_frequency_segment = report(customers.aov_by_frequency_segment)
one_and_done_products = report(products.one_and_done_products)
repeat_driver_products = report(products.repeat_driver_products)
revenue_by_country = report(geography.revenue_by_country)
top_countries = report(geography.top_countries)
customer_rank_in_country = report(geography.customer_rank_in_country)
avg_days_between_orders = report(journeys.avg_days_between_orders)
avg_days_between_orders_by_timestamp = report(journeys.avg_days_between_orders_by_timestamp)
first_order_vs_lifetime = report(journeys.first_order_vs_lifetime)
customer_months = report(cohorts.customer_months)
new_vs_repeat_monthly = report(cohorts.new_vs_repeat_monthly)
new_vs_repeat_monthly_customers = report(cohorts.new_vs_repeat_monthly_customers)
cohort_activity = report(cohorts.cohort_activity)
monthly_active_customers = report(cohorts.monthly_active_customers)
cohort_retention_matrix = report(cohorts.cohort_retention_matrix)
retention_milestones = report(cohorts.retention_milestones)
monthly_kpi_trend = report(cohorts.monthly_kpi_trend)
rfm_scores = report(rfm.rfm_scores)
rfm_scores_descending = report(rfm.rfm_scores_descending)
rfm_segments = report(rfm.rfm_segments)
customer_mart = report(rfm.customer_mart)
approx_rfm_scores = report(rfm.approx_rfm_scores)
clv_summary = report(measures.clv_summary)
top_decile_revenue_share = report(measures.top_decile_revenue_share)
clv_distribution = report(measures.clv_distribution)
segment_summary = report(measures.segment_summary)
vip_aov = report(measures.vip_aov)
order_lines_quality_profile = report(quality.order_lines_quality_profile)
duplicate_line_report = report(quality.duplicate_line_report)
description_variants = report(quality.description_variants)
late_load_report = report(quality.late_load_report)
revenue_reconciliation = report(quality.revenue_reconciliation)
approx_kpi_summary = report(approx.approx_kpi_summary)
approx_monthly_active_customers = report(approx.approx_monthly_active_customers)
approx_product_buyers = report(approx.approx_product_buyers)
approx_clv_percentiles = report(approx.approx_clv_percentiles)
customer_health_report = report(health.customer_health_report)
rfm_kmeans_clusters = report(clusters.rfm_kmeans_clusters)
churn_propensity_model = report(churn.churn_propensity_model)
clv_forecast = report(forecast.clv_forecast)
segment_drift_tracking = report(drift.segment_drift_tracking)
cohort_revenue_retention = report(cohorts.cohort_revenue_retention)
returns_report = report(products.returns_report)
country_mix_by_customer = report(geography.country_mix_by_customer)
guest_checkout_share = report(quality.guest_checkout_share)
product_monthly_trend = report(products.product_monthly_trend)
match_returns = report(returns.match_returns)
product_catalogue = report(catalogue.product_catalogue)
similar_descriptions = report(catalogue.similar_descriptions)
market_basket_rules = report(baskets.market_basket_rules)
customer_survival_curve = report(survival.customer_survival_curve)
monthly_revenue_bridge = report(movements.monthly_revenue_bridge)
gateway_products = report(movements.gateway_products)
