"""Publish the twelve dashboard tables and read each back.

A rerun replaces every table, and a dashboard that selects from one by name never reads a
half-written one (see ``saved``).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.operators import cohorts, customers, journeys, kpis, products, rfm
from orderlens.plans.saved import save_table

# Dashboard table name -> the analysis that fills it.
DASHBOARD_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi_summary": kpis.kpi_summary,
    "repeat_purchase_rate": kpis.repeat_purchase_rate,
    "new_vs_repeat": cohorts.new_vs_repeat_monthly,
    "frequency_distribution": customers.order_frequency_bands,
    "one_and_done": products.one_and_done_products,
    "repeat_drivers": products.repeat_driver_products,
    "churn_status": customers.churn_status,
    "clv_distribution": customers.customer_lifetime_value,
    "cohort": cohorts.cohort_activity,
    "fov_ltv": journeys.first_order_vs_lifetime,
    "customer_segments": rfm.rfm_segments,
    "customer_mart": rfm.customer_mart,
}

_SIZES = T.StructType(
    [T.StructField("view_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def publish_dashboard_views(
    lines: DataFrame, root: str, parallel_jobs: int = 4, database: str | None = None
) -> DataFrame:
    """Write each dashboard table under ``root`` and report its rows read back.

    ``SELECT * FROM kpi_summary`` (or ``spark.table``) then returns the latest figures;
    the views are made in ``database``, by default the session's current one.

    The twelve analyses are independent, so up to ``parallel_jobs`` of them
    are submitted at once: Spark runs jobs from several threads side by side,
    which keeps executors busy while one analysis waits on a small final
    stage. Each reads only its own two to six columns, which costs less than
    keeping all of them in memory or on disk for the others.
    """
    spark = lines.sparkSession

    def publish_one(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, int]:
        name, build = item
        return name, save_table(build(lines), f"{root}/{name}", f"{database}.{name}" if database else name).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        sizes = list(pool.map(publish_one, DASHBOARD_VIEWS.items()))
    return spark.createDataFrame(sizes, _SIZES)


def _publish_sql() -> str:
    sources = {
        "kpi_summary": kpis.KPI_SUMMARY_SQL,
        "repeat_purchase_rate": kpis.REPEAT_PURCHASE_RATE_SQL,
        "new_vs_repeat": cohorts.NEW_VS_REPEAT_MONTHLY_SQL,
        "frequency_distribution": customers.ORDER_FREQUENCY_BANDS_SQL,
        "one_and_done": products.ONE_AND_DONE_PRODUCTS_SQL,
        "repeat_drivers": products.REPEAT_DRIVER_PRODUCTS_SQL,
        "churn_status": customers.CHURN_STATUS_SQL,
        "clv_distribution": customers.CUSTOMER_LIFETIME_VALUE_SQL,
        "cohort": cohorts.COHORT_ACTIVITY_SQL,
        "fov_ltv": journeys.FIRST_ORDER_VS_LIFETIME_SQL,
        "customer_segments": rfm.RFM_SEGMENTS_SQL,
        "customer_mart": rfm.CUSTOMER_MART_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in sources.items()
    )


# Reference query: the row count of each dashboard table.
PUBLISH_DASHBOARD_VIEWS_SQL = _publish_sql()
