"""Jobs over a folder of raw Parquet tables that write tables of their own.

Each function takes a session and the folder holding the raw tables, writes
under the session's output folder (see ``session.shared_dir``), in a subfolder
named after the input folder, and returns what it wrote, read back.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import activity, recommendations
from orderlens.operators import movements, slices
from orderlens.plans import history, mart_refresh, publish, staging
from orderlens.plans.saved import save_table
from orderlens.session import shared_dir
from orderlens.sources import exports
from orderlens.sources.tables import read_export_rows, read_order_lines, table_path
from orderlens.streaming import live_feed


def workspace(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The shared folder where a job writes its tables for ``tables_dir``."""
    full = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = hashlib.sha1(full.encode()).hexdigest()[:10]
    base = os.path.basename(full.rstrip("/")) or "tables"
    return shared_dir(spark, "jobs", f"{base}-{tag}", name)


def stage_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage ``order_lines`` with recomputed amounts; a rerun replaces the table."""
    return staging.stage_order_lines(
        read_order_lines(spark, tables_dir), workspace(spark, tables_dir, "staged_order_lines")
    )


def load_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse ``export_rows`` into staged lines and a quarantine of failures."""
    return staging.load_order_exports(
        read_export_rows(spark, tables_dir),
        workspace(spark, tables_dir, "export_order_lines"),
        workspace(spark, tables_dir, "export_quarantine"),
    )


def export_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected export lines per export file."""
    return exports.export_validation_summary(read_export_rows(spark, tables_dir))


def export_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines per export file and reason."""
    return exports.export_quarantine_reasons(read_export_rows(spark, tables_dir))


def load_order_lines_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``order_lines`` files into the staged table, resuming where it stopped."""
    target = workspace(spark, tables_dir, "streamed_order_lines")
    staging.stream_order_lines(
        spark, table_path(tables_dir, "order_lines"), f"{target}/table", f"{target}/_checkpoint"
    )
    return staging.read_streamed_lines(spark, f"{target}/table")


def publish_dashboard_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the twelve dashboard tables and report the rows read back."""
    return publish.publish_dashboard_views(
        read_order_lines(spark, tables_dir), workspace(spark, tables_dir, "dashboard")
    )


def refresh_customer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every load not yet merged into the stored customer mart."""
    return mart_refresh.refresh_customer_mart(
        read_order_lines(spark, tables_dir), workspace(spark, tables_dir, "customer_mart_store")
    )


def _live_store(spark: SparkSession, tables_dir: str) -> str:
    store = workspace(spark, tables_dir, "live_feed")
    live_feed.ingest_line_events(spark, table_path(tables_dir, "line_events"), store)
    return store


def ingest_line_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``line_events`` once per event id; returns the live line table."""
    return live_feed.live_lines(spark, _live_store(spark, tables_dir))


def live_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on ``line_events`` and return monthly active buyers and revenue."""
    return live_feed.live_monthly_activity(spark, _live_store(spark, tables_dir))


def live_churn_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on ``line_events`` and return each buyer's churn state."""
    return live_feed.live_churn_status(spark, _live_store(spark, tables_dir))


def live_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on ``line_events`` and return the live headline figures."""
    return live_feed.live_kpi_summary(spark, _live_store(spark, tables_dir))


def live_winbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on ``line_events`` and return the orders that brought lapsed customers back."""
    store = _live_store(spark, tables_dir)
    return live_feed.live_winbacks(spark, store, read_order_lines(spark, tables_dir))


__all__ = [
    "export_validation_summary",
    "ingest_line_events",
    "live_churn_status",
    "live_kpi_summary",
    "live_monthly_activity",
    "live_winbacks",
    "load_order_exports",
    "load_order_lines_incremental",
    "publish_dashboard_views",
    "refresh_customer_mart",
    "stage_order_lines",
    "workspace",
]


def build_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge loads, exports and the live feed into one order history with a quarantine."""
    loads, exports_, feed = (
        spark.read.parquet(table_path(tables_dir, name)) for name in ("order_lines", "export_rows", "line_events")
    )
    return history.build_order_history(
        loads,
        exports_,
        feed,
        workspace(spark, tables_dir, "order_history"),
        workspace(spark, tables_dir, "order_history_quarantine"),
    )


def dashboard_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the headline figures of every filter choice as the table ``dashboard_slices``."""
    figures = slices.dashboard_slices(read_order_lines(spark, tables_dir))
    return save_table(figures, workspace(spark, tables_dir, "dashboard_slices"), "dashboard_slices")


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure recommendations on held-back purchases, save the model and return ten a customer.

    The table ``recommendation_hits`` says how often they hit, beside a list of best sellers.
    """
    lines = read_order_lines(spark, tables_dir)
    folder = workspace(spark, tables_dir, "recommendations")
    hits = save_table(recommendations.recommendation_hits(lines), f"{folder}/hits", "recommendation_hits")
    weight = recommendations.best_weight(hits)
    return recommendations.recommend_products(lines, weight, f"{folder}/models/{uuid.uuid4().hex}")


def churn_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every customer's past churn states as the table ``churn_state_history``."""
    states = movements.churn_state_history(read_order_lines(spark, tables_dir))
    return save_table(states, workspace(spark, tables_dir, "churn_state_history"), "churn_state_history")


def customer_activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each customer's purchase days in the next 90.

    The table ``activity_model`` keeps the fitted parameters, and ``activity_check`` what a
    forecast made 90 days earlier would have said, beside what customers then did.
    """
    lines = read_order_lines(spark, tables_dir)
    folder = workspace(spark, tables_dir, "activity")
    save_table(activity.held_back_activity(lines), f"{folder}/check", "activity_check")
    rhythm = activity.purchase_rhythm(lines)
    parameters = spark.createDataFrame([activity.fit_activity(rhythm)], [*activity.PARAMETERS])
    model = save_table(parameters, f"{folder}/model", "activity_model")
    return activity.forecast_activity(rhythm, tuple(model.first()))
