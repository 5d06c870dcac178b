"""Track month by month how customers move between RFM segments.

At the end of each load month the shop knows the lines loaded so far; each
snapshot scores every customer group on those lines exactly as the segment
report does (quintiles within the snapshot, guests as one group), and the
report counts the moves from each customer's segment in the previous
snapshot to the current one.

Nothing is recomputed per month from the raw lines. Lines are reduced once to
(customer, load month) rows: revenue, latest invoice time and the invoices
first loaded that month, which add up across months. Running totals over a
customer's months (at most one row per month of history per customer) give
every snapshot's metrics, and the quintiles are range-partitioned positions
within each snapshot month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_gap, month_index, month_label
from orderlens.functions.money import as_money, line_amount
from orderlens.functions.scalars import with_one_row
from orderlens.operators.ranking import with_tiles
from orderlens.operators.rfm import rfm_segment, score_orders
from orderlens.schema import CUSTOMER_ID, INGESTED_AT, INVOICE_DATE, INVOICE_NO

_M = "_month"


def monthly_rfm_snapshots(lines: DataFrame, method: str = "range") -> DataFrame:
    """RFM metrics, scores and segment of every customer group at each load month."""
    loaded = lines.withColumn(_M, month_index(INGESTED_AT))
    per_month = loaded.groupBy(CUSTOMER_ID, _M).agg(
        F.sum(line_amount()).alias("_rev"), F.max(INVOICE_DATE).alias("_last")
    )
    first_loads = (
        loaded.filter(F.col(INVOICE_NO).isNotNull())
        .groupBy(CUSTOMER_ID, INVOICE_NO)
        .agg(F.min(_M).alias(_M))
        .groupBy(CUSTOMER_ID, _M)
        .agg(F.count(F.lit(1)).alias("_new_orders"))
    )
    months = loaded.agg(F.min(_M).alias("_lo"), F.max(_M).alias("_hi"))
    anchors = (
        loaded.groupBy(_M)
        .agg(F.max(INVOICE_DATE).alias("_m_max"))
        .withColumn(
            "_anchor",
            F.max("_m_max").over(Window.orderBy(_M).rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(_M, "_anchor")
    )
    starts = per_month.groupBy(CUSTOMER_ID).agg(F.min(_M).alias("_from"))
    grid = with_one_row(starts, months).select(
        CUSTOMER_ID, F.explode(F.sequence(F.col("_from"), F.col("_hi"))).alias(_M)
    )
    key = [grid[CUSTOMER_ID].eqNullSafe(per_month[CUSTOMER_ID]), grid[_M] == per_month[_M]]
    filled = grid.join(per_month, key[0] & key[1], "left").select(
        grid[CUSTOMER_ID], grid[_M], "_rev", "_last"
    )
    filled = filled.join(
        first_loads,
        filled[CUSTOMER_ID].eqNullSafe(first_loads[CUSTOMER_ID]) & (filled[_M] == first_loads[_M]),
        "left",
    ).select(filled[CUSTOMER_ID], filled[_M], "_rev", "_last", "_new_orders")

    so_far = Window.partitionBy(CUSTOMER_ID).orderBy(_M).rowsBetween(Window.unboundedPreceding, 0)
    metrics = (
        filled.select(
            CUSTOMER_ID,
            _M,
            F.max("_last").over(so_far).alias("last_date"),
            F.coalesce(F.sum("_new_orders").over(so_far), F.lit(0)).cast("bigint").alias("frequency"),
            as_money(F.sum("_rev").over(so_far)).alias("monetary"),
        )
        # One row per load month: bounded by the months of history, not the lines.
        .join(F.broadcast(anchors), _M)
        .withColumn("recency", day_gap("last_date", "_anchor").cast("int"))
        .drop("_anchor")
    )
    scored = with_tiles(metrics, score_orders((CUSTOMER_ID,)), tiles=5, method=method, group=_M)
    return scored.select(
        month_label(_M).alias("snapshot_month"),
        _M,
        CUSTOMER_ID,
        "recency",
        "frequency",
        "monetary",
        F.col("r_score").alias("r"),
        F.col("f_score").alias("f"),
        F.col("m_score").alias("m"),
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )


def segment_drift_tracking(lines: DataFrame, method: str = "range") -> DataFrame:
    """Per load month: identified customers moving from one segment to another.

    ``from_segment`` is NULL for customers seen for the first time; customers
    whose segment stays the same are counted as moves to the same segment.
    """
    snaps = monthly_rfm_snapshots(lines, method).filter(F.col(CUSTOMER_ID).isNotNull())
    before = Window.partitionBy(CUSTOMER_ID).orderBy(_M)
    moves = snaps.select(
        _M,
        "snapshot_month",
        F.lag("segment").over(before).alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    return (
        moves.groupBy(_M, "snapshot_month", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(_M, F.col("from_segment").asc_nulls_first(), "to_segment")
        .drop(_M)
    )
