"""Per-customer rollups and the analyses that read them.

Every per-customer result starts from one aggregation of the lines by
customer. Spark aggregates each map task's rows first, so the wholesale buyer
who holds a tenth of all lines reaches the reducer as one partial row per task
rather than as a tenth of the data. The anchor date (the latest invoice date
of the whole input) is a one-column global maximum, partially aggregated in
every scan task and read as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_gap
from orderlens.functions.money import as_money, line_amount, ratio_double, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.kpis import invoice_pairs
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE, INVOICE_NO

# Bands of order counts are (label, lowest, highest); the first that fits counts, and what
# fits none gets the label after them. For the frequency report and for the order value:
FREQUENCY_BANDS = (("One-Time", 1, 1), ("Casual", 2, 5), ("Regular", 6, 10), ("Loyal", 11, 20))
FREQUENCY_OTHERWISE = "VIP"
AOV_BANDS = (("One-Time", 1, 1), ("Casual", 0, 3), ("Regular", 0, 6))
AOV_OTHERWISE = "Loyal"

# Days since the last order: (label, highest day count); NULL days fall through.
CHURN_LIMITS = (("Active", 30), ("cooling", 90), ("At-risk", 180))
CHURN_OTHERWISE = "Churned"

Bands = Sequence[tuple[str, int, int]]
Limits = Sequence[tuple[str, int]]


def band(orders: Column, bands: Bands, otherwise: str) -> Column:
    """The label of the first band that holds the order count."""
    labels = [F.when(orders.between(lowest, highest), label) for label, lowest, highest in bands]
    return F.coalesce(*labels, F.lit(otherwise))


def customer_profile(lines: DataFrame, keys: Sequence[str] = (CUSTOMER_ID,)) -> DataFrame:
    """First and last order time, orders, revenue and recency per ``keys`` group.

    NULL keys form groups of their own. ``recency`` is the number of calendar
    days from the group's last invoice date to the anchor, NULL without dates.
    """
    agg = lines.groupBy(*keys).agg(
        F.min(INVOICE_DATE).alias("first_date"),
        F.max(INVOICE_DATE).alias("last_date"),
        F.count_distinct(INVOICE_NO).cast("bigint").alias("orders"),
        as_money(F.sum(line_amount())).alias("revenue"),
    )
    anchor = lines.agg(F.max(INVOICE_DATE).alias("_anchor"))
    return (
        with_one_row(agg, anchor)
        .withColumn("recency", day_gap("last_date", "_anchor").cast("int"))
        .drop("_anchor")
    )


CUSTOMER_PROFILE_SQL = f"""
WITH a AS (SELECT max(invoice_date) AS anchor FROM order_lines)
SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders,
       CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(a.anchor) AS DATE)) AS INTEGER) AS recency
FROM order_lines, a GROUP BY customer_id
"""


def top_customers(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer groups with the highest revenue, rounded to 2 places.

    NULL revenue ranks lowest; ties go to the smaller customer_id, NULL first.
    A top-k: Spark keeps ``n`` rows per task instead of sorting all groups.
    """
    per_customer = lines.groupBy(CUSTOMER_ID).agg(
        F.round(as_money(F.sum(line_amount())), 2).cast("decimal(38,2)").alias("total_revenue")
    )
    return per_customer.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col(CUSTOMER_ID).asc_nulls_first()
    ).limit(n)


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, CAST(round(sum({AMOUNT}), 2) AS DECIMAL(38,2)) AS total_revenue
FROM order_lines GROUP BY customer_id
ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 10
"""


def order_frequency_bands(
    lines: DataFrame, bands: Bands = FREQUENCY_BANDS, otherwise: str = FREQUENCY_OTHERWISE
) -> DataFrame:
    """Each customer group's distinct order count and frequency label."""
    per_customer = lines.groupBy(CUSTOMER_ID).agg(
        F.count_distinct(INVOICE_NO).cast("bigint").alias("n_orders")
    )
    return per_customer.withColumn("frequency_flag", band(F.col("n_orders"), bands, otherwise))


ORDER_FREQUENCY_BANDS_SQL = """
SELECT customer_id, CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_orders,
       CASE WHEN count(DISTINCT invoice_no) = 1 THEN 'One-Time'
            WHEN count(DISTINCT invoice_no) BETWEEN 2 AND 5 THEN 'Casual'
            WHEN count(DISTINCT invoice_no) BETWEEN 6 AND 10 THEN 'Regular'
            WHEN count(DISTINCT invoice_no) BETWEEN 11 AND 20 THEN 'Loyal'
            ELSE 'VIP' END AS frequency_flag
FROM order_lines GROUP BY customer_id
"""


def churn_signal(lines: DataFrame, min_days: int = 90, min_orders: int = 3) -> DataFrame:
    """Groups at least ``min_days`` inactive with at least ``min_orders`` orders.

    Ordered by lifetime revenue descending (NULL last, then customer_id).
    """
    profile = customer_profile(lines)
    return (
        profile.filter((F.col("recency") >= min_days) & (F.col("orders") >= min_orders))
        .select(
            CUSTOMER_ID,
            F.col("recency").alias("date_inactive"),
            F.col("orders").alias("total_order"),
            F.col("revenue").alias("lifetime_revenue"),
        )
        .orderBy(F.col("lifetime_revenue").desc_nulls_last(), F.col(CUSTOMER_ID).asc_nulls_first())
    )


CHURN_SIGNAL_SQL = f"""
WITH a AS (SELECT max(invoice_date) AS anchor FROM order_lines),
c AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(a.anchor) AS DATE)) AS INTEGER) AS date_inactive,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_order,
         CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS lifetime_revenue
  FROM order_lines, a GROUP BY customer_id)
SELECT * FROM c WHERE date_inactive >= 90 AND total_order >= 3
ORDER BY lifetime_revenue DESC NULLS LAST, customer_id NULLS FIRST
"""


def churn_flag(days: Column, limits: Limits = CHURN_LIMITS, otherwise: str = CHURN_OTHERWISE) -> Column:
    """Label days of inactivity; NULL days (no dates at all) fall through."""
    return F.coalesce(*[F.when(days <= highest, label) for label, highest in limits], F.lit(otherwise))


def churn_status(
    lines: DataFrame, limits: Limits = CHURN_LIMITS, otherwise: str = CHURN_OTHERWISE
) -> DataFrame:
    """Each customer group's last order time, days inactive and churn state."""
    return customer_profile(lines).select(
        CUSTOMER_ID,
        "last_date",
        F.col("recency").alias("date_inactive"),
        churn_flag(F.col("recency"), limits, otherwise).alias("churn_flag"),
    )


CHURN_STATUS_SQL = """
WITH a AS (SELECT max(invoice_date) AS anchor FROM order_lines),
c AS (
  SELECT customer_id, max(invoice_date) AS last_date,
         CAST(date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(a.anchor) AS DATE)) AS INTEGER) AS date_inactive
  FROM order_lines, a GROUP BY customer_id)
SELECT customer_id, last_date, date_inactive,
       CASE WHEN date_inactive <= 30 THEN 'Active' WHEN date_inactive <= 90 THEN 'cooling'
            WHEN date_inactive <= 180 THEN 'At-risk' ELSE 'Churned' END AS churn_flag
FROM c
"""


def churn_summary(lines: DataFrame) -> DataFrame:
    """Customers and lifetime revenue per churn state, with the revenue share.

    Only identified customers count; the share is NULL when their total
    revenue is 0 or NULL.
    """
    states = (
        customer_profile(lines)
        .filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(churn_flag(F.col("recency")).alias("churn_flag"))
        .agg(F.count(F.lit(1)).alias("customers"), as_money(F.sum("revenue")).alias("revenue"))
    )
    total = states.agg(F.sum("revenue").alias("_total"))
    return with_one_row(states, total).select(
        "churn_flag",
        "customers",
        "revenue",
        rounded_ratio(F.col("revenue") * 100, "_total", 2).alias("revenue_pct"),
    )


CHURN_SUMMARY_SQL = f"""
WITH a AS (SELECT max(invoice_date) AS anchor FROM order_lines),
c AS (
  SELECT customer_id,
         date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(a.anchor) AS DATE)) AS d,
         sum({AMOUNT}) AS revenue
  FROM order_lines, a WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (
  SELECT CASE WHEN d <= 30 THEN 'Active' WHEN d <= 90 THEN 'cooling'
              WHEN d <= 180 THEN 'At-risk' ELSE 'Churned' END AS churn_flag,
         CAST(count(*) AS BIGINT) AS customers, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM c GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM s)
SELECT churn_flag, customers, revenue, {round_div('revenue * 100', 'total')} AS revenue_pct FROM s, t
"""


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Historical revenue, orders, unrounded AOV and lifespan per customer group.

    No forecast. Ordered by ``clv`` descending (NULL last, then customer_id).
    """
    return (
        customer_profile(lines)
        .select(
            CUSTOMER_ID,
            F.col("revenue").alias("clv"),
            "orders",
            ratio_double("revenue", "orders").alias("aov"),
            day_gap("first_date", "last_date").cast("int").alias("lifespan_days"),
        )
        .orderBy(F.col("clv").desc_nulls_last(), F.col(CUSTOMER_ID).asc_nulls_first())
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS clv,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders,
       CAST(sum({AMOUNT}) AS DOUBLE) / NULLIF(count(DISTINCT invoice_no), 0) AS aov,
       CAST(date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS INTEGER) AS lifespan_days
FROM order_lines GROUP BY customer_id
ORDER BY clv DESC NULLS LAST, customer_id NULLS FIRST
"""


def aov_by_frequency_segment(
    lines: DataFrame, bands: Bands = AOV_BANDS, otherwise: str = AOV_OTHERWISE
) -> DataFrame:
    """Revenue per order of identified customers banded by their order count.

    Lines are reduced to (customer, invoice) rows, the band is decided per
    customer and joined back to those rows; a wholesale buyer's many invoices
    make that join skewed, which adaptive execution splits.
    """
    pairs = invoice_pairs(lines.filter(F.col(CUSTOMER_ID).isNotNull()))
    segments = pairs.groupBy(CUSTOMER_ID).agg(band(F.count(INVOICE_NO), bands, otherwise).alias("segment"))
    return (
        pairs.join(segments, CUSTOMER_ID)
        .groupBy("segment")
        .agg(
            F.count_distinct(INVOICE_NO).cast("bigint").alias("orders"),
            F.sum("revenue").alias("_revenue"),
        )
        .select("segment", "orders", rounded_ratio("_revenue", "orders", 2).alias("aov"))
    )


AOV_BY_FREQUENCY_SEGMENT_SQL = f"""
WITH c AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS n FROM order_lines
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
b AS (
  SELECT customer_id, CASE WHEN n = 1 THEN 'One-Time' WHEN n <= 3 THEN 'Casual'
                           WHEN n <= 6 THEN 'Regular' ELSE 'Loyal' END AS segment FROM c),
s AS (
  SELECT b.segment, count(DISTINCT l.invoice_no) AS orders, sum({AMOUNT}) AS revenue
  FROM order_lines l JOIN b USING (customer_id) GROUP BY b.segment)
SELECT segment, CAST(orders AS BIGINT) AS orders, {round_div('revenue', 'orders')} AS aov FROM s
"""
