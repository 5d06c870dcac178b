"""Headline figures: customers, orders, revenue and their ratios.

Lines are first reduced to one row per (customer, invoice) with map-side
partial aggregation; the distinct counts then run over that much smaller
frame instead of expanding every line once per distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID, INVOICE_NO


def invoice_pairs(lines: DataFrame) -> DataFrame:
    """One row per (customer_id, invoice_no) with its revenue and line count."""
    return lines.groupBy(CUSTOMER_ID, INVOICE_NO).agg(
        F.sum(line_amount()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def headline_totals(lines: DataFrame) -> DataFrame:
    """One row: distinct customers, distinct orders and total revenue."""
    return invoice_pairs(lines).agg(
        F.count_distinct(CUSTOMER_ID).cast("bigint").alias("total_customers"),
        F.count_distinct(INVOICE_NO).cast("bigint").alias("total_orders"),
        as_money(F.sum("revenue")).alias("total_revenue"),
    )


def kpi_summary(lines: DataFrame, scale: int = 2) -> DataFrame:
    """Customers, orders, revenue, revenue per order and per customer.

    The two averages are rounded half away from zero to ``scale`` places and
    are NULL on a zero divisor; an empty input gives ``0, 0, NULL, NULL, NULL``.
    """
    return headline_totals(lines).select(
        "total_customers",
        "total_orders",
        "total_revenue",
        rounded_ratio("total_revenue", "total_orders", scale).alias("avg_order_value"),
        rounded_ratio("total_revenue", "total_customers", scale).alias(
            "avg_revenue_per_customer"
        ),
    )


def _kpi_sql(scale: int) -> str:
    return f"""
WITH t AS (
  SELECT count(DISTINCT customer_id) AS c, count(DISTINCT invoice_no) AS o,
         CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS r
  FROM order_lines)
SELECT CAST(c AS BIGINT) AS total_customers, CAST(o AS BIGINT) AS total_orders,
       r AS total_revenue,
       {round_div('r', 'o', scale)} AS avg_order_value,
       {round_div('r', 'c', scale)} AS avg_revenue_per_customer
FROM t
"""


KPI_SUMMARY_SQL = _kpi_sql(2)
KPI_SUMMARY_UNROUNDED_SQL = _kpi_sql(6)


def kpi_summary_unrounded(lines: DataFrame) -> DataFrame:
    """:func:`kpi_summary` with both averages kept to six places."""
    return kpi_summary(lines, scale=6)


def orders_per_group(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL invoices per customer group; guests form one group."""
    return lines.groupBy(CUSTOMER_ID).agg(F.count_distinct(INVOICE_NO).alias("n_orders"))


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    """Percentage of customer groups with more than one order, to 2 places."""
    return orders_per_group(lines).agg(
        rounded_ratio(
            F.count_if(F.col("n_orders") > 1) * 100, F.count(F.lit(1)), 2
        ).alias("repeat_purchase_rate_pct")
    )


REPEAT_PURCHASE_RATE_SQL = f"""
WITH g AS (SELECT customer_id, count(DISTINCT invoice_no) AS n FROM order_lines GROUP BY customer_id)
SELECT {round_div('100 * count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeat_purchase_rate_pct FROM g
"""


def executive_summary(lines: DataFrame) -> DataFrame:
    """The five headline dashboard figures in one row."""
    kpis = kpi_summary(lines).select(
        "total_customers", "total_orders", "total_revenue", "avg_order_value"
    )
    return with_one_row(kpis, repeat_purchase_rate(lines))


EXECUTIVE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT count(DISTINCT customer_id) AS c, count(DISTINCT invoice_no) AS o,
         CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS r
  FROM order_lines),
g AS (SELECT customer_id, count(DISTINCT invoice_no) AS n FROM order_lines GROUP BY customer_id),
p AS (SELECT {round_div('100 * count(*) FILTER (WHERE n > 1)', 'count(*)')} AS rate FROM g)
SELECT CAST(c AS BIGINT) AS total_customers, CAST(o AS BIGINT) AS total_orders,
       r AS total_revenue, {round_div('r', 'o')} AS avg_order_value,
       rate AS repeat_purchase_rate_pct
FROM t, p
"""
