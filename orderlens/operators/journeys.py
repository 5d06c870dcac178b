"""Purchase rhythm and the first order against lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_gap
from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.operators.kpis import invoice_pairs
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE, INVOICE_NO

GRAINS = ("day", "timestamp")


def avg_days_between_orders(lines: DataFrame, grain: str = "day") -> DataFrame:
    """Mean day gap between a customer group's consecutive distinct purchases.

    ``grain="day"`` takes distinct calendar dates; ``grain="timestamp"`` takes
    distinct invoice times, where two times on one day add a gap of 0. Gaps
    between consecutive values add up to last minus first, so the mean is
    ``days(first, last) / (count - 1)`` and needs no window or sort. Groups
    with fewer than two values have no row. Ordered by the mean descending.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
    moment = F.to_date(INVOICE_DATE) if grain == "day" else F.col(INVOICE_DATE)
    per_customer = lines.groupBy(CUSTOMER_ID).agg(
        F.count_distinct(moment).alias("_n"),
        F.min(INVOICE_DATE).alias("_first"),
        F.max(INVOICE_DATE).alias("_last"),
    )
    return (
        per_customer.filter(F.col("_n") >= 2)
        .select(
            CUSTOMER_ID,
            (day_gap("_first", "_last").cast("double") / (F.col("_n") - 1)).alias(
                "avg_days_btw_orders"
            ),
        )
        .orderBy(F.col("avg_days_btw_orders").desc(), F.col(CUSTOMER_ID).asc_nulls_first())
    )


AVG_DAYS_BETWEEN_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS d FROM order_lines
           WHERE invoice_date IS NOT NULL),
g AS (SELECT customer_id, date_diff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS gap FROM d)
SELECT customer_id, avg(gap) AS avg_days_btw_orders FROM g WHERE gap IS NOT NULL
GROUP BY customer_id ORDER BY avg_days_btw_orders DESC, customer_id NULLS FIRST
"""

AVG_DAYS_BETWEEN_ORDERS_BY_TIMESTAMP_SQL = """
WITH d AS (SELECT DISTINCT customer_id, invoice_date AS t FROM order_lines
           WHERE invoice_date IS NOT NULL),
g AS (SELECT customer_id, date_diff('day', CAST(lag(t) OVER (PARTITION BY customer_id ORDER BY t) AS DATE), CAST(t AS DATE)) AS gap FROM d)
SELECT customer_id, avg(gap) AS avg_days_btw_orders FROM g WHERE gap IS NOT NULL
GROUP BY customer_id ORDER BY avg_days_btw_orders DESC, customer_id NULLS FIRST
"""


def avg_days_between_orders_by_timestamp(lines: DataFrame) -> DataFrame:
    """:func:`avg_days_between_orders` over distinct invoice times."""
    return avg_days_between_orders(lines, grain="timestamp")


def first_orders(lines: DataFrame) -> DataFrame:
    """Each identified customer's first invoice, its value and lifetime value.

    The first order is the invoice of the customer's earliest (invoice,
    invoice time) pair: NULL time first, ties to the smaller invoice number,
    NULL first. Its value sums all the customer's lines of that invoice, at
    any time. Lines are reduced to (customer, invoice) rows, and one more
    aggregation finds the first of them, its value and the lifetime value.
    """
    invoices = (
        lines.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID, INVOICE_NO)
        .agg(
            F.sum(line_amount()).alias("revenue"),
            F.min(F.struct(F.col(INVOICE_DATE).isNotNull(), INVOICE_DATE)).alias("earliest"),
        )
    )
    # NULLs are the smallest in a struct; the revenue never decides.
    order = F.struct("earliest", INVOICE_NO, "revenue")
    return (
        invoices.groupBy(CUSTOMER_ID)
        .agg(F.min(order).alias("first"), as_money(F.sum("revenue")).alias("lifetime_value"))
        .select(
            CUSTOMER_ID,
            F.col(f"first.{INVOICE_NO}").alias("first_invoice"),
            as_money("first.revenue").alias("first_order_value"),
            "lifetime_value",
        )
    )


def first_order_vs_lifetime(lines: DataFrame, n: int = 50) -> DataFrame:
    """First order value against lifetime revenue for the top ``n`` customers.

    Customers whose first invoice number is NULL have no row. The ratio is
    rounded to 2 places and NULL for a zero or NULL first order.
    """
    return (
        first_orders(lines)
        .filter(F.col("first_invoice").isNotNull())
        .select(
            CUSTOMER_ID,
            "first_order_value",
            "lifetime_value",
            rounded_ratio("lifetime_value", "first_order_value", 2).alias("ltv_to_fov_ratio"),
        )
        .orderBy(F.col("lifetime_value").desc_nulls_last(), F.col(CUSTOMER_ID).asc())
        .limit(n)
    )


FIRST_ORDER_VS_LIFETIME_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, invoice_no, invoice_date FROM order_lines
           WHERE customer_id IS NOT NULL),
r AS (SELECT customer_id, invoice_no,
             row_number() OVER (PARTITION BY customer_id
                                ORDER BY invoice_date ASC NULLS FIRST, invoice_no ASC NULLS FIRST) AS rn
      FROM p),
f AS (SELECT customer_id, invoice_no FROM r WHERE rn = 1 AND invoice_no IS NOT NULL),
fv AS (SELECT f.customer_id, sum({AMOUNT}) AS first_order_value
       FROM f JOIN order_lines l ON l.customer_id = f.customer_id AND l.invoice_no = f.invoice_no
       GROUP BY f.customer_id),
lv AS (SELECT customer_id, sum({AMOUNT}) AS lifetime_value FROM order_lines
       WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT f.customer_id, CAST(fv.first_order_value AS DECIMAL(38,2)) AS first_order_value,
       CAST(lv.lifetime_value AS DECIMAL(38,2)) AS lifetime_value,
       {round_div('lv.lifetime_value', 'fv.first_order_value')} AS ltv_to_fov_ratio
FROM f JOIN fv USING (customer_id) JOIN lv USING (customer_id)
ORDER BY lifetime_value DESC NULLS LAST, customer_id LIMIT 50
"""
