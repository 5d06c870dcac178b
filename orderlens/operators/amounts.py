"""Line amounts: the stored ``total_amount`` is stale and is recomputed.

Every analysis takes a line's amount as quantity times unit price, NULL when
either is NULL; returns keep their negative amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount
from orderlens.schema import INVOICE_NO, LINE_AMOUNT_TYPE, ORDER_LINE_COLUMNS, TOTAL_AMOUNT


def line_amounts(lines: DataFrame) -> DataFrame:
    """Each line's quantity, unit price and their product ``total_amount``."""
    return lines.select(
        "quantity", "unit_price", line_amount().cast(LINE_AMOUNT_TYPE).alias(TOTAL_AMOUNT)
    )


LINE_AMOUNTS_SQL = """
SELECT quantity, unit_price,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2)) AS total_amount
FROM order_lines
"""


def recompute_total_amount(lines: DataFrame) -> DataFrame:
    """All columns unchanged except ``total_amount`` = quantity × unit price.

    A narrow projection fused with the scan: no shuffle, every row kept.
    """
    return lines.select(
        *[
            line_amount().cast(LINE_AMOUNT_TYPE).alias(TOTAL_AMOUNT) if c == TOTAL_AMOUNT else c
            for c in ORDER_LINE_COLUMNS
        ]
    )


RECOMPUTE_TOTAL_AMOUNT_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2)) AS total_amount,
       ingested_at
FROM order_lines
"""


def distinct_order_count(lines: DataFrame) -> DataFrame:
    """``total_orders``: distinct non-NULL invoice numbers, returns included."""
    return lines.agg(F.count_distinct(INVOICE_NO).cast("bigint").alias("total_orders"))


DISTINCT_ORDER_COUNT_SQL = """
SELECT CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders FROM order_lines
"""
