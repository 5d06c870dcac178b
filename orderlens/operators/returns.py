"""Returned products traced to the purchase they most likely came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_gap
from orderlens.functions.money import as_money, line_amount
from orderlens.operators.sqltext import AMOUNT
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE, INVOICE_NO, QUANTITY, STOCK_CODE


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned product with the customer's latest earlier purchase of it.

    Lines with a negative quantity are returns, summed per customer, invoice, product and
    time; ``refund`` skips lines without a price. The purchase is the latest one of the same
    product at or before the return; of several invoices at that time the smallest number
    counts. Returns without a purchase stay, with NULLs. ``days_kept`` counts calendar days.

    Both sides are first reduced to one row per customer, product and time. A single sort by
    customer and product then carries the latest purchase forward, so that no return is
    joined with all earlier purchases, and a buyer with a large share of all lines is spread
    over as many groups as they bought products.
    """
    dated = lines.where(F.col(CUSTOMER_ID).isNotNull() & F.col(INVOICE_DATE).isNotNull())
    returns = (
        dated.where(F.col(QUANTITY) < 0)
        .groupBy(CUSTOMER_ID, STOCK_CODE, INVOICE_DATE, INVOICE_NO)
        .agg(F.sum(-F.col(QUANTITY)).alias("units"), as_money(F.sum(-line_amount())).alias("refund"))
    )
    purchases = (
        dated.where(F.col(QUANTITY) > 0)
        .groupBy(CUSTOMER_ID, STOCK_CODE, INVOICE_DATE)
        .agg(F.min(INVOICE_NO).alias("purchase_invoice"))
        .withColumn("purchase_date", F.col(INVOICE_DATE))
    )
    both = returns.unionByName(purchases, allowMissingColumns=True)
    # At the same time, purchases come before returns.
    order = Window.partitionBy(CUSTOMER_ID, STOCK_CODE).orderBy(INVOICE_DATE, F.col("purchase_date").isNull())
    purchase = F.when(F.col("purchase_date").isNotNull(), F.struct("purchase_invoice", "purchase_date"))
    latest = F.last(purchase, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        both.withColumn("latest", latest)
        .where(F.col("units").isNotNull())
        .select(
            CUSTOMER_ID,
            INVOICE_NO,
            STOCK_CODE,
            INVOICE_DATE,
            F.col("units").cast("bigint").alias("units"),
            "refund",
            "latest.purchase_invoice",
            "latest.purchase_date",
            day_gap("latest.purchase_date", INVOICE_DATE).cast("int").alias("days_kept"),
        )
    )


MATCH_RETURNS_SQL = f"""
WITH r AS (
  SELECT customer_id, invoice_no, stock_code, invoice_date, CAST(-sum(quantity) AS BIGINT) AS units,
         CAST(-sum({AMOUNT}) AS DECIMAL(38,2)) AS refund
  FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity < 0
  GROUP BY customer_id, invoice_no, stock_code, invoice_date),
p AS (
  SELECT customer_id, stock_code, invoice_date AS purchase_date, min(invoice_no) AS purchase_invoice
  FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
  GROUP BY customer_id, stock_code, invoice_date)
SELECT r.customer_id, r.invoice_no, r.stock_code, r.invoice_date, units, refund, purchase_invoice, purchase_date,
       CAST(date_diff('day', CAST(purchase_date AS DATE), CAST(r.invoice_date AS DATE)) AS INTEGER) AS days_kept
FROM r ASOF LEFT JOIN p
  ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code AND r.invoice_date >= p.purchase_date
"""
