"""Product analyses: what one-order buyers buy and what drives repeat orders.

Descriptions are grouped exactly: case, spaces and accents count, and NULL is
one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import year_month
from orderlens.functions.money import as_money, line_amount, ratio_double, rounded_ratio
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID, DESCRIPTION, INVOICE_DATE, INVOICE_NO, QUANTITY, STOCK_CODE

LINES_PER_TASK = 500_000
MOST_LINES_PER_TASK = 2_000_000
UNSORTED_TASKS = 200  # to more tasks than this, Spark sorts all lines before it deals them out


def single_order_customers(lines: DataFrame) -> DataFrame:
    """Identified customers with exactly one distinct non-NULL invoice."""
    return (
        lines.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(F.count_distinct(INVOICE_NO).alias("_n"))
        .filter(F.col("_n") == 1)
        .select(CUSTOMER_ID)
    )


def one_and_done_products(lines: DataFrame, min_buyers: int = 10, n: int = 10) -> DataFrame:
    """Products bought by the most single-order customers.

    Lines shrink to distinct (customer, description) pairs before the
    semi-join with the single-order customers, so a heavy buyer's lines never
    travel to the join one by one.
    """
    bought = (
        lines.filter(F.col(CUSTOMER_ID).isNotNull())
        .select(CUSTOMER_ID, DESCRIPTION)
        .distinct()
    )
    return (
        bought.join(single_order_customers(lines), CUSTOMER_ID, "left_semi")
        .groupBy(DESCRIPTION)
        .agg(F.count(F.lit(1)).alias("buyers"))
        .filter(F.col("buyers") >= min_buyers)
        .orderBy(F.col("buyers").desc(), F.col(DESCRIPTION).asc_nulls_first())
        .limit(n)
    )


ONE_AND_DONE_PRODUCTS_SQL = """
WITH s AS (
  SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT invoice_no) = 1)
SELECT description, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM order_lines WHERE customer_id IN (SELECT customer_id FROM s)
GROUP BY description HAVING count(DISTINCT customer_id) >= 10
ORDER BY buyers DESC, description NULLS FIRST LIMIT 10
"""


def repeat_driver_products(lines: DataFrame, min_customers: int = 20, n: int = 10) -> DataFrame:
    """Products whose buyers place the most distinct orders per buyer.

    Lines are brought together by customer and by invoice before pairs with a product are
    told apart, so no task has to remember the pairs of all the files it reads. The number of
    tasks follows the lines, not their bytes: lines compress well, and pairs in memory don't.
    """
    n_lines = lines.count()
    tasks = max(min(n_lines // LINES_PER_TASK + 1, UNSORTED_TASKS), n_lines // MOST_LINES_PER_TASK)

    def distinct_per_product(column: str, name: str) -> DataFrame:
        pairs = lines.where(F.col(column).isNotNull()).select(DESCRIPTION, column).repartition(tasks, column).distinct()
        return pairs.groupBy(DESCRIPTION).agg(F.count(F.lit(1)).alias(name))

    buyers = distinct_per_product(CUSTOMER_ID, "unique_customers").filter(F.col("unique_customers") >= min_customers)
    orders = distinct_per_product(INVOICE_NO, "times_ordered").withColumnRenamed(DESCRIPTION, "_ordered")
    return (
        buyers.join(orders, F.col(DESCRIPTION).eqNullSafe(F.col("_ordered")), "left")
        .select(DESCRIPTION, "unique_customers", F.coalesce("times_ordered", F.lit(0)).alias("times_ordered"))
        .withColumn("orders_per_customer", ratio_double("times_ordered", "unique_customers"))
        .orderBy(F.col("orders_per_customer").desc(), F.col(DESCRIPTION).asc_nulls_first())
        .limit(n)
    )


REPEAT_DRIVER_PRODUCTS_SQL = """
SELECT description, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS times_ordered,
       CAST(count(DISTINCT invoice_no) AS DOUBLE) / count(DISTINCT customer_id) AS orders_per_customer
FROM order_lines GROUP BY description HAVING count(DISTINCT customer_id) >= 20
ORDER BY orders_per_customer DESC, description NULLS FIRST LIMIT 10
"""


def returns_report(lines: DataFrame) -> DataFrame:
    """Returned units and credited revenue against sales, per product code and month.

    Lines on credit notes (invoice numbers starting with ``C``) are returns,
    counted in the month of the credit note; lines on other invoices, except
    bad-debt adjustments (``A``) and lines without an invoice number, are
    sales. ``returned_units`` and ``returned_revenue`` are reported as
    positive figures, and ``return_rate_pct`` is returned units as a
    percentage of sold units in the same month, rounded to 2 places (NULL
    without sales). Stock codes and the NULL month are grouped as they are.

    One aggregation with conditional sums does the work; the product holding
    a large share of lines reaches its reducer as one partial row per task.
    """
    is_return = F.col(INVOICE_NO).startswith("C")
    is_sale = F.col(INVOICE_NO).isNotNull() & ~is_return & ~F.col(INVOICE_NO).startswith("A")
    kept = lines.filter(is_return | is_sale).select(
        STOCK_CODE,
        year_month(INVOICE_DATE).alias("ym"),
        is_return.alias("_ret"),
        F.col(QUANTITY),
        line_amount().alias("_amt"),
    )
    totals = kept.groupBy(STOCK_CODE, "ym").agg(
        F.sum(F.when(~F.col("_ret"), F.col(QUANTITY))).alias("_sold"),
        F.sum(F.when(F.col("_ret"), -F.col(QUANTITY))).alias("_returned"),
        F.sum(F.when(~F.col("_ret"), F.col("_amt"))).alias("_sales"),
        F.sum(F.when(F.col("_ret"), -F.col("_amt"))).alias("_credited"),
    )
    return totals.orderBy(
        F.col(STOCK_CODE).asc_nulls_first(), F.col("ym").asc_nulls_first()
    ).select(
        STOCK_CODE,
        "ym",
        F.coalesce("_sold", F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce("_returned", F.lit(0)).cast("bigint").alias("returned_units"),
        as_money(F.coalesce("_sales", F.lit(0))).alias("sales_revenue"),
        as_money(F.coalesce("_credited", F.lit(0))).alias("returned_revenue"),
        rounded_ratio(
            F.coalesce("_returned", F.lit(0)) * 100, F.nullif(F.col("_sold"), F.lit(0)), 2
        ).alias("return_rate_pct"),
    )


RETURNS_REPORT_SQL = f"""
WITH k AS (
  SELECT stock_code, strftime(invoice_date, '%Y-%m') AS ym, starts_with(invoice_no, 'C') AS ret,
         quantity, {AMOUNT} AS amt
  FROM order_lines
  WHERE invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'A')),
t AS (
  SELECT stock_code, ym,
         coalesce(sum(quantity) FILTER (WHERE NOT ret), 0) AS sold,
         coalesce(-sum(quantity) FILTER (WHERE ret), 0) AS returned,
         coalesce(sum(amt) FILTER (WHERE NOT ret), 0) AS sales,
         coalesce(-sum(amt) FILTER (WHERE ret), 0) AS credited
  FROM k GROUP BY ALL)
SELECT stock_code, ym, CAST(sold AS BIGINT) AS sold_units, CAST(returned AS BIGINT) AS returned_units,
       CAST(sales AS DECIMAL(38,2)) AS sales_revenue, CAST(credited AS DECIMAL(38,2)) AS returned_revenue,
       {round_div('100 * returned', 'sold')} AS return_rate_pct
FROM t ORDER BY stock_code NULLS FIRST, ym NULLS FIRST
"""


def product_monthly_trend(lines: DataFrame) -> DataFrame:
    """Units, revenue and distinct buyers per stock code and month: the catalogue's seasons.

    Returns count against sales; lines without a date form a month of their own.
    """
    return lines.groupBy(STOCK_CODE, year_month(INVOICE_DATE).alias("ym")).agg(
        F.sum(QUANTITY).cast("bigint").alias("units"),
        as_money(F.sum(line_amount())).alias("revenue"),
        F.count_distinct(CUSTOMER_ID).alias("buyers"),
    )


PRODUCT_MONTHLY_TREND_SQL = f"""
SELECT stock_code, strftime(invoice_date, '%Y-%m') AS ym, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM order_lines GROUP BY 1, 2
"""
