"""The dashboard's headline figures for every choice of its filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import year_month
from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.operators.rfm import RFM_SEGMENTS_SQL, rfm_segments
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import COUNTRY, CUSTOMER_ID, INVOICE_DATE, INVOICE_NO

FLAGS = ("by_month", "by_country", "by_segment")
SLICE = (*FLAGS, "ym", "country", "segment")


def dashboard_slices(lines: DataFrame, method: str = "range") -> DataFrame:
    """Customers, orders, revenue and repeat rate per month, country and customer segment.

    Each of the three filters is on or off. For each of the eight choices there is one row
    per set of values that occur together on some line; columns of filters that are off are
    NULL, and ``by_month``, ``by_country`` and ``by_segment`` tell them from NULL values.
    Segments are those of ``rfm_segments``, in which guests are one customer. A customer
    repeats if the slice's own lines hold more than one of their orders. An empty table gives
    no rows.

    Orders and customers are counted exactly, so they can't be added up from smaller slices.
    What is copied for the filters is one row per customer, invoice, month and country, of
    which there are far fewer than lines, and a customer's segment needs no copy until their
    orders are counted.
    """
    orders = lines.groupBy(year_month(INVOICE_DATE).alias("ym"), COUNTRY, CUSTOMER_ID, INVOICE_NO).agg(
        F.sum(line_amount()).alias("revenue")
    )
    segments = rfm_segments(lines, method).select(F.col(CUSTOMER_ID).alias("member"), "segment")
    orders = orders.join(segments, F.col(CUSTOMER_ID).eqNullSafe(F.col("member"))).drop("member")

    on_off = lambda name: F.explode(F.array(F.lit(True), F.lit(False))).alias(name)
    chosen = orders.select("*", on_off("by_month")).select("*", on_off("by_country"))
    chosen = (
        chosen.withColumn("ym", F.when(F.col("by_month"), F.col("ym")))
        .withColumn(COUNTRY, F.when(F.col("by_country"), F.col(COUNTRY)))
        .groupBy("by_month", "by_country", "ym", COUNTRY, "segment", CUSTOMER_ID, INVOICE_NO)
        .agg(F.sum("revenue").alias("revenue"))
    )
    by_segment = lambda df: df.select("*", on_off("by_segment")).withColumn(
        "segment", F.when(F.col("by_segment"), F.col("segment"))
    )
    buyers = chosen.groupBy("by_month", "by_country", "ym", COUNTRY, "segment", CUSTOMER_ID).agg(
        F.count(INVOICE_NO).alias("orders"), F.sum("revenue").alias("revenue")
    )
    buyers = by_segment(buyers).groupBy(*SLICE).agg(
        F.count(CUSTOMER_ID).alias("total_customers"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("orders") > 1).alias("repeating"),
        as_money(F.sum("revenue")).alias("total_revenue"),
    )
    # An invoice number can stand on lines of several customers, but is one order.
    invoices = by_segment(chosen).select(*SLICE, INVOICE_NO).distinct()
    invoices = invoices.groupBy(*SLICE).agg(F.count(INVOICE_NO).alias("total_orders"))
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"i.{c}")) for c in SLICE]
    return (
        buyers.alias("b")
        .join(invoices.alias("i"), same)
        .select(
            *[F.col(f"b.{c}").alias(c) for c in SLICE],
            "total_customers",
            "total_orders",
            "total_revenue",
            rounded_ratio("total_revenue", "total_orders").alias("avg_order_value"),
            rounded_ratio(F.col("repeating") * 100, F.col("groups")).alias("repeat_purchase_rate_pct"),
        )
    )


def _slices_sql() -> str:
    """Each combination of filters counted on its own, straight from the lines."""
    parts = []
    for month, country, segment in [(a, b, c) for a in (1, 0) for b in (1, 0) for c in (1, 0)]:
        keys = [
            "ym" if month else "CAST(NULL AS VARCHAR) AS ym",
            "country" if country else "CAST(NULL AS VARCHAR) AS country",
            "segment" if segment else "CAST(NULL AS VARCHAR) AS segment",
        ]
        flags = ", ".join(f"{bool(on)} AS {name}" for name, on in zip(FLAGS, (month, country, segment), strict=True))
        parts.append(f"SELECT {flags}, {', '.join(keys)}, customer_id, invoice_no, amount FROM l")
    same = " AND ".join(f"t.{c} IS NOT DISTINCT FROM r.{c}" for c in SLICE)
    keys = ", ".join(SLICE)
    return f"""
WITH seg AS ({RFM_SEGMENTS_SQL}),
l AS (SELECT strftime(invoice_date, '%Y-%m') AS ym, country, segment, o.customer_id, invoice_no, {AMOUNT} AS amount
      FROM order_lines o JOIN seg ON o.customer_id IS NOT DISTINCT FROM seg.customer_id),
s AS ({' UNION ALL '.join(parts)}),
t AS (SELECT {keys}, count(DISTINCT customer_id) AS c, count(DISTINCT invoice_no) AS o,
             CAST(sum(amount) AS DECIMAL(38,2)) AS v FROM s GROUP BY {keys}),
g AS (SELECT {keys}, customer_id, count(DISTINCT invoice_no) AS n FROM s GROUP BY {keys}, customer_id),
r AS (SELECT {keys}, count(*) FILTER (WHERE n > 1) AS a, count(*) AS b FROM g GROUP BY {keys})
SELECT {', '.join('t.' + c for c in SLICE)}, CAST(c AS BIGINT) AS total_customers, CAST(o AS BIGINT) AS total_orders,
       v AS total_revenue, {round_div('v', 'o')} AS avg_order_value, {round_div('100 * a', 'b')} AS repeat_purchase_rate_pct
FROM t JOIN r ON {same}
"""


DASHBOARD_SLICES_SQL = _slices_sql()
