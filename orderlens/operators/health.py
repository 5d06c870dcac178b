"""One row per customer joining churn, segment, value, rhythm and first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import day_gap
from orderlens.operators.customers import (
    CHURN_STATUS_SQL,
    CUSTOMER_LIFETIME_VALUE_SQL,
    churn_flag,
    customer_profile,
)
from orderlens.operators.journeys import (
    AVG_DAYS_BETWEEN_ORDERS_SQL,
    avg_days_between_orders,
    first_orders,
)
from orderlens.operators.rfm import RFM_SEGMENTS_SQL, rfm_segments
from orderlens.operators.sqltext import AMOUNT
from orderlens.schema import CUSTOMER_ID


def customer_health_report(lines: DataFrame, method: str = "range") -> DataFrame:
    """Churn state, RFM segment, lifetime value, rhythm and first-order value.

    Segments are scored with guest lines as one group, as in the segment
    report; the report keeps identified customers only. All inputs are one
    row per customer, so the joins are customer-sized and unskewed.
    """
    profile = customer_profile(lines).filter(F.col(CUSTOMER_ID).isNotNull())
    base = profile.select(
        CUSTOMER_ID,
        churn_flag(F.col("recency")).alias("churn_flag"),
        F.col("recency").alias("date_inactive"),
        F.col("revenue").alias("clv"),
        "orders",
        day_gap("first_date", "last_date").cast("int").alias("lifespan_days"),
    )
    segments = rfm_segments(lines, method=method).select(CUSTOMER_ID, "segment")
    rhythm = avg_days_between_orders(lines).select(CUSTOMER_ID, "avg_days_btw_orders")
    # A first order without an invoice number has no value of its own.
    firsts = first_orders(lines).filter(F.col("first_invoice").isNotNull()).select(CUSTOMER_ID, "first_order_value")
    return (
        base.join(segments, CUSTOMER_ID, "left")
        .join(rhythm, CUSTOMER_ID, "left")
        .join(firsts, CUSTOMER_ID, "left")
        .select(
            CUSTOMER_ID,
            "churn_flag",
            "date_inactive",
            "segment",
            "clv",
            "orders",
            "lifespan_days",
            "avg_days_btw_orders",
            "first_order_value",
        )
    )


CUSTOMER_HEALTH_REPORT_SQL = f"""
WITH cs AS ({CHURN_STATUS_SQL}),
sg AS ({RFM_SEGMENTS_SQL}),
lv AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
ad AS ({AVG_DAYS_BETWEEN_ORDERS_SQL}),
p AS (SELECT DISTINCT customer_id, invoice_no, invoice_date FROM order_lines WHERE customer_id IS NOT NULL),
r AS (SELECT customer_id, invoice_no,
             row_number() OVER (PARTITION BY customer_id
                                ORDER BY invoice_date ASC NULLS FIRST, invoice_no ASC NULLS FIRST) AS rn
      FROM p),
f AS (SELECT customer_id, invoice_no FROM r WHERE rn = 1),
fv AS (SELECT f.customer_id, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS first_order_value
       FROM f JOIN order_lines l ON l.customer_id = f.customer_id AND l.invoice_no = f.invoice_no
       GROUP BY f.customer_id)
SELECT cs.customer_id, cs.churn_flag, cs.date_inactive, sg.segment, lv.clv, lv.orders,
       lv.lifespan_days, ad.avg_days_btw_orders, fv.first_order_value
FROM cs JOIN sg ON sg.customer_id = cs.customer_id JOIN lv ON lv.customer_id = cs.customer_id
LEFT JOIN ad ON ad.customer_id = cs.customer_id LEFT JOIN fv ON fv.customer_id = cs.customer_id
WHERE cs.customer_id IS NOT NULL
"""
