"""How long customers keep buying, with those still under observation counted as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.scalars import with_one_row
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE

LOST_AFTER_DAYS = 181


def customer_survival_curve(lines: DataFrame, lost_after: int = LOST_AFTER_DAYS) -> DataFrame:
    """The share of customers who still buy a number of days after their first order.

    The last ``lost_after`` days only show who was still there: a customer without a line in
    them was lost on the day of their last line. All others are followed up to the day before
    that period and then leave the group at risk without being lost (the Kaplan-Meier
    estimate). Customers who first came in that period are left out. There is a row per
    number of days at which customers were lost.

    Customers are counted per duration before anything is ordered, so the running figures are
    taken over as many rows as there are days of history.
    """
    customers = (
        lines.where(F.col(CUSTOMER_ID).isNotNull() & F.col(INVOICE_DATE).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(F.to_date(F.min(INVOICE_DATE)).alias("first"), F.to_date(F.max(INVOICE_DATE)).alias("last"))
    )
    closing = lines.agg(F.date_sub(F.to_date(F.max(INVOICE_DATE)), lost_after).alias("closing"))
    watched = with_one_row(customers, closing).where("first <= closing")
    durations = watched.groupBy(F.datediff(F.least("last", "closing"), "first").alias("day")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("last") <= F.col("closing")).alias("lost")
    )
    later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        durations.withColumn("at_risk", F.sum("customers").over(later))
        .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(earlier))
        .where(F.col("lost") > 0)
        .select("day", "at_risk", "lost", "survival")
    )


CUSTOMER_SURVIVAL_CURVE_SQL = f"""
WITH a AS (SELECT CAST(max(invoice_date) AS DATE) - {LOST_AFTER_DAYS} AS closing FROM order_lines),
c AS (SELECT CAST(min(invoice_date) AS DATE) AS f, CAST(max(invoice_date) AS DATE) AS l
      FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY customer_id),
d AS (SELECT CAST(date_diff('day', f, least(l, closing)) AS INTEGER) AS day, l <= closing AS lost FROM c, a WHERE f <= closing),
n AS (SELECT day, count(*) FILTER (WHERE lost) AS lost FROM d GROUP BY day),
r AS (SELECT day, lost, (SELECT count(*) FROM d WHERE d.day >= n.day) AS at_risk FROM n WHERE lost > 0)
SELECT day, CAST(at_risk AS BIGINT) AS at_risk, CAST(lost AS BIGINT) AS lost,
       (SELECT CASE WHEN min(at_risk - lost) = 0 THEN 0.0
                    ELSE exp(sum(ln(CASE WHEN at_risk > lost THEN 1.0 - CAST(lost AS DOUBLE) / at_risk ELSE 1.0 END))) END
        FROM r e WHERE e.day <= r.day) AS survival
FROM r
"""
