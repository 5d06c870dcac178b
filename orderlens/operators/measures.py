"""Dashboard measures over customer lifetime value, segments and churn.

Medians and top shares need exact positions in a sorted order of all
customers; they come from range-partitioned positions (``ranking``), not from
aggregates that buffer every value in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.ranking import with_position
from orderlens.operators.rfm import CUSTOMER_MART_SQL, customer_mart
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID


def customer_clv(lines: DataFrame) -> DataFrame:
    """Lifetime revenue of identified customers; NULL-revenue customers dropped."""
    return (
        lines.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(as_money(F.sum(line_amount())).alias("clv"))
        .filter(F.col("clv").isNotNull())
    )


_CLV_SQL = f"""
SELECT customer_id, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS clv FROM order_lines
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum({AMOUNT}) IS NOT NULL
"""


def clv_summary(lines: DataFrame, method: str = "range") -> DataFrame:
    """Mean and exact median customer lifetime value, rounded to 2 places.

    The median is the middle value, or the mean of the two middle values for
    an even count, read from global positions. NULL for no customers.
    """
    clv = with_position(
        customer_clv(lines),
        [F.col("clv").asc(), F.col(CUSTOMER_ID).asc()],
        "_pos",
        method=method,
    )
    total = clv.agg(F.count(F.lit(1)).alias("_n"), F.sum("clv").alias("_sum"))
    middle = (
        with_one_row(clv, total)
        .filter(
            (F.col("_pos") == F.floor((F.col("_n") + 1) / 2))
            | (F.col("_pos") == F.floor(F.col("_n") / 2) + 1)
        )
        .agg(F.sum("clv").alias("_mid_sum"), F.count(F.lit(1)).alias("_mid_n"))
    )
    return with_one_row(total, middle).select(
        rounded_ratio("_sum", "_n", 2).alias("avg_clv"),
        rounded_ratio("_mid_sum", "_mid_n", 2).alias("median_clv"),
    )


CLV_SUMMARY_SQL = f"""
WITH c AS ({_CLV_SQL}),
o AS (SELECT clv, row_number() OVER (ORDER BY clv, customer_id) AS pos, count(*) OVER () AS n FROM c),
m AS (SELECT sum(clv) AS s, count(*) AS k FROM o WHERE pos = (n + 1) // 2 OR pos = n // 2 + 1),
t AS (SELECT sum(clv) AS s, count(*) AS n FROM c)
SELECT {round_div('t.s', 't.n')} AS avg_clv, {round_div('m.s', 'm.k')} AS median_clv FROM t, m
"""


def top_decile_revenue_share(
    lines: DataFrame, fraction: float = 0.1, method: str = "range"
) -> DataFrame:
    """Revenue share of the ``ceil(fraction × N)`` customers with the highest CLV.

    Ties go to the smaller customer_id. The count is computed in decimals, so
    ``ceil(0.1 × 30)`` is 3 and not 4.
    """
    clv = with_position(
        customer_clv(lines),
        [F.col("clv").desc(), F.col(CUSTOMER_ID).asc()],
        "_pos",
        method=method,
    )
    frac = F.lit(Decimal(str(fraction)))
    total = clv.agg(F.count(F.lit(1)).alias("_n"), F.sum("clv").alias("_sum")).withColumn(
        "_k", F.ceil(F.col("_n").cast("decimal(20,0)") * frac).cast("bigint")
    )
    top = (
        with_one_row(clv, total)
        .filter(F.col("_pos") <= F.col("_k"))
        .agg(F.sum("clv").alias("_top"))
    )
    return with_one_row(total, top).select(
        F.col("_k").alias("top_customers"),
        as_money("_top").alias("top_revenue"),
        rounded_ratio(F.col("_top") * 100, "_sum", 2).alias("revenue_share_pct"),
    )


TOP_DECILE_REVENUE_SHARE_SQL = f"""
WITH c AS ({_CLV_SQL}),
o AS (SELECT clv, row_number() OVER (ORDER BY clv DESC, customer_id) AS pos FROM c),
t AS (SELECT count(*) AS n, sum(clv) AS s, CAST(ceil(count(*) * 0.1) AS BIGINT) AS k FROM c)
SELECT t.k AS top_customers,
       CAST((SELECT sum(clv) FROM o WHERE pos <= t.k) AS DECIMAL(38,2)) AS top_revenue,
       {round_div('100 * (SELECT sum(clv) FROM o WHERE pos <= t.k)', 't.s')} AS revenue_share_pct
FROM t
"""


def clv_distribution(lines: DataFrame, width: float = 1000.0) -> DataFrame:
    """Histogram of customer CLV in left-closed buckets ``width`` wide.

    Buckets are aligned on multiples of ``width``; negative CLV falls in
    negative buckets. Empty buckets have no row.
    """
    w = F.lit(Decimal(str(width))).cast("decimal(20,2)")
    start = (F.floor(F.col("clv") / w) * w).cast("decimal(38,2)")
    return (
        customer_clv(lines)
        .groupBy(start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("customers"), as_money(F.sum("clv")).alias("revenue"))
        .orderBy("bucket_start")
    )


CLV_DISTRIBUTION_SQL = f"""
WITH c AS ({_CLV_SQL})
SELECT CAST(floor(clv / 1000.00) * 1000 AS DECIMAL(38,2)) AS bucket_start,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(clv) AS DECIMAL(38,2)) AS revenue
FROM c GROUP BY 1 ORDER BY 1
"""


def identified_mart(lines: DataFrame, method: str = "range") -> DataFrame:
    """Customer-mart rows (scored with guests as one group) of identified customers."""
    return customer_mart(lines, method=method).filter(F.col(CUSTOMER_ID).isNotNull())


def segment_summary(lines: DataFrame, method: str = "range") -> DataFrame:
    """Customers, revenue and revenue share per customer-mart segment."""
    per_segment = (
        identified_mart(lines, method)
        .groupBy("segment")
        .agg(
            F.count_distinct(CUSTOMER_ID).cast("bigint").alias("customers"),
            as_money(F.sum("monetary")).alias("revenue"),
        )
    )
    total = per_segment.agg(F.sum("revenue").alias("_total"))
    return with_one_row(per_segment, total).select(
        "segment",
        "customers",
        "revenue",
        rounded_ratio(F.col("revenue") * 100, "_total", 2).alias("revenue_pct"),
    )


def vip_aov(lines: DataFrame, method: str = "range") -> DataFrame:
    """Revenue per order of the ``VIP / Champions`` mart segment, to 2 places."""
    vip = identified_mart(lines, method).filter(F.col("segment") == "VIP / Champions")
    return vip.agg(
        rounded_ratio(F.sum("monetary"), F.sum("frequency"), 2).alias("vip_aov")
    )


SEGMENT_SUMMARY_SQL = f"""
WITH mart AS ({CUSTOMER_MART_SQL}),
s AS (SELECT segment, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
             CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue
      FROM mart WHERE customer_id IS NOT NULL GROUP BY segment),
t AS (SELECT sum(revenue) AS total FROM s)
SELECT segment, customers, revenue, {round_div('100 * revenue', 'total')} AS revenue_pct FROM s, t
"""

VIP_AOV_SQL = f"""
WITH mart AS ({CUSTOMER_MART_SQL}),
v AS (SELECT sum(monetary) AS m, sum(frequency) AS f FROM mart
      WHERE customer_id IS NOT NULL AND segment = 'VIP / Champions')
SELECT {round_div('m', 'f')} AS vip_aov FROM v
"""
