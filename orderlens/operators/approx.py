"""Approximate variants for very large inputs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
partial sketches of a few kilobytes instead of shuffling every distinct value,
and count exactly while a group has few values; percentiles use
Greenwald-Khanna summaries (``percentile_approx``). Revenue stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import year_month
from orderlens.functions.money import as_money, line_amount
from orderlens.operators.measures import customer_clv
from orderlens.schema import CUSTOMER_ID, DESCRIPTION, INVOICE_DATE, INVOICE_NO

# Sketch sizes (log2 of the register count). The relative standard error is
# about 1.04 / sqrt(2^k): 0.41 % at 16, so a 2 % bound is five standard errors,
# and 0.81 % at 14, so a 5 % bound is six.
TIGHT_LG_K = 16
LOOSE_LG_K = 14


def approx_distinct(column: str, lg_k: int):
    """Estimated distinct non-NULL values of ``column`` from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))
CLV_PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def approx_kpi_summary(lines: DataFrame, lg_k: int = TIGHT_LG_K) -> DataFrame:
    """Estimated distinct customers and orders, with exact revenue."""
    return lines.agg(
        approx_distinct(CUSTOMER_ID, lg_k).cast("bigint").alias("total_customers"),
        approx_distinct(INVOICE_NO, lg_k).cast("bigint").alias("total_orders"),
        as_money(F.sum(line_amount())).alias("total_revenue"),
    )


def approx_monthly_active_customers(lines: DataFrame, lg_k: int = LOOSE_LG_K) -> DataFrame:
    """Estimated distinct customers per month, with exact revenue."""
    return (
        lines.groupBy(year_month(INVOICE_DATE).alias("ym"))
        .agg(
            approx_distinct(CUSTOMER_ID, lg_k).cast("bigint").alias("active_customers"),
            as_money(F.sum(line_amount())).alias("revenue"),
        )
        .orderBy(F.col("ym").asc_nulls_first())
    )


def approx_product_buyers(lines: DataFrame, lg_k: int = LOOSE_LG_K) -> DataFrame:
    """Exact line counts and estimated distinct buyers per description."""
    return lines.groupBy(DESCRIPTION).agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct(CUSTOMER_ID, lg_k).cast("bigint").alias("buyers"),
    )


def approx_clv_percentiles(
    lines: DataFrame, percentiles=CLV_PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate CLV percentiles; rank error at most ``N / accuracy``."""
    probs = list(percentiles)
    cuts = customer_clv(lines).agg(
        F.percentile_approx("clv", probs, accuracy).alias("_cuts")
    )
    return cuts.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "percentile"),
        "_cuts",
    ).select(
        F.col("percentile").cast("double"),
        as_money(F.col("_cuts")[F.col("_i")]).alias("clv"),
    )
