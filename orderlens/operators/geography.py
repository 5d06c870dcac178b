"""Country analyses: revenue, customers and orders per delivery country.

Country belongs to the line, not to the buyer, and is grouped exactly.
Lines are reduced to (country, customer, invoice) rows with map-side
aggregation before the distinct counts expand them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import as_money, line_amount, ratio_double, rounded_ratio
from orderlens.operators.ranking import with_rank
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import COUNTRY, CUSTOMER_ID, INVOICE_NO


def country_totals(lines: DataFrame) -> DataFrame:
    """Revenue, distinct customers and distinct orders per country."""
    triples = lines.groupBy(COUNTRY, CUSTOMER_ID, INVOICE_NO).agg(
        F.sum(line_amount()).alias("_rev")
    )
    return triples.groupBy(COUNTRY).agg(
        as_money(F.sum("_rev")).alias("total_revenue"),
        F.count_distinct(CUSTOMER_ID).cast("bigint").alias("total_customers"),
        F.count_distinct(INVOICE_NO).cast("bigint").alias("total_orders"),
    )


def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Every country by revenue descending (rounded to 2 places)."""
    return (
        country_totals(lines)
        .select(
            COUNTRY,
            F.round("total_revenue", 2).cast("decimal(38,2)").alias("total_revenue"),
            "total_customers",
            "total_orders",
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col(COUNTRY).asc_nulls_first())
    )


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, CAST(round(sum({AMOUNT}), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders
FROM order_lines GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST
"""


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue, with revenue per customer."""
    return (
        country_totals(lines)
        .select(
            COUNTRY,
            "total_customers",
            "total_revenue",
            ratio_double("total_revenue", "total_customers").alias("avg_revenue_per_customer"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col(COUNTRY).asc_nulls_first())
        .limit(n)
    )


TOP_COUNTRIES_SQL = f"""
SELECT country, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum({AMOUNT}) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) AS avg_revenue_per_customer
FROM order_lines GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST LIMIT 10
"""


def customer_rank_in_country(lines: DataFrame, method: str = "range") -> DataFrame:
    """Rank every customer by spend within each country (SQL ``RANK``).

    One country can hold most customers, so the rank is computed from
    range-partitioned positions rather than a window partitioned by country.
    """
    pairs = lines.groupBy(COUNTRY, CUSTOMER_ID).agg(as_money(F.sum(line_amount())).alias("revenue"))
    return with_rank(pairs, COUNTRY, "revenue", CUSTOMER_ID, "customer_rank", method=method).select(
        COUNTRY, CUSTOMER_ID, "revenue", F.col("customer_rank").cast("int")
    )


CUSTOMER_RANK_IN_COUNTRY_SQL = f"""
WITH p AS (
  SELECT country, customer_id, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue
  FROM order_lines GROUP BY country, customer_id)
SELECT country, customer_id, revenue,
       CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS customer_rank
FROM p
"""


def country_mix_by_customer(lines: DataFrame) -> DataFrame:
    """Identified customers whose lines go to more than one delivery country.

    One row per such customer and country, spelled exactly as on the lines
    (NULL is a country of its own), the grain at which the customer mart
    gives a customer several rows. ``countries`` is how many the customer
    has, and ``revenue_share_pct`` is the country's revenue as a percentage
    of the customer's, rounded to 2 places (NULL when that total is 0 or
    unknown).

    Lines shrink to (customer, country, invoice) rows first; the windows then
    run over one customer's countries only.
    """
    triples = lines.filter(F.col(CUSTOMER_ID).isNotNull()).groupBy(
        CUSTOMER_ID, COUNTRY, INVOICE_NO
    ).agg(F.sum(line_amount()).alias("_rev"))
    pairs = triples.groupBy(CUSTOMER_ID, COUNTRY).agg(
        as_money(F.sum("_rev")).alias("revenue"),
        F.count(INVOICE_NO).cast("bigint").alias("orders"),
    )
    per_customer = Window.partitionBy(CUSTOMER_ID)
    return (
        pairs.withColumn("countries", F.count(F.lit(1)).over(per_customer).cast("int"))
        .withColumn("_total", F.sum("revenue").over(per_customer))
        .filter(F.col("countries") > 1)
        .orderBy(CUSTOMER_ID, F.col(COUNTRY).asc_nulls_first())
        .select(
            CUSTOMER_ID,
            COUNTRY,
            "countries",
            "revenue",
            "orders",
            rounded_ratio(F.col("revenue") * 100, F.col("_total"), 2).alias("revenue_share_pct"),
        )
    )


COUNTRY_MIX_BY_CUSTOMER_SQL = f"""
WITH p AS (
  SELECT customer_id, country, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id, country),
c AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY customer_id) AS INTEGER) AS countries,
         sum(revenue) OVER (PARTITION BY customer_id) AS total
  FROM p)
SELECT customer_id, country, countries, revenue, orders,
       {round_div('100 * revenue', 'total')} AS revenue_share_pct
FROM c WHERE countries > 1 ORDER BY customer_id, country NULLS FIRST
"""
