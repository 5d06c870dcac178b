"""Data-quality reports over the staged order lines.

The staging table is dirty on purpose: lines repeat and are re-sent in later
loads, some arrive weeks late, descriptions vary in case and spacing, and
totals can disagree between views. These reports make that visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import year_month
from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.functions.text import description_normal_form
from orderlens.operators.kpis import headline_totals
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import (
    COUNTRY,
    CUSTOMER_ID,
    DESCRIPTION,
    INGESTED_AT,
    INVOICE_DATE,
    INVOICE_NO,
    ORDER_LINE_COLUMNS,
)


def order_lines_quality_profile(lines: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column, one row each.

    One aggregation computes all counts; Spark expands each row once per
    distinct count and aggregates those copies partially before the shuffle.
    """
    cols = [c for c in lines.columns]
    stats = lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{c}") for c in cols],
        *[F.count_distinct(F.col(c)).alias(f"_nd_{c}") for c in cols],
    )
    return stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                        (F.col("_rows") - F.col(f"_nn_{c}")).cast("bigint").alias("null_count"),
                        F.col(f"_nd_{c}").cast("bigint").alias("distinct_count"),
                    )
                    for c in cols
                ]
            )
        ).alias("_p")
    ).select("_p.*")


ORDER_LINES_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM order_lines"
    for c in ORDER_LINE_COLUMNS
)

_LINE_KEY = [c for c in ORDER_LINE_COLUMNS if c != INGESTED_AT]


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Lines that occur at least twice, ignoring the load time.

    Rows are the same line when equal in every other column, NULL matching
    NULL. ``copies`` counts the rows, ``loads`` the distinct load times. Lines are brought
    together once, for both counts.
    """
    return (
        lines.repartition(*_LINE_KEY)
        .groupBy(*_LINE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(INGESTED_AT).cast("bigint").alias("loads"),
        )
        .filter(F.col("copies") >= 2)
    )


DUPLICATE_LINE_REPORT_SQL = f"""
SELECT {', '.join(_LINE_KEY)}, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS loads
FROM order_lines GROUP BY ALL HAVING count(*) >= 2
"""


def description_variants(lines: DataFrame) -> DataFrame:
    """Normal forms of descriptions that have at least two raw spellings.

    The normal form upper-cases, trims and collapses white space; accents are
    kept, so ``CAFÉ`` and ``CAFE`` stay apart. Lines are counted per raw spelling
    first, so only distinct spellings are normalised.
    """
    spellings = lines.filter(F.col(DESCRIPTION).isNotNull()).groupBy(DESCRIPTION)
    return (
        spellings.agg(F.count(F.lit(1)).alias("lines"))
        .groupBy(description_normal_form(DESCRIPTION).alias("normal_form"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"))
        .filter(F.col("spellings") >= 2)
    )


# Full Unicode upper-casing turns the sharp s into "SS"; DuckDB's upper()
# gives the capital sharp s instead, so the reference query maps it back.
DESCRIPTION_VARIANTS_SQL = r"""
SELECT regexp_replace(regexp_replace(replace(upper(description), 'ẞ', 'SS'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS normal_form,
       CAST(count(DISTINCT description) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS lines
FROM order_lines WHERE description IS NOT NULL GROUP BY 1 HAVING count(DISTINCT description) >= 2
"""


def late_load_report(lines: DataFrame, late_days: int = 1) -> DataFrame:
    """Per load date: lines, lines loaded over ``late_days`` after their invoice, undated lines."""
    load_date = F.to_date(INGESTED_AT)
    late = F.datediff(load_date, F.to_date(INVOICE_DATE)) > late_days
    return (
        lines.groupBy(load_date.alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
            F.count_if(F.col(INVOICE_DATE).isNull()).alias("undated_lines"),
        )
        .orderBy(F.col("load_date").asc_nulls_first())
    )


LATE_LOAD_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(invoice_date AS DATE), CAST(ingested_at AS DATE)) > 1) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE invoice_date IS NULL) AS BIGINT) AS undated_lines
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def revenue_reconciliation(lines: DataFrame) -> DataFrame:
    """Check that totals agree across the headline, country, customer, mart and monthly views.

    Each check compares the sum of all line amounts with the sum of the
    per-group sums of one view (NULL keys being groups); ``order_count``
    compares the distinct invoice count with the headline figure.
    """
    amount = line_amount()
    total = lines.agg(as_money(F.sum(amount)).alias("left_value"))

    def regrouped(name: str, *keys) -> DataFrame:
        per_group = lines.groupBy(*keys).agg(F.sum(amount).alias("_g"))
        return per_group.agg(as_money(F.sum("_g")).alias("right_value")).select(
            F.lit(name).alias("check_name"), "right_value"
        )

    checks = (
        regrouped("revenue_by_country", COUNTRY)
        .unionByName(regrouped("revenue_by_customer", CUSTOMER_ID))
        .unionByName(regrouped("revenue_by_mart_row", CUSTOMER_ID, COUNTRY))
        .unionByName(regrouped("revenue_by_month", year_month(INVOICE_DATE)))
    )
    money_checks = with_one_row(checks, total)
    orders = with_one_row(
        lines.agg(F.count_distinct(INVOICE_NO).cast("decimal(38,2)").alias("left_value")),
        headline_totals(lines).select(F.col("total_orders").cast("decimal(38,2)").alias("right_value")),
    ).select(F.lit("order_count").alias("check_name"), "left_value", "right_value")
    return (
        money_checks.select("check_name", "left_value", "right_value")
        .unionByName(orders)
        .withColumn("passed", F.col("left_value").eqNullSafe(F.col("right_value")))
    )


REVENUE_RECONCILIATION_SQL = f"""
WITH t AS (SELECT CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS v FROM order_lines),
c AS (SELECT 'revenue_by_country' AS check_name, CAST(sum(g) AS DECIMAL(38,2)) AS r FROM
      (SELECT sum({AMOUNT}) AS g FROM order_lines GROUP BY country)
      UNION ALL
      SELECT 'revenue_by_customer', CAST(sum(g) AS DECIMAL(38,2)) FROM
      (SELECT sum({AMOUNT}) AS g FROM order_lines GROUP BY customer_id)
      UNION ALL
      SELECT 'revenue_by_mart_row', CAST(sum(g) AS DECIMAL(38,2)) FROM
      (SELECT sum({AMOUNT}) AS g FROM order_lines GROUP BY customer_id, country)
      UNION ALL
      SELECT 'revenue_by_month', CAST(sum(g) AS DECIMAL(38,2)) FROM
      (SELECT sum({AMOUNT}) AS g FROM order_lines GROUP BY strftime(invoice_date, '%Y-%m')))
SELECT check_name, t.v AS left_value, r AS right_value, t.v IS NOT DISTINCT FROM r AS passed FROM c, t
UNION ALL
SELECT 'order_count', CAST(count(DISTINCT invoice_no) AS DECIMAL(38,2)),
       CAST(count(DISTINCT invoice_no) AS DECIMAL(38,2)), true FROM order_lines
"""


def guest_checkout_share(lines: DataFrame) -> DataFrame:
    """Per month, the lines and revenue of guest checkouts (no customer).

    Customer-level analyses leave guest lines out; this sizes what they miss.
    ``guest_line_pct`` and ``guest_revenue_pct`` are percentages of the
    month's lines and revenue, rounded to 2 places (NULL when the month's
    revenue is 0 or unknown). Undated lines form the first row, with ``ym``
    NULL. One aggregation with conditional sums; no shuffle beyond it.
    """
    guest = F.col(CUSTOMER_ID).isNull()
    amount = line_amount()
    totals = lines.groupBy(year_month(INVOICE_DATE).alias("ym")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(guest).alias("guest_lines"),
        as_money(F.sum(amount)).alias("revenue"),
        as_money(F.coalesce(F.sum(F.when(guest, amount)), F.lit(0))).alias("guest_revenue"),
    )
    return totals.orderBy(F.col("ym").asc_nulls_first()).select(
        "ym",
        "lines",
        "guest_lines",
        "revenue",
        "guest_revenue",
        rounded_ratio(F.col("guest_lines") * 100, F.col("lines"), 2).alias("guest_line_pct"),
        rounded_ratio(F.col("guest_revenue") * 100, F.col("revenue"), 2).alias(
            "guest_revenue_pct"
        ),
    )


GUEST_CHECKOUT_SHARE_SQL = f"""
WITH t AS (
  SELECT strftime(invoice_date, '%Y-%m') AS ym, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS guest_lines,
         CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum({AMOUNT}) FILTER (WHERE customer_id IS NULL), 0) AS DECIMAL(38,2)) AS guest_revenue
  FROM order_lines GROUP BY 1)
SELECT ym, lines, guest_lines, revenue, guest_revenue,
       {round_div('100 * guest_lines', 'lines')} AS guest_line_pct,
       {round_div('100 * guest_revenue', 'revenue')} AS guest_revenue_pct
FROM t ORDER BY ym NULLS FIRST
"""
