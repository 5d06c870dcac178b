"""Monthly series and first-purchase cohorts.

Lines are first reduced to one row per (customer, month) with map-side
aggregation. A customer's first month is then the smallest month among their
rows; that window groups at most one row per month of history per customer,
so even the heaviest buyer's group stays small. Months are handled as
``12 * year + month`` indexes and labelled ``yyyy-MM`` on output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_index, month_label, year_month
from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE, INVOICE_NO

_MI = "_month"


def customer_months(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (customer_id, ``yyyy-MM`` month); NULLs are values."""
    return lines.groupBy(CUSTOMER_ID, year_month(INVOICE_DATE).alias("ym")).agg(
        F.count(F.lit(1)).alias("lines"), as_money(F.sum(line_amount())).alias("revenue")
    )


CUSTOMER_MONTHS_SQL = f"""
SELECT customer_id, strftime(invoice_date, '%Y-%m') AS ym, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue
FROM order_lines GROUP BY ALL
"""


def _cohort_rows(lines: DataFrame) -> DataFrame:
    """Identified customers' months with line counts and their first month.

    One row per (customer, month index), the NULL month included; ``_first``
    is the customer's earliest month index (NULL without dates).
    """
    rollup = (
        lines.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID, month_index(INVOICE_DATE).alias(_MI))
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return rollup.withColumn("_first", F.min(_MI).over(Window.partitionBy(CUSTOMER_ID)))


def new_vs_repeat_monthly(lines: DataFrame, unit: str = "lines") -> DataFrame:
    """Per month, purchases in the buyer's first month against later months.

    ``unit="lines"`` counts order lines; ``unit="customers"`` counts distinct
    buyers. Lines without a date form the first row, with ``ym`` NULL and
    zero counts; months without lines have no row.
    """
    if unit not in ("lines", "customers"):
        raise ValueError(f"unknown unit {unit!r}")
    rows = _cohort_rows(lines)
    weight = F.col("_lines") if unit == "lines" else F.lit(1)
    return (
        rows.groupBy(_MI)
        .agg(
            F.sum(F.when(F.col(_MI) == F.col("_first"), weight).otherwise(0))
            .cast("bigint")
            .alias("new_customers"),
            F.sum(F.when(F.col(_MI) > F.col("_first"), weight).otherwise(0))
            .cast("bigint")
            .alias("repeat_customers"),
        )
        .orderBy(F.col(_MI).asc_nulls_first())
        .select(month_label(_MI).alias("ym"), "new_customers", "repeat_customers")
    )


def _new_vs_repeat_sql(count_new: str, count_repeat: str) -> str:
    return f"""
WITH l AS (SELECT customer_id, invoice_date FROM order_lines WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS first_ym FROM l GROUP BY customer_id)
SELECT strftime(l.invoice_date, '%Y-%m') AS ym,
       CAST(coalesce({count_new}, 0) AS BIGINT) AS new_customers,
       CAST(coalesce({count_repeat}, 0) AS BIGINT) AS repeat_customers
FROM l JOIN f ON l.customer_id = f.customer_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


NEW_VS_REPEAT_MONTHLY_SQL = _new_vs_repeat_sql(
    "sum(CASE WHEN strftime(l.invoice_date, '%Y-%m') = f.first_ym THEN 1 ELSE 0 END)",
    "sum(CASE WHEN strftime(l.invoice_date, '%Y-%m') > f.first_ym THEN 1 ELSE 0 END)",
)
NEW_VS_REPEAT_MONTHLY_CUSTOMERS_SQL = _new_vs_repeat_sql(
    "count(DISTINCT CASE WHEN strftime(l.invoice_date, '%Y-%m') = f.first_ym THEN l.customer_id END)",
    "count(DISTINCT CASE WHEN strftime(l.invoice_date, '%Y-%m') > f.first_ym THEN l.customer_id END)",
)


def new_vs_repeat_monthly_customers(lines: DataFrame) -> DataFrame:
    """:func:`new_vs_repeat_monthly` counting distinct buyers."""
    return new_vs_repeat_monthly(lines, unit="customers")


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase month and months since.

    ``month_number`` counts calendar months, so 31 January to 1 February is 1.
    Undated lines give a NULL ``month_number`` (and a customer without dates a
    NULL cohort); such rows are kept and sorted first.
    """
    rows = _cohort_rows(lines)
    return (
        rows.groupBy(
            F.col("_first").alias("_cohort"), (F.col(_MI) - F.col("_first")).alias("_k")
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .orderBy(F.col("_cohort").asc_nulls_first(), F.col("_k").asc_nulls_first())
        .select(
            month_label("_cohort").alias("cohort_month"),
            F.col("_k").cast("int").alias("month_number"),
            "active_customers",
        )
    )


COHORT_ACTIVITY_SQL = """
WITH l AS (SELECT customer_id, invoice_date FROM order_lines WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(invoice_date) AS first_date FROM l GROUP BY customer_id)
SELECT strftime(f.first_date, '%Y-%m') AS cohort_month,
       CAST((year(l.invoice_date) * 12 + month(l.invoice_date))
            - (year(f.first_date) * 12 + month(f.first_date)) AS INTEGER) AS month_number,
       CAST(count(DISTINCT l.customer_id) AS BIGINT) AS active_customers
FROM l JOIN f ON l.customer_id = f.customer_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Distinct identified customers and revenue per calendar month.

    Undated lines form the first row with ``ym`` NULL; empty months have no row.
    """
    return (
        lines.groupBy(year_month(INVOICE_DATE).alias("ym"))
        .agg(
            F.count_distinct(CUSTOMER_ID).cast("bigint").alias("active_customers"),
            as_money(F.sum(line_amount())).alias("revenue"),
        )
        .orderBy(F.col("ym").asc_nulls_first())
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS ym, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def _dated_cohorts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated customer-months with their month offset, and the last observed month."""
    rows = _cohort_rows(lines.filter(F.col(INVOICE_DATE).isNotNull()))
    rows = rows.withColumn("_k", F.col(_MI) - F.col("_first"))
    last = lines.agg(F.max(month_index(INVOICE_DATE)).alias("_last"))
    return rows, last


def cohort_retention_matrix(lines: DataFrame, horizon: int = 12) -> DataFrame:
    """Share of each monthly cohort active in each of its first ``horizon`` months.

    ``m0 … m<horizon>`` are percentages of the cohort size, rounded to 2 places:
    0.00 when the month is observed but nobody was active, NULL when it lies
    after the last observed month. One conditional aggregation per cohort
    builds the whole row, with no pivot shuffle.
    """
    rows, last = _dated_cohorts(lines)
    counts = rows.groupBy(F.col("_first").alias("_cohort")).agg(
        *[F.count_if(F.col("_k") == k).alias(f"_n{k}") for k in range(horizon + 1)]
    )
    with_last = with_one_row(counts, last)
    cells = [
        F.when(
            F.col("_cohort") + k <= F.col("_last"),
            rounded_ratio(F.col(f"_n{k}") * 100, F.col("_n0"), 2),
        ).alias(f"m{k}")
        for k in range(horizon + 1)
    ]
    return with_last.orderBy("_cohort").select(
        month_label("_cohort").alias("cohort_month"),
        F.col("_n0").cast("bigint").alias("cohort_size"),
        *cells,
    )


def _retention_matrix_sql(horizon: int = 12) -> str:
    cells = ",\n       ".join(
        f"CASE WHEN c.cohort + {k} <= a.last_m THEN "
        f"{round_div(f'100 * count(DISTINCT CASE WHEN d.m - c.cohort = {k} THEN d.customer_id END)', 'count(DISTINCT c.customer_id)')} END AS m{k}"
        for k in range(horizon + 1)
    )
    return f"""
WITH d AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) AS m
           FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM d GROUP BY customer_id),
a AS (SELECT max(year(invoice_date) * 12 + month(invoice_date)) AS last_m FROM order_lines)
SELECT printf('%04d-%02d', (c.cohort - 1) // 12, c.cohort - ((c.cohort - 1) // 12) * 12) AS cohort_month,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS cohort_size,
       {cells}
FROM c JOIN d ON c.customer_id = d.customer_id, a
GROUP BY c.cohort, a.last_m ORDER BY c.cohort
"""


COHORT_RETENTION_MATRIX_SQL = _retention_matrix_sql(12)


def retention_milestones(lines: DataFrame, months: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Month-k retention over all cohorts old enough to have month k.

    ``eligible_customers`` is the size of those cohorts, ``retained_customers``
    their customers active in exactly month k. One row per k in ``months``,
    also when nothing is eligible (then the percentage is NULL).
    """
    rows, last = _dated_cohorts(lines)
    cohorts = rows.groupBy(F.col("_first").alias("_cohort")).agg(
        F.count_if(F.col("_k") == 0).alias("_size"),
        *[F.count_if(F.col("_k") == k).alias(f"_r{k}") for k in months],
    )
    with_last = with_one_row(cohorts, last)
    totals = with_last.agg(
        *[
            F.sum(F.when(F.col("_cohort") + k <= F.col("_last"), F.col("_size"))).alias(f"_e{k}")
            for k in months
        ],
        *[
            F.sum(F.when(F.col("_cohort") + k <= F.col("_last"), F.col(f"_r{k}"))).alias(
                f"_t{k}"
            )
            for k in months
        ],
    )
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).cast("int").alias("month_number"),
                        F.coalesce(F.col(f"_e{k}"), F.lit(0)).cast("bigint").alias(
                            "eligible_customers"
                        ),
                        F.coalesce(F.col(f"_t{k}"), F.lit(0)).cast("bigint").alias(
                            "retained_customers"
                        ),
                    )
                    for k in months
                ]
            )
        ).alias("_m")
    ).select("_m.*")
    return stacked.withColumn(
        "retention_pct",
        rounded_ratio(F.col("retained_customers") * 100, F.col("eligible_customers"), 2),
    ).orderBy("month_number")


RETENTION_MILESTONES_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) AS m
           FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM d GROUP BY customer_id),
a AS (SELECT max(year(invoice_date) * 12 + month(invoice_date)) AS last_m FROM order_lines),
k AS (SELECT unnest([1, 3, 6]) AS k),
e AS (SELECT k.k, count(*) AS eligible FROM k, c, a WHERE c.cohort + k.k <= a.last_m GROUP BY k.k),
r AS (SELECT k.k, count(DISTINCT d.customer_id) AS retained FROM k, c, a, d
      WHERE c.cohort + k.k <= a.last_m AND d.customer_id = c.customer_id AND d.m = c.cohort + k.k
      GROUP BY k.k)
SELECT CAST(k.k AS INTEGER) AS month_number, CAST(coalesce(e.eligible, 0) AS BIGINT) AS eligible_customers,
       CAST(coalesce(r.retained, 0) AS BIGINT) AS retained_customers,
       {round_div('100 * coalesce(r.retained, 0)', 'e.eligible')} AS retention_pct
FROM k LEFT JOIN e ON e.k = k.k LEFT JOIN r ON r.k = k.k ORDER BY 1
"""


def monthly_kpi_trend(lines: DataFrame) -> DataFrame:
    """Revenue, orders, active and new customers and AOV per dated month.

    New customers are those whose earliest invoice falls in the month. Both
    inputs are month-sized after aggregation, so the final join is small.
    """
    dated = lines.filter(F.col(INVOICE_DATE).isNotNull())
    monthly = dated.groupBy(month_index(INVOICE_DATE).alias(_MI)).agg(
        as_money(F.sum(line_amount())).alias("revenue"),
        F.count_distinct(INVOICE_NO).cast("bigint").alias("orders"),
        F.count_distinct(CUSTOMER_ID).cast("bigint").alias("active_customers"),
    )
    newcomers = (
        dated.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(F.min(month_index(INVOICE_DATE)).alias(_MI))
        .groupBy(_MI)
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"))
    )
    return (
        monthly.join(newcomers, _MI, "left")
        .orderBy(_MI)
        .select(
            month_label(_MI).alias("ym"),
            "revenue",
            "orders",
            "active_customers",
            F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
            rounded_ratio("revenue", "orders", 2).alias("avg_order_value"),
        )
    )


MONTHLY_KPI_TREND_SQL = f"""
WITH m AS (
  SELECT strftime(invoice_date, '%Y-%m') AS ym, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS revenue,
         count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS active_customers
  FROM order_lines WHERE invoice_date IS NOT NULL GROUP BY 1),
n AS (
  SELECT strftime(min(invoice_date), '%Y-%m') AS ym, count(*) AS new_customers
  FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY customer_id)
SELECT m.ym, m.revenue, CAST(m.orders AS BIGINT) AS orders,
       CAST(m.active_customers AS BIGINT) AS active_customers,
       CAST(coalesce((SELECT count(*) FROM n WHERE n.ym = m.ym), 0) AS BIGINT) AS new_customers,
       {round_div('m.revenue', 'm.orders')} AS avg_order_value
FROM m ORDER BY m.ym
"""


def cohort_revenue_retention(lines: DataFrame) -> DataFrame:
    """Revenue each monthly cohort brings in each month since its first purchase.

    A cohort is the identified customers whose earliest dated line falls in
    one month. ``revenue`` is the cohort's net revenue (returns included) in
    month ``month_number`` after that, and ``revenue_retention_pct`` is it as
    a percentage of the cohort's month-0 revenue, rounded to 2 places; NULL
    when the month-0 revenue is 0 or unknown. Only months in which some of the
    cohort bought have a row.

    Lines shrink to one row per (customer, month) before the window finds each
    customer's first month, and the month-0 revenue is taken by a window over
    one cohort's months, so no group grows with the number of lines.
    """
    dated = lines.filter(F.col(CUSTOMER_ID).isNotNull() & F.col(INVOICE_DATE).isNotNull())
    months = (
        dated.groupBy(CUSTOMER_ID, month_index(INVOICE_DATE).alias(_MI))
        .agg(F.sum(line_amount()).alias("_rev"))
        .withColumn("_first", F.min(_MI).over(Window.partitionBy(CUSTOMER_ID)))
    )
    cells = months.groupBy(
        F.col("_first").alias("_cohort"), (F.col(_MI) - F.col("_first")).alias("_k")
    ).agg(as_money(F.sum("_rev")).alias("revenue"))
    base = F.max(F.when(F.col("_k") == 0, F.col("revenue"))).over(
        Window.partitionBy("_cohort")
    )
    return (
        cells.withColumn("_base", base)
        .orderBy("_cohort", "_k")
        .select(
            month_label("_cohort").alias("cohort_month"),
            F.col("_k").cast("int").alias("month_number"),
            "revenue",
            rounded_ratio(F.col("revenue") * 100, F.col("_base"), 2).alias(
                "revenue_retention_pct"
            ),
        )
    )


COHORT_REVENUE_RETENTION_SQL = f"""
WITH l AS (SELECT customer_id, year(invoice_date) * 12 + month(invoice_date) AS m, {AMOUNT} AS amt
           FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM l GROUP BY customer_id),
c AS (SELECT f.cohort, l.m - f.cohort AS k, CAST(sum(l.amt) AS DECIMAL(38,2)) AS revenue
      FROM l JOIN f ON l.customer_id = f.customer_id GROUP BY 1, 2)
SELECT printf('%04d-%02d', (c.cohort - 1) // 12, c.cohort - ((c.cohort - 1) // 12) * 12) AS cohort_month,
       CAST(c.k AS INTEGER) AS month_number, c.revenue,
       {round_div('100 * c.revenue', 'b.revenue')} AS revenue_retention_pct
FROM c LEFT JOIN c AS b ON b.cohort = c.cohort AND b.k = 0
ORDER BY c.cohort, c.k
"""
