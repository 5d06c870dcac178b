"""What moves revenue and customers: the monthly revenue bridge, gateway products, churn states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_index, month_label
from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.customers import CHURN_LIMITS, CHURN_OTHERWISE
from orderlens.operators.sqltext import AMOUNT, round_div
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE, QUANTITY, STOCK_CODE

BRIDGE = ("new_revenue", "returning_revenue", "growth", "shrinkage", "lapsed_revenue", "guest_change")
RETURN_DAYS = 180


def monthly_revenue_bridge(lines: DataFrame) -> DataFrame:
    """How each month's revenue came about from the month before.

    Every customer's change in revenue counts in one column: new (their first month),
    returning (back after a month or more without lines), growth or shrinkage (lines in both
    months) or lapsed (lines only in the month before). Guests are one column of their own.
    Opening revenue plus these six gives the month's revenue; months without lines are listed
    too. Amounts that can't be computed count as 0, lines without a date are left out.

    One row per customer and month is enough for this, and says what it adds to its own month
    and what it takes from the next.
    """
    months = (
        lines.where(F.col(INVOICE_DATE).isNotNull())
        .groupBy(CUSTOMER_ID, month_index(INVOICE_DATE).alias("month"))
        .agg(F.sum(F.coalesce(line_amount(), F.lit(0))).alias("amount"))
    )
    order = Window.partitionBy(CUSTOMER_ID).orderBy("month")
    known = F.col(CUSTOMER_ID).isNotNull()
    months = months.select(
        CUSTOMER_ID,
        "month",
        "amount",
        F.lag("month").over(order).alias("earlier"),
        F.lag("amount").over(order).alias("before"),
        F.lead("month").over(order).alias("later"),
    )
    change = F.col("amount") - F.col("before")
    in_both = F.col("earlier") == F.col("month") - 1
    kind = (
        F.when(~known, "guest_change")
        .when(F.col("earlier").isNull(), "new_revenue")
        .when(~in_both, "returning_revenue")
        .when(change >= 0, "growth")
        .otherwise("shrinkage")
    )
    gone = ~known | F.coalesce(F.col("later") != F.col("month") + 1, F.lit(True))
    entry = lambda month, name, amount: F.struct(
        month.alias("month"), name.alias("kind"), amount.cast("decimal(38,2)").alias("amount")
    )
    here, after = F.col("month"), F.col("month") + 1
    entries = F.array(
        entry(here, kind, F.when(known & in_both, change).otherwise(F.col("amount"))),
        entry(after, F.when(known, "lapsed_revenue").otherwise("guest_change"), F.when(gone, -F.col("amount"))),
        entry(here, F.lit("revenue"), F.col("amount")),
        entry(after, F.lit("opening_revenue"), F.col("amount")),
    )
    moves = months.select(F.inline(entries))
    total = lambda name: as_money(F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("amount"))), F.lit(0))).alias(name)
    sums = moves.groupBy("month").agg(*[total(name) for name in ("opening_revenue", *BRIDGE, "revenue")])
    span = months.agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
    every = span.select(F.explode("months").alias("month"))
    figures = [F.coalesce(name, F.lit(0).cast("decimal(38,2)")).alias(name) for name in ("opening_revenue", *BRIDGE, "revenue")]
    return every.join(sums, "month", "left").orderBy("month").select(month_label("month").alias("ym"), *figures)


MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH l AS (
  SELECT customer_id, CAST(year(invoice_date) * 12 + month(invoice_date) AS INTEGER) AS m,
         sum(coalesce({AMOUNT}, 0)) AS v FROM order_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM l),
f AS (SELECT customer_id, min(m) AS first FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (
  SELECT a.m, f.first, x.v AS now, y.v AS old FROM a CROSS JOIN f
  LEFT JOIN l x ON x.customer_id = f.customer_id AND x.m = a.m
  LEFT JOIN l y ON y.customer_id = f.customer_id AND y.m = a.m - 1),
k AS (
  SELECT m, sum(now) FILTER (WHERE first = m) AS n, sum(now) FILTER (WHERE first < m AND old IS NULL) AS r,
         sum(now - old) FILTER (WHERE now >= old) AS g, sum(now - old) FILTER (WHERE now < old) AS s,
         sum(-old) FILTER (WHERE now IS NULL) AS p FROM c GROUP BY m),
t AS (SELECT m, sum(v) AS v, sum(v) FILTER (WHERE customer_id IS NULL) AS g FROM l GROUP BY m)
SELECT printf('%04d-%02d', (a.m - 1) // 12, (a.m - 1) % 12 + 1) AS ym,
       CAST(coalesce(o.v, 0) AS DECIMAL(38,2)) AS opening_revenue, CAST(coalesce(n, 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(r, 0) AS DECIMAL(38,2)) AS returning_revenue, CAST(coalesce(k.g, 0) AS DECIMAL(38,2)) AS growth,
       CAST(coalesce(s, 0) AS DECIMAL(38,2)) AS shrinkage, CAST(coalesce(p, 0) AS DECIMAL(38,2)) AS lapsed_revenue,
       CAST(coalesce(t.g, 0) - coalesce(o.g, 0) AS DECIMAL(38,2)) AS guest_change, CAST(coalesce(t.v, 0) AS DECIMAL(38,2)) AS revenue
FROM a LEFT JOIN k ON k.m = a.m LEFT JOIN t ON t.m = a.m LEFT JOIN t o ON o.m = a.m - 1
"""


def gateway_products(lines: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per product in first purchases, how many of its buyers came back and what they spent.

    Counts customers whose first purchase lies at least ``days`` before the latest invoice, so
    that all are judged on as many days. They came back if they bought anything in the ``days``
    after their first one; ``later_revenue`` is the sum of all their lines then, returns too.

    Lines are first summed per customer, day and product, so a large buyer's lines meet in no
    single task.
    """
    bought = F.col(QUANTITY) > 0
    daily = (
        lines.where(F.col(CUSTOMER_ID).isNotNull() & F.col(INVOICE_DATE).isNotNull())
        .groupBy(CUSTOMER_ID, STOCK_CODE, F.to_date(INVOICE_DATE).alias("day"))
        .agg(F.sum(F.coalesce(line_amount(), F.lit(0))).alias("amount"), F.coalesce(F.bool_or(bought), F.lit(False)).alias("bought"))
    )
    anchor = lines.agg(F.to_date(F.max(INVOICE_DATE)).alias("anchor"))
    first = daily.where("bought").groupBy(CUSTOMER_ID).agg(F.min("day").alias("first"))
    first = with_one_row(first, anchor).where(F.datediff("anchor", "first") >= days).select(CUSTOMER_ID, "first")
    since = daily.join(first, CUSTOMER_ID).withColumn("after", F.datediff("day", "first"))
    later = since.where(F.col("after").between(1, days)).groupBy(CUSTOMER_ID)
    later = later.agg(F.sum("amount").alias("later"), F.bool_or("bought").alias("back"))
    return (
        since.where("after = 0 AND bought")
        .select(CUSTOMER_ID, STOCK_CODE)
        .join(later, CUSTOMER_ID, "left")
        .groupBy(STOCK_CODE)
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count_if("back").alias("came_back"),
            as_money(F.coalesce(F.sum("later"), F.lit(0))).alias("later_revenue"),
        )
        .select(
            STOCK_CODE,
            "new_customers",
            "came_back",
            rounded_ratio(F.col("came_back") * 100, F.col("new_customers")).alias("came_back_pct"),
            "later_revenue",
            rounded_ratio("later_revenue", "new_customers").alias("revenue_per_customer"),
        )
    )


GATEWAY_PRODUCTS_SQL = f"""
WITH l AS (SELECT customer_id, stock_code, quantity, CAST(invoice_date AS DATE) AS day, coalesce({AMOUNT}, 0) AS v
           FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
a AS (SELECT CAST(max(invoice_date) AS DATE) AS anchor FROM order_lines),
f AS (SELECT customer_id, min(day) AS first FROM l WHERE quantity > 0 GROUP BY customer_id),
c AS (SELECT f.customer_id, f.first, coalesce(sum(v), 0) AS later, coalesce(max(CASE WHEN quantity > 0 THEN 1 ELSE 0 END), 0) AS back
      FROM f JOIN a ON date_diff('day', first, anchor) >= {RETURN_DAYS}
      LEFT JOIN l ON l.customer_id = f.customer_id AND date_diff('day', first, day) BETWEEN 1 AND {RETURN_DAYS}
      GROUP BY f.customer_id, f.first),
p AS (SELECT DISTINCT l.stock_code, c.customer_id, later, back FROM c JOIN l ON l.customer_id = c.customer_id AND l.day = c.first
      WHERE quantity > 0),
t AS (SELECT stock_code, count(*) AS n, sum(back) AS b, CAST(sum(later) AS DECIMAL(38,2)) AS v FROM p GROUP BY stock_code)
SELECT stock_code, CAST(n AS BIGINT) AS new_customers, CAST(b AS BIGINT) AS came_back, {round_div('100 * b', 'n')} AS came_back_pct,
       v AS later_revenue, {round_div('v', 'n')} AS revenue_per_customer FROM t
"""


def churn_state_history(lines: DataFrame) -> DataFrame:
    """Every period that a customer spent in one churn state, from first line to latest invoice.

    The state on a day follows from the days since the customer's latest line up to then, as
    in ``churn_status``. Each customer has exactly one state on each day and neighbouring
    periods differ.

    Lines so close that the customer stayed active in between form one stretch; each stretch
    then has at most one period of each state.
    """
    days = (
        lines.where(F.col(CUSTOMER_ID).isNotNull() & F.col(INVOICE_DATE).isNotNull())
        .select(CUSTOMER_ID, F.to_date(INVOICE_DATE).alias("day"))
        .distinct()
    )
    anchor = lines.agg(F.to_date(F.max(INVOICE_DATE)).alias("anchor"))
    order = Window.partitionBy(CUSTOMER_ID).orderBy("day")
    active = CHURN_LIMITS[0][1]
    breaks = F.coalesce(F.datediff("day", F.lag("day").over(order)) > active + 1, F.lit(True))
    stretches = (
        days.withColumn("breaks", breaks.cast("int"))
        .withColumn("stretch", F.sum("breaks").over(order))
        .groupBy(CUSTOMER_ID, "stretch")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    following = F.lead("first").over(Window.partitionBy(CUSTOMER_ID).orderBy("first"))
    stretches = with_one_row(stretches.withColumn("following", following), anchor)
    stretches = stretches.withColumn("end", F.coalesce(F.date_sub("following", 1), F.col("anchor")))
    periods, start = [], F.col("first")
    for state, limit in [*CHURN_LIMITS, (CHURN_OTHERWISE, None)]:
        end = F.col("end") if limit is None else F.least("end", F.date_add("last", limit))
        periods.append(F.struct(start.alias("valid_from"), end.alias("valid_to"), F.lit(state).alias("churn_flag")))
        start = F.date_add("last", (limit or 0) + 1)
    return stretches.select(CUSTOMER_ID, F.inline(F.array(*periods))).where("valid_from <= valid_to")


CHURN_STATE_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM order_lines
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
a AS (SELECT CAST(max(invoice_date) AS DATE) AS anchor FROM order_lines),
g AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following FROM l),
e AS (SELECT customer_id, day, unnest(range(0, date_diff('day', day, coalesce(following, anchor + 1)))) AS since FROM g, a),
s AS (SELECT customer_id, day + CAST(since AS INTEGER) AS on_day,
             CASE WHEN since <= 30 THEN 'Active' WHEN since <= 90 THEN 'cooling' WHEN since <= 180 THEN 'At-risk' ELSE 'Churned' END AS flag
      FROM e),
n AS (SELECT *, date_diff('day', DATE '2000-01-01', CAST(on_day AS DATE))
             - row_number() OVER (PARTITION BY customer_id, flag ORDER BY on_day) AS island FROM s)
SELECT customer_id, CAST(min(on_day) AS DATE) AS valid_from, CAST(max(on_day) AS DATE) AS valid_to, flag AS churn_flag
FROM n GROUP BY customer_id, flag, island
"""
