"""Ingest the live order-line feed and maintain live dashboard rollups.

The feed delivers each event at least once; a redelivery repeats the event id
with the same content and a later arrival time. The job is a Structured
Streaming query whose ``foreachBatch`` step, for each micro-batch:

1. keeps the earliest delivery of each event id in the batch;
2. drops events already ingested by earlier batches. A redelivery repeats its event
   time, so live lines are stored by event date and only the batch's dates are looked
   up, however late a copy comes. If the later read copy arrived first, its arrival
   time is kept in a small table of its own;
3. appends the new events to the live line table, and the small rollups
   that the live views read to the rollup tables: distinct (month, customer)
   pairs, revenue per month, each customer's latest event time and the
   distinct invoices.

Every table is partitioned by micro-batch (see ``plans.saved``), and step 2
only looks at batches before the current one. A batch that Spark replays
after a failure therefore writes exactly what its first attempt would have,
in its place: no event is lost or counted twice. Late events count in the month they were placed.

The live views read only the rollups, which are month- or customer-sized, so
refreshing a dashboard does not rescan the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.calendar import day_gap, year_month
from orderlens.functions.money import as_money, line_amount, rounded_ratio
from orderlens.functions.scalars import with_one_row
from orderlens.operators.customers import churn_flag
from orderlens.operators.sqltext import round_div
from orderlens.plans.saved import BATCH, read_batches, save_batch
from orderlens.schema import (
    COUNTRY,
    CUSTOMER_ID,
    DESCRIPTION,
    INVOICE_DATE,
    INVOICE_NO,
    LINE_AMOUNT_TYPE,
    LINE_EVENT_SCHEMA,
    MONEY_TYPE,
    PRICE_TYPE,
    QUANTITY,
    STOCK_CODE,
    TOTAL_AMOUNT,
    UNIT_PRICE,
)
from orderlens.streaming.file_feed import FILE_COLUMNS, FILE_SCHEMA, new_files, rewritten_files

EVENTS_PER_FILE = 500_000
EVENTS_PER_TASK = 50_000
MOST_EVENTS_PER_TASK = 1_000_000
UNSORTED_TASKS = 200  # to more tasks than this, Spark sorts all rows before it deals them out
LIVE_LINE_COLUMNS = (
    "event_id",
    "arrival_time",
    INVOICE_NO,
    STOCK_CODE,
    DESCRIPTION,
    QUANTITY,
    INVOICE_DATE,
    UNIT_PRICE,
    CUSTOMER_ID,
    COUNTRY,
    TOTAL_AMOUNT,
)
LIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField(INVOICE_NO, T.StringType()),
        T.StructField(STOCK_CODE, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(QUANTITY, T.IntegerType()),
        T.StructField(INVOICE_DATE, T.TimestampNTZType()),
        T.StructField(UNIT_PRICE, PRICE_TYPE),
        T.StructField(CUSTOMER_ID, T.LongType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(TOTAL_AMOUNT, LINE_AMOUNT_TYPE),
    ]
)
STORED_LINE_SCHEMA = T.StructType([*LIVE_LINE_SCHEMA.fields, T.StructField("event_date", T.DateType())])
ARRIVAL_SCHEMA = T.StructType([LIVE_LINE_SCHEMA["event_id"], LIVE_LINE_SCHEMA["arrival_time"]])
MONTH_PAIR_SCHEMA = T.StructType(
    [T.StructField("ym", T.StringType()), T.StructField(CUSTOMER_ID, T.LongType())]
)
MONTH_REVENUE_SCHEMA = T.StructType(
    [T.StructField("ym", T.StringType()), T.StructField("revenue", MONEY_TYPE)]
)
CUSTOMER_LAST_SCHEMA = T.StructType(
    [T.StructField(CUSTOMER_ID, T.LongType()), T.StructField("last_date", T.TimestampNTZType())]
)
INVOICE_SCHEMA = T.StructType([T.StructField(INVOICE_NO, T.StringType())])


def _tables(store: str) -> dict[str, str]:
    return {
        name: f"{store}/{name}"
        for name in ("lines", "arrivals", "month_pairs", "month_revenue", "customer_last", "invoices", "files")
    }


def _task_count(events: int) -> int:
    """Over how many tasks to deal ``events`` rows, so that neither side has to sort on disk."""
    return max(min(events // EVENTS_PER_TASK + 1, UNSORTED_TASKS), events // MOST_EVENTS_PER_TASK)


def process_batch(batch: DataFrame, batch_id: int | str, store: str) -> None:
    """Ingest one micro-batch of line events into the tables under ``store``."""
    spark = batch.sparkSession
    bid = batch_id if isinstance(batch_id, str) else f"{batch_id:012d}"
    tables = _tables(store)
    earlier_rows = lambda name, schema: read_batches(spark, tables[name], schema).where(F.col(BATCH) < bid)

    events = batch.withColumn("event_date", F.to_date("event_time"))
    dates = {r["event_date"]: r["count"] for r in events.groupBy("event_date").count().collect()}
    seen = earlier_rows("lines", STORED_LINE_SCHEMA)
    seen = seen.filter(F.col("event_date").isin([d for d in dates if d]) | F.col("event_date").isNull())

    # All deliveries of an event have its date, so one shuffle by date finds the copies and
    # lays out the files. Large dates are dealt over several tasks by event. The number of
    # tasks follows the events, so that each can sort its share in memory.
    content = F.struct(*[c for c in LINE_EVENT_SCHEMA.fieldNames() if c != "event_id"])
    new = events.select("event_id", "event_date", "arrival_time", content.alias("_e"), F.lit(False).alias("_known"))
    known = seen.select("event_id", "event_date", F.lit(None), F.lit(None), F.lit(True))
    part = F.pmod(F.xxhash64("event_id"), F.lit(max(dates.values(), default=0) // EVENTS_PER_FILE + 1))
    n_seen = seen.count()
    tasks = _task_count(sum(dates.values()) + n_seen)
    deliveries = new.union(known).withColumn("_part", part).repartition(tasks, "event_date", "_part")
    events_once = deliveries.groupBy("event_date", "_part", "event_id").agg(
        F.min_by("_e", "arrival_time").alias("_e"), F.max("_known").alias("_known")
    )
    fresh = events_once.filter(~F.col("_known")).select("event_id", "_e.*", "event_date").select(
        "event_id",
        "arrival_time",
        INVOICE_NO,
        STOCK_CODE,
        DESCRIPTION,
        QUANTITY,
        F.col("event_time").alias(INVOICE_DATE),
        UNIT_PRICE,
        CUSTOMER_ID,
        COUNTRY,
        line_amount().cast(LINE_AMOUNT_TYPE).alias(TOTAL_AMOUNT),
        "event_date",
    )
    if n_seen:
        first = batch.groupBy("event_id").agg(F.min("arrival_time").alias("arrival_time"))
        earlier = first.join(seen.select("event_id", F.col("arrival_time").alias("_seen")), "event_id")
        save_batch(earlier.filter("arrival_time < _seen").select(*ARRIVAL_SCHEMA.names), tables["arrivals"], bid)
    save_batch(fresh, tables["lines"], bid, partition_by=["event_date"])
    lines = read_batches(spark, tables["lines"], STORED_LINE_SCHEMA).where(F.col(BATCH) == bid)

    pairs = (
        lines.filter(F.col(CUSTOMER_ID).isNotNull())
        .select(year_month(INVOICE_DATE).alias("ym"), CUSTOMER_ID)
        .distinct()
    )
    # A pair can only repeat one of an earlier batch in its own month, so
    # only the months this batch touches are read back: a handful of
    # values, pushed to the Parquet scan, instead of all history.
    months = [r["ym"] for r in pairs.select("ym").distinct().collect()]
    old_pairs = earlier_rows("month_pairs", MONTH_PAIR_SCHEMA).filter(F.col("ym").isin(months))
    save_batch(pairs.join(old_pairs, ["ym", CUSTOMER_ID], "left_anti"), tables["month_pairs"], bid)

    revenue = lines.groupBy(year_month(INVOICE_DATE).alias("ym")).agg(
        as_money(F.sum(TOTAL_AMOUNT)).alias("revenue")
    )
    save_batch(revenue, tables["month_revenue"], bid)

    last = lines.groupBy(CUSTOMER_ID).agg(F.max(INVOICE_DATE).alias("last_date"))
    save_batch(last, tables["customer_last"], bid)

    invoices = lines.select(INVOICE_NO).filter(F.col(INVOICE_NO).isNotNull()).distinct()
    old_invoices = earlier_rows("invoices", INVOICE_SCHEMA)
    save_batch(invoices.join(old_invoices, INVOICE_NO, "left_anti"), tables["invoices"], bid)

    if set(FILE_COLUMNS) <= set(batch.columns):
        save_batch(batch.select(*FILE_COLUMNS).distinct(), tables["files"], bid)


def ingest_line_events(
    spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the ingest over the event files now present under ``source``.

    Progress (files read, batches planned) lies in ``store``; rerunning resumes after
    the last finished micro-batch. Files rewritten since are read again as a batch of
    their own, in which events already ingested change nothing.
    """
    tables = _tables(store)

    def files() -> DataFrame:
        return read_batches(spark, tables["files"], FILE_SCHEMA)

    def changed() -> DataFrame:
        return rewritten_files(spark, source, LINE_EVENT_SCHEMA, files())

    # A batch of rewritten files that broke off is finished before anything else. Such
    # batches are few, and their names let Spark leave out the folders of all others.
    rewritten = read_batches(spark, tables["lines"], STORED_LINE_SCHEMA).where(F.col(BATCH).contains("-"))
    broken = rewritten.select(BATCH).distinct().join(files(), BATCH, "left_anti").first()
    if broken:
        process_batch(changed(), broken[BATCH], store)
    query = (
        new_files(spark, source, LINE_EVENT_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, store))
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = changed()
    if not rows.isEmpty():
        last, n = files().agg(F.max(BATCH), F.count_distinct(BATCH)).first()
        process_batch(rows, f"{last[:12]}-{n:012d}", store)


def live_lines(spark: SparkSession, store: str) -> DataFrame:
    """The ingested line table: one row per distinct event id."""
    tables = _tables(store)
    lines = read_batches(spark, tables["lines"], STORED_LINE_SCHEMA)
    earlier = read_batches(spark, tables["arrivals"], ARRIVAL_SCHEMA).groupBy("event_id")
    earlier = earlier.agg(F.min("arrival_time").alias("_first"))
    first = F.coalesce("_first", "arrival_time")
    return lines.join(earlier, "event_id", "left").withColumn("arrival_time", first).select(*LIVE_LINE_COLUMNS)


def live_monthly_activity(spark: SparkSession, store: str) -> DataFrame:
    """Distinct active customers and revenue per month of event time."""
    tables = _tables(store)
    revenue = (
        read_batches(spark, tables["month_revenue"], MONTH_REVENUE_SCHEMA)
        .groupBy("ym")
        .agg(as_money(F.sum("revenue")).alias("revenue"))
    )
    active = (
        read_batches(spark, tables["month_pairs"], MONTH_PAIR_SCHEMA)
        .groupBy("ym")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    joined = revenue.join(active, revenue["ym"].eqNullSafe(active["ym"]), "left")
    return joined.select(
        revenue["ym"],
        F.coalesce(active["active_customers"], F.lit(0)).cast("bigint").alias("active_customers"),
        "revenue",
    ).orderBy(F.col("ym").asc_nulls_first())


def live_churn_status(spark: SparkSession, store: str) -> DataFrame:
    """Each buyer's latest event, days inactive to the latest event overall, and state."""
    last = (
        read_batches(spark, _tables(store)["customer_last"], CUSTOMER_LAST_SCHEMA)
        .groupBy(CUSTOMER_ID)
        .agg(F.max("last_date").alias("last_date"))
    )
    anchor = last.agg(F.max("last_date").alias("_anchor"))
    days = day_gap("last_date", "_anchor").cast("int")
    return with_one_row(last, anchor).select(
        CUSTOMER_ID,
        "last_date",
        days.alias("date_inactive"),
        churn_flag(days).alias("churn_flag"),
    )


def live_kpi_summary(spark: SparkSession, store: str) -> DataFrame:
    """Headline customers, orders, revenue and averages of the live feed."""
    tables = _tables(store)
    customers = (
        read_batches(spark, tables["customer_last"], CUSTOMER_LAST_SCHEMA)
        .agg(F.count_distinct(CUSTOMER_ID).cast("bigint").alias("total_customers"))
    )
    orders = read_batches(spark, tables["invoices"], INVOICE_SCHEMA).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders")
    )
    revenue = read_batches(spark, tables["month_revenue"], MONTH_REVENUE_SCHEMA).agg(
        as_money(F.sum("revenue")).alias("total_revenue")
    )
    return with_one_row(with_one_row(customers, orders), revenue).select(
        "total_customers",
        "total_orders",
        "total_revenue",
        rounded_ratio("total_revenue", "total_orders", 2).alias("avg_order_value"),
        rounded_ratio("total_revenue", "total_customers", 2).alias("avg_revenue_per_customer"),
    )


def live_winbacks(spark: SparkSession, store: str, history: DataFrame, away_days: int = 90) -> DataFrame:
    """Live orders with which customers come back after more than ``away_days`` days.

    An order is all ingested lines of a customer and invoice number that sell something. The
    time away runs from the customer's latest earlier day with any line, returns included, in
    the feed or in ``history`` (order lines). ``state_before`` is the churn state at that
    moment. Lines without a customer or date don't count; a customer without an earlier day
    has no row. Late events and copies change nothing but what they tell: the result follows
    from the ingested lines alone, in whatever order they came.

    Lines become (customer, day) rows before the window, so even the largest buyer has no
    more rows there than days of trade.
    """
    known = F.col(CUSTOMER_ID).isNotNull() & F.col(INVOICE_DATE).isNotNull()
    live = read_batches(spark, _tables(store)["lines"], STORED_LINE_SCHEMA).where(known)
    day = F.to_date(INVOICE_DATE).alias("day")
    days = live.select(CUSTOMER_ID, day).union(history.where(known).select(CUSTOMER_ID, day)).distinct()
    before = F.lag("day").over(Window.partitionBy(CUSTOMER_ID).orderBy("day"))
    away = days.withColumn("days_away", F.datediff("day", before)).where(F.col("days_away") > away_days)
    orders = live.where(F.col(QUANTITY) > 0).groupBy(CUSTOMER_ID, INVOICE_NO).agg(
        F.min(INVOICE_DATE).alias("ordered_at"), as_money(F.sum(TOTAL_AMOUNT)).alias("order_value")
    )
    return (
        orders.withColumn("day", F.to_date("ordered_at"))
        .join(away, [CUSTOMER_ID, "day"])
        .select(
            CUSTOMER_ID, INVOICE_NO, "ordered_at", "order_value", "days_away", churn_flag(F.col("days_away")).alias("state_before")
        )
    )


# Reference queries: the live views restated over the whole feed at once.
_DEDUPED_SQL = """
WITH e AS (
  SELECT event_id, min(arrival_time) AS arrival_time, any_value(invoice_no) AS invoice_no,
         any_value(stock_code) AS stock_code, any_value(description) AS description,
         any_value(quantity) AS quantity, any_value(event_time) AS invoice_date,
         any_value(unit_price) AS unit_price, any_value(customer_id) AS customer_id,
         any_value(country) AS country,
         CAST(CAST(any_value(quantity) AS DECIMAL(10,0)) * any_value(unit_price) AS DECIMAL(18,2)) AS total_amount
  FROM line_events GROUP BY event_id)
"""

INGEST_LINE_EVENTS_SQL = _DEDUPED_SQL + "SELECT * FROM e"

LIVE_MONTHLY_ACTIVITY_SQL = _DEDUPED_SQL + """
SELECT strftime(invoice_date, '%Y-%m') AS ym, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM e GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

LIVE_CHURN_STATUS_SQL = _DEDUPED_SQL + """,
c AS (SELECT customer_id, max(invoice_date) AS last_date FROM e GROUP BY customer_id),
d AS (SELECT customer_id, last_date,
             CAST(date_diff('day', CAST(last_date AS DATE), CAST((SELECT max(invoice_date) FROM e) AS DATE)) AS INTEGER) AS date_inactive
      FROM c)
SELECT customer_id, last_date, date_inactive,
       CASE WHEN date_inactive <= 30 THEN 'Active' WHEN date_inactive <= 90 THEN 'cooling'
            WHEN date_inactive <= 180 THEN 'At-risk' ELSE 'Churned' END AS churn_flag
FROM d
"""

LIVE_KPI_SUMMARY_SQL = _DEDUPED_SQL + f"""
, t AS (SELECT count(DISTINCT customer_id) AS c, count(DISTINCT invoice_no) AS o,
               CAST(sum(total_amount) AS DECIMAL(38,2)) AS r FROM e)
SELECT CAST(c AS BIGINT) AS total_customers, CAST(o AS BIGINT) AS total_orders, r AS total_revenue,
       {round_div('r', 'o')} AS avg_order_value, {round_div('r', 'c')} AS avg_revenue_per_customer
FROM t
"""

LIVE_WINBACKS_SQL = _DEDUPED_SQL + """,
k AS (SELECT * FROM e WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
seen AS (SELECT customer_id, CAST(invoice_date AS DATE) AS d FROM k UNION
         SELECT customer_id, CAST(invoice_date AS DATE) FROM order_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
o AS (SELECT customer_id, invoice_no, min(invoice_date) AS ordered_at, CAST(sum(total_amount) AS DECIMAL(38,2)) AS order_value
      FROM k WHERE quantity > 0 GROUP BY 1, 2),
b AS (SELECT o.customer_id, o.invoice_no, o.ordered_at, o.order_value,
             CAST(date_diff('day', max(seen.d), CAST(o.ordered_at AS DATE)) AS INTEGER) AS days_away
      FROM o JOIN seen ON seen.customer_id = o.customer_id AND seen.d < CAST(o.ordered_at AS DATE) GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN days_away <= 180 THEN 'At-risk' ELSE 'Churned' END AS state_before FROM b WHERE days_away > 90
"""
