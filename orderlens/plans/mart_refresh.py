"""Keep a stored customer mart current, load by load.

The store keeps the measures of each (customer, country) and, appended load by load,
the invoices seen for it. Minimum, maximum and sum merge exactly, and a load adds to a
customer's order count only the invoices that were not seen before, so no older line is
read again. Scores are quintiles over all customers, so every refresh rescores the whole
mart from the merged measures (customer-sized work, not line-sized).

A refresh covers every line loaded after the last one (or up to ``through``), by the exact
load time. All tables of the store are partitioned by the time of the last load, and a
refresh counts once it is noted in the smallest of them, so a failed run changes nothing and
the next one redoes its work.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.calendar import day_gap, local_time
from orderlens.functions.money import as_money, line_amount
from orderlens.functions.scalars import with_one_row
from orderlens.operators.rfm import score_mart
from orderlens.plans.saved import BATCH, read_batches, save_batch
from orderlens.schema import COUNTRY, CUSTOMER_ID, INGESTED_AT, INVOICE_DATE, INVOICE_NO, MONEY_TYPE, ORDER_LINE_SCHEMA

MART_KEYS = (CUSTOMER_ID, COUNTRY)
MEASURE_SCHEMA = T.StructType(
    [
        *[ORDER_LINE_SCHEMA[c] for c in MART_KEYS],
        T.StructField("first_date", T.TimestampNTZType()),
        T.StructField("last_date", T.TimestampNTZType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", MONEY_TYPE),
    ]
)
REFRESH_SCHEMA = T.StructType([T.StructField("through", T.StringType())])
INVOICE_SCHEMA = T.StructType([ORDER_LINE_SCHEMA[c] for c in (*MART_KEYS, INVOICE_NO)])


def load_measures(lines: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """Times and revenue of ``lines`` by customer and country, with the count of new invoices."""
    measures = lines.groupBy(*MART_KEYS).agg(
        F.min(INVOICE_DATE).alias("first_date"),
        F.max(INVOICE_DATE).alias("last_date"),
        F.lit(0).cast("bigint").alias("frequency"),
        as_money(F.sum(line_amount())).alias("monetary"),
    )
    counts = new_invoices.groupBy(*MART_KEYS).agg(F.count(F.lit(1)).alias("frequency"))
    return merge_measures(measures, counts)


def merge_measures(*parts: DataFrame) -> DataFrame:
    """One row per customer and country from several; NULL keys match NULL keys."""
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy(*MART_KEYS).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("frequency").cast("bigint").alias("frequency"),
        as_money(F.sum("monetary")).alias("monetary"),
    )


def with_recency(measures: DataFrame) -> DataFrame:
    """``measures`` with the days from each last order to the latest of all."""
    anchor = measures.agg(F.max("last_date").alias("_anchor"))
    recency = day_gap("last_date", "_anchor").cast("int")
    return with_one_row(measures, anchor).withColumn("recency", recency).drop("_anchor")


def _unseen(invoices: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``invoices`` not in ``seen``; only those that match leave the large side."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in invoices.columns]
    known = seen.alias("a").join(invoices.alias("b"), same, "left_semi")
    return invoices.alias("a").join(known.alias("b"), same, "left_anti")


def refresh_customer_mart(
    lines: DataFrame, store: str, through: dt.datetime | None = None, method: str = "range"
) -> DataFrame:
    """Merge what was loaded after the last refresh into the mart stored in ``store``.

    ``lines`` is the staged order-line table. With ``through``, lines loaded later wait
    for another refresh. Returns the stored mart after the refresh.
    """
    spark = lines.sparkSession
    table = lambda name, schema: read_batches(spark, f"{store}/{name}", schema)
    done = table("refreshes", REFRESH_SCHEMA).agg(F.max("through")).first()[0]
    pending = lines
    if done is not None:
        pending = pending.filter(F.col(INGESTED_AT) > local_time(dt.datetime.fromisoformat(done)))
    if through is not None:
        pending = pending.filter(F.col(INGESTED_AT) <= local_time(through))

    newest = pending.agg(F.max(INGESTED_AT)).first()[0]
    if newest is None:
        if done is None:
            raise ValueError("no loads to build the customer mart from")
        return stored_mart(spark, store, done)

    pending = pending.filter(F.col(INGESTED_AT) <= local_time(newest))
    load = newest.isoformat(timespec="microseconds")
    invoices = pending.filter(F.col(INVOICE_NO).isNotNull()).select(*INVOICE_SCHEMA.names).distinct()
    seen = table("invoices", INVOICE_SCHEMA).where(F.col(BATCH) <= F.lit(done)).drop(BATCH)
    save_batch(_unseen(invoices, seen), f"{store}/invoices", load)
    new = table("invoices", INVOICE_SCHEMA).where(F.col(BATCH) == load).drop(BATCH)
    before = table("measures", MEASURE_SCHEMA).where(F.col(BATCH) == F.lit(done)).drop(BATCH)
    save_batch(merge_measures(before, load_measures(pending, new)), f"{store}/measures", load)
    measures = table("measures", MEASURE_SCHEMA).where(F.col(BATCH) == load).drop(BATCH)
    save_batch(score_mart(with_recency(measures), method=method), f"{store}/mart", load)
    save_batch(spark.createDataFrame([(load,)], REFRESH_SCHEMA), f"{store}/refreshes", load)
    return stored_mart(spark, store, load)


def stored_mart(spark: SparkSession, store: str, load: str) -> DataFrame:
    """The mart in ``store`` as it was after ``load``."""
    schema = spark.read.parquet(f"{store}/mart").drop(BATCH).schema
    return read_batches(spark, f"{store}/mart", schema).where(F.col(BATCH) == load).drop(BATCH)
