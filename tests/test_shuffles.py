"""Analyses move whole lines between tasks no more often than they must."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from pyspark.sql import functions as F

from orderlens.operators import products
from orderlens.operators.products import repeat_driver_products
from orderlens.operators.quality import duplicate_line_report
from orderlens.schema import LINE_EVENT_SCHEMA, ORDER_LINE_SCHEMA
from orderlens.streaming import live_feed
from orderlens.streaming.live_feed import live_churn_status, live_lines, process_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_batch_of_events_is_read_whole_once(spark, workdir):
    """Made-up events, every tenth delivered twice."""
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    values = {
        "event_id": F.col("id") % 100,
        "event_time": F.lit(dt.datetime(2024, 5, 1)) + F.make_dt_interval((F.col("id") % 100 % 7).cast("int")),
        "arrival_time": F.lit(dt.datetime(2024, 6, 1)) + F.make_dt_interval((F.col("id") / 100).cast("int")),
        "description": F.udf(counted, "string")(F.lit("MUG")),
        "customer_id": F.col("id") % 100 % 9,
    }
    columns = [values.get(f.name, F.lit("1")).cast(f.dataType).alias(f.name) for f in LINE_EVENT_SCHEMA.fields]
    process_batch(spark.range(110).select(*columns), 0, workdir)
    assert read.value == 110
    lines = live_lines(spark, workdir)
    assert (lines.count(), lines.select("event_id").distinct().count()) == (100, 100)
    assert {r[0] for r in lines.select("arrival_time").distinct().collect()} == {dt.datetime(2024, 6, 1)}
    assert live_churn_status(spark, workdir).count() == 9


def test_a_large_batch_is_sorted_by_many_tasks(spark, workdir, monkeypatch):
    """Made-up events of 60 days; files are named after the tasks that wrote them."""
    monkeypatch.setattr(live_feed, "EVENTS_PER_TASK", 10, raising=False)
    day = F.lit(dt.datetime(2024, 5, 1)) + F.make_dt_interval((F.col("id") % 60).cast("int"))
    values = {"event_id": F.col("id"), "event_time": day, "arrival_time": day}
    columns = [values.get(f.name, F.lit("1")).cast(f.dataType).alias(f.name) for f in LINE_EVENT_SCHEMA.fields]
    process_batch(spark.range(240).select(*columns), 0, workdir)
    files = [f.name for f in Path(workdir, "lines").rglob("part-*.parquet")]
    assert len(files) == 60
    assert len({name.split("-")[1] for name in files}) > 10
    assert live_lines(spark, workdir).count() == 240


def test_repeated_lines_are_brought_together_once(spark):
    lines = spark.createDataFrame([], ORDER_LINE_SCHEMA)
    assert _plan(duplicate_line_report(lines)).count("Exchange hashpartitioning") == 1


def test_products_are_paired_with_buyers_after_the_shuffle(spark):
    lines = spark.createDataFrame([], ORDER_LINE_SCHEMA)
    assert "Expand" not in _plan(repeat_driver_products(lines))


def test_more_lines_are_paired_with_buyers_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "LINES_PER_TASK", 10, raising=False)
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_LINE_SCHEMA.fields]
    plan = _plan(repeat_driver_products(spark.range(120).select(*columns).withColumn("customer_id", F.rand().cast("long"))))
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, 13\)", plan)
