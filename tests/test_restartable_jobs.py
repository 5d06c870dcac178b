"""Streaming and incremental jobs resume without losing or repeating rows.

Inputs are the small test tables split into several files, written in the
order a feed would deliver them, plus a few made-up events that exercise
redelivery within one batch and across batches.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlens.operators import amounts, rfm
from orderlens.plans import jobs, mart_refresh, publish, staging
from orderlens.schema import LINE_EVENT_SCHEMA
from orderlens.sources.tables import read_line_events, read_order_lines
from orderlens.streaming import live_feed
from tests.compare import diff_rows, duck_connection, duck_rows, same_rows, spark_rows


def _event(eid, arrival, event_time="2024-10-01 10:00:00", customer=1, qty=1):
    return (
        eid,
        dt.datetime.fromisoformat(event_time),
        dt.datetime.fromisoformat(arrival),
        f"INV{eid}",
        "100",
        "MUG",
        qty,
        Decimal("2.50"),
        customer,
        "United Kingdom",
    )


def test_winbacks_survive_a_stop_and_late_lines(spark, workdir):
    # Made-up feed: customer 1 comes back after 100 days, customer 2 after 200; 3 was never seen before.
    source, store = f"{workdir}/feed", f"{workdir}/live"
    known = [(1, "2024-06-23 09:00:00"), (2, "2024-03-15 09:00:00"), (2, "2024-03-15 09:00:00"), (None, "2024-09-30 09:00:00")]
    rows = [(c, dt.datetime.fromisoformat(t)) for c, t in known]
    history = spark.createDataFrame(rows, "customer_id long, invoice_date timestamp_ntz")
    found = lambda: {
        r.invoice_no: (r.customer_id, r.order_value, r.days_away, r.state_before)
        for r in live_feed.live_winbacks(spark, store, history).collect()
    }
    first = [_event(i, "2024-10-01 10:01:00", customer=i) for i in (1, 2, 3)]
    spark.createDataFrame(first, LINE_EVENT_SCHEMA).coalesce(1).write.parquet(f"{source}/part=1")
    live_feed.ingest_line_events(spark, source, store)
    want = {"INV1": (1, Decimal("2.50"), 100, "At-risk"), "INV2": (2, Decimal("2.50"), 200, "Churned")}
    assert found() == want
    # A copy changes nothing; a return that arrives late shows that customer 1 was not away.
    second = [
        _event(2, "2024-10-02 10:01:00", customer=2),
        _event(9, "2024-10-02 10:02:00", event_time="2024-09-20 08:00:00", customer=1, qty=-1),
    ]
    spark.createDataFrame(second, LINE_EVENT_SCHEMA).coalesce(1).write.parquet(f"{source}/part=2")
    live_feed.ingest_line_events(spark, source, store)
    assert found() == {"INV2": want["INV2"]}


def test_redeliveries_keep_the_earliest_arrival(spark, workdir):
    # Made-up feed: event 1 is redelivered in the next file, event 2 twice in
    # one file, event 3 arrives ten days late, event 4 is a guest line.
    first = [
        _event(1, "2024-10-01 10:00:05"),
        _event(2, "2024-10-01 10:30:00"),
        _event(2, "2024-10-01 10:00:07"),
        _event(4, "2024-10-01 11:00:00", customer=None, qty=3),
    ]
    second = [
        _event(1, "2024-10-01 11:30:00"),
        _event(3, "2024-10-11 09:00:00", event_time="2024-09-30 23:59:00"),
    ]
    source, store = f"{workdir}/feed", f"{workdir}/live"
    spark.createDataFrame(first, LINE_EVENT_SCHEMA).coalesce(1).write.parquet(f"{source}/part=1")
    live_feed.ingest_line_events(spark, source, store)
    spark.createDataFrame(second, LINE_EVENT_SCHEMA).coalesce(1).write.parquet(f"{source}/part=2")
    live_feed.ingest_line_events(spark, source, store)
    live_feed.ingest_line_events(spark, source, store)

    lines = {r.event_id: r for r in live_feed.live_lines(spark, store).collect()}
    assert sorted(lines) == [1, 2, 3, 4]
    assert lines[1].arrival_time == dt.datetime(2024, 10, 1, 10, 0, 5)
    assert lines[2].arrival_time == dt.datetime(2024, 10, 1, 10, 0, 7)
    monthly = {r.ym: (r.active_customers, r.revenue) for r in live_feed.live_monthly_activity(spark, store).collect()}
    assert monthly == {"2024-09": (1, Decimal("2.50")), "2024-10": (1, Decimal("12.50"))}
    kpi = live_feed.live_kpi_summary(spark, store).first()
    assert (kpi.total_customers, kpi.total_orders, kpi.total_revenue) == (1, 4, Decimal("15.00"))


def test_copies_may_come_years_late_and_out_of_order(spark, workdir):
    # Made-up deliveries: the first one to arrive is read last.
    store = f"{workdir}/live"
    arrivals = ["2024-10-09 10:00:00", "2025-11-05 10:00:00", "2024-10-01 10:00:05"]
    for i, arrival in enumerate(arrivals):
        live_feed.process_batch(spark.createDataFrame([_event(1, arrival)], LINE_EVENT_SCHEMA), i, store)
    assert [r.arrival_time for r in live_feed.live_lines(spark, store).collect()] == [dt.datetime(2024, 10, 1, 10, 0, 5)]
    assert live_feed.live_kpi_summary(spark, store).first().total_revenue == Decimal("2.50")


def test_replayed_batch_changes_nothing(spark, workdir):
    store = f"{workdir}/live"
    batch = spark.createDataFrame([_event(9, "2024-10-02 08:00:00")], LINE_EVENT_SCHEMA)
    live_feed.process_batch(batch, 0, store)
    live_feed.process_batch(batch, 0, store)
    assert live_feed.live_lines(spark, store).count() == 1
    assert live_feed.live_kpi_summary(spark, store).first().total_revenue == Decimal("2.50")


def test_feed_split_in_files_matches_reference(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    events = read_line_events(spark, tables)
    source, store = f"{workdir}/feed", f"{workdir}/live"
    # Three deliveries in arrival order, each its own file.
    bounds = events.agg(F.percentile_approx("arrival_time", [1 / 3, 2 / 3])).first()[0]
    parts = [
        events.filter(F.col("arrival_time") < bounds[0]),
        events.filter((F.col("arrival_time") >= bounds[0]) & (F.col("arrival_time") < bounds[1])),
        events.filter(F.col("arrival_time") >= bounds[1]),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{source}/part={i}")
    live_feed.ingest_line_events(spark, source, store, max_files_per_trigger=1)

    con = duck_connection(tables)
    checks = [
        (live_feed.live_lines(spark, store), live_feed.INGEST_LINE_EVENTS_SQL),
        (live_feed.live_monthly_activity(spark, store), live_feed.LIVE_MONTHLY_ACTIVITY_SQL),
        (live_feed.live_churn_status(spark, store), live_feed.LIVE_CHURN_STATUS_SQL),
        (live_feed.live_kpi_summary(spark, store), live_feed.LIVE_KPI_SUMMARY_SQL),
        (live_feed.live_winbacks(spark, store, read_order_lines(spark, tables)), live_feed.LIVE_WINBACKS_SQL),
    ]
    for df, sql in checks:
        got, want = spark_rows(df), duck_rows(con, sql)
        assert same_rows(got, want), diff_rows(got, want)


def test_streamed_staging_resumes(spark, data_root, workdir):
    lines = read_order_lines(spark, f"{data_root}/sf0.001")
    landing, staged, ckpt = f"{workdir}/landing", f"{workdir}/staged", f"{workdir}/ckpt"
    load_date = F.to_date("ingested_at")
    cut = lines.agg(F.percentile_approx(load_date.cast("timestamp"), 0.5)).first()[0].date()
    lines.filter(load_date <= F.lit(cut)).coalesce(1).write.parquet(f"{landing}/load=1")
    staging.stream_order_lines(spark, landing, staged, ckpt, max_files_per_trigger=1)
    lines.filter(load_date > F.lit(cut)).coalesce(1).write.parquet(f"{landing}/load=2")
    staging.stream_order_lines(spark, landing, staged, ckpt, max_files_per_trigger=1)
    staging.stream_order_lines(spark, landing, staged, ckpt, max_files_per_trigger=1)

    got = spark_rows(staging.read_streamed_lines(spark, staged))
    want = spark_rows(amounts.recompute_total_amount(lines))
    assert same_rows(got, want), diff_rows(got, want)


def test_mart_equals_the_full_one_after_each_load(spark, data_root, workdir):
    lines = read_order_lines(spark, f"{data_root}/sf0.001")
    store = f"{workdir}/mart"
    day = dt.datetime(2024, 3, 5)
    times = [r[0] for r in lines.filter(F.col("ingested_at") >= day).select("ingested_at").distinct().orderBy("ingested_at").take(9)]
    # The first two loads end on one day.
    for through in (times[0], times[1], times[8], None, None):
        got = spark_rows(mart_refresh.refresh_customer_mart(lines, store, through=through))
        loaded = lines if through is None else lines.filter(F.col("ingested_at") <= through)
        want = spark_rows(rfm.customer_mart(loaded))
        assert same_rows(got, want), diff_rows(got, want)


def _in_files(df, path, n):
    df.repartition(n).write.mode("append").parquet(path)


def test_jobs_read_tables_of_one_or_many_files(spark, data_root, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "shared_dir", lambda spark, *parts: "/".join([workdir, *parts]))
    small = f"{data_root}/sf0.001"
    con = duck_connection(small)
    wanted = {
        jobs.load_order_lines_incremental: amounts.RECOMPUTE_TOTAL_AMOUNT_SQL,
        jobs.ingest_line_events: live_feed.INGEST_LINE_EVENTS_SQL,
        jobs.live_monthly_activity: live_feed.LIVE_MONTHLY_ACTIVITY_SQL,
        jobs.live_churn_status: live_feed.LIVE_CHURN_STATUS_SQL,
        jobs.live_kpi_summary: live_feed.LIVE_KPI_SUMMARY_SQL,
    }
    folder = f"{workdir}/many"
    # Two thirds of the rows come first, the rest in files of their own later on.
    late = F.col("stock_code") < "22000"
    for table, read in (("order_lines", read_order_lines), ("line_events", read_line_events)):
        _in_files(read(spark, small).filter(~late), f"{folder}/{table}.parquet", 2)
    for job in wanted:
        assert job(spark, folder).count() > 0
    for table, read in (("order_lines", read_order_lines), ("line_events", read_line_events)):
        _in_files(read(spark, small).filter(late), f"{folder}/{table}.parquet/more", 1)
    for tables in (small, folder):
        for job, sql in wanted.items():
            got, want = spark_rows(job(spark, tables)), duck_rows(con, sql)
            assert same_rows(got, want), (job.__name__, tables, diff_rows(got, want))


def test_rows_added_to_a_known_file_are_read(spark, data_root, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "shared_dir", lambda spark, *parts: "/".join([workdir, *parts]))
    tables = f"{workdir}/grows"
    os.makedirs(tables)
    for n in (100, 300):
        for name in ("order_lines", "line_events"):
            rows = pq.read_table(f"{data_root}/sf0.001/{name}.parquet").slice(0, n)
            pq.write_table(rows, f"{tables}/{name}.parquet")
            os.utime(f"{tables}/{name}.parquet", (n, n))
        for _ in range(2):
            assert jobs.load_order_lines_incremental(spark, tables).count() == n
            want = duck_rows(duck_connection(tables, ('order_lines', 'line_events')), live_feed.LIVE_KPI_SUMMARY_SQL)
            assert spark_rows(jobs.live_kpi_summary(spark, tables)) == want


def test_a_feed_without_files_is_an_error(spark, workdir):
    with pytest.raises(AnalysisException):
        live_feed.ingest_line_events(spark, f"{workdir}/nothing", f"{workdir}/live")


def test_dashboard_tables_open_by_name(spark, data_root, workdir):
    lines = read_order_lines(spark, f"{data_root}/sf0.001")
    for part in (lines.filter("customer_id % 2 = 0"), lines):
        sizes = {r.view_name: r.row_count for r in publish.publish_dashboard_views(part, f"{workdir}/dashboard").collect()}
    assert len(sizes) == 12
    for name, build in publish.DASHBOARD_VIEWS.items():
        got, want = spark_rows(spark.table(name)), spark_rows(build(lines))
        assert len(got) == sizes[name] and same_rows(got, want), name
