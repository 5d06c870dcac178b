"""Parsing rules of the CSV export lines.

The lines below are made up for the test, including deliberately broken
dates, prices, quantities and a copy of the header line.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.schema import EXPORT_ROW_SCHEMA
import pytest

from orderlens.plans import jobs
from orderlens.sources import exports
from orderlens.sources.exports import (
    accepted_lines,
    export_quarantine_reasons,
    export_validation_summary,
    parse_export_rows,
    rejected_lines,
)
from tests.compare import diff_rows, duck_connection, duck_rows, same_rows, spark_rows

LINES = [
    # (line_no, invoice_no, quantity, invoice_date, unit_price, customer_id)
    (2, "536365", "6", "12/1/2022 8:26", "2.55", "17850.0"),
    (3, "536365", "6.0", "2022-12-01 08:26:00", " 3,39", "17850"),
    (4, "536366", "2", "01.12.2022 08:28", "1.85", ""),
    (5, "536366", "2", "01.12.2022 08:28", "1.85", "nan"),
    (6, "536367", "x", "12/1/2022 8:34", "1.69", "13047"),
    (7, "536367", "", "12/1/2022 8:34", "1.69", "13047"),
    (8, "536368", "3", "31/02/2024 25:61", "4.25", "13047"),
    (9, "536368", "3", "n/a", "4.25", "13047"),
    (10, "536369", "3", "2/30/2023 1:00", "4.25", "13047"),
    (11, "536370", "3", "12/1/2022 8:45", "abc", "13047"),
    (12, "536370", "3", "12/1/2022 8:45", "", "13047"),
    (13, "536370", "3", "12/1/2022 8:45", "1.234", "13047"),
    (14, "InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"),
    (15, "C536371", "-1", " 12/2/2022 9:00 ", "-4.65", "12345.0"),
    (16, "536372", "1", "12/2/2022 9:01", "0.00", "12x"),
]


def _rows(spark):
    data = [
        ("orders_202212_b000.csv", n, inv, "85123A", "  WHITE MUG ", q, d, p, c, "United Kingdom")
        for n, inv, q, d, p, c in LINES
    ]
    return spark.createDataFrame(data, EXPORT_ROW_SCHEMA)


def test_accepted_lines_are_typed(spark):
    got = {r.line_no: r for r in accepted_lines(parse_export_rows(_rows(spark))).collect()}
    assert sorted(got) == [2, 3, 4, 5, 15]
    assert got[2].invoice_date == dt.datetime(2022, 12, 1, 8, 26)
    assert got[3].unit_price == Decimal("3.39") and got[3].quantity == 6
    assert got[3].customer_id == 17850
    assert got[4].customer_id is None and got[5].customer_id is None
    assert got[15].total_amount == Decimal("4.65")
    assert got[2].description == "  WHITE MUG "


def test_every_line_lands_in_exactly_one_table(spark):
    parsed = parse_export_rows(_rows(spark))
    ok = {r.line_no for r in accepted_lines(parsed).collect()}
    bad = {r.line_no: r.reject_reason for r in rejected_lines(parsed).collect()}
    assert ok.isdisjoint(bad) and ok | set(bad) == {n for n, *_ in LINES}
    assert bad[8] == "invoice_date" and bad[10] == "invoice_date" and bad[14] == "invoice_date"
    assert bad[6] == "quantity" and bad[11] == "unit_price" and bad[13] == "unit_price"
    assert bad[16] == "customer_id"


def test_summary_counts(spark):
    row = export_validation_summary(_rows(spark)).first()
    assert (row.lines, row.accepted, row.rejected) == (15, 5, 10)


def test_quarantine_reasons_count_each_rejected_line_once(spark):
    got = {(r.reject_reason, r.rejected_lines) for r in export_quarantine_reasons(_rows(spark)).collect()}
    assert got == {("invoice_date", 4), ("quantity", 2), ("unit_price", 3), ("customer_id", 1)}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("export_validation_summary", exports.EXPORT_VALIDATION_SUMMARY_SQL),
        ("export_quarantine_reasons", exports.EXPORT_QUARANTINE_REASONS_SQL),
    ],
)
def test_export_summaries_match_reference_sql(spark, data_root, table_set, name, sql):
    tables = f"{data_root}/{table_set}"
    got = spark_rows(getattr(jobs, name)(spark, tables))
    want = duck_rows(duck_connection(tables), sql)
    assert same_rows(got, want), diff_rows(got, want)
