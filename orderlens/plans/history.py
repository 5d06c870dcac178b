"""One order history from the nightly loads, the file exports and the live feed.

The three sources overlap: a line can stand in all of them, and each may deliver it again.
Lines are the same if all their content is the same, so the history holds every content once
and counts how often each source delivered it. Lines that lack what every analysis needs go
to a quarantine table with their source and the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount
from orderlens.operators.sqltext import AMOUNT
from orderlens.plans.saved import save_table
from orderlens.schema import (
    COUNTRY,
    CUSTOMER_ID,
    DESCRIPTION,
    EXPORT_ROW_SCHEMA,
    INVOICE_DATE,
    INVOICE_NO,
    LINE_AMOUNT_TYPE,
    LINE_EVENT_SCHEMA,
    ORDER_LINE_SCHEMA,
    QUANTITY,
    STOCK_CODE,
    TOTAL_AMOUNT,
    UNIT_PRICE,
)
from orderlens.sources.exports import LOAD_ORDER_EXPORTS_SQL, parse_export_rows

CONTENT = (INVOICE_NO, STOCK_CODE, DESCRIPTION, QUANTITY, INVOICE_DATE, UNIT_PRICE, CUSTOMER_ID, COUNTRY)
NEEDED = (INVOICE_NO, QUANTITY, INVOICE_DATE, UNIT_PRICE)
# Source table -> the column that counts its lines.
SOURCES = {"order_lines": "load_lines", "export_rows": "export_lines", "line_events": "feed_lines"}


def require_columns(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Stop with an error that names the columns which ``table`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} has no column {', '.join(missing)}")


def source_lines(loads: DataFrame, exports: DataFrame, feed: DataFrame) -> DataFrame:
    """The lines of all three sources with ``source_table``, ``reason`` and ``original``.

    ``reason`` says why a line can't be used and is NULL for a good one; ``original`` then
    holds the row as it was delivered, as JSON.
    """
    require_columns(loads, "order_lines", CONTENT)
    require_columns(exports, "export_rows", EXPORT_ROW_SCHEMA.names)
    require_columns(feed, "line_events", [c for c in LINE_EVENT_SCHEMA.names if c != "arrival_time"])
    as_json = lambda df: F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    # Rejected export lines have lost the text that didn't parse, so theirs is kept aside.
    parsed = parse_export_rows(exports.select("*", as_json(exports).alias("original")), keep=["original"])
    typed = {
        "order_lines": loads.select("*", as_json(loads).alias("original")),
        "export_rows": parsed,
        "line_events": feed.select("*", F.col("event_time").alias(INVOICE_DATE), as_json(feed).alias("original")),
    }
    types = {f.name: f.dataType for f in ORDER_LINE_SCHEMA.fields}
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in NEEDED])
    parts = []
    for table, df in typed.items():
        reason = F.coalesce(F.concat(F.lit("can't read "), F.col("reject_reason")), missing) if df is parsed else missing
        content = [F.col(c).cast(types[c]).alias(c) for c in CONTENT]
        parts.append(df.select(F.lit(table).alias("source_table"), *content, reason.alias("reason"), "original"))
    return reduce(DataFrame.union, parts)


def order_history(lines: DataFrame) -> DataFrame:
    """Every distinct content among the good ``lines`` once, with its count per source.

    Lines that are delivered many times are counted within each task before they are shuffled.
    """
    counts = [F.count_if(F.col("source_table") == table).alias(name) for table, name in SOURCES.items()]
    whole = lines.where(F.col("reason").isNull()).groupBy(*CONTENT).agg(*counts)
    return whole.select(*CONTENT, line_amount().try_cast(LINE_AMOUNT_TYPE).alias(TOTAL_AMOUNT), *SOURCES.values())


def build_order_history(
    loads: DataFrame, exports: DataFrame, feed: DataFrame, history: str, quarantine: str
) -> DataFrame:
    """Write the order history and the lines left out, and return the history as written.

    ``history`` and ``quarantine`` are the folders of the two tables, which SQL finds as
    ``order_history`` and ``order_history_quarantine``. A rerun replaces both.
    """
    lines = source_lines(loads, exports, feed)
    left_out = lines.where(F.col("reason").isNotNull()).select("source_table", "reason", "original")
    save_table(left_out, quarantine, "order_history_quarantine")
    return save_table(order_history(lines), history, "order_history")


_CONTENT_SQL = ", ".join(CONTENT)

BUILD_ORDER_HISTORY_SQL = f"""
WITH e AS ({LOAD_ORDER_EXPORTS_SQL}),
l AS (
  SELECT {_CONTENT_SQL}, 1 AS a, 0 AS b, 0 AS c FROM order_lines
  UNION ALL SELECT {_CONTENT_SQL}, 0, 1, 0 FROM e
  UNION ALL SELECT {_CONTENT_SQL.replace(INVOICE_DATE, 'event_time')}, 0, 0, 1 FROM line_events)
SELECT {_CONTENT_SQL}, CAST({AMOUNT} AS DECIMAL(18,2)) AS total_amount, CAST(sum(a) AS BIGINT) AS load_lines,
       CAST(sum(b) AS BIGINT) AS export_lines, CAST(sum(c) AS BIGINT) AS feed_lines
FROM l WHERE {' AND '.join(f'{c} IS NOT NULL' for c in NEEDED)} GROUP BY {_CONTENT_SQL}
"""
