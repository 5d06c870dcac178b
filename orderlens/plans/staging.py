"""Stage order lines: the base table that every analysis reads.

Three ways in: the nightly staging table (amounts recomputed), the monthly CSV
exports (parsed and validated, failures quarantined) and a streaming append of
nightly load files that resumes after a stop without losing or repeating rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.functions.money import line_amount
from orderlens.operators.amounts import recompute_total_amount
from orderlens.plans.saved import read_batches, save_batch, save_table
from orderlens.schema import LINE_AMOUNT_TYPE, ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA, TOTAL_AMOUNT
from orderlens.sources.exports import accepted_lines, parse_export_rows, rejected_lines
from orderlens.streaming.file_feed import FILE_COLUMNS, FILE_SCHEMA, new_files, rewritten_files

STREAMED_SCHEMA = T.StructType([*ORDER_LINE_SCHEMA.fields, *FILE_SCHEMA.fields])


def stage_order_lines(lines: DataFrame, table: str) -> DataFrame:
    """Write the lines with recomputed amounts to ``table``.

    Every row is kept, repeats included; a rerun replaces the table.
    Returns the staged table as written.
    """
    return save_table(recompute_total_amount(lines), table)


def load_order_exports(rows: DataFrame, staged_table: str, quarantine_table: str) -> DataFrame:
    """Parse export lines into the staged table and quarantine the failures.

    Each input line ends in exactly one of the two tables; the quarantine
    keeps ``source_file, line_no`` and the reason. A rerun over the same files
    replaces both tables. Returns the accepted lines as written.
    """
    parsed = parse_export_rows(rows)
    save_table(rejected_lines(parsed), quarantine_table)
    return save_table(accepted_lines(parsed), staged_table)


def stream_order_lines(
    spark: SparkSession,
    source: str,
    staged: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every order line that appears in the files under ``source`` to ``staged``.

    A Structured Streaming job appends new files; its progress lies in ``checkpoint``
    and each micro-batch is one partition, so a stopped job goes on with no lost or
    repeated rows. Of files that were rewritten since, the rows not yet staged from them
    are appended. Late lines are appended like any other. Runs until the files present
    now are processed (``availableNow``).
    """
    known = read_batches(spark, staged, STREAMED_SCHEMA)
    changed = amounts_recomputed(rewritten_files(spark, source, ORDER_LINE_SCHEMA, known.select(*FILE_COLUMNS)))
    compared = [*ORDER_LINE_COLUMNS, "source_file"]
    earlier = known.join(changed.select("source_file").distinct(), "source_file", "left_semi")
    more = changed.select(*compared).exceptAll(earlier.select(*compared))
    if not changed.isEmpty():
        times = changed.select(*FILE_COLUMNS).distinct()
        save_batch(more.join(times, "source_file").select(*STREAMED_SCHEMA.names), staged, f"rewritten-{uuid.uuid4().hex}")

    lines = new_files(spark, source, ORDER_LINE_SCHEMA, max_files_per_trigger)
    query = (
        amounts_recomputed(lines)
        .writeStream.foreachBatch(lambda batch, batch_id: save_batch(batch, staged, f"{batch_id:012d}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def amounts_recomputed(lines: DataFrame) -> DataFrame:
    """``lines``, with any further columns, and ``total_amount`` as quantity × unit price."""
    return lines.withColumn(TOTAL_AMOUNT, line_amount().cast(LINE_AMOUNT_TYPE))


def read_streamed_lines(spark: SparkSession, staged: str) -> DataFrame:
    """The lines that the streaming append has written."""
    return read_batches(spark, staged, STREAMED_SCHEMA).select(*ORDER_LINE_COLUMNS)
