"""Scans of the three raw inputs, mapped to their declared schemas.

Only the columns of the schema are selected, so Parquet scans read no other
column, and filters that callers add are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import (
    EXPORT_ROW_SCHEMA,
    INGESTED_AT,
    LINE_EVENT_SCHEMA,
    ORDER_LINE_SCHEMA,
    STOCK_CODE,
    TOTAL_AMOUNT,
)

# Few analyses read these, so tables without them are accepted and get NULLs.
OPTIONAL_COLUMNS = (STOCK_CODE, TOTAL_AMOUNT, INGESTED_AT)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    missing = [name for name in schema.names if name not in df.columns]
    needed = [name for name in missing if name not in OPTIONAL_COLUMNS]
    if needed:
        raise ValueError(f"missing columns: {', '.join(needed)}; there are {', '.join(df.columns)}")
    return df.select(
        *[
            (F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def conform_order_lines(df: DataFrame) -> DataFrame:
    """Map any frame with order-line columns to the order-line schema."""
    return _conform(df, ORDER_LINE_SCHEMA)


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType, options) -> DataFrame:
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("csv", "json"):
        reader = reader.schema(schema)
    return _conform(reader.load(path), schema)


def read_order_lines(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Scan the ``order_lines`` table of ``tables_dir``."""
    return _read(spark, table_path(tables_dir, "order_lines"), fmt, ORDER_LINE_SCHEMA, options)


def read_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the ``export_rows`` table: raw text lines of the CSV exports."""
    return _read(spark, table_path(tables_dir, "export_rows"), "parquet", EXPORT_ROW_SCHEMA, None)


def read_line_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the ``line_events`` table: the live order-line feed."""
    return _read(spark, table_path(tables_dir, "line_events"), "parquet", LINE_EVENT_SCHEMA, None)
