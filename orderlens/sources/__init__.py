"""Readers for the raw inputs and the parser of the monthly CSV exports."""

from orderlens.sources.tables import (
    conform_order_lines,
    read_export_rows,
    read_line_events,
    read_order_lines,
    table_path,
)

__all__ = [
    "conform_order_lines",
    "read_export_rows",
    "read_line_events",
    "read_order_lines",
    "table_path",
]
