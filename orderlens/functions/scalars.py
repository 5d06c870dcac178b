"""Attach whole-input figures (totals, the anchor date, cut points) to rows.

The figures come from a global aggregate, which has exactly one row by
construction: each map task folds its rows into one partial row and a single
reducer merges those. That row is broadcast and appended to every row of the
outer frame, so the output has exactly as many rows as the input, keeps the
input's partitioning, and needs no shuffle of the outer side.

A scalar subquery would state the same thing, but Spark plans it as a separate
query: when the figures derive from the same rollup as the outer rows (a share
of a total, say) its executed plan computes the rollup a second time, and the
outer query waits for it. Broadcasting inside one plan keeps a single plan in
which adaptive execution can reuse the shared exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Append the columns of ``row``, a global aggregate of one row, to every row of ``df``."""
    return df.crossJoin(F.broadcast(row))
