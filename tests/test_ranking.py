"""Distributed positions, tiles and ranks agree with Spark's single-task windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators.ranking import tile_of, with_position, with_rank, with_tiles


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(7)
    rows = []
    for i in range(500):
        value = rng.choice([None, 0, 1, 1, 2, 3, 5, 8, rng.randint(0, 40)])
        group = rng.choice([None, "big", "big", "big", "small", "tiny"])
        rows.append((i if i % 97 else None, group, value))
    # An id of NULL once: ties must still break the same way each run.
    rows = [r for r in rows if r[0] is not None] + [(None, "big", 3)]
    return spark.createDataFrame(rows, "id long, grp string, value long").repartition(5)


def _collect(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_positions_match_row_number(scores):
    order = [F.col("value").desc_nulls_last(), F.col("id").asc_nulls_first()]
    a = with_position(scores, order, "pos", method="range")
    b = with_position(scores, order, "pos", method="window")
    assert _collect(a, "id", "pos") == _collect(b, "id", "pos")


def test_grouped_positions_match(scores):
    order = [F.col("value").asc_nulls_first(), F.col("id").asc_nulls_first()]
    a = with_position(scores, order, "pos", group="grp", method="range")
    b = with_position(scores, order, "pos", group="grp", method="window")
    assert _collect(a, "grp", "id", "pos") == _collect(b, "grp", "id", "pos")


def test_tiles_match_ntile(scores):
    spec = [
        ("t_desc", [F.col("value").desc_nulls_last(), F.col("id").asc_nulls_first()]),
        ("t_asc", [F.col("value").asc_nulls_first(), F.col("id").asc_nulls_first()]),
    ]
    a = with_tiles(scores, spec, tiles=5, method="range")
    b = with_tiles(scores, spec, tiles=5, method="window")
    assert _collect(a, "id", "t_desc", "t_asc") == _collect(b, "id", "t_desc", "t_asc")


def test_rank_matches_sql_rank(scores):
    a = with_rank(scores, "grp", "value", "id", "rk", method="range")
    b = with_rank(scores, "grp", "value", "id", "rk", method="window")
    assert _collect(a, "grp", "id", "rk") == _collect(b, "grp", "id", "rk")


@pytest.mark.parametrize(
    "n,expected",
    [(3, [1, 2, 3]), (7, [1, 1, 2, 2, 3, 4, 5]), (10, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5])],
)
def test_uneven_tiles(spark, n, expected):
    df = spark.range(1, n + 1).select(F.col("id").alias("pos"), F.lit(n).alias("n"))
    got = [r[0] for r in df.select(tile_of(F.col("pos"), F.col("n"), 5)).orderBy("pos").collect()]
    assert got == expected


def test_all_tied_values_split_by_key(spark):
    df = spark.range(6).select(F.col("id"), F.lit(1).alias("v"))
    out = with_tiles(df, [("t", [F.col("v").asc(), F.col("id").asc()])], tiles=5)
    assert [r.t for r in out.orderBy("id").collect()] == [1, 1, 2, 3, 4, 5]


def test_range_plan_has_no_single_partition_window(scores):
    order = [F.col("value").asc_nulls_first(), F.col("id").asc_nulls_first()]
    positioned = with_position(scores, order, "pos")
    positioned.collect()
    plan = positioned._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The only window runs over the per-partition row counts, never over rows.
    assert windows and all("_rk_n" in line for line in windows)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
