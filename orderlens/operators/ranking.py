"""Exact positions, tiles and ranks over a global order, computed in parallel.

Spark's ``ntile``, ``row_number`` and ``rank`` windows without a partition key
move every row to a single task, and a partition key that holds a third of the
rows (one big country) does nearly the same. Scores over all customers would
then be limited by one executor. Here the rows are range-partitioned on the
sort key instead:

1. ``repartitionByRange`` on the full sort key (which ends in a unique key, so
   ties cannot pile up in one partition) and sort within each partition;
2. tag each row with its partition and its index inside the partition, then
   ``checkpoint``: range bounds come from sampling, so every later step must
   see the same assignment, also when an executor is lost and tasks rerun;
3. count the rows of each partition (a frame of at most one row per
   partition and group) and turn the counts into running offsets;
4. a row's position is its partition's offset plus its index.

``ntile`` and ``rank`` then follow from the position arithmetically.
The ``method="window"`` option keeps the single-task built-in windows, which
suit inputs known to be small and serve as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.scalars import with_one_row

_PART = "_rk_part"
_SEQ = "_rk_seq"
_GROUP = "_rk_group"
METHODS = ("range", "window")


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the session's checkpoint directory."""
    from orderlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    group: str | None = None,
    method: str = "range",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``group``.

    ``order`` must be a total order (end it with a unique key) so that the
    positions are repeatable. ``group`` values are compared NULL-safely.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")
    if method == "window":
        w = Window.partitionBy(group) if group else Window.partitionBy()
        return df.withColumn(name, F.row_number().over(w.orderBy(*order)))

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ([F.col(group).asc_nulls_first()] if group else []) + list(order)
    # Sampling the range bounds and shuffling both read the input; keep it
    # for the two passes. It is deterministic, so a lost block is recomputed.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = source.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        tagged = _checkpoint(
            ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
                _SEQ, F.monotonically_increasing_id()
            )
        )
    finally:
        source.unpersist()

    # At most one row per partition and group: partitions hold contiguous key
    # ranges, so there are fewer than partitions + groups such rows.
    group_cols = [F.col(group).alias(_GROUP)] if group else []
    counts = tagged.groupBy(*group_cols, F.col(_PART)).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min(_SEQ).alias("_rk_first")
    )
    before = Window.partitionBy(*([_GROUP] if group else [])).orderBy(_PART)
    offsets = counts.withColumn(
        "_rk_offset",
        F.coalesce(
            F.sum("_rk_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("_rk_n")

    if group:
        cond = (tagged[_PART] == offsets[_PART]) & tagged[group].eqNullSafe(offsets[_GROUP])
        joined = tagged.join(offsets, cond, "inner").drop(offsets[_PART]).drop(_GROUP)
    else:
        # One row per partition: a bound that does not grow with the data.
        joined = tagged.join(F.broadcast(offsets), _PART, "inner")
    return joined.withColumn(
        name, (F.col("_rk_offset") + F.col(_SEQ) - F.col("_rk_first") + 1).cast("int")
    ).drop(_PART, _SEQ, "_rk_first", "_rk_offset")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based ``position`` among ``total`` rows.

    Tiles are consecutive, their sizes differ by at most one and the larger
    ones come first: with ``q = total div tiles`` and ``r = total mod tiles``
    the first ``r`` tiles hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    in_big = F.floor((position - 1) / (q + 1)) + 1
    in_small = r + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")


def with_tiles(
    df: DataFrame,
    scores: Sequence[tuple[str, Sequence[Column]]],
    tiles: int = 5,
    method: str = "range",
    group: str | None = None,
) -> DataFrame:
    """Add one ``ntile(tiles)`` column per ``(name, order)`` in ``scores``.

    Every order must be total. With ``group``, tiles are taken within each
    group (one scoring per snapshot month, say). Each positioning step reads
    the checkpoint of the previous one, so an expensive input plan runs once.
    """
    if method == "window":
        w = Window.partitionBy(group) if group else Window.partitionBy()
        out = df
        for name, order in scores:
            out = out.withColumn(name, F.ntile(tiles).over(w.orderBy(*order)))
        return out

    out = df
    for name, order in scores:
        out = with_position(out, order, f"_pos_{name}", group=group, method=method)
    if group:
        total = out.groupBy(F.col(group).alias("_tile_g")).agg(
            F.count(F.lit(1)).alias("_tile_total")
        )
        out = out.join(total, out[group].eqNullSafe(total["_tile_g"]), "inner").drop("_tile_g")
    else:
        total = out.agg(F.count(F.lit(1)).alias("_tile_total"))
        out = with_one_row(out, total)
    for name, _ in scores:
        out = out.withColumn(name, tile_of(F.col(f"_pos_{name}"), F.col("_tile_total"), tiles))
    return out.drop("_tile_total", *[f"_pos_{name}" for name, _ in scores])


def with_rank(
    df: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    name: str,
    method: str = "range",
) -> DataFrame:
    """Add ``name``: SQL ``RANK()`` within ``group`` by ``value`` descending.

    Equal values share a rank and leave a gap; NULL values rank below all
    others and tie with each other. ``tiebreak`` is a column that makes
    ``(group, value, tiebreak)`` unique; it fixes positions, not ranks.
    """
    order = [F.col(value).desc_nulls_last(), F.col(tiebreak).asc_nulls_first()]
    if method == "window":
        w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(name, F.rank().over(w))
    positioned = with_position(df, order, "_rk_pos", group=group, method=method)
    # A tie group's rank is its first position; ties are few per value, and a
    # hot value is one aggregated row joined back, which adaptive skew
    # handling splits if it is large.
    starts = positioned.groupBy(
        F.col(group).alias("_rk_g"), F.col(value).alias("_rk_v")
    ).agg(F.min("_rk_pos").alias(name))
    cond = positioned[group].eqNullSafe(starts["_rk_g"]) & positioned[value].eqNullSafe(
        starts["_rk_v"]
    )
    return positioned.join(starts, cond, "inner").drop("_rk_g", "_rk_v", "_rk_pos")
