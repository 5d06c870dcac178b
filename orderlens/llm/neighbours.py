"""Each document with the one that follows it, for texts that are too long to sort as they are."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAST = -(1 << 63)


def packed(text: Column) -> Column:
    """A string column compressed, which makes it cheaper to move than Spark's own blocks do."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        write = zstandard.ZstdCompressor(level=1).compress
        return pa.array((write(t.as_py()) if t.is_valid else None for t in texts), pa.binary())

    return pack(text.cast("binary"))


def unpacked(data: Column) -> Column:
    """The text of a column made by :func:`packed`."""

    @F.arrow_udf("binary")
    def unpack(parts: pa.Array) -> pa.Array:
        read = zstandard.ZstdDecompressor().decompress
        return pa.array((read(p.as_py()) if p.is_valid else None for p in parts), pa.binary())

    return unpack(data).cast("string")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the struct ``next`` of the following row's ``columns``, by descending ``doc_id``.

    After the last row comes the first. Rows that repeat an id follow each other by the hash of
    ``columns``, null ids come last. Rows are dealt into ranges of ids that end at an id in use.
    The rows of that id are also put behind the range that follows, so each range is worked on
    by itself; there are as many ranges as shuffle partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("rank", F.coalesce("doc_id", F.lit(_LEAST)))
    at = [(i + 1) / parts for i in range(parts)]
    ends = sorted(set(docs.agg(F.percentile_approx("rank", at, 10_000)).first()[0] or [_LEAST]))
    bounds = F.array(*[F.lit(x) for x in ends])
    own = F.size(F.filter(bounds, lambda x: x < F.col("rank")))
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")))
    as_guest = F.array(
        F.struct(F.pmod(own + 1, F.lit(len(ends))).alias("range"), F.lit(True).alias("guest"))
    )
    ends_range = F.array_contains(bounds, F.col("rank"))
    dealt = docs.select("*", F.inline(F.when(ends_range, F.concat(places, as_guest)).otherwise(places)))
    order = Window.partitionBy("range").orderBy("guest", F.desc("rank"), F.xxhash64(*columns))
    following = F.lead(F.struct(*columns)).over(order)
    return dealt.withColumn("next", following).where("not guest").drop("rank", "range", "guest")
