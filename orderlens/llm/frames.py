"""Small helpers shared by the text operators."""

from __future__ import annotations

from itertools import combinations
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import table_path

HOT_KEY_PARTS = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name``, a file or a folder of files."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, as a compressed Parquet table, which takes far less room for many short rows.

    The table replaces the shuffle files behind it, so Spark removes those at once.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{uuid4()}"
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def join_split(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """Inner join of ``many`` rows with ``one`` row per key, without a task that holds a hot key.

    ``one`` has ``n``, how many of the rows bear its key. Keys with over a thousandth of
    all rows, of which there are fewer than a thousand, are dealt over several parts.
    """
    least = (one.agg(F.sum("n")).first()[0] or 0) / 1000
    is_hot = F.col("n") > least
    hot = one.where(is_hot).select(key, F.lit(HOT_KEY_PARTS).alias("parts"))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in many.columns]), F.coalesce("parts", F.lit(1)))
    dealt = many.join(F.broadcast(hot), key, "left").withColumn("part", part.cast("int")).drop("parts")
    last = F.when(is_hot, HOT_KEY_PARTS - 1).otherwise(0)
    copies = one.select(*one.drop("n").columns, F.explode(F.sequence(F.lit(0), last)).alias("part"))
    return dealt.join(copies, [key, "part"]).drop("part")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def signed(value: int) -> int:
    """An unsigned 64-bit number as the signed one with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def block_masks(widths: list[int], chosen: int) -> list[int]:
    """Signed 64-bit masks that each cover ``chosen`` of the blocks of bits."""
    blocks, at = [], 0
    for width in widths:
        blocks.append(((1 << width) - 1) << at)
        at += width
    return [signed(sum(c)) for c in combinations(blocks, chosen)]


def block_keys(value: Column, masks: list[int]) -> Column:
    """An array of (table, key) structs: ``value`` under every mask."""
    return F.array(
        *[
            F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(masks)
        ]
    )


def hex64(value: Column) -> Column:
    """A 64-bit number as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
