"""SimHash near-duplicates, found through the bit counts of short segments.

A fingerprint's 64 bits are cut into 32 segments of two bits. The Manhattan
distance between two vectors of segment counts never exceeds the number of
differing bits, so a grid join over the counts finds every near pair; the exact
bit distance then decides.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.components import connected_components
from orderlens.llm.frames import (
    block_keys,
    block_masks,
    hex64,
    join_split,
    read_table,
    signed,
    stored,
    unused_name,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_CHUNK = 1 << 16
_LOW_BITS = 0x5555555555555555


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed number: bits set in over half the shingle hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a string column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits in each two-bit segment, in the segment's place."""
    next_bit = F.shiftrightunsigned(fingerprint, 1)
    one = fingerprint.bitwiseXOR(next_bit).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(next_bit).bitwiseAND(F.lit(_LOW_BITS))
    return one.bitwiseOR(F.shiftleft(both, 1))


def count_distance(a: Column, b: Column) -> Column:
    """Manhattan distance between two packed vectors of segment counts (0 to 2)."""
    odd = a.bitwiseXOR(b)
    low = F.bit_count(odd.bitwiseAND(F.lit(_LOW_BITS)))
    two = odd.bitwiseAND(F.bitwise_not(F.shiftleft(odd, 1)))
    return low + 2 * F.bit_count(two.bitwiseAND(F.lit(signed(_LOW_BITS << 1))))


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one column of distinct numbers. The segments form
    ``max_distance + 3`` blocks: count vectors that near each other agree on three
    blocks at least, and so share a cell in one of the grids over three blocks.
    """
    n = max_distance + 3
    widths = [2 * (32 * (i + 1) // n - 32 * i // n) for i in range(n)]
    points = fingerprints.toDF("fp").withColumn("counts", segment_counts(F.col("fp")))
    cells = points.select(
        "fp", "counts", F.inline(block_keys(F.col("counts"), block_masks(widths, 3)))
    )
    a, b = cells.alias("a"), cells.alias("b")
    near = (
        (F.col("a.table") == F.col("b.table"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (count_distance(F.col("a.counts"), F.col("b.counts")) <= max_distance)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance)
    )
    return a.join(b, near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Key, fingerprint and ``root`` (of the component) of every row of ``docs``."""
    marked = stored(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            simhash_column(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    points = marked.select("fingerprint").distinct()
    nodes = connected_components(near_links(points, max_distance))
    return marked.join(nodes, marked.fingerprint == nodes.node, "left").select(
        marked["*"], F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at
    most ``max_distance`` bits. Null texts count as empty; texts without words have
    fingerprint 0 and link like others. Rows without a ``doc_id`` are kept and get
    the smallest id of their component, null if it has none. Repeated rows give
    repeated results; other columns are ignored. No rows give no rows.
    """
    rows = _grouped(docs, shingle_words, max_distance)
    smallest = stored(rows.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("component_id")))
    return join_split(rows, smallest, "root").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with one row of each component of near duplicates, all columns as they are.

    The row with the smallest ``doc_id`` stays (one without an id only if no row has
    one); where rows repeat that id, the one with the smallest text hash, once.
    """
    same = ["doc_id", "text_hash"]
    rows = _grouped(docs, shingle_words, max_distance).groupBy("root", *same)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *same, "copies"))
    heads = (
        rows.agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("root")
        .agg(first.alias("head"))
        .select("head.*")
    )
    text_hash = unused_name(docs, "text_hash")
    keyed = docs.withColumn(text_hash, F.xxhash64("text")).alias("docs")
    chosen = keyed.join(
        heads.alias("heads"),
        F.col("docs.doc_id").eqNullSafe(F.col("heads.doc_id"))
        & (F.col(f"docs.{text_hash}") == F.col("heads.text_hash")),
    )
    single = chosen.where("heads.copies = 1").select("docs.*")
    repeated = chosen.where("heads.copies > 1").select("docs.*")
    return single.union(repeated.dropDuplicates(["doc_id", text_hash])).drop(text_hash)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")
