"""Document fingerprints by weighted SimHash, and a search for near ones.

The terms of a text are its pairs of neighbouring words. Each distinct pair votes
on all 64 bits with the logarithm of its count, so that no repeated phrase rules a
fingerprint. No corpus statistics enter: a text keeps its fingerprint for good.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.frames import block_keys, block_masks

RADIUS = 3
_CHUNK = 1 << 15


def weighted_simhash(text: bytes | None) -> int:
    """The fingerprint as a signed number; 0 for a text without words.

    Weights are whole sixteenths, whose sums are exact in any order.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    pairs = zip(words, islice(words, 1, None), strict=False)
    terms = Counter(map(b" ".join, pairs)) if len(words) > 1 else Counter(words)
    hashes = np.fromiter(map(xxh64_intdigest, terms), np.uint64, len(terms))
    counts = np.fromiter(terms.values(), np.float64, len(terms))
    weights = np.round(16 * (1 + np.log(counts)))
    votes = np.zeros(64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8), bitorder="little")
        votes += weights[at : at + _CHUNK] @ bits.reshape(-1, 64).astype(np.float64)
    return int(np.packbits(votes * 2 > weights.sum(), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column) -> Column:
    """:func:`weighted_simhash` of a string column; null counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([weighted_simhash(t) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def find_near(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every pair (``query``, ``found``) of fingerprints at most ``radius`` bits apart.

    Both inputs have one column of distinct fingerprints. The bits form
    ``radius + 3`` blocks, of which near fingerprints share at least three, so each
    table is keyed by another choice of three blocks. Equal fingerprints are found too.
    """
    n = radius + 3
    masks = block_masks([64 * (i + 1) // n - 64 * i // n for i in range(n)], 3)
    asked = queries.toDF("query").select("query", F.inline(block_keys(F.col("query"), masks)))
    held = fingerprints.toDF("found").select("found", F.inline(block_keys(F.col("found"), masks)))
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius
    return asked.join(held, ["table", "key"]).where(near).select("query", "found").distinct()


def count_near(docs: DataFrame, is_query: Column, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint of a query row, how many rows of ``docs`` lie within ``radius``.

    ``docs`` has a ``fingerprint`` column. Returns ``fingerprint`` and ``n_near``,
    which counts the query row itself.
    """
    held = docs.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    asked = docs.where(is_query).select("fingerprint").distinct()
    pairs = find_near(asked, held.select("fingerprint"), radius)
    return (
        pairs.join(held, pairs.found == held.fingerprint)
        .groupBy(F.col("query").alias("fingerprint"))
        .agg(F.sum("copies").alias("n_near"))
    )
