"""Hard negatives for anchors, searched exactly through an inverted multi-index.

Each half of the vectors has a codebook of its own, and a pair of codewords forms a cell.
An anchor's inner product with a cell's rows is at most the sum of two bounds, one per half:
its product with the codeword plus its length times the codeword's radius. A heap walks the
two sorted lists of bounds and so visits cells from the highest sum down. It stops once every
wanted window of scores is certified: full of rows that no unvisited cell can beat, or wholly
above what is left.

Rows are dealt over shards and anchors over blocks, and each task searches one shard for one
block, so its memory is bounded whatever the number of rows or of equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LOWEST_PCT, HIGHEST_PCT = 30, 90
CODEWORDS = 16
SAMPLE_ROWS = 4096
SHARD_ROWS = 8192
BLOCK_ANCHORS = 8192
_MERGE_ROWS = 1024
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``, the components as floor(``scale`` × x).

    Rows with a null id, label, vector or component, or one that isn't finite, are left
    out. Of rows that share an id, the one with the smallest label and vector stays.
    Further columns of ``vectors`` are ignored.
    """
    whole = lambda x: F.floor(x.cast("double") * scale)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    kept = vectors.where(known & F.coalesce(F.forall("embedding", finite), F.lit(False)))
    row = F.struct("label", F.transform("embedding", whole).alias("parts"))
    one = kept.select(F.col("vec_id").cast("long"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return one.select("vec_id", "row.label", "row.parts")


def fit_codebook(sample: np.ndarray, n: int = CODEWORDS, passes: int = 10) -> np.ndarray:
    """``n`` codewords, or fewer for fewer distinct rows, by k-means from spread-out rows."""
    distinct = np.unique(sample, axis=0)
    words = distinct[np.linspace(0, len(distinct) - 1, min(n, len(distinct))).astype(int)]
    for _ in range(passes):
        nearest = _nearest(sample, words)
        words = np.array([sample[nearest == i].mean(axis=0) if (nearest == i).any() else w for i, w in enumerate(words)])
    return words


def _nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2 * rows @ words.T, axis=1)


@dataclass
class Scores:
    """Which scores are wanted, between ``low`` and ``high``, and the best rows so far."""

    low: float
    high: float
    rows: np.ndarray
    scores: np.ndarray


class MultiIndex:
    """The cells of one shard: rows in the order of their cells, bounds by half."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray, codebooks: list[np.ndarray]):
        self.half = len(codebooks[0][0])
        halves = parts[:, : self.half].astype(float), parts[:, self.half :].astype(float)
        codes = [_nearest(h, words) for h, words in zip(halves, codebooks, strict=True)]
        self.codebooks, self.radii = codebooks, []
        for rows, words, code in zip(halves, codebooks, codes, strict=True):
            radius = np.full(len(words), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(rows - words[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.parts = ids[order], labels[order], parts[order]
        edges = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.edges = edges.tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The bound and the rows of each cell that has rows, highest bound first."""
        lists = []
        for q, words, radii in zip((query[: self.half], query[self.half :]), self.codebooks, self.radii, strict=True):
            bounds = words @ q + np.where(radii < 0, -np.inf, np.linalg.norm(q) * radii)
            order = np.argsort(-bounds)[: np.count_nonzero(radii >= 0)]
            lists.append((bounds[order].tolist(), order.tolist()))
        (a, codes_a), (b, codes_b) = lists
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = codes_a[i] * len(self.codebooks[1]) + codes_b[j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield -bound, self.edges[cell], self.edges[cell + 1]

    def search(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], n: int) -> list[Scores]:
        """For each window of scores the first ``n`` allowed rows; ties go to the smaller id."""
        none = np.array([], np.int64)
        wanted = [Scores(low, high, none, none) for low, high in windows]
        slack = 1 + 1e-9 * float(np.linalg.norm(query.astype(float))) ** 2
        held, n_held, least = [], 0, min(low for low, _ in windows)

        def merge() -> float:
            rows = np.concatenate([np.arange(a, b) for a, b, _ in held])
            scores = np.concatenate([s for *_, s in held])
            for w in wanted:
                fits = allowed[rows] & (scores >= w.low) & (scores <= w.high)
                found = np.concatenate([w.rows, rows[fits]]), np.concatenate([w.scores, scores[fits]])
                first = np.lexsort((self.ids[found[0]], -found[1]))[:n]
                w.rows, w.scores = found[0][first], found[1][first]
                if len(first) == n:
                    w.low = w.scores[-1]
            return min(w.low for w in wanted)

        for bound, start, end in self.cells(query.astype(float)):
            if bound + slack < least:
                break
            held.append((start, end, self.parts[start:end] @ query))
            n_held += end - start
            if n_held >= _MERGE_ROWS:
                least, held, n_held = merge(), [], 0
        if held:
            merge()
        return wanted


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The components of all rows, shorter vectors filled with zeros.

    Whole numbers are held as doubles where every product is exact, else as Python's.
    """
    parts = vectors.combine_chunks()
    lengths = np.diff(parts.offsets.to_numpy())
    values = parts.flatten().to_numpy()
    most = max(int(values.max()), -int(values.min()), 1) if len(values) else 1
    out = np.zeros((len(lengths), width), float if most**2 * width < 1 << 52 else object)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _search_shards(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], width: int, n: int) -> DataFrame:
    """The first ``n`` rows of each shard, for each anchor or for each of its positives.

    An anchor without the list ``positives`` gets rows of its own label, else of others.
    """

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {name.split()[0]: [] for name in FOUND.split(", ")}
        if asked.num_rows and held.num_rows:
            vectors, queries = _matrix(held["held_parts"], width), _matrix(asked["parts"], width)
            if queries.dtype != vectors.dtype:
                vectors, queries = vectors.astype(object), queries.astype(object)
            index = MultiIndex(held["held_id"].to_numpy(), held["held_label"].to_numpy(), vectors, codebooks)
            for anchor, label, positives, query in zip(
                asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["positives"].to_pylist(), queries, strict=True
            ):
                if positives is None:
                    allowed, windows = (index.labels == label) & (index.ids != anchor), [(-np.inf, np.inf)]
                else:
                    allowed = index.labels != label
                    scores = [p["score"] for p in positives]
                    windows = [(-(-LOWEST_PCT * s // 100), HIGHEST_PCT * s // 100) for s in scores]
                for at, found in enumerate(index.search(query, allowed, windows, n)):
                    positive = positives[at] if positives else {"vec_id": None, "score": None}
                    out["anchor_id"] += [anchor] * len(found.rows)
                    out["positive_id"] += [positive["vec_id"]] * len(found.rows)
                    out["positive_score"] += [positive["score"]] * len(found.rows)
                    out["vec_id"] += index.ids[found.rows].tolist()
                    out["score"] += map(int, found.scores)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    n_rows, n_anchors = rows.count(), anchors.count()
    shards, blocks = 1 + n_rows // SHARD_ROWS, 1 + n_anchors // BLOCK_ANCHORS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    asked = anchors.withColumn("block", part("vec_id", blocks)).withColumn("shard", every(shards))
    # New names keep the columns apart from those of the anchors, which come from the same rows.
    held = rows.toDF("held_id", "held_label", "held_parts")
    held = held.withColumn("shard", part("held_id", shards)).withColumn("block", every(blocks))
    keys = ["block", "shard"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, FOUND)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES
) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives that are safe.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; :func:`whole_vectors` says which
    rows take part. A row's score is its inner product with the anchor in whole numbers, which
    must fit 64 bits; higher scores come first, ties by smaller id. Positives are the anchor's
    first other rows of its label. Negatives have another label and 30 to 90 % of the positive's
    score, above which they are likely to be unmarked positives. Vectors of unequal length count
    as filled up with zeros. An anchor without positives, or a positive without negatives, has no
    rows. The codebooks are fitted on the :data:`SAMPLE_ROWS` rows with the smallest hashed ids;
    they decide how much is searched, not what is found.
    """
    rows = stored(whole_vectors(vectors))
    width = max(2, rows.agg(F.max(F.size("parts"))).first()[0] or 2)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("parts").toArrow()
    sample = _matrix(sample["parts"], width).astype(float) if sample.num_rows else np.zeros((1, width))
    codebooks = [fit_codebook(half) for half in (sample[:, : width // 2], sample[:, width // 2 :])]

    anchors = rows.where(is_anchor)
    pair = "array<struct<vec_id:long,score:long>>"
    near = _search_shards(rows, anchors.withColumn("positives", F.lit(None).cast(pair)), codebooks, width, n_positives)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= n_positives)
    positives = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))

    found = _search_shards(rows, stored(anchors.join(positives, "vec_id")), codebooks, width, n_negatives)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n_negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
