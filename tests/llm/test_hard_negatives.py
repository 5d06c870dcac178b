"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import hard_negatives
from orderlens.llm.hard_negatives import MultiIndex, fit_codebook, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, shard int"


def _plain(rows):
    """Every anchor against every row, by sorting."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    width = max((len(r[2]) for r in rows if r[2]), default=0)
    kept = {}
    for vec_id, label, vector in sorted((r[:3] for r in rows if None not in r[:2] and usable(r[2])), reverse=True):
        kept[vec_id] = label, [math.floor(256 * x) for x in vector] + [0] * (width - len(vector))
    found = set()
    for anchor, (label, query) in kept.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), i, kind) for i, (kind, v) in kept.items())
        for p, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            negatives = [x for x in scored if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            found |= {(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(negatives)}
    return found


def _rows(size, scale=1.0):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = []
    for i in range(size):
        vector = centres[i % 4] + rng.normal(size=6) * rng.choice([0.05, 0.5])
        rows.append((i, int(rng.integers(3)), np.float32(vector * scale).tolist(), 0, 0))
    same = rows[0][2]
    rows += [(size + i, i % 3, same, 0, 0) for i in range(60)]
    return rows


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_equals_a_comparison_with_every_row(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = _rows(300, scale)
    rows += [rows[3], (3, None, [1.0], 0, 0), (7, 0, None, 0, 0), (None, 1, [1.0], 0, 0), (1000, 1, [], 0, 0)]
    rows += [(1010, 1, [1.0, None], 0, 0), (1020, 1, [math.nan] * 6, 0, 0), (1030, 1, [math.inf] * 6, 0, 0)]
    rows += [(1040, 2, [2.0 * scale, 1.0], 0, 0), (1040, 1, [3.0, 1.0], 0, 0)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain(rows)


def test_few_or_no_rows(spark):
    rows = [(0, 1, [1.0, 0.0], 0, 0), (1, 1, [1.0, 0.0], 0, 0), (2, 2, [0.5, 0.5], 0, 0)]
    for n, want in ((0, 0), (1, 0), (2, 0), (3, 1)):
        vectors = spark.createDataFrame(rows[:n], SCHEMA)
        assert mine_hard_negatives(vectors, F.col("vec_id") == 0).count() == want


def test_search_stops_before_the_last_cell():
    rng = np.random.default_rng(2)
    parts = np.floor(100 * (rng.normal(size=(8, 8))[rng.integers(8, size=4000)] + 0.1 * rng.normal(size=(4000, 8))))
    ids = np.arange(4000)
    index = MultiIndex(ids, ids % 3, parts, [fit_codebook(parts[:, :4]), fit_codebook(parts[:, 4:])])
    visited = []
    cells = index.cells
    index.cells = lambda query: (visited.append(b - a) or (bound, a, b) for bound, a, b in cells(query))
    (found,) = index.search(parts[0], np.ones(4000, bool), [(-np.inf, np.inf)], 5)
    scores = parts[np.argsort(index.ids)] @ parts[0]
    assert sorted(found.scores) == sorted(scores)[-5:]
    assert sum(visited) < 3000
