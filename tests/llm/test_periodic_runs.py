"""Repetitive passages against a comparison at every distance."""

from __future__ import annotations

import random

import numpy as np

from orderlens.llm import periodic_runs
from orderlens.llm.periodic_runs import PRIME, block_matches, collapse_runs, find_runs, restore, run_digests, transform


def _plain(words):
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            inside = any(s <= at and at + length <= s + n and period % q == 0 for s, n, q in runs)
            if end > at and length >= max(6, 4 * period) and not inside:
                runs.add((at, length, period))
            at = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _looping_words(rng, size):
    words = []
    while len(words) < size:
        words += rng.choices(range(rng.choice([1, 3, 50])), k=rng.randint(0, 20))
        part = rng.choices(range(4), k=rng.randint(1, 40))
        words += (part * 9)[: rng.randint(1, 9 * len(part))]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = [_looping_words(rng, rng.choice([0, 1, 6, 50, 400])) for _ in range(rng.randint(1, 8))]
        want = [(i, *run) for i, text in enumerate(texts) for run in _plain(text)]
        assert find_runs([np.array(t, int) for t in texts]) == want


def test_long_periods_need_several_windows(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LONGEST", 16)
    texts = [np.tile(np.arange(n), 5) for n in (3, 8, 21, 100)]
    assert find_runs(texts) == [(i, 0, len(t), len(t) // 5) for i, t in enumerate(texts)]


def test_transform_is_exact():
    rng = np.random.default_rng(1)
    for size in (2, 32, 64, 4096):
        x = rng.integers(0, PRIME, (3, size))
        back = restore(transform(x.astype(float)))
        assert ((back.astype(int) - x * size) % PRIME == 0).all()
    starts, distances = block_matches(np.array([5.0, 6, 7, 5, 6, 7, 5, 6, 7, 5, 6, 7]), 2)
    assert set(zip(starts.tolist(), distances.tolist(), strict=True)) == {(0, 3), (4, 3)}


def test_texts_without_their_repetitions(spark):
    rows = [
        (1, "so it was was was was was was\x0bthen it was", 1),
        (1, "so it was was was was was was\x0bthen it was", 1),
        (2, None, 1),
        (3, " \n ", 1),
        (None, "  a b\ta b a b a b c  ", 1),
        (4, "é\x85 " * 50_000, 1),
        (5, "a a a a a", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == [
        ("1", 11, [(2, 6, 1)], "so it was then it was"),
        ("1", 11, [(2, 6, 1)], "so it was then it was"),
        ("2", 0, [], ""),
        ("3", 0, [], ""),
        ("4", 50_000, [(0, 50_000, 1)], "é\x85"),
        ("5", 5, [], "a a a a a"),
        ("None", 9, [(0, 8, 2)], "a b c"),
    ]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert best[None] == (1, 0, 8, 2, 4000) and best[2] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).count() == 0
