"""Repeated strings, pieces, licenses and language-model scores against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm import context_mixing, licenses, pieces, repeats

ALPHABET = "ab é\n"


def _noise(rng, n):
    return "".join(rng.choice(ALPHABET) for _ in range(n))


def _repeat_texts():
    """Made-up texts that share strings just under, at and above the minimum length."""
    rng = random.Random(5)
    shared, long = _noise(rng, 150), _noise(rng, 900)
    exact = "x" * 199
    texts = [_noise(rng, 300) + shared + _noise(rng, 50) for _ in range(4)]
    texts += [long, long, long[100:600] + _noise(rng, 200), long[:400] + long[:400], "a" * 700, "a" * 201]
    texts += [exact + "1", exact + "2", "y" + exact + "1", "", "é" * 150, _noise(rng, 3000)]
    return texts


def _brute_repeats(texts, size=repeats.MIN_BYTES):
    data = [t.encode() for t in texts]
    count = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    out = {}
    for key, t in enumerate(data):
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - size + 1):
            if count[t[i : i + size]] > 1:
                gone[i + 1 : i + 1 + size] = True
        kept = bytes(b for b, g in zip(t, gone[1:-1], strict=True) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        out[key] = (len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_a_count_of_all_strings(spark, monkeypatch):
    texts = _repeat_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = _brute_repeats(texts)
    assert {r[0]: tuple(r[1:]) for r in repeats.measure_repeats(docs).collect()} == want
    monkeypatch.setattr(repeats, "MAX_PIECES", 1)
    assert {r[0]: tuple(r[1:]) for r in repeats.measure_repeats(docs).collect()} == want


def test_texts_are_unpacked_and_cut_in_one_python_step(spark):
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), 150).alias("text"))
    for found in (repeats.measure_repeats(docs), repeats.remove_repeats(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 2  # texts are packed in the first


def _without_later_copies(texts, size=repeats.MIN_BYTES):
    """The bytes left when every string of ``size`` bytes stays where it occurs first."""
    data = [t.encode() for t in texts]
    count = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    seen, out = set(), []
    for t in data:
        later, first = np.zeros(len(t), bool), np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            window = t[i : i + size]
            if count[window] > 1:
                (later if window in seen else first)[i : i + size] = True
                seen.add(window)
        out.append(bytes(np.frombuffer(t, np.uint8)[~later | first]))
    return out


def test_the_first_copy_of_a_repeated_string_stays(spark, monkeypatch):
    texts = [t.replace("é", "e") for t in _repeat_texts()]
    want = _without_later_copies(texts)
    assert sum(map(len, want)) < sum(map(len, texts)) - 2000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert [t.encode() for _, t in sorted(repeats.remove_repeats(docs).collect())] == want
    monkeypatch.setattr(repeats, "MAX_PIECES", 1)
    assert [t.encode() for _, t in sorted(repeats.remove_repeats(docs).collect())] == want


def test_characters_that_would_be_cut_in_part_stay():
    text = "aéé".encode()
    assert repeats.cut_ranges(text, [(0, 2)], whole_characters=True) == ("éé".encode(), 1)
    assert repeats.cut_ranges(text, [(2, 5)], whole_characters=True) == ("aé".encode(), 1)
    assert repeats.cut_ranges(text, [(0, 5)], [(1, 3)]) == ("é".encode(), 2)


def test_pieces_equal_the_models_own_and_decode(spark):
    rng = random.Random(3)
    model = pieces.read_model()
    own = SentencePieceProcessor(model_proto=model)
    words = ["Hello", "world", "naïve", "日本語", "x1", "  ", "\n", "\t", "...", "antidisestablishment", "😀", "a" * 90]
    texts = ["", " ", "   a", "a   ", "\n\n a", *["".join(rng.choice([" ", ""]) + rng.choice(words) for _ in range(30)) for _ in range(80)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pieces.encode_documents(docs, model).collect():
        assert row.restored and row.ids == own.encode(texts[row.doc_id]), texts[row.doc_id]


def test_long_batches_are_encoded_once_and_in_parts(monkeypatch):
    seen = []
    encode = pieces.PieceTransducer.encode
    monkeypatch.setattr(pieces.PieceTransducer, "encode", lambda self, text: seen.append(text) or encode(self, text))
    monkeypatch.setattr(pieces, "_CHUNK", 1000)
    texts = [b"word " * n for n in (0, 10, 500, 3, 0, 90, 90, 90)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": texts})
    parts = list(pieces._encoded([batch, batch.slice(0, 0)], pieces.read_model()))
    assert seen == texts and len(parts) == 3
    assert [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(8))
    assert all(r for part in parts for r in part["restored"].to_pylist())


def test_license_places_match_a_word_by_word_search(spark):
    rng = random.Random(9)
    words = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "é", "x"]
    texts = [rng.choice(["", "("]) + rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = [(p.split(), label) for p, label in licenses.PHRASES]
    for row in licenses.scan_licenses(docs).collect():
        said = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]))
        found = [(i, label) for i in range(len(said)) for p, label in phrases if said[i : i + len(p)] == p]
        places = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        assert (row.n_words, row.n_base, row.base_labels) == (len(said), len(found), labels)
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))


def test_notice_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for template, _ in licenses.TEMPLATES * 6:
        words = template.split()
        rng.shuffle(words)
        texts.append(" ".join(words[: len(words) - rng.randint(0, 3)] + ["more"]).upper())
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    want = set()
    for key, text in enumerate(texts):
        for template, label in licenses.TEMPLATES:
            held, asked = set(text.lower().split()), set(template.split())
            if len(held & asked) >= math.ceil(licenses.THRESHOLD * len(asked)):
                want.add((key, label))
    assert {(r.key, r.label) for r in licenses.notice_matches(docs).collect()} == want


def test_notices_are_found_across_lines_but_not_in_scattered_words(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software"
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    said = ["other"] * 40
    texts = {f"{' '.join(said[:before])}\n{notice}\n{' '.join(said)}": label for before in range(40) for notice, label in ((mit, "mit"), (bsd, "bsd"))}
    texts |= {" ".join(w + " other" * 9 for w in template.split()): "" for template, _ in licenses.TEMPLATES}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def _letters(rng, n):
    return " ".join(rng.choice(["the cat", "sat on", "A mat", "and slept", "soundly"]) for _ in range(n))


def test_unigram_scores_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = {i: _letters(rng, rng.randint(0, 20)) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.lower()), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n, v = sum(count.values()), len(count)
    for r in context_mixing.score_texts(docs).collect():
        said = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in said)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(said), sum(w in count for w in said), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        # The texts follow a simple pattern, which the model must have learned.
        if len(said) > 10:
            assert r.score > r.base_score and r.bits_per_byte < 1


def test_next_bytes_share_a_probability_of_one():
    rng = np.random.default_rng(0)
    model = context_mixing.MixingModel(rng.random((16, 5)), np.tile(context_mixing._squash(np.linspace(-8, 8, 33)), (256, 1)))
    grams = np.uint64(0x61626364 << 8) | np.arange(256, dtype=np.uint64)
    counts = rng.integers(0, 9, (len(context_mixing.ORDERS), 256)).astype(float)
    paths = [context_mixing.bit_paths(counts[i : i + 1], np.zeros(256, int), np.arange(256)) for i in range(len(counts))]
    assert math.isclose((2.0 ** -model.bits(grams, np.stack(paths, axis=1))).sum(), 1, rel_tol=1e-9)


def test_mixing_weights_follow_from_every_gram(spark):
    """Made-up grams: the best weights differ if any part of them is left out."""
    rng = random.Random(8)
    grams = {int.from_bytes(bytes(rng.choice(b"abcdefgh") for _ in range(5))): rng.randint(1, 90) for _ in range(9_000)}
    table = context_mixing.context_counts(spark.createDataFrame(list(grams.items()), "key long, n long")).checkpoint()
    model = context_mixing.train_mixing(table)
    rows = table.toArrow()
    key, paths = rows["key"].to_numpy().view(np.uint64), context_mixing._paths(rows["paths"])
    sums = model.weight_sums(key, paths, rows["n"].to_numpy())
    assert rows["n"].to_numpy().sum() > 300_000
    slope = sums[:, 1:6] + model.weights - [0.1, 0.2, 0.3, 0.4, 0]
    curvature = sums[:, 6:].reshape(-1, 5, 5) + np.eye(5)
    left = (slope * np.linalg.solve(curvature, slope[:, :, None])[:, :, 0]).sum() / 2
    assert left <= 1e-4 * sums[:, 0].sum()


def test_each_task_adds_up_to_one_row(spark):
    grams = spark.range(0, 4000, 1, 20).selectExpr("id * 977 key", "id % 3 n")
    table = grams.withColumn("paths", F.array_repeat(F.lit(1.0), 9 * len(context_mixing.ORDERS)))
    sums = lambda keys, paths, times: np.array([times.sum(), (times * paths[:, 0, 0]).sum(), len(keys)] * 50)
    assert context_mixing.task_sums(table, sums).count() == 20
    assert np.allclose(context_mixing._summed(table, sums), [3999, 3999, 2666] * 50, rtol=1e-12)
    assert not len(context_mixing._summed(table.where("n < 0"), sums))


def test_contexts_keep_their_own_counts(spark):
    rng = random.Random(4)
    grams = {rng.getrandbits(40) & 0x0303FF03FF: rng.randint(0, 5) for _ in range(20_000)}
    table = context_mixing.context_counts(spark.createDataFrame(list(grams.items()), "key long, n long"))
    count = Counter()
    for key, n in grams.items():
        for order in context_mixing.ORDERS:
            for bits in range(9):
                count[order, bits, (key & (1 << 8 * order + 8) - 1) >> (8 - bits)] += n
    got = table.collect()
    assert {r.key: r.n for r in got} == grams
    for r in got:
        want = [count[o, b, (r.key & (1 << 8 * o + 8) - 1) >> (8 - b)] for o in context_mixing.ORDERS for b in range(9)]
        assert r.paths == want
