"""Fingerprints, components, benchmark leaks, host trust, reply trees and grades."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from orderlens.llm import benchmark_leaks, conversations, fingerprints, host_trust, near_duplicates, quality
from orderlens.llm.components import connected_components
from orderlens.llm.frames import signed


def _near_numbers(seed=4, n=40):
    """Random 64-bit numbers, each with copies that differ in 1 to 6 bits."""
    rng = random.Random(seed)
    out = {0, -1}
    for _ in range(n):
        value = rng.getrandbits(64)
        out.add(signed(value))
        for flips in range(1, 7):
            out.add(signed(value ^ sum(1 << b for b in rng.sample(range(64), flips))))
    return sorted(out)


def _distance(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def test_near_links_match_a_comparison_of_all_pairs(spark):
    numbers = _near_numbers()
    frame = spark.createDataFrame([(x,) for x in numbers], "fp long")
    want = {(a, b) for a in numbers for b in numbers if a < b and _distance(a, b) <= 3}
    assert {tuple(r) for r in near_duplicates.near_links(frame).collect()} == want
    near = {(a, b) for a in numbers for b in numbers if _distance(a, b) <= 3}
    assert {tuple(r) for r in fingerprints.find_near(frame, frame).collect()} == near


def test_simhash_sets_bits_held_by_over_half_the_shingles():
    words = "A b c d e b c d".split()
    shingles = [" ".join(words[i : i + 3]).lower() for i in range(len(words) - 2)]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash("A b\tc d  e b c d ".encode()) == signed(want)
    assert near_duplicates.simhash(b"A b") == signed(xxh64_intdigest("a b", 42))


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}, 1: 1, 2: 1, 3: 1}


def test_one_of_each_group_of_copies_stays(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choices("abcdefghij", k=80)) for _ in range(5)]
    rows = [(10 * i + j, t if j else t.upper()) for i, t in enumerate(base) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 10, 20, 30, 40]
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k, k - k % 10) for k, _ in rows}


def test_planted_items_are_found_and_others_are_not(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.choice([12, 30, 90]))) for i in range(60)]
    docs = [(i, f"{say(rng.randint(0, 300))} {items[i][1].upper()}! {say(50)}") for i in range(60)]
    docs += [(100 + i, say(400)) for i in range(40)]
    # The question alone, without the answer at the item's end, is no leak.
    docs += [(200, " ".join(items[1][1].split()[:-4]) + " " + say(200))]
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(60)}


def test_an_items_score_does_not_depend_on_its_index(spark, monkeypatch):
    rng = random.Random(12)
    say = lambda n: " ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(n))
    items = [(i, say(rng.choice([10, 30, 150]))) for i in range(50)]
    docs = spark.createDataFrame([(i, f"{say(90)} {t} {say(90)}") for i, t in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {(r.doc_id, r.item_id): round(r.score, 4) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    together = found()
    monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_INDEX", 7)
    assert found() == together and {(i, i) for i, _ in items} <= set(together)


def test_a_part_of_a_long_item_is_no_leak():
    words = [b"w%d" % i for i in range(300)]
    others = [(i, b" ".join(b"o%d" % (i * 20 + j) for j in range(20))) for i in range(1, 9)]
    filler = [b"f%d" % i for i in range(200)]
    for size in (65, 90, 128, 129, 300):
        item = words[:size]
        index = benchmark_leaks.ItemIndex([(0, b" ".join(item)), *others])
        found = lambda said, index=index: [x["item_id"] for x in index.leaks(b" ".join(filler + said + filler))]
        assert found(item) == [0]
        assert found(item[-1:]) == found(item[: size * 3 // 4]) == found(item[size * 3 // 4 :]) == []


def test_block_bounds_lose_no_passage_above_the_threshold():
    rng = random.Random(7)
    say = lambda n: [b"w%d" % int(rng.expovariate(0.05)) for _ in range(n)]
    index = benchmark_leaks.ItemIndex([(i, b" ".join(say(20))) for i in range(70)])
    words = say(3000)
    ids = np.array([index.terms.get(w, 0) for w in words], np.int32)
    flat = index.impacts.reshape(len(index.impacts), -1)
    scores = np.array([flat[row].sum(axis=0) for row in index.passages(ids)])
    want = {(int(p), int(i)) for p, i in np.argwhere(scores >= 1 - 1e-4)}
    assert want and {(p, i) for p, i, _ in index.hits(ids)} == want


def test_trust_equals_a_matrix_computation(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    frame = spark.createDataFrame([("trust", *e) for e in links], "kind string, source string, target string")
    found = host_trust.spread(frame, spark.createDataFrame([("trust", "a")], "kind string, host string"))
    names = "abcd"
    moves = np.zeros((4, 4))
    for a, b in links:
        moves[names.index(b), names.index(a)] = 1 / sum(x == a for x, _ in links)
    start = np.array([1 - host_trust.DAMPING, 0, 0, 0])
    scores = start
    for _ in range(200):
        scores = start + host_trust.DAMPING * moves @ scores
    got = {r.host: r.score for r in found.collect()}
    assert np.allclose([got.get(h, 0) for h in names], scores, atol=5 * host_trust.TOLERANCE)


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = [("trust", f"h{i}", f"h{i + 1}") for i in range(40)]
    frame = spark.createDataFrame(links, "kind string, source string, target string")
    found = host_trust.spread(frame, spark.createDataFrame([("trust", "h0")], "kind string, host string"))
    assert {r.host for r in found.where("score > 0").collect()} == {f"h{i}" for i in range(41)}


def test_rules_and_learned_verdicts(spark):
    link = '<a class="x" href="http://{}/">'
    rows = [
        (1, "https://Shop.COM/a?b", "", "shop.com", "/a", "com/", "allow"),
        (2, "http://x.example.com/en/1", "", "x.example.com", "/en/1", "example.com/en/", "block"),
        (3, "http://a.www.example.com/en/1", "", "a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (4, "http://bad.net/es/", link.format("bad2.org"), "bad.net", "/es/", "net/es/", "block"),
        (5, "http://friend.org", link.format("bad.net"), "friend.org", "", None, "block"),
        (6, "http://alone.org#x", "", "alone.org", "", None, "allow"),
        (7, "nothing", "", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = host_trust.judge_pages(pages).select("page_id", "host", "path", "rule", "verdict").collect()
    assert {tuple(r) for r in got} == {(r[0], *r[3:]) for r in rows}


def test_every_path_of_a_reply_tree_reads_back(spark):
    # Made-up replies, some of which hold the marks of the format.
    rows = [
        ("t", 1, None, "user", "hi </turn>\n", 0.5), ("t", 2, 1, "assistant", r"a <\turn x> \\", 0.9), ("t", 3, 1, "assistant", "b", 0.1),
        ("t", 4, 2, "user", "", 0.2), ("t", 5, 4, "assistant", "<turn user>", 1.0), ("t", 6, 4, "assistant", "d", 0.0),
        ("u", 1, 2, "user", "ring", 0.0), ("u", 2, 1, "user", "ring", 0.0), ("v", 9, 8, "a b>", "lost parent", None),
    ]
    replies = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    text = {(r[0], r[1]): (r[3], r[4]) for r in rows}
    read = conversations.format_conversations(replies).select(
        "tree", "leaf", conversations.read_turns(F.col("formatted")).alias("turns"),
        conversations.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    want = {("t", 3): [1, 3], ("t", 5): [1, 2, 4, 5], ("t", 6): [1, 2, 4, 6], ("v", 9): [9]}
    got = {(r.tree, r.leaf): r for r in read.collect()}
    assert set(got) == set(want)
    for (tree, leaf), path in want.items():
        said = [text[tree, i] for i in path]
        assert [tuple(t) for t in got[tree, leaf].turns] == said
        assert got[tree, leaf].learned == "".join(t for role, t in said if role == "assistant")
    # Repeated messages change nothing.
    twice = conversations.format_conversations(replies.union(replies)).collect()
    assert sorted((r.tree, r.leaf) for r in twice) == sorted(want)
    best = conversations.format_conversations(replies, per_tree=1).collect()
    assert {(r.tree, r.leaf) for r in best} == {("t", 5), ("v", 9)}


def test_a_thread_of_repeated_messages_has_one_path(spark):
    rows = [("t", i, i - 1 if i else None) for i in range(12)] * 2
    (path,) = conversations.reply_paths(spark.createDataFrame(rows, "tree string, id long, parent long")).collect()
    assert path.path == list(range(12))


def test_grades_of_held_out_texts(spark):
    rng = random.Random(3)
    tones = [["awful", "vile", "nasty"], ["plain", "dull", "so"], ["fine", "clear", "sound"]]
    texts = [(i, i % 3, " ".join(rng.choices(tones[i % 3] + ["and", "the", "of"] * 2, k=40))) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, _, t in texts], "doc_id long, text string")
    rated = spark.createDataFrame([(i, g) for i, g, _ in texts if i < 200], "doc_id long, grade int")
    model = quality.train_grades(docs, rated, 3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = docs.where("doc_id >= 200").select("doc_id", quality.grade_column(docs.text, model).alias("g")).collect()
    assert np.mean([round(r.g.expected_grade) == r.doc_id % 3 for r in graded]) > 0.95


def test_stages_hand_documents_on(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tables)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    assert corpus_pipeline.run(spark, tables).count() == kept.count() > 100
