"""Packed sequences against the tokenizer itself, and the plan against its own promises."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import packing

ROWS = [
    (1, "one two three " * 300, 5),
    (1, "one two three " * 300, 5),
    (2, None, None),
    (3, "", 0),
    (None, "a<|endoftext|> b", 1),
    (4, " \n\t  x\x00 é漢😀 ", 1),
    (5, " " * 700_000 + "x", 1),
    *[(i, "word " * (i % 37), 1) for i in range(10, 300)],
]


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


@pytest.mark.parametrize("size", [1024, 16])
def test_sequences_hold_every_document_once(spark, tokenizer, size):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, length int").repartition(5)
    packed = packing.pack_pieces(packing.cut_documents(docs, tokenizer, size), size)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.join_sequences(packed).collect()}
    found = defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= size
        assert (sequences[r.sequence_id][r.offset : r.offset + r.length] == ids).all()
        found[r.doc_id].append((r.piece, r.start, ids.tolist()))
    assert sum(map(len, sequences.values())) == sum(len(i) for v in found.values() for *_, i in v)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
        want[doc_id] += [(n, a, ids[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_no_documents_give_no_sequences(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.cut_documents(docs, tokenizer)).count() == 0


def test_ids_equal_those_of_the_tokenizer_on_random_texts(tokenizer):
    rng = random.Random(3)
    encoder, plain = packing.TextEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    tokens = list(plain.get_vocab())
    for _ in range(3000):
        text = plain.decode([plain.token_to_id(t) for t in rng.choices(tokens, k=5)], skip_special_tokens=False)
        text += "".join(rng.choices("aetß. ,'\n\té漢7", k=12))
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 5, 64, 1024])
def test_planned_slots_fill_sequences_without_gaps(size):
    rng = random.Random(size)
    for _ in range(20):
        counts = {n: rng.choice([1, 2, 3, 50]) for n in rng.sample(range(1, size + 1), rng.randint(1, min(size, 80)))}
        sequences, ranks = defaultdict(list), defaultdict(list)
        for length, first, last, sequence, each, at in packing.plan_slots(counts, size):
            ranks[length] += range(first, last + 1)
            for n in range(last - first + 1):
                sequences[sequence + n // each].append((at + n % each * length, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in counts.items()}
        used = []
        for places in sequences.values():
            used.append(0)
            for at, length in sorted(places):
                assert at == used[-1]
                used[-1] += length
        assert max(used) <= size
        # Best fit leaves no two sequences that would fit into one.
        assert sum(sorted(used)[:2]) > size or len(used) == 1
