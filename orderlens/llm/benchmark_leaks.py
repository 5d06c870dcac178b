"""Finds benchmark items inside training texts.

Every passage of every text is a query against a BM25 index of the items. Upper bounds of
what a word can add, overall and in each block of items, tell which blocks can hold an
item above the threshold; only those are scored. What is found is then verified: the
item's question and its answer must both stand there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import read_table

PASSAGE_WORDS = 128
PART_WORDS = PASSAGE_WORDS // 2
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_SCORE_SHARE = 0.6
ANSWER_SHARE = 0.25
ITEMS_PER_INDEX = 500
_BLOCK = 8
_K1, _B = 1.2, 0.75
_MANY = 64
_SLACK = 1e-4
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_LEAK = "array<struct<item_id:long,score:double,question:double,answer:double>>"


def plain_words(text: bytes | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or b"").translate(_PLAIN).split()


def item_parts(words: list[bytes]) -> list[tuple[int, list[bytes]]]:
    """Equal parts of at most :data:`PART_WORDS` words, each with its place in the item."""
    n = -(-len(words) // PART_WORDS)
    return [(at, words[at:end]) for at, end in pairwise(len(words) * i // n for i in range(n + 1))]


class WordRarity:
    """How many parts of all benchmark items hold each word, and how long parts are."""

    def __init__(self, texts: Iterable[bytes]):
        self.holding: Counter[bytes] = Counter()
        self.n_parts = n_words = 0
        for text in texts:
            for _, words in item_parts(plain_words(text)):
                self.holding.update(set(words))
                self.n_parts += 1
                n_words += len(words)
        self.mean = n_words / max(1, self.n_parts)

    def weight(self, word: bytes) -> float:
        """BM25's inverse document frequency."""
        n = self.holding[word]
        return float(np.log(1 + (self.n_parts - n + 0.5) / (n + 0.5)))


class ItemIndex:
    """BM25 impacts of benchmark items, as shares of the score that counts as a hit.

    An item longer than half a passage is searched for in equal parts of at most that
    length. A part only points to where the whole item may stand. ``rarity`` comes from all
    items, so that an item's score doesn't depend on those it shares an index with.
    """

    def __init__(self, items: list[tuple[int, bytes]], rarity: WordRarity | None = None):
        rarity = rarity or WordRarity(text for _, text in items)
        self.items, self.parts = [], []
        for place, (item, text) in enumerate(items):
            words = plain_words(text)
            answer = len(words) - int(np.ceil(len(words) * ANSWER_SHARE))
            self.items.append((item, words[:answer], words[answer:]))
            self.parts += [(place, at, part) for at, part in item_parts(words)]
        found = Counter(w for *_, words in self.parts for w in set(words))
        # Parts with the same commonest word, and so the same language, share blocks.
        self.parts.sort(key=lambda part: max((found[w], w) for w in part[2]))
        self.parts_of = [[] for _ in self.items]
        for i, (place, *_) in enumerate(self.parts):
            self.parts_of[place].append(i)
        counts = [Counter(words) for *_, words in self.parts]
        self.terms = {w: i for i, w in enumerate(found, 1)}
        width = -(-len(counts) // _BLOCK) * _BLOCK
        self.impacts = np.zeros((len(found) + 1, width), np.float32)
        self.own = np.zeros(width)
        for i, c in enumerate(counts):
            norm = _K1 * (1 - _B + _B * sum(c.values()) / rarity.mean)
            for w, n in c.items():
                self.impacts[self.terms[w], i] = rarity.weight(w) * n * (_K1 + 1) / (n + norm)
            self.own[i] = self.impacts[:, i].sum()
            self.impacts[:, i] /= MIN_SCORE_SHARE * self.impacts[:, i].sum()
        self.impacts = self.impacts.reshape(len(found) + 1, -1, _BLOCK)
        self.by_block = self.impacts.max(axis=2)
        self.most = self.by_block.max(axis=1, initial=0)

    def passages(self, ids: np.ndarray) -> np.ndarray:
        """Distinct terms of each passage, a row each, with 0 for the rest."""
        rows = max(0, -(-(len(ids) - PASSAGE_WORDS) // PART_WORDS)) + 1
        padded = np.zeros((rows - 1) * PART_WORDS + PASSAGE_WORDS, ids.dtype)
        padded[: len(ids)] = ids
        held = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[::PART_WORDS]
        held = np.sort(held, axis=1)
        held[:, 1:][held[:, 1:] == held[:, :-1]] = 0
        return held

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Every (passage, part, score) at or above the threshold, which is 1."""
        held = self.passages(ids)
        near = np.flatnonzero(self.most[held].sum(axis=1) >= 1 - _SLACK)
        for at in range(0, len(near), _MANY):
            some = near[at : at + _MANY]
            i, block = np.nonzero(self.by_block[held[some]].sum(axis=1) >= 1 - _SLACK)
            scores = self.impacts[held[some[i]], block[:, None]].sum(axis=1)
            for at_pair, j in np.argwhere(scores >= 1 - _SLACK):
                yield int(some[i[at_pair]]), int(block[at_pair] * _BLOCK + j), float(scores[at_pair, j])

    def whole_score(self, place: int, ids: np.ndarray) -> float:
        """Score of all parts of an item in a stretch of text, each by its own weight."""
        parts = np.array(self.parts_of[place])
        scores = self.impacts[np.unique(ids)[:, None], parts // _BLOCK, parts % _BLOCK].sum(axis=0)
        return float(np.average(scores, weights=self.own[parts]))

    def leaks(self, text: bytes | None) -> list[dict]:
        """Items that stand in a text, each with its best score and overlaps."""
        words = plain_words(text)
        ids = np.fromiter(map(self.terms.get, words, repeat(0)), np.int32, len(words))
        found: dict[int, dict] = {}
        for passage, part, score in self.hits(ids) if ids.any() else ():
            place, at, own = self.parts[part]
            item, question, answer = self.items[place]
            # Wherever the part stands in the passage, the rest of the item lies in this stretch.
            first = passage * PART_WORDS - at
            stretch = slice(max(0, first), first + PASSAGE_WORDS + len(question) + len(answer) - len(own))
            if len(self.parts_of[place]) > 1:
                score = self.whole_score(place, ids[stretch])
            if score < 1 - _SLACK or score * MIN_SCORE_SHARE <= found.get(item, {"score": 0})["score"]:
                continue
            near = words[stretch]
            asked, answered = shingle_share(question, near), word_share(answer, near)
            if min(asked, answered) >= MIN_OVERLAP:
                found[item] = {"item_id": item, "score": score * MIN_SCORE_SHARE, "question": asked, "answer": answered}
        return [found[i] for i in sorted(found)]


def shingle_share(words: list[bytes], near: list[bytes]) -> float:
    """Share of the word shingles that stand in a passage; 1 for no words."""
    size = min(SHINGLE_WORDS, len(words))
    held = b" %s " % b" ".join(near)
    shingles = [b" %s " % b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
    return sum(s in held for s in shingles) / len(shingles) if shingles else 1.0


def word_share(words: list[bytes], near: list[bytes]) -> float:
    """Share of the distinct words that stand in a passage; 1 for no words."""
    distinct = set(words)
    return len(distinct & set(near)) / len(distinct) if distinct else 1.0


def _leak_column(text: Column, index: ItemIndex) -> Column:
    @F.pandas_udf(_LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(t) for t in texts], dtype=object)

    return leaks(text.cast("binary"))


def leaked_items(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items inside a text column, as an array of structs.

    ``benchmark`` has item_id and text. It is the given set of queries and goes through
    the driver in blocks of :data:`ITEMS_PER_INDEX` items, each with an index of its
    own; how rare words are is counted over all items first. Items without words, and
    null ids, are left out.
    """
    items = benchmark.select("item_id", F.col("text").cast("binary")).dropna().distinct().orderBy("item_id", "text")
    rarity = WordRarity(bytes(r[1]) for r in items.toLocalIterator())
    rows = ((r[0], bytes(r[1])) for r in items.toLocalIterator() if plain_words(bytes(r[1])))
    found = [_leak_column(text, ItemIndex(list(block), rarity)) for block in batched(rows, ITEMS_PER_INDEX)]
    return F.concat(F.array().cast(_LEAK), *found)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item inside each document.

    Returns doc_id, item_id, score (share of the item's own BM25 score), question and
    answer (overlaps). Null texts hold nothing; repeated rows give repeated results;
    other columns are ignored.
    """
    return docs.select("doc_id", F.inline(leaked_items(F.col("text"), benchmark)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    return docs.where(F.size(leaked_items(F.col("text"), benchmark)) == 0)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items inside each document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
