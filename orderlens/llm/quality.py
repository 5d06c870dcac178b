"""Quality classifier: an ordinal regression of graded ratings on hashed text.

One weight per hashed feature is shared by all grades, and ordered thresholds cut the
weighted sum into grades (a cumulative-link model). A text gets an expected grade and
the probability of reaching the top grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from orderlens.llm.frames import read_table

SLOTS = 1 << 18
MAX_TRAINING_ROWS = 10_000
MIN_PROBABILITY = 0.5
_STEPS = 200
_RATE = 0.1
_L1 = 2e-4
_STEM_BYTES = 5
_CACHED_WORDS = 200_000
_FITTED_ROWS = 1_000
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER = bytes(range(65, 91))
_AS_SPACE = bytes.maketrans(_SYMBOLS, b" " * len(_SYMBOLS))
# Steps of the shares (of symbols, of capitals, of repeated words) that are features.
_SHARE_STEPS = (0.02, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5, 0.7)


def text_features(text: bytes | None) -> set[bytes]:
    """Distinct lower-cased words, and which steps the text's style shares reach."""
    text = text or b""
    size = max(1, len(text))
    words = text.translate(_AS_SPACE).lower().split()
    shares = {
        b"symbols": (len(text) - len(text.translate(None, _SYMBOLS))) / size,
        b"capitals": (len(text) - len(text.translate(None, _UPPER))) / size,
        b"repeats": sum(map(eq, words, words[1:])) / max(1, len(words)),
    }
    found = set(words)
    found.update(b"%s>=%d%%" % (k, 100 * s) for k, v in shares.items() for s in _SHARE_STEPS if v >= s)
    return found


def feature_slots(feature: bytes) -> tuple[int, int]:
    """Slots of a word or style step, and of its first letters, which word forms share."""
    return xxh32_intdigest(feature) % SLOTS, xxh32_intdigest(feature[:_STEM_BYTES] + b"*") % SLOTS


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature slot, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest, or better: a row per score."""
        return 1 / (1 + np.exp(self.thresholds - np.clip(scores, -50, 50)[:, None]))


def fit_grades(slots: np.ndarray, sizes: np.ndarray, y: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood with an L1 penalty, by Adam over all rows at once.

    ``slots`` holds the feature slots of all texts, one text after the other, ``sizes``
    how many each has and ``y`` its grade. Without rows, all weights are 0 and every text
    is as likely as not to be good.
    """
    cuts = n_grades - 1
    if not len(y):
        return GradeModel(np.zeros(SLOTS), np.zeros(cuts))
    held = np.zeros(SLOTS, bool)
    held[slots] = True
    used, column = np.flatnonzero(held), (np.cumsum(held, dtype=np.int32) - 1)[slots]
    # Some texts at a time, so that wider copies of the features stay small.
    ends = np.concatenate([[0], np.cumsum(sizes)])
    parts = [(a, min(a + _FITTED_ROWS, len(y))) for a in range(0, len(y), _FITTED_ROWS)]
    parts = [(slice(a, b), column[ends[a] : ends[b]]) for a, b in parts]
    # The first threshold and the logarithms of the gaps to the next ones come last. They
    # start at the grades' shares, so a text without known features is judged by those.
    shares = (np.cumsum(np.bincount(y, minlength=n_grades))[:-1] + 0.5) / (len(y) + 1)
    start = np.log(shares / (1 - shares))
    gaps = np.log(np.maximum(np.diff(start), 0.01))
    params = np.concatenate([np.zeros(len(used)), start[:1], gaps])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        gaps = np.exp(params[len(used) + 1 :])
        thresholds = params[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.concatenate(
            [np.bincount(np.repeat(np.arange(len(sizes[p])), sizes[p]), params[c], len(sizes[p])) for p, c in parts]
        )
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))
        below = np.hstack([np.zeros((len(y), 1)), below, np.ones((len(y), 1))])
        upper, lower = below[np.arange(len(y)), y + 1], below[np.arange(len(y)), y]
        inside = np.maximum(upper - lower, 1e-12)
        slope = (1 - upper - lower) / len(y)
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, y + 1, -upper * (1 - upper) / inside / len(y))
        np.add.at(by_cut, y, lower * (1 - lower) / inside / len(y))
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        by_slot = sum(np.bincount(c, np.repeat(slope[p], sizes[p]), len(used)) for p, c in parts)
        gradient = np.concatenate([by_slot, later[:1], later[1:] * gaps])
        gradient[: len(used)] += _L1 * np.sign(params[: len(used)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params = params - _RATE * (1 - step / (_STEPS + 1)) * move
    weights = np.zeros(SLOTS)
    weights[used] = np.where(np.abs(params[: len(used)]) < _RATE / 5, 0, params[: len(used)])
    gaps = np.exp(params[len(used) + 1 :])
    return GradeModel(weights, params[len(used)] + np.concatenate([[0], np.cumsum(gaps)]))


def train_grades(
    docs: DataFrame, ratings: DataFrame, n_grades: int, max_rows: int = MAX_TRAINING_ROWS
) -> GradeModel:
    """Fit on at most ``max_rows`` rated documents, drawn by the hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``n_grades - 1``); rows with a null
    are left out. Only hashed features of the drawn documents reach Spark's driver.
    """

    @F.pandas_udf("array<int>")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([[slot for f in text_features(t) for slot in feature_slots(f)] for t in texts])

    drawn = ratings.select("doc_id", "grade").dropna().orderBy(F.xxhash64("doc_id"), "grade").limit(max_rows)
    rated = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = rated.select("doc_id", "grade", slots(F.col("text").cast("binary")).alias("slots")).toArrow()
    order = rows.select(["doc_id", "grade"]).to_pandas().sort_values(["doc_id", "grade"], kind="stable").index
    rows = rows.take(order[:max_rows].to_numpy())
    found = rows["slots"].combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    return fit_grades(found.flatten().to_numpy(), sizes, rows["grade"].to_numpy(), n_grades)


class _WordWeights(dict):
    """Weights by feature, looked up once for each frequent feature."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, feature: bytes) -> float:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[feature] = float(sum(self.weights[slot] for slot in feature_slots(feature)))
        return value


def grade_column(text: Column, model: GradeModel) -> Column:
    """A struct of ``expected_grade`` and ``top_probability`` for a string column."""
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.pandas_udf("expected_grade double, top_probability double")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, fitted = _WordWeights(weights), GradeModel(weights, thresholds)
        for texts in batches:
            # Sorted, so that equal texts get equal sums.
            scores = np.array([sum(sorted(map(known.__getitem__, text_features(t)))) for t in texts])
            reach = fitted.at_least(scores.reshape(-1))
            yield pd.DataFrame({"expected_grade": reach.sum(axis=1), "top_probability": reach[:, -1]})

    return graded(text.cast("binary"))


def label_grades(labels: DataFrame) -> DataFrame:
    """One grade per label row: a point for quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected grade (0 to 2), probability of the top grade and selection of every row.

    A null text counts as empty; rows may repeat; other columns are ignored. Without
    labels every text gets the same probability and stays selected.
    """
    model = train_grades(docs, label_grades(labels), 3)
    graded = docs.select("doc_id", grade_column(F.col("text"), model).alias("grade"))
    return graded.select(
        "doc_id", "grade.*", (F.col("grade.top_probability") >= MIN_PROBABILITY).alias("selected")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier selects, unchanged."""
    model = train_grades(docs, label_grades(labels), 3)
    return docs.where(grade_column(F.col("text"), model)["top_probability"] >= MIN_PROBABILITY)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade and selection of every document, learned from the labelled ones."""
    return grade_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )
