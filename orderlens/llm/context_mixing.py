"""Scores texts with a model that mixes several predictors of the next bit.

Counts of what followed each context of one to four bytes are gathered from the training
texts into a table that grows with them, and joined to the strings to be scored. Each
context length predicts the next bit; a gated set of weights mixes the predictions in the logistic domain, and a last table refines the result.
Weights and refinement are fitted to every bit of the training texts, each predicted from
counts without itself. They stay fixed while scoring, so that a text's score depends on
nothing but the text and the training texts.

For comparison, texts also get a unigram score from the word counts of the same texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import read_table, stored

ORDERS = (1, 2, 3, 4)
MAX_PASSES = 12
TOLERANCE = 1e-4
FREQUENT_WORDS = 200_000
_GAP = bytes(len(ORDERS))
_CHUNK = 1 << 21
_GROUP = 1 << 23
_BATCH = 500
_STEPS = 33
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = np.random.default_rng(11).integers(0, 1 << 63, 256).astype(np.uint64)
_UPPER = bytes(range(65, 91))
_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _hashed(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * _MIX >> np.uint64(64 - bits)).astype(np.int64)


class FlatTexts:
    """Lower-cased texts in one buffer, each with an end symbol after it."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(_GAP + b"".join([t.translate(_LOWER) + _GAP for t in texts]), np.uint8)
        self.sizes = np.array([len(t) for t in texts])
        self.starts = len(_GAP) + np.cumsum(self.sizes + len(_GAP)) - self.sizes - len(_GAP)

    def grams(self) -> np.ndarray:
        """Each byte and end symbol with the four bytes before it, packed into a number."""
        grams = np.zeros(len(self.data) - len(_GAP), np.uint64)
        for back in range(len(_GAP) + 1):
            grams |= self.data[len(_GAP) - back : len(self.data) - back].astype(np.uint64) << np.uint64(8 * back)
        read = np.ones(len(grams), bool)
        for past in range(1, len(_GAP)):
            read[self.starts + self.sizes + past - len(_GAP)] = False
        return grams[read]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and its text's place in the buffer."""
        inside = ~_SPACES[self.data]
        inside[: len(_GAP)] = False
        for past in range(len(_GAP)):
            inside[self.starts + self.sizes + past] = False
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        first, last = edges[::2], edges[1::2]
        size = last - first
        place = np.flatnonzero(inside)
        within = place - np.repeat(first, size)
        power = np.cumprod(np.full(size.max(initial=0) + 1, _MIX, np.uint64))
        values = _SYMBOLS[self.data[place]] * power[within]
        hashes = np.add.reduceat(values, np.cumsum(size) - size) if len(size) else values
        return hashes, np.searchsorted(self.starts, first, side="right") - 1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, FlatTexts]]:
    for batch in batches:
        sizes = np.cumsum([len(t) for t in batch["text"].to_pylist()])
        at = 0
        while at < batch.num_rows:
            reached = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, reached + _CHUNK)))
            part = batch.slice(at, end - at)
            yield part, FlatTexts(part["text"].to_pylist())
            at = end


def _added(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several counts, and their sums."""
    keys = np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in counted]])
    found, place = np.unique(keys, return_inverse=True)
    n = np.concatenate([np.zeros(0, np.int64), *[n for _, n in counted]])
    return found, np.bincount(place, n, len(found)).astype(np.int64)


def _count(rows: pa.Table) -> pa.Table:
    """Grams of a group of texts and words of its training texts, with their counts in training.

    They stay packed, a row for all grams and one for all words, which takes less disk.
    """
    grams, words = [], []
    for held_out in (False, True):
        for _, texts in _chunks(rows.filter(pc.equal(rows["held_out"], held_out)).to_batches()):
            found, n = np.unique(texts.grams(), return_counts=True)
            grams.append((found, n * (not held_out)))
            if not held_out:
                words.append(np.unique(texts.words()[0], return_counts=True))
    counted = [_added(grams), _added(words)]
    packed = {
        "part": pa.array([rows["part"][0].as_py()] * 2),
        "is_word": pa.array([False, True]),
        "keys": pa.array([k.view(np.int64) for k, _ in counted], pa.list_(pa.int64())),
        "counts": pa.array([n for _, n in counted], pa.list_(pa.int64())),
    }
    return pa.table(packed)


def bit_paths(counts: np.ndarray, context: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """How often a context was followed by the first 0 to 8 bits of a byte.

    ``counts`` has a row for each context and a column for each byte.
    """
    levels = [counts.reshape(len(counts), 1 << i, -1).sum(axis=2)[context, byte >> (8 - i)] for i in range(9)]
    return np.stack(levels, axis=1)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit paths of every gram, from a row of grams for each context."""
    for whole in batches:
        for at in range(0, whole.num_rows, _BATCH):
            batch = whole.slice(at, _BATCH)
            seen = batch["seen"].flatten()
            key, n = seen.field("key").to_numpy(), seen.field("n").to_numpy()
            context = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["seen"]).to_numpy())
            counts = np.zeros((batch.num_rows, 256))
            counts[context, key & 255] = n
            paths = bit_paths(counts, context, key & 255)
            ends = pa.array(np.arange(len(key) + 1, dtype=np.int32) * 9)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.ListArray.from_arrays(ends, pa.array(paths.ravel()))], ["key", "n", "path"])


def context_counts(counts: DataFrame) -> DataFrame:
    """Every gram of ``counts`` (``key``, ``n``) with what followed its contexts: key, n and paths.

    ``paths`` has nine counts for each context length, see :func:`bit_paths`. A context has
    at most 256 next bytes and as many bytes before it, so no key of a join or group is large.
    """
    table = None
    for order in ORDERS:
        last = lambda size: F.col("key").bitwiseAND(F.lit((1 << 8 * size) - 1).cast("long"))
        grams = counts.groupBy(last(order + 1).alias("key")).agg(F.sum("n").alias("n"))
        seen = grams.groupBy(F.shiftright("key", 8)).agg(F.collect_list(F.struct("key", "n")).alias("seen"))
        longer = seen.select("seen").mapInArrow(_follow, "key long, n long, path array<double>")
        if table is None:
            table = longer.withColumnRenamed("path", "paths")
        else:
            shorter = table.select(F.col("key").alias("end"), "paths")
            table = longer.withColumn("end", last(order)).join(shorter, "end").select("key", "n", F.concat("paths", "path").alias("paths"))
    return table


def _paths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(ORDERS), 9)


def _bit_counts(grams: np.ndarray, paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the predicted bytes: the bits before it, counts and ones by order, and itself."""
    byte = (grams & np.uint64(255)).astype(np.int64)
    for at in range(8):
        bit = byte >> (7 - at) & 1
        total, same = paths[:, :, at], paths[:, :, at + 1]
        yield 1 << at | byte >> (8 - at), total, np.where(bit[:, None] == 1, same, total - same), bit


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


@dataclass
class MixingModel:
    """Weights by gate, and the refinement by bits so far and probability."""

    weights: np.ndarray
    refined: np.ndarray

    def inputs(self, total: np.ndarray, ones: np.ndarray, bit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Predictions in the logistic domain, and the gate: how much the two longest contexts know.

        With ``bit``, one occurrence of it is first taken out of the counts.
        """
        if bit is not None:
            total, ones = np.maximum(total - 1, 0), np.maximum(ones - bit[:, None], 0)
        known = sum((total[:, -2:] > least).astype(np.int64) for least in (0.5, 2.5, 10.5))
        x = np.log((ones + 0.05) / (np.maximum(total - ones, 0) + 0.05))
        return np.hstack([x, np.ones((len(x), 1))]), known[:, 1] * 4 + known[:, 0]

    def _buckets(self, x: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(x, -8, 8) + 8) * (_STEPS - 1) / 16).astype(np.int64)

    def weight_sums(self, grams: np.ndarray, paths: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a Newton step needs of grams that occur ``times`` often: by gate, the loss, its slope and its curvature."""
        gates, size = self.weights.shape
        sums, curvature = np.zeros((gates, 1 + size + size * size)), np.zeros((gates, size, size))
        for _, total, ones, bit in _bit_counts(grams, paths):
            x, gate = self.inputs(total, ones, bit)
            p = _squash((self.weights[gate] * x).sum(axis=1))
            slope = times * (p - bit)
            curve = times * p * (1 - p)
            sums[:, 0] -= np.bincount(gate, times * np.log(np.where(bit == 1, p, 1 - p)), gates)
            for i in range(size):
                sums[:, 1 + i] += np.bincount(gate, slope * x[:, i], gates)
                part = curve * x[:, i]
                for j in range(i, size):
                    curvature[:, i, j] += np.bincount(gate, part * x[:, j], gates)
        sums[:, 1 + size :] = (curvature + np.triu(curvature, 1).transpose(0, 2, 1)).reshape(gates, -1)
        return sums

    def refinement_sums(self, grams: np.ndarray, paths: np.ndarray, times: np.ndarray) -> np.ndarray:
        """By bits so far and probability: how many bits there were, and how many ones."""
        sums = np.zeros((2, self.refined.size))
        for node, total, ones, bit in _bit_counts(grams, paths):
            x, gate = self.inputs(total, ones, bit)
            cell = node * _STEPS + self._buckets((self.weights[gate] * x).sum(axis=1))
            sums += [np.bincount(cell, times * by, self.refined.size) for by in (1, bit)]
        return sums

    def bits(self, grams: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """The cost in bits of the last byte of each gram."""
        cost = np.zeros(len(grams))
        for node, total, ones, bit in _bit_counts(grams, paths):
            x, gate = self.inputs(total, ones)
            mixed = (self.weights[gate] * x).sum(axis=1)
            p = (_squash(mixed) + self.refined[node, self._buckets(mixed)]) / 2
            cost -= np.log2(np.where(bit == 1, p, 1 - p))
        return cost


Sums = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def task_sums(table: DataFrame, sums: Sums) -> DataFrame:
    """``sums`` of the training grams of each task, as one row ``part``, however many sums there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + sums(batch["key"].to_numpy().view(np.uint64), _paths(batch["paths"]), batch["n"].to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.ravel()])})

    return table.where("n > 0").select("key", "n", "paths").mapInArrow(add, "part array<double>")


def _summed(table: DataFrame, sums: Sums) -> np.ndarray:
    """``sums`` of all training grams; empty if there are none."""
    parts = task_sums(table, sums).select(array_to_vector("part").alias("part"))
    # Grouped by a constant, no rows give no sum.
    added = parts.groupBy(F.lit(0).alias("all")).agg(Summarizer.sum(F.col("part")).alias("sums")).first()
    return added["sums"].toArray() if added else np.zeros(0)


def train_mixing(table: DataFrame) -> MixingModel:
    """The weights for a table of :func:`context_counts`, fitted to all its occurrences.

    Each gate's weights are a logistic regression of their own, solved by Newton's method;
    a step that doesn't help is halved. Every pass reads the whole table, until the loss
    falls by less than :data:`TOLERANCE` of itself. The starting values count as one or a few
    occurrences, which settles gates and cells that the texts hardly use.
    """
    start = np.tile(np.array([0.1, 0.2, 0.3, 0.4, 0.0]), (16, 1))
    model = MixingModel(start, np.tile(_squash(np.linspace(-8, 8, _STEPS)), (256, 1)))
    gates, size = start.shape
    best, least, step = start, np.full(gates, np.inf), np.zeros_like(start)
    for _ in range(MAX_PASSES):
        sums = _summed(table, model.weight_sums)
        if not len(sums):
            return model
        sums = sums.reshape(gates, -1)
        away = model.weights - start
        loss = sums[:, 0] + (away**2).sum(axis=1) / 2
        slope = sums[:, 1 : size + 1] + away
        curvature = sums[:, size + 1 :].reshape(gates, size, size) + np.eye(size)
        newton = -np.linalg.solve(curvature, slope[:, :, None])[:, :, 0]
        better = loss <= least
        gained = np.where(better, least - loss, 0).sum()
        best = np.where(better[:, None], model.weights, best)
        least = np.minimum(loss, least)
        step = np.where(better[:, None], newton, step / 2)
        if better.all() and gained <= TOLERANCE * least.sum():
            break
        model = MixingModel(best + step, model.refined)
    model = MixingModel(best, model.refined)
    seen, ones = _summed(table, model.refinement_sums).reshape(2, *model.refined.shape)
    refined = (ones + 20 * model.refined) / (seen + 20)
    return MixingModel(best, np.clip(refined, 1e-5, 1 - 1e-5))


def gram_costs(table: DataFrame, model: MixingModel) -> DataFrame:
    """The cost in bits of each gram's last byte: key and cost."""

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost = model.bits(batch["key"].to_numpy().view(np.uint64), _paths(batch["paths"]))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(cost)], ["key", "cost"])

    return table.select("key", "paths").mapInArrow(costs, "key long, cost double")


class _Lookup:
    """Values by 64-bit key, for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.order = np.argsort(keys)
        self.keys, self.values = keys[self.order], values[self.order]
        self.places = np.zeros(1 << 20, np.int64)
        self.places[_hashed(self.keys, 20)] = np.arange(len(keys))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        place = self.places[_hashed(keys, 20)]
        other = np.flatnonzero(self.keys[place] != keys)
        place[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        return self.values[place], self.keys[place] == keys


def _score(docs: DataFrame, costs: DataFrame, words: np.ndarray, counts: np.ndarray, unit: float) -> DataFrame:
    """Scores of every text, with the words that are not among the frequent ones.

    ``costs`` has the cost of each gram that a part of ``docs`` holds: part, key and cost.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, np.log10((counts + 0.1) / unit)))

    def scored(rows: pa.Table, costs: pa.Table) -> pa.Table:
        frequent = _Lookup(*shared.value)
        by_gram = _Lookup(costs["key"].to_numpy().view(np.uint64), costs["cost"].to_numpy())
        done = []
        for batch, texts in _chunks(rows.to_batches()):
            cost = by_gram.find(texts.grams())[0]
            bits = np.add.reduceat(cost, np.cumsum(texts.sizes + 1) - texts.sizes - 1)
            keys, text = texts.words()
            log, known = frequent.find(keys)
            n = len(texts.sizes)
            rare, rare_text = keys[~known], text[~known]
            ends = np.concatenate([[0], np.cumsum(np.bincount(rare_text, minlength=n))]).astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "bits": pa.array(bits),
                "n_words": pa.array(np.bincount(text, minlength=n)),
                "n_frequent": pa.array(np.bincount(text[known], minlength=n)),
                "log_frequent": pa.array(np.bincount(text[known], log[known], minlength=n).astype(float)),
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(rare.view(np.int64))),
                "n_bytes": pa.array(texts.sizes),
            }
            done.append(pa.RecordBatch.from_pydict(columns))
        return pa.Table.from_batches(done)

    schema = "doc_id long, bits double, n_words long, n_frequent long, log_frequent double, rare array<long>, n_bytes long"
    return docs.groupBy("part").cogroup(costs.groupBy("part")).applyInArrow(scored, schema)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log-probabilities of every text, learned from nine tenths of the rows.

    Rows whose ``crc32(doc_id)`` is divisible by ten are held out of training. Returns
    doc_id, held_out, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (unigram, log10), score (the model's log10 probability of the
    lower-cased text) and bits_per_byte. Null texts count as empty, a null id as an empty
    one; repeated rows are kept and each count in training; without training rows all
    words are unknown. Memory follows the longest single text.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    n_bytes, n_texts = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count_if(~held_out)).first()
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bytes // _GROUP + 1))
    rows = rows.select("doc_id", "text", held_out.alias("held_out"), part.alias("part"))
    by_part = stored(rows.groupBy("part").applyInArrow(_count, "part long, is_word boolean, keys array<long>, counts array<long>"))
    counts = by_part.select("is_word", F.inline(F.arrays_zip("keys", "counts")).alias("key", "n"))
    counts = stored(counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")))
    words = counts.where("is_word").select("key", "n")
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens = n + n_texts
    unit = train_tokens + 0.1 * (distinct + (n_texts > 0) + 1)
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    table = stored(context_counts(counts.where("not is_word").select("key", "n")))
    costs = gram_costs(table, train_mixing(table))
    costs = by_part.where("not is_word").select("part", F.explode("keys").alias("key")).join(costs, "key")
    keys = frequent["key"].to_numpy().view(np.uint64)
    scored = _score(rows, costs, keys, frequent["n"].to_numpy(), unit)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    log = lambda count: F.log10((count + 0.1) / unit)
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
    rare = rare.agg(F.count("n").alias("n_rare"), F.sum(log(F.coalesce("n", F.lit(0)))).alias("log_rare"))
    known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        (F.col("n_words") + 1).alias("n_tokens"),
        known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0)) + log(F.lit(n_texts))).alias("base_score"),
        (F.col("bits") * -float(np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document."""
    return score_texts(read_table(spark, tables_dir, "documents"))
