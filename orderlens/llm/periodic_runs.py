"""Passages that repeat themselves over and over, such as looping text, found exactly.

A run is a stretch of words with a smallest period q, long enough to hold the period
several times, that can't be extended. To find those with q from s to 2s - 1, for each power
of two s, the text is cut into blocks of s words. The sum of squared differences between a
block and each place of the following window is a convolution, which a number-theoretic
transform computes exactly; where it is zero, the block occurs again. The distance is then a
possible period, and the words around the block are compared to find where the run ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
# A prime that leaves room for exact sums in doubles; its powers of 3 give transforms
# of up to 2^21 numbers.
PRIME, GENERATOR, LONGEST = 23_068_673, 3, 1 << 21
_RADIX = 32
_CHUNK = 1 << 17
_TEXT_BYTES = 4_000_000
RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, as numbers around zero, in place."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


@cache
def _powers(rows: int, columns: int, order: int, sign: int) -> np.ndarray:
    """The table of root^(row × column) for a root of unity of the given order."""
    root = pow(GENERATOR, (PRIME - 1) // order * sign, PRIME)
    powers = np.ones(order)
    for done in (1 << k for k in range(order.bit_length() - 1)):
        powers[done : 2 * done] = _reduced(powers[:done] * float(_centred(pow(root, done, PRIME))))
    return powers[np.outer(np.arange(rows), np.arange(columns)) % order]


def _centred(value: int) -> int:
    return value - PRIME if 2 * value > PRIME else value


def transform(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in an order that :func:`restore` undoes."""
    rows, n = x.shape
    if n <= _RADIX:
        return _reduced(x @ _powers(n, n, n, 1))
    x = _reduced(_powers(_RADIX, _RADIX, _RADIX, 1) @ x.reshape(rows, _RADIX, -1))
    x = _reduced(x * _powers(_RADIX, n // _RADIX, n, 1))
    return transform(x.reshape(rows * _RADIX, -1)).reshape(rows, n)


def restore(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transform`, times the length of a row."""
    rows, n = x.shape
    if n <= _RADIX:
        return _reduced(x @ _powers(n, n, n, -1))
    x = restore(x.reshape(rows * _RADIX, -1)).reshape(rows, _RADIX, -1)
    x = _reduced(x * _powers(_RADIX, n // _RADIX, n, -1))
    return _reduced(_powers(_RADIX, _RADIX, _RADIX, -1) @ x).reshape(rows, n)


def block_matches(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a block of ``scale`` words may occur again ``scale`` to 2 × ``scale`` - 1 words on.

    Returns the starts of blocks, ascending, and the distances. Every second block will do,
    since a run that is long enough holds one. No match is missed; one in millions is false.
    """
    size = min(scale, LONGEST // 2)
    stride = 2 * scale
    n_blocks = -(-len(words) // stride)
    padded = np.zeros(n_blocks * stride + 2 * stride)
    padded[: len(words)] = words
    squares = np.concatenate([[0.0], np.cumsum(_reduced(padded * padded))])
    starts, distances = [], []
    per_chunk = max(1, _CHUNK // stride)
    for first in range(0, n_blocks, per_chunk):
        n = min(per_chunk, n_blocks - first)
        at = np.arange(first, first + n) * stride
        blocks = np.zeros((n, 2 * size))
        blocks[:, :size] = padded[first * stride :][: n * stride].reshape(n, stride)[:, :size][:, ::-1]
        blocks = transform(blocks)
        own = squares[at + size] - squares[at]
        for shift in range(scale, stride, size):
            windows = padded[first * stride + shift :][: n * stride].reshape(n, stride)[:, : 2 * size]
            products = restore(_reduced(blocks * transform(windows)))[:, size - 1 : 2 * size - 1]
            ends = squares[first * stride + shift :]
            theirs = np.lib.stride_tricks.as_strided(ends, (n, size), (stride * 8, 8))
            theirs = np.lib.stride_tricks.as_strided(ends[size:], (n, size), (stride * 8, 8)) - theirs
            # The products come out times the length of a row.
            apart = _reduced(_reduced(own[:, None] + theirs) * (2 * size) - 2 * products)
            block, place = np.nonzero(apart == 0)
            starts.append(at[block])
            distances.append(place + shift)
    start, distance = np.concatenate(starts), np.concatenate(distances)
    inside = start + distance + size <= len(words)
    order = np.lexsort((distance[inside], start[inside]))
    return start[inside][order], distance[inside][order]


def _equal_words(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those ``distance`` later."""
    count, many = 0, 32
    last = len(words) - distance if step > 0 else -1
    while at != last:
        many = min(many, abs(last - at))
        low = at if step > 0 else at - many + 1
        same = words[low : low + many] == words[low + distance : low + distance + many]
        same = same if step > 0 else same[::-1]
        if not same.all():
            return count + int(same.argmin())
        count, at, many = count + many, at + step * many, 2 * many
    return count


def find_runs(texts: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
    """The runs of every text, given as word numbers: (text, start, length, period).

    They are ordered by text, start and period. Runs have at least :data:`LEAST_WORDS` words and :data:`LEAST_PERIODS` periods.
    """
    order = sorted((i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return []
    # Texts stand behind each other, the longest first, with a number of its own after each.
    own = 1 + max(int(texts[i].max()) for i in order)
    words = np.concatenate([x for n, i in enumerate(order) for x in (texts[i], [own + n])])
    lengths = np.array([len(texts[i]) for i in order])
    begins = np.cumsum(lengths + 1) - lengths - 1
    codes = _reduced(words.astype(float))
    runs: list[tuple[int, int, int]] = []
    scale = 1
    while (n_long := np.count_nonzero(lengths >= LEAST_PERIODS * scale)):
        end = begins[n_long - 1] + lengths[n_long - 1]
        starts, distances = block_matches(codes[:end], scale)
        new = np.ones(len(starts), bool)
        for a, b, period in runs:  # what repeats by several periods of a known run
            x, y = np.searchsorted(starts, (a, b))
            if x < y:
                within = starts[x:y] + distances[x:y] + min(scale, LONGEST // 2) <= b
                new[x:y] &= ~(within & (distances[x:y] % period == 0))
        compared: dict[int, int] = {}
        for at, distance in zip(starts[new].tolist(), distances[new].tolist(), strict=True):
            if at < compared.get(distance, 0):
                continue
            after = _equal_words(words[:end], at, distance, 1)
            first = at - (_equal_words(words, at - 1, distance, -1) if at else 0)
            compared[distance] = at + after
            length = at + after + distance - first
            if after and length >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                runs.append((first, first + length, distance))
        scale *= 2
    texts_of = np.searchsorted(begins, [a for a, *_ in runs], "right") - 1
    found = [(order[t], int(a - begins[t]), b - a, q) for t, (a, b, q) in zip(texts_of, runs, strict=True)]
    return sorted(found, key=lambda run: (run[0], run[1], run[3]))


def _measured(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The runs of each text and the text without their repetitions."""
    split = pc.ascii_split_whitespace(texts)
    edges, words = split.offsets.to_numpy(), split.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    edges, words = before[edges - edges[0]], words.filter(pa.array(filled))
    numbers = words.dictionary_encode().indices.to_numpy()
    found = find_runs([numbers[a:b] for a, b in zip(edges, edges[1:], strict=False)])
    kept = np.ones(len(words), bool)
    for text, start, length, period in found:
        kept[edges[text] + start + period : edges[text] + start + length] = False
    left = np.concatenate([[0], np.cumsum(kept)])[edges]
    collapsed = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    text, *columns = np.array(found, np.int64).reshape(-1, 4).T
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.record_batch(
        [doc_ids, pa.array(np.diff(edges), pa.int64()), pa.ListArray.from_arrays(ends, runs), pc.binary_join(collapsed, " ")],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``n_words``, the ``runs`` and the ``collapsed`` text of every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` has the start,
    length and period of each run, ordered by start and period. ``collapsed`` has the words,
    joined by single spaces, without those that a run holds after its first period. A null
    text counts as empty: no runs and an empty collapsed text. Repeated rows and null ids are
    kept; further columns are ignored.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // _TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    yield _measured(batch["doc_id"][a:b], batch["text"][a:b])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(measure, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its longest run and digests of all its runs and its collapsed text.

    Of equally long runs the first counts, then the one with the shortest period.
    """
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.p")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
