"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths, whose size does not depend on the
corpus. Best fit runs over its counts, longest pieces first, and fills many equal
sequences in one step. What comes out are slots: for each length, which ranks go to which
sequences and places. Pieces then take their slot by their rank within their length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.frames import read_table, stored

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024
_BATCH_TOKENS = 2_000_000
# How byte-level tokenizers split a text before they merge bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "task int, rank long, doc_id long, piece int, start long, length long, ids binary"
SLOTS = "length long, first long, last long, sequence long, each long, at long"


class TextEncoder:
    """Token ids of texts by a byte-level BPE tokenizer's JSON file.

    ``tiktoken`` applies the file's vocabulary several times faster than ``tokenizers``
    and gives the same ids; texts that it can't split go to ``tokenizers``.
    """

    def __init__(self, tokenizer: str):
        parts = json.loads(tokenizer)
        splits = parts["pre_tokenizer"]
        if splits["type"] != "ByteLevel" or not splits["use_regex"] or splits["add_prefix_space"] or parts["normalizer"]:
            raise ValueError("only plain byte-level tokenizers are supported")
        special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(value.get, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=special)
        self.slow = Tokenizer.from_str(tokenizer)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of hundreds of thousands of spaces
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def cut_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Tokenise every text of ``docs`` and cut documents of over ``size`` tokens.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file. Each document ends
    with ``end_id``. A longer document becomes pieces of ``size`` tokens, of which the
    first may be shorter. Returns per piece ``doc_id``, ``piece`` (its number from 0),
    ``start`` (the document's tokens before it), ``length`` and ``ids`` (little-endian
    32-bit numbers), and with ``task`` and ``rank`` its place among the pieces of its
    length. A null or empty text is a document of ``end_id`` alone. Repeated rows and null
    ids are documents like any other; further columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = TextEncoder(tokenizer), TaskContext.get().partitionId()
        end, ranks, rows, held = np.array([end_id], "<u4").tobytes(), defaultdict(int), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_id, ids = doc_id.as_py(), encoder.encode(text.as_py()).astype("<u4").tobytes() + end
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((task, ranks[b - a], doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                    ranks[b - a] += 1
                held += n
                if held > _BATCH_TOKENS:
                    yield _as_batch(rows)
                    rows, held = [], 0
        yield _as_batch(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = [column.split()[0] for column in PIECES.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, ...]]:
    """Best fit, longest first, for ``counts`` of pieces by length; rows of :data:`SLOTS`.

    Pieces of ``length`` with ranks ``first`` to ``last`` go to the sequences from number
    ``sequence`` on, ``each`` of them side by side from place ``at``.
    """
    slots, sequences = [], 0
    rooms: list[int] = [size]  # the free places for which there are sequences, ascending
    free: dict[int, list[tuple[int, int]]] = {}  # those sequences, as first number and count
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms[bisect_left(rooms, length)]
            each = room // length
            if room == size:
                first, n = sequences, -(-left // each)
                sequences += n
            else:
                first, n = free[room].pop()
                if not free[room]:
                    rooms.remove(room)
            full = min(n, left // each)
            last = n > full and left % each if left < n * each else 0
            parts = [(first, full, each), (first + full, 1, last)] if last else [(first, full, each)]
            for start, many, pieces in parts:
                if many:
                    slots.append((length, rank, rank + many * pieces - 1, start, pieces, size - room))
                    rank, left = rank + many * pieces, left - many * pieces
                    _put(rooms, free, room - pieces * length, start, many)
            used = full + bool(last)
            if room < size and used < n:
                _put(rooms, free, room, first + used, n - used)
    return slots


def _put(rooms: list[int], free: dict[int, list], room: int, first: int, n: int) -> None:
    """Note ``n`` sequences from number ``first`` on with ``room`` free places each."""
    if room:
        if not free.setdefault(room, []):
            insort(rooms, room)
        free[room].append((first, n))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``pieces`` comes from :func:`cut_documents` and is read three times; without its
    ``ids`` it is small. The histogram has at most ``size`` rows and is planned on the
    driver. Every sequence is filled without gaps from place 0.
    """
    pieces = stored(pieces)
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(plan_slots(histogram, size), SLOTS)
    place = F.col("before") + F.col("rank")
    ranked = pieces.join(before, ["task", "length"]).withColumn("place", place)
    taken = ranked.join(F.broadcast(slots), "length").where("place BETWEEN first AND last")
    nth = F.col("place") - F.col("first")
    return taken.select(
        *[c for c in pieces.columns if c not in ("task", "rank")],
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + F.pmod(nth, F.col("each")) * F.col("length")).alias("offset"),
    )


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and the ``ids`` of all its pieces in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document lie in packed sequences, with a checksum of their ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
