"""SentencePiece encoding and decoding as a weighted transducer.

A model's normaliser, its pieces and the bytes of unknown characters are compiled into
one transducer. Its state is the last piece written, and a piece may follow another only
if the model's merge order would leave the two apart; every other step costs infinity.
Composed with a text, this leaves one way of finite cost to write each prefix, so the
shortest path in the tropical semiring is found one character at a time and is exactly
the model's own segmentation.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.frames import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_CACHED_CHUNKS = 300_000
_CACHED_PAIRS = 1_000_000
_LONGEST_CACHED = 64
_CHUNK = 1 << 21


class PieceTransducer:
    """Texts to piece ids and back, for BPE models with byte fallback.

    A literal U+2581, which the model would turn into a space, is written as bytes, so
    that decoding always returns the text.
    """

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        every = range(sp.vocab_size())
        special = {i for i in every if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        self.byte_ids = {int(sp.id_to_piece(i)[1:-1], 16): i for i in every if sp.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte fallback")
        plain = [i for i in every if i not in special and not sp.is_byte(i)]
        self.pieces = {sp.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.scores = {sp.id_to_piece(i).replace(SPACE, " "): sp.get_score(i) for i in plain}
        self.output = [b""] * len(every)
        for text, i in self.pieces.items():
            self.output[i] = text.encode()
        for value, i in self.byte_ids.items():
            self.output[i] = bytes([value])
        # Texts are cut where no piece reaches across: before spaces and around line ends.
        if any(" " in p.lstrip(" ") or "\n" in p for p in self.pieces):
            raise ValueError("the model has pieces across words")
        self.chunks = re.compile(rb"\n| *[^ \n]+| +")
        letters = re.escape("".join(sorted({c for p in self.pieces for c in p})))
        self.unknown = re.compile(f"([^{letters}])")
        self.matcher = Automaton()
        for text, i in self.pieces.items():
            self.matcher.add_word(text, (len(text), i))
        self.matcher.make_automaton()
        self.texts = {i: text for text, i in self.pieces.items()}
        self.sizes = [len(self.texts.get(i, "")) for i in every]
        self.apart: dict[int, bool] = {}
        self.known: dict[bytes, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged, leftmost first."""
        parts = list(text)
        while True:
            pairs = map("".join, zip(parts, parts[1:], strict=False))
            best = max(((self.scores[p], -i) for i, p in enumerate(pairs) if p in self.scores), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, last: int, piece: int) -> bool:
        """Whether the step from one piece to the next has a finite cost."""
        pair = last * len(self.sizes) + piece
        if pair not in self.apart:
            if len(self.apart) >= _CACHED_PAIRS:
                self.apart.clear()
            texts = [self.texts[last], self.texts[piece]]
            self.apart[pair] = self.merged("".join(texts)) == texts
        return self.apart[pair]

    def shortest_path(self, text: str) -> list[int] | None:
        """Ids of the one path of finite cost; None if a character has no piece."""
        last = [-1] * (len(text) + 1)
        apart, n, may_follow = self.apart.get, len(self.sizes), self.may_follow
        for end, (size, piece) in self.matcher.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - size]
                if before >= 0:
                    known = apart(before * n + piece)
                    if known or known is None and may_follow(before, piece):
                        last[end] = piece
                elif end == size:
                    last[end] = piece
        path, end, sizes = [], len(text), self.sizes
        while end:
            piece = last[end]
            if piece < 0:
                return None
            path.append(piece)
            end -= sizes[piece]
        path.reverse()
        return path

    def space_ids(self, n: int) -> list[int]:
        """Ids of ``n`` spaces. Their pieces all score alike, so they merge from the left."""
        most = max(len(p) for p in self.pieces if not p.strip(" "))
        return [self.pieces[" " * most]] * (n // most) + [self.pieces[p] for p in self.merged(" " * (n % most))]

    def chunk_ids(self, chunk: bytes) -> bytes:
        """Ids of one chunk, as packed 32-bit numbers."""
        text = chunk.decode("utf-8", "surrogateescape")
        # Most chunks are one word of known characters after at most one space.
        path = None if text[:2] == "  " else self.shortest_path(text)
        ids, spaces = array("i", path or ()), 0
        if path is None:
            spaces = len(text) - len(text.lstrip(" "))
            for part in self.unknown.split(text[max(0, spaces - 1) :]):
                if self.unknown.match(part):
                    ids.extend(self.byte_ids[b] for b in part.encode("utf-8", "surrogateescape"))
                elif part:
                    ids.extend(self.shortest_path(part))
        if spaces > 1:
            # Spaces merge after all else: the last of them only if the word left it alone.
            alone = ids[0] == self.pieces[" "]
            ids = array("i", self.space_ids(spaces - 1 + alone)) + ids[alone:]
        packed = ids.tobytes()
        if len(chunk) <= _LONGEST_CACHED:
            if len(self.known) >= _CACHED_CHUNKS:
                for old in list(islice(self.known, _CACHED_CHUNKS // 2)):
                    del self.known[old]
            self.known[chunk] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        """Packed ids; the normaliser puts a space before any text but the empty one."""
        if not text:
            return b""
        known = self.known
        return b"".join([known.get(c) or self.chunk_ids(c) for c in self.chunks.findall(b" " + text)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that has these ids."""
        return b"".join(map(self.output.__getitem__, ids.tolist()))[1:]


_compiled: dict[bytes, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """The model's transducer, compiled once in each Python process."""
    if model not in _compiled:
        _compiled[model] = PieceTransducer(model)
    return _compiled[model]


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """Piece ids of each text and whether they decode to it, for a few megabytes of texts at a time."""
    transducer = _transducer(model)
    for whole in batches:
        ends = np.cumsum(pc.binary_length(whole["text"]).to_numpy())
        starts = np.flatnonzero(np.diff(ends // _CHUNK, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], whole.num_rows], strict=False):
            batch = whole.slice(start, end - start)
            texts = batch["text"].to_pylist()
            ids = [np.frombuffer(transducer.encode(t), np.int32) for t in texts]
            restored = [transducer.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            places = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            columns = [batch["doc_id"], pa.ListArray.from_arrays(places, pa.array(np.concatenate(ids))), pa.array(restored)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "restored"])


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k-piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``restored`` of every row of ``docs``.

    ``restored`` says that decoding the ids gave the text again. A null text counts as
    empty and has no tokens; repeated rows and null ids are kept; other columns are
    ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    encoded = texts.mapInArrow(lambda batches: _encoded(batches, model), f"doc_id {doc_id}, ids array<int>, restored boolean")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "restored")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the check that they decode to its text."""
    return encode_documents(read_table(spark, tables_dir, "documents"), read_model())
