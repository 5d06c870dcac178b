"""Finds and removes long strings of bytes that stand more than once in a corpus.

Each window of the minimum length belongs to the smallest hash among the short strings in
it, its anchor. Equal windows have equal anchors, so only texts around anchors that occur
twice need a closer look. Those are gathered by anchor into suffix arrays of bounded size.
Of each, the run-compressed Burrows-Wheeler transform is kept with the text positions at
the ends of its runs; matching statistics of all positions follow from these few, and
show which windows occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import join_split, read_table, stored_table
from orderlens.llm.neighbours import packed

MIN_BYTES = 200
ANCHOR_BYTES = 50
MAX_PIECES = 5_000
# What tells a piece of text apart: its anchor and two hashes of its bytes.
PIECE = ("anchor", "covered", "covered_too")
# Repeated windows of a piece, and whether they occur there first.
_FOUND = [*PIECE, "first", "last", "is_first"]
_INDEX_BYTES = 1 << 20
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS, _MORE_SYMBOLS = np.random.default_rng(7).integers(0, 1 << 63, (2, 256)).astype(np.uint64)
_LOW = np.uint64((1 << 24) - 1)


def _powers(base: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    powers = np.full(_CHUNK + MIN_BYTES, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_pieces(data: np.ndarray, ends: np.ndarray, anchor_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same anchor, over texts that lie end to end in ``data``.

    Yields arrays: start of the first window, number of windows, hash of the anchor and
    two hashes of all bytes that the run's windows cover, which tell texts apart together.
    """
    k, window = anchor_bytes, MIN_BYTES
    for at in range(0, len(data) - window + 1, _CHUNK):
        part = data[at : at + _CHUNK + window - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SYMBOLS[part] * _POWERS[: len(part)])])
        short = (sums[k:] - sums[:-k]) * _INVERSE[: len(sums) - k]
        short ^= short >> np.uint64(29)
        short *= np.uint64(0xBF58476D1CE4E5B9)
        short ^= short >> np.uint64(32)
        place = _least((short & ~_LOW) | np.arange(len(short), dtype=np.uint64), window - k + 1) & _LOW
        begin = np.arange(at, at + len(place))
        text = np.searchsorted(ends, begin, side="right")
        whole = begin + window <= ends[text]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(place)))
        first, count = first[whole[first]], count[whole[first]]
        more = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_MORE_SYMBOLS[part] * _POWERS[: len(part)])])
        covered, covered_too = ((s[first + count + window - 1] - s[first]) * _INVERSE[first] for s in (sums, more))
        yield first + at, count, short[place[first].astype(np.int64)], covered, covered_too


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch["text"].cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        ends = offsets[1:] - offsets[0]
        for first, count, *hashes in cut_pieces(data, ends, ANCHOR_BYTES):
            row = np.searchsorted(ends, first, side="right")
            start = first - (offsets[row] - offsets[0])
            keys = [batch[c].take(pa.array(row)) for c in ("doc_id", "text_hash")]
            columns = [*keys, pa.array(start), pa.array(count), *[pa.array(h.view(np.int64)) for h in hashes]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "start", "windows", *PIECE])


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The sorted suffixes of a text of small numbers, and their ranks by length.

    Ranks are found for prefixes of 7, 14, 28... numbers, until no two are equal.
    """
    padded = np.concatenate([codes, np.zeros(7, codes.dtype)]).astype(np.uint64)
    key, levels, size = np.zeros(len(codes), np.uint64), [], 7
    for i in range(7):
        key = key << np.uint64(9) | padded[i : len(codes) + i]
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(codes), np.int32)
        rank[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) != 0]))
        levels.append((size, rank))
        if rank[order[-1]] == len(codes):
            return order, levels
        later = np.concatenate([rank[size:], np.zeros(min(size, len(codes)), np.int64)])
        key = rank.astype(np.uint64) << np.uint64(32) | later.astype(np.uint64)
        size *= 2


def _shared(codes: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many numbers the suffixes at ``a`` and ``b`` share at their start."""
    n, length = len(codes), np.zeros(len(a), np.int64)
    steps = [*reversed(levels), *[(1, codes)] * 6]
    for size, rank in steps:
        x, y = a + length, b + length
        inside = np.maximum(x, y) < n
        length += size * (inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)]))
    return length


def matching_statistics(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the length of the longest string there that also starts elsewhere.

    Also says whether the string of :data:`MIN_BYTES` there starts nowhere before. Lengths are
    computed at the ends of the runs of the Burrows-Wheeler transform only; one position later
    in the text, a match is one shorter unless a run ends there.
    """
    order, levels = suffix_array(codes)
    before = codes[order - 1]
    run_ends = np.flatnonzero(before[1:] != before[:-1])
    run_ends = np.union1d(run_ends, np.flatnonzero((order[1:] == 0) | (order[:-1] == 0)))
    upper, lower = order[run_ends], order[run_ends + 1]
    length = _shared(codes, levels, upper, lower)
    place, best = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    for samples in (upper, lower):
        reach = np.zeros(len(codes), np.int64)
        reach[samples] = samples + length
        above = np.maximum.accumulate(reach) - place
        best = np.maximum(best, above)
    # The last lengths are those shared with the suffix sorted before; long ones start alike.
    alike = np.flatnonzero(np.concatenate([[True], above[order[1:]] < MIN_BYTES]))
    earliest = np.zeros(len(codes), bool)
    earliest[np.minimum.reduceat(order, alike)] = True
    return best, earliest


def repeated_windows(texts: list[bytes], copied: list[bool]) -> list[tuple[int, int, int, bool]]:
    """(text, first, last, False) of each run of windows that occur in another place too.

    Runs of repeated windows that occur in no earlier place follow, with True. All windows of
    ``copied`` texts count as repeated there.
    """
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes = joined.astype(np.int16) + 1
    codes[ends] = 0
    place = np.arange(len(codes))
    text = np.searchsorted(ends, place)
    whole = place + MIN_BYTES <= ends[text]
    longest, earliest = matching_statistics(codes)
    found = (longest >= MIN_BYTES) & whole
    rows = []
    for mask, is_first in ((found, False), ((found | np.array(copied)[text]) & whole & earliest, True)):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2] - 1
        start = np.concatenate([[0], ends + 1])[text[first]]
        rows += [(*run, is_first) for run in zip(text[first].tolist(), (first - start).tolist(), (last - start).tolist(), strict=True)]
    return rows


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Indexes rows sorted by anchor, some anchors at a time."""
    held: list[tuple[int, int, int, bool, bytes]] = []
    size = 0

    def matched() -> pa.RecordBatch:
        runs = repeated_windows([text for *_, text in held], [copied for *_, copied, _ in held])
        rows = [(*held[i][:3], *run) for i, *run in runs]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int64()] * 5 + [pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _FOUND)

    for batch in batches:
        for row in zip(*[batch[c].to_pylist() for c in (*PIECE, "copied", "text")], strict=True):
            if size >= _INDEX_BYTES and row[0] != held[-1][0]:
                yield matched()
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield matched()


def _match_by_window(pieces: DataFrame) -> DataFrame:
    """What :func:`_match` finds, for anchors with too many texts to index together.

    Each window is a row and equal ones are counted, so that no task holds an anchor.
    """
    offsets = F.sequence(F.lit(0), F.octet_length("text") - MIN_BYTES)
    windows = pieces.select(*PIECE, "place", "copied", "text", F.explode(offsets).alias("first"))
    window = F.col("text").substr(F.col("first") + 1, F.lit(MIN_BYTES))
    windows = windows.select(*PIECE, "place", "copied", F.col("first").cast("long"), F.sha2(window, 256).alias("window"))
    earliest = F.min(F.struct("place", "first", *PIECE)).alias("earliest")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.max("copied").alias("copied"), earliest)
    rows = lambda found, is_first: found.select(*_FOUND[:4], F.col("first").alias("last"), F.lit(is_first).alias("is_first"))
    repeated = windows.drop("copied").join(again.where("n > 1").select("window"), "window")
    return rows(repeated, False).union(rows(again.where("n > 1 or copied").select("earliest.*"), True))


def repeated_ranges(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``ranges``: start and end, in bytes, of repeated strings.

    ``docs`` has doc_id, text_hash and text (binary). Texts without any are left out. With
    ``keep_first``, ``firsts`` has the ranges of strings that occur there first, by doc_id,
    text_hash and start; else it is empty.
    """
    hashes = ", ".join(f"{name} long" for name in PIECE)
    pieces = docs.mapInArrow(_pieces, f"doc_id long, text_hash int, start long, windows long, {hashes}")
    same_bytes = [F.min(c) == F.max(c) for c in PIECE[1:]]
    seen = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (same_bytes[0] & same_bytes[1]).alias("alike"))
    again = stored_table(join_split(pieces, stored_table(seen.where("n > 1")), "anchor"))
    mixed = again.where("not alike")
    # Of each piece, one place is enough to fetch its text.
    place = F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("place")
    distinct = stored_table(mixed.groupBy(*PIECE).agg(place, F.count(F.lit(1)).alias("copies")))
    whole = distinct.where("copies > 1").select(
        *PIECE, F.lit(0).cast("long").alias("first"), (F.col("place.windows") - 1).alias("last"), F.lit(False).alias("is_first")
    )
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > MAX_PIECES).select("anchor")
    same = docs.doc_id.eqNullSafe(F.col("place.doc_id")) & (docs.text_hash == F.col("place.text_hash"))
    length = (F.col("place.windows") + (MIN_BYTES - 1)).cast("int")
    text = docs.text.substr((F.col("place.start") + 1).cast("int"), length)
    read = docs.join(distinct, same).select(*PIECE, "place", (F.col("copies") > 1).alias("copied"), text.alias("text"))
    few, many = (read.join(crowded, "anchor", how) for how in ("left_anti", "left_semi"))
    # Only the first places need texts in their order.
    order = ["anchor", "place"] if keep_first else ["anchor"]
    few = few.select(*order, *PIECE[1:], "copied", "text").repartition("anchor").sortWithinPartitions(*order)
    indexed = few.mapInArrow(_match, f"{hashes}, first long, last long, is_first boolean")
    matches = indexed.union(_match_by_window(many))
    if keep_first:
        matches = stored_table(matches)
    found = mixed.join(whole.union(matches.where("not is_first")), [*PIECE])
    start = F.col("start")

    def ranges(rows: DataFrame, first: Column, last: Column, is_first: bool = False) -> DataFrame:
        span = F.struct(first.alias("start"), (last + MIN_BYTES).alias("end"))
        return rows.select("doc_id", "text_hash", span.alias("range"), F.lit(is_first).alias("is_first"))

    alike = again.where("alike")
    rows = ranges(found, start + F.col("first"), start + F.col("last")).union(ranges(alike, start, start + F.col("windows") - 1))
    if keep_first:
        at = distinct.join(matches.where("is_first"), [*PIECE]).select("place.*", "first", "last")
        once = alike.groupBy("anchor").agg(place).select("place.*")
        rows = rows.union(ranges(at, start + F.col("first"), start + F.col("last"), True))
        rows = rows.union(ranges(once, start, start + F.col("windows") - 1, True))
    gathered = lambda wanted: F.sort_array(F.collect_set(F.when(wanted, F.col("range"))))
    return rows.groupBy("doc_id", "text_hash").agg(
        gathered(~F.col("is_first")).alias("ranges"), gathered(F.col("is_first")).alias("firsts")
    )


def _runs(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sorted ranges, with those that meet made one."""
    runs: list[list[int]] = []
    for start, end in ranges:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def cut_ranges(
    text: bytes, ranges: Iterable[tuple[int, int]], firsts: Iterable[tuple[int, int]] = (), whole_characters: bool = False
) -> tuple[bytes, int]:
    """The text without the given ranges but for ``firsts`` in them, and how many runs are cut.

    Both are sorted. With ``whole_characters``, a character that would be cut in part stays.
    """
    stay, cuts, i = _runs(firsts), [], 0
    for start, end in _runs(ranges):
        while i < len(stay) and stay[i][0] < end:
            cuts.append((start, stay[i][0]))
            start = stay[i][1]
            i += 1
        cuts.append((start, end))
    kept, at, n = [], 0, 0
    for start, end in cuts:
        while whole_characters and start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while whole_characters and start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            kept.append(text[at:start])
            at = end
            n += 1
    return b"".join([*kept, text[at:]]), n


def _cut_column(text: Column, found: Column, whole_characters: bool) -> Column:
    """A struct of ``kept`` and ``n_spans`` for a column made by :func:`packed`.

    One step unpacks texts and cuts them: Spark gives each Python step of a task a process
    of its own, and keeps it for later tasks.
    """

    @F.arrow_udf("kept binary, n_spans long")
    def cut(texts: pa.Array, *bounds: pa.Array) -> pa.Array:
        read = zstandard.ZstdDecompressor().decompress
        kept, n_spans = [], []
        for data, *ends in zip(texts, *bounds, strict=True):
            a, b, c, d = (x.as_py() or () for x in ends)
            rest, n = cut_ranges(read(data.as_py()), zip(a, b, strict=True), zip(c, d, strict=True), whole_characters)
            kept.append(rest)
            n_spans.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n_spans, pa.int64())], ["kept", "n_spans"])

    return cut(text, *[found[name][end] for name in ("ranges", "firsts") for end in ("start", "end")])


def _with_cut(docs: DataFrame, keep_first: bool, whole_characters: bool) -> DataFrame:
    """``docs`` as the struct ``doc``, with its text's ``n_bytes`` and what :func:`_cut_column` gives."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        "doc_id", F.hash(text).alias("text_hash"), text.cast("binary").alias("text"), F.struct(*docs.drop("text").columns).alias("doc")
    )
    ranges = repeated_ranges(keyed.select("doc_id", "text_hash", "text"), keep_first)
    # Whole texts move here, which costs least when they are compressed.
    moved = keyed.withColumn("n_bytes", F.octet_length("text").cast("long")).withColumn("text", packed(F.col("text")))
    same = moved.doc_id.eqNullSafe(ranges.doc_id) & (moved.text_hash == ranges.text_hash)
    found = F.struct("ranges", "firsts").alias("found")
    joined = moved.join(ranges, same, "left").select("doc", "n_bytes", "text", found)
    return joined.select("doc", "n_bytes", _cut_column(F.col("text"), F.col("found"), whole_characters).alias("cut"))


def measure_repeats(docs: DataFrame) -> DataFrame:
    """How much of every text repeats: sizes, number of removed runs and digest of the rest.

    A byte counts as repeated if a string of :data:`MIN_BYTES` bytes that covers it starts
    in any other place too, in the same text or another. Null texts count as empty;
    repeated rows repeat each other's text; other columns are ignored.
    """
    return _with_cut(docs.select("doc_id", "text"), False, False).select(
        "doc.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"),
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, in whole characters.

    The first copy of each string stays whole, in the row with the smallest ``doc_id`` (null
    before all others), unless ``keep_first`` is off. Rows that repeat both id and text are cut
    alike. Every row stays, with an empty text if all of it goes. ``n_chars``, if there, follows
    the new text; null texts become empty.
    """
    cut = _with_cut(docs, keep_first, True).withColumn("text", F.col("cut.kept").cast("string"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere."""
    return measure_repeats(read_table(spark, tables_dir, "documents"))
