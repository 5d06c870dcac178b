"""Conversations from reply trees, one formatted text for each path from root to leaf.

In the text each turn stands as ``<turn ROLE>TEXT</turn>`` on a line of its own. Where a
text itself holds ``<turn`` or ``</turn``, a backslash follows its ``<``; backslashes that
already stand there are kept, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import stored

LEARNED_ROLE = "assistant"
_END = "</turn>\n"
_RANK_PARTS = 64


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a mark of the template."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Turns of plain conversations as trees without branches.

    ``turns`` has conv_id, turn, role and text. Turns that share a number follow each
    other by role and text, those without a number come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("id", F.row_number().over(order).cast("long"))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        "id",
        F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def one_row_each(messages: DataFrame) -> DataFrame:
    """``messages`` with one row per tree and id: the one with the smallest parent, role, text and score.

    NULL is the smallest value, so a message that is given as a root too is a root.
    """
    row = F.struct("parent", "role", "text", "score")
    return messages.groupBy("tree", "id").agg(F.min(row).alias("row")).select("tree", "id", "row.*")


def reply_paths(messages: DataFrame) -> DataFrame:
    """The path from the root to every leaf, as an array of message ids.

    ``messages`` has tree, id and parent. Of rows that repeat a tree and id, the one with
    the smallest parent counts, NULL before all others. Each join of the paths
    with themselves doubles their length, so a thread of n replies takes log2(n) joins.
    A message whose parent is missing is a root; messages in a ring of replies have no
    root and are on no path. A null tree is a tree like any other.
    """
    nodes = messages.groupBy("tree", "id").agg(F.min(F.struct("parent")).alias("row")).select("tree", "id", "row.parent")
    ids = nodes.select(F.col("tree").alias("t"), F.col("id").alias("i"))
    inside = (F.col("tree").eqNullSafe(F.col("t"))) & (F.col("parent") == F.col("i"))
    rows = stored(
        nodes.join(ids, inside, "left").select(
            "tree", "id", F.col("i").alias("above"), F.array("id").alias("path")
        )
    )
    parents = rows.where("above is not null").select(F.col("tree").alias("t"), F.col("above").alias("i")).distinct()
    has_reply = (F.col("tree").eqNullSafe(F.col("t"))) & (F.col("id") == F.col("i"))
    leaves = nodes.join(parents, has_reply, "left_anti").select("tree", "id")
    while not rows.where("above is not null").isEmpty():
        upper = rows.select(
            F.col("tree").alias("t"), F.col("id").alias("i"), F.col("above").alias("next"), F.col("path").alias("start")
        )
        reached = (F.col("tree").eqNullSafe(F.col("t"))) & (F.col("above") == F.col("i"))
        longer = rows.where("above is not null").join(upper, reached).select(
            "tree", "id", F.col("next").alias("above"), F.concat("start", "path").alias("path")
        )
        in_ring = F.coalesce(F.array_contains("path", F.col("above")), F.lit(False))
        rows = stored(rows.where("above is null").union(longer.where(~in_ring)))
    leaf = leaves.select(F.col("tree").alias("t"), F.col("id").alias("i"))
    return rows.join(leaf, has_reply, "left_semi").select("tree", F.col("id").alias("leaf"), "path")


def best_paths(paths: DataFrame, per_tree: int) -> DataFrame:
    """The ``per_tree`` paths of each tree with the highest score; ties go to the smaller leaf.

    Paths are first ranked in parts of a tree, so that none gathers in one task.
    """
    order = [F.desc_nulls_last("score"), F.asc("leaf")]
    part = F.pmod(F.xxhash64("leaf"), F.lit(_RANK_PARTS))
    for keys in (["tree", part], ["tree"]):
        ranked = paths.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        paths = ranked.where(F.col("rank") <= per_tree)
    return paths


def format_conversations(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """One formatted conversation for each chosen path of each reply tree.

    ``messages`` has tree, id, parent, role, text and score. A path's score is the mean
    score of its messages; ``per_tree`` keeps the best ones, None all. Returns tree,
    leaf, score, ``formatted`` and ``loss_spans``: start and length, in characters, of
    the texts to learn from. Null roles and texts count as empty; no rows give no rows.
    Repeated messages count once, see :func:`one_row_each`.
    """
    return _format_unique(one_row_each(messages), per_tree)


def _format_unique(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    steps = reply_paths(messages).select("tree", "leaf", F.posexplode("path").alias("at", "step"))
    said = messages.select(
        F.col("tree").alias("t"), "id", "role", "score", escaped(F.coalesce("text", F.lit(""))).alias("said")
    )
    same = (F.col("tree").eqNullSafe(F.col("t"))) & (F.col("step") == F.col("id"))
    steps = steps.join(said, same)
    if per_tree is not None:
        scores = steps.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
        chosen = best_paths(scores, per_tree).select(F.col("tree").alias("ct"), F.col("leaf").alias("cl"))
        kept = (F.col("tree").eqNullSafe(F.col("ct"))) & (F.col("leaf") == F.col("cl"))
        steps = steps.join(chosen, kept, "left_semi")
    opening = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">"))
    steps = steps.withColumn("opening", opening)
    size = F.char_length("opening") + F.char_length("said") + len(_END)
    before = Window.partitionBy("tree", "leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("opening")
    turn = F.struct(
        "at",
        F.concat("opening", "said", F.lit(_END)).alias("line"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
        F.struct(start.alias("start"), F.char_length("said").cast("long").alias("length")).alias("span"),
    )
    whole = steps.select("tree", "leaf", "score", turn.alias("turn")).groupBy("tree", "leaf")
    turns = whole.agg(F.avg("score").alias("score"), F.array_sort(F.collect_list("turn")).alias("turns"))
    return turns.select(
        "tree",
        "leaf",
        "score",
        F.array_join("turns.line", "").alias("formatted"),
        F.filter("turns", lambda t: F.coalesce(t["learned"], F.lit(False)))["span"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    lines = F.slice(F.split(formatted, _END), 1, F.size(F.split(formatted, _END)) - 1)
    return F.transform(
        lines,
        lambda line: F.struct(
            F.url_decode(F.regexp_extract(line, "^<turn ([^>]*)>", 1)).alias("role"),
            unescaped(F.regexp_replace(line, "^<turn [^>]*>", "")).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    said = F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(said, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and returns sizes and digests of what reads back from it."""
    texts = _format_unique(linear_replies(turns))
    read = texts.select(
        F.col("tree").alias("conv_id"),
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
