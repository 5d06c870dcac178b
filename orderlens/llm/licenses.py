"""License scan: which license notices a text holds, by an exact set-similarity join.

Windows of a text's words, across line ends, are joined with notice templates. A text
matches if so many words in a row as the longest template has twice hold at least the
threshold's share of a template's distinct words. Words are ordered from the one in the
fewest texts to the commonest, so a match must share one of a template's first few words;
length and position rule out most other pairs before the exact check.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import read_table

THRESHOLD = 0.9
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases that name a license wherever their words stand in a row, and their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# Sentences by which well-known licenses are granted, and their labels.
TEMPLATES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("licensed under the gnu general public license version 3", "gpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)


def _phrase_pattern(phrases=PHRASES) -> str:
    """A pattern of whole phrases in a row, in any case of A to Z."""
    any_phrase = "|".join(p.replace(" ", _GAP) for p, _ in phrases)
    return rf"(?i)(?<!{WORD[:-1]})(?:{any_phrase})(?!{WORD[:-1]})"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def phrase_places(text: Column, phrases=PHRASES) -> dict[str, Column]:
    """Columns n_words, n_base, first_word, last_word and base_labels of a text."""
    pattern = _phrase_pattern(phrases)
    held = text.rlike(pattern)
    around = F.split(text, pattern)
    places = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    plain = F.transform(places, lambda p: F.translate(F.regexp_replace(p, _GAP, " "), _UPPER, _UPPER.lower()))
    labels = F.array(*[F.when(F.array_contains(plain, p), label) for p, label in phrases])
    after = _count(F.element_at(around, -1), WORD) + _count(F.element_at(places, -1), WORD)
    n_words = _count(text, WORD)
    return {
        "n_words": n_words,
        "n_base": F.when(held, F.size(places).cast("long")).otherwise(F.lit(0).cast("long")),
        "first_word": F.when(held, _count(F.element_at(around, 1), WORD)),
        "last_word": F.when(held, n_words - after),
        "base_labels": F.when(held, F.array_compact(labels)).otherwise(F.array().cast("array<string>")),
    }


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_windows(texts: DataFrame, size: int, starts: list[str]) -> DataFrame:
    """Stretches of words, as key and said, of the texts that hold one of ``starts``.

    They overlap so that any ``size`` words in a row lie whole in one of them.
    """
    held = texts.where(F.arrays_overlap("said", _strings(starts)))
    first = F.sequence(F.lit(1), F.size("said"), F.lit(size))
    return held.select("key", F.explode(F.transform(first, lambda at: F.slice("said", at, 2 * size - 1))).alias("said"))


def notice_matches(texts: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Every (key, label, share) where words in a row hold at least ``threshold`` of a template.

    ``texts`` has key and text. Twice the longest template's words count as in a row, which
    leaves room for words put in between. The templates are few and given, so what depends
    on them alone (the order of their words, their prefixes) is small at any input size.
    """
    known = sorted({w for t, _ in templates for w in t.split()})
    size = 2 * max(len(t.split()) for t, _ in templates)
    texts = texts.select("key", F.split(F.translate("text", _UPPER, _UPPER.lower()), _GAP).alias("said"))
    counted = texts.select(F.explode(F.array_intersect("said", _strings(known))).alias("word")).groupBy("word").count().collect()
    count = {r["word"]: r["count"] for r in counted}
    order = sorted(known, key=lambda w: (count.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}
    prefixes = []
    for i, (template, label) in enumerate(templates):
        words = sorted(set(template.split()), key=place.get)
        need = ceil(threshold * len(words))
        prefixes += [(i, label, words, need, at, w) for at, w in enumerate(words[: len(words) - need + 1])]
    held = texts.sparkSession.createDataFrame(
        prefixes, "template int, label string, held array<string>, need int, held_at int, word string"
    )
    starts = sorted({p[-1] for p in prefixes})
    rows = word_windows(texts, size, starts).withColumn("words", F.array_intersect(_strings(order), "said"))
    rows = rows.select("*", F.explode(F.array_intersect("words", _strings(starts))).alias("word"))
    at = F.array_position("words", F.col("word")) - 1
    left = F.least(F.size("held") - F.col("held_at"), F.size("words") - at)
    pairs = rows.join(F.broadcast(held), "word").where((F.size("words") >= F.col("need")) & (left >= F.col("need") - F.col("held_at")))
    pairs = pairs.where(F.size(F.array_intersect("words", "held")) >= F.col("need"))
    runs = F.sequence(F.lit(1), F.greatest(F.size("said") - size + 1, F.lit(1)))
    shared = F.array_max(F.transform(runs, lambda at: F.size(F.array_intersect(F.slice("said", at, size), "held"))))
    found = pairs.select("key", "label", "need", F.size("held").alias("asked"), shared.alias("shared"))
    return found.where("shared >= need").select("key", "label", (F.col("shared") / F.col("asked")).alias("share"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every text of ``docs``.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word
    (the first and last of these places), base_labels, labels (those of the templates
    too) and score: 1 where a base phrase stands, else the largest share of a template.
    A null text counts as empty; repeated rows and null ids are kept and get the same
    result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text).alias("hash"))
    matches = notice_matches(docs.select(key.alias("key"), text.alias("text")))
    found = matches.groupBy("key").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    places = docs.select("doc_id", key.alias("key"), *[c.alias(n) for n, c in phrase_places(text).items()])
    every = F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>")))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return places.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        joined(F.array_distinct("base_labels")).alias("base_labels"),
        joined(every).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
