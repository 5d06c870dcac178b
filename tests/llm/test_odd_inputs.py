"""Every text operator on nulls, empty tables, repeated rows and clashing column names."""

from __future__ import annotations

import pytest

from orderlens.llm import (
    benchmark_leaks,
    context_mixing,
    conversations,
    fingerprints,
    host_trust,
    licenses,
    near_duplicates,
    pieces,
    quality,
    repeats,
)

# Extra columns bear names that the operators use themselves.
DOCS = "doc_id long, text string, n_chars long, text_hash string, fingerprint string, `key` int, ids int, root int, doc int, grade int"
LONG = "word " * 60_000
ROWS = [
    (1, "one two three four", 18, "a", "b", 1, 1, 1, 1, 1),
    (1, "one two three four", 18, "a", "b", 1, 1, 1, 1, 1),
    (2, None, None, None, None, None, None, None, None, None),
    (3, "", 0, "a", "b", 1, 1, 1, 1, 1),
    (None, "one two three four", 18, "a", "b", 1, 1, 1, 1, 1),
    (None, None, None, None, None, None, None, None, None, None),
    (4, LONG, len(LONG), "a", "b", 1, 1, 1, 1, 1),
    (5, "▁ \x00 ﷺ 😀\r\n\t  x", 15, "a", "b", 1, 1, 1, 1, 1),
]


def _benchmark(spark):
    return spark.createDataFrame([(1, "what is seen here"), (2, None), (None, "x")], "item_id long, text string")


def _labels(spark):
    rows = [(1, 1, 0), (3, 0, 1), (4, None, 0), (2, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def _fingerprinted(spark, docs):
    return docs.select("doc_id", fingerprints.fingerprint_column(docs.text).alias("fingerprint"))


EVERY_ROW = {
    "pieces": lambda spark, docs: pieces.encode_documents(docs, pieces.read_model()),
    "repeats": lambda spark, docs: repeats.measure_repeats(docs),
    "cut texts": lambda spark, docs: repeats.remove_repeats(docs),
    "licenses": lambda spark, docs: licenses.scan_licenses(docs),
    "quality": lambda spark, docs: quality.grade_documents(docs, _labels(spark)),
    "mixing": lambda spark, docs: context_mixing.score_texts(docs),
    "near duplicates": lambda spark, docs: near_duplicates.near_duplicate_components(docs),
    "fingerprints": _fingerprinted,
}


@pytest.mark.parametrize("name", EVERY_ROW)
def test_every_row_has_a_result(spark, name):
    got = EVERY_ROW[name](spark, spark.createDataFrame(ROWS, DOCS)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in ROWS)
    assert EVERY_ROW[name](spark, spark.createDataFrame([], DOCS)).count() == 0


FILTERS = {
    "leaks": lambda spark, docs: benchmark_leaks.drop_leaks(docs, _benchmark(spark)),
    "good": lambda spark, docs: quality.keep_good_documents(docs, _labels(spark)),
    "single": lambda spark, docs: near_duplicates.drop_near_duplicates(docs),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_rows_and_columns_as_they_are(spark, name):
    docs = spark.createDataFrame(ROWS, DOCS)
    kept = FILTERS[name](spark, docs)
    assert kept.schema.names == docs.schema.names
    assert {tuple(r) for r in kept.collect()} <= set(ROWS)
    assert FILTERS[name](spark, docs.limit(0)).count() == 0


def test_pages_and_conversations(spark):
    pages = spark.createDataFrame(
        [(1, None, None, 1), (None, "no address", "<a href=", 1), (2, "http://a.com/", None, 1), (2, "http://a.com/", None, 1)],
        "page_id long, url string, html string, host int",
    )
    assert host_trust.judge_pages(pages).count() == 4
    assert host_trust.judge_pages(pages.limit(0)).count() == 0
    turns = spark.createDataFrame(
        [(None, None, None, None, 1), (1, 1, "user", None, 1), (1, 1, "user", None, 1), (1, None, None, "x", 1)],
        "conv_id long, turn long, role string, text string, tree int",
    )
    assert {r.conv_id: r.n_turns for r in conversations.conversation_digests(turns).collect()} == {None: 1, 1: 3}
    assert conversations.conversation_digests(turns.limit(0)).count() == 0
