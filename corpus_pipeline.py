"""Turns raw documents into training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns it was given; the last returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.benchmark_leaks import drop_leaks
from orderlens.llm.frames import read_table, stored
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.pieces import encode_documents, read_model
from orderlens.llm.quality import keep_good_documents
from orderlens.llm.repeats import remove_repeats


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier selects, learned from ``labels``."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long passages that also stand elsewhere."""
    return remove_repeats(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", keep_clean),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
