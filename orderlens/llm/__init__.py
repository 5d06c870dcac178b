"""Operators that prepare text for language-model training.

Each module holds one operator on plain DataFrames and the query that applies it
to a folder of Parquet tables. Nothing else in the package depends on these.
"""
