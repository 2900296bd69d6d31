"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface: DataFrames in,
DataFrames out.  ``queries`` applies them to a folder of Parquet tables.
"""
