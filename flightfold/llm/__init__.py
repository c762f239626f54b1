"""Preparation of text corpora for language-model training: deduplication, filtering,
tokenisation, packing and chat rendering as Spark jobs.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them to whole tables. Nothing else in the library imports this package.
"""
