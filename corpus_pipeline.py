"""Corpus preparation in stages: filter, deduplicate and pack the documents of a tables folder.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which ``run`` writes as
Parquet and reads back as the next stage's documents. All but the last return rows of
``documents`` with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightfold.llm import exact, jobs, packing, similar
from flightfold.llm.common import materialize, read_table
from flightfold.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return jobs.select_documents(docs, jobs.document_toxicity(spark, tables_dir, docs).where("predicted = 0"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are predicted to be of good quality."""
    return jobs.select_documents(docs, jobs.document_quality(spark, tables_dir, docs).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    with exact.new_index(spark) as index:
        return exact.keep_first(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return jobs.select_documents(docs, similar.similar_documents(docs).where("doc_id <=> component_id"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
