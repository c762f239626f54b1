"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to one row
per digest, those that the index lacks are found by a sort-merge anti-join, which reads
the index without a shuffle, and are appended. Each digest carries the name of the batch that
brought it, so a batch that is added again after a failure gets the same answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold.llm.common import join_by_key, materialize, unused_name
from flightfold.session import run_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space replaced by one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


class DigestIndex:
    """The digests of all documents seen so far, each with the id of the document that stays.

    Used in a ``with`` block, the index leaves no entry in the session's catalogue; its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """Open the index in the folder ``path``, or begin an empty one there."""
        self.spark, self.name = spark, f"digests_{uuid.uuid4().hex}"
        spark.sql(f"""CREATE TABLE {self.name} (digest STRING, keep_id BIGINT, batch STRING) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *error) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
        """Add ``docs`` and return (doc_id, keep_id, group_size, kept, digest), one row for each of them.

        keep_id is the document that stays: the one that the index has, or else the
        smallest doc_id among equal texts. group_size counts the equal texts in ``docs``.
        Of rows that repeat both a doc_id and a text, one is kept. Null texts count as empty.
        A job that may be retried names its ``batch``: the same documents added again under the
        same name are judged as if for the first time. Without a name they are copies of themselves.
        """
        batch = batch or uuid.uuid4().hex
        rows = materialize(docs.select(
            docs[id_column].cast("long").alias("doc_id"), text_digest(docs[text_column]).alias("digest"))
            .withColumn("row", F.monotonically_increasing_id()), "digests")
        groups = materialize(rows.groupBy("digest").agg(
            F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size")), "groups")
        fresh = groups.hint("merge").join(self.entries(), "digest", "left_anti") \
            .select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))
        materialize(fresh, "fresh").write.insertInto(self.name)  # the index can't be read while it is written
        stays = groups.hint("merge").join(self.entries(), "digest").select(
            "digest", "first", "group_size", "keep_id", F.col("batch").eqNullSafe(F.lit(batch)).alias("new"))
        return join_by_key(rows, materialize(stays, "stays"), "digest", rows.count()).select(
            "doc_id", "keep_id", "group_size", (F.col("new") & (F.col("row") == F.col("first.row"))).alias("kept"), "digest")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared work folder."""
    return DigestIndex(spark, run_dir(spark, "digest-index"))


def keep_first(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that stay when they are added to ``index``, with all their columns."""
    kept = index.add(docs, batch=batch).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_digest(docs["text"]) == kept["kept_digest"])
    digest = unused_name(docs, "digest")
    return docs.join(kept, same, "left_semi").withColumn(digest, text_digest(F.col("text"))) \
        .dropDuplicates(["doc_id", digest]).drop(digest)
