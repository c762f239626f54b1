"""Choosing the documents that look most like a target collection, by importance resampling.

Runs of one to three words are hashed into buckets. A bucket's gain is the logarithm of how much
more frequent it is in the target than in the corpus; a document's weight is the sum over its
runs, read from one array of gains. Random noise that depends on the document alone turns the
highest scores into a sample without replacement. Where these scores begin is found by a distributed
quickselect: a random row's key parts the rows that are still possible into those above, equal
and below, which are counted exactly, and the search goes on in one part. Only the chosen rows are sorted.
"""

from __future__ import annotations

import hashlib
import math
from itertools import repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightfold.llm.common import by_batch, in_groups, materialize

BUCKETS = 10_000
#: Bytes of words in lower case: digits, a-z and everything beyond ASCII; all others are white space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def run_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """(words, buckets): how many words ``text`` has, and the bucket of each run of one to three of them.

    A checksum goes on where that of the run before it ended, so every run costs one word.
    """
    words = (text or "").encode().translate(WORD_BYTES).split()
    spaced = [*map(add, repeat(b" "), words[1:])]
    one = [*map(crc32, words)]
    two = [*map(crc32, spaced, one)]
    three = map(crc32, spaced[1:], two)
    return len(words), np.array([*one, *two, *three], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for first, last in in_groups(texts := [text or "" for text in batch.column(0).to_pylist()]):
                total += np.bincount(np.concatenate([run_buckets(text)[1] for text in texts[first:last]]), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in ``target``, with one more run in every bucket."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a standard Gumbel variable that depends on ``seed`` and ``doc_id`` alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs`` (doc_id, text)."""
    def score(batch):
        columns = [[], [], [], []]
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            n_words, buckets = run_buckets(text.as_py())
            weight = int(gains[buckets].sum())
            for column, value in zip(columns, (n_words, len(buckets), weight, weight + noise(doc_id, seed))):
                column.append(value)
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(by_batch(score), "doc_id long, n_words long, n_features long, weight long, score long")


def _better(key: tuple[int, int | None]) -> Column:
    """Whether a row comes before ``key`` (score, doc_id): a higher score, or a smaller doc_id; a null one comes last."""
    score, doc_id = key
    smaller = F.col("doc_id").isNotNull() if doc_id is None else F.col("doc_id") < doc_id
    return (F.col("score") > score) | ((F.col("score") == score) & F.coalesce(smaller, F.lit(False)))


def _same(key: tuple[int, int | None]) -> Column:
    return (F.col("score") == key[0]) & F.col("doc_id").eqNullSafe(F.lit(key[1]))


def find_rank(rows: DataFrame, rank: int) -> tuple[int, int | None]:
    """The key (score, doc_id) of the row with this rank, from 1, in ``rows``, a finished table with at least so many."""
    possible, attempt = F.lit(True), 0
    while True:
        attempt += 1
        pivot = rows.where(possible).agg(F.min_by(F.struct("score", "doc_id"), F.xxhash64("doc_id", "score", F.lit(attempt))).alias("key")).first().key
        key = (pivot.score, pivot.doc_id)
        above, equal = rows.where(possible).agg(F.count(F.when(_better(key), 1)), F.count(F.when(_same(key), 1))).first()
        if rank <= above:
            possible = possible & _better(key)
        elif rank <= above + equal:
            return key
        else:
            rank -= above + equal
            possible = possible & ~_better(key) & ~_same(key)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, from 1, by descending score and then doc_id. No task gets more than a range of them."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    dealt = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = dealt.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.withColumn("inside", inside).join(F.broadcast(starts), "range").withColumn("rank", F.col("before") + F.col("inside")).drop("range", "before", "inside")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text); ``target`` has a column text.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn: those with the
    highest scores, of equal ones those with the smaller doc_id. rank numbers them in this order
    and is null for all others. A null or empty text has no runs and weighs 0. Rows that repeat a doc_id
    are documents of their own; if they also have the same score, any of them may be the one drawn.
    Without target texts only how rare its runs are counts. An empty table gives no rows.
    """
    scored = materialize(score_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed), "scored")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    nobody = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, nobody)
    last = find_rank(scored.where(able).select("doc_id", "score"), drawn)
    chosen = able & (_better(last) | _same(last))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    return _ranked(scored.where(chosen)).select(*columns, rank).unionByName(scored.where(~chosen).select(*columns, nobody))
