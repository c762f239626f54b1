"""Removal of passages that repeat across documents, by overlapping windows of sentences.

Three consecutive sentences are one window. So are one or two that are long together, and
all of a text that has only one or two. A window that occurs more than once anywhere stays
where it occurs first, by doc_id and position; the sentences that later occurrences
cover are removed, overlapping ones together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.llm.common import join_by_key, materialize
from flightfold.llm.shingles import mix

SENTENCES = 3
#: Sentences are long from so many words on, or so many bytes, as some scripts put no spaces between words.
LONG_WORDS, LONG_BYTES = 50, 300
CLOSING = "\"'”’»)\\]」』）"
FULL_WIDTH = "。！？"
#: Where a sentence ends within a line: before white space, or right after a full-width mark.
#: Each pattern begins with a cheap test that fails at most letters.
END_AT_SPACE = rf"(?=\s)(?<![\w,])(?<=[.!?…؟۔।॥{FULL_WIDTH}][{CLOSING}]{{0,2}})(?=\s+\S)"
END_AT_MARK = rf"(?<=[’-？])(?<=[{FULL_WIDTH}][{CLOSING}]?)(?=[^\s{FULL_WIDTH}{CLOSING}])"
SPACE = " \t\r\f\x0b"


def _pieces(text: str) -> Column:
    """All sentences of a text and its blank lines, in order, with the number of their line."""
    def split_at(end):
        return F.flatten(F.transform(F.split(text, "\n"), lambda line, at: F.transform(
            F.split(line, end), lambda piece: F.struct(at.alias("line"), piece.alias("piece")))))

    # Most texts have no full-width mark, and looking for one is much faster than trying its pattern at every letter.
    marked = F.contains(text, F.lit(FULL_WIDTH[0])) | F.contains(text, F.lit(FULL_WIDTH[1])) | F.contains(text, F.lit(FULL_WIDTH[2]))
    return F.when(marked, split_at(f"{END_AT_SPACE}|{END_AT_MARK}")).otherwise(split_at(END_AT_SPACE))


def _windows(batches):
    """(doc_id, text_hash, window, from, to) for the windows of ``sentences`` (at, hash, bytes, words): their hash, first and last place."""
    for batch in batches:
        sentences = batch.column("sentences")
        of_text = sentences.value_lengths().to_numpy(zero_copy_only=False)
        at, hashes, length, words = (column.to_numpy(zero_copy_only=False) for column in sentences.flatten().flatten())
        text = np.repeat(np.arange(len(of_text)), of_text)
        left = np.cumsum(of_text)[text] - np.arange(len(text))  # sentences of the text from this one on
        for size in range(1, SENTENCES + 1):
            starts = np.flatnonzero(left >= size)
            if size < SENTENCES:
                long = (sum(words[starts + i] for i in range(size)) >= LONG_WORDS) | (sum(length[starts + i] for i in range(size)) >= LONG_BYTES)
                starts = starts[long | (of_text[text[starts]] == size)]
            window = np.full(len(starts), size, np.uint64)
            for i in range(size):
                window = mix(window + hashes[starts + i].view(np.uint64))
            rows = pa.array(text[starts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(window.view(np.int64)),
                 pa.array(at[starts], pa.int32()), pa.array(at[starts + size - 1], pa.int32())], ["doc_id", "text_hash", "window", "from", "to"])


def _kept_text(i: Column, k: Column) -> Column:
    """Piece ``i``, the ``k``-th that is kept, after a line feed if it starts a line."""
    own, line_before = F.get("pieces", i), F.get("pieces", F.get("kept", k - 1))["line"]
    starts_line = line_before.isNull() | (line_before < own["line"])
    cut_before = starts_line & (F.get("pieces", i - 1)["line"] == own["line"])
    return F.concat(F.when(line_before < own["line"], "\n").otherwise(""),
                    F.when(cut_before, F.ltrim(own["piece"], F.lit(SPACE))).otherwise(own["piece"]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, removed_lines, removed_sentences), one row for each row of ``docs`` (doc_id, text, ...).

    Sentences end at line feeds and after full stops, question and exclamation marks; they are
    compared exactly, but for white space around them. Blank lines (only white space) belong to no
    window and stay, and so does null. ``removed_lines`` counts the lines of which nothing is left.
    Rows that repeat a doc_id and a text count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    trimmed = F.filter(F.transform(_pieces("text"), lambda x, at: F.struct(at.alias("at"), F.btrim(x["piece"], F.lit(SPACE)).alias("said"))),
                       lambda x: x["said"] != "")
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(trimmed, lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["said"]).alias("hash"), F.octet_length(x["said"]).alias("bytes"),
        (F.length(x["said"]) - F.length(F.replace(x["said"], F.lit(" "), F.lit(""))) + 1).alias("words"))).alias("sentences"))
    windows = materialize(hashed.mapInArrow(_windows, "doc_id long, text_hash long, window long, from int, to int"), "windows")
    # counted first, so that only windows that repeat are ordered
    repeated = materialize(windows.groupBy("window").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "repeated")
    found = materialize(join_by_key(windows, repeated, "window", windows.count()), "found")
    first = materialize(found.groupBy("window", "group_size").agg(F.min(F.struct("doc_id", "text_hash", "from", "to")).alias("first")), "first")
    found = join_by_key(found.drop("group_size"), first, "window", found.count())
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    # in the document of the first occurrence, sentences of that occurrence stay
    start = F.when(same, F.greatest("from", F.col("first.to") + 1)).otherwise(F.col("from"))
    covered = found.select("doc_id", "text_hash", F.struct(start.alias("from"), "to").alias("range")).where("range.from <= range.to") \
        .groupBy("doc_id", "text_hash").agg(F.collect_set("range").alias("covered"))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).alias("d")
    match = F.expr("d.doc_id <=> c.doc_id and d.text_hash = c.text_hash")
    joined = texts.join(covered.alias("c"), match, "left").select("d.doc_id", "d.text", "c.covered")
    removed = F.filter(F.flatten(F.transform("covered", lambda x: F.sequence(x["from"], x["to"]))),
                       lambda i: F.btrim(F.get("pieces", i)["piece"], F.lit(SPACE)) != "")
    rest = joined.withColumn("pieces", F.when(F.col("covered").isNotNull(), _pieces("text"))) \
        .withColumn("kept", F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), removed))
    lines = F.size(F.array_distinct(F.transform("kept", lambda i: F.get("pieces", i)["line"])))
    return rest.select(
        "doc_id", F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(F.transform("kept", _kept_text), "")).alias("text"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.element_at("pieces", -1)["line"] + 1 - lines).alias("removed_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.size("pieces") - F.size("kept")).alias("removed_sentences"))
