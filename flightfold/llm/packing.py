"""Packing of tokenised documents into training windows of a fixed length.

Documents are cut into pieces of at most one window. The plan is made on the histogram
of piece lengths alone: all combinations of two or three lengths that fill a window
exactly are enumerated, non-negative least squares finds how often to repeat each so
that together they use up the histogram, and the rounded counts are taken as far as
pieces last. What remains is packed greedily, longest first, into the fullest window with room.
The plan's size depends on the window, never on the number of documents. Each piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightfold.llm.common import materialize
from flightfold.llm.tokens import token_ids

WINDOW = 2048
#: Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 2000


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All sets of at most three of ``lengths`` that add up to ``window``, longest first, padded with zeros."""
    has = np.zeros(window + 1, bool)
    has[lengths] = True
    has[0] = True
    found = []
    for longest in lengths[(lengths * 3 >= window)]:
        second = np.arange((window - longest + 1) // 2, min(longest, window - longest) + 1)
        third = window - longest - second
        second, third = second[(ok := has[second] & has[third])], third[ok]
        found.append(np.stack([np.full_like(second, longest), second, third], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def repeat_counts(sets: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares: how often to use each set so that their lengths add up to ``histogram``.

    Multiplicative updates keep every count non-negative and never increase the squared error.
    """
    used = sets > 0
    target = np.where(used, histogram[sets], 0).sum(1).astype(float)
    counts = np.full(len(sets), histogram.sum() / (3 * max(1, len(sets))))
    for _ in range(rounds):
        filled = np.bincount(sets.ravel(), np.repeat(counts, 3), len(histogram))
        counts *= target / np.maximum(np.where(used, filled[sets], 0).sum(1), 1e-12)
    return counts


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) of windows that hold every piece of ``histogram[length]`` exactly once."""
    left = histogram.astype(np.int64).copy()
    plan = []
    sets = combinations(np.flatnonzero(left), window)
    if len(sets):
        rounded = np.diff(np.floor(np.cumsum(repeat_counts(sets, left)) + 0.5), prepend=0).astype(int)
        for i in np.flatnonzero(rounded):
            lengths = tuple(int(x) for x in sets[i] if x)
            repeats = min(int(rounded[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if repeats > 0:
                plan.append((repeats, lengths))
                for x in lengths:
                    left[x] -= repeats
    open_windows: dict[int, list] = defaultdict(list)  # by room left
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in range(length, window):
            while count and open_windows[room]:
                repeats, lengths = open_windows[room].pop()
                each = min(room // length, max(1, count // repeats))
                taken = min(repeats, count // each)
                if taken < repeats:
                    open_windows[room].append((repeats - taken, lengths))
                open_windows[room - each * length].append((taken, lengths + (length,) * each))
                count -= taken * each
            if not count:
                break
        each = window // length
        if count >= each:
            open_windows[window - each * length].append((count // each, (length,) * each))
        if count % each:
            open_windows[window - count % each * length].append((1, (length,) * (count % each)))
    return plan + [x for group in open_windows.values() for x in group]


def place(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``window`` and a ``doc_id`` and ``start``.

    ``pieces`` must be a finished table, as it is read three times. No other column is
    looked at, and pieces that agree in all three are interchangeable. A length shared by
    very many pieces is ranked in many groups, so no task gets all of it.
    """
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``window`` rows
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.items():
        histogram[length] = count
    slots = defaultdict(lambda: ([0], [], []))  # by length: ranks where slots begin, first sequence, offset
    sequence = 0
    for repeats, lengths in plan_windows(histogram, window):
        offset = 0
        for length in lengths:
            ends, firsts, offsets = slots[length]
            ends.append(ends[-1] + repeats)
            firsts.append(sequence)
            offsets.append(offset)
            offset += length
        sequence += repeats
    table = {length: tuple(np.array(x, np.int64) for x in parts) for length, parts in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def find_place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for one, rows in length.groupby(length).indices.items():
            ends, firsts, offsets = table[one]
            ranks = rank.to_numpy()[rows]
            slot = np.searchsorted(ends, ranks, "right") - 1
            out[rows, 0], out[rows, 1] = firsts[slot] + ranks - ends[slot], offsets[slot]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    groups = 1 + int(histogram.sum()) // RANKED_TOGETHER
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "start")))
    placed = ranked.join(starts, ["length", "_group"]).withColumn(
        "_place", find_place("length", F.col("_before") + F.col("_rank") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def cut_documents(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): tokenised documents in pieces of at most ``window`` ids."""
    ids = token_ids(docs, path).withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    starts = ids.select("*", F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(window))).alias("start"))
    return starts.select("doc_id", "start", F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).alias("length"),
                         "doc_tokens", F.expr(f"substring(ids, int(4 * start + 1), {4 * window})").alias("ids"))


def pack_documents(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """Cut, pack and describe every document of ``docs`` (doc_id, text).

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A null or empty text is the end id alone. An empty table gives no rows.
    """
    pieces = materialize(cut_documents(docs, path, window), "pieces")
    return place(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), window)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the ids of each packed window, from placed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all, part: F.concat(all, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
