"""Document quality by the vote of similar labelled documents in a latent-semantic space.

The terms of a document are pairs of neighbouring character classes, with every ASCII
symbol a class of its own, and words that repeat the word before them. A bounded sample of
labelled documents gives the term weights and the main directions of the space. The sample's
vectors are broadcast; every document is compared with all of them in blocks, and the
nearest vote with their cosine as weight.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightfold.llm.common import by_batch
from flightfold.llm.shingles import word_hashes

SAMPLE = 4000
DIRECTIONS = 32
NEIGHBOURS = 15
BLOCK = 2000


def _classes() -> np.ndarray:
    """0 other control characters, 1 a-z, 2 A-Z, 3 digits, 4 space, 5 line feed, 6 beyond ASCII, then each symbol."""
    table = np.zeros(256, np.int64)
    for first, last, kind in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 3), (" ", " ", 4), ("\n", "\n", 5), ("\x80", "\xff", 6)):
        table[ord(first):ord(last) + 1] = kind
    symbols = np.flatnonzero((table == 0) & (np.arange(256) > 32) & (np.arange(256) < 127))
    table[symbols] = 7 + np.arange(len(symbols))
    return table


CLASSES = _classes()
KINDS = int(CLASSES.max()) + 1


def term_counts(text: str | None) -> np.ndarray:
    """How often each pair of classes occurs, and a word that repeats the last one."""
    data = (text or "").encode()
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    words = word_hashes(data)[0]
    return np.append(np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS), (words[1:] == words[:-1]).sum())


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        terms = unit(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * self.weights)
        return unit((terms - self.centre) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out = np.empty(len(counts))
        for start in range(0, len(counts), BLOCK):
            cosines = self.embed(counts[start:start + BLOCK]) @ self.vectors.T
            nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :NEIGHBOURS]
            weight = np.clip(np.take_along_axis(cosines, nearest, 1), 1e-6, None) ** 4
            out[start:start + BLOCK] = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """A model from the term counts of documents, one row each, and their labels."""
    rows = len(counts)
    weights = (np.log((1 + rows) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    terms = unit(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * weights)
    centre = terms.mean(0) if rows else np.zeros(terms.shape[1], np.float32)
    terms -= centre
    directions = np.linalg.eigh(terms.T @ terms)[1][:, ::-1][:, :DIRECTIONS]
    return QualityModel(weights, centre, directions, unit(terms @ directions), labels)


def learn(labelled: DataFrame) -> QualityModel:
    """A model from at most SAMPLE rows of ``labelled`` (doc_id, text, quality as 0 or 1); without any, every score is 0.5.

    One task fits this bounded sample, so Spark's driver receives only the small model.
    """
    def run(batches):
        counts, labels = [np.zeros((0, KINDS * KINDS + 1), np.float32)], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            counts += [term_counts(text).astype(np.float32)[None] for text in batch.column(1).to_pylist()]
        model = pickle.dumps(fit(np.concatenate(counts), np.array(labels, float)))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    sample = labelled.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("quality", "text")
    fitted = sample.coalesce(1).mapInArrow(run, "model binary").collect()  # no row at all if Spark knows the sample to be empty
    return pickle.loads(fitted[0].model) if fitted else fit(np.zeros((0, KINDS * KINDS + 1), np.float32), np.zeros(0))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from whole texts; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                counts = np.array([term_counts(text) for text in part.column(1).to_pylist()], np.float32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(counts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
