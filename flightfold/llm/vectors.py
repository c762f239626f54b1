"""Near-duplicate vectors by randomised-rotation binary codes with exact recomputation.

Every unit vector is turned by one random rotation and kept as the signs of its
coordinates, with a correction factor: the inner product of the vector and its code.
The inner product of another rotated vector with the code, divided by that factor, is
an unbiased estimate of the cosine, and its error has a known spread. Only pairs whose
confidence bound reaches the threshold are computed exactly in double precision.

Vectors of a label are dealt into blocks, and each pair of blocks of the same label is one
unit of work, so a label with very many vectors is spread over many tasks. A pair of blocks
returns counts per vector and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightfold.llm.common import connected_components, join_by_key, materialize

THRESHOLD = 0.93
BLOCK = 1024
#: Standard deviations that an estimate may lie below the cosine; fewer than one pair in a million lies lower.
CONFIDENCE = 5.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed signs, correction factors) of rotated unit vectors."""
    positive = rotated > 0
    return np.packbits(positive, axis=1), np.abs(rotated).sum(1) / np.sqrt(rotated.shape[1])


def estimated_cosines(codes: np.ndarray, factors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosine of every query (rows, rotated) with every coded vector (columns)."""
    size = queries.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    return queries.astype(np.float32) @ signs.T / factors.astype(np.float32)


def lowest_estimate(factors: np.ndarray, size: int, threshold: float) -> np.ndarray:
    """For each coded vector, the lowest estimate that a pair at ``threshold`` gives, with CONFIDENCE."""
    spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) / np.maximum(factors, 1e-9) ** 2 * (1 - threshold ** 2) / max(1, size - 1))
    return threshold - CONFIDENCE * spread


def links_between(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``left`` and ``right`` have a cosine of at least ``threshold``."""
    turn = rotation(left.shape[1])
    codes, factors = binary_codes(right @ turn)
    linked = estimated_cosines(codes, factors, left @ turn) >= lowest_estimate(factors, left.shape[1], threshold)
    rows = np.flatnonzero(linked.any(1))
    columns = np.flatnonzero(linked.any(0))
    found = np.zeros(linked.shape, bool)
    if len(rows) * len(columns) > 8 * linked.sum():
        a, b = np.nonzero(linked)
        found[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
    else:
        found[np.ix_(rows, columns)] = (left[rows] @ right[columns].T >= threshold) & linked[np.ix_(rows, columns)]
    return found


def spanning_links(found: np.ndarray) -> list[tuple[int, int]]:
    """As few links (row, column) as join the same rows and columns that all of them join."""
    links = []
    rows, columns = found.any(1), found.any(0)  # not reached yet
    while rows.any():
        waiting = [int(np.argmax(rows))]
        rows[waiting] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(found[row] & columns).tolist():
                columns[column] = False
                more = np.flatnonzero(found[:, column] & rows).tolist()
                rows[more] = False
                links += [(row, column), *((other, column) for other in more)]
                waiting += more
    return links


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding, label).

    Vectors are compared if their labels are equal and not null. n_links counts the other
    rows with a cosine of at least ``threshold``; component_id is the smallest vec_id
    reachable by links, the row's own included; kept says whether that is the row itself.
    A vector that is null, empty, zero, or holds null or non-finite components has no links.
    """
    size = F.size("embedding")
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & (size > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = materialize(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"))
        .withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))), "vectors")
    # equal vectors are compared once
    distinct = materialize(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"),
        F.count(F.lit(1)).alias("group_size")), "distinct")
    compared = materialize(_compare(distinct, threshold, block), "compared")
    counts = compared.where("other is null").groupBy("node").agg(F.sum("n").alias("n"))
    edges = compared.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))
    components = connected_components(distinct.select("node"), edges)
    of_node = distinct.select("node", "first_id", "group_size").join(components, "node").join(counts, "node", "left")
    of_node = materialize(of_node, "components")
    smallest = of_node.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = materialize(of_node.join(smallest, "component").select(
        "node", "group_size", "component_id", (F.coalesce("n", F.lit(0)) + F.col("group_size") - 1).alias("n_links")), "classes")
    linked = join_by_key(rows.where("node is not null").select("vec_id", "node"), classes, "node", rows.count())
    alone = rows.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compare(distinct: DataFrame, threshold: float, block: int) -> DataFrame:
    """Rows (node, n, null): linked rows of other nodes; and rows (node, null, other): links that join all that are linked."""
    distinct = distinct.withColumn("size", F.size("embedding"))
    sizes = distinct.groupBy("label", "size").agg(F.count(F.lit(1)).alias("members"))
    dealt = distinct.join(sizes, ["label", "size"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / block)).cast("int"))
    blocks = materialize(dealt.groupBy("label", "size", "block").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("group_size").alias("weights"),
        F.flatten(F.collect_list("embedding")).alias("vectors")), "blocks")
    left, right = (blocks.select("label", "size", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "nodes", "weights", "vectors")))
                   for side in "ab")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield _compare_blocks({name: batch.column(name)[i] for name in batch.schema.names}, threshold)

    # the pairs of block numbers first, so that the blocks themselves are dealt out by block and not by label
    pairs = left.select("label", "size", "block_a").join(right.select("label", "size", "block_b"), ["label", "size"]) \
        .where("block_a <= block_b").join(left, ["label", "size", "block_a"]).join(right, ["label", "size", "block_b"])
    return pairs.mapInArrow(run, "node long, n long, other long")


def _compare_blocks(pair: dict, threshold: float) -> pa.RecordBatch:
    size, same = pair["size"].as_py(), pair["block_a"].as_py() == pair["block_b"].as_py()

    def side(name):
        nodes, weights, vectors = (pair[f"{part}_{name}"].values.to_numpy() for part in ("nodes", "weights", "vectors"))
        vectors = vectors.reshape(-1, size) / np.abs(vectors.reshape(-1, size)).max(1, keepdims=True)
        return nodes, weights, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    (nodes_a, weights_a, left), (nodes_b, weights_b, right) = side("a"), side("b")
    found = links_between(left, right, threshold)
    if same:
        found = np.triu(found | found.T, 1)
    n_a, n_b = found @ weights_b, weights_a @ found
    links = spanning_links(found)
    a, b = (np.array([link[i] for link in links], int) for i in (0, 1))
    none = [None] * (len(nodes_a) + len(nodes_b))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([nodes_a, nodes_b, nodes_a[a]])),
         pa.array([*n_a.tolist(), *n_b.tolist(), *[None] * len(links)], pa.int64()),
         pa.array([*none, *nodes_b[b].tolist()], pa.int64())], ["node", "n", "other"])
