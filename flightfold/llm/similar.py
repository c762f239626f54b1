"""Near-duplicate documents: an exact similarity join of shingle sets by partition signatures.

The space of shingles is dealt into parts. Sets that differ little hold the same shingles in
some parts, and a hash of what a set holds in its parts is a signature that similar sets share.

Small sets are put into size bands so wide that sets with a Jaccard similarity of 0.8 lie in
the same or in neighbouring bands. In a band, two such sets differ in at most k shingles; so
with k + 2 parts, their signatures cover all subsets of all but k parts.

For larger sets, the parts are so fine that each holds a single shingle. A similar set lacks at
most a fifth of a set's shingles; so one more signature suffices if all sets choose theirs in
the same order. Shingles of widespread passages come last in that order, the commonest at the
end, which keeps documents apart that share only such a passage. The first signature that two
similar sets share has few others before it; pairs that meet later than that are passed over.

Documents that share a signature are compared exactly. At first, all of a bucket are compared
with its most central ones, which joins large groups of near copies; then those of a bucket
that are still apart are compared with each other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightfold.llm.common import Steps, connected_components, join_by_key, materialize
from flightfold.llm.shingles import mix, set_id, shingle_sets

#: Up to this many differences, signatures cover subsets of k + 2 parts.
FEW = 4
#: So many of the most widespread shingles are put in order when signatures are chosen. It affects speed, never results.
WIDESPREAD = 500_000
#: With how many of its central sets all of a bucket are compared, one step after another. In the last step, all that is still apart is compared.
CENTRAL = (1, 16, None)
SKETCH = ("p0", "p1", "p2", "p3")


@cache
def band_of(size: int) -> int:
    """Bands are [1, 1], [2, 2], ..., [5, 6], [7, 8], ...: each ends at 5/4 of its first size."""
    band = 0
    while band_end(band) < size:
        band += 1
    return band


@cache
def band_end(band: int) -> int:
    return (1 if band == 0 else band_end(band - 1) + 1) * 5 // 4


def most_differences(band: int) -> int:
    """In how many shingles similar sets of this band, or of this one and the band below, can differ.

    With sizes a and b, a similarity of 0.8 leaves at most (a + b) / 9 differences.
    """
    return 2 * band_end(band) // 9


@cache
def single_signatures(size: int) -> int:
    """How many signatures of single shingles a set of ``size`` has."""
    return size // 5 + 1 if most_differences(band_of(size) + 1) > FEW else 0


def signatures(hashes: np.ndarray, spread: np.ndarray | None = None) -> np.ndarray:
    """The signatures of one set: those of subsets of parts, then ``single_signatures`` of single shingles in their order.

    ``spread`` tells by rank how widespread each shingle is.
    """
    found = []
    own = band_of(len(hashes))
    for band in (own, own + 1):
        most = most_differences(band)
        if not 0 < most <= FEW:
            continue  # without differences, sets are similar only if they are equal
        seed = np.uint64(band * 0x10001)
        dealt = mix(hashes + seed)
        sums = np.zeros(most + 2, np.uint64)
        np.add.at(sums, (dealt >> np.uint64(32)) % np.uint64(most + 2), mix(dealt))
        subsets = np.array([*combinations(range(most + 2), 2)])
        weights = mix(np.arange(1, most + 3, dtype=np.uint64))
        found.append(mix(mix(sums + weights)[subsets].sum(1, dtype=np.uint64) + seed))
    order = np.argsort(hashes) if spread is None else np.lexsort((hashes, spread))
    return np.concatenate([*found, hashes[order[:single_signatures(len(hashes))]]])


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles in each of 256 cells, as SKETCH integers.

    Every shingle in which two sets differ changes one parity; so they differ in at least as many shingles as parities.
    """
    return np.packbits(np.bincount((hashes & np.uint64(255)).astype(np.int64), minlength=256) & 1).view(np.int64)


def fine_parities(hashes: np.ndarray) -> bytes:
    """Like ``parities``, of two to four cells for each shingle, so that they tell large sets apart as well."""
    cells = 2 << len(hashes).bit_length()
    return np.packbits(np.bincount((hashes & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


def fewest_differences(one: bytes, other: bytes) -> int:
    """In at least how many shingles two sets with these fine parities differ."""
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(x) < len(y):  # with half as many cells, each holds what two held
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _describe(batches):
    for batch in batches:
        sets = [*shingle_sets(batch.column(1).to_pylist())]
        ids = [set_id(x) if len(x) else None for x in sets]
        sketches = np.array([parities(x) for x in sets]).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.int64()), *map(pa.array, sketches)],
            ["doc_id", "n_shingles", "set_id", *SKETCH])


def _repeated(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 5000):
            sets = [*shingle_sets(batch.column(0).slice(start, 5000).to_pylist())]
            shingles, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= 3
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])


def widespread_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Up to WIDESPREAD shingles that most documents have, sorted, and their ranks from 1, the commonest last."""
    counts = docs.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    commonest = counts.orderBy(F.desc("n"), "shingle").limit(WIDESPREAD).toPandas()
    shingles, n = (commonest[column].to_numpy(np.int64) for column in ("shingle", "n"))
    shingles = shingles.view(np.uint64)
    ranks = np.empty(len(n), np.int32)
    ranks[np.lexsort((shingles, n))] = np.arange(1, len(n) + 1)
    order = np.argsort(shingles)
    return shingles[order], ranks[order]


def _sign(known: np.ndarray, ranks: np.ndarray):
    def run(batches):
        seen = set()  # of this task, so that its copies of a text count once
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids, found, places = [], [], []
                for hashes in shingle_sets(batch.column(0).slice(start, 500).to_pylist()):
                    if len(hashes) and (id := set_id(hashes)) not in seen:
                        seen.add(id)
                        spread = None
                        if len(known):
                            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                            spread = np.where(known[at] == hashes, ranks[at], 0)
                        found.append(signatures(hashes, spread))
                        places.append(np.maximum(np.arange(len(found[-1])) - len(found[-1]) + single_signatures(len(hashes)), 0))
                        ids.append(id)
                if ids:
                    repeated = np.repeat(np.array(ids, np.int64), [len(x) for x in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(repeated), pa.array(np.concatenate(places), pa.int32())],
                        ["signature", "set_id", "place"])
    return run


def _shingles(batches):
    seen = set()  # of this task; a set that comes twice from different tasks gives a link twice, which does no harm
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            sets = {set_id(x): x for x in shingle_sets(batch.column(0).slice(start, 500).to_pylist()) if len(x)}
            new = {id: x for id, x in sets.items() if id not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*new], pa.int64()), pa.array([fine_parities(x) for x in new.values()], pa.binary()),
                 pa.array([x.view(np.int64) for x in new.values()], pa.list_(pa.int64()))], ["set_id", "fine", "shingles"])


def _near(batches):
    """Pairs (a, b, size, fine_a, fine_b) that may be similar by their fine parities; ``size`` is that of both sets together."""
    for batch in batches:
        a, b, size, *fine = (column.to_pylist() for column in batch.columns)
        near = [9 * fewest_differences(x, y) <= n for n, x, y in zip(size, *fine)]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, steps: Steps) -> DataFrame:
    """``pairs`` (a, b) of set ids whose sets have a Jaccard similarity of at least 0.8, as a finished table."""
    needed = steps.write(_either(pairs), "needed")
    # As finished tables both lists have a known size, so that texts are shuffled only if the lists are long.
    owners = steps.write(sets.join(needed, "set_id").select(F.col("first_doc").alias("doc_id")).distinct(), "owners")
    content = steps.write(docs.join(owners, "doc_id", "left_semi").select("text").mapInArrow(_shingles, "set_id long, fine binary, shingles array<long>")
                          .join(needed, "set_id", "left_semi").withColumn("size", F.size("shingles")), "shingles")
    # Parities are much smaller than sets, so most pairs that aren't similar are told apart before any set is shuffled.
    sketches = content.select("set_id", "size", "fine")
    both = pairs.join(sketches.toDF("b", "size_b", "fine_b"), "b").join(sketches.toDF("a", "size_a", "fine_a"), "a")
    near = steps.write(both.select("a", "b", F.expr("size_a + size_b").alias("size"), "fine_a", "fine_b").mapInArrow(_near, "a long, b long"), "near")
    compared = content.join(steps.write(_either(near), "compared"), "set_id", "left_semi").select("set_id", "shingles")
    one, other = compared.toDF("a", "of_a"), compared.toDF("b", "of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = steps.write(near.join(other, "b").join(one, "a").where(100 * shared >= 80 * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"), "links")
    steps.delete(needed, owners, content, near)
    return links


def _either(pairs: DataFrame) -> DataFrame:
    """(set_id): each set of ``pairs`` once."""
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()


def _components(members: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of all ``sets``, linked where two ``members`` of a bucket are similar."""
    steps = Steps(docs.sparkSession)
    nodes = sets.select(F.col("set_id").alias("node"))
    components = nodes.withColumn("component", F.col("node"))
    links = compared = None
    for central in CENTRAL:
        labelled = members.join(components.toDF("set_id", "component"), "set_id")
        pairs = _possible_pairs(labelled, _central(labelled, central)) if central else _possible_pairs(labelled, labelled, "x.set_id < y.set_id")
        pairs = materialize(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        if not pairs.isEmpty():
            found = _verified(pairs, docs, sets, steps)
            links, compared = (found, pairs) if links is None else (links.union(found), compared.union(pairs))
            components = materialize(connected_components(nodes, links), "components")
    return components


def _central(members: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` members of each bucket, those with the fewest rare shingles before the signature.

    Copies with few changes of their own come first so, to which most others of their group are similar.
    Each is chosen from a part of the bucket, so that no task needs a whole bucket.
    """
    chosen = F.min_by(F.struct("set_id", "place", "component", "size", *SKETCH), F.struct("place", F.xxhash64("set_id", F.lit(n))))
    parts = members.groupBy("signature", F.pmod(F.xxhash64("set_id"), F.lit(n)).alias("part"))
    return parts.agg(chosen.alias("one")).select("signature", "one.*")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per document of ``docs``.

    A document's set holds its distinct 5-word shingles; with fewer words, all words as
    one shingle; without words it is empty and linked with nothing. Documents with a
    Jaccard similarity of at least 0.8 are linked; component_id is the smallest doc_id
    reachable by links, the document's own included. A null text counts as empty.
    Rows that repeat a doc_id are documents of their own. An empty table gives no rows.
    """
    docs = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    columns = ["doc_id", "n_shingles", "set_id", *SKETCH]
    described = materialize(docs.mapInArrow(_describe, ", ".join(f"{column} long" for column in columns)), "documents")
    sets = materialize(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("size"), F.count(F.lit(1)).alias("group_size"),
        *(F.first(part).alias(part) for part in SKETCH)), "sets")

    signed = docs.select("text").mapInArrow(_sign(*widespread_shingles(docs)), "signature long, set_id long, place int")
    bucket = Window.partitionBy("signature")
    shared = signed.withColumn("least", F.min("set_id").over(bucket)).withColumn("most", F.max("set_id").over(bucket)).where("least <> most")
    shared = materialize(shared.select("signature", "set_id", "place").distinct(), "shared")
    members = materialize(different_buckets(shared, "place").join(sets.select("set_id", "size", *SKETCH), "set_id"), "buckets")

    components = _components(members, docs, sets)
    of_set = sets.join(components.withColumnRenamed("node", "set_id"), "set_id")
    smallest = of_set.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    classes = materialize(of_set.join(smallest, "component").select("set_id", "group_size", "component_id"), "classes")
    described = described.drop(*SKETCH)
    linked = join_by_key(described.where("set_id is not null"), classes, "set_id", described.count())
    alone = described.where("set_id is null").withColumn("component_id", F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(alone.drop("set_id"))


def different_buckets(members: DataFrame, order: str = "signature") -> DataFrame:
    """``members`` (signature, set_id; distinct rows) with one signature of those that the same sets share, the first by ``order``.

    Similar texts share many signatures, all of which would give the same pairs.
    """
    content = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"content{seed}") for seed in (0, 1)]
    buckets = members.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"), *content)
    kept = buckets.groupBy("n", "content0", "content1").agg(F.min(F.struct("first", "signature")).alias("kept"))
    return members.join(kept.select("kept.signature"), "signature", "left_semi")


def _possible_pairs(members: DataFrame, chosen: DataFrame, condition: str = "true") -> DataFrame:
    """Pairs of a bucket's ``members`` and its ``chosen`` ones that are in different components and may be similar by size, place and parities.

    At the first signature that two sets share, the shingles before its place are in one of them only.
    ``condition`` may ask for more of a member x and a chosen one y.
    """
    differences = " + ".join(f"bit_count(x.{part} ^ y.{part})" for part in SKETCH)
    possible = F.expr(f"""x.signature = y.signature and x.component <> y.component and {condition}
        and 5 * least(x.size, y.size) >= 4 * greatest(x.size, y.size)
        and 9 * least(x.size - x.place, y.size - y.place) >= 4 * (x.size + y.size) and 9 * ({differences}) <= x.size + y.size""")
    return members.alias("x").join(chosen.alias("y"), possible).select(
        F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
