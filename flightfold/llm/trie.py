"""The prefix trie of dialogues, built by peeling turns off their ends.

Every dialogue is first turned into a chain of digests, one per turn, each covering all turns up
to there. The trie is then built from its deepest nodes upwards: dialogues that end at a depth
join the nodes that survive from below, the last turn is stripped, and what now has the same last
digest becomes one node. Everything known of a node is summed up while its parents are found, so
no node is visited twice. Turns at depths where nothing meets are stripped together: the number of
steps is the number of depths at which dialogues part, not the length of the longest one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.llm.common import join_by_key, materialize
from flightfold.session import run_dir

#: Bytes of a digest. The root's is all zeros and opens every path.
DIGEST = 16
#: Ids of dialogues are listed in stretches of this many possible ids.
LISTED_TOGETHER = 4096


def ordered_dialogues(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): each dialogue's (role, text) in order.

    A null turn comes first; a null role or text is empty. Rows with the same turn are ordered
    by role and text, and repeated rows are turns of their own. Rows without a conv_id are one dialogue.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said")).select(
        "conv_id", F.transform("said", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def _digest_turns(batches):
    """(conv_id, depth, path, words): the digests of all prefixes, and the words of all last turns up to each."""
    for batch in batches:
        paths, words = [], []
        for turns in batch.column(1).to_pylist():
            digest, total = bytes(DIGEST), 0
            path, sums = [digest], [0]
            for turn in turns or []:
                role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
                digest = hashlib.blake2b(b"%s%d:%s%s" % (digest, len(role), role, text), digest_size=DIGEST).digest()
                total += len(text.split())
                path.append(digest)
                sums.append(total)
            paths.append(b"".join(path))
            words.append(sums)
        depths = np.array([len(x) - 1 for x in words], np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(depths), pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int64()))], ["conv_id", "depth", "path", "words"])


def _node(depth: Column) -> Column:
    """The digest of the first ``depth`` turns of a path."""
    return F.substring(F.col("path"), depth * DIGEST + 1, F.lit(DIGEST))


def _words(depth: Column) -> Column:
    """The words of the first ``depth`` turns of a path; none for a depth below 0."""
    return F.when(depth < 0, 0).otherwise(F.get("words", depth))


def meeting_depths(ended: DataFrame) -> list[int]:
    """The depths at which some node has several children, or a child and dialogues that end there; and 0.

    Elsewhere every node has either one child or ended dialogues. So there, and only there,
    the nodes are as many as the nodes below and the distinct dialogues of this length together.
    """
    every = ended.select("path", F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("at"))
    nodes = {row["at"]: row["count"] for row in every.select("at", _node(F.col("at"))).distinct().groupBy("at").count().collect()}
    ends = {row["depth"]: row["count"] for row in ended.groupBy("depth").count().collect()}
    return sorted({0} | {depth for depth, n in nodes.items() if n < nodes.get(depth + 1, 0) + ends.get(depth, 0)}, reverse=True)


def _digest_lists(batches):
    """(node, ends_sha256) from rows (node, ids) in order: a node's lists are digested as one, without holding it."""
    node = digest = None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.binary()), pa.array([x[1] for x in rows], pa.string())], ["node", "ends_sha256"])


def ended_dialogues(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): for each node at which dialogues end, the SHA-256 of their ids, ascending and joined by commas."""
    stretch = F.floor(F.col("conv_id") / LISTED_TOGETHER)
    listed = paths.groupBy(_node(F.col("depth")).alias("node"), stretch.alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return listed.where("ids <> ''").repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids") \
        .mapInArrow(_digest_lists, "node binary, ends_sha256 string")


def prefix_trie(dialogues: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``dialogues`` (conv_id, turns as an array of (role, text)), one row per dialogue.

    conv_id is the smallest dialogue that begins so, parent_conv_id that of the beginning one turn
    shorter (null for the root, which has no turns), n_convs counts the dialogues, n_children the
    nodes one turn longer, n_leaves the childless nodes of the subtree. saved_tokens is what a shared
    beginning saves in the subtree: the words of each node's last text times the dialogues
    beyond the first. ends_sha256 digests the ids of the dialogues that end here.

    Null turns are a dialogue without any, which only the root has; a null role or text is empty.
    A dialogue without an id counts but is never shown. Without dialogues there is no row.
    """
    spark = dialogues.sparkSession
    rows = dialogues.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns").cast("array<struct<role:string,text:string>>").alias("turns"))
    paths = materialize(rows.mapInArrow(_digest_turns, "conv_id long, depth int, path binary, words array<long>"), "paths")

    depth, others = F.col("depth"), F.col("n_convs") - 1
    saved = others * (_words(depth) - _words(depth - 1))
    ended = materialize(paths.groupBy(_node(depth).alias("node")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.first(x).alias(x) for x in ("depth", "path", "words")))
        .select("depth", "path", "words", "conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                saved.alias("saved_tokens")), "ended")

    levels = meeting_depths(ended)
    folder, below, surviving = run_dir(spark, "trie"), None, None
    for level in levels:
        meeting = ended.where((depth >= level) & (depth < below if below is not None else F.lit(True)))
        meeting = meeting if surviving is None else meeting.unionByName(surviving)
        child = depth > level  # the others are dialogues that end at this very node
        passed = F.col("saved_tokens") + others * (_words(depth - 1) - _words(F.lit(level)))
        merged = meeting.groupBy(_node(F.lit(level)).alias("node")).agg(
            F.first(F.substring("path", 1, DIGEST * (level + 1))).alias("path"), F.first(F.slice("words", 1, level + 1)).alias("words"),
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count(F.when(child, 1)).alias("n_children"),
            F.coalesce(F.sum(F.when(child, F.col("n_leaves"))), F.lit(1)).alias("n_leaves"),
            F.coalesce(F.sum(F.when(child, passed)), F.lit(0)).alias("passed")).withColumn("depth", F.lit(level))
        merged.withColumn("saved_tokens", F.col("passed") + saved).select(*ended.columns).write.parquet(f"{folder}/{level}")
        surviving, below = spark.read.schema(ended.schema).parquet(f"{folder}/{level}"), level

    # A node stands for itself and for all between it and the next depth at which something meets.
    met = spark.read.schema(ended.schema).parquet(*(f"{folder}/{level}" for level in levels))
    known = F.array(*map(F.lit, levels))
    tops = ended.where(~depth.isin(levels)).unionByName(met).withColumn(
        "at", F.explode(F.sequence(F.coalesce(F.array_max(F.filter(known, lambda x: x < depth)), F.lit(-1)) + 1, depth)))
    at = F.col("at")
    nodes = materialize(tops.select(
        _node(at).alias("node"), F.when(at > 0, _node(at - 1)).alias("parent"), "conv_id", at.cast("long").alias("depth"), "n_convs",
        F.when(at == depth, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + F.when(at == depth, 0).otherwise(others * (_words(depth - 1) - _words(at - 1)))).alias("saved_tokens")), "nodes")

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("group_size"))
    placed = join_by_key(nodes.where("parent is not null"), parents, "parent", nodes.count()).drop("group_size") \
        .unionByName(nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    nobody = hashlib.sha256(b"").hexdigest()
    return placed.join(ended_dialogues(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
