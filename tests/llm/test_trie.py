"""The prefix trie against a plain construction, on small made-up dialogues."""

import hashlib
import random
from collections import defaultdict

from flightfold.llm.trie import meeting_depths, ordered_dialogues, prefix_trie


def plain_trie(dialogues):
    """By node: a tuple of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in dialogues:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        found = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(found) - 1) * words + sum(saved[x] for x in children[node])
        ends = ",".join(str(c) for c in sorted(c for c, size in found if size == len(node)))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(found)[0], len(node), parent, len(found), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def built(spark, dialogues):
    rows = [(c, [*turns], "x") for c, turns in dialogues]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string").repartition(3)
    return sorted((tuple(row) for row in prefix_trie(frame).collect()), key=str)


def test_trie_of_short_dialogues(spark):
    rng = random.Random(4)
    texts = ["", "a", "a b", " two  words\n", "x y"]
    dialogues = [(3 * c, tuple((rng.choice(["u", "v"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 2, 3, 5])))) for c in range(150)]
    assert built(spark, dialogues) == plain_trie(dialogues)


def test_long_dialogues_take_few_steps(spark):
    """Two of 300 turns part after 290, one ends where a node of others goes on, many are copies."""
    long = tuple(("u", f"turn {i}") for i in range(300))
    dialogues = [(1, long), (2, long[:290] + (("v", "other end"),) * 5), (3, long[:120]), *((c, long[:2]) for c in range(5000, 14_000)), (4, ())]
    assert built(spark, dialogues) == plain_trie(dialogues)
    ended = spark.createDataFrame([(len(turns), [*range(len(turns))]) for turns in ()], "depth int, path binary")
    assert meeting_depths(ended) == [0]


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "u", "c"), (1, None, None, "a"), (1, 1, "u", None), (1, 2, "u", "b"), (1, 2, "u", "b"), (2, 0, "u", "z"), (None, 0, "u", "lost")]
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in ordered_dialogues(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: [("", "a"), ("u", ""), ("u", "b"), ("u", "b"), ("u", "c")], 2: [("u", "z")], None: [("u", "lost")]}
    nulls = prefix_trie(spark.createDataFrame([(7, None), (None, [(None, None)])], "conv_id long, turns array<struct<role:string,text:string>>"))
    assert sorted((row.depth, row.conv_id, row.n_convs) for row in nulls.collect()) == [(0, 7, 2), (1, None, 1)]
    assert prefix_trie(nulls.selectExpr("conv_id", "cast(null as array<struct<role:string,text:string>>) as turns").limit(0)).count() == 0
