"""Exact and near duplicates, repeated passages and similar vectors against brute force."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from flightfold.llm import exact, jobs, lines, similar, vectors
from flightfold.llm.shingles import shingle_sets
from flightfold.session import run_dir
from tests.llm.rows import near_copies, sentence


def smallest_reachable(ids, linked):
    """By position: the smallest id reachable over pairs of positions."""
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        parent[root(a)] = root(b)
    return [min(ids[j] for j in range(len(ids)) if root(j) == root(i)) for i in range(len(ids))]


def word_sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("seed", [5, 6])
def test_similar_documents(spark, seed):
    docs = near_copies(seed)
    sets = [*word_sets(text for _, text in docs)]
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = {doc_id: (len(own), component) for (doc_id, _), own, component in
                zip(docs, sets, smallest_reachable([i for i, _ in docs], linked))}
    frame = spark.createDataFrame([(i, text, i) for i, text in docs], "doc_id long, text string, set_id long").repartition(3)
    rows = similar.similar_documents(frame).collect()
    assert len(rows) == len(docs)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for size in [4, 5, 6, 7, 9, 12, 18, 22, 23, 40, 61, 150, 800]:
        for _ in range(30):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            gone = int(rng.integers(0, size // 5 + 1))
            added = int((size - gone) / 0.8 - size)
            other = np.unique(np.concatenate([rng.permutation(one)[gone:], rng.integers(0, 1 << 63, max(0, added), dtype=np.uint64)]))
            if not np.array_equal(one, other):
                assert len(np.intersect1d(similar.signatures(one), similar.signatures(other)))


def test_sets_that_share_only_a_widespread_passage_have_no_signature_in_common():
    rng = np.random.default_rng(7)
    passage = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    found = []
    for _ in range(20):
        hashes = np.concatenate([passage, rng.integers(0, 1 << 63, 90, dtype=np.uint64)])  # 77 % of each set, a similarity of 0.63
        found.append(similar.signatures(hashes, np.append(np.arange(1, 301), np.zeros(90, int))))
    assert len(np.unique(np.concatenate(found))) == sum(map(len, found))


def test_buckets_of_the_same_sets_count_once(spark):
    buckets = {1: {10, 11}, 2: {10, 11}, 3: {10, 11, 12}, 4: {11, 12}, 5: {10, 11, 12}, 6: {12, 13}}
    rows = [(signature, one) for signature, sets in buckets.items() for one in sets]
    kept = {}
    for row in similar.different_buckets(spark.createDataFrame(rows, "signature long, set_id long")).collect():
        kept.setdefault(row.signature, set()).add(row.set_id)
    assert kept == {signature: buckets[signature] for signature in (1, 3, 4, 6)}


def test_a_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    text = sentence(rng, 150)
    rows = [(0, " ".join(text))]
    for i in range(1, 121):  # each is similar to the text, but hardly any to each other
        copy = list(text)
        for at in rng.sample(range(5, 145, 6), 2):
            copy[at] = f"changed{rng.random()}"
        rows.append((i, " ".join(copy)))
    compared, verified = [], similar._verified
    monkeypatch.setattr(similar, "_verified", lambda pairs, *others: compared.append(pairs.count()) or verified(pairs, *others))
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, 0) for i in range(121)]
    assert sum(compared) <= 2 * len(rows)


def test_fine_parities_count_no_more_than_the_differences():
    rng = np.random.default_rng(8)
    for size in (1, 7, 8, 60, 127, 128, 1500):
        hashes = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        for start, stop in ((0, size), (0, size + size // 4), (size // 10, size), (size, 2 * size)):
            least = similar.fewest_differences(*map(similar.fine_parities, (hashes[:size], hashes[start:stop])))
            differences = len(np.setxor1d(hashes[:size], hashes[start:stop]))
            assert least <= differences and (size < 1000 or differences <= 3 * least)


def test_long_text_in_one_batch_with_short_ones():
    texts = ["a b c d e f", "word " * 400_000, None, "A B C D E F"]
    first, long, none, last = shingle_sets(texts)
    assert len(first) == 2 and len(long) == 1 and len(none) == 0 and np.array_equal(first, last)


def test_exact_duplicates_and_persistent_index(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (2, ""), (3, "a\tb"), (8, " "), (7, "a b\u0085")]
    path = run_dir(spark, "index")
    rows = exact.DigestIndex(spark, path, 4).add(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in texts]
    expected = sorted((i, min(j for (j, _), x in zip(texts, normal) if x == own), normal.count(own), hashlib.sha256(own.encode()).hexdigest())
                      for (i, _), own in zip(texts, normal))
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.digest) for r in rows) == expected
    assert sorted(r.doc_id for r in rows if r.kept) == [2, 3, 7, 8, 9]  # one of the two equal rows

    later = exact.DigestIndex(spark, path, 4)  # opened again: it knows the texts above
    more = spark.createDataFrame([(1, "a b"), (20, "new"), (21, "new")], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later.add(more).collect()) == [(1, 3, False), (20, 20, True), (21, 20, False)]
    assert later.entries().count() == 6
    assert exact.new_index(spark).add(more.limit(0)).count() == 0


def test_a_batch_added_again_keeps_its_documents(spark):
    docs = spark.createDataFrame([(5, "a  b"), (3, "a b"), (9, None), (3, "a b")], "doc_id long, text string")
    path = run_dir(spark, "index")
    with exact.DigestIndex(spark, path, 4) as index:
        first = sorted(index.add(docs, batch="monday").collect())
    assert not spark.catalog.tableExists(index.name)
    with exact.DigestIndex(spark, path, 4) as index:
        assert sorted(index.add(docs, batch="monday").collect()) == first and sum(r.kept for r in first) == 2
        assert not any(r.kept for r in index.add(docs, batch="tuesday").collect())
        assert not any(r.kept for r in index.add(docs).collect())
        assert index.entries().count() == 2


def test_rows_are_chosen_whatever_their_columns_are_called(spark):
    names = ["digest", "_digest", "kept_id", "kept_digest", "chosen_id", "row", "batch"]
    docs = spark.createDataFrame([(1, "a b", *names), (2, "a  b", *names), (None, "c", *names)], ["doc_id", "text", *names])
    with exact.new_index(spark) as index:
        kept = exact.keep_first(docs, index)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, None}
    chosen = jobs.select_documents(docs, docs.where("doc_id is null or doc_id = 2"))
    assert chosen.columns == docs.columns and {r.doc_id for r in chosen.collect()} == {2, None}


def test_very_long_words_have_hashes_of_their_own():
    # Swapping a and b in this sequence keeps every polynomial modulo 2**64.
    signs = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    swapped = signs.translate(str.maketrans("ab", "ba"))
    texts = [signs, swapped, signs[:1024], swapped[:1024], "a" * 64, "a" * 65, "a" * 128]
    assert len({int(own[0]) for own in shingle_sets(texts)}) == len(texts)


def test_keep_first_returns_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, "a  b", "y"), (3, None, None)], "doc_id long, text string, digest string")
    kept = exact.keep_first(docs, exact.new_index(spark))
    assert sorted(kept.collect()) == [(1, "a b", "x"), (3, None, None)] and kept.columns == docs.columns


def test_repeated_passages(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "b\n\nc\nd\nz"), (4, "a\nb"), (5, None), (6, ""), (7, "q\nq\nq\nq\nq\nr"), (8, "1\n2\n3"), (8, "1\n2\n3")]
    frame = spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id long, text string, n int").repartition(3)
    rows = sorted(((r.doc_id, r.text, r.removed_lines) for r in lines.remove_repeated_passages(frame).collect()), key=str)
    assert rows == [(1, "a\nb\nc\nd", 0), (2, "x\ny", 3), (3, "\nz", 3), (4, "a\nb", 0), (5, None, 0), (6, "", 0), (7, "q\nq\nq\nr", 2),
                    (8, "1\n2\n3", 0), (8, "1\n2\n3", 0)]


def test_repeated_sentences_within_lines(spark):
    rng = random.Random(8)
    passage = " ".join(" ".join(sentence(rng, 11)) + "." for _ in range(5))  # 55 words
    long = " ".join(sentence(rng, 55)) + "."
    wide = "雨が山に降る。川は海へ行く！「鳥が歌う。」"
    docs = {1: f"One start. {passage} One end.", 2: f"Two start.  {passage} Two end.\n\nTwo more.", 3: f"{passage} Three end.\nMore.", 4: f"Four. {passage}",
            5: f"Five. {long} Five end.", 6: f"Six. {long} Six end.", 7: "Short text. All of it.", 8: "Short text. All of it.", 9: "Short text. Not all.",
            10: f"{wide}石。", 11: f"葉。{wide}根。", 12: long}
    frame = spark.createDataFrame([*docs.items()], "doc_id long, text string").repartition(3)
    rows = {r.doc_id: (r.text, r.removed_lines, r.removed_sentences) for r in lines.remove_repeated_passages(frame).collect()}
    changed = {2: ("Two start. Two end.\n\nTwo more.", 0, 5), 3: ("Three end.\nMore.", 0, 5), 4: ("Four.", 0, 5), 6: ("Six. Six end.", 0, 1), 8: ("", 1, 2),
               11: ("葉。根。", 0, 3), 12: ("", 1, 1)}
    assert rows == {i: changed.get(i, (text, 0, 0)) for i, text in docs.items()}


def test_windows_of_many_texts_at_once():
    words = {None: [], 1: [4], 2: [4, 60], 3: [60, 4, 4, 30, 30], 4: [4, 4]}  # of each text's sentences
    texts = [[{"at": 2 * i, "hash": n, "bytes": 5 * n, "words": n} for i, n in enumerate(sentences)] for sentences in words.values()]
    sentence_type = pa.struct([("at", pa.int32()), ("hash", pa.int64()), ("bytes", pa.int32()), ("words", pa.int32())])
    batch = pa.RecordBatch.from_arrays([pa.array([*words], pa.int64()), pa.array(range(5), pa.int64()), pa.array(texts, pa.list_(sentence_type))],
                                       ["doc_id", "text_hash", "sentences"])
    rows = [row for found in lines._windows([batch]) for row in found.to_pylist()]
    places = {}
    for row in rows:
        places.setdefault(row["doc_id"], set()).add((row["from"] // 2, row["to"] // 2))
    assert places == {1: {(0, 0)}, 2: {(1, 1), (0, 1)}, 3: {(0, 0), (0, 1), (3, 4), (0, 2), (1, 3), (2, 4)}, 4: {(0, 1)}}
    said = {row["window"]: tuple(words[row["doc_id"]][row["from"] // 2:row["to"] // 2 + 1]) for row in rows}
    assert len(said) == len({*said.values()}) == 9  # equal windows have equal hashes, others don't


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        base = rng.standard_normal(24) if i % 6 == 0 else base
        vector = base + rng.standard_normal(24) * [0, 0.1, 0.25, 0.3, 0.35, 0.6][i % 6]
        rows.append((500 - i, [float(x) for x in vector], i // 120))
    copy = rows[0][1]
    rows += [(900, copy, 0), (901, copy, 1), (902, copy, None), (903, None, 0), (904, [0.0] * 24, 0), (905, [math.nan] * 24, 0),
             (906, [math.inf] * 24, 0), (907, [None] * 24, 0), (908, [], 0), (909, [1.0, 2.0], 0), (910, [2.0, 4.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(frame, block=40).collect()}

    def usable(x):
        return bool(x) and all(y is not None and math.isfinite(y) for y in x) and any(x)

    linked = []
    for i, (_, a, label) in enumerate(rows):
        for j, (_, b, other) in enumerate(rows[:i]):
            if label is not None and label == other and usable(a) and usable(b) and len(a) == len(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    linked.append((i, j))
    component = smallest_reachable([row[0] for row in rows], linked)
    expected = {row[0]: (sum(i in pair for pair in linked), component[i], component[i] == row[0]) for i, row in enumerate(rows)}
    assert len(linked) > 100 and found == expected


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(1)
    left = np.eye(64)[:1]
    noise = rng.standard_normal((40, 64)) * (np.arange(64) > 0)
    right = 0.93 * left + np.sqrt(1 - 0.93 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    means = []
    for seed in range(300):
        turn = vectors.rotation(64, seed)
        codes, factors = vectors.binary_codes(right @ turn)
        estimate = vectors.estimated_cosines(codes, factors, left @ turn)[0]
        assert (estimate >= vectors.lowest_estimate(factors, 64, 0.93)).all()
        means.append(estimate.mean())
    assert abs(np.mean(means) - 0.93) < 0.006


@pytest.mark.parametrize("job", [similar.similar_documents, lines.remove_repeated_passages])
def test_empty_documents(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
