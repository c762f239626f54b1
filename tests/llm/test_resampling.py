"""Importance resampling against a plain computation with strings."""

import hashlib
import math
import random
import re
import zlib

import pytest

from flightfold.llm.resampling import find_rank, resample
from tests.llm.rows import ODD_TEXTS, near_copies, sentence


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in features]


def plain(docs, target, percent):
    found = [(i, *runs(text)) for i, text in docs]
    corpus, wanted = [0] * 10000, [0] * 10000
    for counts, lists in ((corpus, [x for _, _, x in found]), (wanted, [runs(text)[1] for text in target])):
        for bucket in [b for buckets in lists for b in buckets]:
            counts[bucket] += 1
    s, t = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((b + 1) * (s + 10000) / ((a + 1) * (t + 10000)))) for a, b in zip(corpus, wanted)]
    rows = []
    for doc_id, words, buckets in found:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    able = sorted((x for x in rows if x[5] >= 20), key=lambda x: (-x[3], x[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(x[:5]) for x in rows)


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_resampling(spark, percent):
    rng = random.Random(9)
    docs = near_copies(7)
    target = [*ODD_TEXTS, *(" ".join(sentence(rng, 30)) for _ in range(5)), docs[30][1]]
    frame = spark.createDataFrame([(i, text, 0, 0) for i, text in docs], "doc_id long, text string, rank int, score int").repartition(3)
    rows = resample(frame, spark.createDataFrame([(text,) for text in target], "text string"), percent).collect()
    assert sorted(tuple(row) for row in rows) == plain(docs, target, percent)


def test_ranks_of_repeated_rows_and_nulls(spark):
    text = " ".join(sentence(random.Random(1), 25))
    docs = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 2 + [(2, None)], "doc_id long, text string")
    rows = resample(docs, docs.limit(0), 50).collect()
    assert len(rows) == 9 and sorted(row["rank"] for row in rows if row["rank"]) == [1, 2, 3, 4]
    assert resample(docs.limit(0), docs).count() == 0


def test_every_rank_is_found(spark):
    rng = random.Random(2)
    keys = [(rng.randrange(4), rng.choice([None, 1, 2, 3, 4, 5])) for _ in range(25)]
    frame = spark.createDataFrame(keys, "score long, doc_id long")
    ordered = sorted(keys, key=lambda x: (-x[0], x[1] is None, x[1] or 0))
    assert [find_rank(frame, rank) for rank in (1, 2, 9, 17, 24, 25)] == [ordered[rank - 1] for rank in (1, 2, 9, 17, 24, 25)]
