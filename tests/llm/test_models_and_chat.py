"""Classifiers on held-out documents, and dialogues against a plain rendering."""

import os
import random

import pytest

from flightfold.llm import chat, jobs, quality, toxicity

HELD_OUT = {"quality": jobs.document_quality, "toxic": jobs.document_toxicity}


def test_classifiers_without_labels_and_with_odd_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int, toxic int")
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "word " * 100_000)], "doc_id long, text string")
    assert {r.score for r in quality.score_quality(docs, quality.learn(none)).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.learn(none)).collect()} == {0.0}


def test_toxic_words_in_quotes_capitals_and_text_without_spaces(spark):
    # Made-up texts; the words that stand for insults are harmless.
    rng = random.Random(3)
    plain = ["".join(rng.choices("абвгдежзиклмнопрст", k=7)) for _ in range(300)]
    letters = "山川雨雪木石花鳥風月星空海田林森"

    def text(insult, unspaced):
        if unspaced:
            run = "".join(rng.choices(letters, k=60))
            return run[:45] + insult + run[45:]
        return " ".join([*rng.choices(plain, k=20), insult, *rng.choices(plain, k=20)])

    rows = [(i, text(("茶碗" if i % 4 < 2 else "кастрюля") if i % 2 else "", i % 4 < 2), i % 2) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [text("кастрюля", False), text("“КАСТРЮЛЯ”", False), text("\u00a0—Кастрюля", False), text("'кастрюля'", False), text("茶碗", True),
             text("", False), text("", True)]
    frame = spark.createDataFrame([*enumerate(asked)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert [scores[i] >= toxicity.CUT for i in range(len(asked))] == [True] * 5 + [False] * 2


def test_long_runs_are_split_whole():
    assert toxicity.split_words("“Ärger” don't ÉTÉ 12x") == ["ärger", "don", "t", "été", "x"]
    run = "".join(chr(0x4E00 + i) for i in range(100))
    assert {c for word in toxicity.split_words(run) for c in word} == {*run}
    assert toxicity.split_words("a" * 60 + "b")[-1] == "ab"


def test_long_runs_count_by_their_letters():
    assert toxicity.length_in_words(["one", "two"]) == 2
    assert toxicity.length_in_words(["one", "a" * 3000]) == 1 + 3000 // toxicity.ORDINARY_LENGTH


# Made-up turns, with a null speaker, a null text, a repeated row, a repeated turn number and rows without a place.
TURNS = [("a", 0, "system", "Be brief."), ("a", 1, "user", "Hi"), ("a", 2, "assistant", "Hello"), ("a", 2, "assistant", "Hello"), ("a", 3, None, None),
         ("a", 70, "user", "Bye"), ("b", 0, "system", "Alone"), ("c", 0, "ann", "x"), ("c", 0, "bob", "y"), (None, 0, "user", "lost"), ("a", None, "user", "late")]


def test_rotated_perspectives(spark):
    frame = spark.createDataFrame([(*row, 1) for row in TURNS], "conv_id string, turn long, role string, text string, turns int")
    rows = chat.rotate_perspectives(frame).collect()
    expected = {}
    for row in dict.fromkeys(TURNS):
        conv, turn, role, text = row
        placed = conv is not None and turn is not None
        mates = [r for r in TURNS if r[0] == conv and r[1] is not None] if placed else [row]
        for own in {r[2] or "unknown" for r in mates} - {"system"}:
            speaker = role or "unknown"
            head = "system" if speaker == "system" else "assistant" if speaker == own else f"user name={speaker}"
            said = expected.setdefault((conv, own, None if placed else row), ["", []])
            said[0] += f"<|im_start|>{head}\n"
            body = f"{text or ''}<|im_end|>\n"
            if speaker == own:
                said[1].append((len(said[0]), len(body)))
            said[0] += body
    found = sorted(((r.conv_id, r.perspective, r.text, [tuple(x) for x in r.trained]) for r in rows), key=str)
    assert found == sorted(((c, own, text, spans) for (c, own, _), (text, spans) in expected.items()), key=str)
    assert chat.rotate_perspectives(frame.limit(0)).count() == 0


def test_turn_numbers_only_give_the_order(spark):
    """The same made-up dialogue of 200 turns, numbered in two ways."""
    turns = [(c, 7 * i + 60 if c else i, f"s{i % 3}", f"line {i}") for c in (0, 1) for i in range(200)]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 6 and all(row.turns == 200 for row in rows)
    assert {row.text for row in rows if row.conv_id} == {row.text for row in rows if not row.conv_id}


def test_word_cache_stays_bounded():
    from flightfold.llm.common import WordCache
    cache = WordCache(lambda words: [len(word) for word in words], limit=1000)
    words = [f"w{i}" for i in range(25_000)] + ["x" * 500]
    assert cache.look_up(words) == [len(word) for word in words]
    assert len(cache.new) <= 1000 and len(cache.old) <= 1000 and "x" * 500 not in cache.new


def test_a_process_keeps_the_words_of_one_cache():
    from flightfold.llm.common import WordCache
    one, other = (WordCache(lambda words: [len(word) for word in words]) for _ in range(2))
    assert one.look_up(["a", "bc"]) == [1, 2]
    assert other.look_up(["a"]) == [1]
    assert not one.new and not one.old
    assert one.look_up(["bc", "a"]) == [2, 1]


def test_the_labelled_sample_is_learned_by_many_tasks(spark, monkeypatch):
    from flightfold.llm import toxicity
    samples = []
    monkeypatch.setattr(toxicity, "vocabulary", lambda sample: samples.append(sample) or toxicity.ToxicityModel((), ()))
    toxicity.learn(spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(500)], "doc_id long, text string, toxic int"))
    assert samples[-1].count() == 500
    assert len(samples[-1].inputFiles()) == toxicity.SAMPLE_PARTS
