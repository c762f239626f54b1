"""Language identification: exact sums over segmentations, held-out accuracy and odd texts."""

import os

import numpy as np
import pytest

from flightfold.llm import jobs, language
from flightfold.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("piece_bpe_32k.model")


def test_all_segmentations_are_summed(path):
    chances = language.chances_of(np.random.default_rng(1).random((language.vocabulary_size(path) + 1, 2)))
    number = {int(key).to_bytes(8, "little")[:n]: int(i) for n, (keys, numbers) in enumerate(language.vocabulary(path), 1) for key, i in zip(keys, numbers)}

    def segmentations(word):
        if not word:
            yield []
        for size in range(1, len(word) + 1):
            if word[:size] in number:
                yield from ([number[word[:size]], *rest] for rest in segmentations(word[size:]))

    words = ["a", "straße", "station", "語", "ж"]
    sizes, pieces = language.find_pieces(words, path)
    found = language.forward(pieces, chances)[sizes, np.arange(len(words))]
    used = np.zeros_like(chances)
    for i, word in enumerate(words):
        each = [chances[cut].prod(0) for cut in segmentations(word.encode())]
        assert np.allclose(found[i], sum(each), rtol=1e-9, atol=0)
        for cut, chance in zip(segmentations(word.encode()), each):
            np.add.at(used, cut, (i + 1) * chance / sum(each))
    counts = np.repeat(np.arange(1.0, 6)[:, None], 2, 1)
    assert np.allclose(language.expected_pieces(words, counts, chances, path), used)


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [row for row in rows if row.held_out]
    assert len(held) > 100 and sum(row.lang == row.lang_pred for row in held) >= 0.98 * len(held)
    assert all(0 <= row.score <= 1 for row in rows)


def test_odd_texts_and_missing_languages(spark, path):
    rows = [("the hill and the river", "en"), ("der Berg und der Fluss", "de"), ("гора и река", "ru"), (None, "fr"), ("la montagne", None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), path)
    assert model.languages == ("de", "en", "ru")
    docs = [(1, None), (2, ""), (3, "12 !?"), (8, "— “ 12 ”"), (4, "THE RIVER"), (5, "река " * 300_000), (6, "undderfluss" * 1000), (None, "und")]
    frame = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, score string")
    assert {row.doc_id: row.lang_pred for row in language.predict_language(frame, model).collect()} == {
        1: "und", 2: "und", 3: "und", 8: "und", 4: "en", 5: "ru", 6: "de", None: "de"}
    nothing = language.learn(frame.selectExpr("text", "'en' as lang").limit(0), path)
    assert {(row.lang_pred, row.score) for row in language.predict_language(frame, nothing).collect()} == {("und", 0.0)}


def test_a_worker_remembers_a_bounded_number_of_words(path, monkeypatch):
    monkeypatch.setattr(language, "REMEMBERED", 50)
    chances = language.chances_of(np.random.default_rng(1).random((language.vocabulary_size(path) + 1, 2)))
    scorer = language.Scorer(language.LanguageModel(("a", "b"), chances, path))
    words = [chr(97 + i % 26) * (1 + i // 26) for i in range(200)]
    alone = scorer.score([*words, None, "12"])
    assert (alone[-2:] == 0).all() and np.allclose(scorer.score(["", " ".join(words), "-"])[1], alone.sum(0), rtol=1e-5) and len(scorer.rows) <= 50
