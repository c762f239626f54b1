"""The language of a text by piece probabilities, summed over all ways to cut words into pieces.

The pieces are those of a published tokenizer, together with all single bytes, so that every word
of every script can be cut. Each language has its own probability for every piece, learned
by expectation maximisation from the word counts of all labelled documents. A forward pass over a word adds
up the probabilities of all its segmentations; a text's probability is the product over its words.
Words repeat, so each worker passes over a word once and remembers the result for later texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightfold.llm.common import by_batch, in_groups, materialize

UNKNOWN = "und"
#: Letters with their marks; everything else parts words.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Longer runs of letters, as in scripts without spaces, are cut into words of this many letters.
LONGEST_WORD = 16
#: Pieces of more bytes aren't used, so that a piece fits an integer.
LONGEST_PIECE = 8
#: How often the probabilities are estimated anew.
ROUNDS = 3
#: A worker remembers at most so many units.
REMEMBERED = 400_000
#: Words are cut into pieces in blocks of this many.
BLOCK = 1000


#: ASCII letters and all bytes beyond ASCII; the others part units.
UNIT_BYTES = bytes(c if c >= 128 or 65 <= c <= 90 or 97 <= c <= 122 else 32 for c in range(256))
#: Units of more bytes are cut into words at once, so that nothing long is remembered.
LONGEST_UNIT = 48


def split_words(text: str) -> list[str]:
    """All letters of ``text``, in words of at most LONGEST_WORD letters."""
    return [word[i:i + LONGEST_WORD] for word in WORDS.findall(text) for i in range(0, len(word), LONGEST_WORD)]


def split_units(text: str | None) -> list[bytes]:
    """``text`` in lower case, cut at ASCII characters that aren't letters. Most units are one word; some hold marks beyond ASCII."""
    units = (text or "").lower().encode().translate(UNIT_BYTES).split()
    if units and max(map(len, units)) > LONGEST_UNIT:
        return [part for unit in units for part in ([unit] if len(unit) <= LONGEST_UNIT else [word.encode() for word in split_words(unit.decode())])]
    return units


def _key(piece: bytes) -> int:
    return int.from_bytes(piece, "little")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """By length from one byte to LONGEST_PIECE: the pieces, as sorted integers, and their numbers from 0.

    All single bytes are pieces, and all tokens of the file that are nothing but letters, in lower case.
    """
    model = SentencePieceProcessor(model_file=path)
    tokens = {model.id_to_piece(i).strip("▁").lower().encode() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    tokens = {token for token in tokens if 1 < len(token) <= LONGEST_PIECE and WORDS.fullmatch(token.decode())}
    pieces = sorted([*(bytes([i]) for i in range(256)), *tokens], key=lambda piece: (len(piece), _key(piece)))
    lengths = np.array([*map(len, pieces)])
    keys = np.array([*map(_key, pieces)], np.uint64)
    return [(keys[lengths == n], np.flatnonzero(lengths == n)) for n in range(1, LONGEST_PIECE + 1)]


def vocabulary_size(path: str) -> int:
    return sum(len(keys) for keys, _ in vocabulary(path))


def find_pieces(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """(sizes, pieces): each word's bytes, and the number of the piece at [length - 1, start, word], or that of no piece."""
    data = [word.encode() for word in words]
    sizes = np.array([*map(len, data)], np.int64)
    width = int(sizes.max(initial=0))
    letters = np.zeros((width + LONGEST_PIECE, len(words)), np.uint64)
    letters[:width] = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in data), np.uint8).reshape(len(words), width).T
    pieces = np.full((LONGEST_PIECE, width, len(words)), vocabulary_size(path))
    key = np.zeros((width, len(words)), np.uint64)
    for i, (keys, numbers) in enumerate(vocabulary(path)):
        key |= letters[i:i + width] << np.uint64(8 * i)
        inside = letters[i:i + width] > 0  # beyond a word's end there are only zeros
        at = np.minimum(np.searchsorted(keys, key[inside]), len(keys) - 1)
        pieces[i][inside] = np.where(keys[at] == key[inside], numbers[at], pieces[i][inside])
    return sizes, pieces


def forward(pieces: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The probability of every beginning of every word, summed over its segmentations: [bytes, word, language].

    ``chances`` has a last row of zeros, for no piece.
    """
    longest, width, words = pieces.shape
    sums = np.zeros((width + 1, words, chances.shape[1]))
    sums[0] = 1
    for end in range(1, width + 1):
        for length in range(1, min(end, longest) + 1):
            sums[end] += sums[end - length] * chances[pieces[length - 1, end - length]]
    return sums


def backward(sizes: np.ndarray, pieces: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The same for every rest of every word, from each of its bytes to its end."""
    longest, width, words = pieces.shape
    sums = np.zeros((width + 1, words, chances.shape[1]))
    sums[sizes, np.arange(words)] = 1
    for start in range(width - 1, -1, -1):
        for length in range(1, min(width - start, longest) + 1):
            sums[start] += sums[start + length] * chances[pieces[length - 1, start]]
    return sums


def expected_pieces(words: list[str], counts: np.ndarray, chances: np.ndarray, path: str) -> np.ndarray:
    """How often each piece is used, by language, in words that occur ``counts`` times in each language."""
    sizes, pieces = find_pieces(words, path)
    before, after = forward(pieces, chances), backward(sizes, pieces, chances)
    weight = counts / np.maximum(after[0], 1e-300)
    used = np.zeros_like(chances)
    for length in range(1, pieces.shape[0] + 1):
        starts = pieces.shape[1] - length + 1
        if starts > 0:
            own = pieces[length - 1, :starts]
            share = before[:starts] * chances[own] * after[length:] * weight
            for language in range(chances.shape[1]):
                used[:, language] += np.bincount(own.ravel(), share[:, :, language].ravel(), len(chances))
    return used


@dataclass(frozen=True)
class LanguageModel:
    """``chances[piece, language]`` of the pieces of the tokenizer file ``path``, and a last row of zeros."""

    languages: tuple[str, ...]
    chances: np.ndarray
    path: str


def chances_of(used: np.ndarray) -> np.ndarray:
    """Probabilities from counts, with a little for every piece that a language never used."""
    smoothed = used[:-1] + 0.01
    return np.vstack([smoothed / smoothed.sum(0), np.zeros_like(used[:1])])


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, lang, n): how often ``labelled`` (text, lang) has each word, counting a unit once per document."""
    def count(batches):
        for batch in batches:
            units, words = defaultdict(Counter), Counter()
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                units[lang].update({*split_units(text.as_py())})
            for lang, counts in units.items():
                for unit, n in counts.items():
                    for word in split_words(unit.decode()):
                        words[word, lang] += n
            keys = [*words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in keys], pa.string()), pa.array([x[1] for x in keys], pa.string()), pa.array([*words.values()], pa.int64())], ["word", "lang", "n"])

    return labelled.select("text", "lang").mapInArrow(count, "word string, lang string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, path: str) -> LanguageModel:
    """A model from all rows of ``labelled`` (text, lang) with both, for the languages that occur there.

    ``path`` is a ``sentencepiece`` file. A word counts once per document, so that repeated words and long
    documents don't outweigh others. Spark's driver gets one number per piece and language.
    """
    words = materialize(count_words(labelled.where("text is not null and lang is not null")), "words")
    languages = tuple(sorted(row.lang for row in words.select("lang").distinct().collect()))
    chances = chances_of(np.zeros((vocabulary_size(path) + 1, len(languages))))
    if not languages:
        return LanguageModel(languages, chances, path)
    by_word = materialize(words.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")).select(
        "word", F.array(*(F.coalesce(F.try_element_at("n", F.lit(lang)), F.lit(0)) for lang in languages)).alias("n")), "word-counts")
    for _ in range(ROUNDS):
        shared = labelled.sparkSession.sparkContext.broadcast(chances)

        def estimate(batches, shared=shared):
            used = np.zeros_like(shared.value)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(start, BLOCK)
                    counts = np.array(part.column(1).to_pylist(), float)
                    used += expected_pieces(part.column(0).to_pylist(), counts, shared.value, path)
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])], ["piece", "lang", "n"])

        sums = by_word.mapInArrow(estimate, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        used = np.zeros_like(chances)
        used[sums["piece"].to_numpy(int), sums["lang"].to_numpy(int)] = sums["n"]
        chances = chances_of(used)
    return LanguageModel(languages, chances, path)


class Scorer:
    """Log probabilities of texts in every language of a model. It remembers at most REMEMBERED units."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.logs = np.zeros((REMEMBERED, len(model.languages) + 1), np.float32)  # the last column counts words

    def remember(self, units: list[bytes]) -> None:
        """Make sure that all of ``units``, no more than REMEMBERED, are held; others may be forgotten."""
        new = [unit for unit in dict.fromkeys(units) if unit not in self.rows]
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows, new = {}, [*dict.fromkeys(units)]
        new.sort(key=len)  # words of a block then need little padding
        for start in range(0, len(new), BLOCK):
            part = new[start:start + BLOCK]
            split = [split_words(unit.decode()) for unit in part]
            owner = np.repeat(np.arange(len(part)), [*map(len, split)])
            sizes, pieces = find_pieces([word for words in split for word in words], self.model.path)
            whole = forward(pieces, self.model.chances)[sizes, np.arange(len(sizes))]
            rows = range(len(self.rows), len(self.rows) + len(part))
            own = self.logs[rows.start:rows.stop]
            own[:] = 0
            np.add.at(own, owner, np.column_stack([np.log(np.maximum(whole, 1e-300)), np.ones(len(sizes))]))
            self.rows.update(zip(part, rows))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """For each text its log probability by language, and last how many words it has."""
        texts = [text or "" for text in texts]
        out = np.zeros((len(texts), self.logs.shape[1]))
        for first, last in in_groups(texts):  # new words of many texts are scored together
            split = [split_units(text) for text in texts[first:last]]
            units = [unit for own in split for unit in own]
            owner = np.repeat(np.arange(first, last), [*map(len, split)])
            for start in range(0, len(units), REMEMBERED):
                part = units[start:start + REMEMBERED]
                rows = [*map(self.rows.get, part)]
                if None in rows:
                    self.remember(part)
                    rows = [*map(self.rows.get, part)]
                own = owner[start:start + REMEMBERED]
                begins = np.flatnonzero(np.diff(own, prepend=-1))
                out[own[begins]] += np.add.reduceat(self.logs[rows].astype(float), begins, axis=0)
        return out


_latest: list[Scorer] = []


def scorer_of(model: LanguageModel) -> Scorer:
    """A worker's scorer, kept from task to task as long as the model is the same."""
    if not _latest or _latest[0].model is not model:
        _latest[:] = [Scorer(model)]
    return _latest[0]


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from whole texts.

    score is the probability of lang_pred if all languages were equally likely before. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if the model has no language. Of equally likely languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(batch):
        scored = scorer_of(shared.value).score(batch.column(1).to_pylist())
        logs, known = scored[:, :-1], scored[:, -1] > 0
        if not logs.shape[1]:
            logs, known = np.zeros((len(scored), 1)), np.zeros(len(scored), bool)
        best = logs.argmax(1)
        share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
        names = languages[np.where(known, best, len(languages) - 1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(by_batch(predict), "doc_id long, lang_pred string, score double")
