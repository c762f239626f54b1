"""Toxic documents by compression distance: which of two zstandard dictionaries suits a text's windows better?

One dictionary holds ordinary vocabulary, the other the same and, before it, what is typical of
toxic documents. A window is a word between the same neighbours; where a script puts no spaces
between words, one begins at every letter. Its gain is how much
shorter the toxic dictionary compresses it. Letters are written with a check byte of the
word up to there, so that a match means a common beginning, not letters shared by chance.
Documents are scored by their share of windows with a large gain; both limits are
calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, replace
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightfold.llm.common import WordCache, by_batch, in_groups, materialize

#: Scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3005, 0x312F), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
#: The first letter of those scripts. From here on two letters may be a word.
WIDE = chr(UNSPACED[0][0])
#: A longer run of letters is read like a script without spaces.
LONGEST_WORD = 40
#: At most so many labelled documents teach the dictionaries, and calibrate the limits.
TAUGHT_BY, CALIBRATED_BY = 8000, 4000
#: The sample is dealt into so many tasks.
SAMPLE_PARTS = 24
ORDINARY_WORDS, TOXIC_SEGMENTS = 600, 2000
SHORTEST, LONGEST = 4, 12
#: So many letters of a run without spaces count as a word.
ORDINARY_LENGTH = 5
LARGEST_GAIN = 12
#: A document's score at its limit, above which it counts as toxic.
CUT = 0.3


def _letters(unspaced: bool) -> str:
    """A character class of the letters, with their marks, that are or aren't of UNSPACED scripts."""
    ranges: list[list[int]] = []
    for code in range(0x40000):
        if unicodedata.category(chr(code))[0] in "LM" and any(a <= code <= b for a, b in UNSPACED) == unspaced:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) + "]"


@cache
def _word_pattern() -> re.Pattern:
    return re.compile(f"{_letters(False)}+|{_letters(True)}+")


def find_runs(text: str | None) -> list[str]:
    """The runs of letters of ``text``, in lower case."""
    return _word_pattern().findall((text or "").lower())


def _has_unspaced(runs: list[str]) -> bool:
    return bool(runs) and (max(runs) >= WIDE or max(map(len, runs)) > LONGEST_WORD)


def _is_unspaced(run: str) -> bool:
    """Whether a run of letters is more than one word."""
    return len(run) > LONGEST_WORD or any(a <= ord(run[0]) <= b for a, b in UNSPACED)


def split_runs(runs: list[str]) -> list[str]:
    """The words of ``runs``. A run without spaces gives overlapping pieces of LONGEST letters, one from each letter on."""
    if not _has_unspaced(runs):
        return runs
    return [word for run in runs for word in ([run[i:i + LONGEST] for i in range(max(1, len(run) - 1))] if _is_unspaced(run) else [run])]


def length_in_words(runs: list[str]) -> int:
    """How many words ``runs`` are. One without spaces counts by its letters, not by its overlapping pieces."""
    if not _has_unspaced(runs):
        return len(runs)
    return sum(-(-len(run) // ORDINARY_LENGTH) if _is_unspaced(run) else 1 for run in runs)


def split_words(text: str | None) -> list[str]:
    """The words of ``text`` in lower case, for learning and scoring alike: letters only."""
    return split_runs(find_runs(text))


def spell(words: list[bytes]) -> bytes:
    out = bytearray()
    for word in words:
        check = 7
        for letter in word:
            check = (check * 33 + letter) & 255
            out += bytes((letter, check))
        out += b"  "
    return bytes(out)


def compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    content = spell(words)
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=48, dict_size=len(content), min_match=6, write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: tuple[bytes, ...]
    toxic: tuple[bytes, ...]
    gain: int = 4
    share: float = 0.01
    shift: int = 0

    def score(self, gains: np.ndarray) -> np.ndarray:
        """Scores from rows of (length in words, windows with a gain of at least 1, 2, ... LARGEST_GAIN)."""
        share = gains[:, self.gain] / np.maximum(gains[:, 0] + self.shift, 1)
        return share / (share + self.share * (1 - CUT) / CUT)


@lru_cache(maxsize=1)  # a worker outlives the model it calibrated
def _gain_cache(ordinary: tuple[bytes, ...], toxic: tuple[bytes, ...]) -> WordCache:
    plain, typical = compressor([*ordinary]), compressor([*toxic, *ordinary])
    before = [b"of", b"and", b"the"]

    def gains(words):
        windows = [spell([*before, word.encode()]) for word in words]
        return [min(LARGEST_GAIN, max(0, len(plain.compress(x)) - len(typical.compress(x)))) for x in windows]

    return WordCache(gains)


def document_gains(texts: list[str | None], ordinary: tuple[bytes, ...], toxic: tuple[bytes, ...]) -> np.ndarray:
    """For each text: its length in words, and how many windows have a gain of at least 1, 2, ... LARGEST_GAIN."""
    windows = _gain_cache(ordinary, toxic)
    out = np.zeros((len(texts), LARGEST_GAIN + 1), np.int64)
    for row, text in zip(out, texts):
        runs = find_runs(text)
        row[0] = length_in_words(runs)
        for gain, count in Counter(windows.look_up(split_runs(runs))).items():
            row[1:gain + 1] += count
    return out


def learn(labelled: DataFrame) -> ToxicityModel:
    """A model from ``labelled`` (doc_id, text, toxic as 0 or 1), of which a bounded sample is used.

    Without labelled documents of both kinds every score is 0.
    """
    sample = materialize(labelled.where("text is not null and toxic in (0, 1)").select("text", "toxic", F.xxhash64("doc_id").alias("order"))
                         .orderBy("order").limit(TAUGHT_BY + CALIBRATED_BY).repartition(SAMPLE_PARTS, "order"), "sample")
    share = CALIBRATED_BY / (TAUGHT_BY + CALIBRATED_BY)
    held = F.pmod(F.xxhash64("order"), F.lit(1000)) < 1000 * share
    limits = calibrate(sample.where(held), vocabulary(sample.where(~held)))
    whole = vocabulary(sample)  # the limits are set, so all of the sample may teach
    return replace(limits, ordinary=whole.ordinary, toxic=whole.toxic)


def vocabulary(sample: DataFrame) -> ToxicityModel:
    """A model with the ordinary words and toxic segments of ``sample`` and default limits."""
    def split(batches):
        for batch in batches:
            toxic, texts = batch.column(0).cast(pa.int64()), batch.column(1).to_pylist()
            for first, last in in_groups(texts):  # the words of a whole batch take many times its size
                words = pa.array([split_words(text) for text in texts[first:last]], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([toxic[first:last], words], ["toxic", "words"])

    # A word counts once after each different word, so that copies of a text count once.
    words = F.col("words")
    pairs = sample.select("toxic", "text").mapInArrow(split, "toxic long, words array<string>").select("toxic", F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("last"))).alias("pair"))
    counts = materialize(pairs.select("toxic", "pair.word", "pair.last").where("word is not null").distinct().groupBy("word").agg(
        F.sum("toxic").cast("double").alias("k"), F.sum(1 - F.col("toxic")).cast("double").alias("m")), "words")
    all_toxic, all_plain = counts.agg(F.sum("k"), F.sum("m")).first()
    if not all_toxic or not all_plain:
        return ToxicityModel((), ())
    ordinary = [row.word.encode() for row in counts.orderBy(F.desc("m"), "word").limit(ORDINARY_WORDS).collect()]
    usual = all_toxic / (all_toxic + all_plain)
    k, m = F.col("k"), F.col("m")
    plain_part = F.when(m > 0, m * F.log(m / (k + m) / (1 - usual))).otherwise(0.0)
    shortest = f"if(word < '{WIDE}', {SHORTEST}, 2)"
    segments = counts.where("k > 0 or m > 0").where(f"length(word) >= {shortest}").select("k", "m", F.explode(F.expr(
        f"transform(sequence({shortest}, least(length(word), {LONGEST})), n -> left(word, n))")).alias("segment")).groupBy("segment").agg(F.sum("k").alias("k"), F.sum("m").alias("m")) \
        .where("k >= 5 and k > m").withColumn("evidence", k * F.log(k / (k + m) / usual) + plain_part) \
        .where(F.col("evidence") > 2 * math.log(all_toxic)).orderBy(F.desc("evidence"), "segment").limit(TOXIC_SEGMENTS).collect()
    # of a segment and a longer one that nearly always continues it, the longer one
    kept = [x for x in segments if not any(y.segment != x.segment and y.segment.startswith(x.segment) and y.k >= 0.95 * x.k for y in segments)]
    toxic = [x.segment.encode() for x in reversed(kept)]
    return ToxicityModel(tuple(reversed(ordinary)), tuple(toxic))


def calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """``model`` with the limits that label most documents of the bounded ``sample`` right, both kinds weighing the same."""
    names = ["toxic", *(f"n{i}" for i in range(LARGEST_GAIN + 1))]

    def run(batch):
        gains = document_gains(batch.column(1).to_pylist(), model.ordinary, model.toxic)
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *map(pa.array, gains.T)], names)

    rows = sample.select("toxic", "text").mapInArrow(by_batch(run), ", ".join(f"{name} long" for name in names)).toPandas().to_numpy(np.int64)
    toxic, gains = rows[:, 0] == 1, rows[:, 1:]
    best = (0.0, model)
    if toxic.any() and not toxic.all():
        for gain in range(1, LARGEST_GAIN + 1):
            for shift in (0, 50, 200):
                shares = gains[:, gain] / np.maximum(gains[:, 0] + shift, 1)
                order = np.argsort(-shares, kind="stable")
                right = (np.cumsum(toxic[order]) / toxic.sum() + 1 - np.cumsum(~toxic[order]) / (~toxic).sum()) / 2
                last = np.append(np.diff(shares[order]) != 0, False)  # cut between different shares
                at = int(np.argmax(np.where(last, right, 0)))
                if right[at] > best[0] + 1e-4:
                    cut = (shares[order[at]] + shares[order[at + 1]]) / 2
                    best = right[at], ToxicityModel(model.ordinary, model.toxic, gain, max(float(cut), 1e-6), shift)
    return best[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a null or empty text scores 0."""
    def run(batch):
        score = model.score(document_gains(batch.column("text").to_pylist(), model.ordinary, model.toxic))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(by_batch(run), "doc_id long, score double")
