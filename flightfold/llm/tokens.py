"""Token ids of whole texts by a ``tokenizers`` file, computed word by word.

Texts repeat words far more often than whole passages, so each worker encodes a word
once and remembers its ids. That gives the ids of the whole text if no token can span
white space, which ``_splits_words`` reads from the tokenizer file; with any other file,
and for texts with combining marks or special tokens, whole texts are encoded.
Words and ids are Arrow arrays throughout, so no Python object is made for a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from flightfold.llm.common import SoleCache, in_groups

END_ID = 1
#: ASCII symbols but the apostrophe, which may open a contraction; a run of them after letters is one unit.
SYMBOLS = "".join(x for x in map(chr, range(33, 127)) if not x.isalnum() and x != "'")
#: Small Latin letters only, in their composed form, which normalisation leaves as they are.
LATIN = "".join(x for x in map(chr, range(0x250)) if x.isalpha() and x == x.lower())
#: Combining marks, which may compose with a capital only, or a small letter only.
MARKS = re.compile("[\u0300-\u037f]")
#: Texts of about so many characters are looked up together.
TOGETHER = 1 << 24


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KnownWords(SoleCache):
    """The ids of words seen lately: at most ``limit`` words of up to LONGEST bytes, so memory is bounded."""

    LONGEST = 64

    def __init__(self, encode: Callable[[pa.Array], pa.Array], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``; ``encode`` gets the distinct new ones."""
        self.forget_others()
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, self.words).fill_null(-1).to_numpy().astype(np.int64)
        is_new = place < 0
        new = distinct.filter(pa.array(is_new))
        place[is_new] = len(self.words) + np.arange(len(new))
        known, ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self.encode(new)])
        found = ids.take(pa.array(place))
        if len(known) > self.limit:  # go on with the words of this call
            known, ids = distinct, found
        short = pc.less_equal(pc.binary_length(known), self.LONGEST)
        self.words, self.ids = known.filter(short)[:self.limit], ids.filter(short)[:self.limit]
        return found.take(coded.indices)


class TextEncoder:
    """``encode(texts)``: for each text its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        suffix = settings["model"].get("end_of_word_suffix")
        self.by_word = _splits_words(settings)
        if self.by_word:
            self.letters = Tokenizer(self.whole.model)
            self.letters.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
            for token, id in settings["model"]["vocab"].items():
                self.ends_word[id] = token.endswith(suffix)
            self.words = KnownWords(self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._encode_whole([text])[0].as_py() for text in texts]
        out: list[bytes] = []
        for first, last in in_groups(texts, TOGETHER):
            whole = [i for i in range(first, last) if "<|" in texts[i] or not texts[i].isascii() and MARKS.search(texts[i])]
            by_word = texts[first:last]
            for i in whole:
                by_word[i - first] = ""
            words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(by_word, pa.large_string())))
            ids = self.words.look_up(words.values)
            out += pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                None, pa.py_buffer(_offsets(ids)[words.offsets.to_numpy()]), ids.buffers()[2]]).to_pylist()
            for i in whole:
                out[i] = self._encode_whole([texts[i]])[0].as_py()
        return out

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        encoded = self.whole.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([np.array(x.ids, "<u4").tobytes() for x in encoded], pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Letters followed by symbols are two units for the tokenizer; others are left to it whole."""
        is_plain = pc.match_substring_regex(pc.utf8_rtrim(words, SYMBOLS), f"^[{LATIN}]+$")
        plain, other = words.filter(is_plain), words.filter(pc.invert(is_plain))
        stems = pc.utf8_rtrim(plain, SYMBOLS).dictionary_encode()
        marks = pc.utf8_ltrim(plain, LATIN).dictionary_encode()
        ids = pa.concat_arrays([
            pc.binary_join_element_wise(self._encode_stems(stems.dictionary).take(stems.indices),
                                        self._encode_whole(marks.dictionary.to_pylist()).take(marks.indices), pa.scalar(b"", pa.large_binary())),
            self._encode_whole(other.to_pylist())])
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return ids.take(pa.array(place))

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        stems = stems.to_pylist()
        texts = [" ".join(stems[start:start + 200]) for start in range(0, len(stems), 200)]
        encoded = self.letters.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(x.ids, "<u4") for x in encoded)])
        ends = np.append(0, 4 * np.flatnonzero(self.ends_word[ids]) + 4)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(stems), [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]


def _splits_words(settings: dict) -> bool:
    """Whether a tokenizer file lower-cases, drops white space and marks the ends of words."""
    steps = [step["type"] for step in (settings.get("normalizer") or {}).get("normalizers", [])]
    splits = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (steps == ["NFC", "Replace", "Lowercase"] and bool(settings["model"].get("end_of_word_suffix"))
            and bool(splits) and splits[0]["type"] == "Split" and splits[0]["invert"] and "[^\\s" in splits[0]["pattern"].get("Regex", ""))


@cache
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def token_ids(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): the ids of each whole text and END_ID, as little-endian unsigned 32-bit integers.

    A null text counts as empty; every row of ``docs`` gives one row.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches):
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [x + end for x in text_encoder(path).encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")
