"""Tokenisation, packing and token files against the tokenizers' own results on whole texts."""

import base64
import hashlib
import os
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from flightfold.llm import bpe, packing, token_files
from flightfold.llm.common import materialize
from flightfold.llm.tokens import KnownWords, text_encoder, tokenizer_file
from flightfold.session import run_dir
from tests.llm.rows import ODD_TEXTS, near_copies

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = near_copies()


@pytest.fixture(scope="module")
def expected():
    """By doc_id: the ids of the whole text and the end id."""
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {i: [*whole.encode(text or "", add_special_tokens=False).ids, 1] for i, text in DOCS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x", i) for i, text in DOCS], "doc_id long, text string, length string, sequence_id long")


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_text_encoding(name):
    texts = [text for text in ODD_TEXTS if text is not None]
    whole = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in text_encoder(tokenizer_file(name)).encode(texts)] == [x.ids for x in whole]


def test_known_words_take_no_python_objects():
    name = tokenizer_file("word_bpe_49k.json")
    text_encoder(name).encode(["warm up"])
    text = " ".join("".join(chr(97 + int(digit)) for digit in str(i)) for i in range(100_000, 150_000))  # made-up words
    before = sys.getallocatedblocks()
    text_encoder(name).encode([text])
    assert sys.getallocatedblocks() - before < 10_000


def test_known_words_are_bounded_and_encoded_once():
    encoded = []
    known = KnownWords(lambda words: encoded.extend(words.to_pylist()) or words.cast(pa.large_binary()), limit=5)
    for words in (["a", "b", "a"], ["b", "c", "x" * 65], [], ["", "é", "x" * 65, "d", "e"], ["d", "é", "a"], [*"abcdefghij"]):
        assert known.look_up(pa.array(words, pa.large_string())).to_pylist() == [word.encode() for word in words]
        assert len(known.words) == len(known.ids) <= 5 and "x" * 65 not in known.words.to_pylist()
    assert encoded[:3] == ["a", "b", "c"] and encoded.count("d") == 1


def test_pieces_cover_every_document_once(docs, expected):
    window = 64
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), window).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = expected[doc_id]
        assert own["start"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist() and own["length"].sum() == len(ids)
        assert (own["doc_tokens"] == len(ids)).all()
        assert own["ids_crc32"].tolist() == [crc(ids[s:s + n]) for s, n in zip(own["start"], own["length"])]
    assert set(pieces["doc_id"]) == set(expected)
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist() and own["length"].sum() <= window
    assert pieces["length"].sum() > 0.95 * window * pieces["sequence_id"].nunique()


def test_sequences_hold_the_ids(spark, docs, expected):
    pieces = materialize(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"), 64), "pieces")
    placed = materialize(packing.place(pieces, 64), "placed")
    joined = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in packing.sequences(placed).collect()}
    for row in placed.collect():
        assert joined[row.sequence_id][row.offset:row.offset + row.length].tolist() == expected[row.doc_id][row.start:row.start + row.length]


def test_plan_uses_up_any_histogram():
    rng = np.random.default_rng(2)
    for window, spread in ((16, 20), (100, 3), (2048, 5)):
        histogram = np.append(0, rng.poisson(spread, window) * rng.integers(0, 2, window))
        used = np.zeros(window + 1, int)
        for repeats, lengths in packing.plan_windows(histogram, window):
            assert sum(lengths) <= window
            np.add.at(used, list(lengths), repeats)
        assert (used == histogram).all()
    assert packing.plan_windows(np.zeros(17, int), 16) == []


def test_byte_ids_and_round_trip(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(DOCS)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert sorted(bpe.round_trip(docs, path).collect(), key=str) == sorted(rows, key=str)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(text.encode()).digest()
    codec = bpe.rank_codec(path)
    ids = codec.encode(["sun and rain"])[0]
    starts = codec.offsets(ids)
    assert [codec.decode(ids[4 * i:4 * i + 4]) for i in range(len(ids) // 4)] == [b"sun and rain"[a:b] for a, b in zip(starts, starts[1:])]


def test_token_files_round_trip(spark, docs, expected):
    path = run_dir(spark, "files")
    token_files.tokenize_to_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    rows = token_files.read_token_files(spark, path).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows} == expected
    described = spark.createDataFrame([(row.doc_id, row.file, row.n_tokens, crc(expected[row.doc_id])) for row in rows],
                                      "doc_id long, file int, n_tokens long, ids_crc32 long")
    start = 0
    for row in sorted(token_files.with_starts(described).collect(), key=lambda row: row.doc_id):
        assert row.start == start
        start += row.n_tokens


def test_documents_are_packed_once_into_ascending_files(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCUMENTS", 10)
    packed = spark.sparkContext.accumulator(0)
    pack = token_files.pack_ranks
    monkeypatch.setattr(token_files, "pack_ranks", lambda ranks: packed.add(1) or pack(ranks))
    rows = [(i * 7919 % 101 - 50, np.array([i, 1], "<u4").tobytes()) for i in range(101)]
    path = run_dir(spark, "token-files")
    token_files.write_token_files(materialize(spark.createDataFrame(rows, "doc_id long, ids binary"), "tokens"), path)
    files = {}
    for row in token_files.read_token_files(spark, path).collect():
        files.setdefault(row.file, []).append(row.doc_id)
    assert [x for _, ids in sorted(files.items()) for x in ids] == [*range(-50, 51)]
    assert len(files) == 11
    assert packed.value == len(rows)


def test_ranks_of_every_width():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1]):
        ranks = np.array(values, "u4")
        assert token_files.unpack_ranks(*token_files.pack_ranks(ranks), len(ranks)).tolist() == values


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    words, ranks = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.tiktoken")
    assert packing.pack_documents(none, words).count() == 0
    assert bpe.decode(bpe.encode(none, ranks), ranks).count() == 0
    path = run_dir(spark, "files")
    token_files.tokenize_to_files(none, words, path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert os.path.basename(words) == "word_bpe_49k.json"
