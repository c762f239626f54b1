"""Byte-level BPE encoding and decoding by a file of ranks, without regular expressions.

The split of a text into pieces is a finite automaton over classes of code points. Every
class is a function from state to state, and composing functions is associative; so the
states at all positions follow from a scan over blocks of code points with numpy, many
texts at once. Each piece is merged by ``tiktoken`` once and remembered.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from flightfold.llm.common import WordCache, by_batch, in_groups

#: What an automaton step reads: a letter, number or other character; an apostrophe that may open a
#: contraction of two or three characters; white space inside a run; the last white space before
#: something else, if it is a space and if not; the end of a text.
LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, SPACE, LAST, END = range(9)
#: What the last character was part of: nothing that goes on, a run of letters, numbers, others or white
#: space, a space that opens the next piece, or a contraction that lacks one or two characters.
CLOSED, LETTERS, NUMBERS, OTHERS, WHITES, OPEN, LACKS_ONE, LACKS_TWO = range(8)
#: The characters that ``\s`` stands for.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 64


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins) by 8 * symbol + state."""
    after, begins = np.zeros(72, np.uint8), np.ones(72, bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: LACKS_ONE, LONG: LACKS_TWO,
            WHITE: WHITES, SPACE: OPEN, LAST: CLOSED, END: CLOSED}
    for symbol, run in runs.items():
        for state in range(8):
            i = 8 * symbol + state
            after[i] = run
            if symbol in (SHORT, LONG) and state in (OTHERS, OPEN):
                after[i], begins[i] = OTHERS, False
            elif symbol <= OTHER and state in (run, OPEN) or symbol == WHITE and state == WHITES:
                begins[i] = False
            elif symbol != END and state in (LACKS_ONE, LACKS_TWO):
                after[i], begins[i] = (CLOSED if state == LACKS_ONE else LACKS_ONE), False
    return after, begins


AFTER, BEGINS = _automaton()


@cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or WHITE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def symbols(text: str, ends: np.ndarray) -> np.ndarray:
    """What the automaton reads for each character of ``text``; ``ends`` are positions that only separate texts."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    found = character_classes()[points]
    found[ends] = END
    last = np.flatnonzero((found[:-1] == WHITE) & (found[1:] != WHITE) & (found[1:] != END))
    found[last] = np.where(points[last] == 32, SPACE, LAST)
    marks = np.flatnonzero(points == 39)
    one, two = (np.append(points, [0, 0])[marks + i] for i in (1, 2))
    found[marks[np.isin(one, [*map(ord, "stmd")])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    found[marks[np.any([(one == a) & (two == b) for a, b in pairs], 0)]] = LONG
    return found


def piece_starts(read: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each symbol, by a scan over the symbols' transition functions."""
    size = len(read)
    blocks = np.full(-(-size // BLOCK) * BLOCK, END, np.uint8)
    blocks[:size] = read
    steps = np.ascontiguousarray(blocks.reshape(-1, BLOCK).T) * np.uint8(8)
    # the function of each block, as its result for every state
    whole = np.tile(np.arange(8, dtype=np.uint8), (steps.shape[1], 1))
    for step in steps:
        whole = AFTER[step[:, None] + whole]
    # compose ever longer runs of blocks
    shift = 1
    while shift < len(whole):
        whole[shift:] = np.take_along_axis(whole[shift:], whole[:-shift].astype(np.intp), 1)
        shift *= 2
    state = np.concatenate([[CLOSED], whole[:-1, CLOSED]]).astype(np.uint8)
    starts = np.empty(steps.shape, bool)
    for i, step in enumerate(steps):
        at = step + state
        starts[i], state = BEGINS[at], AFTER[at]
    return starts.T.ravel()[:size]


def split_pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of each text."""
    joined = "\n".join(texts) + "\n"
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    starts = np.flatnonzero(piece_starts(symbols(joined, ends)))
    bounds = np.searchsorted(starts, ends).tolist()
    at = starts.tolist()
    return [[joined[a:b] for a, b in zip(at[i:j], at[i + 1:j + 1])] for i, j in zip([0, *(b + 1 for b in bounds)], bounds)]


class RankCodec:
    """Encodes and decodes with one file of ranks (lines of a base64 token and its id)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(id) for token, id in map(bytes.split, file)}
        # the pattern takes a piece whole: it was split before
        merger = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.pieces = WordCache(lambda pieces: [np.array(merger.encode_ordinary(x), "<u4").tobytes() for x in pieces], limit=200_000)
        self.tokens = {id: token for token, id in ranks.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for first, last in in_groups(texts):
            split = split_pieces(texts[first:last])
            ids = self.pieces.look_up([piece for pieces in split for piece in pieces])
            at = 0
            for pieces in split:
                out.append(b"".join(ids[at:at + len(pieces)]))
                at += len(pieces)
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> np.ndarray:
        """The first byte of each token in the decoded text, and the text's length."""
        return np.cumsum([0, *(len(self.tokens[id]) for id in np.frombuffer(ids, "<u4").tolist())])


@cache
def rank_codec(path: str) -> RankCodec:
    return RankCodec(path)


def _encoded(docs: DataFrame, path: str, id_column: str, text_column: str, with_text: bool) -> DataFrame:
    names = ["doc_id", "ids", "decoded"][:3 if with_text else 2]

    def run(batches):
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for first, last in in_groups(texts):  # small batches back, whatever the size of those that come
                ids = rank_codec(path).encode(texts[first:last])
                columns = [batch.column(0).slice(first, last - first), pa.array(ids, pa.binary())]
                if with_text:
                    columns.append(pa.array(map(rank_codec(path).decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary" + ", decoded binary" * with_text)


def encode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): the ids of each whole text as little-endian unsigned 32-bit integers; a null text counts as empty."""
    return _encoded(docs, path, id_column, text_column, with_text=False)


def round_trip(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass, with one Python worker for both: (doc_id, ids, decoded)."""
    return _encoded(docs, path, id_column, text_column, with_text=True)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""
    def run(batch):
        decoded = pa.array([rank_codec(path).decode(ids.as_py()) for ids in batch.column(1)], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(by_batch(run), "doc_id long, ids binary, decoded binary")
