"""Sets of hashed word shingles of whole texts, computed with numpy over many texts at once.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z in lower case.
Hashes have 64 bits; two different shingles or sets get the same one with a chance of 2**-64.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from flightfold.llm.common import in_groups

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers
#: So many bytes of a word are hashed as one polynomial. Modulo 2**64, certain patterns of 1,024 bytes and more always collide.
BLOCK = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, 2**log_size of each."""
    size = 1 << log_size
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of the words of ``data``, with each word's first byte position."""
    letters = LOWER[np.frombuffer(data, np.uint8)]
    edges = np.diff(SPACE[letters].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = powers(max(16, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[letters] * up[:len(letters)])])
    if not len(starts):
        return sums[:0], starts
    blocks = (ends - starts + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    number = np.arange(first[-1] + blocks[-1]) - np.repeat(first, blocks)  # of each block in its word
    begins = np.repeat(starts, blocks) + BLOCK * number
    stops = np.minimum(begins + BLOCK, np.repeat(ends, blocks))
    hashes = mix((sums[stops] - sums[begins]) * down[begins] + number.astype(np.uint64) * np.uint64(BASE))
    return np.add.reduceat(hashes, first), starts


def shingle_sets(texts: list[str | None], words: int = 5):
    """For each text, in order, its sorted distinct shingle hashes; texts with fewer words have one, without words none."""
    texts = [(text or "").encode() for text in texts]
    for first, last in in_groups(texts):
        hashes, starts = word_hashes(b"\n".join(texts[first:last]))
        ends = np.cumsum([len(text) + 1 for text in texts[first:last]])
        bounds = [0, *np.searchsorted(starts, ends).tolist()]
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            joined = mix(joined + hashes[i:i + len(joined)])
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= words:
                yield np.unique(joined[a:b - words + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for one in hashes[a:b]:
                    short = mix(short + one)
                yield short
            else:
                yield joined[:0]


def set_id(hashes: np.ndarray) -> int:
    """One signed 64-bit id for a set of shingles."""
    return int(mix(mix(hashes).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])
