"""Hash the words and word runs of many texts at once, with numpy over Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE, WORD_BASE = 0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F
CHUNK_BYTES = 2 << 20  # texts are handled in chunks of about this size; one text is never split
SPACES = np.zeros(256, bool)
SPACES[[*range(0x09, 0x0E), 0x20]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all of their bits."""
    x = x ^ (x >> U64(31))
    x *= U64(0x7FB5D329728EA185)
    x ^= x >> U64(27)
    x *= U64(0x81DADEF4BC2DD44D)
    x ^= x >> U64(33)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    return tuple(np.multiply.accumulate(np.concatenate([[U64(1)], np.full(length - 1, b, U64)]))
                 for b in (base, pow(base, -1, 1 << 64)))


class Rolling:
    """Hashes of any slices of a sequence, in constant time each."""

    def __init__(self, values: np.ndarray, base: int):
        self.powers, self.inverse = _powers(base, 1 << max(16, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum((values.astype(U64) + U64(1)) * self.powers[:len(values)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, the texts' bytes, and the offsets of their starts and last end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """The words of a chunk of texts, in order."""

    first: int  # the number of the chunk's first text
    counts: np.ndarray  # words of each text
    text: np.ndarray  # of each word, its text's number within the chunk
    starts: np.ndarray  # of each word, its first byte in the chunk
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def run_starts(self, length: int) -> np.ndarray:
        """The first words of all runs of so many words within one text."""
        if len(self.text) < length:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.text[length - 1:] == self.text[:len(self.text) - length + 1])


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    for first, data, offsets in chunks(texts):
        letter = ~SPACES[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[True], ~letter[:-1]]) | edge[:-1] if len(data) else letter
        after = np.concatenate([~letter[1:], [True]]) | edge[1:] if len(data) else letter
        starts, ends = np.flatnonzero(letter & before), np.flatnonzero(letter & after) + 1
        text = np.searchsorted(offsets, starts, "right") - 1
        yield Words(first, np.bincount(text, minlength=len(offsets) - 1), text, starts, ends,
                    Rolling(data, BASE).hash(starts, ends), data, offsets)
