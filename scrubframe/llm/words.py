"""Words and word shingles of whole Arrow batches of texts.

A separator is always an ASCII byte, so texts can be cut as UTF-8 bytes: bytes
of 0x80 and above never separate words.  Everything here works on one batch
with numpy and holds a few bytes per word, not per character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Every ASCII byte except digits and lower-case letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PRIME = np.uint64(0x100000001B3)
_BASIS = np.uint64(0xCBF29CE484222325)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Words of more bytes are hashed one by one.
_LONG = 40


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray    # lower-cased bytes of all texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # number of the first word of each text, and the total

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``most`` bytes of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(column: pa.Array, separators: bytes) -> Words:
    """Cut every text into its words, A-Z in lower case."""
    data, offsets = utf8(column)
    data = LOWER[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    begins = inside & ~before
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    if len(data):
        ends[:-1] &= ~inside[1:]
        ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    length = words.end - words.start
    out = np.full(len(words), _BASIS)
    live, at = np.flatnonzero(length <= _LONG), 0
    while len(live):
        out[live] = (out[live] ^ words.data[words.start[live] + at]) * _PRIME
        at += 1
        live = live[length[live] > at]
    for i in np.flatnonzero(length > _LONG):
        out[i] = int.from_bytes(hashlib.blake2b(words.word(i), digest_size=8).digest(), "little")
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(29))


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of k consecutive words, by its first word; runs
    may cross from one text into the next, so keep those with ``run_fits``."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = mix(out * _PRIME + hashes[i:i + n])
    return out


def run_fits(words: Words, k: int) -> np.ndarray:
    """Whether a run of k words that begins at each word stays in its text."""
    last = np.repeat(words.first[1:], words.counts())
    n = max(0, len(words) - k + 1)
    return np.arange(n) + k <= last[:n]


def hashes_of(text: str, separators: bytes) -> np.ndarray:
    """The word hashes of one text."""
    return word_hashes(split_words(pa.array([text]), separators))


def word_strings(words: Words) -> pa.Array:
    """Each word as a string."""
    offsets = np.concatenate(([0], np.cumsum(words.end - words.start)))
    step = np.zeros(len(words.data) + 1, np.int8)
    step[words.start] += 1
    step[words.end] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)
    return pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[inside])])
