"""Vectorised word handling for text columns that arrive as Arrow batches.

A word is a run of characters other than space and the controls U+0009 to
U+000D. Those are single bytes in UTF-8 and never part of a longer character,
so words are found on the raw bytes, a whole batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Class of each byte: 0 for space, 1 for what words are made of.
WORD = np.ones(256, np.uint8)
WORD[[9, 10, 11, 12, 13, 32]] = 0
#: The same with ASCII punctuation and symbols as a class of their own, so that they become separate tokens.
WORD_OR_SYMBOL = WORD.copy()
WORD_OR_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
SPLIT = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """The first n odd 64-bit multipliers of a fixed sequence."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * SPLIT) | np.uint64(1)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about max_bytes of text (at least one row), which bounds working memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(np.diff(text_buffers(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_buffers(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 row offsets into them; null rows are empty."""
    text = text.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a text column: byte start and end of each, and `rows`, the n + 1 offsets of each row's words.

    `classes` gives the class of each byte; a word is a run of one class other than 0.
    """

    def __init__(self, text: pa.Array, classes: np.ndarray = WORD, lower: bool = False):
        self.data, self.offsets = text_buffers(text)
        if lower:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + np.uint8(32), self.data)
        kind = classes[self.data]
        change = np.ones(len(kind) + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[self.offsets] = True
        self.start = np.flatnonzero(change[:-1] & (kind > 0))
        self.end = np.flatnonzero(change[1:] & (kind > 0)) + 1
        self.rows = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        total = np.cumsum(length)
        first = total - length
        place = np.arange(total[-1]) - np.repeat(first, length)
        letters = self.data[place + np.repeat(self.start, length)].astype(np.uint64) + np.uint64(1)
        return mix(np.add.reduceat(letters * multipliers(int(length.max()), seed)[place], first) + length.astype(np.uint64) * SPLIT)


def windows(hashes: np.ndarray, rows: np.ndarray, size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` word hashes inside one row, and the index at which each run starts; rows as in Words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, m in enumerate(multipliers(size, seed)):
        total += hashes[k:k + n] * m
    whole = np.ones(n, bool)
    for k in range(1, size):
        cut = rows[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at
