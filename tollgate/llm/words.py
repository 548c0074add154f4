"""Words of many texts at once, as numpy arrays over one flat UTF-8 buffer.

Arrow hands a task its texts as one byte buffer with offsets.  Words are found
by looking up each byte's class, which is right for UTF-8 because every byte of
a multi-byte character is 0x80 or above, and each word gets a 64-bit hash of its
bytes.  No Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the working arrays take about 40 times as much. One longer text is handled alone.
CHUNK_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Runs of anything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 0x41) & (_SAME <= 0x5A), _SAME + 32, _SAME).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MULTIPLIER
    x = x ^ (x >> np.uint64(29))
    x = x * _BASE
    return x ^ (x >> np.uint64(32))


def _inverse(odd: int) -> int:
    """The factor that undoes multiplication by ``odd`` modulo 2**64."""
    return pow(odd, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of a base and of its inverse, grown on demand and kept by the worker."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, _powers(base, 1), _powers(base, 1)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(_inverse(self.base), n)
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _PowerTable(int(_BASE))
_WORD_POWERS = _PowerTable(0xF1357AEA2E62A9C5)


@dataclass
class Words:
    """The words of ``n_texts`` texts, in order. ``first[i]:first[i + 1]`` are those of text ``i``."""

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        n = len(self.hash)
        if n < size:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        up, down = _WORD_POWERS.upto(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hash * up, dtype=np.uint64)])
        room = np.repeat(self.first[1:], self.counts) - np.arange(n)
        at = np.flatnonzero(room >= size)
        return at, mix((sums[at + size] - sums[at]) * down[at])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its offsets (one more than rows). Null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8), starts


def split_words(column: pa.Array, is_word: np.ndarray, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a string column, some ``chunk_bytes`` of whole texts at a time.

    ``is_word`` says which bytes belong to words; with ``lower``, A to Z count
    as a to z.  Null and empty texts have no words.
    """
    data, starts = text_buffer(column)
    row, n = 0, len(column)
    while row < n:
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + chunk_bytes, side="right")) - 1)
        begin, end = int(starts[row]), int(starts[stop])
        yield _words(data[begin:end], starts[row : stop + 1] - begin, slice(row, stop), is_word, _LOWER if lower else _SAME)
        row = stop


def _words(data: np.ndarray, starts: np.ndarray, rows: slice, is_word: np.ndarray, letters: np.ndarray) -> Words:
    n = len(data)
    if n == 0:
        none = np.empty(0, dtype=np.int64)
        return Words(rows, data, none, none, np.zeros(len(starts), np.int64), np.empty(0, np.uint64))
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _BYTE_POWERS.upto(n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[letters[data]] * up, dtype=np.uint64)])
    return Words(rows, data, start, end, np.searchsorted(start, starts), mix((sums[end] - sums[start]) * down[start]))


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words (flags over all words) with one space between them."""
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    per_text = np.bincount(words.text_of[keep], minlength=words.n_texts)
    upto = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(start - upto[:-1], size) + np.arange(upto[-1])
    out = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if len(source) else np.empty(0, np.uint8)
    last = upto[1:] - 1
    if len(last):
        out[last] = 0x20
    # The space after a text's last word goes: texts are laid end to end without it.
    text_ends = np.cumsum(per_text)
    full = per_text > 0
    solid = np.ones(len(out), dtype=bool)
    solid[last[text_ends[full] - 1]] = False
    lengths = np.diff(np.concatenate([[0], upto[text_ends]])) - full
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(words.n_texts, pa.py_buffer(offsets), pa.py_buffer(out[solid])).cast(pa.string())
