"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

The operators that need every word of a corpus run on Arrow batches.  Splitting
and hashing a whole batch in a few array operations costs tens of nanoseconds a
word, and no Python object per word.  A word is a maximal run of the bytes that
a `WordRule` admits, so a rule can tell apart ASCII characters and treats all
others alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)


class WordRule:
    """Which bytes make up words, and whether A-Z count as a-z."""

    def __init__(self, breaks: bytes, lower: bool):
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(breaks)] = False
        folded = np.arange(256)
        if lower:
            folded[65:91] += 32
        self.keys = _BYTE_KEYS[folded]


WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mixed(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every bit depends on all others."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, kept for reuse."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            base, inverse = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
            base[0] = inverse[0] = 1
            self.up, self.down = np.cumprod(base), np.cumprod(inverse)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    text: np.ndarray  #: index of the text that each word is in
    start: np.ndarray  #: byte offset of each word in `data`
    end: np.ndarray
    key: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: index of each text's first word, and the number of words at the end
    data: np.ndarray  #: the bytes of all texts
    offset: np.ndarray  #: where each text starts in `data`, and the end of the last

    @property
    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and each text's offset; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        _, offset = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(offset, offset[row] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(row, to - row)
            row = to


def run_keys(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of keys; equal runs give equal hashes."""
    up, down = _POWERS.upto(len(keys))
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * up[: len(keys)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, rule: WordRule) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes (after the rule's case folding) give equal hashes."""
    return run_keys(rule.keys[data], start, end)


def span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of `values` over each span."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[end] - total[start]


def split_words(column: pa.Array, rule: WordRule) -> Words:
    """Split and hash the words of a string column."""
    data, offset = text_bytes(column)
    inside = rule.inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offset[(offset > 0) & (offset < len(data))]  # words end with their text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    key = span_keys(data, start, end, rule)
    first = np.searchsorted(start, offset)
    text = np.repeat(np.arange(len(offset) - 1), np.diff(first))
    return Words(text, start, end, key, first, data, offset)


@dataclass
class Lines:
    """The lines that hold a word, in order; lines end at a line feed or with their text."""

    text: np.ndarray  #: index of the text that each line is in
    start: np.ndarray  #: byte offset of each line
    end: np.ndarray
    first: np.ndarray  #: index of each line's first word, and the number of words at the end


def split_lines(words: Words) -> Lines:
    feeds = np.flatnonzero(words.data == 10)
    before = np.searchsorted(feeds, words.start)
    number = before + words.text
    first = np.flatnonzero(np.diff(number, prepend=-1))
    text, before = words.text[first], before[first]
    feeds = np.concatenate([[-1], feeds, [len(words.data)]])
    start = np.maximum(feeds[before] + 1, words.offset[text])
    end = np.minimum(feeds[before + 1], words.offset[text + 1])
    return Lines(text, start, end, np.append(first, len(words.key)))


def distinct_per_text(text: np.ndarray, key: np.ndarray, count: int) -> np.ndarray:
    """Number of distinct keys of each text."""
    _, at = np.unique(mixed(key + text.astype(np.uint64) * _ODD), return_index=True)
    return np.bincount(text[at], minlength=count)


def repeated(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more in its text."""
    _, number, count = np.unique(mixed(key + text.astype(np.uint64) * _ODD), return_inverse=True, return_counts=True)
    return count[number] > 1


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of n words within a text, and the index of each run's first word."""
    count = len(words.key) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    key = words.key[:count].copy()
    for k in range(1, n):
        key = key * _ODD + words.key[k : k + count]
    at = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    return mixed(key[at] + np.uint64(n)), at


def grams_at(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Keys of the runs of n words that start at the given words."""
    key = words.key[at]
    for k in range(1, n):
        key = key * _ODD + words.key[at + k]
    return mixed(key + np.uint64(n))


def sequence_key(keys: np.ndarray) -> np.uint64:
    """Key of a run of words, equal to the one that `grams` gives the same run."""
    return grams(Words(np.zeros(len(keys), int), keys, keys, keys, keys, keys, keys), len(keys))[0][0]
