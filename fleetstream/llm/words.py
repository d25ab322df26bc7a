"""Word scanning of whole Arrow text columns.

A text column is one byte buffer with offsets, so words, lines and their
hashes are found for thousands of documents by a few numpy passes.  Every
function works on UTF-8 bytes; bytes of 0x80 and above only occur inside
characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one pass of numpy takes at a time; a longer document is one pass.
PASS_BYTES = 2 << 20

_CODES = np.arange(256)
#: ``[^\x20\x09-\x0D]+``: everything but ASCII white space.
SPACED = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))
#: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing: digits, a-z and characters beyond ASCII.
ALPHANUMERIC = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PASS_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Texts:
    """The bytes of some whole texts and where each begins."""

    def __init__(self, column: pa.Array, lower: bool = False):
        """Null texts count as empty; a column of bytes does as well."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data = LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sums from which the hash of any stretch of bytes follows."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(_BASE, len(self.data)), out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch ``data[start:end]``; it depends on the bytes alone."""
        return mix((self.sums[end] - self.sums[start]) * _power(_BASE_INVERSE, len(self.data) + 1)[start] + (end - start).astype(np.uint64))

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes the table of 256 booleans names."""
        return self.total(table[self.data])

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def words(self, table: np.ndarray) -> Words:
        """The maximal runs of bytes that the table names, never across texts."""
        return Words(self, table)


class Words:
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``d`` has the words ``first[d]`` to ``first[d + 1]``."""

    def __init__(self, texts: Texts, table: np.ndarray):
        self.texts = texts
        inside = table[texts.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, texts.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.start, self.end)


def word_hash(word: str) -> int:
    """The hash that :attr:`Words.hashes` gives the word."""
    texts = Texts(pa.array([word]))
    return int(texts.hashes(np.array([0]), np.array([len(texts.data)]))[0])


def passes(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PASS_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def per_pass(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text", limit: int = PASS_BYTES) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``function`` to one pass of rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in passes(batches, column, limit):
            yield function(rows)

    return run
