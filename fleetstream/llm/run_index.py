"""A run-length compressed suffix index that finds repeated strings.

The Burrows-Wheeler transform of a repetitive text has few runs of equal
letters.  The index keeps, for each run, its letter and the text position at
its head.  Where a suffix doesn't head a run, it and its neighbour both
follow the same letter, so what it shares with the neighbour is one byte
less than what the suffix one byte earlier shares with its own.  One stream
over the text thus yields the longest match of every position from the
matches at the run heads alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: An index has fewer bytes than this: three numbers up to it fit into one 64-bit sort key.
MAX_BYTES = 1 << 21


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All positions in the order of the strings that begin there.

    ``left`` has the bytes from each position to the end of its own string;
    of equal strings the earlier one comes first.
    """
    n = len(data)
    if n >= MAX_BYTES:
        raise ValueError(f"an index takes fewer than {MAX_BYTES} bytes")
    bits, low = np.uint64(n.bit_length()), np.uint64((1 << n.bit_length()) - 1)
    number = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint64)  # letters that occur, from 1 on
    letter_bits = int(number[-1]).bit_length()
    width = (64 - n.bit_length()) // letter_bits  # letters that fit beside a position
    place = np.arange(n, dtype=np.uint64)
    letters = np.concatenate([number[data], np.zeros(width, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = key << np.uint64(letter_bits) | np.where(left > i, letters[i : i + n], 0)
    rank = np.zeros(n + 1, np.uint64)
    key = np.sort(key << bits | place)
    order = (key & low).astype(np.int64)
    key >>= bits
    settled = left[order] < width
    open_ = np.arange(n)  # places in the order that are not final
    while True:
        new = np.ones(len(open_), bool)
        new[1:] = (key[1:] != key[:-1]) | settled[1:]
        rank[order[open_]] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
        if not len(open_):
            return order
        at = order[open_]
        further = np.where(left[at] > width, rank[np.minimum(at + width, n)] + np.uint64(1), np.uint64(0))
        key = np.sort((rank[at] << bits | further) << bits | at.astype(np.uint64))
        order[open_] = at = (key & low).astype(np.int64)
        key >>= bits
        width *= 2
        settled = left[at] < width


@dataclass
class RunIndex:
    """``letters`` of the runs, where they begin in the transform, and the samples at their heads.

    ``heads`` are text positions in text order and ``shared`` the bytes that
    each has in common with the string before it in suffix order.
    """

    letters: np.ndarray
    begins: np.ndarray
    heads: np.ndarray
    shared: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, left: np.ndarray, order: np.ndarray) -> RunIndex:
        """The index of some strings laid end to end, given their suffix order."""
        previous = np.where(order > 0, data[order - 1].astype(np.int16), -1)
        previous[(order > 0) & (left[order - 1] == 1)] = -1  # a string's first byte follows no letter
        head = np.ones(len(order), bool)
        head[1:] = (previous[1:] != previous[:-1]) | (previous[1:] < 0)
        begins = np.flatnonzero(head)
        heads, before = order[begins], order[begins - 1]
        shared = common_bytes(data, heads, before, np.minimum(left[heads], left[before]))
        shared[0] = 0
        by_place = np.argsort(heads)
        return cls(previous[begins], begins, heads[by_place], shared[by_place])

    def matches(self, size: int) -> np.ndarray:
        """Per text position, the bytes shared with the string before it in suffix order."""
        head = np.repeat(np.arange(len(self.heads)), np.diff(np.append(self.heads, size)))
        return np.maximum(self.shared[head] - (np.arange(size) - self.heads[head]), 0)


def common_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The length of the common beginning of ``data[a:]`` and ``data[b:]``, up to ``most``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded.view(), (len(data) + 1, 8), (1, 1))
    length, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        at = length[going]
        equal = words[a[going] + at] == words[b[going] + at]
        step = np.where(equal.all(axis=1), 8, equal.argmin(axis=1))
        length[going] += step
        going = going[(step == 8) & (length[going] < most[going])]
    return np.minimum(length, most)


def copied_order(order: np.ndarray, sizes: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """The suffix order after each string is laid down ``copies`` times in a row.

    Copies of a suffix follow it directly, so none of them has to be sorted.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    moved = (np.cumsum(sizes * copies) - sizes * copies - np.cumsum(sizes) + sizes)[owner] + np.arange(len(owner))
    owner = owner[order]
    times = copies[owner]
    number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(moved[order], times) + number * np.repeat(sizes[owner], times)


def repeated_starts(strings: list[bytes], length: int, copies: list[int] | None = None) -> list[np.ndarray]:
    """Per string, whether the ``length`` bytes from each place on stand at another place or in another string too.

    ``copies`` tells how often the index holds each string, once by default.
    """
    sizes = np.array([len(x) for x in strings])
    times = np.ones(len(strings), np.int64) if copies is None else np.array(copies)
    data = np.frombuffer(b"".join(strings), np.uint8)
    order = copied_order(suffix_order(data, _left(sizes)), sizes, times)
    data = np.frombuffer(b"".join(x * n for x, n in zip(strings, times.tolist(), strict=True)), np.uint8)
    index = RunIndex.build(data, _left(np.repeat(sizes, times)), order)
    shared = index.matches(len(data))[order] >= length
    repeated = np.zeros(len(data), bool)
    repeated[order] = shared | np.append(shared[1:], False)
    ends = np.cumsum(sizes * times)
    return [repeated[end - size : end] for end, size in zip(ends, sizes, strict=True)]


def _left(sizes: np.ndarray) -> np.ndarray:
    """Per byte of strings laid end to end, the bytes from there to the end of its string."""
    return np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
