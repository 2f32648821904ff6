"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Inside a task, an Arrow batch of texts is one byte buffer.  Finding its words
and hashing them by array operations costs a few nanoseconds a byte, where a
Python string for every word would cost a hundred times that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> _SHIFT)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, followed by eight zeros, and where each text begins and the last ends.

    A NULL text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(8, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return np.concatenate([data, np.zeros(8, np.uint8)]), bounds - bounds[0]


def byte_set(members: bytes) -> np.ndarray:
    """A table that says of each byte whether it is in `members`."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def word_spans(
    data: np.ndarray, bounds: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the runs without separators, and each text's first run (and their number)."""
    inside = np.empty(len(data) - 6, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~byte_set(separators)[data[:-8]]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A run stops at the end of its text, even if the next text goes on without a separator.
    edge = bounds[1:-1]
    joint = np.unique(edge[(edge > 0) & (edge < len(data) - 8)])
    joint = joint[inside[joint] & inside[joint + 1]]
    begins[joint] = ends[joint] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) - starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, eight bytes a step; never 0."""
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    live, at, left = slice(None), starts, lengths
    while len(at):
        part = eights[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[live] = mix(hashes[live] ^ part)
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes | (hashes == 0)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    if not len(counts):
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


class HashIndex:
    """Numbers 64-bit keys in the order in which they are added; an open-addressing table that grows."""

    def __init__(self, bits: int):
        self.size = 0
        self._make_room(bits)

    def _make_room(self, bits: int) -> None:
        self._keys = np.zeros(1 << bits, np.uint64)
        self._numbers = np.zeros(1 << bits, np.int32)
        self._shift = np.uint64(64 - bits)
        self._last = (1 << bits) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        found = np.full(len(keys), -1, np.int64)
        live, slots = np.arange(len(keys)), self._slots(keys)
        while len(live):
            there = self._keys[slots]
            hit = there == keys
            found[live[hit]] = self._numbers[slots[hit]]
            on = ~hit & (there != 0)
            live, keys, slots = live[on], keys[on], (slots[on] + 1) & self._last
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct new keys."""
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        if 4 * self.size > 3 * len(self._keys):
            used = np.flatnonzero(self._keys)
            keys = np.concatenate([self._keys[used], keys])
            numbers = np.concatenate([self._numbers[used], numbers])
            self._make_room(int(2 * self.size).bit_length())
        self._place(keys, numbers)

    def _place(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == 0)
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._numbers[slots[placed]] = numbers[placed]
            on = ~placed
            keys, numbers, slots = keys[on], numbers[on], (slots[on] + 1) & self._last
