"""Words of a column of texts as numpy arrays, without a Python object per word.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Arrow hands the texts of a batch over as one UTF-8 buffer; word borders are
found and words are hashed on that buffer with a few array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 4 << 20  # text handled at once, so that array memory stays bounded
LONG_SPAN = 256  # bytes of a span hashed with array operations; the rest of longer ones singly

_WORD = np.ones(256, bool)
_WORD[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = np.uint64(0x9E3779B97F4A7C15)
# Keep the first n bytes of a little-endian 8-byte load, n from 0 to 8.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Texts:
    """Texts ``first .. first + len(offsets) - 2`` of a batch: their bytes and borders."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in order: byte borders, number per text and index of the text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def borders(self) -> np.ndarray:
        """First word of each text, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in runs of about ``limit`` bytes, each text whole; a null
    text is an empty one."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none reaching over a border of ``offsets``."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    start[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def find_words(texts: Texts) -> Words:
    starts, ends = runs(_WORD[texts.data], texts.offsets)
    return Words(starts, ends, np.diff(np.searchsorted(starts, texts.offsets)))


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z and all others as they are."""
    return data + (((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    length = ends - starts
    out = length.astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    todo, at = np.arange(len(starts)), 0
    while len(todo) and at < LONG_SPAN:
        left = length[todo] - at
        loaded = eight[starts[todo] + at] & _FIRST[np.minimum(left, 8)]
        out[todo] = mix(out[todo] * _BASE + loaded)
        todo, at = todo[left > 8], at + 8
    for i in todo:
        rest = hashlib.blake2b(data[starts[i] + at:ends[i]].tobytes(), digest_size=8).digest()
        out[i] ^= np.frombuffer(rest, np.uint64)[0]
    return out


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words inside a text, and each text's number of windows.

    A text with fewer words has one window, its whole sequence; one without words has none.
    """
    borders = np.concatenate([[0], np.cumsum(counts)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.full(len(hashes), size, np.uint64)
    for k in range(size):
        out *= _BASE
        out += padded[k:k + len(hashes)]
    keep = np.ones(len(hashes), bool)
    for k in range(1, size):
        whole = borders[:-1][counts == k]  # the texts of k words only
        joined = np.full(len(whole), k, np.uint64)
        for j in range(k):
            joined = joined * _BASE + hashes[whole + j]
        out[whole] = joined
        keep[borders[1:][counts > k] - k] = False
    return mix(out[keep]), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))


def distinct_within(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, sorted, and their number per text."""
    values = values.copy()
    borders = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(borders[:-1], borders[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[borders[:-1][counts > 0]] = True
    return values[keep], np.add.reduceat(np.append(keep, False), borders[:-1], dtype=np.int64) * (counts > 0)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
