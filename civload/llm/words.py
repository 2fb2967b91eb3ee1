"""Words of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays; their UTF-8 bytes are classified and hashed for a whole slice of
texts together, so no Python object is made for a word. Equal words have equal 64-bit hashes in every
task. Two different words of a corpus meet with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[_LOWER]

# Words end at the six ASCII white-space characters.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
# Words are runs of ASCII letters and digits and of any other than ASCII characters.
LETTERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, at least ``n`` of each."""
    size = 1 << max(20, (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[size] = tuple(tables)
    return _powers[size]


@dataclass
class Words:
    """Words of some texts: ``hashes`` with the bytes they span in ``data``; the words of text i are
    ``first[i]`` to ``first[i + 1]``, its bytes ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``size`` bytes: (index of the first text, bytes, offsets).
    A null text is empty; a text longer than ``size`` is a slice of its own."""
    if not len(texts):
        return
    texts = texts.fill_null("" if texts.type in (pa.string(), pa.large_string()) else b"")
    wide = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of the texts in ``data``; ``kind`` says which bytes are part of words, ``lower`` hashes
    A-Z as a-z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edge = inside[1:] != inside[:-1]
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[::2], bounds[1::2]
    # A word may not run on from one text into the next.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    power, inverse = power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER_VALUES if lower else BYTE_VALUES)[data] * power[:len(data)], out=total[1:])
    hashes = scramble((total[ends] - total[starts]) * inverse[starts])
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams that start at each of the first len - n + 1 words, across texts."""
    count = max(0, len(hashes) - n + 1)
    said = np.zeros(count, np.uint64)
    for k in range(n):
        said = said * np.uint64(_FACTOR) + hashes[k:k + count]
    return scramble(said)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the words of all texts, first word of each text and the end), slice by slice."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        hashes.append(words.hashes)
        counts.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))
