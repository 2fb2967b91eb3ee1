"""Document fingerprints from locally consistent parsing.

A text is parsed into a hierarchy of phrases. On each level equal neighbours are first joined into
runs; deterministic coin tossing then relabels every symbol by the lowest bit in which it differs
from its left neighbour, twice, which leaves a few small labels, and phrases start where a label is
larger than both its neighbours. Where phrases start so depends only on a few symbols around, never
on the offset: equal substrings are cut into the same phrases except near their ends. A phrase is
named by a hash of its symbols, and the names are the symbols of the next level, until one is left.

The fingerprint keeps, for each of 64 slots, the smallest name that falls into it, over all phrases
from the second level up (about 12 bytes each) and the name of the whole text: 64 groups of four hex
digits, ``0000`` for an empty slot. The share of equal slots estimates how much two texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 64
FIRST_LEVEL = 2
GROUP_BYTES = 1 << 18

_ONE = np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


# Names of the 256 bytes at each of 64 places in a phrase.
_BYTE_NAMES = _scramble(_scramble(np.arange(1, 64 * 256 + 1, dtype=np.uint64)))


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which each label differs from its left neighbour, plus that bit.
    Neighbours differ before and after; the first symbol of a text is compared with its complement."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    differ = labels ^ left
    one = labels.dtype.type(1)
    place = np.bitwise_count((differ & (~differ + one)) - one).astype(labels.dtype)
    return (place << one) | ((labels >> place) & one)


def _phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the symbols of all texts into phrases: (names of the phrases, first phrase of each text).

    ``names`` holds bytes or 64-bit names; ``first`` is where each text starts.
    """
    runs = np.ones(len(names), bool)
    runs[1:] = names[1:] != names[:-1]
    runs[first] = True
    length = None
    if not runs.all():
        at = np.flatnonzero(runs)
        length = np.diff(at, append=len(names))
        names, first = names[at], np.searchsorted(at, first)

    labels = _toss(_toss(names, first), first).astype(np.uint8)
    starts = np.zeros(len(names), bool)
    starts[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # The symbols beside the ends of a text start no phrase, so a phrase has two symbols or more.
    starts[np.minimum(first + 1, len(names) - 1)] = False
    starts[first - 1] = False
    starts[first] = True
    at = np.flatnonzero(starts)
    place = np.arange(len(names), dtype=np.int32) - np.repeat(at.astype(np.int32), np.diff(at, append=len(names)))
    if names.dtype == np.uint8:
        hashed = _BYTE_NAMES[np.minimum(place, 63) * 256 + names]
    else:
        hashed = _scramble(names + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    if length is not None:
        long = np.flatnonzero(length > 1)
        hashed[long] = _scramble(hashed[long] + length[long].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return _scramble(np.add.reduceat(hashed, at)), np.searchsorted(at, first)


def _slots(texts: list[bytes]) -> np.ndarray:
    """Slots (texts x 64) of non-empty texts."""
    sizes = np.array([len(t) for t in texts])
    names, first = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
    slots = np.full(len(texts) * SLOTS, 0xFFFF, np.uint64)
    left = np.arange(len(texts))
    level = 0
    while len(left):
        names, first = _phrases(names, first)
        level += 1
        counts = np.diff(first, append=len(names))
        going = counts > 1
        going_names = np.repeat(going, counts)
        taken = names if level >= FIRST_LEVEL else names[~going_names]
        owner = np.repeat(left, counts if level >= FIRST_LEVEL else counts * ~going)
        hashed = _scramble(taken)
        slot = owner * SLOTS + (hashed % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(slots, slot, (hashed >> np.uint64(48)) % np.uint64(0xFFFE) + _ONE)
        left, names = left[going], names[going_names]
        first = np.cumsum(counts[going]) - counts[going]
    slots[slots == 0xFFFF] = 0
    return slots.astype(">u2").reshape(len(texts), SLOTS)


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """Fingerprints of UTF-8 texts; an empty text has only empty slots."""
    out = ["0000" * SLOTS] * len(texts)
    group: list[int] = []
    size = 0
    for k, text in enumerate(texts):
        if text:
            group.append(k)
            size += len(text)
        if group and (size >= GROUP_BYTES or k == len(texts) - 1):
            for at, row in zip(group, _slots([texts[i] for i in group]), strict=True):
                out[at] = row.tobytes().hex()
            group, size = [], 0
    return out


@F.arrow_udf(T.StringType())
def _fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(fingerprint_texts([t or b"" for t in batch.cast(pa.binary()).to_pylist()]), pa.string())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of the whole text; null counts as empty. Equal texts have equal fingerprints."""
    return _fingerprint(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of equal slots among those that either fingerprint fills, 0 to 1; two empty texts have 1."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))

    def slots(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substr(x, i * 4 + 1, F.lit(4)))

    pairs = F.filter(F.arrays_zip(slots(one).alias("a"), slots(other).alias("b")),
                     lambda p: (p["a"] != "0000") | (p["b"] != "0000"))
    return F.when(one == other, 1.0).otherwise(F.transform(F.array(pairs), lambda p: F.size(
        F.filter(p, lambda s: s["a"] == s["b"])) / F.size(p))[0])
