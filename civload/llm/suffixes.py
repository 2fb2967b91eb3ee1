"""Sorting of suffixes by prefix doubling."""

from __future__ import annotations

import numpy as np


def rank_pairs(first: np.ndarray, second: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by (first, second), equal ones by position: (order, dense ranks).

    Both are below 2**bits. If a pair and a position fit into 64 bits they are sorted as one number.
    """
    n = len(first)
    keys = (first << np.uint64(bits)) | second
    width = max(1, (n - 1).bit_length())
    if 2 * bits + width <= 64:
        keys = np.sort((keys << np.uint64(width)) | np.arange(n, dtype=np.uint64))
        order = (keys & np.uint64((1 << width) - 1)).astype(np.int64)
        keys >>= np.uint64(width)
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    new = np.zeros(n, bool)
    new[1:] = keys[1:] != keys[:-1]
    ranks = np.empty(n, np.uint64)
    ranks[order] = np.cumsum(new, dtype=np.uint64)
    return order, ranks


def suffix_order(symbols: np.ndarray, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``length`` symbols (all of them by default), equal ones by position,
    and their ranks. The end of the sequence sorts before every symbol."""
    n = len(symbols)
    bits = max(1, n.bit_length())
    order, ranks = rank_pairs(symbols.astype(np.uint64), np.zeros(n, np.uint64), max(bits, int(symbols.max()).bit_length()) if n else 1)
    done = 1
    while done < min(n, length or n) and int(ranks[order[-1]]) < n - 1:
        step = min(done, length - done) if length else done
        later = np.zeros(n, np.uint64)
        later[:-step] = ranks[step:] + np.uint64(1)
        order, ranks = rank_pairs(ranks, later, bits)
        done += step
    return order, ranks
