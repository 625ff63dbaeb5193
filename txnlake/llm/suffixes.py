"""Suffix arrays by recursion over tuples of characters and ranks."""

from __future__ import annotations

import numpy as np

# Three numbers below this fit into one 64-bit key.
MOST_CHARACTERS = 1 << 21


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (whole numbers from 1) in sorted order.

    Two thirds of the suffixes are named by their first three characters and
    sorted by recursion on the names; the order of the rest follows from theirs.
    """
    size = len(text)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: text[i:].tolist()), np.int64)
    limit = np.int64(max(int(text.max()), size) + 2)
    padded = np.concatenate([text.astype(np.int64), [0, 0, 0]])
    # With a place beyond the end if needed, so that the names of the two halves never run together.
    sample = np.arange(size + (size % 3 == 1))
    sample = np.concatenate([sample[1::3], sample[2::3]])
    names, name = np.unique((padded[sample] * limit + padded[sample + 1]) * limit + padded[sample + 2], return_inverse=True)
    order = np.argsort(name) if len(names) == len(sample) else suffix_order(name + 1)
    order = sample[order]
    rank = np.zeros(size + 3, np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    order = order[order < size]

    after_one = lambda at: padded[at] * limit + rank[at + 1]
    after_two = lambda at: (padded[at] * limit + padded[at + 1]) * limit + rank[at + 2]
    rest = np.arange(0, size, 3)
    rest = rest[np.argsort(after_one(rest))]
    first, second = order[order % 3 == 1], order[order % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(after_one(first), after_one(rest)) + np.searchsorted(after_two(second), after_two(rest))
    result, free = np.empty(size, np.int64), np.ones(size, bool)
    result[place], free[place] = rest, False
    result[free] = order
    return result
