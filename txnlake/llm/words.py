"""Hashes of the words in a block of texts, computed for all words at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from txnlake.llm.common import BLOCK_BYTES, blocks

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    raised = lambda base: np.concatenate([[np.uint64(1)], np.cumprod(np.full(BLOCK_BYTES + 8, base, np.uint64))])
    return raised(BASE), raised(pow(BASE, -1, 1 << 64))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random odd number for each byte, so that short strings differ in all bits."""
    return np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gets the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers()[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for spans of equal bytes, wherever they begin."""
    value = (sums[ends] - sums[starts]) * powers()[1][starts]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def word_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and next position of each run of ``inside``, and the text it is in. Runs end with their text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def folding_table() -> np.ndarray:
    """ASCII letters in lower case; 0 for ASCII white space, which no word holds."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[0, 9, 10, 11, 12, 13, 32]] = 1, 0, 0, 0, 0, 0, 0
    return table


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash of each lower-cased word and its text, for a few whole texts at a time."""
    table, held = folding_table(), []

    def after_last_space(start: int, stop: int) -> int:
        spaces = np.flatnonzero(table[data[start:stop]] == 0)
        return start + int(spaces[-1]) + 1 if len(spaces) else stop

    for first, inside in blocks(bounds, cut=after_last_space):
        folded = table[data[inside[0] : inside[-1]]]
        starts, ends, owner = word_spans(folded > 0, inside - inside[0])
        hashes = span_hash(running_hash(folded), starts, ends)
        if len(inside) == 2 and inside[1] < bounds[first + 1]:
            held.append(hashes)
            continue
        if held:
            hashes, held = np.concatenate([*held, hashes]), []
            owner = np.zeros(len(hashes), np.int64)
        yield first, owner, hashes


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number and its sorted distinct hashes of ``words`` words in a row.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    for first, owner, hashes in hashed_words(data, bounds):
        edges = np.searchsorted(owner, np.arange(owner[-1] + 2 if len(owner) else 0))
        joined = hashes.copy()
        for j in range(1, words):
            joined[: len(hashes) - j] = joined[: len(hashes) - j] * np.uint64(BASE) + hashes[j:]
        joined ^= joined >> np.uint64(31)
        joined *= np.uint64(0xBF58476D1CE4E5B9)
        joined ^= joined >> np.uint64(32)
        for text, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            if end - start >= words:
                yield first + text, np.unique(joined[start : end - words + 1])
            elif end > start:
                yield first + text, np.array([hash(tuple(hashes[start:end].tolist())) & (1 << 64) - 1], np.uint64)
