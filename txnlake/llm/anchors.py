"""Cut texts into stretches that equal passages share, wherever the passages stand.

Every window of ``WINDOW`` bytes has an anchor: the substring of ``ANCHOR`` bytes
in it with the smallest hash, the first one if there are several. Equal windows
have equal anchors, and neighbouring windows mostly share theirs. A stretch is a
run of windows with the same anchor, so passages can be compared by stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from txnlake.llm.common import BLOCK_BYTES, blocks
from txnlake.llm.words import running_hash, span_hash

WINDOW, ANCHOR = 200, 64


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For a few texts at a time: text, first window, number of windows, anchor and content hash of each stretch."""
    low = np.uint64(BLOCK_BYTES - 1)
    for first, inside in blocks(bounds, overlap=WINDOW - 1):
        start = int(inside[0])
        inner = inside - start
        sums = running_hash(data[start : inside[-1]])
        if inner[-1] < WINDOW:
            continue
        places = np.arange(inner[-1] - ANCHOR + 1)
        hashes = span_hash(sums, places, places + ANCHOR)
        # The low bits hold the place, so the smallest value also tells where it is.
        at = sliding_least(hashes & ~low | places.astype(np.uint64), WINDOW - ANCHOR + 1) & low
        whole = np.ones(len(at), bool)
        for end in inner[1:-1]:
            whole[max(end - WINDOW + 1, 0) : end] = False
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])
        begins = np.flatnonzero(new)
        lengths = np.diff(np.append(begins, len(at)))
        begins, lengths = begins[whole[begins]], lengths[whole[begins]]
        text = first + np.searchsorted(inner, begins, side="right") - 1
        content = span_hash(sums, begins, begins + lengths + WINDOW - 1)
        yield text, begins + start - bounds[text], lengths, hashes[at[begins].astype(np.int64)], content
