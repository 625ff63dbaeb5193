"""Find links between similar sets of one group with a tree of signatures.

A signature is a bitmap of a set's hashes. A bit that only one of two sets has
proves that at least one element is missing from the other, which bounds their
overlap. A tree node combines the bitmaps below it with OR and keeps their range
of sizes; two nodes are compared once, and all pairs below them are dropped if
even the best pair could not be similar enough, or if all are linked already.
"""

from __future__ import annotations

import numpy as np

# Bits of a signature: at least one for each element, within these bounds.
LEAST_BITS, MOST_BITS = 128, 8192
LEAF = 16


def signature(found: np.ndarray) -> bytes:
    bits = min(max(LEAST_BITS, 1 << (len(found) - 1).bit_length()), MOST_BITS)
    marks = np.zeros(bits, np.uint8)
    marks[(found >> np.uint64(7)) & np.uint64(bits - 1)] = 1
    return np.packbits(marks, bitorder="little").tobytes()


class Signatures:
    """Signatures of different widths in one array; wide ones are folded to meet narrow ones."""

    def __init__(self, packed: list[bytes]):
        self.words = np.array([len(x) // 8 for x in packed])
        self.starts = np.cumsum(self.words) - self.words
        self.flat = np.frombuffer(b"".join(packed), np.uint64)

    def at(self, rows: np.ndarray, words: int) -> np.ndarray:
        result = np.zeros((len(rows), words), np.uint64)
        for width in np.unique(self.words[rows]):
            own = np.flatnonzero(self.words[rows] == width)
            full = self.flat[self.starts[rows[own], None] + np.arange(width)]
            result[own] = np.bitwise_or.reduce(full.reshape(len(own), -1, words), axis=1)
        return result


def least_overlap(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Overlap that sets of these sizes need to be similar enough."""
    return np.ceil(similarity / (1 + similarity) * (left + right) - 1e-6)


def possible(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, marks: Signatures, similarity: float) -> np.ndarray:
    """Which pairs may be similar enough by their sizes and signatures."""
    need = least_overlap(sizes[left], sizes[right], similarity)
    fits = np.minimum(sizes[left], sizes[right]) >= need
    widths = np.minimum(marks.words[left], marks.words[right])
    for width in np.unique(widths[fits]):
        same = np.flatnonzero(fits & (widths == width))
        for own in np.array_split(same, len(same) // 20_000 + 1):
            a, b = marks.at(left[own], width), marks.at(right[own], width)
            missing_a, missing_b = np.bitwise_count(a & ~b).sum(1, dtype=int), np.bitwise_count(b & ~a).sum(1, dtype=int)
            fits[own] = np.minimum(sizes[left[own]] - missing_a, sizes[right[own]] - missing_b) >= need[own]
    return fits


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Exact comparison of two sorted sets; the similarity counts in whole percents."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= round(100 * similarity) * (len(both) - shared)


class Links:
    """Connects rows, and keeps only the links that joined two groups."""

    def __init__(self, sizes: np.ndarray, marks: Signatures, sets: list[np.ndarray] | None, similarity: float):
        self.sizes, self.marks, self.sets, self.similarity = sizes, marks, sets, similarity
        self.parent = list(range(len(sizes)))
        self.kept: list[tuple[int, int]] = []

    def root(self, row: int) -> int:
        parent = self.parent
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        fits = possible(left, right, self.sizes, self.marks, self.similarity)
        for a, b in zip(left[fits].tolist(), right[fits].tolist()):
            first, second = self.root(a), self.root(b)
            if first != second and (self.sets is None or similar(self.sets[a], self.sets[b], self.similarity)):
                self.parent[second] = first
                self.kept.append((a, b))

    def traverse(self, start: int, end: int) -> None:
        """Compare all rows from ``start`` to ``end``, which are sorted by size, by dual traversal."""
        words = int(self.marks.words[start:end].min())
        plain = self.marks.at(np.arange(start, end), words)
        hidden = self.sizes[start:end] - np.bitwise_count(plain).sum(1, dtype=int)
        cuts = np.arange(start, end, LEAF)
        levels = [(cuts, np.append(cuts[1:], end), np.bitwise_or.reduceat(plain, cuts - start), np.maximum.reduceat(hidden, cuts - start))]
        while len(levels[-1][0]) > 1:
            firsts, ends, bitmaps, most = levels[-1]
            pairs = np.arange(0, len(firsts), 2)
            levels.append((firsts[pairs], np.append(firsts[pairs][1:], end), np.bitwise_or.reduceat(bitmaps, pairs), np.maximum.reduceat(most, pairs)))

        def one_group(level: int, a: int, b: int) -> bool:
            root = self.root(int(levels[level][0][a]))
            return all(self.root(row) == root for node in (a, b) for row in range(levels[level][0][node], levels[level][1][node]))

        open_pairs = [(len(levels) - 1, 0, 0)]
        while open_pairs:
            level, a, b = open_pairs.pop()
            firsts, ends, bitmaps, most = levels[level]
            if a != b:
                # Sizes rise from node a to node b; the best pair is a's largest with b's smallest.
                largest, smallest = self.sizes[ends[a] - 1], self.sizes[firsts[b]]
                common = int(np.bitwise_count(bitmaps[a] & bitmaps[b]).sum())
                least = least_overlap(self.sizes[firsts[a]], smallest, self.similarity)
                if largest < self.similarity * smallest - 1e-6 or min(most[a], most[b]) + common < least:
                    continue
                if one_group(level, a, b):
                    continue
            if level == 0:
                left, right = np.meshgrid(np.arange(firsts[a], ends[a]), np.arange(firsts[b], ends[b]), indexing="ij")
                upper = left < right
                self.compare(left[upper], right[upper])
                continue
            below = len(levels[level - 1][0])
            children = {(min(x, y), max(x, y)) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1) if x < below and y < below}
            # Neighbours in size come first, so that groups form early.
            open_pairs += [(level - 1, x, y) for x, y in sorted(children, key=lambda p: p[0] - p[1])]


def linked(edges: np.ndarray, sizes: np.ndarray, packed: list[bytes], sets: list[np.ndarray] | None, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar rows of the same group; ``edges`` holds where each group begins, and the end.

    Rows of a group are sorted by size. Without ``sets`` a link means that the
    signatures allow it.
    """
    links = Links(sizes.astype(np.int64), Signatures(packed), sets, similarity)
    ends = np.repeat(edges[1:], np.diff(edges))
    small = np.repeat(np.diff(edges) <= LEAF, np.diff(edges))
    for step in range(1, LEAF):
        left = np.flatnonzero(small & (np.arange(len(sizes)) + step < ends))
        if not len(left):
            break
        links.compare(left, left + step)
    for group in np.flatnonzero(np.diff(edges) > LEAF):
        links.traverse(int(edges[group]), int(edges[group + 1]))
    pairs = np.array(links.kept, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
