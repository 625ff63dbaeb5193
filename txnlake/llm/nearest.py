"""Approximate nearest neighbours by cosine, through a few stable random projections.

Vectors are scaled to length 1 and projected onto a few Gaussian directions; a
kd-tree holds the projections of each block. A query takes the tree's leaves in
order of their distance and verifies the vectors in them. If a candidate is at
distance d, its squared projected distance over d squared follows a chi-square
distribution. The search stops once that test says that a vector nearer than the
k-th found would, with the wanted confidence, have been met already.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.vectors import Search, best, read_embeddings, search_blocks, usable

PROJECTIONS, LEAF, SEED = 8, 64, 7
CONFIDENCE = 0.97


def chi_square_below(x: np.ndarray | float, freedom: int = PROJECTIONS) -> float:
    """Probability that a chi-square variable of an even number of degrees is below ``x``."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Cut the points in halves at the median of their widest side until leaves are small."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        node = open_nodes.pop()
        if len(node) <= LEAF:
            leaves.append(node)
            continue
        side = int(np.ptp(points[node], axis=0).argmax())
        node = node[np.argsort(points[node, side], kind="stable")]
        open_nodes += [node[len(node) // 2 :], node[: len(node) // 2]]
    return leaves


def projected_search(neighbours: int, confidence: float) -> Search:
    def search(query_ids, queries, ids, vectors):
        directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))
        norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
        units = vectors / norms[:, None]
        points, asked = units @ directions, (queries / query_norms[:, None]) @ directions
        leaves = kd_leaves(points)
        low = np.array([points[leaf].min(0) for leaf in leaves])
        high = np.array([points[leaf].max(0) for leaf in leaves])
        rows, found, scores = [], [], []
        for q in range(len(queries)):
            away = (np.maximum(np.maximum(low - asked[q], asked[q] - high), 0) ** 2).sum(1)
            order = np.argsort(away, kind="stable")
            top, top_scores, start, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
            while start < len(order):
                if len(top) == neighbours:
                    distance = max(2 - 2 * top_scores[-1], 1e-12)
                    if chi_square_below(min(away[order[start]] / distance, 1e3)) >= confidence:
                        break
                part = np.concatenate([leaves[leaf] for leaf in order[start : start + step]])
                part = part[ids[part] != query_ids[q]]
                cosine = (vectors[part] * queries[q]).sum(1) / (norms[part] * query_norms[q])
                top, top_scores = np.concatenate([top, part]), np.concatenate([top_scores, cosine])
                kept = best(top_scores, ids[top], neighbours)
                top, top_scores = top[kept], top_scores[kept]
                start, step = start + step, step * 2
            rows.append(np.full(len(top), q))
            found.append(ids[top])
            scores.append(top_scores)
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return search


def nearest_by_cosine(spark: SparkSession, tables_dir: str, neighbours: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """For every fiftieth vector, the nearest others by cosine. Vectors of length 0 take no part."""
    vectors = usable(read_embeddings(spark, tables_dir)).filter(F.exists("vector", lambda x: x != 0))
    return search_blocks(vectors, F.col("vec_id") % 50 == 0, projected_search(neighbours, confidence), neighbours, "double")
