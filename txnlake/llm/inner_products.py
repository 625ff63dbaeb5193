"""Exact search for the largest inner products of whole-number vectors.

In each block, candidates are sorted by length, longest first, and turned so that
the first few coordinates (singular vectors) hold most of their length. A partial
sum over these plus the product of the remaining lengths (Cauchy-Schwarz) bounds
each inner product from above. Only candidates whose bound reaches the query's
current k-th score are computed in full, and a query ends when the product of
whole lengths falls below it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.vectors import Search, best, read_embeddings, search_blocks, usable

HEAD, STEP = 16, 512
# Allowance for rounding in the bounds, relative to the product of both lengths.
SLACK = 1e-9


def exact_search(neighbours: int) -> Search:
    def search(query_ids, queries, ids, vectors):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        ids, vectors, norms = ids[order], vectors[order], norms[order]
        turn = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]
        turned, asked = vectors @ turn, queries @ turn
        rest = np.linalg.norm(turned[:, HEAD:], axis=1)
        query_norms, query_rest = np.linalg.norm(asked, axis=1), np.linalg.norm(asked[:, HEAD:], axis=1)
        whole, whole_queries = vectors.astype(np.int64), queries.astype(np.int64)
        rows, found, scores = [], [], []
        for q in range(len(queries)):
            top_ids, top_scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), -np.inf
            for start in range(0, len(ids), STEP):
                part = slice(start, start + STEP)
                allowed = least - SLACK * query_norms[q] * norms[start]
                if norms[start] * query_norms[q] < allowed:
                    break
                bound = turned[part, :HEAD] @ asked[q, :HEAD] + rest[part] * query_rest[q]
                maybe = start + np.flatnonzero((bound >= allowed) & (ids[part] != query_ids[q]))
                exact = whole[maybe] @ whole_queries[q]
                top_ids, top_scores = np.concatenate([top_ids, ids[maybe]]), np.concatenate([top_scores, exact])
                kept = best(top_scores, top_ids, neighbours)
                top_ids, top_scores = top_ids[kept], top_scores[kept]
                if len(kept) == neighbours:
                    least = top_scores[-1]
            rows.append(np.full(len(top_ids), q))
            found.append(top_ids)
            scores.append(top_scores)
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return search


def largest_inner_products(spark: SparkSession, tables_dir: str, neighbours: int = 10) -> DataFrame:
    """For every hundredth vector, the vectors with the highest inner product in steps of 1/1024."""
    scaled = F.transform("vector", lambda x: F.floor(x * 1024.0).cast("double"))
    vectors = usable(read_embeddings(spark, tables_dir)).withColumn("vector", scaled)
    return search_blocks(vectors, F.col("vec_id") % 100 == 0, exact_search(neighbours), neighbours, "bigint")
