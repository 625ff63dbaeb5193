"""Search a query set against all vectors, in blocks of bounded size.

Both sides are cut into blocks by a hash of their ids, and every block of queries
meets every block of candidates in a task of its own. A block's own results are
small and are merged by rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.sources.tables import read_table

CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096

# Takes query ids and vectors, candidate ids and vectors; returns, for each found
# pair, the position of the query, the candidate's id and the score.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, without null vectors or any that hold null, NaN or infinity."""
    typed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return typed.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))


def as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    lists = table["vector"].combine_chunks()
    return ids, lists.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def once_each(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id with one vector, the smallest if several are stored. All rows of an id lie in one block."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.unique(ids[order], return_index=True)[1]]
    return ids[first], vectors[first]


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, neighbours: int, score_type: str) -> DataFrame:
    """The best ``neighbours`` of each query: ``query_id, rank, vec_id, score``.

    Ties go to the smaller id. Only vectors of equal length are compared. An id that is
    stored more than once counts once. An empty table gives no rows.
    """
    sized = vectors.withColumn("length", F.size("vector"))
    queries = sized.filter(is_query)
    counts = sized.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks = -(-max(counts[0], 1) // CANDIDATE_BLOCK)
    query_blocks = -(-max(counts[1], 1) // QUERY_BLOCK)
    block_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", block_of(query_blocks)).withColumn("block", every(blocks))
    right = sized.withColumn("block", block_of(blocks)).withColumn("query_block", every(query_blocks))

    def pairs(asked: pa.Table, found: pa.Table) -> pa.Table:
        columns = [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64() if score_type == "double" else pa.int64())]
        if len(asked) and len(found):
            query_ids, query_vectors = once_each(*as_matrix(asked))
            rows, ids, scores = search(query_ids, query_vectors, *once_each(*as_matrix(found)))
            columns = [pa.array(query_ids[rows]), pa.array(ids), pa.array(scores)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    keys = ["length", "block", "query_block"]
    matched = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(pairs, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matched.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:count]
