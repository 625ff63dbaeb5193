"""Connected components of a graph given as edges between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id that has an edge ``a, b``: the smallest id reachable.

    Every round links each id's neighbours to the smallest of them, first the
    larger ones, then the smaller ones, until each component is a star. The rounds
    grow with the logarithm of the longest path. A round's edges are stored, so
    lost executors cost one round at most.
    """
    pair = lambda low, high: F.struct(low.alias("a"), high.alias("b"))
    edges = edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    state_of = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state_of(edges)
    while True:
        both = edges.select(F.explode(F.array(pair(F.col("a"), F.col("b")), pair(F.col("b"), F.col("a")))).alias("e")).select("e.a", "e.b")
        least = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, F.col("a") == F.col("id")).select(F.col("least").alias("a"), "b")
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("least"))
        smaller = larger.join(least, F.col("b") == F.col("id"))
        linked = smaller.select(F.explode(F.array(pair(F.col("least"), F.col("a")), pair(F.col("least"), F.col("b")))).alias("e"))
        edges = stored(linked.select("e.a", "e.b").filter("a <> b").distinct(), "edges")
        state = state_of(edges)
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(roots)
