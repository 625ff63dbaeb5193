"""Documents whose word shingles overlap by a given Jaccard similarity, in groups.

The join is exact. Equal sets are one document from the start. Of the rest, two
sets that are similar enough share one of their first shingles in any common
order; shingles that many documents hold come last in it, so few documents meet.
Where they meet, signatures decide: each document carries its size and a bitmap
of its shingles, tree nodes carry size ranges and the combined bitmaps of what is
below them, and pairs of nodes whose overlap cannot be large enough are dropped.
What remains forms small candidate groups; their full sets are compared once, in
the same way. A group too large for one task is cut into parts, and every two
parts meet in a task of their own. Only links that join groups are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import id_of_text, in_parts, read_documents, repeated_ids, roughly_among, stored, text_bytes, whole_groups
from txnlake.llm.components import components
from txnlake.llm.signature_tree import linked, signature
from txnlake.llm.words import shingle_sets

# A shingle among the first ones of more than one in so many documents counts as common.
COMMON_SHARE = 10_000
NO_SHINGLES = np.zeros(0, np.uint64)


def prefix_length(size: int, similarity: float) -> int:
    """So many first shingles suffice for similar sets to share one."""
    return size - int(np.ceil(similarity * size - 1e-9)) + 1


def shingle_rows(docs: DataFrame, words: int, schema: str, row) -> DataFrame:
    """One row for each document: its id and what ``row`` makes of its shingle set."""
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    arrow_schema = pa.schema([(part.split()[0], types[part.split()[1]]) for part in schema.split(", ")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                piece = batch.slice(start, 2000)
                ids, data = piece["doc_id"].to_pylist(), text_bytes(piece["text"])
                sets = dict(shingle_sets(*data, words))
                rows = [(doc_id, *row(sets.get(text, NO_SHINGLES))) for text, doc_id in enumerate(ids)]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), arrow_schema.types)], schema=arrow_schema)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(measure, schema)


def common_shingles(docs: DataFrame, words: int, similarity: float) -> np.ndarray:
    """Shingles that many documents hold among the first half of those that are compared.

    They only decide the order in which documents meet, not which ones are similar.
    Their number is bounded by the length of a document's beginning times
    ``COMMON_SHARE``, however many documents there are.
    """
    firsts = shingle_rows(docs, words, "doc_id bigint, first array<bigint>", lambda found: (found[: prefix_length(len(found), similarity) // 2 + 1].view(np.int64),))
    counts = firsts.select(F.explode("first").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"))
    least = max(10, docs.count() // COMMON_SHARE)
    return np.sort(counts.filter(F.col("documents") > least).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def links(rows: DataFrame, key: str, similarity: float, exact: bool) -> DataFrame:
    """Edges ``a, b`` that connect similar documents within each group of ``rows``."""
    columns = ["doc_id", "size", "signature", *(["shingles"] if exact else [])]
    together = [key, "part", "other"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, together):
            yield found(table, edges)

    def found(table: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        ids, sizes = table["doc_id"].to_numpy(), table["size"].to_numpy()
        signatures = table["signature"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()] if exact else None
        left, right = linked(edges, sizes, signatures, sets, similarity)
        return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])

    return rows.select(*together, *columns).repartition(*together).sortWithinPartitions(*together, "size", "doc_id").mapInArrow(compare, "a bigint, b bigint")


def duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at least ``similarity`` reach.
    Null texts and texts without words have no shingles and are linked with nothing.
    Rows that share an id share their links. A row without an id gets the component
    of documents with the same shingles; if there are none, null. An empty table gives
    no rows. Other columns don't matter.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    common = spark.sparkContext.broadcast(common_shingles(docs, words, similarity))

    def describe(found: np.ndarray) -> tuple:
        often = common.value
        place = np.searchsorted(often, found)
        is_common = often[np.minimum(place, len(often) - 1)] == found if len(often) else np.zeros(len(found), bool)
        ordered = np.concatenate([found[~is_common], found[is_common]])
        prints = [int((found * np.uint64(m) ^ found >> np.uint64(r)).sum().astype(np.int64)) for m, r in ((0x9E3779B97F4A7C15, 29), (0xD6E8FEB86659FD93, 33))]
        return len(found), *prints, signature(found), ordered[: prefix_length(len(found), similarity)].view(np.int64)

    schema = "doc_id bigint, size int, print1 bigint, print2 bigint, signature binary, first array<bigint>"
    every = stored(shingle_rows(docs, words, schema, describe), "shingles")
    described = every.filter("size > 0")
    same = described.groupBy("size", "print1", "print2").agg(F.min("doc_id").alias("one"))
    same = stored(same, "shingle-sets")
    single = described.join(same.select("one"), F.col("doc_id") == F.col("one"), "left_semi")

    # Signatures follow only to the few shingles that documents share.
    sized = single.select("doc_id", "size", F.explode("first").alias("shingle"))
    # Near copies meet at many shingles that the same documents hold; one of these is enough.
    holders = F.coalesce(F.try_sum(F.shiftright(F.xxhash64("doc_id"), 16)), F.col("shingle"))
    counts = sized.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("_size"), F.min("doc_id").alias("_least"), holders.alias("_holders"), F.min("size").alias("_small"), F.max("size").alias("_large")
    )
    # Two sets can only be similar if their sizes are.
    may_link = (F.col("_size") > 2) | (F.col("_size") == 2) & (F.col("_small") >= similarity * F.col("_large") - 1e-6)
    counts = counts.filter(may_link).groupBy("_size", "_least", "_holders").agg(F.min("shingle").alias("shingle"))
    # Most shingles have one holder. Their rows, and signatures of documents that meet no other, stay where they are.
    counts = stored(counts, "shared-shingles")
    meetings = roughly_among(described.select("doc_id", F.explode("first").alias("shingle")), "shingle", counts.select("shingle"))
    meetings = stored(meetings.join(same.select("one"), F.col("doc_id") == F.col("one"), "left_semi"), "meetings")
    marks = described.select(F.col("doc_id").alias("_id"), "size", "signature")
    marks = roughly_among(marks, "_id", meetings.select("doc_id"))
    met = in_parts(meetings, "shingle", counts).join(marks, F.col("doc_id") == F.col("_id")).drop("_id")
    candidates = stored(components(links(met, "shingle", similarity, exact=False)), "candidates")

    wanted = candidates.select(F.col("id").alias("_id"), F.col("component").alias("_group"))
    texts = roughly_among(docs, "doc_id", wanted.select("_id"))
    again = texts.join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text")
    sets = shingle_rows(again, words, "doc_id bigint, size int, signature binary, shingles binary", lambda found: (len(found), signature(found), found.tobytes()))
    grouped = sets.join(wanted, F.col("doc_id") == F.col("_id")).drop("_id").withColumnRenamed("_group", "candidate")
    sizes = candidates.groupBy(F.col("component").alias("candidate")).agg(F.count(F.lit(1)).alias("_size"))
    final = components(links(in_parts(grouped, "candidate", sizes), "candidate", similarity, exact=True))

    of_set = same.join(final, F.col("one") == F.col("id"), "left").select(
        F.col("size").alias("_size"), F.col("print1").alias("_print1"), F.col("print2").alias("_print2"), F.coalesce("component", "one").alias("component_id")
    )
    same_set = (F.col("size") == F.col("_size")) & (F.col("print1") == F.col("_print1")) & (F.col("print2") == F.col("_print2"))
    n_shingles = F.col("size").cast("bigint").alias("n_shingles")
    alone = every.filter("size = 0").select("doc_id", n_shingles, F.col("doc_id").alias("component_id"))
    return described.join(of_set, same_set).select("doc_id", n_shingles, "component_id").unionByName(alone)


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``_doc``, with an ``_id``; rows that repeat id and text only once.

    A document without an id gets one from its text. Only rows whose id occurs
    again are shuffled with their texts.
    """
    named = docs.select(F.struct("*").alias("_doc"), F.coalesce(F.col("doc_id").cast("bigint"), id_of_text("text")).alias("_id"), F.col("text").alias("_text"))
    often = repeated_ids(named.select(F.col("_id").alias("doc_id")))
    is_often = F.col("_id") == F.col("_often")
    once = stored(named.join(often, is_often, "left_semi").dropDuplicates(["_id", "_text"]), "repeated-documents")
    return named.join(often, is_often, "left_anti").unionByName(once)


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group, the one with the smallest id; those without an id come last.

    A row stored twice stays once. Texts without words stay. All columns are kept as they are.
    """
    rows = distinct_rows(docs)
    groups = duplicate_groups(rows.select(F.col("_id").alias("doc_id"), F.col("_text").alias("text")), words, similarity)
    kept = groups.filter(F.col("component_id") == F.col("doc_id")).select(F.col("doc_id").alias("_kept"))
    return rows.join(kept, F.col("_id") == F.col("_kept"), "left_semi").select("_doc.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 percent the same."""
    return duplicate_groups(read_documents(spark, tables_dir), words=3, similarity=0.9)
