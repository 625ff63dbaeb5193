"""Remove passages that occur more than once, byte by byte.

A byte goes if any string of 200 bytes that covers it also starts somewhere else,
in the same document or another. Texts are cut into stretches at places that
depend on nearby content alone, so that equal passages are cut alike. A stretch
whose anchor occurs once cannot be repeated; one with equal content elsewhere is
repeated as a whole. What is left are the edges of repeated passages. Their
suffixes are sorted, shard by shard, and neighbours that share 200 bytes show
exactly where a repeat begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.anchors import WINDOW, stretches
from txnlake.llm.common import blocks, id_of_text, in_parts, let, read_documents, repeated_ids, stored, text_bytes, whole_groups
from txnlake.llm.suffixes import suffix_order
from txnlake.llm.words import running_hash, span_hash

# Bytes whose suffixes are sorted together, and stretches in a part of one anchor's group. Two parts
# meet, and a stretch has at most 336 bytes, so they fit a shard.
SHARD_BYTES, GROUP_STRETCHES = 1_000_000, 1200
STRETCH_SCHEMA = "doc_id bigint, start bigint, windows int, anchor bigint, content bigint"


def cut(docs: DataFrame) -> DataFrame:
    """All stretches of all texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for text, start, windows, anchor, content in stretches(*text_bytes(batch["text"])):
                columns = [ids[text], start, windows.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "windows", "anchor", "content"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").filter(F.octet_length("text") >= WINDOW).mapInArrow(measure, STRETCH_SCHEMA)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the window that begins at each byte, for data of any length."""
    hashes = np.zeros(len(data), np.uint64)
    for _, (start, end) in blocks(np.array([0, len(data)]), overlap=WINDOW - 1):
        places = np.arange(end - start - WINDOW + 1)
        hashes[start : end - WINDOW + 1] = span_hash(running_hash(data[start:end]), places, places + WINDOW)
    return hashes


def repeated_windows(contents: list[bytes], windows: np.ndarray) -> np.ndarray:
    """For each window of all contents in a row, whether an equal one starts elsewhere among them."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    begins = np.cumsum([0, *map(len, contents)])[:-1]
    first = np.cumsum(windows) - windows
    starts = np.repeat(begins - first, windows) + np.arange(windows.sum())
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[is_start[order]]
    hashes = window_hashes(data)[order]
    same = hashes[1:] == hashes[:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated[starts]


def find_edges(open_stretches: DataFrame) -> DataFrame:
    """Byte ranges ``doc_id, start, end`` of repeats within stretches that occur once as a whole."""
    keys = ["anchor", "part", "other"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, keys):
            sizes = np.concatenate([[0], np.cumsum(table["windows"].to_numpy() + WINDOW - 1)])[edges]
            # Parts of one anchor hold the same stretches again, which must not be compared with themselves.
            anchors = table["anchor"].to_numpy()[edges[:-1]]
            again = np.append(np.flatnonzero(anchors[1:] == anchors[:-1]) + 1, len(anchors))
            at = 0
            while at < len(edges) - 1:
                to = max(int(np.searchsorted(sizes, sizes[at] + SHARD_BYTES, side="right")) - 1, at + 1)
                to = min(to, int(again[np.searchsorted(again, at, side="right")]))
                yield ranges(table.slice(edges[at], edges[to] - edges[at]))
                at = to

    def ranges(table: pa.Table) -> pa.RecordBatch:
        windows = table["windows"].to_numpy()
        repeated = repeated_windows(table["bytes"].to_pylist(), windows) & np.repeat(table["copies"].to_numpy() == 1, windows)
        first = np.cumsum(windows) - windows
        before = np.concatenate([[False], repeated[:-1]])
        after = np.concatenate([repeated[1:], [False]])
        last = np.zeros(len(repeated), bool)
        last[first + windows - 1] = True
        before[first] = False
        begins, ends = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & (~after | last))
        row = np.searchsorted(first, begins, side="right") - 1
        base = table["start"].to_numpy()[row] - first[row]
        columns = [table["doc_id"].to_numpy()[row], base + begins, base + ends + WINDOW]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "end"])

    dealt = open_stretches.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "doc_id bigint, start bigint, end bigint")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges ``doc_id, start, end`` that repeated passages cover; they may overlap."""
    pieces = stored(cut(docs), "stretches")
    anchors = pieces.groupBy(F.col("anchor").alias("_anchor")).agg(F.count(F.lit(1)).alias("_count")).filter("_count > 1")
    shared = stored(pieces.join(anchors, F.col("anchor") == F.col("_anchor")).select(*pieces.columns), "shared-stretches")
    contents = shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("one"))
    contents = stored(contents.select("anchor", "content", "copies", "one.*"), "stretch-contents")
    copied = contents.filter("copies > 1").select(F.col("anchor").alias("_anchor"), F.col("content").alias("_content"))
    is_copy = (F.col("anchor") == F.col("_anchor")) & (F.col("content") == F.col("_content"))
    whole = shared.join(copied, is_copy).select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    unclear = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("_size"), F.min("copies").alias("_least")).filter("_size > 1 and _least = 1")
    wanted = contents.join(unclear.select(F.col("anchor").alias("_anchor")), F.col("anchor") == F.col("_anchor"))
    by_doc = wanted.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("anchor", "copies", "start", "windows")).alias("_found"))

    def piece(data: Column, s: Column) -> Column:
        part = F.substring(data, (s["start"] + 1).cast("int"), s["windows"] + WINDOW - 1)
        return F.struct(s["anchor"].alias("anchor"), s["copies"].alias("copies"), s["start"].alias("start"), s["windows"].alias("windows"), part.alias("bytes"))

    # An outer join from the same columns as in remove_repeats, so that Spark shuffles the texts once for both.
    texts = docs.select("doc_id", "text").join(by_doc, F.col("doc_id") == F.col("_id"), "left")
    pieces_of = let(F.col("text").cast("binary"), lambda data: F.transform("_found", lambda s: piece(data, s)))
    opened = texts.select("doc_id", F.explode_outer(pieces_of).alias("_piece")).select("doc_id", "_piece.*").filter("anchor is not null")
    return whole.unionByName(find_edges(in_parts(opened, "anchor", unclear, GROUP_STRETCHES, by=("doc_id", "start"))))


def kept_bytes(text: Column, ranges: Column) -> Column:
    """A struct of the bytes ``kept``, the number ``removed``, and the ``spans`` that these form."""

    @F.arrow_udf("struct<kept:binary,removed:bigint,spans:bigint>")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, found):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, runs = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                at = max(at, end)
            left = b"".join([*kept, data[at:]])
            rows.append({"kept": left, "removed": len(data) - len(left), "spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("spans", pa.int64())]))

    return remove(text, ranges)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A null text counts as empty. Rows without an id, and rows that share one, are
    documents of their own: a row stored twice repeats itself and loses every passage.
    An empty table gives no rows. Other columns don't matter.
    """
    rows, key, often = docs.select("doc_id", "text"), "doc_id", repeated_ids(docs)
    if not often.isEmpty():
        marked = rows.join(often.withColumn("_again", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_often")), "left")
        rows, key = marked.select("doc_id", "text", F.when(F.col("_again"), id_of_text("doc_id", "text")).otherwise(F.col("doc_id")).alias("_key")), "_key"
    ranges = repeated_ranges(rows.select(F.col(key).alias("doc_id"), "text"))
    found = ranges.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_ranges"))
    joined = rows.join(found, F.col(key) == F.col("_id"), "left")
    changed = joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), kept_bytes(F.col("text"), F.col("_ranges")).alias("_new"))
    return changed.select("doc_id", "n_bytes", F.col("_new.removed").alias("n_removed"), F.col("_new.spans").alias("n_spans"), "_new.kept")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 200 bytes or more, and a checksum of the rest."""
    return remove_repeats(read_documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
