"""Helpers shared by the text operators: stored results, stable samples, text as bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import bitmaps
from txnlake.operators.bitmaps import BITMAPS
from txnlake.session import new_work_dir
from txnlake.sources.tables import read_table

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Texts are worked on in blocks of about this many bytes, which fit a core's cache.
BLOCK_BYTES = 1 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: later steps read the files, also after executors are lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_hash(seed: str, *columns: str) -> Column:
    """A number above 0 and below 1 that depends only on the seed and the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def repeated_ids(docs: DataFrame) -> DataFrame:
    """Ids, as ``_often``, that more than one row has, and null if any row has none."""
    counts = docs.groupBy(F.col("doc_id").alias("_often")).agg(F.count(F.lit(1)).alias("_rows"))
    return stored(counts.filter("_rows > 1 or _often is null").select("_often"), "repeated-ids")


def id_of_text(*columns: str) -> Column:
    """An id made of a hash of the columns, above all usual ids."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2).bitwiseOR(F.lit(1 << 62))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_each(df: DataFrame, key: str, rows: int, seed: str = "sample") -> DataFrame:
    """About ``rows`` rows for each value of ``key``, chosen by a hash of doc_id.

    Only the counts, one row for each value, go to all tasks. Rows stay where they
    are, so one very frequent value costs nothing more.
    """
    counts = df.groupBy(F.col(key).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    chosen = unit_hash(seed, "doc_id") * F.col("_rows") < rows
    return df.join(F.broadcast(counts), F.col(key) == F.col("_value")).filter(chosen).drop("_value", "_rows")


def roughly_among(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """All ``rows`` whose ``key`` is in the only column of ``ids``, and a few others; an exact join must follow."""
    return bitmaps.roughly_among(rows, key, ids, BITMAPS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry: the end).

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, overlap: int = 0, cut: Callable[[int, int], int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Cut the texts between ``bounds`` into blocks of about ``BLOCK_BYTES``.

    Yields the number of a block's first text and the bounds inside the block.
    Short texts share a block; a long one is cut into blocks of its own, each
    beginning ``overlap`` bytes before the end of the one before. ``cut`` may move
    such an end back to a better place.
    """
    first, texts = 0, len(bounds) - 1
    while first < texts:
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1
        if last > first:
            yield first, bounds[first : last + 1]
            first = last
            continue
        start, end = int(bounds[first]), int(bounds[first + 1])
        while True:
            stop = min(start + BLOCK_BYTES, end)
            if cut and stop < end:
                stop = cut(start, stop)
            yield first, np.array([start, stop])
            if stop == end:
                break
            start = stop - overlap
        first += 1


def in_parts(rows: DataFrame, key: str, sizes: DataFrame, most: int = 4000, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``part`` and ``other``, which cut each group of ``key`` into bounded tasks.

    ``sizes`` has the number of rows, ``_size``, of each group. One of more than
    ``most`` rows is cut by a hash of the columns ``by``, and every two parts meet.
    """
    parts = F.ceil(F.col("_size") / most).cast("int")
    own = F.pmod(F.xxhash64(*by), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda n: F.struct(F.least(own, n).alias("part"), F.greatest(own, n).alias("other")))
    sized = rows.join(sizes.select(F.col(key).alias("_key"), "_size"), F.col(key) == F.col("_key"))
    return sized.withColumn("_cell", F.explode(cells)).select(*rows.columns, "_cell.part", "_cell.other")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables that hold whole groups, with the row where each begins, and the end."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        marks = [table[key].to_numpy() for key in keys]
        new = np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks], axis=0)) + 1
        if len(new):
            yield table.slice(0, new[-1]), np.concatenate([[0], new])
            table = table.slice(new[-1])
        held = table
    if held is not None and len(held):
        yield held, np.array([0, len(held)])
