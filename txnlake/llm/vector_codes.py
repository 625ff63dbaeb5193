"""Compress vectors to short codes: one codebook entry for each part of a vector.

Vectors of whole numbers are cut into equal parts, and every part is replaced by
the number of its nearest codebook entry. A component takes few distinct values.
So each block of vectors gets a dictionary of the values in every dimension, and
the squared differences of these values to all entries are worked out once. The
distance of a part is then a sum of looked-up numbers over its dictionary codes.

Codebooks are fitted on all vectors. Only sums and counts for each entry leave a
task; they are whole numbers, so results never depend on the split into tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import stored
from txnlake.llm.vectors import read_embeddings
from txnlake.llm.whole_vectors import as_integers, whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2
BLOCK_ROWS = 2048
# A label is frequent if it has more than this share of all rows, so there are at most 1,000.
FREQUENT = 0.001


def nearest_entries(block: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry (the lowest of equally near ones) and its squared distance.

    ``codebooks`` has the shape (parts, entries, components of a part). Exact while
    squared distances fit 64 bits.
    """
    parts, entries, width = codebooks.shape
    chosen = np.empty((len(block), parts), np.int64)
    errors = np.empty((len(block), parts), np.int64)
    for part in range(parts):
        distances = np.zeros((len(block), entries), np.int64)
        for position in range(width):
            values, codes = np.unique(block[:, part * width + position], return_inverse=True)
            squares = (values[:, None] - codebooks[part, :, position]) ** 2
            distances += squares[codes]
        chosen[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances[np.arange(len(block)), chosen[:, part]]
    return chosen, errors


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            piece = batch.slice(start, BLOCK_ROWS)
            yield piece, as_integers(piece["whole"])


def first_codebooks(whole: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; rows without an id come last."""
    rows = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    vectors = np.array([np.frombuffer(row[0], "<i8") for row in rows], np.int64)
    if not len(rows):
        return np.zeros((parts, 0, 0), np.int64)
    if vectors.shape[1] % parts:
        raise ValueError(f"{vectors.shape[1]} components can't be cut into {parts} equal parts")
    return vectors.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def refined(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry moved to the mean of the parts nearest to it, rounded down.

    Entries that no part is nearest to stay as they are.
    """
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each part and entry: the number of its parts, then the sum of each component.
        sums = np.zeros((parts, entries, 1 + width), np.int64)
        for _, block in blocks_of(batches):
            chosen, _ = nearest_entries(block, codebooks)
            for part in range(parts):
                np.add.at(sums[part, :, 0], chosen[:, part], 1)
                np.add.at(sums[part, :, 1:], chosen[:, part], block[:, part * width : (part + 1) * width])
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    rows = whole.select("whole").mapInArrow(totals, "slot bigint, total bigint").groupBy("slot").agg(F.sum("total")).collect()
    sums = np.zeros((parts, entries, 1 + width), np.int64)
    for slot, total in rows:
        sums.ravel()[slot] = total
    counts = sums[:, :, :1]
    return np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), codebooks)


def encoded(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector; a code has two hexadecimal digits for each part."""
    digits = 2 * codebooks.shape[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks_of(batches):
            chosen, errors = nearest_entries(block, codebooks)
            text = chosen.astype(np.uint8).tobytes().hex()
            codes = [text[i : i + digits] for i in range(0, len(text), digits)]
            columns = [piece["vec_id"], piece["label"], pa.array(codes, pa.string()), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in whole.schema.fields}
    return whole.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint")


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with the sum of ``error`` over all rows of the same label; rows without a label share one.

    Sums of frequent labels go to all tasks, so their rows are never gathered by label.
    """
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows")), "label-errors")
    rows = totals.agg(F.sum("_rows")).first()[0] or 0
    frequent = F.col("_rows") > FREQUENT * rows
    sums = totals.withColumnRenamed("label", "_label")
    same = F.col("label").eqNullSafe(F.col("_label"))
    often = F.broadcast(sums.filter(frequent))
    rest = coded.join(often, same, "left_anti").join(sums.filter(~frequent), same)
    return coded.join(often, same).unionByName(rest).drop("_label", "_rows")


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``label``, ``embedding``), stored, and the codebooks they refer to.

    Null and empty vectors and those with null, NaN or infinity are left out. A row
    stored twice counts twice and comes back twice. Of equally near entries the
    lowest is taken. An empty table gives no codes. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two digits for each part, so there can be 1 to 256 entries")
    whole = whole_vectors(vectors, ("vec_id", "label"))
    codebooks = first_codebooks(whole, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refined(whole, codebooks)
    return stored(encoded(whole, codebooks), "vector-codes"), codebooks


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and squared error of every usable vector, with the error of its label and a digest of the codebooks."""
    coded, codebooks = compressed(read_embeddings(spark, tables_dir))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
