"""Vectors in whole numbers: every component scaled and rounded down.

Whole numbers add up exactly in any order, so sums over all vectors do not depend
on how Spark splits them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256.0


def whole_vectors(vectors: DataFrame, columns: tuple[str, ...] = ("vec_id",), scale: float = SCALE) -> DataFrame:
    """The given columns, and ``whole``: the components of ``embedding`` times ``scale``, rounded down.

    ``whole`` holds little-endian 64-bit integers. Vectors that are null or empty,
    or hold null, NaN or infinity, are left out. All others must have one length.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.greater(pc.list_value_length(batch["embedding"]), 0), False))
            if not len(batch):
                continue
            lengths = pc.unique(pc.list_value_length(batch["embedding"]))
            if len(lengths) > 1:
                raise ValueError(f"vectors of different lengths: {lengths.to_pylist()[:5]}")
            values = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            finite = np.isfinite(values).all(axis=1)
            whole = as_binary(np.floor(scale * values[finite]).astype("<i8"))
            kept = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([*[kept[c] for c in columns], whole], [*columns, "whole"])

    typed = vectors.select(*columns, F.col("embedding").cast("array<double>").alias("embedding"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in typed.schema.fields[:-1])
    return typed.mapInArrow(convert, f"{schema}, whole binary")


def as_binary(whole: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    rows = np.ascontiguousarray(whole)
    width = rows.itemsize * rows.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def as_integers(column: pa.Array) -> np.ndarray:
    """The matrix whose rows ``as_binary`` packed."""
    packed = column.cast(pa.large_binary())
    bounds = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view("<i8").reshape(len(packed), -1)
