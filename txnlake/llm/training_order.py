"""Put packed sequences into a shuffled training order that needs no shuffle buffer.

A keyed Feistel network permutes the numbers of all sequences. Its domain is a
power of four; numbers that land beyond the last sequence are permuted again until
they fall inside (cycle-walking), so every sequence gets one global slot. A shard
holds a fixed number of slots, and each slot a fixed number of bytes, so a reader
can seek to any training step and resume there.

The new order moves every id between tasks. The shards are written in turns, and
Spark removes a turn's shuffled ids when it ends, so only a share of them lies on
disk beside the stored ids and the shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_documents, stored
from txnlake.llm.packing import SEQUENCE_TOKENS, pack
from txnlake.llm.tokens import tokenizer_path
from txnlake.session import new_work_dir

SHARD_SEQUENCES, ROUNDS = 4096, 6
# Each turn reads all stored ids again, so more turns take less disk and more time.
TURNS = 2
SEQUENCE_SCHEMA = "slot bigint, shard int, sequence_id bigint, doc_ids array<bigint>, ids binary"


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A one-to-one map of 0 to ``count`` - 1 onto itself."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1 << 63, size=ROUNDS, dtype=np.uint64)
    result = numbers.astype(np.uint64)
    walking = np.arange(len(result))
    while len(walking):
        left, right = result[walking] >> half, result[walking] & mask
        for secret in keys:
            mixed = (right + secret) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        result[walking] = left << half | right
        walking = walking[result[walking] >= count]
    return result.astype(np.int64)


def count_sequences(pieces: DataFrame) -> int:
    last = pieces.agg(F.max("sequence_id")).first()[0]
    return 0 if last is None else last + 1


def count_shards(sequences: int) -> int:
    """At least one, so that no sequences give an empty shard."""
    return max(1, -(-sequences // SHARD_SEQUENCES))


def in_training_order(pieces: DataFrame, key: int, length: int = SEQUENCE_TOKENS, width: int = 4, count: int | None = None, shards: range | None = None) -> DataFrame:
    """Sequences of ``length`` ids from packed pieces, one task for each shard, sorted by slot.

    ``ids`` holds little-endian unsigned 16-bit integers, padded with 0 to the same
    size everywhere; ``doc_ids`` lists the documents in the sequence. Written as
    files, each part is one shard of consecutive slots. ``width`` is the number of
    bytes of each id in ``pieces``; packed with 2, they are passed on as they are.
    ``count`` is the number of sequences, if known. ``shards`` are the consecutive
    shards to return; without it, all are.
    """
    count = count_sequences(pieces) if count is None else count
    shards = range(count_shards(count)) if shards is None else shards

    @F.arrow_udf("bigint")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(slots(numbers.to_numpy(), count, key))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, documents, ids = None, [], b""

        def row() -> dict:
            place, sequence = current
            return {"slot": place, "shard": place // SHARD_SEQUENCES, "sequence_id": sequence, "doc_ids": documents, "ids": ids.ljust(2 * length, b"\0")}

        for batch in batches:
            done = []
            for place, sequence, document, part in zip(*(batch[c].to_pylist() for c in ("slot", "sequence_id", "doc_id", "ids"))):
                if current != (place, sequence):
                    if current:
                        done.append(row())
                    current, documents, ids = (place, sequence), [], b""
                documents = [*documents, document]
                ids += part
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow_schema)
        if current:
            yield pa.RecordBatch.from_pylist([row()], arrow_schema)

    arrow_schema = pa.schema([("slot", pa.int64()), ("shard", pa.int32()), ("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary())])
    # The lower two of every four bytes. Spark does this row by row, while Python would get thousands of pieces at a time.
    narrow = F.col("ids") if width == 2 else F.unhex(F.regexp_replace(F.hex("ids"), "(.{4}).{4}", "$1"))
    # Called nondeterministic, the slots are found once, not again for the filter.
    placed = pieces.select("doc_id", "sequence_id", "offset", narrow.alias("ids"), slot.asNondeterministic()("sequence_id").alias("slot"))
    wanted = placed.filter((F.col("slot") >= shards.start * SHARD_SEQUENCES) & (F.col("slot") < shards.stop * SHARD_SEQUENCES))
    dealt = wanted.repartitionById(len(shards), F.floor(F.col("slot") / SHARD_SEQUENCES).cast("int") - shards.start)
    return dealt.sortWithinPartitions("slot", "offset").mapInArrow(assemble, SEQUENCE_SCHEMA)


def write_shards(sequences: DataFrame, folder: str) -> DataFrame:
    """Write each shard as one file of its sequences' ids alone, and tell where every sequence lies.

    Returns ``slot, shard, sequence_id, doc_ids, path, position, ids_crc32``: the ids begin
    at byte ``position`` of the file ``path``. ``folder`` is a URI that all executors reach.
    A file appears under its name only when it is complete. Every attempt of a task writes
    to a name of its own, and all attempts write the same bytes.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        shard, out, hidden, written = None, None, "", []

        def close() -> pa.RecordBatch:
            out.close()
            name = f"{shard:06d}.bin"
            if store.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
                store.move(hidden, f"{path}/{name}")
            else:
                store.delete_file(hidden)
            return pa.RecordBatch.from_pylist([row | {"path": f"{folder}/{name}"} for row in written], arrow_schema)

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if out:
                        yield close()
                    shard, written, hidden = row["shard"], [], f"{path}/.{row['shard']:06d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(hidden)
                ids = row.pop("ids")
                out.write(ids)
                written.append(row | {"position": len(written) * len(ids), "ids_crc32": zlib.crc32(ids)})
        if out:
            yield close()

    arrow_schema = pa.schema(
        [("slot", pa.int64()), ("shard", pa.int32()), ("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("path", pa.string()), ("position", pa.int64()), ("ids_crc32", pa.int64())]
    )
    return sequences.mapInArrow(write, "slot bigint, shard int, sequence_id bigint, doc_ids array<bigint>, path string, position bigint, ids_crc32 bigint")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffled rows of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_in_turns(pieces: DataFrame, key: int, folder: str, length: int = SEQUENCE_TOKENS, width: int = 4) -> DataFrame:
    """Write the sequences of packed pieces to ``folder``, a share of the shards at a time; returns what ``write_shards`` does."""
    with shuffles_removed(pieces.sparkSession):
        count = count_sequences(pieces)
        shards = range(count_shards(count))
        share = -(-len(shards) // TURNS)
        turns = [in_training_order(pieces, key, length, width, count, shards[first : first + share]) for first in shards[::share]]
        return reduce(DataFrame.unionAll, [stored(write_shards(turn, folder), "training-slots") for turn in turns])


def training_shards(spark: SparkSession, tables_dir: str, key: int = 20) -> DataFrame:
    """Write all documents as sequences of 1,024 ids in training order; returns where each sequence lies."""
    pieces = pack(read_documents(spark, tables_dir), tokenizer_path(), width=2)
    return write_in_turns(pieces, key, new_work_dir(spark, "training-shards"), width=2)
