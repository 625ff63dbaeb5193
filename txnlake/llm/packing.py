"""Pack documents into training sequences by concatenating and cutting.

All token ids form one stream, in the order in which they are stored. Two passes
place them: tasks count their ids, a prefix sum over one total for each task gives
the task's place in the stream, and each document adds its place in the task.
Fixed windows over the stream are the sequences. A document that crosses a
window's edge gives one piece to each side, so only the last sequence has padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import read_documents
from txnlake.llm.tokens import tokenise, tokenizer_path

SEQUENCE_TOKENS = 1024


def placed(tokens: DataFrame) -> DataFrame:
    """Tokenised documents with ``place``: the number of ids before them in the whole stream."""
    totals = tokens.groupBy(F.col("part").alias("_part")).agg(F.sum("tokens").alias("_tokens"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_start"))
    # One small row for each task that tokenised; the ids themselves need no shuffle.
    joined = tokens.join(F.broadcast(starts), F.col("part") == F.col("_part"))
    return joined.withColumn("place", F.col("_start") + F.col("before")).drop("_part", "_start")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, width: int = 4) -> DataFrame:
    """The pieces of all documents, each in its sequence.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: the
    piece begins ``start`` ids into its document and ``offset`` ids into the
    sequence; ``ids`` are little-endian unsigned integers of ``width`` bytes, 4 or 2.
    Every document ends with id 0; a null or empty text is that id alone.
    """
    first, last = F.col("place"), F.col("place") + F.col("tokens") - 1

    def piece(sequence):
        start = F.greatest(sequence * length, first)
        end = F.least((sequence + 1) * length - 1, last) + 1
        ids = F.substring("ids", ((start - first) * width + 1).cast("int"), ((end - start) * width).cast("int"))
        return F.struct(
            (start - first).alias("start"), (end - start).alias("length"), sequence.alias("sequence_id"),
            (start - sequence * length).alias("offset"), ids.alias("ids"),
        )

    windows = F.sequence(F.floor(first / length), F.floor(last / length))
    pieces = placed(tokenise(docs, tokenizer, width=width)).select("doc_id", F.col("tokens").alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("_piece"))
    return pieces.select("doc_id", "_piece.start", "_piece.length", "doc_tokens", "_piece.sequence_id", "_piece.offset", "_piece.ids")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = pack(read_documents(spark, tables_dir), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
