"""Token ids of texts, as little-endian unsigned integers."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txnlake.llm.common import stored

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's authors cut a text before merging bytes, and its one special token.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# The cuts run out of stack on about a million white-space characters in a row, so long runs are cut out first.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"(?<!\s)[ \t\n\r\f\v]{{{LONG_RUN},}}(?!\s)")
TOKEN_SCHEMA = "doc_id bigint, tokens bigint, part int, before bigint, ids binary"


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds:
    """Ids of the words in a text, and of the white space and signs between them."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=CUTS, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> bytes:
        # A whole text at a time takes less than half as long as looking up each word's ids.
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) > LONG_RUN else ():
            # White space is one piece, but for the last character, which goes with the word that follows.
            end = run.end() - (run.end() < len(text))
            ids.append(self.encoding.encode_to_numpy(text[start : run.start()], allowed_special="all"))
            ids.append(np.array(self.encoding._encode_single_piece(text[run.start() : end]), np.uint32))
            start = end
        ids.append(self.encoding.encode_to_numpy(text[start:], allowed_special="all"))
        return b"".join(part.tobytes() for part in ids)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenise(docs: DataFrame, path: str, end: int = 0, width: int = 4) -> DataFrame:
    """Every document's ids, followed by ``end``, stored once, with ``width`` bytes for each id (4 or 2).

    ``part`` is the task that made the row and ``before`` the number of ids that
    the task made earlier, so a few totals are enough to place every id. A null
    text counts as empty.
    """
    close = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, before = word_ids(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                piece = batch.slice(start, 1000)
                ids = [known.encode(text or "") + close for text in piece["text"].to_pylist()]
                tokens = np.array([len(x) // 4 for x in ids], np.int64)
                if width != 4:
                    ids = [np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() for x in ids]
                ends = before + np.cumsum(tokens)
                parts = pa.array(np.full(len(ids), part, np.int32))
                columns = [piece["doc_id"], pa.array(tokens), parts, pa.array(ends - tokens), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "part", "before", "ids"])
                before = int(ends[-1])

    ids = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, TOKEN_SCHEMA)
    return stored(ids, "token-ids", compression="zstd")
