"""From raw documents to packed training sequences, in five stages.

Every stage gets the session, what the stage before it kept, and the folder of
the other tables. All but the last return the columns of ``documents``. Their
results are written as Parquet and read again, so a stage can be looked at, or
repeated, on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.llm.common import read_documents, stored
from txnlake.llm.language import in_known_language
from txnlake.llm.mixture import mixed_documents
from txnlake.llm.near_duplicates import without_near_duplicates
from txnlake.llm.packing import pack
from txnlake.llm.pii import pseudonymise_documents
from txnlake.llm.tokens import tokenizer_path

PSEUDONYM_KEY = "corpus"
SOURCE_WEIGHTS = [5, 2, 1]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the models tell; others go."""
    return in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 percent the same."""
    return without_near_duplicates(docs)


def private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents, with pseudonyms for personal data."""
    return pseudonymise_documents(docs, PSEUDONYM_KEY)


def balanced(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources mixed to their weights: documents repeat for up to three epochs or are sampled."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in sequences of 1,024 tokens."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("pseudonyms", private),
    ("mixture", balanced),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
