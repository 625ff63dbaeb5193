"""Language identification by prediction by partial matching (PPM).

For each language, Spark tasks count a tree of byte contexts up to three bytes long on
sample texts. A byte is predicted in the longest context that the tree holds; if
it never followed there, an escape leads to the next shorter one. With frozen
counts every context gives a fixed probability to every byte, so the exact code
length of a text is a sum of table look-ups. The language whose model needs the
fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import blocks, held_out, read_documents, sample_each, text_bytes

UNKNOWN = "und"
# The sample that the models learn from: documents for each language, with their whole texts.
SAMPLE_DOCUMENTS = 300
# Contexts of three bytes seen less often fall back to two bytes.
LEAST_COUNT = 8
# Bytes that the sample has most often keep a symbol of their own; 0 is the start of a text, 1 any other byte.
SYMBOLS = 96


@dataclass
class LanguageModels:
    languages: list[str]
    symbol: np.ndarray  # of each byte
    row: np.ndarray  # of each context of three symbols
    bits: np.ndarray  # by row, symbol and language


def upper_to_lower() -> np.ndarray:
    folded = np.arange(256)
    folded[65:91] += 32
    return folded


def contexts(data: np.ndarray, bounds: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol at each byte, and its context: the three symbols before it as one number."""
    now = symbol[data]
    context = np.zeros(len(now), np.int32)
    starts = bounds[:-1]
    for back in (3, 2, 1):
        before = np.zeros(len(now), np.int32)
        before[back:] = now[:-back] if back < len(now) else 0
        for step in range(back):
            before[starts[starts + step < len(now)] + step] = 0
        context *= SYMBOLS
        context += before
    return now, context


def predict_next(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of each symbol by context row, given those of the next shorter context.

    The escape probability is the number of different symbols seen over that plus
    all counts. After an escape the seen symbols are excluded, so rows sum to 1.
    """
    seen = counts > 0
    total, kinds = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    left = np.where(seen, 0, shorter)
    rest = left.sum(1, keepdims=True)
    escape = np.where(rest > 0, np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1), 0)
    return (1 - escape) * counts / np.maximum(total, 1) + escape * left / np.where(rest > 0, rest, 1)


def symbols(frequency: np.ndarray) -> np.ndarray:
    """The symbol of each byte, given how often each byte occurs once letters are in lower case."""
    common = [b for b in np.argsort(-frequency, kind="stable")[: SYMBOLS - 2] if frequency[b]]
    symbol = np.ones(256, np.int32)
    symbol[common] = np.arange(2, len(common) + 2)
    return symbol[upper_to_lower()]


def learn(symbol: np.ndarray, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Freeze the code lengths of all languages.

    ``counts`` has, for each language, pairs of a context and the symbol after it, as one
    number, and how often each occurs.
    """
    names, pairs = sorted(counts), SYMBOLS**2
    seen = np.zeros(SYMBOLS**3, np.int64)
    for found, times in counts.values():
        np.add.at(seen, found // SYMBOLS, times)
    kept = np.flatnonzero(seen >= LEAST_COUNT)
    row = np.tile(np.arange(pairs, dtype=np.int32), SYMBOLS)
    row[kept] = pairs + np.arange(len(kept), dtype=np.int32)

    tables = []
    for name in names:
        found, times = counts[name]
        before, own = found // SYMBOLS, found % SYMBOLS
        added = lambda places, size: np.bincount(places, times, size).astype(np.int64).reshape(-1, SYMBOLS)
        table = np.full((1, SYMBOLS), 1 / (SYMBOLS - 1))
        table[0, 0] = 0
        for order in range(3):
            table_counts = added(before % SYMBOLS**order * SYMBOLS + own, SYMBOLS ** (order + 1))
            table = predict_next(table_counts, np.tile(table, (len(table_counts) // len(table), 1)))
        rows = row[before]
        longest = rows >= pairs
        times = times[longest]
        table_counts = added((rows[longest] - pairs) * SYMBOLS + own[longest], len(kept) * SYMBOLS)
        chances = np.concatenate([table, predict_next(table_counts, table[kept % pairs])])
        tables.append(-np.log2(np.maximum(chances, 1e-12)).astype(np.float32))
    return LanguageModels(names, symbol, row, np.stack(tables, 2).reshape(-1, len(names)))


def code_lengths(texts: pa.Array, models: LanguageModels) -> np.ndarray:
    """Bits that each language's model needs for each whole text."""
    data, bounds = text_bytes(texts)
    total = np.zeros((len(texts), len(models.languages)))
    for first, inside in blocks(bounds, overlap=3):
        start = inside[0]
        now, context = contexts(data[start : inside[-1]], inside - start, models.symbol)
        bits = models.bits[models.row[context] * SYMBOLS + now]
        if start > bounds[first]:
            # A later part of a long text begins with three bytes that only serve as context.
            bits[:3] = 0
        full = np.flatnonzero(np.diff(inside))
        if len(full):
            total[first + full] += np.add.reduceat(bits, inside[full] - start, axis=0, dtype=np.float64)
    return total


def counted(sample: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """How often each number that ``count`` makes of a text's bytes occurs, by language."""

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found, times = np.unique(count(*text_bytes(batch["text"].slice(i, 1))), return_counts=True)
                languages = batch["lang"].take(pa.array(np.full(len(found), i)))
                yield pa.RecordBatch.from_arrays([languages, pa.array(found.astype(np.int64)), pa.array(times)], ["lang", "found", "times"])

    rows = sample.select("lang", "text").mapInArrow(numbers, "lang string, found bigint, times bigint")
    table = rows.groupBy("lang", "found").agg(F.sum("times").alias("times")).toArrow()
    languages = table["lang"].to_numpy()
    found, times = table["found"].to_numpy(), table["times"].to_numpy()
    return {name: (found[languages == name], times[languages == name]) for name in sorted(set(languages))}


def learn_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models from a bounded sample of ``text`` with ``lang``; None if there is none."""
    known = labelled.filter("lang is not null and text is not null")
    sample = sample_each(known, "lang", SAMPLE_DOCUMENTS)
    folded, frequency = upper_to_lower(), np.zeros(256, np.int64)
    by_language = counted(sample, lambda data, bounds: folded[data])
    for found, times in by_language.values():
        frequency[found] += times
    if not frequency.any():
        return None
    symbol = symbols(frequency)

    def after_contexts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        now, context = contexts(data, bounds, symbol)
        return context.astype(np.int64) * SYMBOLS + now

    return learn(symbol, counted(sample, after_contexts))


def language_of(spark: SparkSession, models: LanguageModels | None, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score``, the probability that the models give it.

    A text without any letter, a null text, and every text if nothing was learned
    get ``und`` with score 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if models is None:
        return unknown
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(shared.value.languages, object)
        for texts in batches:
            bits = code_lengths(texts, shared.value)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language the models tell; those without letters or of unclear language go."""
    models = learn_languages(docs.filter(~held_out()))
    found = language_of(docs.sparkSession, models)
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= least_score)) if models else docs.limit(0)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_documents(spark, tables_dir)
    found = language_of(spark, learn_languages(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score"
    )
