"""Toxicity scores from a small convolutional network over hashed words.

A word's vector is the sum of hashed embeddings of the word and of its first
bytes, so inflected forms share what their stem means. Filters over one, two and
three words slide over the whole text, the strongest response of each filter
counts, and a logistic layer turns these into a score. Every labelled document
takes part in training: each core trains a copy of the network on its share of the
documents, and the copies are averaged. So the number of copies that are sent grows
with the cluster, not with the documents. The threshold is calibrated for
each language on texts kept aside, and scores are scaled so that every language's
threshold lies at 0.7. The language is told from the text's words alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import blocks, held_out, read_documents, text_bytes
from txnlake.llm.words import running_hash, span_hash, word_spans
from txnlake.operators.bitmaps import BITMAPS, has_bit
from txnlake.sources.tables import read_table

THRESHOLD = 0.7
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 12, 8, (1, 2, 3)
STEMS = (4, 5)  # bytes
# Words of one document that are looked at together.
PIECE_WORDS = 1 << 17
# Words of fewer documents carry no weight.
LEAST_DOCUMENTS = 3
# A partition with few documents goes through them again until it has made this many steps.
STEPS, BATCH, RATE = 200, 32, 0.1
# Documents and words that a partition holds in memory at a time while it trains.
CHUNK_DOCUMENTS, CHUNK_WORDS = 4096, 1 << 21
# Scores are counted in this many equal steps to find thresholds.
BINS = 10_000

# Word buckets of a document, its label, its language, and whether it is kept aside for calibration.
Document = tuple[np.ndarray, int, str | None, bool]


def letters() -> np.ndarray:
    """ASCII letters in lower case, digits and all bytes beyond ASCII; 0 for what separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[:48] = table[58:65] = table[91:97] = table[123:128] = 0
    return table


LETTERS = letters()


def word_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its stems, and the text that each word is in."""
    folded = LETTERS[data]
    starts, ends, owner = word_spans(folded > 0, bounds)
    sums = running_hash(folded)
    spans = [ends, *[np.minimum(starts + stem, ends) for stem in STEMS]]
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.stack([(span_hash(sums, starts, end) * np.uint64(2 * i + 3) >> shift).astype(np.int32) for i, end in enumerate(spans)], 1), owner


@dataclass
class Network:
    words: np.ndarray  # vector of each bucket
    filters: list[np.ndarray]  # for each width: word, input, output
    output: np.ndarray
    bias: float = 0.0
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.array([0.5]))

    def responses(self, buckets: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors with two empty places after each text, the words' places, and every filter's responses."""
        places = np.arange(len(owner)) + 2 * owner
        vectors = np.zeros((places[-1] + 3, SIZE), np.float32)
        vectors[places] = self.words[buckets[:, 0]] + self.words[buckets[:, 1]] + self.words[buckets[:, 2]]
        found = []
        for width in self.filters:
            found.append(sum((vectors[j : len(vectors) - 2 + j] @ part for j, part in enumerate(width))))
        return vectors, places, np.concatenate(found, 1)[places]

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ self.output + self.bias, -30, 30)))

    def calibrated(self, pooled: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Scores on a scale where the language's threshold is 0.7."""
        raw, limit = self.score(pooled), self.thresholds[language]
        return np.where(raw < limit, THRESHOLD * raw / limit, THRESHOLD + (1 - THRESHOLD) * (raw - limit) / (1 - limit))

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response over each whole text, and the text's language."""
        data, bounds = text_bytes(texts)
        strongest = np.full((len(texts), FILTERS * len(WIDTHS)), -np.inf, np.float32)
        language = np.zeros((len(texts), self.languages.shape[1]))
        carried = np.zeros((0, 1 + len(STEMS)), np.int32)
        for first, inside, buckets, owner, goes_on in words_of(data, bounds):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            rows = first + owner[begins]
            if len(rows):
                language[rows] += np.add.reduceat(self.languages[buckets[:, 0]], begins, axis=0)
            if len(carried) or goes_on:
                # A part of a long text: its filters begin with the last words of the part before.
                buckets = np.concatenate([carried, buckets])
                carried = buckets[-(max(WIDTHS) - 1) :] if goes_on else carried[:0]
                strongest[first] = np.maximum(strongest[first], self.strongest(buckets, goes_on))
            elif len(rows):
                strongest[rows] = np.maximum.reduceat(self.responses(buckets, owner)[2], begins, axis=0)
        return np.maximum(strongest, 0), language.argmax(1)

    def strongest(self, buckets: np.ndarray, goes_on: bool = False) -> np.ndarray:
        """Each filter's strongest response to the words of one text. If it goes on, its last words only lead over."""
        most, lead = np.full(FILTERS * len(WIDTHS), -np.inf, np.float32), max(WIDTHS) - 1
        for start in range(0, len(buckets), PIECE_WORDS):
            piece = buckets[start : start + PIECE_WORDS + lead]
            found = self.responses(piece, np.zeros(len(piece), np.int64))[2]
            found = found[: max(min(PIECE_WORDS, len(buckets) - start - lead * goes_on), 0)]
            most = np.maximum(most, found.max(0, initial=-np.inf))
        return most


def words_of(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, bool]]:
    """The words of all texts in blocks that end between words: first text, bounds, buckets, owners, and whether its text goes on."""

    def after_last_word(start: int, stop: int) -> int:
        gaps = np.flatnonzero(LETTERS[data[start:stop]] == 0)
        return start + int(gaps[-1]) + 1 if len(gaps) else stop

    for first, inside in blocks(bounds, cut=after_last_word):
        buckets, owner = word_buckets(data[inside[0] : inside[-1]], inside - inside[0])
        yield first, inside, buckets, owner, len(inside) == 2 and bool(inside[1] < bounds[first + 1])


def first_network(seen: np.ndarray, in_toxic: np.ndarray, share: float, seed: int = 3) -> Network:
    """The network that training begins with, from how many documents, and toxic ones, have each word."""
    random = np.random.default_rng(seed)
    live = (seen >= LEAST_DOCUMENTS).astype(np.float32)[:, None]
    words = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32) * live
    filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = Network(words, filters, np.abs(random.normal(0, 0.3, FILTERS * len(WIDTHS))) * np.tile([1, -1], FILTERS * len(WIDTHS) // 2))
    # One coordinate and one filter begin with how far a word's documents are toxic more often than others.
    net.words[:, 0] = live[:, 0] * 0.2 * (in_toxic - share * seen) / np.sqrt(seen * share * (1 - share) + 1)
    net.filters[0][0, :, 0], net.filters[0][0, 0, 0], net.output[0] = 0, 1, 1
    return net


def chunks(documents: Iterator[Document]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Buckets and labels of all documents that have words, as many at a time as fit in memory."""
    buckets, toxic, words = [], [], 0
    for found, label, _, _ in documents:
        if len(found):
            buckets.append(found)
            toxic.append(label)
            words += len(found)
        if len(buckets) >= CHUNK_DOCUMENTS or words >= CHUNK_WORDS:
            yield buckets, np.array(toxic, np.float64)
            buckets, toxic, words = [], [], 0
    if buckets:
        yield buckets, np.array(toxic, np.float64)


def batches_of(toxic: np.ndarray, least: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Batches that hold both labels alike and together every document; those of the rarer label come again."""
    groups = [random.permutation(np.flatnonzero(toxic == label)) for label in (0, 1)]
    groups = [group for group in groups if len(group)]
    half = BATCH // 2
    for step in range(max(-(-max(map(len, groups)) // half), least if len(groups) == 2 else 0)):
        yield np.concatenate([group.take(np.arange(step * half, (step + 1) * half), mode="wrap") for group in groups])


def train(net: Network, documents: Iterator[Document], seed: int = 3) -> int:
    """Adagrad on the log loss of all documents; returns their number. Only the strongest response of each filter passes a gradient back."""
    random = np.random.default_rng(seed)
    live = net.words.any(1).astype(np.float32)[:, None]
    squares = [np.full_like(x, 1e-3) for x in (net.words, *net.filters, net.output)]
    column = np.arange(FILTERS * len(WIDTHS))

    def move(weights: np.ndarray, total: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
        total[rows] += slope**2
        weights[rows] -= RATE * slope / np.sqrt(total[rows])

    trained = 0
    for buckets, toxic in chunks(documents):
        for batch in batches_of(toxic, 0 if trained else STEPS, random):
            owner = np.repeat(np.arange(len(batch)), [len(buckets[i]) for i in batch])
            joined = np.concatenate([buckets[i] for i in batch])
            vectors, places, found = net.responses(joined, owner)
            begins = np.searchsorted(owner, np.arange(len(batch) + 1))
            strongest = np.stack([begins[d] + found[begins[d] : begins[d + 1]].argmax(0) for d in range(len(batch))])
            pooled = np.maximum(found[strongest, column], 0)
            error = (net.score(pooled) - toxic[batch]) / len(batch)
            back = error[:, None] * net.output * (pooled > 0)
            move(net.output, squares[-1], pooled.T @ error)
            net.bias -= RATE * float(error.sum())
            touched, slopes = [], []
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(net.filters[k])
                for j in range(width):
                    at = places[strongest[:, part]] + j
                    slope[j] = np.einsum("dfs,df->sf", vectors[at], back[:, part])
                    word = np.searchsorted(places, at)
                    real = (word < len(places)) & (places[np.minimum(word, len(places) - 1)] == at)
                    touched.append(joined[word[real]])
                    slopes.append((back[:, part, None] * net.filters[k][j].T[None])[real])
                move(net.filters[k], squares[k + 1], slope)
            touched, slopes = np.concatenate(touched), np.concatenate(slopes)
            rows, which = np.unique(touched, return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(total, which.reshape(touched.shape), slopes[:, None])
            move(net.words, squares[0], total * live[rows], rows)
        trained += len(buckets)
    return trained


def threshold(counts: np.ndarray) -> float:
    """The cut that best keeps toxic texts above, from the number of texts of both labels at each score; a false alarm counts five times."""
    clean, toxic = counts
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    alarms = np.concatenate([np.cumsum(clean[::-1])[::-1], [0]]) / max(clean.sum(), 1)
    cost = missed + 5 * alarms
    best = np.flatnonzero(cost <= cost.min() + 1e-9)
    widest = max(np.split(best, np.flatnonzero(np.diff(best) > 1) + 1), key=len)
    return float(np.clip((widest[0] + widest[-1]) / 2 / BINS, 0.05, 0.95))


def learn(total: Callable[[Callable[[Iterator[Document]], np.ndarray]], np.ndarray], names: list[str]) -> Network:
    """Train on three quarters of the documents and calibrate on the rest; then train on all.

    ``total`` applies a function to the documents of each partition and adds up the arrays it returns.
    """
    languages = max(len(names), 1)

    def count(documents: Iterator[Document]) -> np.ndarray:
        # For documents to train on and those aside: documents with each word, toxic ones, and how many there are.
        found, spoken = np.zeros((2, 2, BUCKETS + 1)), np.zeros((BUCKETS, languages))
        for buckets, toxic, lang, aside in documents:
            if len(buckets):
                words = np.append(np.unique(buckets), BUCKETS)
                found[int(aside), 0, words] += 1
                found[int(aside), 1, words] += toxic
                if lang is not None:
                    np.add.at(spoken[:, names.index(lang)], buckets[:, 0], 1)
        return np.concatenate([found.ravel(), spoken.ravel()])

    def trained(counts: np.ndarray, everything: bool) -> Network:
        seen, in_toxic = counts
        net = first_network(seen[:-1], in_toxic[:-1], in_toxic[-1] / max(seen[-1], 1))

        def part(documents: Iterator[Document]) -> np.ndarray:
            own = Network(net.words.copy(), [x.copy() for x in net.filters], net.output.copy())
            weight = train(own, (d for d in documents if everything or not d[3]))
            return weight * np.concatenate([own.words.ravel(), *[x.ravel() for x in own.filters], own.output, [own.bias, 1]])

        sums = total(part)
        mean = sums[:-1] / max(sums[-1], 1)
        ends = np.cumsum([net.words.size, *[x.size for x in net.filters], net.output.size])
        words, *filters, output, bias = np.split(mean, ends)
        shaped = [x.reshape(like.shape).astype(np.float32) for x, like in zip(filters, net.filters)]
        return Network(words.reshape(net.words.shape).astype(np.float32), shaped, output, float(bias[0]))

    counts = total(count)
    found, spoken = counts[: 4 * (BUCKETS + 1)].reshape(2, 2, -1), counts[4 * (BUCKETS + 1) :].reshape(BUCKETS, -1) + 0.1
    told = np.log(spoken / spoken.sum(0)).astype(np.float32)
    net = trained(found[0], False)

    def score(documents: Iterator[Document]) -> np.ndarray:
        scores = np.zeros((languages, 2, BINS))
        for buckets, toxic, _, aside in documents:
            if aside and len(buckets):
                raw = net.score(np.maximum(net.strongest(buckets), 0))
                scores[told[buckets[:, 0]].sum(0, dtype=np.float64).argmax(), toxic, min(int(raw * BINS), BINS - 1)] += 1
        return scores.ravel()

    scores = total(score).reshape(languages, 2, BINS)
    everywhere = threshold(scores.sum(0)) if scores[:, 1].any() else 0.5
    final = trained(found.sum(0), True)
    final.languages = told
    final.thresholds = np.array([threshold(own) if own[1].sum() >= 10 else everywhere for own in scores])
    return final


def hashed_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
    """Each document with its text replaced by the buckets of its words."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            found = [buckets for _, _, buckets, _, _ in words_of(*text_bytes(row["text"]))]
            words = np.concatenate([np.zeros((0, 1 + len(STEMS)), np.int32), *found])
            yield words, row["toxic"][0].as_py(), row["lang"][0].as_py(), row["aside"][0].as_py()


def with_labels(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` that have a label in ``known``, with ``toxic``. Texts stay where they are if ids allow it.

    Ids within a range of about 130 million fit in bitmaps, one for each label, which go to all tasks.
    With ids spread wider, texts are shuffled to their labels, once, and kept on disk. A label
    that is stored several times counts as often.
    """
    bucket, place = F.bitmap_bucket_number("doc_id"), F.bitmap_bit_position("doc_id")
    copies = known.groupBy("doc_id", "toxic").count().select("doc_id", "toxic", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("_copy"))
    grouped = copies.groupBy(bucket.alias("_bucket"), "toxic", "_copy")
    if grouped.count().count() > BITMAPS:
        return texts.join(known, "doc_id").persist(StorageLevel.DISK_ONLY)
    maps = grouped.agg(F.bitmap_construct_agg(place).alias("_bits"))
    return texts.join(F.broadcast(maps), (bucket == F.col("_bucket")) & has_bit("_bits", place)).drop("_bucket", "_copy", "_bits")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Network | None:
    """A network from all documents whose label ``toxic`` is 0 or 1; None unless both labels occur."""
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.filter("text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    aside = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3).alias("aside")
    found = with_labels(texts, known)
    labelled = found.select("lang", "text", "toxic", aside)
    shares = labelled.coalesce(docs.sparkSession.sparkContext.defaultParallelism)

    def total(work: Callable[[Iterator[Document]], np.ndarray]) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pydict({"numbers": pa.array([work(hashed_documents(batches)).tobytes()], pa.binary())})

        return shares.mapInArrow(part, "numbers binary").rdd.map(lambda row: np.frombuffer(row.numbers)).treeReduce(np.add)

    try:
        groups = labelled.groupBy("lang", "toxic").count().collect()
        if len({group.toxic for group in groups}) < 2:
            return None
        return learn(total, sorted({group.lang for group in groups if group.lang is not None}))
    finally:
        found.unpersist()


def toxicity_of(spark: SparkSession, net: Network | None, text: str = "text") -> Column:
    """Score from 0 to 1 of each whole text; a null or empty one has that of a text without words.

    All scores are 0 if nothing was learned.
    """
    if net is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.calibrated(*shared.value.pool(texts)))

    return score(text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    net = learn_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_of(spark, net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
