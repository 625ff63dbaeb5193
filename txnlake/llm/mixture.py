"""Mix documents of several sources to target weights, in words.

Each source gets a token budget from its weight, capped at a number of epochs.
A source whose budget exceeds its size is taken whole as often as it fits
(complete epochs). The rest is a weighted sample without replacement after
Efraimidis and Spirakis: every document draws an exponential key divided by its
quality weight, and documents are taken in the order of their keys until the
budget is filled. The document at the edge gives its first words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import WORD, read_documents, stored, unit_hash

# Keys are counted in so many equal steps; only the step that holds the edge is sorted.
STEPS = 1 << 14
# Signs that prose hardly uses; they lower a document's quality weight.
ODD_SIGNS = "0123456789#$%&*|=<>{}[]@_~^+/\\"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def quality(text: Column) -> Column:
    """Square of the share of characters that are no odd signs, at least 0.05."""
    share = F.try_divide(F.length(F.translate(text, ODD_SIGNS, "")), F.length(text))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: list[float], epochs: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, null last, get the weights in turn. All targets
    together equal all sizes; a target above ``epochs`` times its source's size
    is cut to that and the excess goes to the others by weight. There is one row
    for a source here, so the windows over all of them stay small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * epochs
    ranked = totals.withColumn("weight", weight).withColumn("level", cap / F.col("weight"))
    # At the common level x each source takes min(cap, x * weight). Sources below x are full.
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    tried = ranked.withColumn("x", (F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max(F.when(F.col("x") <= F.col("level"), F.col("x"))).over(everything)
    target = F.least(cap.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return tried.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: list[float], epochs: int = 3, seed: str = "mix") -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken, text_hash``. ``taken`` is
    the document's size times the complete epochs, plus its part of the last one. A
    null or empty text has size 0 and gives nothing. Reruns take the same words.
    Documents that share an id, or have none, are told apart by a hash of their text.
    """
    draw = -F.log(unit_hash(seed, "doc_id", "text_hash")) / F.col("quality")
    measured = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), n_words(F.col("text")).alias("size"), quality(F.col("text")).alias("quality")
    )
    keyed = measured.select("doc_id", "text_hash", "source", "size", draw.alias("key"))
    step = F.least(F.floor((1 - F.exp(-F.col("key"))) * STEPS), F.lit(STEPS - 1)).cast("int")
    words = stored(keyed.withColumn("step", step), "mix-words")

    targets = source_targets(words, weights, epochs)
    done = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", done.cast("bigint")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint")
    )
    by_step = words.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    before = F.sum("step_size").over(Window.partitionBy("source").orderBy("step")) - F.col("step_size")
    edges = (
        by_step.withColumn("before", before)
        .join(plan.select(F.col("source").alias("_source"), "rest"), F.col("source").eqNullSafe(F.col("_source")))
        .filter(F.col("before") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max_by(F.struct("step", "before"), "step").alias("edge"))
    )
    plan = plan.join(edges.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    joined = words.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    kept = ["doc_id", "text_hash", "source", "size", "source_size", "target"]
    whole = F.col("size") * F.col("epochs")
    inside = joined.filter(F.col("step") != F.col("edge.step")).select(
        *kept, (whole + F.when(F.col("step") < F.col("edge.step"), F.col("size")).otherwise(0)).alias("taken")
    )
    order = Window.partitionBy("source").orderBy("key", "doc_id", "text_hash")
    reached = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") + F.col("edge.before")
    part = F.greatest(F.least(F.col("size"), F.col("rest") - F.col("_reached")), F.lit(0))
    at_edge = joined.filter(F.col("step") == F.col("edge.step")).withColumn("_reached", reached)
    return inside.unionByName(at_edge.select(*kept, (whole + part).alias("taken")))


def mixed_documents(docs: DataFrame, weights: list[float], epochs: int = 3, seed: str = "mix") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps cut.

    Documents without words go. Every copy keeps the document's id and columns,
    whatever their names. Rows stored more than once share evenly what is taken of them.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("own_hash"))
    shares = mix(docs, weights, epochs, seed).groupBy("doc_id", "source", "text_hash").agg(F.first("size").alias("size"), F.ceil(F.avg("taken")).alias("taken"))
    same = [F.col(f"doc.{name}").eqNullSafe(F.col(name)) for name in ("doc_id", "source")]
    repeated = (
        rows.join(shares.filter("taken > 0"), [F.col("own_hash") == F.col("text_hash"), *same])
        .select("doc", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy"))
        .withColumn("words", F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")))
    )
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), first).otherwise(F.col("doc.text"))
    columns = {name: F.col("doc")[name] for name in docs.columns} | {"text": F.col("new_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return repeated.withColumn("new_text", text).select(*[column.alias(name) for name, column in columns.items()])


def mixed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2, 1 in turn, for at most three epochs."""
    taken = mix(read_documents(spark, tables_dir), [5, 2, 1], epochs=3)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")
