"""Find license names and notices in texts by voting for diagonals.

Every two words in a row of a text are joined, by their hash, with the same two words
of a few known templates. A match says where in the text the template would begin: its
diagonal. A template that stands in the text whole gets all its votes on one diagonal.
Where words were added or left out, they fall on neighbouring diagonals, which are
merged. The share of the template that a diagonal has then decides.

Everything runs as built-in Spark functions. The templates are the only data sent to
all tasks, and texts never leave theirs: only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import read_documents

# Names that must stand in the text word for word.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Openings of common notices, which may differ by a few words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Diagonals at most this many words apart belong to one place of a notice.
SHIFT = 2
# The share of a notice's word pairs that must be found.
ENOUGH = 0.85


def template_pairs(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each two words in a row of each template."""
    rows = []
    for number, (text, label) in enumerate([*names.items(), *notices.items()]):
        words = text.split()
        for place, (first, second) in enumerate(zip(words, words[1:])):
            rows.append((number, label, number < len(names), len(words) - 1, place, first, second))
    schema = "template int, label string, is_name boolean, pairs int, place int, known_first string, known_second string"
    return spark.createDataFrame(rows, schema).withColumn("known", F.xxhash64("known_first", "known_second"))


def license_places(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every place of a template in every row of ``docs``: ``row, doc_id, n_words, label, is_name, first_word, share``.

    ``share`` is the part of the template's word pairs found there. A row of ``docs``
    without any match has one row, whose ``label`` is null.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first"), F.expr("slice(words, 2, size(words))").alias("second"))
    spread = texts.select("row", "doc_id", F.size("words").cast("bigint").alias("n_words"), F.posexplode_outer(pairs).alias("position", "pair"))
    spread = spread.select("row", "doc_id", "n_words", "position", F.col("pair.first").alias("first"), F.col("pair.second").alias("second"))
    known = F.broadcast(template_pairs(docs.sparkSession, names, notices))
    same = (F.xxhash64("first", "second") == F.col("known")) & (F.col("first") == F.col("known_first")) & (F.col("second") == F.col("known_second"))
    # The first word of a text stays in any case, so that no text is lost.
    matches = spread.join(known, same, "left").filter(F.col("template").isNotNull() | (F.coalesce("position", F.lit(0)) == 0))

    text, template = ["row", "doc_id", "n_words"], ["template", "label", "is_name", "pairs"]
    votes = matches.groupBy(*text, *template, (F.col("position") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("is_name"), 0).otherwise(SHIFT)
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("apart").over(order))
    found = merged.groupBy(*text, *template, "span").agg(F.min("diagonal").alias("first_word"), F.flatten(F.collect_list("places")).alias("places"))
    share = F.size(F.array_distinct("places")) / F.col("pairs")
    return found.select(*text, "label", "is_name", F.col("first_word").cast("bigint").alias("first_word"), share.alias("share"))


def license_scan(docs: DataFrame) -> DataFrame:
    """License names and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the names in ``NAMES`` stand, word for
    word; ``labels`` adds those of notices. ``score`` is 1 with a name, else the
    greatest share of a notice found.

    A null or empty text has no words and no license. Every row of ``docs`` gives one
    row, also if its id is null or it is stored twice. Other columns are ignored; an
    empty table gives none.
    """
    is_name = F.col("is_name") & (F.col("share") == 1)
    is_notice = ~F.col("is_name") & (F.col("share") >= ENOUGH)
    names = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    scored = F.when(is_name | ~F.col("is_name"), F.col("share"))
    return license_places(docs).groupBy("row", "doc_id", "n_words").agg(
        F.count_if(is_name).alias("n_base"),
        F.min(F.when(is_name, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_name, F.col("first_word"))).alias("last_word"),
        names(is_name).alias("base_labels"),
        names(is_name | is_notice).alias("labels"),
        F.coalesce(F.max(scored), F.lit(0.0)).alias("score"),
    ).drop("row")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in all documents."""
    return license_scan(read_documents(spark, tables_dir))
