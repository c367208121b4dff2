"""License scans: text blocks that contain most of a license template's words.

Documents are cut into overlapping blocks of words, and blocks are joined with
templates by containment: a block matches if it holds at least the stated share
of the template's distinct words.  Words are ordered by their frequency in the
corpus, rarest first.  A matching block must hold one of the template's rarest
words (prefix filter), enough words at all (length filter), and enough words at
or after the first shared one (positional filter), so almost no block is
compared in full.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common import LOWER, UPPER, WORD, read_corpus, row_key, staged


class Template(NamedTuple):
    """A text that stands for a license; ``phrase``: its words must stand consecutively as well."""
    label: str
    text: str
    containment: float = 0.8
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
)

TEMPLATES = PHRASES + (
    Template("apache-notice", "licensed under the apache license version 2 0 you may not use this file except in "
                              "compliance with the license"),
    Template("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd-terms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl-notice", "free software you can redistribute it and or modify it under the terms of the gnu general "
                           "public license"),
    Template("cc-notice", "this work is licensed under a creative commons attribution license"),
    Template("public-domain", "dedicated to the public domain"),
)


def corpus_words(text: Column) -> Column:
    """Words of letters and digits with A-Z as a-z; null has none."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def rarity(docs: DataFrame, words: list[str]) -> list[str]:
    """``words`` by their number in all texts, rarest first; only these counts reach the caller."""
    counts = (docs.select(F.explode(corpus_words(F.col("text"))).alias("word"))
                  .filter(F.col("word").isin(words)).groupBy("word").count())
    count = {r["word"]: r["count"] for r in counts.collect()}
    return sorted(words, key=lambda w: (count.get(w, 0), w))


def matching_blocks(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> tuple[DataFrame, DataFrame]:
    """Rows with their words counted, and the blocks that match a template.

    The first result has ``doc_id``, ``row`` and ``n_words`` for each row of ``docs``; the second
    ``row``, ``start`` (word where the block begins), ``template`` (its number), ``containment``,
    and ``places`` (starts of the consecutive phrase in the block's first half).
    """
    texts = [t.text.split() for t in templates]
    order = rarity(docs, sorted({w for words in texts for w in words}))
    half = max(map(len, texts))
    entries, firsts = [], set()
    for number, (template, words) in enumerate(zip(templates, texts)):
        ranked = sorted(set(words), key=order.index)
        need = math.ceil(template.containment * len(ranked) - 1e-9)
        for position, word in enumerate(ranked[:len(ranked) - need + 1]):
            firsts.add(word)
            entries.append((word, number, position, need, ranked, words if template.phrase else None))
    index = docs.sparkSession.createDataFrame(
        entries, "word string, template int, position int, need int, ranked array<string>, phrase array<string>")
    known, rare = F.array(*map(F.lit, order)), F.array(*map(F.lit, sorted(firsts)))

    words = F.col("words")
    blocks = F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(half)), lambda s: F.struct(
        s.alias("start"), F.slice(words, s + 1, F.lit(2 * half)).alias("words")))
    cut = staged(docs.select("doc_id", row_key().alias("row"),
                             corpus_words(F.col("text")).alias("words"))
                     .select("doc_id", "row", F.size(words).cast("long").alias("n_words"),
                             F.when(F.arrays_overlap(words, rare),
                                    F.filter(blocks, lambda b: F.arrays_overlap(b["words"], rare))).alias("blocks")),
                 "blocks")
    # array_intersect keeps the order of its first argument: rarest first.
    candidates = (cut.filter("blocks is not null").select("row", F.explode("blocks").alias("block"))
                     .select("row", "block.start", "block.words",
                             F.array_intersect(known, "block.words").alias("shared")))
    joined = (candidates.select("*", F.posexplode("shared").alias("at", "word")).join(index, "word")
                        .filter(F.size("shared") - F.col("at") >= F.col("need") - F.col("position"))
                        .dropDuplicates(["row", "start", "template"]))
    overlap = F.size(F.array_intersect("ranked", "shared"))
    places = F.filter(F.sequence(F.lit(0), F.least(F.lit(half), F.size("words")) - 1),
                      lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    matches = joined.filter(overlap >= F.col("need")).select(
        "row", "start", "template", (overlap / F.size("ranked")).alias("containment"),
        F.transform(F.when(F.col("phrase").isNotNull(), places), lambda i: i + F.col("start")).alias("places"))
    return cut.select("doc_id", "row", "n_words"), matches


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and templates found in every document.

    ``score`` is the largest containment of a label that was given, 0 without any.
    """
    counted, matches = matching_blocks(read_corpus(spark, data_dir))
    label = F.get(F.array(*[F.lit(t.label) for t in TEMPLATES]), F.col("template"))
    given = matches.filter("places is null or size(places) > 0").withColumn("label", label)

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    found = given.groupBy("row").agg(
        F.sum(F.coalesce(F.array_size("places"), F.lit(0))).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        listed(F.when(F.col("places").isNotNull(), F.col("label"))).alias("base_labels"),
        listed(F.col("label")).alias("labels"), F.max("containment").alias("score"))
    return counted.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
