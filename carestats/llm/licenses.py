"""License notices in documents: an exact set-similarity join of text blocks with templates.

Documents are cut into overlapping blocks of words. A block meets a template if it holds at
least the wanted part of the template's distinct words. Words are ordered by how few documents
hold them, rarest first. Then a qualifying block and template share a word of both their
prefixes, their lengths admit enough shared words, and so do the places of the first shared
word; only pairs that pass these filters are compared in full. All of it runs on Spark's own
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices found by similarity, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "free software foundation either version 2 of the license or at your option any later version": "gpl-2.0-or-later",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
CONTAINMENT = 0.9
#: A block starts at every so many words and reaches on by the longest template.
STRIDE = 24
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text column, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), "")


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def order_by_rarity(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by the number of documents that hold a word, rarest first."""
    held = docs.select(F.explode(F.array_intersect(words_of("text"), strings(vocabulary))).alias("word"))
    counts = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def needed_words(template: str, containment: float) -> int:
    """Distinct words of ``template`` that a block must hold; all of them for a phrase."""
    distinct = len(set(template.split()))
    return distinct if template in PHRASES else math.ceil(containment * distinct)


def prefix_index(spark: SparkSession, templates: list[str], order: list[str], containment: float) -> DataFrame:
    """A row for each word of each template's prefix, with its place among the template's words."""
    rows = []
    for template in templates:
        own = sorted(set(template.split()), key=order.index)
        needed = needed_words(template, containment)
        rows += [(word, place, template, own, needed) for place, word in enumerate(own[: len(own) - needed + 1])]
    return spark.createDataFrame(rows, "word string, place int, template string, template_words array<string>, needed int")


def scan_licenses(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The license phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``places`` (where phrases start, from word 0; each phrase and
    place once), ``base_labels`` and ``labels`` (distinct and sorted, the first of phrases only) and
    ``score``, the largest part of a template that a block holds, 0 if none reaches
    ``containment``. A null text counts as empty. Every row of ``docs`` gives one row.
    """
    spark = docs.sparkSession
    templates = [*PHRASES, *NOTICES]
    order = order_by_rarity(docs, sorted({word for template in templates for word in template.split()}))
    index = prefix_index(spark, templates, order, containment)
    longest = max(len(template.split()) for template in templates)
    rare = sorted({word for template in templates for word in sorted(set(template.split()), key=order.index)[: len(set(template.split())) - needed_words(template, containment) + 1]})

    tokenized = docs.select("doc_id", words_of("text").alias("words")).select("doc_id", "words", F.monotonically_increasing_id().alias("row"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRIDE))
    block = lambda at: F.struct(at.alias("start"), F.slice("words", at + 1, F.lit(STRIDE + longest - 1)).alias("words"))
    promising = lambda part: F.arrays_overlap(part["words"], strings(rare))
    found = F.when(F.arrays_overlap("words", strings(rare)), F.filter(F.transform(starts, block), promising))
    blocks = tokenized.select("row", "doc_id", F.size("words").alias("n_words"), F.explode_outer(found).alias("block"))

    held = blocks.withColumn("held", F.array_intersect(strings(order), F.col("block.words")))
    probes = held.select("*", F.posexplode_outer("held").alias("at", "word"))
    met = probes.join(F.broadcast(index), "word", "left")
    fits = (F.size("held") >= F.col("needed")) & (F.least(F.size("held") - F.col("at"), F.size("template_words") - F.col("place")) >= F.col("needed"))
    shared = F.size(F.array_intersect("held", "template_words"))
    label = F.element_at(F.create_map(*[F.lit(x) for pair in (PHRASES | NOTICES).items() for x in pair]), F.col("template"))
    verified = met.withColumn("shared", F.when(fits, shared)).withColumn("similar", F.col("shared") >= F.col("needed"))
    phrase = F.col("similar") & F.col("template").isin(list(PHRASES))
    within = F.when(phrase, phrase_places("block.words", "template", F.col("block.start")))
    placed = verified.withColumn("within", within)
    exact = F.size("within") > 0
    notice = F.col("similar") & ~F.col("template").isin(list(PHRASES)) & stands_together("block.words", "template_words", F.col("needed"), containment)
    return placed.groupBy("row", "doc_id", "n_words").agg(
        F.flatten(F.collect_set(F.when(exact, F.transform("within", lambda at: F.struct(at.alias("place"), F.col("template").alias("phrase")))))).alias("places"),
        F.array_sort(F.collect_set(F.when(exact, label))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(exact | notice, label))).alias("labels"),
        F.coalesce(F.max(F.when(exact | notice, F.col("shared") / F.size("template_words"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def stands_together(words: str, template_words: str, needed: Column, containment: float) -> Column:
    """Whether ``needed`` words of the template stand within a stretch hardly longer than itself."""
    stretch = F.ceil(F.size(template_words) / F.lit(containment)).cast("int")
    return F.exists(F.sequence(F.lit(1), F.size(words)), lambda at: F.size(F.array_intersect(F.slice(words, at, stretch), template_words)) >= needed)


def phrase_places(words: str, template: str, start: Column) -> Column:
    """Where in the document the phrase stands within the first ``STRIDE`` words of a block."""
    phrase = F.split(template, " ")
    starts = F.sequence(F.lit(0), F.least(F.size(words), F.lit(STRIDE)) - 1)
    here = F.filter(starts, lambda at: F.slice(words, at + 1, F.size(phrase)) == phrase)
    return F.transform(here, lambda at: at + start)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    place = F.transform("places", lambda at: at["place"])
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min(place).cast("long").alias("first_word"), F.array_max(place).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
