"""License notices in documents, found by diagonal voting.

Every run of ``gram_words`` words is hashed and joined to the places where
the templates hold the same words.  A place in the text minus the place in
the template is the match's diagonal: an unchanged copy of a template puts
all its matches on one diagonal, a copy with words added or left out on
neighbouring ones.  Matches vote for their diagonal, neighbouring diagonals
merge, and a merged span counts when it holds enough of the template's words
within a fitting length.  A phrase is a template that must be found whole.

Everything is a DataFrame operation.  Only matches and one row for each
document are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice that gives ``label`` where ``min_share`` of its word runs are found."""

    label: str
    text: str
    min_share: float = 1.0


#: Phrases that are reported with their number and places.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

#: The usual short references to licenses, and the notices that license texts ask for.
NOTICES = (
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mit", "MIT License"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("mpl-2.0", "Mozilla Public License, v. 2.0"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", 0.8),
    Template("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of "
                           "the License at", 0.7),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction", 0.7),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met", 0.7),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation", 0.7),
)


def _word_runs(df: DataFrame, text_col: str, length: int) -> DataFrame:
    """One row per place of a text, 0 included even for texts without words.

    Adds ``n_words``, ``at``, the words ``w0``, ``w1`` ... from there on, and
    their hash ``run``, null where fewer than ``length`` words are left.
    """
    names = [f"w{i}" for i in range(length)]
    lowered = F.translate(F.coalesce(text_col, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = df.withColumn("_words", F.array_remove(F.split(lowered, SEPARATORS), "")).withColumn(
        "n_words", F.size("_words").cast("bigint"))
    shifted = words.withColumns({name: F.slice("_words", i + 1, F.size("_words")) for i, name in enumerate(names)})
    kept = [F.col(f"`{name}`") for name in df.columns if name != text_col]
    placed = shifted.select(*kept, "n_words", F.posexplode_outer(F.arrays_zip(*names)).alias("at", "_run"))
    return placed.select(*kept, "n_words", F.coalesce("at", F.lit(0)).alias("at"), *(f"_run.{name}" for name in names)).withColumn(
        "run", F.when(F.col(names[-1]).isNotNull(), F.xxhash64(*names)))


def _template_runs(spark: SparkSession, phrases: Sequence[Template], notices: Sequence[Template], length: int) -> DataFrame:
    """The word runs of all templates, with what a found span has to fulfil."""
    rows = [F.struct(F.lit(number).alias("template"), F.lit(t.label).alias("label"), F.lit(t.text).alias("text"),
                     F.lit(float(t.min_share)).alias("min_share"), F.lit(number < len(phrases)).alias("phrase"))
            for number, t in enumerate([*phrases, *notices])]
    runs = _word_runs(spark.range(1).select(F.inline(F.array(*rows))), "text", length)
    return runs.filter("run is not null").select(
        "template", "label", "min_share", "phrase", F.col("at").alias("place"), F.col("n_words").alias("template_words"),
        "run", *(F.col(f"w{i}").alias(f"t{i}") for i in range(length)))


def find_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text", gram_words: int = 2, max_shift: int = 3) -> DataFrame:
    """Phrases and license notices of every row.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest of these places,
    words counted from 0, null without any), ``base_labels`` (of the phrases),
    ``labels`` (of phrases and notices; both distinct, sorted and joined by
    commas), ``score`` (largest share of a template found, 0 without any) and
    ``spans`` (label, first word, end and share of all that was found).
    Templates need at least ``gram_words`` words.  Diagonals up to
    ``max_shift`` words apart merge, for templates that need not be whole.

    Null texts count as empty.  Rows with repeated or null ids are told apart
    by their place in the input, so ``docs`` should be read from files.
    """
    with_row = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                           F.col(text_col).alias("_text"))
    runs = _word_runs(with_row, "_text", gram_words)
    # As many rows as the templates have words: small whatever the size of the corpus.
    templates = F.broadcast(_template_runs(docs.sparkSession, phrases, notices, gram_words))
    same = F.col("run") == F.col("_run")
    for i in range(gram_words):
        same = same & (F.col(f"w{i}") == F.col(f"t{i}"))
    matches = runs.join(templates.withColumnRenamed("run", "_run"), same, "left").filter(
        F.col("template").isNotNull() | (F.col("at") == 0)).select(
        "_row", "_id", "n_words", "template", "label", "min_share", "phrase", "template_words", "at", "place",
        (F.col("at") - F.col("place")).alias("diagonal")).repartition("_row")

    # Everything below groups by row first, so it happens where this one shuffle puts the matches.
    row, template = ["_row", "_id", "n_words"], ["template", "label", "min_share", "phrase", "template_words"]
    voted = matches.groupBy(*row, *template, "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    all_runs = F.col("template_words") - (gram_words - 1)
    whole = F.col("min_share") == 1
    # Weak diagonals lose their template, not their row, which stands for its document.
    elected = F.size("places") >= F.when(whole, all_runs).otherwise(F.least(F.lit(2), all_runs))
    strong = voted.withColumn("template", F.when(elected, F.col("template")))
    order = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(whole, 0).otherwise(max_shift)
    merged = strong.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("_apart").over(order)).groupBy(*row, *template, "span").agg(
        F.min("first").alias("start"), (F.max("last") + gram_words).alias("end"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first(all_runs)).alias("share"))
    found = F.col("template").isNotNull() & (F.col("share") >= F.col("min_share")) & (
        F.col("end") - F.col("start") <= 2 * F.col("template_words"))
    base = found & F.col("phrase")

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    return merged.groupBy(*row).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(found, F.struct("label", "start", "end", "share")))).alias("spans"),
    ).drop("_row").withColumnRenamed("_id", id_col)
