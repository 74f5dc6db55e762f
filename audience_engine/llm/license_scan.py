"""Finding licences in texts by diagonal voting over word n-grams.

The hash of every run of ``GRAM`` words is joined to the places where a template holds
the same words.  A match at text word p and template word q votes for the diagonal p - q,
on which the whole template would lie.  Diagonals a few words apart are the same passage
with words added or dropped, so they are merged before the span is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.sources.tables import read_table

GRAM = 2
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence; all their words must stand in a row.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: More phrases, and the opening of common licence notices, which may be slightly reworded.
NOTICES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
}


def _template_grams(spark: SparkSession, base: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template position; a row of empty words stands for the end of a text."""
    rows = [(-1, "", False, 0, 1, [""] * GRAM)]
    for number, (phrase, label, is_base) in enumerate(
            [(p, v, True) for p, v in base.items()] + [(p, v, False) for p, v in notices.items()]):
        words = phrase.split()
        grams = len(words) - GRAM + 1
        rows += [(number, label, is_base, at, grams, words[at:at + GRAM]) for at in range(grams)]
    table = spark.createDataFrame(rows, "template int, label string, is_base boolean, at int, grams int, gram array<string>")
    return table.withColumn("key", F.xxhash64(*[F.col("gram")[i] for i in range(GRAM)]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  base: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  drift: int = 3, coverage: float = 0.6) -> DataFrame:
    """Report the licences that each text names or quotes.

    ``base`` phrases count only where all their words stand in a row.  A notice of
    ``notices`` counts where at least ``coverage`` of its word pairs lie on diagonals at
    most ``drift`` words apart and the span is not much longer than the notice.
    Words are runs of digits, letters and non-ASCII characters, compared without regard
    to ASCII case.  A null or empty text has no words and no labels.  Ids are taken as
    unique; other columns are ignored.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``:
    places of base phrases, the smallest and largest word they start at (null without any),
    sorted comma-joined labels, and the best share of a template found.
    """
    # The templates are constants of a few hundred rows, so broadcasting them is bounded.
    templates = F.broadcast(_template_grams(docs.sparkSession, BASE_PHRASES if base is None else base,
                                            NOTICES if notices is None else notices))
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_append(F.array_remove(F.split(lowered, WORD_BREAKS), ""), F.lit(""))
    gram = [F.coalesce(F.get("words", F.col("pos") + i), F.lit("")) for i in range(GRAM)]
    matches = (docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
               .select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
               .select("doc_id", "pos", *[g.alias(f"word{i}") for i, g in enumerate(gram)])
               .withColumn("key", F.xxhash64(*[f"word{i}" for i in range(GRAM)]))
               .join(templates, "key")
               .where(" AND ".join(f"word{i} = gram[{i}]" for i in range(GRAM))))

    diagonals = (matches.withColumn("diagonal", F.col("pos") - F.col("at"))
                 .groupBy("doc_id", "template", "label", "is_base", "grams", "diagonal")
                 .agg(F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))
                 .where(~F.col("is_base") | (F.col("votes") == F.col("grams")))
                 # one stray vote on a long notice says nothing
                 .where((F.col("votes") > 1) | (F.col("grams") <= 2)))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    # Phrases are exact, so each of their diagonals is a passage of its own.
    apart = (F.col("grams") <= 4) | (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(along) > drift)
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("passage", F.sum("apart").over(along))
             .groupBy("doc_id", "template", "label", "is_base", "grams", "passage")
             .agg(F.least(F.lit(1.0), F.sum("votes") / F.col("grams")).alias("share"), F.min("first").alias("first"),
                  (F.max("last") - F.min("first") + 1).alias("length"))
             .where((F.col("share") >= F.when(F.col("grams") <= 4, 1.0).otherwise(coverage))
                    & (F.col("length") <= F.col("grams") * 1.5 + drift)))

    is_end, is_base = F.col("template") == -1, F.col("is_base")
    labels = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(is_end, F.col("first"))).cast("long").alias("n_words"),
        F.count(F.when(is_base, 1)).alias("n_base"),
        F.min(F.when(is_base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("first"))).cast("long").alias("last_word"),
        labels(is_base).alias("base_labels"),
        labels(~is_end).alias("labels"),
        F.coalesce(F.max(F.when(~is_end, F.col("share"))), F.lit(0.0)).alias("score"))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the licences named or quoted in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
