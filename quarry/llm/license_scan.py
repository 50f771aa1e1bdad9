"""Find licence notices in documents by an exact set-similarity join, with SQL functions only.

Documents are cut into overlapping text blocks of 128 words. A block matches a template
when it contains at least a stated share of the template's words. Words are ordered from
rare to frequent over the whole corpus; a match must share one of the template's first
words in that order (prefix filter), hold enough words (length filter), and still be able
to reach the share from where the first common word stands (positional filter). Only
words of some template are kept, which changes no overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir, write_table

WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
HALF = 64  # words; a block is two halves, so any passage of this length lies within one block
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose words must stand consecutively, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Opening sentences of public licence notices, with their labels.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl-notice",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license":
        "apache-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this work is licensed under a creative commons attribution international license": "cc-by-notice",
}
# Function words, which say nothing about a licence.
COMMON = frozenset("a and any are as by can for in is it may not of or that the this to use with without you".split())


def templates(spark: SparkSession, share: float) -> DataFrame:
    """One row per template word: template number, label, place in the phrase, share of words needed."""
    rows = [(i, label, True, 1.0, place, word) for i, (text, label) in enumerate(PHRASES.items())
            for place, word in enumerate(text.split())]
    for i, (text, label) in enumerate(NOTICES.items(), len(PHRASES)):
        rows += [(i, label, False, share, 0, word) for word in sorted(set(text.split()) - COMMON)]
    return spark.createDataFrame(
        rows, "template int, label string, phrase boolean, share double, place int, word string")


def scan_licences(docs: DataFrame, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every row.

    Columns: ``id_col``, ``n_words``, ``places`` (label, start: each phrase's places, words
    counted from 0), ``notices`` (label, containment). One row per input
    row, repeated rows included; a NULL or empty text has no words and no findings.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "licences")
    known = templates(spark, share)
    vocabulary = sorted({w for text in PHRASES for w in text.split()} |
                        {w for text in NOTICES for w in text.split()} - COMMON)
    words = F.regexp_extract_all(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORDS), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    spread = rows.select("id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words"))
    # The first word stays as the row's own mark; others stay if a template has them.
    marked = F.col("pos").isNull() | (F.col("pos") == 0)
    seen = write_table(spread.where(marked | F.lower("col").isin(vocabulary)), f"{folder}/words")
    hits = seen.select("row", "pos", F.translate("col", UPPER, LOWER).alias("word")).where(F.col("word").isin(vocabulary))

    # Rare words first; the vocabulary is the templates' own, so this is a small table.
    frequency = known.select("word").distinct().join(hits.groupBy("word").count(), "word", "left")
    order = frequency.select("word", F.row_number().over(
        Window.orderBy(F.coalesce("count", F.lit(0)), "word")).alias("rank"))
    ranked = known.join(order, "word").groupBy("template", "label", "phrase", "share").agg(
        F.array_sort(F.collect_set("rank")).alias("wanted"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "rank"))), lambda s: s["rank"]).alias("sequence"))
    ranked = ranked.withColumn("need", F.ceil(F.size("wanted") * F.col("share") - 1e-9).cast("int"))
    prefixes = ranked.select("*", F.posexplode(F.expr("slice(wanted, 1, size(wanted) - need + 1)")).alias("at", "rank"))

    blocks = (hits.join(F.broadcast(order), "word")
              .withColumn("half", F.floor(F.col("pos") / HALF))
              .select("row", "pos", "rank", F.explode(F.array("half", F.col("half") - 1)).alias("block")).where("block >= 0")
              .groupBy("row", "block").agg(F.array_sort(F.collect_set("rank")).alias("words"),
                                           F.collect_set(F.struct("pos", "rank")).alias("places")))
    pairs = blocks.select("*", F.posexplode("words").alias("here", "rank")).join(F.broadcast(prefixes), "rank")
    left = F.least(F.size("wanted") - F.col("at"), F.size("words") - F.col("here"))
    common = F.array_intersect("words", "wanted")
    matched = (pairs.where((F.size("words") >= F.col("need")) & (left >= F.col("need")))
               .withColumn("common", common).where("size(common) >= need and rank = array_min(common)"))

    def begins(place: Column) -> Column:
        expected = F.transform("sequence", lambda r, k: F.struct((place.pos + k).alias("pos"), r.alias("rank")))
        return (F.floor(place.pos / HALF) == F.col("block")) & (F.size(F.array_except(expected, F.col("places"))) == 0)

    first_word = F.filter("places", lambda p: p["rank"] == F.get("sequence", F.lit(0)))
    starts = F.when(F.col("phrase"), F.transform(F.filter(first_word, begins), lambda p: F.struct(
        F.col("label").alias("label"), p.pos.cast("long").alias("start"))))
    notice = F.when(~F.col("phrase"), F.struct("label", (F.size("common") / F.size("wanted")).alias("containment")))
    found = matched.select("row", starts.alias("starts"), notice.alias("notice")).groupBy("row").agg(
        F.flatten(F.collect_list("starts")).alias("places"), F.collect_set("notice").alias("notices"))
    marks = seen.where(marked).select("id", "row", "n_words")
    return marks.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.coalesce("places", F.array().cast("array<struct<label:string,start:bigint>>")).alias("places"),
        F.coalesce("notices", F.array().cast("array<struct<label:string,containment:double>>")).alias("notices"))
