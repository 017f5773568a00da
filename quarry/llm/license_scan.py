"""Licence notices in documents, found by diagonal voting.

All runs of K words of every document are joined with the runs of the known notices. A hit
at word p of a document and word t of a notice votes for the diagonal p - t, where the notice would start.
Neighbouring diagonals are merged, so that a few inserted or missing words don't split a notice,
and a merged span counts if it has nearly all of the notice's runs, among them those that tell it from
similar notices of other licences. Short phrases count
where all their words stand consecutively, that is, where one diagonal has all votes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 2
GAP = 3                 # diagonals this close to the next belong to one span
COVERED = 0.85          # share of a notice's runs that a span has to hold
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# phrases that name a licence, with its label
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# opening sentences of published licences, with their labels
NOTICES = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the License at", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met", "bsd"),
    *[(f"licensed under CC {short} 4.0", f"cc-{short.lower()}") for short in CREATIVE_COMMONS],
    *[(f"licensed under a Creative Commons {name} 4.0 International License", f"cc-{short.lower()}") for short, name in CREATIVE_COMMONS.items()],
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), NO_WORD), "")


def _runs(words: Column) -> Column:
    return F.when(F.size(words) >= K, F.transform(
        F.sequence(F.lit(0), F.size(words) - K), lambda i: F.concat_ws(" ", *[F.get(words, i + j) for j in range(K)])))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def telling_runs(notices: list[tuple[str, str]]) -> list[list[int]]:
    """For each notice, the places of its runs that a notice of another licence lacks, though it has enough of them to pass for it."""
    runs = []
    for text, _ in notices:
        words = [w for w in re.split(NO_WORD, text.lower()) if w]
        runs.append([tuple(words[i:i + K]) for i in range(len(words) - K + 1)])
    telling = []
    for own, (_, label) in zip(runs, notices):
        lacking = [{t for t, run in enumerate(own) if run not in other} for other, (_, of) in zip(runs, notices) if of != label]
        telling.append(sorted(set().union(*[x for x in lacking if len(x) <= (1 - COVERED) * len(own)])))
    return telling


def scan(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per document: its words, the places of ``phrases`` with their labels, all labels, and a score.

    ``score`` is the largest share of a phrase or notice that was found: 1 for any phrase, 0 if nothing
    counts. A null text is an empty one. Rows that share a ``doc_id`` are counted together, and so are those without one.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, label, text, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *notices])],
                                  "notice int, label string, text string, phrase boolean")
    known = known.withColumn("words", _words(_ascii_lower(F.col("text")))).select(
        "notice", "label", "phrase", (F.size("words") - K + 1).alias("n_runs"), F.posexplode(_runs(F.col("words"))).alias("t", "known_run"))
    known = known.withColumn("known_hash", F.xxhash64("known_run"))

    words = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _words(F.col("text")).alias("words"))
    runs = words.select("doc_id", F.posexplode(_runs(F.col("words"))).alias("p", "run"))
    hits = runs.join(F.broadcast(known), (F.xxhash64(F.lower("run")) == F.col("known_hash")) & (_ascii_lower(F.col("run")) == F.col("known_run")))
    votes = hits.groupBy("doc_id", "notice", "label", "phrase", "n_runs", (F.col("p") - F.col("t")).alias("diagonal")).agg(
        F.collect_set("t").alias("found"))

    telling = F.array(*[F.array(*map(F.lit, places)).cast("array<int>") for places in [[] for _ in phrases] + telling_runs(notices)])
    in_order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("phrase"), 0).otherwise(GAP), F.lit(True))
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(in_order))
             .groupBy("doc_id", "notice", "label", "phrase", "n_runs", "span")
             .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
             .withColumn("covered", F.size("found") / F.col("n_runs"))
             .filter(F.size(F.array_except(F.get(telling, F.col("notice")), "found")) == 0)
             .filter(F.col("covered") >= F.when(F.col("phrase"), 1.0).otherwise(COVERED)))
    named = F.when(F.col("phrase"), F.col("label"))
    place = F.when(F.col("phrase"), F.col("start").cast("bigint"))
    found = spans.groupBy("doc_id").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(named)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("covered").alias("score"))
    sizes = words.select("doc_id", F.size("words").cast("bigint").alias("n_words"))
    return sizes.join(found.withColumnRenamed("doc_id", "found_id"), F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
