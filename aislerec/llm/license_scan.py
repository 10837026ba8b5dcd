"""Licence notices in texts, by voting along diagonals.

Every run of three words in a text that also stands in a template is one vote
for the diagonal (place in the text minus place in the template).  A template
copied word for word puts all its votes on one diagonal; an inserted or
missing word moves the rest to a neighbour, so neighbouring diagonals are
merged.  The merged votes are verified by the share of the template's words
that they cover and by the length of the span.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import ALPHANUMERIC, Words, signed, text_chunks

GRAM_WORDS = 3
#: Diagonals this near to each other are one copy of a template.
NEIGHBOURS = 3
#: The share of a template's words that a copy must cover.
COVERAGE = 0.8

#: Short phrases that name a licence wherever they stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or central passages of public licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "licensed under the gnu general public license": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}


def _words(texts) -> Words:
    (_, data, offsets), = text_chunks(pa.array(list(texts)), limit=1 << 40)
    return Words(data, offsets, ALPHANUMERIC)


def _grams(batches):
    """Rows (key, text) to (key, n_words, grams); the first gram, 0, stands for
    the text itself."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            words = Words(data, offsets, ALPHANUMERIC)
            at, hashes = words.shingles(GRAM_WORDS)
            size = np.bincount(words.text[at], minlength=words.n_texts)
            ends = np.concatenate([[0], np.cumsum(size + 1)]).astype(np.int32)
            flat = np.zeros(ends[-1], np.int64)
            flat[np.arange(len(at)) + words.text[at] + 1] = signed(hashes)
            yield pa.record_batch({"key": batch.column("key").slice(row, len(size)), "n_words": words.count,
                                   "grams": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licence notices of each text.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z.  Returns for each input row ``row`` (its columns but the text),
    ``n_words``, and ``matches``: an array of (label, phrase: a whole phrase and
    not a notice, start, end: range of words, coverage).  Only matches that
    cover ``COVERAGE`` of a notice, or a phrase word for word, are listed.

    Null and empty texts have no words and no matches.  Templates are a
    parameter of a few hundred words; each needs three words or more.
    """
    spark = docs.sparkSession
    templates = [*phrases.items(), *notices.items()]
    words = _words(text for text, _ in templates)
    at, hashes = words.shingles(GRAM_WORDS)
    if words.count.min() < GRAM_WORDS:
        raise ValueError(f"a template needs {GRAM_WORDS} words or more")
    rows = [(int(signed(hashes)[i]), int(t), int(at[i] - words.first[t]), int(words.count[t]), templates[t][1],
             bool(t < len(phrases))) for i, t in enumerate(words.text[at])]
    places = spark.createDataFrame(
        [(0, -1, 0, 0, "", False), *rows],
        "gram bigint, template int, place int, length int, label string, phrase boolean")

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    keyed = docs.select(F.struct(*(others or [F.lit(0).alias("_")])).alias("row"), F.col(f"`{text_col}`").alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("row", "text"))
    grams = keyed.select("key", "text").mapInArrow(_grams, "key bigint, n_words bigint, grams array<bigint>")
    votes = (grams.select("key", "n_words", F.posexplode("grams").alias("at", "gram"))
             .join(F.broadcast(places), "gram")
             .groupBy("key", "n_words", "template", "length", "label", "phrase",
                      (F.col("at") - 1 - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))

    # Phrases stay apart; neighbouring diagonals of a notice are one copy
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS)
    copies = votes.withColumn("copy", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
    spans = copies.groupBy("key", "n_words", "template", "length", "label", "phrase", "copy").agg(
        F.flatten(F.collect_set("places")).alias("places"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places") + GRAM_WORDS).alias("end"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p, p + GRAM_WORDS - 1)))))
    spans = spans.withColumn("coverage", covered / F.greatest("length", F.lit(1)))
    real = ((F.col("template") >= 0) & (F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE))
            & (F.col("end") - F.col("start") <= 2 * F.col("length")))
    found = spans.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(real, F.struct(
            "label", "phrase", F.col("start").cast("bigint").alias("start"),
            F.col("end").cast("bigint").alias("end"), "coverage")))).alias("matches"))
    return keyed.select("row", "key").join(found, "key").select("row", "n_words", "matches")
