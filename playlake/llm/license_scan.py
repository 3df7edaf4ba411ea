"""Find licence notices in texts.

A text is read in overlapping windows of words, one window size for each size of notice. MinHash values of a
window's word shingles, one to a band, retrieve notices; then the share of the notice's shingles that the
window holds is computed exactly. Only windows with at least one shingle of some notice are hashed,
since no other can match. Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.texts import documents

# Published short notices; a licence may have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MIT", "Released under the MIT License"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("all-rights-reserved", "All rights reserved"),
]
SHINGLE_WORDS = 3  # as many as the shortest notice has
CONTAINMENT = 0.8
# A window is at most four times as long as its notice. The least likeness of a match is then one in six,
# and 48 bands of one value miss it with a probability under 0.0002.
BANDS = 48


def _size_class(words: int) -> int:
    """Half the window length for a notice of so many words: a power of two that it fits in."""
    return max(4, 1 << (words - 1).bit_length())


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """Hash of every run of words; none for fewer words than a run has."""
    last = F.size(words) - SHINGLE_WORDS
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def _bands(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda b: F.struct(b.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(b, s))).alias("low")))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(notice, license, half, notice_shingles) of each notice."""
    rows = [(i, name, _size_class(len(re.findall(r"[^\W_]+", text))), text) for i, (name, text) in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, license string, half int, text string")
    return table.withColumn("words", _words(F.col("text"))).select(
        "notice", "license", "half", F.array_distinct(_shingles(F.col("words"))).alias("notice_shingles"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, containment, first_word) for every licence with a notice in a document.

    A notice counts if a window holds at least ``CONTAINMENT`` of its shingles; case and punctuation don't
    matter. ``first_word`` is the word number where the first such window begins. Null and short texts have
    no notices; rows with the same doc_id, or none, are reported together.
    """
    spark = docs.sparkSession
    known = notice_table(spark, notices or NOTICES)
    listed = known.select("half", "notice_shingles").collect()  # bounded by the list of notices
    if not listed:
        return spark.createDataFrame([], "doc_id long, license string, containment double, first_word int")
    telling = sorted({s for row in listed for s in row.notice_shingles})
    halves = sorted({row.half for row in listed})

    shingled = docs.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words")).select(
        "doc_id", _shingles(F.col("words")).alias("shingles"))
    hits = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(telling), i)), lambda i: i.isNotNull())
    found = shingled.select("doc_id", "shingles", hits.alias("hits"))
    # The two windows of each size that hold a hit; window w covers the shingles that begin in [w, w + 2) halves.
    windows = F.array_distinct(F.flatten(F.transform("hits", lambda i: reduce(F.concat, (
        F.array(*(F.struct(F.lit(half).alias("half"), F.greatest(F.floor(i / half).cast("int") - back, F.lit(0)).alias("window"))
                  for back in (0, 1))) for half in halves)))))
    cut = F.transform(windows, lambda w: F.struct(
        w["half"].alias("half"), (w["half"] * w["window"]).alias("first_word"),
        F.array_distinct(F.slice("shingles", w["half"] * w["window"] + 1, 2 * w["half"] - SHINGLE_WORDS + 1)).alias("held")))
    held = found.select("doc_id", F.inline(cut))
    retrieved = (held.select("*", F.inline(_bands(F.col("held"))))
                 .join(F.broadcast(known.select("notice", "license", "half", "notice_shingles", F.inline(_bands(F.col("notice_shingles"))))),
                       ["half", "band", "low"]))
    share = F.size(F.array_intersect("held", "notice_shingles")) / F.size("notice_shingles")
    return (retrieved.select("doc_id", "license", "first_word", share.alias("containment"))
            .where(F.col("containment") >= CONTAINMENT)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence whose notice stands in a document."""
    return find_notices(documents(spark, tables_dir))
