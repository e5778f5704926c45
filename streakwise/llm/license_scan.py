"""License notices in texts, retrieved by MinHash bands and verified by containment."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm import staging

SHINGLE_WORDS = 5
CONTAINMENT = 0.8  # least share of a notice's shingles that a passage must hold
MISS = 0.001  # highest chance that the bands of a best-placed window miss such a passage
STEPS = 8  # windows of a notice start every eighth of its length

# Identifiers of the licenses named in lines "SPDX-License-Identifier: ...".
SPDX_IDS = (
    "0BSD",
    "AGPL-3.0",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSL-1.0",
    "CC-BY-4.0",
    "CC-BY-NC-4.0",
    "CC-BY-SA-4.0",
    "CC0-1.0",
    "EPL-2.0",
    "GPL-2.0",
    "GPL-3.0",
    "ISC",
    "LGPL-2.1",
    "LGPL-3.0",
    "MIT",
    "MPL-2.0",
    "Unlicense",
    "Zlib",
)

# Wordings of common license notices.
NOTICES = {
    "All rights reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"
    ),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ),
} | {f"{name} SPDX": f"SPDX-License-Identifier: {name}" for name in SPDX_IDS}


def bands_needed(containment: float = CONTAINMENT, miss: float = MISS) -> int:
    """Bands of one MinHash each that miss a passage with at most this chance.

    A passage holds ``containment`` of the notice's n shingles.  Some window
    of n shingles lies within a sixteenth of n of it, so the two share at
    least ``containment - 1/16`` of n, out of the rest of both.
    """
    shared = containment - 1 / (2 * STEPS)
    return math.ceil(math.log(miss) / math.log(1 - shared / (2 - shared)))


def words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _shingles(found: Column) -> Column:
    """Hash of every run of ``SHINGLE_WORDS`` words."""

    def at(first: Column, i: Column) -> Column:
        return F.xxhash64(first, *(F.get(found, i + k) for k in range(1, SHINGLE_WORDS)))

    count = F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.lit(0))
    return F.transform(F.slice(found, F.lit(1), count), at)


def notice_bands(spark: SparkSession, notices: Mapping[str, str]) -> DataFrame:
    """Per notice and band the shingle with the smallest hash, beside all the notice's shingles.

    A notice of fewer than ``SHINGLE_WORDS`` words is a single shingle of all
    its words, which ``whole`` holds; it is null for the others.
    """
    rows = [(name, " ".join(re.findall("[a-z0-9]+", text.lower()))) for name, text in notices.items()]
    found = words(F.col("notice"))
    whole = F.when(F.size(found) < SHINGLE_WORDS, F.col("notice"))
    table = (
        spark.createDataFrame(rows, "license string, notice string")
        .where("notice != ''")
        .select("license", whole.alias("whole"), _shingles(found).alias("shingles"))
        .withColumn("shingles", F.when(F.col("whole").isNull(), F.col("shingles")).otherwise(F.array(F.xxhash64("whole"))))
    )
    return table.select(
        "license", "whole", "shingles", F.explode(F.sequence(F.lit(1), F.lit(bands_needed()))).alias("band")
    ).withColumn("seed", _band_pick(F.col("shingles"), F.col("band")))


def _band_pick(shingles: Column, band: Column) -> Column:
    """The shingle of a window whose hash is smallest in a band."""
    marked = F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("h"), s.alias("s")))
    return F.array_min(marked)["s"]


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """License notices found: ``doc_id, license, containment, word``, one row per document and notice.

    ``containment`` is the largest share of the notice's shingles that one
    passage holds, at least ``CONTAINMENT``; ``word`` is the place of the
    first such passage, in words from 0.  Notices of fewer than
    ``SHINGLE_WORDS`` words must occur word for word.  Texts that are null, empty or without a notice give no row, and
    rows with one ``doc_id`` are reported together.

    Every text is read as overlapping windows as long as each notice.  A
    window retrieves a notice when a band picks the same shingle in both, so
    only windows around the notices' own picks need their bands computed.
    """
    bands = notice_bands(docs.sparkSession, notices)
    known = bands.collect()  # a few rows per notice
    seeds = sorted({r["seed"] for r in known if r["whole"] is None})
    short = sorted({(r["whole"], r["seed"]) for r in known if r["whole"] is not None})
    longest = max((len(r["shingles"]) for r in known), default=0)
    around = 2 * longest

    def near(found: Column, i: Column) -> Column:
        """A hit and the shingles around it."""
        start = F.greatest(i - around, F.lit(0))
        return F.struct(i.alias("at"), start.alias("start"), F.slice(found, start + 1, F.lit(2 * around)).alias("shingles"))

    def first_place(notice: str, seed: int) -> Column:
        """The first hit of a short notice, or null; ``joined`` has a space around every word."""
        at = F.instr("joined", f" {notice} ")
        before = F.substring("joined", F.lit(1), at)
        place = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1
        return F.when(at > 0, F.struct(place.alias("at"), place.alias("start"), F.array(F.lit(seed).cast("long")).alias("shingles")))

    places = F.filter(
        F.transform("found", lambda s, i: F.when(s.isin(seeds), i)), lambda i: i.isNotNull()
    )
    whole = [F.array_compact(F.array(*(first_place(*notice) for notice in short)))] if short else []
    hits = (
        docs.select("doc_id", words(F.col("text")).alias("words"))
        .select(
            "doc_id",
            _shingles(F.col("words")).alias("found"),
            F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("joined"),
        )
        .select("doc_id", F.explode(F.concat(F.transform(places, lambda i: near(F.col("found"), i)), *whole)).alias("hit"))
        .select("doc_id", "hit.*", F.element_at("hit.shingles", F.col("hit.at") - F.col("hit.start") + 1).alias("seed"))
    )
    notices_ = F.broadcast(bands.drop("whole").withColumnRenamed("shingles", "notice"))  # ``known``, a few rows
    length = F.size("notice")
    step = F.greatest(F.floor(length / STEPS), F.lit(1)).cast("int")
    first = F.greatest(F.ceil((F.col("at") - length + 1) / step) * step, F.lit(0)).cast("int")
    windows = hits.join(notices_, "seed").withColumn(
        "window", F.explode(F.sequence(first, F.greatest(first, F.col("at")), step))
    )
    inside = F.slice("shingles", F.col("window") - F.col("start") + 1, length)
    retrieved = windows.where(_band_pick(inside, F.col("band")) == F.col("seed"))
    # The passage may be a step off the window's grid.
    passage = F.slice(
        "shingles", F.greatest(F.col("window") - F.col("start") - step, F.lit(0)) + 1, length + 2 * step
    )
    held = F.size(F.array_intersect("notice", passage)) / F.size(F.array_distinct("notice"))
    return (
        retrieved.select("doc_id", "license", held.alias("containment"), "window")
        .where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("window").alias("word"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan(staging.documents(spark, data_dir))
