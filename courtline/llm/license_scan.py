"""License notices in documents, found by MinHash bands and verified exactly.

Texts are read as words of letters and digits in lower case, and cut into
overlapping windows of five-word shingles in three lengths.  Each window has
``BANDS`` MinHash values of one row each.  Each notice is cut the same way
at the length that suits it.  A notice is a candidate for a document when
any of their band values agree; a window and a notice that share half of
their shingles meet with a probability above 0.9999.  For candidates, the
share of the notice's shingles that occur in the document is computed, and
0.8 or more is a match.

A license has any number of notices: what authors write beside their work, the
header for source files, and telling sentences of the full text.  Tags such
as ``SPDX-License-Identifier: MIT`` name their licenses and are read as such.

If every notice is so dense in the ``SIGNS`` that no match is possible in a
text without any of them, such texts are not cut at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
CONTAINED = 0.8
BANDS = 16
WINDOWS = (4, 16, 64)  # shingles in a window; windows start at every half of their length

# Word beginnings of which each notice below has at least one in more than a fifth of its shingles.
SIGNS = ("licen", "permi", "redistrib", "copyright", "warrant", "modif", "softwar")

# Standard notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
}

# Standard headers and telling sentences of the full texts, by SPDX identifier.
LONG_NOTICES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"),"
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", '"Licensor" shall mean the copyright owner or entity authorized by the copyright owner that is granting the License'),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "The licenses for most software are designed to take away your freedom to share and change it"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission",
    ),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from"
        " the use of this software",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
)
KNOWN = (*NOTICES.items(), *LONG_NOTICES)

# A license tag: one identifier, or several joined by AND, OR and WITH.
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"


def needs_sign(notice: str) -> bool:
    """Whether too few of a notice's shingles are without a sign for a match in a text that has none."""
    words = re.findall(r"[^\W_]+", notice.lower())
    runs = [words[i : i + WORDS] for i in range(max(1, len(words) - WORDS + 1))]
    return sum(not any(w.startswith(SIGNS) for w in run) for run in runs) < CONTAINED * len(set(map(tuple, runs)))


def _cut(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles``: runs of five words, in order; a shorter text is one run, and one without words none.

    The words are a column of their own, so that they are found once and not again for every run.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WORDS + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i, WORDS), " "))
    return texts.withColumn("words", words).withColumn("shingles", F.when(F.size("words") > 0, runs).otherwise(F.array().cast("array<string>")))


def _pivot(band: int) -> int:
    """Bands order hashes by their distance, in bits, from a fixed number each; the nearest is the band's value."""
    return (band * 0x9E3779B97F4A7C15 + 0x7F4A7C15D6E8FEB8) % 2**64 - 2**63


def _band_value(hashes: Column, window: int, band: int) -> Column:
    nearest = F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(_pivot(band)))))
    return F.xxhash64(F.lit(window), F.lit(band), nearest)


def _band_values(hashes: Column, window: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - window // 2, F.lit(1)), F.lit(window // 2))
    parts = F.transform(starts, lambda start: F.slice(hashes, start, window))
    return F.flatten(F.transform(parts, lambda part: F.array(*[_band_value(part, window, band) for band in range(BANDS)])))


def _prepared_notices(spark: SparkSession, notices: list[tuple[str, str]]) -> Column:
    """The notices as one constant: name, window length, shingles and band values of each."""
    rows = _cut(spark.createDataFrame(notices, "license string, text string"))
    hashes = F.transform("shingles", lambda s: F.xxhash64(s))
    bands = F.lit(None)
    for window in WINDOWS:
        bands = F.when((F.size("shingles") >= window) | F.lit(window == WINDOWS[0]), _band_values(hashes, window)).otherwise(bands)
    found = rows.select("license", F.array_distinct("shingles").alias("shingles"), F.array_distinct(bands).alias("bands")).collect()
    return F.array(
        *[F.struct(F.lit(r.license).alias("license"), F.array(*map(F.lit, r.shingles)).alias("shingles"), F.array(*map(F.lit, r.bands)).alias("bands")) for r in found]
    )


def _tagged(text: Column) -> Column:
    """Licenses named in a text's tags; an exception behind WITH is none."""
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), 1), lambda tag: F.split(F.regexp_replace(tag, r"[()]|\s+WITH\s+[^\s()]+", ""), r"\s+(?:AND|OR)\s+")))
    return F.transform(F.array_distinct(named), lambda name: F.struct(name.alias("license"), F.lit(1.0).alias("containment")))


def find_licenses(docs: DataFrame, notices: dict[str, str] | Iterable[tuple[str, str]] = KNOWN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, containment`` for every license whose notice or tag is found in a document.

    Null and empty texts hold none, and a license counts once per document,
    with the notice that is most complete; a tag counts as a whole notice.
    Each document is read and decided where it lies, without a shuffle.
    """
    notices = list(notices.items() if isinstance(notices, dict) else notices)
    known = _prepared_notices(docs.sparkSession, notices)
    signs = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(SIGNS) + ")"
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).filter(F.col("text").isNotNull())
    if all(needs_sign(notice) for _, notice in notices):
        texts = texts.filter(F.col("text").rlike(signs))
    hashed = _cut(texts.withColumn("tagged", _tagged(F.col("text")))).select("doc_id", "tagged", "shingles")
    hashed = hashed.withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64(s)))
    bands = F.concat(*[_band_values(F.col("hashes"), window) for window in WINDOWS])
    met = F.array_intersect(F.flatten(F.transform(known, lambda notice: notice["bands"])), bands)
    # Exploding a single value keeps Spark from working it out again for every notice.
    banded = hashed.select("doc_id", "tagged", "shingles", F.explode(F.array(met)).alias("met"))
    candidates = F.filter(known, lambda notice: F.arrays_overlap(notice["bands"], F.col("met")))
    measured = F.transform(
        candidates,
        lambda notice: F.struct(
            notice["license"].alias("license"),
            (F.size(F.array_intersect(notice["shingles"], F.col("shingles"))) / F.size(notice["shingles"])).alias("containment"),
        ),
    )
    matches = F.concat("tagged", F.filter(measured, lambda m: m["containment"] >= CONTAINED))
    found = banded.select("doc_id", F.explode(F.array(matches)).alias("found"))
    best = F.transform(
        F.array_distinct(F.transform("found", lambda m: m["license"])),
        lambda name: F.array_max(F.filter("found", lambda m: m["license"] == name)),
    )
    return found.select("doc_id", F.inline(best))
