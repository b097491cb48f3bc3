"""Finding licence notices in text.

Texts are read as lower-case words without punctuation.  Overlapping windows
of eight five-word shingles are compared with the notices by MinHash, one hash
order to a band: a window that holds even one shingle of a notice shares a band
with it with a chance above 99.9%.  Each pair found is then verified: enough of
the notice's shingles must stand around the window.

Everything is built from column functions; only the notices, a parameter, are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8
SHINGLE = 5
WINDOW = 8  # shingles
STEP = 4
BANDS = 64
SHORT = 10  # notices of fewer shingles must be there whole, as one word may name another licence

# Licences and the wording of their usual notices.  Words in brackets tell the
# licence from others with nearly the same notice, and must be there whole.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL", "you can redistribute it and/or modify it under the terms of [the GNU General Public License as] published by the "
            "Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of [the GNU Lesser General Public License as] published by "
             "the Free Software Foundation"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of [the GNU Affero General Public License as] published by "
             "the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
]


def word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))


def shingle(hashes: Column, at: Column) -> Column:
    """The shingle that begins with word ``at``, null near the end."""
    words = [F.get(hashes, at + i) for i in range(SHINGLE)]
    return F.when(words[-1].isNotNull(), F.xxhash64(*words))


def shingles(hashes: Column) -> Column:
    last = F.size(hashes) - SHINGLE
    return F.when(last >= 0, F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: shingle(hashes, i)))).otherwise(
        F.array().cast("array<bigint>"))


def bands(texts: DataFrame, step: int) -> DataFrame:
    """``texts`` with a row for each window's first word (``at``) and band:
    ``least`` is the window's smallest hash in that band's order."""
    last = F.size("hashes") - SHINGLE
    # An outer explode, as Spark would hash the words a second time to test for empty arrays.
    windows = texts.withColumn("at", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))))
    windows = windows.select("*", *[shingle(F.col("hashes"), F.col("at") + i).alias(f"s{i}") for i in range(WINDOW)])
    masks = F.array(*[F.xxhash64(F.lit(band)) for band in range(BANDS)])
    ordered = [F.col(f"s{i}").bitwiseXOR(F.col("mask")) for i in range(WINDOW)]
    return windows.withColumn("mask", F.explode(masks)).withColumn("least", F.least(*ordered))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices=NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """(key, license, containment, first_word) for every document and licence
    found in it: the largest share of a notice's shingles found together, and
    the number of the word near which the first such part begins.

    ``notices`` holds (licence, wording) pairs of five words or more; so many
    words in brackets must be there whole, however long the notice is.  Null and
    empty texts have no licence.  Rows that share a key are one document, also
    those without a key.
    """
    listed = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(words).alias("wording")) for name, words in notices])
    templates = (docs.sparkSession.range(1).select(F.posexplode(listed).alias("notice", "x"))
                 .select("notice", "x.license", word_hashes(F.col("x.wording")).alias("hashes"),
                         shingles(word_hashes(F.regexp_extract("x.wording", r"\[(.*?)\]", 1))).alias("telling"))
                 .withColumn("wanted", shingles(F.col("hashes"))))
    known = bands(templates, 1).select("notice", "license", "wanted", "telling", F.size("hashes").alias("length"), "least").distinct()
    longest = max(len(words.split()) for _, words in notices) + SHINGLE

    # A notice may begin its own length before the window, and end as far
    # behind it.  Only that part of the text goes on, once for each window.
    read = docs.select(F.col(key), word_hashes(F.col(text)).alias("hashes"))
    first = F.greatest(F.col("at") - longest, F.lit(0))
    around = F.slice("hashes", first + 1, F.col("at") - first + longest + WINDOW + SHINGLE)
    near = (bands(read, STEP).join(F.broadcast(known), "least")
            .select(key, "license", "notice", "wanted", "telling", "at", around.alias("around")).distinct())
    near = near.withColumn("present", F.array_intersect(shingles(F.col("around")), F.col("wanted")))
    found, told = F.size("present"), F.size(F.array_except("telling", "present")) == 0
    share = F.when((found == F.size("wanted")) | (F.size("wanted") >= SHORT) & told, found / F.size("wanted")).otherwise(0.0)
    # The share is tested after the summing up: before it, Spark would move the
    # test into the join, which then couldn't be compiled with the steps around it.
    return (near.select(key, "license", "at", share.alias("share")).groupBy(key, "license")
            .agg(F.max("share").alias("containment"), F.min_by("at", F.struct(-F.col("share"), "at")).alias("first_word"))
            .where(F.col("containment") >= containment))
