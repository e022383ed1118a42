"""Licences of files: from their own notice, or from the nearest licence file above them.

Notices are recognised by the cosine between TF-IDF vectors of a file's passages and of licence
templates, with word frequencies from all files. A passage can only reach the threshold if it holds
one of a template's weightiest words, so only the text around such words is weighed. Templates stand
for families of licences; the words that tell its members apart then name the licence. Directories then hand their licence file's licence down: every
directory is joined with its ancestors, and the deepest one that has a licence decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import work_folder

# Usual notices, by family of licences.
TEMPLATES = (
    ("Apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License."),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "Licensed under the GPL version 3."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("MIT", "Released under the MIT License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met."),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("BSL", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC", "Licensed under CC BY-NC 4.0."),
)

# What a notice of each family must say, in lower-case words with single spaces.
TELLING = {
    "Apache": r"\bapache\b", "GPL": r"general public licen[cs]e|\b[al]?gpl", "MIT": r"\bmit\b|permission is hereby granted free of charge",
    "BSD": r"\bbsd\b|redistribution and use in source and binary", "ISC": r"\bisc\b|permission to use copy modify and or distribute",
    "MPL": r"mozilla public|\bmpl", "EPL": r"eclipse public|\bepl", "BSL": r"boost software", "Unlicense": r"unencumbered",
    "CC": r"creative commons|\bcc (?:by|0)\b",
}
# Parts of Creative Commons names, in the order in which names have them.
CC_PARTS = (("NC", r"\bnc\b|non ?commercial"), ("ND", r"\bnd\b|no ?deriv"), ("SA", r"\bsa\b|share ?alike"))
# Words after a notice in which its version, or its further conditions, stand.
VERSION_WORDS = 8
CONDITION_WORDS = 190

LEAST_COSINE = 0.6
PASSAGE_LINES = 3
BLOCK_WORDS = 64
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)(?:\.\w+)?$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def word_frequencies(files: DataFrame) -> DataFrame:
    """(word, df): in how many files each word stands."""
    return files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("df"))


def template_vectors(known: dict[str, int], n_files: int, templates=TEMPLATES) -> list[dict[str, float]]:
    """Unit TF-IDF vector of each template, from the file counts of the templates' words."""
    vectors = []
    for _, text in templates:
        counts = Counter(re.findall(r"\w+", text.lower()))
        raw = {w: n * (math.log((1 + n_files) / (1 + known.get(w, 0))) + 1) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in raw.values()))
        vectors.append({w: x / length for w, x in raw.items()})
    return vectors


def key_words(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Words of which a passage must hold one to reach the cosine ``least`` with any of the vectors.

    By the Cauchy-Schwarz inequality a cosine is at most the length of the template's part that the
    passage shares, so once the words left over are shorter than ``least`` together, the rest decide.
    """
    keys = set()
    for vector in vectors:
        left = 1.0
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if left < least * least:
                break
            keys.add(word)
            left -= weight * weight
    return sorted(keys)


def licence_named(family: str, passage: list[str], following: list[str]) -> str | None:
    """SPDX identifier of a notice of a family, from its words and those after it; NULL if it is of another.

    A notice that gives no version has the family's name alone. Other families are names already.
    """
    if family not in TELLING:
        return family
    said = " ".join(passage)
    found = re.search(TELLING[family], said)
    if not found:
        return None
    if family in ("MIT", "Unlicense"):
        return family
    conditions = " ".join(passage + following[:CONDITION_WORDS])
    if family == "ISC":
        return "0BSD" if "hereby granted" in conditions and "provided that" not in conditions else "ISC"
    if family == "BSD":
        clauses = re.search(r"\b([234]) clause", said)
        if clauses:
            return f"BSD-{clauses[1]}-Clause"
        if "redistribution and use" not in said:
            return "BSD"
        return ("BSD-4-Clause" if "all advertising materials" in conditions else
                "BSD-3-Clause" if "endorse or promote" in conditions else "BSD-2-Clause")
    after = " ".join([said[found.start():], *following[:VERSION_WORDS]])
    version = re.search(r"\b(?:[al]?gpl|mpl|epl)?v?(\d)(?: (\d))?\b", after)
    number = f"-{version[1]}.{version[2] or 0}" if version else ""
    if family == "GPL":
        kind = "A" if re.search(r"affero|\bagpl", said) else "L" if re.search(r"(?:lesser|library) general|\blgpl", said) else ""
        return f"{kind}GPL{number}"
    if family == "CC":
        if re.search(r"\bcc ?0\b|\bzero\b", after):
            return "CC0-1.0"
        return "-".join(["CC-BY", *(part for part, words in CC_PARTS if re.search(words, after))]) + number
    return family + number


def best_notice(words: list, vectors: list[dict[str, float]], keys: list[str], n_files: int, least: float, templates) -> tuple | None:
    """(licence, cosine) of the passage nearest to a template, from (at, line, word, df) of a text's words.

    Passages are single lines, runs of ``PASSAGE_LINES`` lines, and as many words as a template has,
    laid so that one of the key words stands where the template has it.
    """
    words = sorted(words)
    texts = [re.findall(r"\w+", text.lower()) for _, text in templates]
    places = {k: {(i, len(t)) for t in texts for i, w in enumerate(t) if w == k} for k in keys}
    starts = [i for i, w in enumerate(words) if i == 0 or w[1] != words[i - 1][1]] + [len(words)]
    spans = {(a, starts[min(i + n, len(starts) - 1)]) for i, a in enumerate(starts[:-1]) for n in (1, PASSAGE_LINES)}
    spans |= {(max(0, i - at), min(len(words), i - at + n)) for i, w in enumerate(words) for at, n in places.get(w[2], ())}
    near = []
    for a, b in spans:
        if words[b - 1][0] - words[a][0] != b - 1 - a:
            continue  # words between them were left out
        weights = Counter()
        for _, _, word, df in words[a:b]:
            weights[word] += math.log((1 + n_files) / (1 + df)) + 1
        length = math.sqrt(sum(x * x for x in weights.values()))
        for (family, _), vector in zip(templates, vectors, strict=True):
            cosine = sum(x * weights[w] for w, x in vector.items() if w in weights) / length
            if cosine >= least:
                near.append((cosine, -a, b, family))
    said = [w[2] for w in words]
    for cosine, a, b, family in sorted(near, reverse=True):
        licence = licence_named(family, said[-a:b], said[b:b + CONDITION_WORDS])
        if licence:
            return licence, cosine
    return None


def file_notices(files: DataFrame, least: float = LEAST_COSINE, templates=TEMPLATES) -> DataFrame:
    """(path, licence, cosine): the licence of each file's passage nearest to a template, from ``least`` on."""
    spark = files.sparkSession
    texts = files.where(F.col("path").isNotNull() & F.col("text").isNotNull()).select("path", "text")
    folder = work_folder(spark, "licence-words")
    word_frequencies(texts).write.parquet(folder)
    frequencies, n_files = spark.read.parquet(folder), texts.count()
    asked = sorted({w for _, text in templates for w in re.findall(r"\w+", text.lower())})
    known = {r["word"]: r["df"] for r in frequencies.where(F.col("word").isin(asked)).collect()}  # the templates' words
    vectors = template_vectors(known, n_files, templates)
    key_list = key_words(vectors, least)
    keys = F.array(*map(F.lit, key_list))

    # Only blocks of words around key words move on, far enough to hold a notice's conditions.
    marked = texts.where(F.arrays_overlap(_words(F.col("text")), keys)).select(
        "path", F.xxhash64("text").alias("id"), F.flatten(F.transform(F.split("text", r"\R"), lambda line, n: F.transform(
            _words(line), lambda w: F.struct(n.alias("line"), w.alias("word"))))).alias("words"))
    blocks = F.array_distinct(F.transform(F.filter(F.transform("words", lambda w, i: F.struct(
        F.array_contains(keys, w["word"]).alias("key"), F.floor(i / BLOCK_WORDS).cast("int").alias("block"))),
        lambda x: x["key"]), lambda x: x["block"]))
    around = F.array_distinct(F.flatten(F.transform(blocks, lambda b: F.sequence(F.greatest(b - 1, F.lit(0)), b + 4))))
    spots = (marked.select("path", "id", "words", F.explode(around).alias("block"))
             .select("path", "id", "block", F.posexplode(F.slice("words", F.col("block") * BLOCK_WORDS + 1, BLOCK_WORDS)).alias("i", "w"))
             .select("path", "id", (F.col("block") * BLOCK_WORDS + F.col("i")).alias("at"), "w.line", "w.word"))
    weighed = spots.join(frequencies, "word").groupBy("path", "id").agg(F.collect_set(F.struct("at", "line", "word", "df")).alias("words"))
    judge = F.udf(lambda words: best_notice(words, vectors, key_list, n_files, least, templates), "licence string, cosine double")
    best = weighed.select("path", judge("words").alias("best")).where(F.col("best").isNotNull())
    return (best.groupBy("path").agg(F.max(F.struct("best.cosine", "best.licence")).alias("best"))
            .select("path", "best.licence", "best.cosine"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, least: float = LEAST_COSINE, templates=TEMPLATES) -> DataFrame:
    """``files`` (path, text, more columns) without text, with licence, cosine, basis and licence_directory.

    ``basis`` is ``notice`` for a file's own notice, ``inherited`` for the licence file in the nearest
    directory at or above the file's, else ``none`` with a NULL licence. If a directory's licence files
    disagree, the closest to its template counts. Rows without a path have none; a NULL or empty text has
    no notice of its own; rows that share a path share the result.
    """
    spark = files.sparkSession
    added = ("licence", "cosine", "basis", "licence_directory")
    folder = work_folder(spark, "licences")
    file_notices(files, least, templates).write.parquet(f"{folder}/notices")
    notices = spark.read.parquet(f"{folder}/notices")
    given = (notices.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
             .agg(F.max(F.struct("cosine", "licence")).alias("given")))
    parts = F.split("directory", "/")
    directories = files.where(F.col("path").isNotNull()).select(_directory(F.col("path")).alias("directory")).distinct()
    ancestors = directories.select("directory", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("above"))
    nearest = ancestors.distinct().join(given, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near"))
    # Written first: a join with a plain table can be split where one directory holds most files.
    nearest.select("directory", F.col("near.above").alias("licence_directory"), F.col("near.given.licence").alias("inherited")
                   ).write.parquet(f"{folder}/directories")
    listed = files.drop("text", *added).withColumn("directory", _directory(F.col("path")))
    found = (listed.join(notices, "path", "left").join(spark.read.parquet(f"{folder}/directories"), "directory", "left"))
    own, handed = F.col("licence").isNotNull(), F.col("inherited").isNotNull()
    return found.select(
        *(listed[c] for c in listed.columns if c != "directory"), F.coalesce("licence", "inherited").alias("licence"), "cosine",
        F.when(own, "notice").when(handed, "inherited").otherwise("none").alias("basis"),
        F.when(~own, F.col("licence_directory")).alias("licence_directory"))
