"""Find the licence of each file in a tree of sources.

Lines that speak of licensing or copyright, and short runs of words in them, are
compared with licence templates by the cosine of their TF-IDF vectors, which hold
few terms each. An SPDX header names the licence by itself. A file whose
own text names no licence takes the one of the nearest directory above it that
has a licence file, found by joining paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import job_folder

# What headers and licence files say, by SPDX identifier. Versions of a licence have
# the same sentences, so that only the version tells them apart.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {
    name: [f"This work is licensed under the GNU {title}, version {version}.", f"Licensed under the {short} version {version}",
           f"under the terms of the GNU {title} as published by the Free Software Foundation, either version {version} of the License"]
    for name, short, title, version in [
        ("GPL-2.0", "GPL", "General Public License", "2"), ("GPL-3.0", "GPL", "General Public License", "3"),
        ("LGPL-2.1", "LGPL", "Lesser General Public License", "2.1"), ("LGPL-3.0", "LGPL", "Lesser General Public License", "3"),
        ("AGPL-3.0", "AGPL", "Affero General Public License", "3")]
} | {
    f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0.", f"Creative Commons {title} 4.0 International"]
    for short, title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]
}
SPEAKS = r"(?i)licen[sc]e|copyright|permission|permitted|redistribution|creative commons"
SPDX = r"(?i)SPDX-License-Identifier:\s*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"
DENIED = r"(?i)\b(not|never|no longer)\s+(\w+\s+){0,2}(licen[sc]ed|released|covered|distributed)\b[^.;]*"
RUNS = {8: 2, 16: 4, 24: 4}  # words in a run, and from one run to the next
FOLLOWING = 120  # characters of each of the next two lines that can end a sentence
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"


def _terms(rows: DataFrame, text: str, *keys: str) -> DataFrame:
    """Counts of the words and word pairs of each text, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{N}+(?:\.\p{N}+)*|\p{L}+"), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return rows.select(*keys, words.alias("words")).select(*keys, F.explode(F.concat("words", pairs)).alias("term")).where(
        F.col("term").isNotNull()).groupBy(*keys, "term").agg(F.count("*").alias("n"))


def _passages(line: Column) -> Column:
    """The line, and the runs of words in it that speak of licensing, so that a
    licence sentence is found however much other text stands around it."""
    words = F.split(F.trim(line), r"\s+")
    cut = lambda size, step: F.when(F.size(words) > size, F.transform(
        F.sequence(F.lit(1), F.size(words), F.lit(step)),
        lambda at: F.array_join(F.slice(words, at, F.lit(size)), " "))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(line), *[F.filter(cut(*run), lambda part: part.rlike(SPEAKS)) for run in RUNS.items()])


def licence_passages(files: DataFrame) -> DataFrame:
    """``path`` and ``line`` of all passages that speak of licensing: lines, each with
    the start of the next two, as headers are broken into short lines, and runs of
    words in them. What denies a licence is left out."""
    lines = F.split("text", "\n")
    following = lambda n: F.regexp_replace(F.substring(F.coalesce(F.get(lines, n), F.lit("")), 1, FOLLOWING), r"^[\s#/*;-]+", "")
    spoken = F.transform(lines, lambda line, n: F.when(line.rlike(SPEAKS), F.concat_ws(" ", line, following(n + 1), following(n + 2))))
    files = files.where(F.col("path").isNotNull() & F.col("text").rlike(SPEAKS))
    rows = files.select("path", F.explode(F.array_compact(F.concat(spoken, F.filter(lines, lambda line: line.rlike(SPEAKS))))).alias("line"))
    rows = rows.select("path", F.regexp_replace("line", DENIED, " ").alias("line"))
    return rows.select("path", F.explode(F.array_distinct(_passages(F.col("line")))).alias("line")).distinct()


def named_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.6) -> DataFrame:
    """The licence that each file (``path``, ``text``) names itself: ``path``,
    ``licence`` and ``similarity`` of its best passage, if that is ``least`` or
    more. A passage that is as near to two licences names neither. Equal passages are compared once, however many files hold them. What an
    SPDX header says is taken as it stands, with similarity 1."""
    spark = files.sparkSession
    folder = job_folder(spark, "licences")
    lines = licence_passages(files)
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.schema("path string, line string").parquet(f"{folder}/lines")

    given = [(name, i, text) for name, texts in (templates or TEMPLATES).items() for i, text in enumerate(texts)]
    known = _terms(spark.createDataFrame(given, "licence string, version int, text string"), "text", "licence", "version")
    counted = _terms(lines.select("line").distinct(), "line", "line")
    total = counted.select("line").distinct().count()
    spread = counted.join(F.broadcast(known.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("lines"))
    weight = F.log((total + 1) / (F.coalesce(F.col("lines"), F.lit(0)) + 1)) + 1
    # the templates' terms, so these tables are small; a term in no template weighs 1
    weights = known.select("term").distinct().join(spread, "term", "left").select("term", weight.alias("weight"))
    known = known.join(weights, "term").withColumn("x", F.col("n") * F.col("weight"))
    norm = F.sqrt(F.sum(F.col("x") ** 2).over(Window.partitionBy("licence", "version")))
    known = known.select("licence", "version", "term", (F.col("x") / norm).alias("share"))
    weighed = counted.join(F.broadcast(weights), "term", "left").withColumn("x", F.col("n") * F.coalesce("weight", F.lit(1.0)))
    norms = weighed.groupBy("line").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"))
    alike = weighed.join(F.broadcast(known), "term").groupBy("line", "licence", "version").agg(
        F.sum(F.col("x") * F.col("share")).alias("dot")).join(norms, "line")
    # a passage has at most one match for each licence, so these lists are short
    matches = alike.groupBy("line", "licence").agg(F.round(F.max(F.col("dot") / F.col("norm")), 6).alias("similarity"))
    matches = matches.groupBy("line").agg(F.sort_array(F.collect_list(F.struct("similarity", "licence")), False).alias("found"))
    clear = F.coalesce(F.get("found", F.lit(0))["similarity"] > F.get("found", F.lit(1))["similarity"], F.lit(True))
    best = matches.where(clear).select("line", F.get("found", F.lit(0)).alias("best"))
    stated = F.regexp_replace(F.regexp_extract("line", SPDX, 1), "-only$", "")
    stated = lines.where(F.col("line").rlike(SPDX)).select("path", F.struct(F.lit(1.0).alias("similarity"), stated.alias("licence")).alias("best"))
    return lines.join(best.where(F.col("best.similarity") >= least), "line").select("path", "best").union(stated).groupBy("path").agg(
        F.max("best").alias("best")).select("path", "best.licence", "best.similarity")


def licences(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.6) -> DataFrame:
    """For each file (``path`` with ``/``, ``text``), keeping other columns but
    the text: ``licence``, its ``similarity`` to the template, and ``origin``,
    the path that names it: the file's own, or that of the licence file in the
    nearest directory above. All are null if there is none. Of several licence
    files in a directory the most similar counts."""
    spark = files.sparkSession
    folder = job_folder(spark, "licences")
    named = named_licences(files, templates, least)
    named.write.parquet(f"{folder}/named")
    named = spark.read.schema("path string, licence string, similarity double").parquet(f"{folder}/named")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    above = named.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(
        F.max(F.struct("similarity", "licence", "path")).alias("found"))
    # each directory once, with all directories above it, the top one being ""
    places = files.select(directory.alias("directory")).where("directory is not null").distinct()
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    inherited = places.select("directory", F.inline(ancestors)).join(above, "above").groupBy("directory").agg(
        F.max_by("found", "depth").alias("inherited"))
    own = named.select(F.col("path").alias("own_path"), F.struct("similarity", "licence", "path").alias("own"))
    rest = [F.col(f"`{c}`") for c in files.columns if c not in ("text", "licence", "similarity", "origin")]
    joined = files.select(*rest, directory.alias("in_directory")).join(own, F.col("path") == F.col("own_path"), "left")
    joined = joined.join(inherited, F.col("in_directory") == F.col("directory"), "left")
    found = F.coalesce("own", "inherited")
    return joined.select(*rest, found["licence"].alias("licence"), found["similarity"].alias("similarity"), found["path"].alias("origin"))
