"""Licence scan of a file tree.

An SPDX tag names the licence of its file.  Otherwise licence files and comments are
compared as a whole with full licence texts, and paragraphs and lines that speak of a
licence with standard notices, by the cosine of their TF-IDF vectors.  A file without
a notice of its own takes the licence of the nearest directory above it that has a
licence file.  The scan consists of DataFrame operations only.

The full texts are in ``licence_texts``, named by SPDX identifier.  Those of AGPL-3.0,
CC-BY-4.0 and CC-BY-NC-4.0 are put together from their sister licences: fit to compare
with, not to license anything under.
"""

from __future__ import annotations

import math
from importlib.resources import files as package_files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Standard notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[(licence, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
      for licence, work, name, version in [("AGPL-3.0", "program", "Affero", "3"), ("GPL-2.0", "program", "", "2"), ("LGPL-2.0", "library", "Library", "2"),
                                           ("LGPL-2.1", "library", "Lesser", "2.1"), ("LGPL-3.0", "library", "Lesser", "3")]],
]
#: What a part of a text must contain to be compared; its words may stand on two lines.
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|public\W+domain|permission\W+is\W+hereby|redistribution\W+and\W+use"
#: The licence expression of an SPDX tag, such as ``MIT OR Apache-2.0``.
SPDX_TAG = r"(?i:SPDX-License-Identifier):[ \t]*(\(*\w[\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+:-]*\)*)*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([.-][^/]*)?$"


#: What a part of a file is compared with; if several match, the highest kind decides.
LINE, PARAGRAPH, FULL_TEXT, TAG = range(4)


def licence_texts() -> list[tuple[str, str]]:
    """SPDX identifier and full text of each licence; ``_`` separates variants of one."""
    found = [f for f in package_files("ledgerloom.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return [(f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in sorted(found, key=lambda f: f.name)]


def _terms(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def comments_and_paragraphs(text):
    """The text split where comments begin and end, and further at blank lines, without
    comment marks.  Lines of a wrapped notice stay together."""
    edge, mark = "\x01", "\x02"
    for pattern, by in [(r"\r\n?", "\n"), (r"/\*+|\*+/|<!--|-->|\"{3}|'{3}", edge), (r"(?m)^[ \t]*\*+", ""),
                        (r"(?m)^[ \t]*(?:#+|//+|--+|;+|%+)", mark),
                        (rf"(?m)^({mark}.*)\n(?!{mark})", f"$1\n{edge}"), (rf"(?m)^([^{mark}\n].*)\n(?={mark})", f"$1{edge}\n")]:
        text = F.regexp_replace(text, pattern, by)
    speaking = lambda pieces: F.filter(pieces, lambda piece: piece.rlike(SPEAKS_OF_LICENCE))
    return speaking(F.split(text, edge)), speaking(F.split(text, rf"{edge}|\n[ \t{mark}]*\n"))


def _damped(tf):
    """Weight of a count.  Long texts of different licences share their frequent words,
    so plain counts would make them all alike."""
    return 1 + F.log(tf)


def notice_vectors(spark: SparkSession, notices: list[tuple[str, str]]) -> tuple[DataFrame, float]:
    """Unit TF-IDF vectors of the notices, one row per notice and term, and the weight
    of a term that no notice has."""
    texts = spark.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, licence string, body string")
    terms = texts.select("notice", "licence", F.explode(_terms(F.col("body"))).alias("term"))
    counts = terms.groupBy("notice", "licence", "term").agg(F.count("*").alias("tf"))
    idf = counts.groupBy("term").agg((F.log(F.lit(1.0 + len(notices)) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("weight", _damped(F.col("tf")) * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("notice")))
    return weighted.select("notice", "licence", "term", "idf", (F.col("weight") / length).alias("weight")), math.log(1.0 + len(notices)) + 1


def match_notices(files: DataFrame, notices: list[tuple[str, str]], texts: list[tuple[str, str]], least: float) -> DataFrame:
    """``row``, ``licence`` and ``score`` of the best match of each file that has one.

    The widest part that matches decides, since a line of a wrapped notice may lack the
    version.  Notices and texts are fixed lists, so their vectors are broadcast."""
    spark = files.sparkSession
    (short, rare), (full, rare_full) = notice_vectors(spark, notices), notice_vectors(spark, texts)
    vectors = short.withColumn("full", F.lit(False)).union(full.withColumn("full", F.lit(True)))
    speaks = files.where(F.col("text").rlike(SPEAKS_OF_LICENCE))
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(SPEAKS_OF_LICENCE))
    comments, paragraphs = comments_and_paragraphs(F.col("text"))
    of_kind = lambda bodies, kind: F.transform(bodies, lambda body: F.struct(F.lit(kind).alias("kind"), body.alias("body")))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.concat(of_kind(lines, LINE), of_kind(F.array_union(paragraphs, whole), PARAGRAPH),
                     of_kind(F.array_union(comments, whole), FULL_TEXT))
    terms = (speaks.select("row", F.posexplode(parts).alias("part", "p"))
             .select("row", "part", "p.kind", F.explode(_terms(F.col("p.body"))).alias("term"))
             .groupBy("row", "part", "kind", "term").agg(F.count("*").alias("tf"))
             .withColumn("full", F.col("kind") == FULL_TEXT))
    known = vectors.groupBy("full", "term").agg(F.first("idf").alias("idf"),
                                                F.collect_list(F.struct("notice", "licence", "weight")).alias("notices"))
    unknown = F.when(F.col("full"), rare_full).otherwise(rare)
    weighted = (terms.join(F.broadcast(known), ["full", "term"], "left")
                .withColumn("own", _damped(F.col("tf")) * F.coalesce("idf", unknown)))
    norms = weighted.groupBy("row", "part").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    dots = (weighted.select("row", "part", "kind", "own", F.explode("notices").alias("n"))
            .groupBy("row", "part", "kind", "n.notice", "n.licence").agg(F.sum(F.col("own") * F.col("n.weight")).alias("dot")))
    scored = dots.join(norms, ["row", "part"]).withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= least)
    # Notices do not tell "only" from "or later", so tags do not either.
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"(?i)(-only|-or-later|\+)(?=[\s)]|$)", "")
    tagged = speaks.select("row", F.lit(TAG).alias("kind"), F.lit(1.0).alias("score"), tag.alias("licence")).where(F.col("licence") != "")
    best = F.max(F.struct("kind", "score", "licence"))
    return scored.select(*tagged.columns).union(tagged).groupBy("row").agg(best.alias("best")).select("row", "best.licence", "best.score")


def scan_licences(files: DataFrame, folder: str, key: str = "doc_id", path: str = "path", text: str = "text",
                  notices: list[tuple[str, str]] = NOTICES, least: float = 0.6,
                  texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per file: its key, ``path``, ``licence``, ``score``, ``origin`` (``own``,
    ``inherited`` or null) and ``licence_path``, the file that states the licence.

    An SPDX tag counts first, then the full text of the highest cosine, ``least`` at
    minimum, then the best notice for a paragraph, then for a line; of equal ones the
    last in alphabetical order counts.  ``texts`` replaces the full texts.  If a directory has several licence
    files, the best match counts.  Files with a null path inherit nothing, null texts
    state nothing, and files without any licence stay in the result.  Own results are
    written below ``folder``."""
    rows = files.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        F.col(path).alias("path"), F.col(text).alias("text"))
    # One pass decides which texts matter, so the row numbers are fixed by this table.
    rows.select("row", "key", "path", F.when(F.col("text").rlike(SPEAKS_OF_LICENCE), F.col("text")).alias("text")
                ).write.parquet(f"{folder}/files")
    kept = files.sparkSession.read.parquet(f"{folder}/files")
    match_notices(kept, notices, licence_texts() if texts is None else texts, least).write.parquet(f"{folder}/own")
    own = files.sparkSession.read.parquet(f"{folder}/own")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    listed = kept.select("row", "key", "path", directory.alias("directory")).join(own, "row", "left")
    best = F.max(F.struct("score", "licence", "path"))
    stated = (listed.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
              .groupBy("directory").agg(best.alias("stated")))
    # Each directory looks upwards once, however many files it holds.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    upwards = listed.where(F.col("directory").isNotNull()).select("directory").distinct().select(
        "directory", F.explode(above).alias("a")).select("directory", "a.depth", "a.above")
    nearest = (upwards.join(stated.withColumnRenamed("directory", "above"), "above")
               .groupBy("directory").agg(F.max_by("stated", "depth").alias("stated")))
    inherits = F.col("licence").isNull() & F.col("stated").isNotNull()
    return listed.join(nearest, "directory", "left").select(
        F.col("key").alias(key), F.col("path").alias(path),
        F.when(inherits, F.col("stated.licence")).otherwise(F.col("licence")).alias("licence"),
        F.when(inherits, F.col("stated.score")).otherwise(F.col("score")).alias("score"),
        F.when(F.col("licence").isNotNull(), F.lit("own")).when(inherits, F.lit("inherited")).alias("origin"),
        F.when(F.col("licence").isNotNull(), F.col("path")).when(inherits, F.col("stated.path")).alias("licence_path"))
