"""Licence scan of a file tree with Spark SQL functions only.

Four kinds of passages can state a file's licence: the whole text of a licence
file, the comment block that heads a file, a paragraph joined across its line
breaks, and a single line or sentence. They are compared with licence templates
(full texts, standard headers and short notices) by the cosine of their TF-IDF
vectors. Terms are weighed by how few templates hold them, so a file's licence
does not depend on the other files; terms outside all templates count towards a
passage's length as if they were the rarest. Lines that name the holder of a
copyright are left out. A file has the licence of its best passage, if that is
similar enough.

A file without one inherits the licence of the nearest directory above it, its
own first, that holds a licence file (``LICENSE``, ``COPYING`` and the like).
Paths meet by joining directories, never by comparing every two files.

A null text has no passages; a file without a path inherits nothing. On ties
the smaller licence id wins, and in a directory with several licence files the
best match. Repeated rows are treated alike. An empty table gives no rows.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backcast.llm.disclosure import numbered
from backcast.llm.storage import stored

GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
       "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
ONLY = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} as published by the Free Software Foundation."
WORK = "This work is licensed under the {}"
CC = {"CC-BY": "Attribution", "CC-BY-NC": "Attribution-NonCommercial", "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
      "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "CC-BY-ND": "Attribution-NoDerivatives", "CC-BY-SA": "Attribution-ShareAlike"}


def gnu(name: str, version: str, dated: str) -> list[str]:
    """Notices, standard headers and the title of a GNU licence."""
    return [WORK.format(f"GNU {name}, version {version}"), GNU.format(name, version), ONLY.format(name, version), f"GNU {name} Version {version}, {dated}",
            f"GNU {name} version {version}"]


#: Standard headers, titles and short notices by which works declare public licences, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms are permitted under the BSD 2-Clause License", "BSD 2-Clause License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License", "BSD 3-Clause License"],
    "GPL-1.0": gnu("General Public License", "1", "February 1989"),
    "GPL-2.0": gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": gnu("General Public License", "3", "29 June 2007"),
    "ISC": ["Released under the ISC License", "ISC License"],
    "LGPL-2.0": gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "MPL-1.1": ['The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except '
                "in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
} | {f"{i}-4.0": [f"Licensed under {i.replace('-', ' ', 1)} 4.0", WORK.format(f"Creative Commons {name} 4.0 International License"),
                  f"Creative Commons {name} 4.0 International Public License"] for i, name in CC.items()}
#: Full texts, one file per SPDX identifier.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
TEMPLATES = [*TEXTS.items(), *((i, notice) for i, notices in NOTICES.items() for notice in notices),
             *((i, f"SPDX-License-Identifier: {i}") for i in sorted({*TEXTS, *NOTICES}))]
SIMILAR = 0.7
MENTIONS = r"(?i)licen[cs]e|copyright|\bSPDX\b|\bpermission\b|\bredistribut"
STATEMENT_ENDS = r"\n+|(?<=[.!?;])\s+"
#: Lines without letters and digits part paragraphs, also within comments.
PARAGRAPH_ENDS = r"\n[^\p{L}\p{N}]*\n"
HOLDER = r"(?im)^[^\p{L}\p{N}\n]*+(?:copyright|\(c\)|©)[^\n]*?\b(?:19|20)[0-9]{2}\b[^\n]*$"
HEADER = (r"(?s)\A(?:#![^\n]*+\n)?+\s*+(?:/\*.*?\*/|<!--.*?-->|\(\*.*?\*\)|\{-.*?-\}|\"{3}.*?\"{3}|'{3}.*?'{3}"
          r"|(?:\h*+(?:(?:[#%;!*]|//|--|\.\.|REM\b|dnl\b)[^\n]*+)?+(?:\n|(?<=[^\n])\z))++)")
LICENCE_FILE = r"(?i)(^|/)(LICEN[CS]E|COPYING|NOTICE)([.-][^/]*)?$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers; a final full stop is no part of them."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\.(?![0-9])", " "), r"[^\p{L}\p{N}.]+"), lambda w: w != "")


def passages(path: Column, text: Column) -> Column:
    """The different passages of a file that may state its licence."""
    whole = F.when(path.rlike(LICENCE_FILE), text).otherwise("")
    each = F.concat(F.split(text, STATEMENT_ENDS), F.split(text, PARAGRAPH_ENDS), F.array(F.regexp_extract(text, HEADER, 0), F.coalesce(whole, F.lit(""))))
    return F.array_distinct(F.filter(each, lambda p: p.rlike(MENTIONS)))


def declared(rows: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``row``, ``licence`` and ``score`` of the files (``row``, ``path``, ``text``) with a passage close to a template."""
    counted = lambda df, *keys: df.groupBy(*keys, "term").agg(F.count("*").alias("n"))
    known = [(n, licence, text) for n, (licence, text) in enumerate(templates)]
    wanted = counted(rows.sparkSession.createDataFrame(known, "template int, licence string, text string")
                     .select("template", "licence", F.explode(terms(F.regexp_replace("text", HOLDER, ""))).alias("term")), "template", "licence")
    weight = lambda holding: 1 + F.log((1 + F.lit(len(templates))) / (1 + holding))
    idf = wanted.groupBy("term").agg(weight(F.count("*")).alias("idf"))
    vectors = wanted.join(idf, "term").withColumn("wanted", F.col("n") * F.col("idf"))
    sizes = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("wanted") ** 2)).alias("size"))
    vectors = vectors.join(F.broadcast(sizes), "template").select("template", "licence", "term", (F.col("wanted") / F.col("size")).alias("wanted"))
    found = (rows.where(F.col("text").rlike(MENTIONS)).withColumn("text", F.regexp_replace("text", HOLDER, ""))
             .select("row", F.posexplode(passages(F.col("path"), F.col("text"))).alias("place", "passage")))
    # All terms of a file stay in one partition, so only the passages are shuffled.
    own = counted(found.repartition("row").select("row", "place", F.explode(terms(F.col("passage"))).alias("term")), "row", "place")
    weighed = own.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", weight(F.lit(0))))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("row", "place")))
    scored = (weighed.withColumn("length", length).join(F.broadcast(vectors), "term").groupBy("row", "place", "template", "licence")
              .agg((F.sum(F.col("weight") * F.col("wanted")) / F.first("length")).alias("score")).where(F.col("score") >= SIMILAR))
    best = scored.groupBy("row").agg(F.min(F.struct((-F.round("score", 9)).alias("score"), "licence")).alias("best"))
    return best.select("row", "best.licence", (-F.col("best.score")).alias("score"))


def directory(path: Column) -> Column:
    """The directory of a file; the empty string at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``files`` (``path``, ``text``, ...) with ``licence``, ``score`` and ``declared_in``, the path of the file that states it."""
    rows = numbered(files)
    own = stored(declared(rows.select("row", "doc.path", "doc.text"), templates), "licences")
    stated = rows.select("row", "doc.path").join(own, "row", "left").withColumn("folder", directory(F.col("path")))
    stated = stored(stated, "stated")
    by_folder = (stated.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("folder")
                 .agg(F.min(F.struct((-F.col("score")).alias("less"), "licence", "path")).alias("found")))
    # Each distinct directory meets those above it, so a large directory counts once.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inside = stated.select("folder").where("folder IS NOT NULL").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = (inside.join(by_folder.withColumnRenamed("folder", "above"), "above")
               .groupBy("folder").agg(F.max_by("found", F.length("above")).alias("found")))
    has_own = F.col("licence").isNotNull()
    merged = stated.join(nearest, "folder", "left").select(
        "row", F.coalesce("licence", "found.licence").alias("licence"), F.when(has_own, F.col("score")).otherwise(-F.col("found.less")).alias("score"),
        F.when(has_own, F.col("path")).otherwise(F.col("found.path")).alias("declared_in"))
    results = {"licence", "score", "declared_in"}
    kept = [F.col("doc")[c].alias(c) for c in files.columns if c not in results | {"text"}]
    return rows.select("row", F.col("doc").dropFields("text").alias("doc")).join(merged, "row").select(*kept, *sorted(results))
