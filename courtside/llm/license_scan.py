"""Licences of files, from their own text or from the nearest directory above that states one.

Each line and paragraph of a file and each licence template is a sparse vector of words
weighted by term frequency times inverse document frequency over all files.  The best
cosine with a template tells the file's own licence.  Licence files also speak for their
directory: a file without a licence of its own takes that of the nearest directory
above it, found by joining all directories of its path with the stated ones.

Texts are read twice: to count the files that hold each word, and to compare.  There a
word outside all templates first gets the least weight a word can have.  Only passages
that could be similar enough with it have their other words looked up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.storage import stored

_GNU = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        " as published by the Free Software Foundation, either version {version} of the License, or (at your option)"
        " any later version.")
#: By licence, short statements, file headers, and the title or granting paragraph of the full text.
TEMPLATES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
             " hereby granted."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.",
                 "GNU Affero General Public License Version 3, 19 November 2007",
                 _GNU.format(what="program", name="Affero General Public License", version=3)],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at",
                   "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements."
                   " See the NOTICE file distributed with this work for additional information regarding copyright"
                   " ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");"
                   " you may not use this file except in compliance with the License. You may obtain a copy of the"
                   " License at"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met:"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                     " or promote products derived from this software without specific prior written permission."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.",
                "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "GNU General Public License Version 2, June 1991",
                _GNU.format(what="program", name="General Public License", version=2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "GNU General Public License Version 3, 29 June 2007",
                _GNU.format(what="program", name="General Public License", version=3)],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.",
                 "GNU Lesser General Public License Version 2.1, February 1999",
                 _GNU.format(what="library", name="Lesser General Public License", version=2.1)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.",
                 "GNU Lesser General Public License Version 3, 29 June 2007",
                 _GNU.format(what="library", name="Lesser General Public License", version=3)],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
            " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
            " conditions:"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
                " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved."],
}
#: Their words also stand in texts of other licences, so these count only beside none with a smaller number.
YIELDING = {"BSD-2-Clause": 1, "proprietary": 2}
WORD = re.compile(r"[^\W_]+")
LINE_END = re.compile(r"\n|<[^>]*>")
#: Distinct words that a task counts before it passes them on.
KEPT_WORDS = 500_000


def passages(text: str) -> set[tuple[str, ...]]:
    """The words of each line and of each run of lines without an empty one between them."""
    found, paragraph, lines = set(), [], 0
    for line in [*LINE_END.split(text.lower()), ""]:
        words = WORD.findall(line)
        if words:
            found.add(tuple(words))
            paragraph += words
            lines += 1
        elif lines:
            if lines > 1:
                found.add(tuple(paragraph))
            paragraph, lines = [], 0
    return found


def directories(path: Column) -> Column:
    """All directories of a path, the root "" first; a URL's host is its first directory."""
    plain = F.regexp_replace(F.coalesce(path, F.lit("")), r"^[a-z]+://|[?#].*$|/+$", "")
    parts = F.split(plain, "/+")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, key: str, path: str, text: str, licence_file: Column,
                  templates: dict[str, list[str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """One row per file: the key, license, similarity, inherited (boolean) and directory.

    Lines end at line feeds and at markup tags, paragraphs at lines without words.  A line
    or paragraph states a licence if its cosine with one of its templates is least or more;
    of several, those not in YIELDING go first, then the most similar counts, then the
    first name.  licence_file tells which files speak for their directory; if these
    disagree there, the licence that most of them state counts, then the first name.
    license is NULL if neither the file nor a directory above states one.  A NULL text
    has no lines; a NULL path lies in the root.  Files whose keys repeat count as one
    in their text and keep their rows.
    """
    given = [(name, Counter(WORD.findall(t.lower()))) for name, several in templates.items() for t in several]
    texts = files.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                held.update(set(WORD.findall(value.as_py().lower())))
                if len(held) > KEPT_WORDS:
                    yield pa.RecordBatch.from_pydict({"term": list(held), "df": list(held.values())})
                    held = Counter()
        if held:
            yield pa.RecordBatch.from_pydict({"term": list(held), "df": list(held.values())})

    frequency = stored(texts.select("text").mapInArrow(count, "term string, df bigint").groupBy("term").agg(
        F.sum("df").alias("df")))
    total = files.count()
    vocabulary = sorted({w for _, words in given for w in words})
    seen = {r["term"]: r["df"] for r in frequency.where(F.col("term").isin(vocabulary)).collect()}
    weight = {w: math.log((1 + total) / (1 + seen.get(w, 0))) + 1 for w in vocabulary}
    sought = []
    for name, words in given:
        vector = {w: n * weight[w] for w, n in words.items()}
        norm = math.sqrt(sum(v * v for v in vector.values()))
        sought.append((name, {w: v / norm for w, v in vector.items()}))
    kind = texts.schema["key"].dataType.simpleString()
    other = pa.list_(pa.struct([("term", pa.string()), ("tf", pa.int64())]))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, value in enumerate(batch.column(1)):
                for words in passages(value.as_py()):
                    tf = Counter(words)
                    vector = {w: n * weight[w] for w, n in tf.items() if w in weight}
                    inside = sum(v * v for v in vector.values())
                    longest = inside + sum(n * n for w, n in tf.items() if w not in weight)  # no word weighs less than 1
                    if inside < least * least * longest * (1 - 1e-9):
                        continue
                    for name, template in sought:
                        along = sum(v * template[w] for w, v in vector.items() if w in template)
                        if along >= least * math.sqrt(longest) * (1 - 1e-9):
                            at.append(i)
                            rows.append((name, along, inside, sorted((w, n) for w, n in tf.items() if w not in weight)))
            if rows:
                name, along, inside, rest = zip(*rows)
                rest = [[{"term": w, "tf": n} for w, n in r] for r in rest]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(name), pa.array(along), pa.array(inside),
                     pa.array(rest, other)], ["key", "license", "along", "inside", "others"])

    close = stored(texts.mapInArrow(
        compare, f"key {kind}, license string, along double, inside double, others array<struct<term:string,tf:bigint>>"
    ).withColumn("rest", F.xxhash64("others")))
    # Equal remainders of passages are weighed once, however many files hold them.
    idf = F.log((1 + total) / (1 + F.col("df"))) + 1
    outside = close.dropDuplicates(["rest"]).select("rest", F.inline("others")).join(frequency, "term").groupBy("rest").agg(
        F.sum((F.col("tf") * idf) ** 2).alias("outside"))
    compared = close.join(outside, "rest", "left").withColumn(
        "similarity", F.col("along") / F.sqrt(F.col("inside") + F.coalesce("outside", F.lit(0.0))))
    after = F.lit(0)
    for name, number in YIELDING.items():
        after = F.when(F.col("license") == name, number).otherwise(after)
    own = compared.where(F.col("similarity") >= least * (1 - 1e-9)).groupBy("key").agg(
        F.min(F.struct(after.alias("after"), (-F.col("similarity")).alias("less"), "license")).alias("first")).select(
        "key", "first.license", (-F.col("first.less")).alias("similarity"))

    placed = files.select(F.col(key).alias("key"), directories(F.col(path)).alias("above"),
                          F.coalesce(licence_file, F.lit(False)).alias("speaks")).join(own, "key", "left")
    spoken = placed.where("speaks and license is not null").groupBy(
        F.element_at("above", -1).alias("directory"), "license").count()
    spoken = spoken.groupBy("directory").agg(F.min_by("license", F.struct(-F.col("count"), "license")).alias("given"))
    # Each directory is looked up once, however many files it holds.
    folders = placed.select(F.element_at("above", -1).alias("folder"), "above").dropDuplicates(["folder"])
    nearest = folders.select("folder", F.posexplode("above").alias("depth", "directory")).join(spoken, "directory").groupBy(
        "folder").agg(F.max_by(F.struct("directory", "given"), "depth").alias("near"))
    joined = placed.withColumn("folder", F.element_at("above", -1)).join(nearest, "folder", "left")
    inherits = F.col("license").isNull() & F.col("near").isNotNull()
    return joined.select(
        F.col("key").alias(key), F.coalesce("license", "near.given").alias("license"), "similarity",
        inherits.alias("inherited"), F.when(inherits, F.col("near.directory")).otherwise(F.col("folder")).alias("directory"))
