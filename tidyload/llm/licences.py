"""Find the licence of every file of a source tree.

Notices in a file, and licence files as a whole, are compared with short templates by the
cosine of their TF-IDF vectors. A notice is looked for in windows of words around each word that
marks one, as wide as the templates are, whatever else its line holds and wherever its lines end. The vectors stay sparse: a notice's words are joined
with the templates' words, so only shared words are multiplied. A file without a
notice of its own inherits from the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.llm.common import written
from tidyload.operators.joins import join_small

# Usual notices of common licences, by SPDX name.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD License."),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work, CC0 1.0."),
    ("Proprietary", "All rights reserved."),
]
SPDX_NAMES = ["AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES]
# A licence that holds all of another's text and more, by that other's name; it counts if its own part is there too.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
SURE_COSINE = 0.9
# A file is searched when it holds one of these, around the words that match ``MARKING``.
MARKERS = ["licens", "licenc", "copyright", "reserved", "hereby", "redistribution", "commons"]
MARKING = r"^(licen[sc]|copyright|reserved$|hereby$|redistribution$|commons$)"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)(\.[a-z]+)?$"
LEAST_COSINE = 0.6


def _words(text: Column) -> Column:
    """Lower-cased words and numbers, `2.0` being one."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:\.\p{N}+)?)"), 1)


def _marked(text: Column) -> Column:
    low = F.lower(text)
    found = low.contains(MARKERS[0])
    for marker in MARKERS[1:]:
        found = found | low.contains(marker)
    return found


def _windows(words: str, extents: list[tuple[int, int]]) -> Column:
    """The words around each marking word of the array column ``words``, once for each of ``extents``: numbers of words before and after."""
    marks = F.filter(F.transform(words, lambda w, i: F.when(w.rlike(MARKING), i)), lambda i: i.isNotNull())
    sizes = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(a).alias("after")) for b, a in extents])

    def cut(i: Column) -> Column:
        first = lambda e: F.greatest(i - e["before"], F.lit(0))
        return F.transform(sizes, lambda e: F.array_join(F.slice(words, first(e) + 1, i + e["after"] - first(e) + 1), " "))

    return F.array_distinct(F.flatten(F.transform(marks, cut)))


def _weights(units: DataFrame, idf: DataFrame, unseen: float) -> DataFrame:
    """``unit, word, weight`` with vectors of length 1, from rows of ``unit, text``. ``idf`` is a few hundred words."""
    counts = units.select("unit", F.explode(_words(F.col("text"))).alias("word")).groupBy("unit", "word").count()
    weighed = counts.join(F.broadcast(idf), "word", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(unseen)))
    norms = weighed.groupBy("unit").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, "unit").select("unit", "word", (F.col("weight") / F.col("norm")).alias("weight"))


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, path, licence, score, origin`` for every row of ``doc_id, path, text``.

    ``origin`` is ``notice`` for a notice in the file itself, ``inherited`` for the licence file of the nearest
    directory at or above it, or NULL if neither is there; licence and score are then NULL too. The best match of at least
    ``LEAST_COSINE`` counts, among equal ones that of the first name; a licence that extends another (``EXTENDED``) is told from
    it by the part that it adds. NULL and empty texts have no
    notice; a file without a path inherits nothing. Rows that repeat a path share its best notice. Other columns
    are left out.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "unit int, licence string, text string")
    places = known.select(F.posexplode(_words(F.col("text"))), F.size(_words(F.col("text"))).alias("n")).filter(F.col("col").rlike(MARKING))
    extents = sorted({(r["pos"], r["n"] - r["pos"] - 1) for r in places.collect()})
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text"))
    none = F.array().cast("array<string>")
    found = files.select("doc_id", "path", "text", F.when(_marked(F.col("text")), _words(F.col("text"))).alias("words"))
    scanned = found.select("doc_id", "path", F.concat(F.coalesce(_windows("words", extents), none), F.coalesce(whole, none)).alias("notices"))
    scanned = written(scanned, "licence-notices")

    seen = known.select("unit", F.explode(_words(F.col("text"))).alias("word")).distinct()
    idf = seen.groupBy("word").agg((F.log((F.lit(len(templates)) + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    unseen = spark.range(1).select((F.log(F.lit(len(templates) + 1.0)) + 1)).first()[0]
    model = _weights(known, idf, unseen).join(known.select("unit", "licence"), "unit")
    model = model.select(F.col("unit").alias("template"), "licence", "word", F.col("weight").alias("by"))

    # Equal notices are compared once, whatever files hold them.
    held = scanned.select("path", F.explode("notices").alias("text")).filter("path is not null and text is not null")
    held = held.select("path", F.xxhash64("text").alias("unit"), "text")
    units = held.select("unit", "text").distinct()
    scores = (
        _weights(units, idf, unseen).join(F.broadcast(model), "word").groupBy("unit", "template", "licence")
        .agg(F.round(F.sum(F.col("weight") * F.col("by")), 6).alias("score")).filter(F.col("score") >= LEAST_COSINE)
    )
    matched = join_small(held.select("path", "unit"), written(scores.select("unit", "licence", "score"), "licence-scores"), ["unit"], "inner")
    sure = F.collect_set(F.when(F.col("score") >= SURE_COSINE, F.col("licence"))).alias("sure")  # at most all names
    best = matched.groupBy("path").agg(F.min(F.struct((-F.col("score")).alias("less"), "licence")).alias("best"), sure)
    licence = F.col("best.licence")
    for name, longer in EXTENDED.items():
        licence = F.when((F.col("best.licence") == name) & F.array_contains("sure", longer), longer).otherwise(licence)
    notices = written(best.select("path", licence.alias("own"), (-F.col("best.less")).alias("own_score")), "licence-matches")

    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    holders = notices.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("own_score")).alias("less"), "own")).alias("held")
    )
    holders = written(holders.select("above", "held"), "licence-folders")
    folders = scanned.filter("path is not null").select(folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    upwards = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (
        folders.select("folder", F.inline(upwards)).join(holders, "above").groupBy("folder").agg(F.max_by("held", "depth").alias("held"))
    )
    nearest = written(nearest, "licence-inherited")
    own = F.col("own").isNotNull()
    return (
        scanned.select("doc_id", "path", folder(F.col("path")).alias("folder")).join(notices, "path", "left").join(nearest, "folder", "left")
        .select(
            "doc_id", "path", F.coalesce("own", "held.own").alias("licence"), F.coalesce("own_score", -F.col("held.less")).alias("score"),
            F.when(own, F.lit("notice")).when(F.col("held").isNotNull(), F.lit("inherited")).alias("origin"),
        )
    )
