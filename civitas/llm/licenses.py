"""Licences of files, from their headers and licence files, or from the nearest folder above.

Passages of a file (its lines, its paragraphs, and a licence file as a whole) are
compared with known licence texts and notices by the cosine of their TF-IDF
weights.  A word counts once a passage, and weighs the more the fewer files have
it; the weights come from all files.  Where a licence file states a licence, it
holds for its folder and everything below, unless a file states its own or a
nearer folder has another.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence, a word without which a passage can't mean it (if there is one), and the words of its text or a usual notice.
TEMPLATES = (
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("Apache-2.0", "apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "mit", "MIT License"),
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "mit", "SPDX-License-Identifier: MIT"),
    ("MIT", None, """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions:"""),
    ("MIT", "sublicense", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
        BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD", "bsd", "Licensed under the BSD License"),
    ("BSD", "bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", None, """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met:"""),
    ("BSD", "redistributions", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
        in the documentation and/or other materials provided with the distribution."""),
    ("ISC", None, """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies."""),
    ("GPL", "gnu", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "gnu", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL", "gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL", "gnu", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("MPL-2.0", "mozilla", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "mpl", "SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY-4.0", "attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "cc", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "noncommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "nc", "Licensed under CC BY-NC 4.0."),
)
LEAST_COSINE = 0.6
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def template_words(text: str) -> frozenset[str]:
    return frozenset(re.findall(r"[^\W_]+", text.lower()))


def word_weights(files: DataFrame, vocabulary: Sequence[str]) -> tuple[dict[str, float], float]:
    """The inverse document frequency of each word of the vocabulary, and the weight of all others.

    Those count as if about the square root of the number of files had them."""
    # The empty word stands for the file itself.
    found = files.select(F.explode(F.array_append(F.array_intersect(_words(F.coalesce("text", F.lit(""))), F.lit(list(vocabulary))), "")).alias("word"))
    counts = dict(map(tuple, found.groupBy("word").count().collect()))
    total = counts.get("", 0)
    return {w: 1 + math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}, 1 + math.log(1 + total) / 2


def telling_words(templates: Sequence[frozenset[str]], weights: dict[str, float], least: float) -> list[str]:
    """Words of which a passage must have one for its cosine with any template to reach ``least``.

    The cosine is at most the length of the template's unit vector over the words
    that the passage has too.  So the rarest words are taken until what is left of
    every template is too short."""
    telling: set[str] = set()
    for words in templates:
        whole = left = sum(weights[w] ** 2 for w in words)
        for word in sorted(words, key=lambda w: (-weights[w], w)):
            if left < 0.999 * least ** 2 * whole:
                break
            telling.add(word)
            left -= weights[word] ** 2
    return sorted(telling)


def _passages(text: Column, path: Column) -> Column:
    """Lines, paragraphs of several lines, and the whole text of a licence file.

    A line without letters and digits ends a paragraph, also if it has comment marks."""
    paragraphs = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*(?=\n)"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.concat(F.split(text, "\n"), paragraphs, whole)


def notices(files: DataFrame, templates=TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``(path, licence, cosine)`` of the files with a notice: the closest licence of any of their passages.

    Passages are compared in the row that holds them, so nothing of a text is shuffled."""
    known = [(licence, needed or "", template_words(text)) for licence, needed, text in templates]
    weights, other = word_weights(files, sorted(frozenset().union(*(words for _, _, words in known))))
    squares = {w: weight ** 2 for w, weight in weights.items()}
    telling = telling_words([words for _, _, words in known], weights, least)
    vocabulary = F.lit(list(squares))
    square_of = F.create_map(*(F.lit(side) for pair in squares.items() for side in pair))
    sides = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(needed).alias("needed"), F.lit(sorted(words)).alias("words"),
                               F.lit(math.sqrt(sum(squares[w] for w in words))).alias("length")) for licence, needed, words in known))

    def sum_of_squares(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, word: total + square_of[word])

    # Each step unfolds an array, which Spark doesn't work out again for the filter after it.
    words = F.explode(F.transform(_passages(F.coalesce("text", F.lit("")), F.col("path")), _words)).alias("words")
    passages = files.select("path", words).where(F.arrays_overlap("words", F.lit(telling)))
    shared = F.array_intersect("words", vocabulary)
    passages = passages.select("path", F.explode(F.array(F.struct(shared.alias("shared"), F.size("words").alias("all")))).alias("p"))
    length = F.sqrt(sum_of_squares(F.col("p.shared")) + (F.col("p.all") - F.size("p.shared")) * other ** 2)
    passages = passages.select("path", "p.shared", F.explode(F.array(length)).alias("length"))
    meant = F.filter(sides, lambda t: (t["needed"] == "") | F.array_contains("shared", t["needed"]))
    cosines = F.transform(meant, lambda t: F.struct(
        (sum_of_squares(F.array_intersect("shared", t["words"])) / (F.col("length") * t["length"])).alias("cosine"), t["licence"].alias("licence")))
    hits = passages.select("path", F.explode(F.filter(cosines, lambda c: c["cosine"] >= least)).alias("hit"))
    return hits.groupBy("path").agg(F.max("hit").alias("best")).select("path", "best.licence", "best.cosine")


def file_licences(files: DataFrame) -> DataFrame:
    """``(path, licence, cosine, stated_in)`` of every file with a path; the last three are NULL where no licence holds.

    ``files`` has rows of ``(path, text)``, with ``/`` between folders.  A path
    that repeats counts once, with the closest notice of its rows.
    """
    stated = notices(files.where("path IS NOT NULL"))
    paths = files.select("path").where("path IS NOT NULL").distinct()
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    of_folders = (stated.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder"))
                  .agg(F.max(F.struct("cosine", "licence", "path")).alias("inherited")))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))
    nearest = (paths.select("path", F.explode(above).alias("a")).select("path", "a.depth", "a.folder")
               .join(of_folders, "folder").groupBy("path").agg(F.max_by("inherited", "depth").alias("inherited")))
    joined = paths.join(stated, "path", "left").join(nearest, "path", "left")
    own = F.col("licence").isNotNull()
    return joined.select("path", F.coalesce("licence", "inherited.licence").alias("licence"), F.coalesce("cosine", "inherited.cosine").alias("cosine"),
                         F.when(own, F.col("path")).otherwise(F.col("inherited.path")).alias("stated_in"))
