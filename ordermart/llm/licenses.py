"""Licences of files: notices compared with templates, then inherited along paths.

Text that reads like a licence notice, in any file, is compared with known
notices by the cosine of their TF-IDF vectors: whole licence files and comment
blocks, their paragraphs, and single lines, as headers are wrapped over several
lines and short notices stand among other text. Term weights come from all
notices found. A file without a notice of its own takes the licence of the
nearest directory above it that holds a licence file. All of it is column
expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import materialize

_GPL_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License "
               "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
          "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
          "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
          "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
          "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
          "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD_2 = ("Copyright (c) All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
          "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
          "disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_3 = _BSD_2 + ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
                   "this software without specific prior written permission. ")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:")
_MIT_REST = (" The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE "
             "IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
             "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
             "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
             "OTHER DEALINGS IN THE SOFTWARE.")
# Usual notices, headers and titles, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with "
                   "this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, "
                   "Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_2 + _AS_IS),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", _BSD_3 + _AS_IS),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _GPL_HEADER.format("", 2)),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _GPL_HEADER.format("", 3)),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _GPL_HEADER.format("Affero ", 3)),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", _GPL_HEADER.format("Lesser ", 2.1)),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _GPL_HEADER.format("Lesser ", 3)),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", _MIT),
    ("MIT", "MIT License Copyright (c) " + _MIT + _MIT_REST),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}{form}") for name in dict(TEMPLATES)
              for form in (("", "-only", "-or-later") if "GPL" in name else ("",))]
# Text with one of these words is a notice to compare.
NOTICE = "(?i)\\b(licen[cs]e[ds]?|spdx|copyright|copyleft|redistribution|permission|source code)\\b"
LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
MIN_COSINE = 0.5
# How comment lines begin; where comment lines and others meet; and marks around comments of several lines.
_MARK = r"[ \t]*(?:#|//|--|;|%)"
_TURN = rf"(?md)^(?:({_MARK}[^\n]*\n)(?!{_MARK})|((?!{_MARK})[^\n]*\n)(?={_MARK}))"
_FENCE = "\u0001|/\\*|\\*/|<!--|-->|\"\"\""
_LINE_START = r"(?md)^[ \t]*(?:#+|//+|--+|;+|%+|\*+|dnl\b|rem\b)?[!: \t]*"


def _terms(text: Column) -> Column:
    """Distinct lower-case words and version numbers of a notice."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+"), 0))


def match_notices(notices: DataFrame, templates: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(notice, license, cosine): the most similar template of each distinct ``notice``.

    Notices below ``min_cosine`` to every template are left out; equal
    similarities go to the first identifier in order.
    """
    spark = notices.sparkSession
    numbered = [(i, *t) for i, t in enumerate(templates or TEMPLATES)]
    known = spark.createDataFrame(numbered, "template int, license string, body string") \
        .select("template", "license", F.explode(_terms(F.col("body"))).alias("term"))
    # Notices may be whole files, so their terms carry a digest instead.
    distinct = notices.groupBy("notice").agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", F.md5("notice"))
    words = materialize(distinct.select("digest", "copies", F.explode(_terms(F.col("notice"))).alias("term")), "terms")
    # A term is the rarer the fewer templates share it; how often notices use it damps that.
    n_templates, n_notices = len(templates or TEMPLATES), F.log1p("uses")
    weight = known.groupBy("term").agg(F.count(F.lit(1)).alias("df")).join(
        words.groupBy("term").agg(F.sum("copies").alias("uses")), "term", "full").select(
        "term", (1 + F.log((1 + n_templates) / (1 + F.coalesce("df", F.lit(0))))
                 + 1 / (1 + F.coalesce(n_notices, F.lit(0.0)))).alias("idf"))
    of_template = known.join(weight, "term").select("template", "license", "term", "idf")
    template_length = of_template.groupBy("template").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("template_length"))
    weighted = words.join(weight, "term")
    length = weighted.groupBy("digest").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("length"))
    dots = weighted.join(of_template.select("template", "license", "term"), "term").groupBy("digest", "template", "license").agg(F.sum(F.col("idf") ** 2).alias("dot"))
    cosine = dots.join(length, "digest").join(template_length, "template") \
        .select("digest", "license", (F.col("dot") / F.col("length") / F.col("template_length")).alias("cosine"))
    best = cosine.where(F.col("cosine") >= min_cosine).groupBy("digest").agg(
        F.min(F.struct((-F.col("cosine")).alias("less"), F.col("license"))).alias("best"))
    return distinct.join(best, "digest").select("notice", F.col("best.license").alias("license"), (-F.col("best.less")).alias("cosine"))


def _notices(files: DataFrame) -> DataFrame:
    """(path, file, part, notice): licence files and comment blocks as a whole (part 0), their paragraphs and lines (part 1)."""
    name = F.regexp_extract("path", "([^/]*)$", 1)
    blocks = F.when(name.rlike(LICENCE_FILE), F.array("text")).otherwise(
        F.split(F.regexp_replace("text", _TURN, "$1$2\u0001"), _FENCE))
    bare = files.select("path", "file", F.explode(blocks).alias("block")).where(F.col("block").rlike(NOTICE)) \
        .select("path", "file", F.regexp_replace("block", _LINE_START, "").alias("block"))
    pieces = F.concat(F.array(F.struct(F.lit(0).alias("part"), F.col("block").alias("notice"))), F.transform(
        F.concat(F.split("block", "\n\\s*\n"), F.split("block", "\n")), lambda x: F.struct(F.lit(1).alias("part"), x.alias("notice"))))
    return bare.select("path", "file", F.explode(pieces).alias("piece")).where(F.col("piece.notice").rlike(NOTICE)) \
        .select("path", "file", "piece.part", F.trim(F.regexp_replace("piece.notice", "\\s+", " ")).alias("notice")).distinct()


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per file its ``license``, how it was found (``via``) and the cosine of the notice.

    ``files`` has path and text. via is ``notice`` for a file with a notice of
    its own (a licence file or comment block that matches as a whole comes first,
    then the most similar paragraph or line), ``directory`` for one
    that inherits, and null, like the licence, where neither applies. Null
    texts have no notice, null paths inherit nothing. Equal paths are separate
    rows with the same directories above them.
    """
    rows = files.select("path", F.xxhash64("path", "text").alias("file"), "text")
    # Most texts hold no notice at all and are not split.
    lines = materialize(_notices(rows.where(F.col("text").rlike(NOTICE))), "notices")
    matched = lines.join(match_notices(lines, templates, min_cosine), "notice")
    own = materialize(matched.groupBy("file").agg(F.min(F.struct("part", (-F.col("cosine")).alias("less"), F.col("license"), F.col("path"))).alias("b"))
                      .select("file", "b.path", "b.license", (-F.col("b.less")).alias("cosine")), "own")
    name, folder = F.regexp_extract("path", "([^/]*)$", 1), F.regexp_extract("path", "^(.*/)?[^/]*$", 1)
    folders = own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min(F.struct((-F.col("cosine")).alias("less"), F.col("license"))).alias("b")).select("folder", F.col("b.license").alias("inherited"))
    # Each distinct directory looks once at all directories above it, itself included.
    below = rows.where("path is not null").select(folder.alias("below")).distinct()
    parts = F.split("below", "/")
    above = below.select("below", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda depth: F.struct(depth.alias("depth"), F.when(depth == 0, "").otherwise(
            F.concat(F.array_join(F.slice(F.split(F.col("below"), "/"), 1, depth), "/"), F.lit("/"))).alias("folder")))).alias("up")) \
        .select("below", "up.depth", "up.folder")
    nearest = above.join(folders, "folder").groupBy("below").agg(F.max_by("inherited", "depth").alias("inherited"))
    found = rows.select("path", "file", folder.alias("below")).join(own.drop("path"), "file", "left").join(nearest, "below", "left")
    return found.select(
        "path", F.coalesce("license", "inherited").alias("license"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("via"), "cosine")
