"""Recognising licence notices and texts by their canonical wording.

Native DataFrame operations only: each line of a document, and the document as a whole, is normalised
and hashed, and the digests are joined with those of known licences.  Full licence texts are also searched
for inside documents, because their line breaks and what stands around them vary.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.llm.common import broadcast_if_small

# Names under which notices cite each licence, by SPDX identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
            "This file is licensed under", "This project is licensed under", "This software is released under"]
# Full texts, besides those in TEXT_FOLDER, which hold the terms without title, preamble and appendix.
TEXTS = {
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
           "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
           "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
           "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
           "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
           "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
           "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
           "conditions: The above copyright notice and this permission notice shall be included in all copies or "
           "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
           "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
           "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
           "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
           "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
}
TEXT_FOLDER = Path(__file__).with_name("license_texts")
TEXT_WORDS = 40  # wordings of at least so many words are texts, shorter ones notices
# Spellings that count as equal, each with the one that stands for both.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "merchantibility": "merchantability",
             "organisation": "organization", "favour": "favor", "programme": "program", "whilst": "while",
             "non commercial": "noncommercial", "non infringement": "noninfringement", "share alike": "sharealike"}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}©\n]*(copyright|©|\(c\)).*$"


def canonical(text: Column) -> Column:
    """``text`` in lower case without copyright lines and punctuation, with one spelling per word."""
    return wording(F.regexp_replace(text, COPYRIGHT_LINE, ""))


def wording(text: Column) -> Column:
    """``text`` in lower case without punctuation, with one spelling per word."""
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    padded = F.concat(F.lit(" "), F.lower(plain), F.lit(" "))
    for spelling, standard in SPELLINGS.items():
        padded = F.replace(padded, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.trim(padded)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the built-in notices and licence texts."""
    notices = [(key, f"{opening}{article}{name}") for key, names in NAMES.items() for name in names
               for opening in OPENINGS for article in (" ", " the ")]
    texts = list(TEXTS.items()) + [(file.stem, file.read_text("utf-8")) for file in sorted(TEXT_FOLDER.glob("*.txt"))]
    # the conditions of BSD licences are often listed without numbers
    texts += [(key, re.sub(r"(?m)^\d\. ", "", text)) for key, text in texts if key.startswith("BSD")]
    return spark.createDataFrame(notices + texts, "license_id string, text string")


def _letters(text: Column) -> Column:
    return F.length(F.replace(text, F.lit(" "), F.lit("")))


def _texts_inside(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``license_id`` of every place in ``docs`` where one of ``texts`` begins."""
    padded = docs.select("doc_id", "text", F.concat(F.lit(" "), wording(F.col("text")), F.lit(" ")).alias("_words"))
    found = padded.join(F.broadcast(texts), F.contains("_words", F.concat(F.lit(" "), "_known", F.lit(" "))))
    # line breaks are lost in the wording, so the line is found by the number of letters before the place
    between = F.split("_words", F.concat(F.lit("(?<= )"), "_known", F.lit("(?= )")), F.lit(-1))
    before = F.transform(F.sequence(F.lit(1), F.size("_between") - 1), lambda n: (n - 1) * _letters(F.col("_known"))
                         + _letters(F.array_join(F.slice("_between", 1, n), "")))
    places = found.withColumn("_between", between).select(
        "doc_id", "license_id", F.transform(F.split("text", "\n"), lambda x: _letters(wording(x))).alias("_sizes"),
        F.explode(before).alias("_before"))
    start = F.aggregate("_sizes", F.struct(F.lit(0).alias("sum"), F.lit(0).alias("line")), lambda so_far, size: F.struct(
        (so_far["sum"] + size).alias("sum"),
        (so_far["line"] + (so_far["sum"] + size <= F.col("_before")).cast("int")).alias("line")), lambda end: end["line"])
    return places.select("doc_id", start.alias("line"), "license_id")


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per place that holds a known licence: ``doc_id``, ``line``, ``license_id``.

    A notice is found where it is the whole wording of a line, and a text of at least ``TEXT_WORDS`` words
    wherever it begins, over any number of lines.  ``line`` counts from 0; -1 stands for a document that is
    the licence as a whole.  Null texts and those without letters match nothing, null ids stay null, repeated
    rows are reported as often as they occur, and other columns are ignored.  If two licences share a
    canonical text, both are reported.
    """
    digest = lambda text: F.sha2(canonical(text), 256)
    is_text = F.size(F.split("_known", " ")) >= TEXT_WORDS
    worded = licenses.select("license_id", "text", wording(F.col("text")).alias("_known"))
    known = worded.where(F.length(canonical(F.col("text"))) > 0).select(
        "license_id", digest(F.col("text")).alias("_digest"), is_text.alias("_is_text")).distinct()
    places = docs.select(F.col(id_col).alias("doc_id"),
                         F.posexplode(F.concat(F.array(F.col(text_col)), F.split(F.col(text_col), "\n"))).alias("at", "part"))
    hashed = places.select("doc_id", (F.col("at") - 1).alias("line"), digest(F.col("part")).alias("_digest"))
    whole = hashed.join(broadcast_if_small(known), "_digest").where("line < 0 OR NOT _is_text")
    inside = _texts_inside(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                           worded.where(is_text).select("license_id", "_known").distinct())
    return whole.select("doc_id", "line", "license_id").unionByName(inside)
