"""Recognise licence texts by the digest of their canonical form."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence notices and short licence texts by SPDX identifier; ``licence_texts`` has longer ones,
#: wordings of one licence numbered behind an underscore.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    *((x.name.removesuffix(".txt").partition("_")[0], x.read_text("utf-8")) for x in files("reelflow.llm").joinpath("licence_texts").iterdir() if x.name.endswith(".txt")),
]

#: Lines that name a year or sign after "copyright", and marks of list entries.
COPYRIGHT = r"(?m)^[^\w\n]*(?:copyright[^\w\n]*(?:©|c\b|\d{4}|year\b|yyyy\b)|copyright[^\w\n]*©|(?:c\b|©)[^\w\n]*(?:19|20)\d\d).*$"
LIST_MARK = r"(?m)^[ \t(]*(?:\d{1,2}|[a-z])[.)][ \t]"
#: Canonical lines that may stand above a licence: titles and holders.
HEADING = r"^(?:copyright .*|all rights reserved|(?:the )?(?:software )?license|(?:the )?(?:(?:mit|x11|expat|isc|zlib|unlicense|(?:new |modified |simplified |revised )?(?:[023] clause )?bsd(?: [023] clause)?) ?)+(?:software )?license(?: (?:mit|expat|x11|isc|bsd|zlib|[023] clause))*)$"
#: Where licences name their holder in a sentence: the name doesn't count.
HOLDER = r"(neither the name|software is provided by|in no event shall) .{1,150}? (may be used|as is|be liable)"

#: Spellings that count as equal, in canonical form: from, to.
SPELLINGS = [("licence", "license"), ("licencing", "licensing"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("merchantibility", "merchantability"), ("https ", "http ")]


def canonical_lines(text: Column) -> Column:
    """The lines of a text with case, punctuation, spacing and spelling normalised.

    Lines without letters or digits, copyright lines, and titles at the top are left out.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, ""), LIST_MARK, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    plain = reduce(lambda x, pair: F.replace(x, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, plain)
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda x: F.trim(x)), lambda x: x != "")
    top = F.aggregate(lines, F.lit(0), lambda n, x: F.when((n >= 0) & x.rlike(HEADING), n + 1).when(n >= 0, -n - 1).otherwise(n))
    return F.slice(lines, F.when(top < 0, -top).otherwise(top + 1), F.greatest(F.size(lines), F.lit(0)))


def _digest(text: Column) -> Column:
    return F.sha2(F.regexp_replace(text, HOLDER, "$1 $2"), 256)


def licence_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """(digest, licence) of the canonical form of each known text."""
    texts = spark.createDataFrame(known, "licence string, text string")
    return texts.select(_digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest"), "licence").distinct()


def find_licences(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Known licences that a document consists of or states on a line of its own.

    A document's whole text and each of its lines are brought to canonical form and looked
    up by digest. Returns one row per document and licence found: doc_id, licence,
    whole_text (the text is the licence and nothing else) and n_lines (lines that are the
    licence). Documents without a known licence, with null or with empty texts have no row.
    Rows that repeat an id are counted together. Other columns are ignored.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("text"))
    units = F.concat(F.array(whole), F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text"))))
    units = lines.where(F.size("lines") > 0).select("doc_id", F.explode(units).alias("unit"))
    units = units.select("doc_id", "unit.whole", _digest(F.col("unit.text")).alias("digest"))
    found = units.join(digests, "digest").groupBy("doc_id", "licence")
    return found.agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
