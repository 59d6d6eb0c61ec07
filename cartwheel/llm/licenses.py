"""Recognising licences by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, spelling and in
who holds the copyright.  All of that is normalised away; what remains is
hashed and joined to the digests of known texts.  Only whole texts are
compared: the entire document, a paragraph or line that stands by itself, as
notices do, or a run of paragraphs, as in a file that begins with its licence.
In source files a paragraph also ends where a comment does.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import read_documents

# Spellings that mean the same, and the one that stands for both.
SPELLINGS = {"&copy;": "©", "licence": "license", "sublicence": "sublicense", "&": " and ", "https://": "http://", "non-commercial": "noncommercial"}

# Lines that name a holder.  Wrapped licence text may begin a line with the same
# words, or with (c) as the third point of a list; what follows tells them apart.
HOLDER_LINE = (
    r"(?m)^[^\p{L}\n©]*(?:©|(?:all )?rights reserved"
    r"|\(c\)(?!\s+(?:the licenses|under patent|you must|representations))"
    r"|(?:portions )?copyright:?[\x20\t]++(?!(?:and|are|disclaimers?|doctrines?|holders?|if|interests?|laws?|licenses?|notices?|of|on"
    r"|or|owners?|ownership|permissions?|resulting|statements?|the software|the library|treaty)\b)\S).*$"
)
# The last line of a comment: one that begins with a mark before one that doesn't, or
# one that closes a block.
LINE_MARK = r"[\x20\t]*+(?:#|//|--|;|%)"
COMMENT_END = rf"""(?m)^({LINE_MARK}[^\n]*+|[^\n]*(?:\*/|\"{{3}}|'{{3}})[\x20\t]*+)\n(?!{LINE_MARK})"""
# Names inside the terms, between the words that enclose them, and all addresses
# of the Free Software Foundation.
INNER_NAMES = [
    (r"(provided\s+by)\s[\p{L}\p{N}\s]{1,200}?\s(as\s+is)\b", "$1 $2"),
    (r"(in\s+no\s+event\s+shall)\s[\p{L}\p{N}\s]{1,200}?\s(be\s+liable)\b", "$1 $2"),
    (r"(neither\s+the\s+name)s?\s+of\s[\p{L}\p{N}\s]{1,200}?\s(nor\s+the\s+names\s+of)\b", "$1 $2"),
    (r"\b(?:59\s+temple\s+pl|51\s+franklin\s+st|675\s+mass\s+ave)[\p{L}\p{N}\s]{1,80}?\b\d{5}(?:\s+\d{4})?+(?:\s+usa\b)?+", " "),
]

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""


def shipped_texts() -> list[tuple[str, str]]:
    """Full texts and standard notices of common licences, from the file beside this one."""
    lines = files(__package__).joinpath("licenses.jsonl").read_text(encoding="utf-8").splitlines()
    return [(entry["license"], entry["text"]) for entry in map(json.loads, lines)]


# Licences that source files name in an SPDX line.
SPDX_NAMES = [
    "0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "EPL-2.0", "EUPL-1.2",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MIT-0", "MPL-2.0", "MS-PL", "PSF-2.0", "Unlicense", "WTFPL", "Zlib",
]
CREATIVE_COMMONS = [f"{terms} {version}" for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")]


def short_notices() -> list[tuple[str, str]]:
    """SPDX lines, and the usual notice of each Creative Commons licence."""
    commons = [(f"CC-{name.replace(' ', '-')}", name) for name in CREATIVE_COMMONS]
    endings = lambda name: ("", "-only", "-or-later") if "GPL" in name else ("",)
    spdx = [(name, name + ending) for name in SPDX_NAMES for ending in endings(name)] + [(name, name) for name, _ in commons]
    verbs = ("Licensed under", "This work is licensed under")
    return [(name, f"SPDX-License-Identifier: {written}") for name, written in spdx] + [
        (name, f"{verb} CC {short}.") for name, short in commons for verb in verbs
    ]


# Licence names (SPDX) and their texts or usual notices.
KNOWN_TEXTS = [
    ("MIT", MIT_TEXT),
    ("MIT", "MIT License\n" + MIT_TEXT),
    ("MIT", "The MIT License\n" + MIT_TEXT),
    ("MIT", "The MIT License (MIT)\n" + MIT_TEXT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC_TEXT),
    ("ISC", "ISC License\n" + ISC_TEXT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *short_notices(),
    *shipped_texts(),
]


def canonical_lines(text: Column) -> Column:
    """The text in lower case with one spelling, without holders and
    punctuation; line breaks stay."""
    lower = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COMMENT_END, "$1\n\n")
    spelled = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS.items(), lower)
    words = F.regexp_replace(F.regexp_replace(spelled, HOLDER_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    return reduce(lambda t, pair: F.regexp_replace(t, *pair), INNER_NAMES, words)


def digest(canonical: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical, r"\s+", " ")), 256)


def paragraph_digests(canonical: Column) -> Column:
    """Digests of the paragraphs that have words, in order."""
    paragraphs = F.filter(F.split(canonical, r"\n\s*\n"), lambda t: F.trim(t, F.lit(" \n")) != "")
    return F.transform(paragraphs, digest)


def known_parts(known: DataFrame) -> DataFrame:
    """What is looked up of each known text: its digest as a whole, and those of
    its paragraphs with their ``place`` among ``parts``."""
    texts = known.select("license", canonical_lines(F.col("text")).alias("canonical"))
    texts = texts.select("license", digest(F.col("canonical")).alias("known"), paragraph_digests(F.col("canonical")).alias("list"))
    whole = texts.select("license", "known", F.col("known").alias("digest"), F.lit(0).alias("place"), F.lit(1).alias("parts"))
    several = texts.where(F.size("list") > 1)
    return whole.union(
        several.select("license", "known", F.posexplode("list").alias("place", "digest"), F.size("list").alias("parts"))
        .select(whole.columns)
    ).distinct()


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """The licences found in documents: ``doc_id``, ``license``, ``whole_text``.

    ``whole_text`` tells whether the entire document is the licence.  A row per
    document and licence; documents without one, null and empty texts have none.
    Rows that share a ``doc_id`` count as one document, but a run of paragraphs
    has to stand in one of them.
    """
    table = docs.sparkSession.createDataFrame(known, "license string, text string")
    # As many rows as the known texts have paragraphs.
    parts = F.broadcast(known_parts(table))
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("canonical"))
    # Only paragraphs have a place in the document.
    part = lambda found, at, whole: F.struct(found.alias("digest"), at.cast("int").alias("at"), F.lit(whole).alias("whole"))
    alone = F.lit(-1)
    pieces = F.concat(
        F.array(part(digest(F.col("canonical")), alone, True)),
        F.transform(paragraph_digests(F.col("canonical")), lambda d, i: part(d, i, False)),
        F.transform(F.split("canonical", r"\n"), lambda t: part(digest(t), alone, False)),
    )
    found = lines.select("doc_id", F.xxhash64("canonical").alias("row"), F.inline(pieces)).join(parts, "digest")
    # A run is complete if each paragraph of the known text follows the one before it.
    runs = (
        found.where("parts = 1 or at >= 0")
        .groupBy("doc_id", "row", "license", "known", "parts", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.size(F.collect_set("place")).alias("held"), F.max("whole").alias("whole"))
        .where("held = parts")
    )
    return runs.groupBy("doc_id", "license").agg(F.max("whole").alias("whole_text"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in all documents."""
    return find_licenses(read_documents(spark, data_dir))
