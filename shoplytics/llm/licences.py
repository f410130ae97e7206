"""Licence scan by canonical digest.

Texts that differ only in case, punctuation, line breaks, copyright statements or equivalent
spellings have the same canonical form. Its digest is looked up among those of known licences
with a hash join, for whole documents and for each of their lines, where notices stand.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings taken as equal, as in the matching guidelines for licence texts. Spaces and
# hyphens do not count, so "sub-license" and "sublicense" are equal already.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "organisation": "organization",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "copyrightowner": "copyrightholder",
}
# A copyright statement names a year, a holder or (c). "Copyright notice" and the like are licence
# text. It ends with its line, or where a licence begins on the same line.
_LEGAL_TERMS = (
    r"(?:notices?|holders?|owners?|laws?|licen[cs]es?|statements?|interests?|protection|treaty|infringement|"
    r"disclaimers?|act|status|permissions?|rights?|and|or|in|is|of|to|as|may|will|shall)\b"
)
_COPYRIGHT = (
    r"^\W*(?:(?i:all rights reserved)\W*$|(?:"
    r"(?i:copyright)(?:\W*(?i:\(c\)|\d{4}\b)|\W*©|\s*[<\[{]|(?:\W+(?i:by))?\W+(?!(?i:" + _LEGAL_TERMS + r"))\p{Lu})"
    r"|©|(?i:\(c\))\W*(?:(?i:copyright)\W*)?\d{4}\b).*?"
    r"(?:$|(?=\b(?i:permission is hereby|permission to use|redistribution and use|licensed under|released under))))"
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(licence: str, title: str, text: str) -> list[tuple[str, str]]:
    """The text with its conditions numbered or not, each with and without its title."""
    forms = (text, re.sub(r"(?m)^\d\. ", "", text))
    return [(licence, start + form) for form in forms for start in ("", f"{title}\n\n")]


def _stored_texts() -> list[tuple[str, str]]:
    """The texts in ``licence_texts``, whole and without the advice that follows their terms."""
    found = []
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        if file.name.endswith(".txt"):
            licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            found += [(licence, text), (licence, terms), (licence, terms + end)]
    return found


# Licence identifiers with full texts and usual one-line notices. Add others by argument.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", f"MIT License\n\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", f"ISC License\n\n{_ISC}"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_bsd("BSD-2-Clause", "BSD 2-Clause License", _BSD_START + _BSD_END),
    *_bsd("BSD-3-Clause", "BSD 3-Clause License", _BSD_START + _BSD_NAMES + _BSD_END),
    *_stored_texts(),
)


def _letters(text: Column) -> Column:
    """A line without copyright statement, case, spaces and punctuation."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT, "")), r"[^\p{L}\p{N}]+", "")


def _digest(letters: Column) -> Column:
    for variant, spelling in SPELLINGS.items():
        letters = F.replace(letters, F.lit(variant), F.lit(spelling))
    return F.sha2(letters.cast("binary"), 256)


def known_digests(spark: SparkSession, known=KNOWN) -> DataFrame:
    """``(licence, digest)`` of ``known`` pairs of identifier and text."""
    texts = spark.createDataFrame(list(known), "licence string, text string")
    return texts.select("licence", _digest(F.array_join(F.transform(F.split("text", "\n"), _letters), "")).alias("digest")).distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up ``docs(doc_id, text)`` in ``known(licence, digest)``.

    Returns one row per input row: ``doc_id``; ``text_licence``, the licence that the whole text
    is, else null; ``notices``, the sorted licences that single lines name or contain; and
    ``text_digest``, the whole text's digest, to find further licences by their frequency. It
    is null, like ``text_licence``, for texts without letters or digits. Rows that share a
    ``doc_id`` share their notices.
    """
    lines = docs.select("doc_id", F.transform(F.split("text", "\n"), _letters).alias("lines"))
    whole = F.array_join("lines", "")
    texts = lines.select("doc_id", F.when(whole != "", _digest(whole)).alias("text_digest"))
    notices = (
        lines.select("doc_id", F.explode("lines").alias("line"))
        .where("line <> ''")
        .select("doc_id", _digest(F.col("line")).alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    )
    named = known.groupBy(F.col("digest").alias("text_digest")).agg(F.min("licence").alias("text_licence"))
    return (
        texts.join(named, "text_digest", "left")
        .join(notices, "doc_id", "left")
        .select("doc_id", "text_licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), "text_digest")
    )
