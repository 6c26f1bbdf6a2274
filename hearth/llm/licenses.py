"""Finding texts and lines that are known licences, whatever their spelling and punctuation."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: SPDX name and the names by which notices call each licence.
NAMES = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache, Version 2.0", "Apache 2.0", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public, version 2", "GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public, version 3", "GNU GPL v3", "GPL-3.0"),
    "LGPL-3.0": ("GNU Lesser General Public, version 3", "GNU LGPL v3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public, version 3", "GNU AGPL v3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public, Version 2.0", "Mozilla Public 2.0", "MPL-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
    "ISC": ("ISC",),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
}
#: Sentences by which a work names its licence; {} is the licence's name.
NOTICES = (
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "This work is licensed under {}", "This work is licensed under the {}", "This project is licensed under the {}",
    "Distributed under the {}", "SPDX-License-Identifier: {}",
)
#: Full texts of short licences, without their copyright lines; those of long ones are in license_texts.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
TEXTS["BSD-3-Clause"] = TEXTS["BSD-2-Clause"].replace("\n\nTHIS SOFTWARE", """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE""")
#: Titles that licence files put before these texts.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "BSD-2-Clause": (
        "BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "2-Clause BSD License", "Simplified BSD License",
        'BSD 2-Clause "Simplified" License', "FreeBSD License", "BSD License",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "3-Clause BSD License", "New BSD License",
        'BSD 3-Clause "New" or "Revised" License', "Revised BSD License", "Modified BSD License", "BSD License",
    ),
}
#: After this line, some licences tell how to apply them; many copies leave that out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Spellings and words that mean the same in a licence; the right-hand one is used.
SAME_WORDS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"),
    ("acknowledgement", "acknowledgment"), ("authorise", "authorize"), ("favour", "favor"), ("https ", "http "),
)
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(copyright\s+(\(c\)|©|[12]\d{3})|\(c\)\s|©|all rights reserved)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """The lines of `text` in lower case without copyright lines, punctuation and doubled spaces; empty ones go."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, word in SAME_WORDS:
        plain = F.replace(plain, F.lit(spelling), F.lit(word))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def full_texts() -> list[tuple[str, str]]:
    """(license, text) of all whole licences, in the forms in which they are usually copied."""
    found = list(TEXTS.items()) + [(name, f"{title}\n{TEXTS[name]}") for name, titles in TITLES.items() for title in titles]
    for name in NAMES:
        path = files("hearth.llm") / "license_texts" / f"{name}.txt"
        if path.is_file():
            text = path.read_text(encoding="utf-8")
            terms, end, _ = text.partition(END_OF_TERMS)
            signed = text.replace("[yyyy] [name of copyright owner]", "2000 Owner")  # a filled-in copyright line, which is not compared
            found += [(name, form) for form in dict.fromkeys([text, signed, terms, terms + end])]
    return found


def known_licenses(docs: DataFrame) -> DataFrame:
    """(digest, chars, license) of all known texts and notices, in canonical form; a few hundred rows."""
    rows = full_texts()
    for name, spoken in NAMES.items():
        for notice in NOTICES:
            rows += [(name, notice.format(s + tail)) for s in spoken for tail in ("", " License")]
            head, _, version = spoken[0].partition(",")
            rows += [(name, notice.format(f"{head} License,{version}"))] * bool(version)
    texts = docs.sparkSession.createDataFrame(rows, "license string, text string")
    whole = texts.select("license", F.array_join(canonical_lines(F.col("text")), " ").alias("plain"))
    return whole.groupBy(F.sha2("plain", 256).alias("digest")).agg(F.max(F.length("plain")).alias("chars"), F.min("license").alias("license"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, text_digest, license, notices) of every row of `docs`.

    `text_digest` is the digest of the whole text in canonical form and `license` the licence that text is,
    or null; `notices` lists, sorted, the licences that single lines name.  Null texts count as empty and
    have neither.  Rows that share a doc_id share their notices; an empty table gives an empty result.
    """
    known = known_licenses(docs)
    lines = docs.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    whole = lines.select("doc_id", F.sha2(F.array_join("lines", " "), 256).alias("text_digest"))
    lengths = [r["chars"] for r in known.select("chars").distinct().collect()]
    short = lines.select("doc_id", F.explode(F.filter("lines", lambda line: F.length(line).isin(lengths))).alias("line"))
    named = short.select("doc_id", F.sha2("line", 256).alias("digest")).join(F.broadcast(known), "digest")
    notices = named.groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set("license")).alias("notices"))
    texts = F.broadcast(known.select(F.col("digest").alias("text_digest"), "license"))
    return (
        whole.join(texts, "text_digest", "left")
        .join(notices, F.col("doc_id").eqNullSafe(F.col("of")), "left")
        .select("doc_id", "text_digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
