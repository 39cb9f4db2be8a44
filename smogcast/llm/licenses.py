"""Licence detection by canonical digest.

A text is brought to a canonical form (case, punctuation, white space, copyright lines and
equivalent spellings no longer matter), hashed, and the hash is looked up among the digests of known
licences. Whole documents, their paragraphs and their single lines are looked up: a file that is a licence
matches as a whole, and one that only names its licence matches by the paragraph or line that does.

Full texts come from ``license_texts``, one file for each SPDX identifier, and from this module.

A null text is an empty one and matches nothing. Repeated rows each get a result. Other columns of
the input do not take part.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import read_table

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
    "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
    "OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
    "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software. " + _AS_IS
)

#: Names that notices use, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL, version 2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL, version 3"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "GNU LGPL, version 2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL, version 3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL, version 3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal License", "CC0 1.0 Universal License"),
} | {
    f"CC-{code}-4.0": (f"CC {code} 4.0", f"CC {code} 4.0 License", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 License")
    for code, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}


def _full_texts() -> list[tuple[str, str]]:
    """The texts of ``license_texts``, with and without title, instructions for use and numbers of clauses."""
    folder = files("smogcast.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    texts["BSD-2-Clause"] = re.sub(r"3\. Neither.*?permission\.\n\n", "", texts["BSD-3-Clause"], flags=re.DOTALL)
    found = []
    for name, text in texts.items():
        end = re.search(r"END OF TERMS AND CONDITIONS|For more information, please refer to|Exhibit A - Source", text)
        forms = [text, *([text[: end.start()], text[: end.end()]] if end else [])]
        if name.startswith("BSD"):
            forms.append(re.sub(r"(?m)^\d\.", "*", text))
        titles = ("", *NAMES[name]) if name.startswith("BSD") or name in ("Zlib", "Unlicense") else ("",)
        found += [(name, f"{title}\n{form}") for title in titles for form in forms]
    return found


def _notices() -> list[tuple[str, str]]:
    """The usual sentences and tags by which works name their licence."""
    found = []
    for spdx, names in NAMES.items():
        subjects = ("", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ")
        found += [(spdx, f"{who}{how} under the {name}") for name in names for who in subjects for how in ("licensed", "released", "distributed")]
        found += [(spdx, f"{how} under {name}") for name in names for how in ("Licensed", "Released")]
        found += [(spdx, f"License: {x}") for x in (spdx, *names)] + [(spdx, f"SPDX-License-Identifier: {spdx}")]
    for spdx, kind, version in (
        ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
    ):
        found.append((f"{spdx}-or-later", f"SPDX-License-Identifier: {spdx}-or-later"))
        for what in ("program", "library", "software"):
            start = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, "
            for the in ("the", "this"):
                found.append((f"{spdx}-or-later", f"{start}either version {version} of {the} License, or (at your option) any later version."))
            found.append((f"{spdx}-only", f"{start}version {version} of the License."))
    apache = 'Licensed under the Apache License, Version 2.0 (the "License")'
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    return found + [
        ("Apache-2.0", apache),
        ("Apache-2.0", f"{apache}; you may not use this file except in compliance with the License."),
        ("Apache-2.0", f"{apache}; you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
        ("MPL-2.0", mpl),
        ("MPL-2.0", f"{mpl} If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ]


#: Licence texts and the notices by which works name their licence, as (SPDX identifier, text).
KNOWN_LICENSES = (
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "The MIT License (MIT) " + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            + _ISC_AS_IS),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. " + _ISC_AS_IS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License."),
    *_full_texts(),
    *_notices(),
)

#: Spellings that mean the same in a licence, after lower-casing and without punctuation.
EQUIVALENT = (
    (r"\blicence", "license"), (r"\bsub licens", "sublicens"), (r"\bnon commercial", "noncommercial"),
    (r"\bnon infringement", "noninfringement"), (r"\borganisation", "organization"), (r"\bfavour", "favor"),
    (r"\bmerchantibility", "merchantability"), (r"\b(version |v)(?=\d)", ""), (r"\bcopyright owner", "copyright holder"),
    (r"\bhttps\b", "http"), (r"\b5\d (franklin|temple) .{1,60}?\busa( |$)", ""),
    # Names that a licence leaves to fill in.
    (r"\bneither the names? of .{1,150}? nor the names? of (its|his|her|their|the|any) contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bprovided by .{1,150}? as is\b", "provided by the copyright holders as is"), (r"\bin no event shall .{1,150}? be liable\b", "in no event shall the copyright holders be liable"),
)

#: Every known text has one of these, whatever its spelling, so a text without them needs no closer look.
TELLING = ("licen", "permission", "redistribution", "unencumbered", "released under", "distributed under")


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, words apart by one space, one spelling for each word."""
    text = F.regexp_replace(text, r"(?im)^\W*(copyright|\(c\)|©)[^\n]*(\d{4}|[\[{<](yyyy|year))[^\n]*$|^\W*all rights reserved\W*$", " ")
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for pattern, instead in EQUIVALENT:
        text = F.regexp_replace(text, pattern, instead)
    return text


def telling(text: Column) -> Column:
    lower = F.lower(text)
    return reduce(Column.__or__, (F.contains(lower, F.lit(word)) for word in TELLING))


def digest(text: Column) -> Column:
    """Digest of the canonical form; null where nothing in the text hints at a licence."""
    return F.when(telling(text), F.sha2(canonical(text), 256))


def known_digests(spark: SparkSession, licenses=KNOWN_LICENSES) -> DataFrame:
    known = spark.createDataFrame(list(licenses), "license string, known_text string")
    return known.select(digest(F.col("known_text")).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, licenses=KNOWN_LICENSES) -> DataFrame:
    """``doc_id``, ``license`` of the whole text (or null) and ``notices``: licences named by single lines or paragraphs.

    The known digests are a fixed list of some hundred kilobytes, so they are broadcast; no document moves.
    """
    known = known_digests(docs.sparkSession, licenses)
    by_digest = F.create_map(*(F.lit(x) for row in known.collect() for x in row))
    text = F.coalesce("text", F.lit(""))
    parts = F.array_union(F.split(text, r"\n"), F.split(text, r"\n[^\p{L}\p{N}\n]*\n"))
    lines = F.when(telling(text), F.filter(parts, telling)).otherwise(F.array().cast("array<string>"))
    named = F.array_compact(F.transform(lines, lambda line: by_digest[digest(line)]))
    scanned = docs.select("doc_id", digest(text).alias("digest"), F.array_sort(F.array_distinct(named)).alias("notices"))
    return scanned.join(F.broadcast(known), "digest", "left").select("doc_id", "license", "notices")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document is or names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
