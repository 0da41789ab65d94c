"""Licence texts in documents, by MinHash over overlapping windows.

Templates and documents are cut into windows of a few word 5-grams. Each band
is the least value of one hash over a window's 5-grams; a document's window
that shares a band with a template's window retrieves that template, and the
template's 5-grams are then looked for exactly in the text around the window.

Names after an ``SPDX-License-Identifier:`` are too short for that, and are read
by a rule of their own.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 5  # words
WINDOW, STEP = 4, 2  # 5-grams in a window, and from one window to the next
# A template of one 5-gram makes up at least a quarter of a window around it;
# 32 bands of one hash miss it with a chance of 0.75 ** 32, or 1 in 10,000.
BANDS = 32
NOTICE = 8  # 5-grams; a template of no more tells licences apart by single words and must match in full

MARK = "SPDX-License-Identifier:"
NAME = r"[( \t]*[A-Za-z0-9][A-Za-z0-9.+-]*[) \t]*"
TAG = rf"(?i){MARK}({NAME}(?:(?:AND|OR|WITH)[ \t]{NAME})*+)"
# Endings and variants that the names in TEMPLATES leave out.
TAG_VARIANTS = [(r"(?i)(-only|-or-later|\+|\.)$", ""), (r"(?i)^BSD-[0-9]-Clause$", "BSD"), (r"(?i)^GFDL-[0-9.]+$", "GFDL")]

VERBS = ("is", "are", "licensed", "released", "distributed", "available", "published", "provided")
CC_PARTS = {
    "BY": ["Attribution"], "SA": ["ShareAlike", "Share-Alike"], "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs"],
}


def notices(*names: str) -> list[str]:
    """Usual wordings that put a work under a licence of these names.

    A match needs a whole 5-gram, so shorter wordings come with the words before them.
    """
    out = []
    for name in names:
        size = len(re.findall(r"[A-Za-z0-9]+", name))
        out.append(f"{'the ' if size < 2 else ''}terms of the {name}")
        for lead in ("under", "under the"):
            missing = GRAM - size - len(lead.split())
            before = ("",) if missing <= 0 else VERBS if missing == 1 else ("is licensed", "are licensed") if missing == 2 else ()
            out += [f"{b} {lead} {name}".strip() for b in before]
    return out


def gnu(name: str, version: str, date: str) -> list[str]:
    """Notices of a GNU licence, and the title of its text."""
    full, short = f"GNU {name} License", "".join(w[0] for w in name.split()) + "L"  # as in LGPL
    return [
        f"under the terms of the {full} as published by the Free Software Foundation, either version {version} of the License",
        f"under the terms of version {version} of the {full}", f"{full} Version {version}, {date}",
        *notices(*(f"{n} {v}{version}" for n in (full, short, f"GNU {short}") for v in ("version ", "v", "")), f"{short}v{version}", f"GNU {short}v{version}"),
    ]


def creative_commons(parts: str, version: str) -> list[str]:
    """Names, abbreviation and address of a Creative Commons licence, such as BY-SA in version 4.0."""
    names = ["-".join(words) for words in itertools.product(*(CC_PARTS[p] for p in parts.split("-")))]
    code = f"CC {parts} {version}"
    return [
        f"licensed under a Creative Commons {names[0]} {version} International License", f"licensed under {code}",
        *(f"Creative Commons {n} {v}{version}" for n in names for v in ("", "License ", "License, version ")),
        *([code] if "-" in parts else [f"{code} license", f"{code} licence", f"{code} International", f"license {code}", f"licence {code}", f"a {code}", *notices(code)]),
        f"creativecommons.org/licenses/{parts.lower()}/{version}",
    ]


# Notices and opening words of common licences, as their authors publish them.
TEMPLATES = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Licensed under the Apache License, Version 2.0",
        *notices("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"),
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        *notices("MIT License", "MIT Licence"),
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        *notices("BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License", "Simplified BSD License"),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        *notices("ISC License"),
    ],
    "GPL-2.0": gnu("General Public", "2", "June 1991"),
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", *gnu("General Public", "3", "29 June 2007")],
    "LGPL-2.1": gnu("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": gnu("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": gnu("Affero General Public", "3", "19 November 2007"),
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
        *notices("GNU Free Documentation License", "GNU FDL", "GFDL"),
    ],
    "OFL-1.1": [
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.", "SIL Open Font License Version 1.1",
        "The goals of the Open Font License (OFL) are to stimulate worldwide development of collaborative font projects",
        *notices("SIL Open Font License", "Open Font License", "SIL OFL"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0", "Mozilla Public License 2.0",
    ],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License - v 1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License - v 2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": [
        "Boost Software License, Version 1.0", "Boost Software License 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
        *notices("zlib License", "zlib/libpng License"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        *notices("Unlicense"),
    ],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to", "creativecommons.org/publicdomain/zero/1.0",
        "CC0 1.0 Universal Public Domain Dedication", "Creative Commons CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons Zero v1.0",
        *notices("CC0 1.0", "CC0", "Creative Commons Zero"),
    ],
    **{f"CC-{parts}-{version}": creative_commons(parts, version) for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")},
}


def word_grams(text: Column) -> Column:
    """Hashes of all runs of GRAM words, in order; a shorter text has one of all its words, one without words none."""
    words = F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    grams = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - GRAM + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, GRAM)))
    held = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, grams(w)))  # names the words, so that they are split once
    return F.coalesce(held[0], F.array().cast("array<bigint>"))


def windows(grams: Column, step: int) -> Column:
    """Starts of windows that together hold every 5-gram."""
    return F.sequence(F.lit(1), F.greatest(F.size(grams) - WINDOW + step, F.lit(1)), F.lit(step))


def bands(window: Column) -> Column:
    """Numbered least hashes of a window."""
    return F.array(*(F.struct(F.lit(b).alias("band"), F.array_min(F.transform(window, lambda g: F.xxhash64(g, F.lit(b)))).alias("least")) for b in range(BANDS)))


def template_grams(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i, text) for name, texts in templates.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "license string, part int, text string").select("license", "part", word_grams(F.col("text")).alias("template"))


def tagged_licenses(docs: DataFrame, names: list[str]) -> DataFrame:
    """Licences named after an SPDX mark: doc_id, license, containment (1) and first_word.

    Each name of an expression counts, but for exceptions after WITH. Names
    take the spelling that ``names`` has for them.
    """
    tags = docs.where(F.col("text").rlike(f"(?i){MARK}")).select("doc_id", "text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TAG), F.lit(0)))).alias("tag"))
    before = F.split(F.substr("text", F.lit(1), F.instr("text", F.col("tag")) - 1), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    named = F.regexp_replace(F.regexp_extract("tag", TAG, 1), rf"(?i)[) \t]WITH[ \t]{NAME}", " ")
    found = tags.select("doc_id", F.size(F.array_remove(before, "")).cast("bigint").alias("first_word"), F.explode(F.split(named, r"(?i)[() \t]+(?:(?:AND|OR)[() \t]+)?")).alias("name"))
    name = F.col("name")
    for pattern, kept in TAG_VARIANTS:
        name = F.regexp_replace(name, pattern, kept)
    known = F.create_map(*(F.lit(x) for n in names for x in (n.lower(), n)))
    return found.where("name <> ''").select("doc_id", F.coalesce(known[F.lower(name)], name).alias("license"), F.lit(1.0).alias("containment"), "first_word")


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """Licences whose text occurs in a document: doc_id, license, containment, first_word.

    A row for each document and licence with a template of which the given
    share of 5-grams (all of a short notice's) stands together in the text; ``containment`` is the best
    share and ``first_word`` where the earliest match begins, from 0, to the
    precision of a window. Licences named after an SPDX mark are found too, those without a template as well. Null, empty and other texts without words match
    nothing. Rows that share a doc_id are one document.

    ``templates`` is a fixed list of texts, so it is broadcast.
    """
    spark = docs.sparkSession
    parts = template_grams(spark, templates)
    known = sorted({g for row in parts.collect() for g in row.template})
    keys = parts.select("license", "part", "template", F.explode(windows(F.col("template"), 1)).alias("at"))
    keys = keys.select("license", "part", "template", F.explode(bands(F.slice("template", F.col("at"), WINDOW))).alias("key")).select("license", "part", "template", "key.*").distinct()

    # A window without any template's 5-gram has no least hash in common with one, so its bands need not be computed.
    some = lambda grams: F.exists(grams, lambda g: g.isin(known))
    grams = docs.select("doc_id", word_grams(F.col("text")).alias("grams")).where(some(F.col("grams")))
    at = F.filter(windows(F.col("grams"), STEP), lambda i: some(F.slice("grams", i, WINDOW)))
    found = grams.select("doc_id", "grams", F.explode(at).alias("at"))
    found = found.select("doc_id", "grams", "at", F.explode(bands(F.slice("grams", F.col("at"), WINDOW))).alias("key")).select("doc_id", "grams", "at", "key.*")
    found = found.join(F.broadcast(keys), ["band", "least"])

    length = F.size("template")
    start = F.greatest(F.col("at") - length, F.lit(1))
    near = F.slice("grams", start, F.col("at") + length + WINDOW - start)
    share = F.size(F.array_intersect("template", near)) / F.size(F.array_distinct("template"))
    found = found.select("doc_id", "license", (F.col("at") - 1).cast("bigint").alias("first_word"), share.alias("containment")).where(F.col("containment") >= F.when(length <= NOTICE, 1.0).otherwise(containment))
    found = found.unionByName(tagged_licenses(docs, list(templates)))
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
