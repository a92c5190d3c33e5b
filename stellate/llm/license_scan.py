"""Find licence notices in documents by the sentences they are made of.

A text is searched for sentences that open like a known licence sentence or
with "licensed under".
Each is normalised (lower case, signs and white space as single blanks) and
mapped to the identifier of the known sentence, or to 0 if it speaks of a
licence in words that are not known.  The sequence of identifiers is then
matched against licence rules, the most specific first, so that a full MIT
text is one licence and not four sentences.

Only DataFrame functions are used, each row on its own: no shuffle and no join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.sources import read_source

# Known sentences of licence texts and notices, by name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "Licensed under CC0 1.0",
    "reserved": "All rights reserved",
}

# Licence rules in order of precedence: the sentences that make up a notice.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-basis"]),
    ("GPL-3.0-or-later", ["gpl3-program", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-program", "gpl-warranty"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl3-program"]),
    ("GPL-2.0-or-later", ["gpl2-program"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
]
# Rights are often reserved right before a licence grants some; alone, the words grant nothing.
RULES = [(name, ["reserved", *parts]) for name, parts in RULES] + RULES + [("Proprietary", ["reserved"])]

LONGEST_SENTENCE = 1000


def normal(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _sentence_pattern(sentences: dict[str, str]) -> str:
    """From the opening of a notice to the end of the sentence, a blank line or a line that opens another notice.

    A notice without such an end nearby goes to the end of its line.
    Sentences of up to three words are found whole, whatever follows them.
    """
    words = [re.findall("[A-Za-z0-9]+", s) for s in sentences.values()]
    openings = "|".join(sorted({r"\W+".join(w[:4]) for w in words}))
    short = "".join(rf"\b{r'\W+'.join(w)}\b|" for w in words if len(w) < 4)
    return (rf"(?is){short}\b(?:{openings}|licensed\s+under)\b(?:.{{0,{LONGEST_SENTENCE}}}?"
            rf"(?=[.!?](?:\s|$)|\n\s*\n|\n[\s\d*.#/-]*(?:{openings})\b|$)|[^\n]*)")


def license_sequence(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Licence sentences of a text as an array of (number from 1 or 0 for unknown, sentence)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_sentence_pattern(sentences)), F.lit(0))
    known = F.array(*[F.lit(normal(s)) for s in sentences.values()])
    mapped = F.transform(found, lambda s: F.struct(
        F.array_position(known, F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))).alias("number"), s.alias("sentence")))
    return F.filter(mapped, lambda m: (m["number"] > 0) | F.lower(m["sentence"]).contains("licen"))


def scan_licenses(docs: DataFrame, text: str = "text", sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Add licenses (names in order of appearance, repeats kept) and unknown_notices (sentences) to ``docs``.

    Both are empty arrays for texts without notices, empty texts and nulls.
    All rows and other columns stay; columns of these two names are replaced.
    """
    number = {name: i + 1 for i, name in enumerate(sentences)}
    sequences = ["".join(f"{number[s]} " for s in parts) for _, parts in rules]
    names = F.array(*[F.lit(name) for name, _ in rules])
    # Alternatives are tried in the order of the rules; a number is matched whole because a blank ends each.
    pattern = rf"(?<![0-9])(?:{'|'.join(sequences)})"
    found = docs.withColumn("unknown_notices", license_sequence(F.col(f"`{text}`"), sentences))
    as_text = F.array_join(F.transform("unknown_notices", lambda m: F.concat(m["number"].cast("string"), F.lit(" "))), "")
    matches = F.regexp_extract_all(as_text, F.lit(pattern), F.lit(0))
    return found.withColumn("licenses", F.transform(matches, lambda m: F.get(
        names, (F.array_position(F.array(*[F.lit(s) for s in sequences]), m) - 1).cast("int")))) \
        .withColumn("unknown_notices", F.transform(F.filter("unknown_notices", lambda m: m["number"] == 0), lambda m: m["sentence"]))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the text of every document names."""
    docs = read_source(spark, root, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses", "unknown_notices")
