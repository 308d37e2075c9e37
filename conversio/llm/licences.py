"""Licence scan: known licence sentences, and ordered rules over their identifiers.

A text is cut into sentences, each is normalised to lower-case words, and known ones are replaced by
their identifiers. A licence is found where the identifiers of one of its rules occur in the rule's
order; other sentences may stand between them. A rule that a longer one contains yields to it where
both fit the same sentences, and still counts where they stand again. Texts are cut in two ways, with
and without line ends, and show what either way finds. Texts without any of the words that every
known sentence has one of are not cut at all.

NULL and empty texts, and texts without a known sentence, have no licence. Repeated rows and ids give
a row each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every known sentence holds one of these.
CUE_WORDS = ("licen", "permission", "redistribut", "warrant", "copyright", "public domain")

#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-name": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-project": "This project is licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-short": "Licensed under CC BY 4.0",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licence by its SPDX name, and the sentences that show it, in order.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-project"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-3.0-or-later", ["gpl-terms"]),
    ("GPL-2.0-or-later", ["gpl2-terms"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense"]),
]

#: Ends of sentences and clauses: a closing mark before white space, or an empty line.
CLAUSE_END = r"(?<=[.;:!?])\s+|\n\s*\n|(?<=\)),\s+"
LINE_END = CLAUSE_END + r"|\n"


def normal_sentence(sentence: str) -> str:
    """Lower-case words with single spaces, as the scan compares sentences."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def known_clauses() -> tuple[dict[str, str], dict[str, list[str]]]:
    """Identifier of every clause that the scan can meet, and the clauses that make up each sentence."""
    of_clause: dict[str, str] = {}
    parts: dict[str, list[str]] = {}
    for name, sentence in SENTENCES.items():
        clauses = [normal_sentence(c) for c in re.split(CLAUSE_END, sentence)]
        parts[name] = [of_clause.setdefault(c, name if len(clauses) == 1 else f"{name}-{k}") for k, c in enumerate(clauses)]
    return of_clause, parts


def _identifiers(text: Column, ends: str, of_clause: dict[str, str]) -> Column:
    table = F.create_map(*[F.lit(x) for pair in of_clause.items() for x in pair])
    normal = F.transform(F.split(text, ends), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    return F.filter(F.transform(normal, lambda s: F.try_element_at(table, s)), lambda x: x.isNotNull())


def scan_licences(documents: DataFrame) -> DataFrame:
    """Add ``sentences`` (identifiers in text order) and ``licences`` (SPDX names) to each ``doc_id``."""
    of_clause, parts = known_clauses()
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")
    cued = text.rlike("(?i)" + "|".join(CUE_WORDS))
    # A wrapped licence text has line breaks inside sentences; a notice may follow a line without a closing mark.
    cuts = {"by_clause": CLAUSE_END, "by_line": LINE_END}
    rows = documents.select("doc_id", *[F.when(cued, _identifiers(text, ends, of_clause)).otherwise(none).alias(name) for name, ends in cuts.items()])
    more = F.when(F.size("by_clause") >= F.size("by_line"), F.col("by_clause")).otherwise(F.col("by_line"))
    shown = F.array_distinct(F.concat(*[_licences(F.col(name), parts) for name in cuts]))
    return rows.select("doc_id", more.alias("sentences"), F.when(F.size(more) > 0, shown).otherwise(none).alias("licences"))


def _licences(identifiers: Column, parts: dict[str, list[str]]) -> Column:
    """The licences whose rules fit a sequence of identifiers."""
    order = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))

    def pattern(names: list[str]) -> str:
        marks = [f" {re.escape(p)} " for name in names for p in parts[name]]
        # What stands between is kept, and the rule doesn't reach over a second beginning of it.
        return f"((?:(?!{marks[0]}).)*?)".join(marks)

    shown = []
    for licence, names in RULES:
        rest = order
        for _, longer in RULES:
            if set(names) < set(longer):
                gaps = sum(len(parts[name]) for name in longer) - 1
                rest = F.regexp_replace(rest, pattern(longer), "".join(f"${k + 1}" for k in range(gaps)))
        shown.append(F.when(rest.rlike(pattern(names)), F.lit(licence)))
    return F.array_compact(F.array(*shown))
