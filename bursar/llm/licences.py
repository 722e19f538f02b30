"""Licence recognition by sentence rules.

A text is freed of comment signs and cut into sentences. Each is normalised
(lower case, letters, digits and single blanks only) and looked up among known
licence sentences, so a notice wrapped over several comment lines is found. The
identifiers of those found, in the order of the text, are matched against
ordered rules: a licence is reported if its identifiers occur in this order.
A sentence that speaks of licensing but isn't known is counted, so that new
wordings show up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.tables import documents

# Known sentences, normalised, with their identifiers.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-2.0-line",
    "licensed under the apache license version 2 0 the license": "apache-2.0-line",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "released under the mit license": "mit-line",
    "licensed under the mit license": "mit-line",
    "this project is licensed under the mit license": "mit-line",
    "this software is released under the mit license": "mit-line",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2.0-notice",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0-line",
    "licensed under cc by 4 0": "cc-by-4.0-line",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0-line",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0-line",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0-line",
    "this work is dedicated to the public domain": "public-domain-line",
}

# GNU licences: name and versions. Their notices have a comma, a semicolon or a colon between the parts.
GNU = {
    "GPL": ("gnu general public license", ["2.0", "3.0"]),
    "LGPL": ("gnu lesser general public license", ["2.1", "3.0"]),
    "AGPL": ("gnu affero general public license", ["3.0"]),
}
for _short, (_name, _versions) in GNU.items():
    _grant = f"you can redistribute it and or modify it under the terms of the {_name} as published by the free software foundation"
    SENTENCES[_grant] = f"{_short.lower()}-grant"
    for _version in _versions:
        _number = _version.removesuffix(".0").replace(".", " ")
        _only, _later = f"version {_number} of the license", f"either version {_number} of the license or at your option any later version"
        SENTENCES |= {_only: f"version-{_version}-only", _later: f"version-{_version}-later",
                      f"{_grant} {_only}": f"{_short.lower()}-{_version}-only", f"{_grant} {_later}": f"{_short.lower()}-{_version}-later",
                      f"licensed under the {_name} version {_number}": f"{_short.lower()}-{_version}-line",
                      f"this work is licensed under the {_name} version {_number}": f"{_short.lower()}-{_version}-line"}

# Licences and the identifiers that must occur, in this order. "a|b" is a with b right after it, "a|!b" is a without.
RULES = {
    "Apache-2.0": [["apache-2.0-line"]],
    "MIT": [["mit-line"], ["mit-grant", "mit-notice"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary|!bsd-endorse|!bsd-advertising"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary|bsd-endorse"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary|bsd-advertising|bsd-endorse"]],
    "MPL-2.0": [["mpl-2.0-notice"]],
    "CC-BY-4.0": [["cc-by-4.0-line"]],
    "CC-BY-SA-4.0": [["cc-by-sa-4.0-line"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4.0-line"]],
    "Public-Domain": [["public-domain-line"]],
}
for _short, (_, _versions) in GNU.items():
    for _version in _versions:
        _own = f"{_short.lower()}-{_version}"
        RULES[f"{_short}-{_version}-only"] = [[f"{_own}-line"], [f"{_own}-only"], [f"{_short.lower()}-grant|version-{_version}-only"]]
        RULES[f"{_short}-{_version}-or-later"] = [[f"{_own}-later"], [f"{_short.lower()}-grant|version-{_version}-later"]]

# Every known sentence holds one of these; texts and sentences without any are passed over.
LICENCE_WORDS = r"(?i)licen[cs]e|permission|redistribut|copyright notice|public domain|advertising materials"
# Signs that start a comment line, and those that end a comment.
COMMENT_SIGNS = r"(?m)^[ \t]*+(?:/?\*++/?|//++!?|#++|--++|;++|%++|<!--)[ \t]*+|(?<!\*)(?:\*++/?|-->)[ \t\r]*+$"
# A sentence ends at its mark before white space, at an empty line, or before a list item.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n|\n(?=\s*(?:[*#/-]|[0-9]+[.)]\s))"
# What notices word in their own way: the start of the GNU ones, and the holder's name in the BSD ones.
OWN_WORDS = r"^this (?:program|library|file|software) is free software (?=you can )|^neither the names? of .*(?=nor the names of its contributors )"


def _normalised(sentence: Column) -> Column:
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"^\s*[0-9]+[.)]\s|[^a-z0-9]+", " ")), OWN_WORDS, "")


def known_sentences(text: Column) -> Column:
    """Identifiers of a text's licence sentences in order; null for those that speak of licensing but aren't known.

    A line that is a known sentence by itself counts even if the sentence
    before it has no end mark.
    """
    table = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])

    def look_up(sentence: Column) -> Column:
        whole = table[_normalised(sentence)]
        lines = F.filter(F.transform(F.split(sentence, "\n"), lambda x: table[_normalised(x)]), lambda x: x.isNotNull())
        return F.when(whole.isNotNull() | (F.size(lines) == 0), F.array(whole)).otherwise(lines)

    sentences = F.filter(F.split(F.regexp_replace(text, COMMENT_SIGNS, ""), SENTENCE_END), lambda x: x.rlike(LICENCE_WORDS))
    return F.flatten(F.transform(sentences, look_up))


def matched_licences(identifiers: Column) -> Column:
    """The licences whose rules the identifiers fulfil, in alphabetical order."""
    sequence = F.concat(F.lit("|"), F.array_join(identifiers, "|"), F.lit("|"))

    def pattern(step: str) -> str:
        first, *after = step.replace(".", "[.]").split("|")
        return first + "".join(f"(?![|]{x[1:]}[|])" if x.startswith("!") else f"[|]{x}" for x in after)

    def fulfilled(ways: list[list[str]]) -> Column:
        orders = ["[|]" + "[|](?:.*[|])?".join(map(pattern, way)) + "[|]" for way in ways]
        return sequence.rlike("|".join(orders))

    return F.array_compact(F.array(*[F.when(fulfilled(RULES[name]), name) for name in sorted(RULES)]))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in every text of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``licences``, ``sentences`` (the identifiers found, in
    order) and ``n_unknown`` (sentences about licensing that aren't known).
    Null and empty texts have none; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.when(text.rlike(LICENCE_WORDS), known_sentences(text)).otherwise(F.array().cast("array<string>"))
    known = F.array_compact("found")
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", matched_licences(known).alias("licences"), known.alias("sentences"),
        (F.size("found") - F.size(known)).cast("long").alias("n_unknown"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences that its text names."""
    return scan_licences(documents(spark, data_dir))
