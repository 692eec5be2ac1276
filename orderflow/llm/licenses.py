"""Finding licences by their sentences, with Spark expressions only.

A text is split into sentences; each normalised sentence that is known, or that puts
something under a licence by name, gets an identifier; the sequence of identifiers is
matched against one ordered rule for each form of a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm import text as tx

#: Identifier and wording of sentences that state or make up a licence.
SENTENCES = {
    "apache-by": "Licensed under the Apache License, Version 2.0",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-by": "Released under the MIT License",
    "mit-under": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 'software and associated documentation files (the "Software"), to deal in the Software '
                 "without restriction, including without limitation the rights to use, copy, modify, merge, "
                 "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                 "to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "gpl3-by": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                  "option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are "
                 "permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution",
    "bsd-ads": "All advertising materials mentioning features or use of this software must display the following "
               "acknowledgement",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted, provided that the above copyright notice and this permission "
                 "notice appear in all copies",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
    "gpl21-version": "either version 2.1 of the License, or (at your option) any later version",
    "gpl3-version": "either version 3 of the License, or (at your option) any later version",
    "apache-title": "Apache License",
    "apache-date": "Version 2.0, January 2004",
    "gpl-title": "GNU General Public License",
    "lgpl-title": "GNU Lesser General Public License",
    "agpl-title": "GNU Affero General Public License",
    "gpl2-date": "Version 2, June 1991",
    "lgpl21-date": "Version 2.1, February 1999",
    "gpl3-date": "Version 3, 29 June 2007",
    "agpl3-date": "Version 3, 19 November 2007",
    "mpl2-title": "Mozilla Public License Version 2.0",
}

#: What may stand between a licence's name and its version, in normalised text.
_TO_VERSION = "(?: licen[cs]e)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"
#: What follows a name that is also a common word or abbreviation.
_ENDS = "(?= licen[cs]e|$| (?:or|and|see|at)\\b)"
_GNU = {"GPL": "(?<!lesser )(?<!library )(?<!affero )(?:gpl|general public)",
        "LGPL": "(?:lgpl|(?:lesser|library) general public)", "AGPL": "(?:agpl|affero general public)"}
_CC = {"BY": "", "BY-SA": " (?:sa|share ?alike)", "BY-NC": " (?:nc|non ?commercial)", "BY-ND": " (?:nd|no ?deriv\\w+)",
       "BY-NC-SA": " (?:nc|non ?commercial) (?:sa|share ?alike)", "BY-NC-ND": " (?:nc|non ?commercial) (?:nd|no ?deriv\\w+)"}


def _versions(name: str, pattern: str, *versions: str) -> dict[str, str]:
    return {f"{name}-{v}": f"{pattern}{_TO_VERSION}{v.replace('.0', '(?: 0)?').replace('.', ' ')}(?! ?\\d)" for v in versions}


#: Patterns of licence names in a normalised sentence. GNU licences without a version have a name of their own.
NAMES = {
    "MIT": f"(?:mit|expat){_ENDS}",
    "ISC": f"isc{_ENDS}",
    "Zlib": f"zlib{_ENDS}",
    "Unlicense": "unlicense\\b",
    "CC0-1.0": "cc0\\b",
    "BSL-1.0": "(?:bsl 1 0|boost software licen[cs]e)",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    **_versions("Apache", "apache(?: software)?", "2.0"),
    **_versions("MPL", "(?:mpl|mozilla public)", "1.1", "2.0"),
    **_versions("EPL", "(?:epl|eclipse public)", "1.0", "2.0"),
    **_versions("GPL", _GNU["GPL"], "2.0", "3.0"),
    **_versions("LGPL", _GNU["LGPL"], "2.0", "2.1", "3.0"),
    **_versions("AGPL", _GNU["AGPL"], "3.0"),
    **{name: f"{pattern}(?!{_TO_VERSION}\\d)" for name, pattern in _GNU.items()},
    **{k: v for name, more in _CC.items()
       for k, v in _versions(f"CC-{name}", f"(?:cc by|attribution){more}", "2.0", "2.5", "3.0", "4.0").items()},
}

#: Words that put something under the licences named next, unless negated.
GRANT = "(?:(?<!not )(?<!never )\\b(?:licen[cs]ed|released|distributed|redistributed|available|published|provided|offered|" \
        "covered|governed|modify it)(?: \\w+){0,3}? (?:under|by)|\\blicen[cs]es (?:\\w+ ){1,6}under|\\bis subject to|" \
        "\\bspdx licen[cs]e identifier|^licen[cs]e)"
#: Words that may stand before a name, those of other names in a list included. A name further off isn't what is granted.
_BETWEEN = "(?: (?:the|an?|of|terms|conditions|either|both|or|and|later|only|any|version|v?\\d+|licen[cs]es?|open|source|" \
           "permissive|mit|expat|isc|zlib|apache|software|gnu|[al]?gpl(?:v?\\d)?|lesser|library|affero|general|public|mpl|mozilla|" \
           "epl|eclipse|bsd|clause|two|three|new|cc0?|by|creative|commons|attribution|sa|nc|nd|international)){0,200}"

#: Licence and the sentences that must follow one another, with only unknown ones between them.
RULES = [
    ("Apache-2.0", ["apache-by"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-title", "apache-date"]),
    ("MIT", ["mit-by"]),
    ("MIT", ["mit-under"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0", ["gpl3-by"]),
    ("GPL-3.0", ["gpl3-terms"]),
    ("GPL-3.0", ["gpl2-terms", "gpl3-version"]),
    ("GPL-3.0", ["gpl-title", "gpl3-date"]),
    ("GPL-2.0", ["gpl2-terms", "gpl2-version"]),
    ("GPL-2.0", ["gpl-title", "gpl2-date"]),
    ("LGPL-2.0", ["named-lgpl", "gpl2-version"]),
    ("LGPL-2.1", ["named-lgpl", "gpl21-version"]),
    ("LGPL-2.1", ["lgpl-title", "lgpl21-date"]),
    ("LGPL-3.0", ["named-lgpl", "gpl3-version"]),
    ("LGPL-3.0", ["lgpl-title", "gpl3-date"]),
    ("AGPL-3.0", ["named-agpl", "gpl3-version"]),
    ("AGPL-3.0", ["agpl-title", "agpl3-date"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-ads"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("Unlicense", ["unlicense"]),
    ("All-Rights-Reserved", ["reserved"]),
    *((name, [f"named-{name.lower()}"]) for name in NAMES),
]

#: A sentence ends at a mark followed by white space or the end; "2.0", "v. 2" and "License: MIT" hold none.
SENTENCE_BREAK = r"(?<![.!?;:])[.!?;:]++(?<!\bv\.)(?<!(?i:licen[sc]e|identifier):)(?:\s+|$)"


def normalise(sentence: Column) -> Column:
    """Lower case, with every run of characters other than ASCII letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _known(sentences: Column) -> Column:
    """Identifiers of the known sentences and of licences named in others, in order."""
    ids = F.create_map(*[x for i, s in SENTENCES.items() for x in (normalise(F.lit(s)), F.lit(i))])

    def identify(s: Column) -> Column:
        named = F.array(*[F.when(s.rlike(f"{GRANT}{_BETWEEN} {pattern}"), F.lit(f"named-{name.lower()}"))
                          for name, pattern in NAMES.items()])
        none = F.array().cast("array<string>")
        # Plain searches first: hardly any sentence needs the patterns.
        may_grant = F.contains(s, F.lit("licen")) | F.contains(s, F.lit(" under ")) | F.contains(s, F.lit("subject to")) \
            | F.contains(s, F.lit("ed by "))
        return F.when(F.element_at(ids, s).isNotNull(), F.array(F.element_at(ids, s))) \
            .when(F.contains(s, F.lit("be used to endorse or promote products")) | F.startswith(s, F.lit("neither the name")),
                  F.array(F.lit("bsd-names"))) \
            .when(may_grant, F.when(s.rlike(GRANT), F.array_compact(named)).otherwise(none)).otherwise(none)

    return F.flatten(F.transform(F.transform(sentences, normalise), identify))


def _sequence(ids: Column | list[str]) -> Column | str:
    return f"<{'><'.join(ids)}>" if isinstance(ids, list) else F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))


def _matches(ids: Column, other: Column) -> Column:
    """Licences whose rule ``ids`` meets, other than as a part of a longer rule that either reading meets."""
    found = []
    for name, rule in RULES:
        rest, own = _sequence(ids), _sequence(rule)
        alone = F.lit(True)
        for longer in [_sequence(r) for n, r in RULES if n != name and len(r) > len(rule) and own in _sequence(r)]:
            alone = alone & (F.contains(rest, F.lit(longer)) | ~F.contains(_sequence(other), F.lit(longer)))
            rest = F.replace(rest, F.lit(longer), F.lit("|"))
        found.append(F.when(F.contains(rest, F.lit(own)) & alone, F.lit(name)))
    return F.array_compact(F.array(*found))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated in each text: ``id_col``, ``sentence_ids``, ``licenses``, ``n_licenses``.

    Every text is read twice: line by line, for notices on a line of their own,
    and with the lines of each paragraph joined, for licence texts that are wrapped.
    ``sentence_ids`` holds the reading that knows more sentences, and ``licenses`` the
    licences that either finds, sorted. Null and empty texts have empty lists. There is one row
    for each input row, repeated rows included; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, rf"{SENTENCE_BREAK}|\n")
    paragraphs = F.regexp_replace(text, r"\n[ \t\r*#/]*+\n[\s*#/]*+", ". ")
    joined = F.split(F.regexp_replace(paragraphs, r"(?<![^\S\n])[^\S\n]*+\n[\s*#/]*", " "), SENTENCE_BREAK)
    read = tx.only(docs, id_col, text_col).select(
        F.col(id_col), _known(lines).alias("by_line"), _known(joined).alias("by_flow"))

    richer = F.when(F.size("by_flow") > F.size("by_line"), F.col("by_flow")).otherwise(F.col("by_line"))
    line, flow = F.col("by_line"), F.col("by_flow")
    licenses = F.when(F.size(line) + F.size(flow) > 0,
                      F.array_sort(F.array_union(_matches(line, flow), _matches(flow, line)))
                      ).otherwise(F.array().cast("array<string>"))
    return read.select(id_col, richer.alias("sentence_ids"), licenses.alias("licenses")) \
        .withColumn("n_licenses", F.size("licenses").cast("long"))
