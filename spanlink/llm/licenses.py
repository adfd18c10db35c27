"""Recognise licences by the sentences of their notices and texts.

Sentences are brought into a plain form and looked up among known licence
sentences.  The ids found make a sequence for each document, which is matched
against rules: a rule names a licence and the sentences that must follow each
other, in order, with others in between or not.

Notices put a work under licences by their names ("released under the MIT
License", "SPDX-License-Identifier: MIT OR Apache-2.0").  Each licence named
counts as a sentence of its own, as does a title on a line of its own.
Sentences that only talk about a licence are none of these.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlink.llm.words import let


def _gnu(license: str, version: str, date: str) -> list[str]:
    """The title of a GNU licence, and what file headers say behind "This program is free software"."""
    terms, fsf = "you can redistribute it and/or modify it under the terms", "as published by the Free Software Foundation"
    return [f"GNU {license} Version {version}, {date}",
            *(f"{terms} of the GNU {license} {fsf}, {which}" for which in (
                f"either version {version} of the License, or (at your option) any later version.",
                f"either version {version} of the License, or any later version.", f"either version {version} of the License.",
                f"version {version} of the License.", f"version {version}.", f"version {version} only.")),
            f"{terms} of the GNU {license} version {version} {fsf}.", f"{terms} and conditions of the GNU {license}, version {version}, {fsf}."]


#: Known sentences of licence notices and texts by id; "*" stands for a name of 1 to 12 words, not among the first two.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                  "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                  "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
                  "is furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
              "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
                  "that the above copyright notice and this permission notice appear in all copies.",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
                  "that the above copyright notice and this permission notice appear in all copies."],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "apache-title": ["Apache License Version 2.0, January 2004"],
    "apache-compliance": ["you may not use this file except in compliance with the License."],
    "gpl-3.0-title": ["The GNU General Public License is a free, copyleft license for software and other kinds of works.",
                      *_gnu("General Public License", "3", "29 June 2007")],
    "gpl-2.0-title": _gnu("General Public License", "2", "June 1991"),
    "lgpl-3.0-title": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "lgpl-2.1-title": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "lgpl-2.0-title": [*_gnu("Library General Public License", "2", "June 1991"), *_gnu("Lesser General Public License", "2", "June 1991")],
    "agpl-3.0-title": _gnu("Affero General Public License", "3", "19 November 2007"),
    "mpl-2.0-title": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "epl-2.0-title": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                      "available at https://www.eclipse.org/legal/epl-2.0."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                  "conditions are met:"],
    "bsd-endorsement": [f"{who} be used to endorse or promote products derived from this software without specific prior written permission."
                        for who in ("Neither the name of * nor the names of * may", "Neither the names of * nor the names of * may",
                                    "Neither the name of * may", "The name of * may not", "The names of * may not")],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
                   "redistribute it freely, subject to the following restrictions:"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                    "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
                    "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do "
                    "so, all subject to the following:"],
    "unlicense-title": ["This is free and unencumbered software released into the public domain."],
}


def _versions(names: str, versions: str, later: bool = False) -> dict[str, str]:
    """A pattern for each version of a licence, from one for its names: "NAME version 2.0", "NAMEv2", "version 2 of the NAME"."""
    which = r"(?: only| or(?: at your option)?(?: any)? (?:later|newer)(?: versions?)?)?" if later else ""
    made = {}
    for version in versions.split():
        number = plain(version.removesuffix(".0")) + ("(?: 0)?" if version.endswith(".0") else "")
        made[version] = rf"(?:(?:{names})(?: license)? ?(?:version |v ?)?{number}|version {number} of the (?:{names})(?: license)?){which}"
    return made


def _creative_commons() -> dict[str, str]:
    """A pattern for each licence of the family, by short or long name."""
    words = {"BY": "attribution", "NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s?(?: works)?"}
    kinds = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    made = {}
    for kind in kinds:
        short, long = plain(kind), " ".join(words[w] for w in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = plain(version.removesuffix(".0")) + ("(?: 0)?" if version.endswith(".0") else "")
            by_code = rf"(?:cc|creative commons) {short} (?:license )?v?{number}"
            made[f"CC-{kind}-{version}"] = (rf"(?:{by_code}|(?:creative commons |cc )?{long} (?:license )?v?{number})(?: international| unported| generic)?"
                                           rf"(?: public)?(?: license)?(?: {by_code})?")
    return made


def _names() -> dict[str, str]:
    """A pattern of the names of each licence in plain form; its identifier is always one of them."""
    gnu = lambda title, short: rf"(?:gnu )?(?:{title}(?: {short})?|{short})"
    names = {
        "MIT": "mit(?: x11| expat)?(?: license mit)?|expat", "MIT-0": "mit no attribution", "ISC": "isc", "Unlicense": "unlicense", "0BSD": "0 ?bsd|(?:bsd )?zero clause(?: bsd)?",
        "BSD-3-Clause": "bsd 3 clause(?: new or revised)?|(?:3 clause|new|modified|revised) bsd", "BSD-2-Clause": "bsd 2 clause(?: simplified)?|(?:2 clause|simplified) bsd",
        "Zlib": "zlib(?: libpng)?", "WTFPL": "wtfpl|do what the fuck you want to public license",
        "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1(?: 0)?)?(?: universal)?(?: public domain dedication)?(?: cc0 1 0)?",
    }
    families = {
        "Apache": ("apache(?: software)?|asl", "1.1 2.0", False), "GPL": (gnu("general public license", "gpl"), "1.0 2.0 3.0", True),
        "LGPL": (gnu("(?:lesser|library) general public license", "lgpl"), "2.0 2.1 3.0", True), "AGPL": (gnu("affero general public license", "agpl"), "3.0", True),
        "GFDL": (gnu("free documentation license", "g?fdl"), "1.1 1.2 1.3", True), "MPL": ("mozilla public license(?: mpl)?|mpl", "1.1 2.0", False),
        "EPL": ("eclipse public license(?: epl)?|epl", "1.0 2.0", False), "EUPL": ("european union public license(?: eupl)?|eupl", "1.1 1.2", True),
        "BSL": ("boost(?: software license)?|bsl", "1.0", False), "OFL": ("(?:sil )?(?:open font license|ofl)", "1.0 1.1", False),
        "Artistic": ("artistic", "1.0 2.0", False), "CDDL": ("common development and distribution license(?: cddl)?|cddl", "1.0 1.1", False),
    }
    for family, (pattern, versions, later) in families.items():
        names |= {f"{family}-{version}": named for version, named in _versions(pattern, versions, later).items()}
    return {license: rf"(?:{pattern}|{plain(license)})(?: license)?" for license, pattern in (names | _creative_commons()).items()}


def plain(sentence: str) -> str:
    """The plain form of one known sentence: lower case, with a single space for everything but letters, digits and "*"."""
    return " ".join("".join(c if c.isalnum() or c == "*" else " " for c in sentence.lower()).split())


#: The names that notices give to each licence, as patterns of plain words. A notice has the id "<licence>-notice".
NAMES = _names()
#: What stands before the name in a notice, and behind it.
_WORK = r"(?:(?:this|our|all|the|its)(?: [^ \n]+){1,6} |(?:source )?(?:code|content|contents|text|documentation|software) )(?:is|are) (?:also |dual |now )*"
_BEFORE = (rf"(?:{_WORK})?(?:also |dual )?(?:licensed|released|distributed|(?:made )?available|published|provided|shared|dedicated to the public domain) under "
           r"(?:(?:the )?(?:terms(?: and conditions)?|conditions) of )?(?:either (?:of )?)?(?:the |an? )?|(?:software |project |code )?licenses? (?:the )?")
_BEHIND = (r"(?: licenses?)?(?: the license)?(?: at your option)?(?: unless(?: [^ \n]+){1,4} (?:noted|stated|specified|indicated))?"
           r"(?: see(?: [^ \n]+){1,8}? for(?: [^ \n]+){0,2} (?:details|information|text|terms))?")
_OR = r" (?:and|or)(?! (?:later|newer|any|at|revised))(?: the)? "
_SPDX = "spdx license identifier "
#: Texts with none of these have no notice.
_NOTICE_HINT = r"licen[sc]|(?:released|distributed|available|published|provided|shared|domain)\s+under|creative\s+commons|(?<![a-z])cc(?:0|[ -]by)"

#: Licences with the sentences that must follow each other, first the longer rules; a licence may have several.
#: One with "!" must not follow, up to where the sentence before it comes again.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "!bsd-endorsement"]),
    ("Apache-2.0", ["apache-2.0-notice", "apache-compliance"]),
    ("Apache-2.0", ["apache-title"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    *((license, [f"{license.lower()}-title"]) for license in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "AGPL-3.0", "MPL-2.0", "EPL-2.0", "Unlicense")),
    *((license, [f"{license.lower()}-notice"]) for license in NAMES),
]


#: A line end, or a stop, colon, semicolon, question or exclamation mark before white space: a sentence may begin or end here.
END = r"[\r\n]|[.!?:;](?=\s|$)"
OTHER = r"[^\p{L}\p{N}]"


def _openings(known: list[str]) -> str:
    """A pattern of the first two words of known plain sentences, or of the only one."""
    seconds: dict[str, set[str]] = {}
    for first, *others in map(str.split, known):
        seconds.setdefault(first, set()).update(others[:1] or [""])
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(first if "" in then else rf"{first}{OTHER}++(?:{'|'.join(sorted(then))})"
                                             for first, then in sorted(seconds.items())) + ")"


def _whole(known: list[str]) -> str:
    """A pattern of known plain sentences, in which ends may also stand."""
    name = r"[^ \n]+(?:[ \n][^ \n]+){0,11}?"
    return "|".join(s.replace(" ", r"[ \n]").replace("*", name) for s in sorted(known, key=len, reverse=True))


def _notices() -> str:
    """A pattern of sentences that put a work under licences, and of titles: names that say "license" or Creative Commons."""
    name = "(?:" + "|".join(NAMES.values()) + ")"
    named = rf"(?:{_BEFORE}){name}(?:{_OR}{name})*{_BEHIND}"
    title = rf"(?:the )?(?=[^\n]*(?:license|creative commons|cc0|cc by)){name}"
    return _across(rf"{_SPDX}[^\n]+|{named}|{title}")


def _across(pattern: str) -> str:
    """The same pattern where a sentence end may stand for each space outside of character classes."""
    return re.sub(r"\[[^\]]*\]| ", lambda m: r"[ \n]" if m[0] == " " else m[0], pattern)


def _licenses_of(notice: Column) -> Column:
    """The ids of the licences that one notice names, joined by "and" or "or"; what follows "with" is an exception to one."""
    names = F.regexp_replace(notice, rf"^(?:{_SPDX}|{_BEFORE}|the )", "")
    ids = lambda part: F.coalesce(*(F.when(part.rlike(rf"^(?:{name}){_BEHIND}$"), f"{license.lower()}-notice") for license, name in NAMES.items()))
    return F.array_compact(F.transform(F.split(names, _OR), lambda part: let(F.regexp_replace(part, " with .*", ""), ids)))


def sentence_ids(text: Column, sentences: dict[str, list[str]] | None = None) -> Column:
    """The ids of the known sentences of a text, in order; notices, which name licences, are known unless ``sentences`` are given.

    Lines may end sentences or only be wrapped, and stops may belong to
    abbreviations.  So a known sentence must begin and end where a sentence can,
    and may run across such places.  Texts without the first words of any are
    only searched for those.
    """
    known = {plain(s): name for name, forms in (sentences or SENTENCES).items() for s in forms}
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    named = [(_whole([s]), name) for s, name in known.items() if "*" in s]
    name_of = lambda s: F.coalesce(F.try_element_at(table, s), *(F.when(s.rlike(f"^(?:{form})$"), name) for form, name in named))
    wanted, hints = _whole(list(known)), _openings(list(known))
    if sentences is None:
        wanted, hints = f"{wanted}|{_notices()}", f"{hints}|{_NOTICE_HINT}"

    def ids(sentence: Column) -> Column:
        one = F.array_compact(F.array(name_of(sentence)))
        return one if sentences else F.when(F.size(one) > 0, one).otherwise(_licenses_of(sentence))

    def look(low: Column) -> Column:
        words = F.regexp_replace(F.regexp_replace(low, END, "\n"), r"[^\p{L}\p{N}\n]+", " ")
        words = F.btrim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"), F.lit(" \n"))
        words = F.regexp_replace(words, "licence", "license")
        found = F.regexp_extract_all(words, F.lit(rf"(?<![^\n])(?:{wanted})(?![^\n])"), F.lit(0))
        return F.flatten(F.transform(found, lambda s: let(F.translate(s, "\n", " "), ids)))

    return let(F.lower(text), lambda low: F.when(low.rlike(hints), look(low)).otherwise(F.array().cast("array<string>")))


def _follow(sequence: Column, needed: list[str]) -> Column:
    """Whether the sentences of a rule follow each other in a sequence like ``<a><b>``."""
    wanted = [f"<{i}>" for i in needed if i[0] != "!"]
    found = sequence.like("%" + "%".join(wanted) + "%")
    if needed[-1][0] == "!":
        parts = F.split(sequence, wanted[-1])
        found &= F.exists(F.slice(parts, 2, F.size(parts)), lambda part: ~part.contains(f"<{needed[-1][1:]}>"))
    return found


def find_licenses(docs: DataFrame, text_col: str = "text", sentences: dict[str, list[str]] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None, name: str = "licenses") -> DataFrame:
    """Add a struct ``name``: ``sentences``, the ids found in order, and ``licenses``, those whose rules match.

    Licences are listed once, in the order of the rules.  Null, empty and other
    texts without a known sentence have empty lists.  Rows are judged alone, so
    nothing is shuffled; an input column called ``name`` is replaced.
    """
    none = F.array().cast("array<string>")

    def licenses(sequence: Column) -> Column:
        return F.array_distinct(F.array_compact(F.array(*(F.when(_follow(sequence, needed), F.lit(license)) for license, needed in rules or RULES))))

    def judged(ids: Column) -> Column:
        matched = F.when(F.size(ids) > 0, let(F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")), licenses)).otherwise(none)
        return F.struct(ids.alias("sentences"), matched.alias("licenses"))

    return docs.withColumn(name, let(sentence_ids(F.coalesce(F.col(text_col), F.lit("")), sentences), judged))
