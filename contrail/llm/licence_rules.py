"""Licences stated in texts, recognised sentence by sentence.

Sentences are compared in lower case, without marks and with single spaces. Known
ones are mapped to identifiers, and the sequence of identifiers in a text is read
against rules, the first that fits at each place winning. Short notices, SPDX lines,
titles and sentences with names in them are read by patterns, which give the licence
and its version at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.llm.texts import id_and_text, slices

#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "apache-notice": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
                      "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "apache-basis": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                     "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "apache-terms": ["See the License for the specific language governing permissions and limitations under the License"],
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This software is released under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                  "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                  "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
                  "is furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3",
                    "Released under the GNU General Public License, version 3"],
    "gpl-terms": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-notice": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                   "in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                  "from this software without specific prior written permission"],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v"],  # "v." ends a sentence
    "isc-grant": [f"Permission to use, copy, modify, {link} distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies" for link in ("and", "and/or")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
                   "and redistribute it freely, subject to the following restrictions:"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                    "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
                    "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to "
                    "do so, all subject to the following:"],
}
#: Licence and the identifiers that state it, in order. Earlier rules win.
RULES = [
    ("Apache-2.0", ["apache-notice", "apache-copy", "apache-basis", "apache-terms"]), ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-notice", "mit-grant", "mit-condition"]), ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-notice"]),
    ("GPL-3.0-or-later", ["gpl-terms"]), ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]), ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl2-notice"]), ("ISC", ["isc-grant"]), ("0BSD", ["0bsd-grant"]), ("Unlicense", ["unlicense-grant"]),
    ("Zlib", ["zlib-grant"]), ("BSL-1.0", ["boost-grant"]),
]
#: Sentences end at a mark before white space or at an empty line.
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n")
MARKS = re.compile(r"[\W_]+")


def normal(sentence: str) -> str:
    """Lower case, words parted by single spaces."""
    return MARKS.sub(" ", sentence.lower()).strip()


KNOWN = {normal(s): name for name, forms in SENTENCES.items() for s in forms}
#: Parts of patterns, all for normal sentences: a version, and whether later ones are allowed.
VERSION = r" ?(?:version |v ?)?(?P<major>\d)(?: (?P<minor>\d))?"
LATER = r"(?P<later>(?: or)?(?: at your option)?(?: any)? (?:later|newer)(?: version)?)"
#: Names of licences. Braces take what the pattern found.
NAMES = [(licence, re.compile(rf"(?:{name})(?: licen[cs]e)?")) for licence, name in [
    ("MIT", r"mit(?: x11)?|expat"), ("Apache-{major}.{minor}", rf"apache(?: software)?(?: licen[cs]e)?{VERSION}"),
    ("{gnu}GPL-{major}.{minor}-{later}", rf"(?:gnu )?(?:(?P<gnu>lesser |library |affero )?(?:general )?public licen[cs]e(?: [la]?gpl)?|(?P<short>[la])?gpl)"
                                         rf"(?: licen[cs]e)?{VERSION}(?: of the licen[cs]e)?(?:{LATER}| only)?"),
    ("MPL-{major}.{minor}", rf"(?:mozilla public licen[cs]e|mpl)(?: mpl)?{VERSION}"),
    ("EPL-{major}.{minor}", rf"(?:eclipse public licen[cs]e|epl)(?: epl)?{VERSION}"),
    ("CC-BY{nc}{kind}-{major}.{minor}", rf"(?:creative commons|cc) (?:attribution|by)(?P<nc> non ?commercial| nc)?"
                                        rf"(?P<kind> share ?alike| sa| no ?deriv(?:ative)?s(?: works)?| nd)?(?: licen[cs]e)?{VERSION}"
                                        r"(?: international| unported| generic)?(?: public)?"),
    ("CC0-1.0", r"(?:creative commons )?(?:cc0|zero)(?: v?1 0)?(?: universal)?(?: public domain dedication)?"),
    ("BSD-3-Clause", r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd|bsd 3 clause new or revised"),
    ("BSD-2-Clause", r"bsd 2 clause|2 clause bsd|(?:simplified|freebsd) bsd|bsd 2 clause simplified"),
    ("0BSD", r"0bsd|zero clause bsd|bsd zero clause"), ("ISC", "isc"), ("Unlicense", "unlicense"), ("Zlib", "zlib"),
    ("BSL-1.0", r"(?:boost software(?: licen[cs]e)?|bsl) ?(?:version |v ?)?1 0")]]
#: Sentences that hold the name of a licence, and lines that list identifiers.
NOTICE = re.compile(r"(?:(?:(?:this|the|our|all) (?:\w+ ){1,5}?(?:is|are) )?(?:free software )?(?:dual )?(?:licen[cs]ed|released|distributed|published|provided|"
                    r"available|made available|covered)(?: to you)? (?:under|by)(?: the terms(?: and conditions)? of)?|licen[cs]e)(?: the| an?)? (?P<name>.+?)(?: see .*)?")
USED = re.compile(r"(?:this|the|our) (?:\w+ ){1,5}?uses (?:the |an? )?(?P<name>.+ licen[cs]es?)"
                  r"|(?:(?:this|the|our|all) (?:\w+ ){1,5}?(?:is|are) )?(?:dual )?(?P<other>.+?) (?:dual )?licen[cs]ed")
LISTED = "spdx license identifier "
#: Words between and around the names in a list of licences.
LINKS = {"or", "and", "either", "of", "both", "the", "a", "an", "at", "your", "option", "licenses", "licences"}
#: Headings above the bare name of a licence, and what may follow the name there.
HEADINGS = {"license", "licence", "licenses", "licences", "licensing"}
OWNER = re.compile(r"©|\(c\)|copyright", re.IGNORECASE)
FREE_SOFTWARE = re.compile(r"(?:this )?(?:\w+ ){1,5}?is free software you (?:can|may) redistribute it and or modify it under the terms of the "
                           r"(?P<name>gnu (?:lesser |library |affero )?general public license)(?P<first> version \d(?: \d)?)? as published by the free software "
                           r"foundation(?: either)?(?P<then> version \d(?: \d)?)?(?: of the license)?(?P<later> or at your option any later version)?")
#: First lines of whole licence texts, which carry a date.
TITLE = re.compile(r"(?P<name>(?:gnu (?:lesser |library |affero )?general public|apache) license version \d(?: \d)?) (?:\d+ )?(?:january|february|june|november) \d{4}"
                   r"|(?P<other>mozilla public license version \d \d|eclipse public license v \d \d|cc0 1 0 universal)")
WAIVER = re.compile(r"to the extent possible under law .+ waived all copyright and related or neighbou?ring rights to .+")
BSD_NAMES = re.compile(r"neither the names? of .+ may be used to endorse or promote products derived from this software without specific prior written permission")
#: Words that all sentences read by patterns hold.
HINTS = re.compile(r"\b(?:under|by|licen[cs]e[ds]?|cc0|waived|endorse)\b")
#: Characters over which a sentence is joined: the longest known one, with room for names.
LONGEST = max(map(len, KNOWN)) + 100
OPENINGS = {s.split()[0] for s in KNOWN}


def named_licence(name: str) -> str | None:
    """SPDX identifier of a licence's name in a normal sentence. GNU and Creative Commons
    licences without a version have none."""
    for licence, pattern in NAMES:
        if found := pattern.fullmatch(name):
            part = {k: (v or "").strip() for k, v in found.groupdict().items()}
            part["minor"] = part.get("minor") or "0"
            part["gnu"] = {"l": "L", "a": "A"}.get((part.get("gnu") or part.get("short") or "")[:1], "")
            part["later"] = "or-later" if part.get("later") else "only"
            part["nc"] = "-NC" if part.get("nc") else ""
            part["kind"] = {"s": "-SA", "n": "-ND"}.get(part.get("kind", "")[:1], "")
            return licence.format(**part)
    return None


def listed_licences(words: list[str]) -> tuple[list[str], list[str]]:
    """Licences named one after another in normal words, and the words that are no part of a name."""
    found, others, i = [], [], 0
    while i < len(words):
        past, name = next(((k, x) for k in range(min(len(words), i + 20), i, -1) if (x := named_licence(" ".join(words[i:k])))), (i + 1, None))
        (found if name else others).append(name or words[i])
        i = past
    return found, others


def named_licences(names: str) -> list[str]:
    """Licences of a name, or of a list such as "the apache license version 2 0 or mit". Other
    words, a "not" for one, make it no list."""
    if name := named_licence(names):
        return [name]
    found, others = listed_licences(names.split())
    return found if LINKS.issuperset(others) else []


def read_sentence(sentence: str) -> list[str]:
    """What a normal sentence is: the identifier of a known one, or the licences that it names."""
    if sentence in KNOWN:
        return [KNOWN[sentence]]
    if not HINTS.search(sentence):
        return []
    if found := FREE_SOFTWARE.fullmatch(sentence):
        version = found["first"] or found["then"]
        return named_licences(found["name"] + version + (found["later"] or "")) if version else []
    if found := TITLE.fullmatch(sentence):
        return named_licences(found["name"] or found["other"])
    if WAIVER.fullmatch(sentence):
        return ["CC0-1.0"]
    if BSD_NAMES.fullmatch(sentence):
        return ["bsd-names"]
    if found := NOTICE.fullmatch(sentence):
        return named_licences(found["name"])
    found = USED.fullmatch(sentence)
    return named_licences(found["name"] or found["other"]) if found else []


def hinted(lines: list[str]) -> list[bool]:
    """For each line, whether a sentence that starts there can reach a word of the patterns."""
    reach, left = [], -1
    for line in reversed(lines):
        left = LONGEST if HINTS.search(line) else left - len(line) - 1
        reach.append(left >= 0)
    return reach[::-1]


def sentence_names(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, and licences named by others, in
    order. A sentence may start or end at a line end without a mark, and may be wrapped
    over any number of lines. A bare name counts under a heading such as "License"."""
    found, headed = [], False
    for stretch in SENTENCE_END.split(text):
        lines = [x for line in stretch.split("\n") if (x := normal(line.replace("+", " or later") if "SPDX" in line else line))]
        if not lines:
            continue
        if headed:
            found += named_licences(normal(OWNER.split(stretch, maxsplit=1)[0]))
        headed = lines[-1] in HEADINGS
        i, reach = 0, hinted(lines)
        while i < len(lines):
            step = 1
            if lines[i].startswith(LISTED):
                found += listed_licences(lines[i][len(LISTED):].split())[0]
            elif lines[i].split(" ", 1)[0] in OPENINGS or reach[i]:
                joined = []
                for line in lines[i:]:
                    joined.append(f"{joined[-1]} {line}" if joined else line)
                    if len(joined[-1]) > LONGEST:
                        joined.pop()
                        break
                for past in range(len(joined), 0, -1):
                    if names := read_sentence(joined[past - 1]):
                        found += names
                        step = past
                        break
            i += step
    return found


def licences_of(names: list[str]) -> list[str]:
    """Licences stated by a sequence of identifiers, each once, in order."""
    found, i = [], 0
    while i < len(names):
        named = None if names[i] in SENTENCES else names[i]
        licence, rule = next(((x, r) for x, r in RULES if names[i:i + len(r)] == r), (named, [None]))
        if licence and licence not in found:
            found.append(licence)
        i += len(rule)
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences stated in every whole text.

    Returns ``doc_id, licences`` (identifiers of the SPDX list, in order of mention)
    and ``sentences`` (the known sentences met, also those that no rule completes, and
    the licences named by other sentences).
    Both are empty for null or empty texts. Other columns are not looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.string())
        for part in slices(batches):
            names = [sentence_names(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(licences_of, names), kind), pa.array(names, kind)],
                                             ["doc_id", "licences", "sentences"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, licences array<string>, sentences array<string>")
