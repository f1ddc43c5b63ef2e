import textwrap

import pytest

from contrail.llm.licence_rules import SENTENCES, find_licences, licences_of, sentence_names

FIRST = {name: forms[-1] for name, forms in SENTENCES.items()}


def full(*names, mark="."):
    return "\n".join(textwrap.fill(f"{i}. {FIRST[n]}{'' if FIRST[n][-1] == ':' else mark}", 60) for i, n in enumerate(names, 1))


def test_notices_full_texts_and_odd_rows(spark):
    texts = {
        1: ("Some words\nReleased under the MIT License.", ["MIT"]),
        2: ("ab. LICENSED under  the Apache License,\nVersion 2.0. More words.", ["Apache-2.0"]),
        3: ("Licensed under CC BY-NC 4.0\nand a line without end", ["CC-BY-NC-4.0"]),
        4: (full("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), ["BSD-3-Clause"]),
        5: (full("bsd-grant", "bsd-source", "bsd-binary"), ["BSD-2-Clause"]),
        6: (full("bsd-source", "bsd-grant"), []),
        7: (full("mit-grant", "mit-condition") + "\n\n" + full("gpl-terms", "mit-notice"), ["MIT", "GPL-3.0-or-later"]),
        8: ("We never said released under the MIT License.", []), 9: (None, []), 10: ("", []), 11: ("word " * 50_000, [])}
    table = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, licences string")
    got = {r.doc_id: r for r in find_licences(table).collect()}
    assert {i: r.licences for i, r in got.items()} == {i: w for i, (_, w) in texts.items()}
    assert got[6].sentences == ["bsd-source", "bsd-grant"]
    assert find_licences(table.limit(0)).count() == 0


GNU = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License"


@pytest.mark.parametrize("text,licences", [
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\nint x;", ["GPL-2.0-or-later", "MIT"]),
    ("# SPDX-License-Identifier: (LGPL-2.1+ AND BSD-3-Clause)", ["LGPL-2.1-or-later", "BSD-3-Clause"]),
    ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", ["GPL-2.0-only"]),
    (GNU.format("This program", ";", "") + " as published by the Free Software Foundation; either version 2 of the License, or (at your option) "
     "any later version.", ["GPL-2.0-or-later"]),
    (GNU.format("This library", ";", "Lesser ") + "\nas published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) "
     "any later version.", ["LGPL-2.1-or-later"]),
    (GNU.format("This program", ";", "") + " version 2 as published by the Free Software Foundation.", ["GPL-2.0-only"]),
    ("Licensed under the AGPLv3.", ["AGPL-3.0-only"]), ("Released under the GNU Affero General Public License v3.0 or later", ["AGPL-3.0-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("The text is available under CC BY-NC-ND 3.0", ["CC-BY-NC-ND-3.0"]), ("License: CC0 1.0 Universal", ["CC0-1.0"]),
    ("To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nEveryone", ["GPL-2.0-only"]),
    (FIRST["isc-grant"] + ".", ["ISC"]), ("\n".join((FIRST["mit-grant"] + "\n\n" + FIRST["mit-condition"]).replace("\n\n", " \n\n ").split(" ")), ["MIT"]),
    ("Licensed under the Apache License, Version 2.0 or the MIT license", ["Apache-2.0", "MIT"]),
    ("This crate is dual-licensed under MIT or Apache-2.0.", ["MIT", "Apache-2.0"]),
    ("Licensed under either of the MIT license or the GPL version 2 or later, at your option.", ["MIT", "GPL-2.0-or-later"]),
    ("## License\n\nMIT", ["MIT"]), ("License\n=======\n\n\nApache-2.0 © Ann Example\n\nMIT", ["Apache-2.0"]), ("## Licence\n\nSee below.\n\nMIT", []),
    ("This project uses the MIT license", ["MIT"]), ("The project is MIT licensed", ["MIT"]), ("Apache 2.0 licensed.", ["Apache-2.0"]),
    ("The project is not MIT licensed. It is not licensed under MIT or Apache-2.0. This project uses no MIT license.", []),
    (textwrap.fill(GNU.format("This program", ";", "") + " as published by the Free Software Foundation; either version 2 of the License, or (at your "
                   "option) any later version.", 15), ["GPL-2.0-or-later"]),
    ("The talks were released under the new law.", []), ("Licensed under the GPL.", []), ("This book is available by mail.", [])])
def test_common_licences_and_wordings(text, licences):
    assert licences_of(sentence_names(text)) == licences
