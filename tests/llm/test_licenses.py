"""Notices are found whole or slightly changed, and nothing else is."""

from __future__ import annotations

from random import Random

from eventlake.llm.contamination import words_of
from eventlake.llm.licenses import Scanner, align, scan_licenses
from eventlake.llm.license_texts import NOTICES


def test_alignment():
    a, b = b"x a b c d x e f".split(), b"a b q d x e g f".split()
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs) and len(pairs) == 6
    assert align([], b) == [] and align(a, a) == [(i, i) for i in range(len(a))]


def test_notices(spark, documents):
    mit, apache = NOTICES["MIT"], NOTICES["Apache-2.0"]
    filler = "the words of this text are not under any terms at all. " * 40
    rows = [(1, filler + mit[0] + filler), (2, mit[1].replace("furnished", "given")), (3, f"{apache[1]}\n{filler}{mit[0].upper()} {mit[0]}")]
    rows += [(4, filler), (5, None), (6, ""), (None, "Licensed under CC BY-NC 4.0."), (7, "the license under released mit the")]
    found = {r.doc_id: [m.license for m in r.licenses] for r in scan_licenses(documents(rows)).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["Apache-2.0", "MIT", "MIT"], 4: [], 5: [], 6: [], None: ["CC-BY-NC-4.0"], 7: []}
    assert scan_licenses(documents([])).collect() == []


def test_relatives_are_told_apart(spark, documents):
    gnu, bsd = "This work is licensed under the GNU", NOTICES["BSD-3-Clause"][0]
    cases = {f"{gnu} General Public License, version 2.": "GPL-2.0", f"{gnu} Lesser General Public License, version 3.": "LGPL-3.0"}
    cases |= {"Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under the Apache License, Version 1.0.": "Apache-1.0"}
    cases |= {bsd: "BSD-3-Clause", bsd[: bsd.index(" Neither")]: "BSD-2-Clause", f"{gnu} General Public License, version 7.": None}
    cases |= {text: name for name, texts in NOTICES.items() for text in texts}
    found = {r.text: [m.license for m in r.licenses] for r in scan_licenses(documents(list(enumerate(cases)))).collect()}
    assert found == {text: [name] if name else [] for text, name in cases.items()}


def test_short_names_and_whole_licences():
    bsd = NOTICES["BSD-2-Clause"][0]
    cases = {
        "This project is licensed under the MIT License": "MIT",
        "Licensed under the MIT license": "MIT",
        "distributed under the terms of the MIT license.": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/": "Apache-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "LGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "GPL-3.0",
        "available under the GPLv2": "GPL-2.0",
        bsd: "BSD-2-Clause",
        bsd[: bsd.index(" Redistributions in binary")]: None,
        "SPDX-License-Identifier: Apache-3.0": None,
        "er kam mit dem Zug under the license": None,
    }
    scanner = Scanner(NOTICES, 0.85)
    assert {text: [m["license"] for m in scanner.matches(text.encode())] for text in cases} == {t: [n] if n else [] for t, n in cases.items()}


def test_no_notice_is_missed():
    """Aligning every template at every word finds nothing that the scanner doesn't."""
    random, scanner = Random(2), Scanner(NOTICES, 0.85)
    short = [text for texts in NOTICES.values() for text in texts if len(text) < 120]
    for _ in range(60):
        words = [w for _ in range(3) for w in [*random.choices(["the", "license", "under", "x"], k=4), *random.choice(short).split()]]
        for _ in range(2):
            words[random.randrange(len(words))] = random.choice(["mit", "2", "lesser", "y"])
        data = " ".join(words).encode()
        plain, found = words_of(data), scanner.matches(data)
        taken = {n for m in found for n in range(m["start"], m["end"])}
        for _, template in scanner.templates:
            if len(template) <= 6:  # these must align whole
                for at in range(len(plain) - len(template) + 1):
                    assert plain[at : at + len(template)] != template or taken.intersection(range(at, at + len(template)))
