"""Notices and short texts by which software and works name their licence."""

# Words that tell a licence from its relatives, as numbers do.
TELLING = frozenset(b"lesser library affero nc nd sa noncommercial noderivatives sharealike neither endorse".split())


def _gnu(title: str, version: str, work: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {title}, version {version}.",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as"
        f" published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    ]


def _creative_commons(short: str, title: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {title} 4.0 International License."]


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

_TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above"
        " copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "Apache-1.0": ["Licensed under the Apache License, Version 1.0."],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1") + _gnu("Lesser General Public License", "2.1", "library")[1:],
    "LGPL-3.0": _gnu("Lesser General Public License", "3") + _gnu("Lesser General Public License", "3", "library")[1:],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any"
        " purpose, commercial or non-commercial, and by any means.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}

# What the licences are called where software names them.
TITLES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License v2", "GNU GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3", "GNU GPL version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License v3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
}

# The first lines of whole licences.
HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def _named(name: str) -> list[str]:
    """The short ways to name a licence: its SPDX line, its heading, and under or of the title."""
    titled = [f"{word} the {title}" for title in TITLES.get(name, []) for word in ("under", "terms of")]
    return [f"SPDX-License-Identifier: {name}", *titled, *([HEADINGS[name]] if name in HEADINGS else [])]


NOTICES = {name: [*texts, *_named(name)] for name, texts in _TEXTS.items()}
