"""Widely used licence texts and the notices that name a licence, as published.

Long texts are in ``license_files``, a file for each licence; a file added there is known too.
"""

from __future__ import annotations

import re
from importlib import resources

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEXTS = {"MIT": MIT, "ISC": ISC, "BSD-2-Clause": BSD_2}

#: Titles that files put above the texts published without one.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"],
}
#: How many paragraphs the title of the other texts has, where it is not one.
TITLE_PARAGRAPHS = {"CC0-1.0": 2}

#: Names that notices use for each licence.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL, version 3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL, version 2"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
}

#: How a notice says that a work is under a licence.
NOTICES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This software is released under {}."]


def full_texts() -> dict[str, str]:
    """The full text of each licence."""
    files = resources.files("tillsync.llm").joinpath("license_files").iterdir()
    return TEXTS | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}


def forms(text: str) -> list[str]:
    """A full text and what is left of it without the advice around its terms."""
    end = "END OF TERMS AND CONDITIONS"
    terms = text.split(end)[0]
    parts = re.split(r"\n={60,}\n", text)
    return list(dict.fromkeys([text, terms, terms + end, *parts[2:3]] if end in text else [text, *parts[2:3]]))


def titled(key: str, text: str) -> list[str]:
    """A full text with and without its title, and with its conditions numbered or not where files do both."""
    if key in TITLES:
        bodies = [text, re.sub(r"(?m)^\d\. ", "", text)]
        return [*bodies, *(f"{title}\n\n{body}" for title in TITLES[key] for body in bodies)]
    paragraphs = re.split(r"\n\s*\n", text.strip())
    return ["\n\n".join(paragraphs[n:]) for n in range(TITLE_PARAGRAPHS.get(key, 1) + 1)]


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of every full text and notice."""
    texts = [(key, form) for key, text in full_texts().items() for part in forms(text) for form in titled(key, part)]
    notices = [(key, form.format(name)) for key, names in NAMES.items() for name in names for form in NOTICES]
    return [*texts, *notices]
