"""Texts by which licences are known: notices, and licences in full.

Each entry is a licence identifier and a text that grants it.  Copyright lines
are left out, as they differ from work to work.

Covered in full: 0BSD, Apache-2.0, BSD-2-Clause, BSD-3-Clause, CC-BY-SA-4.0,
CC0-1.0, GPL-2.0, GPL-3.0, ISC, LGPL-2.0, LGPL-2.1, LGPL-3.0, MIT, MPL-2.0,
OFL-1.1, Unlicense and Zlib.  Notices and SPDX tags are known for these and the
others in ``NAMES``.  GNU licences have one identifier per version, whether or
not later versions are allowed.
"""

from itertools import permutations
from pathlib import Path

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

# How notices call each licence.
NAMES = {
    "0BSD": ["the BSD Zero Clause License", "the Zero-Clause BSD License"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPL-3.0 License",
                 "the GNU AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "the Apache-2.0 License",
                   "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPL-2.0 License", "the GNU GPLv2",
                "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPL-3.0 License", "the GNU GPLv3",
                "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPL-2.1 License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPL-3.0 License"],
    "MIT": ["the MIT License", "MIT", "the MIT License (MIT)"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License Version 2.0",
                "the MPL 2.0"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1", "the SIL Open Font License 1.1"],
    "Unlicense": ["the Unlicense", "The Unlicense License"],
    "Zlib": ["the zlib License"],
}
_WAYS = [*("Licensed under", "Released under", "Distributed under", "Available under", "Published under"),
         *(f"This {work} is {way} under" for way in ("licensed", "released", "distributed")
           for work in ("work", "project", "software", "program", "library", "package", "code", "file", "repository"))]
_ENDINGS = ["", " - see the LICENSE file for details", " - see the LICENSE.md file for details", ". See LICENSE for details",
            ". See LICENSE for more information", ". See the LICENSE file for details"]

_GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation{range}

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
"""
_GNU = [("GPL", "General Public License", ("2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("AGPL", "Affero General Public License", ("3",))]

_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/.
"""


def _tags() -> list[tuple[str, str]]:
    """SPDX tags of one licence, and of a choice between two."""
    names = [(licence, tag) for licence in NAMES
             for tag in ([licence, f"{licence}-only", f"{licence}-or-later", f"{licence}+"] if "GPL" in licence else [licence])]
    choices = [(licence, f"{a} OR {b}") for (x, a), (y, b) in permutations(names, 2) for licence in (x, y)]
    return [(licence, f"SPDX-License-Identifier: {tag}") for licence, tag in names + choices]


def _notices() -> list[tuple[str, str]]:
    short = [(licence, f"{way} {name}{ending}") for licence, names in NAMES.items()
             for name in names for way in _WAYS for ending in _ENDINGS]
    gnu = []
    for family, name, versions in _GNU:
        for version in versions:
            licence = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            for later in (f"; either version {version} of the License, or (at your option) any later version.",
                          f"; version {version} of the License.", f"; version {version}."):
                gnu += [(licence, _GNU_NOTICE.format(work=work, name=name, range=later)) for work in ("program", "library", "file")]
    return short + gnu + [("MPL-2.0", _MPL_NOTICE.format(scheme="https"))]


def _full_texts() -> list[tuple[str, str]]:
    """Texts of the folder ``licences``: a file is named by its licence, and after ``~`` by its edition.

    Terms are also known without the title and address before them and the
    advice on use after them; lists also without their numbers.
    """
    texts = []
    for file in sorted((Path(__file__).parent / "licences").glob("*.txt")):
        licence, text = file.stem.split("~")[0], file.read_text("utf-8")
        texts.append((licence, text))
        terms, end = text.find("TERMS AND CONDITIONS"), text.find("END OF TERMS AND CONDITIONS")
        if end > 0:
            terms = text.rfind("\n", 0, terms) + 1
            texts += [(licence, text[:end]), (licence, text[:end + 27]), (licence, text[terms:end])]
        if licence.startswith("BSD"):
            texts.append((licence, text.replace("\n1. ", "\n").replace("\n2. ", "\n").replace("\n3. ", "\n")))
    bsd = [(licence, f"{title}\n\n{text}") for licence, text in texts if licence.startswith("BSD")
           for title in (f"BSD {licence[4]}-Clause License", f"The {licence[4]}-Clause BSD License")]
    return texts + bsd


LICENCE_TEXTS = [
    *_tags(),
    *_notices(),
    *_full_texts(),
    ("Apache-2.0", _APACHE_NOTICE),
    ("ISC", "ISC License" + _ISC_GRANT + _ISC_WARRANTY),
    ("ISC", _ISC_GRANT + _ISC_WARRANTY),
    ("MIT", "MIT License" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)" + _MIT_GRANT),
    ("MIT", _MIT_GRANT),
]
