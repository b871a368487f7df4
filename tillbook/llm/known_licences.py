"""The built-in licence catalog: full licence texts, standard headers and one-line notices."""

from collections.abc import Iterator
from importlib.resources import files

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Maps each SPDX id to the full text of a short licence, or the standard header of a long one.
LICENCE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_OPENING + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_OPENING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.""",
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# Maps each SPDX id to the aliases used in titles and notices.
_LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause", "Zero-Clause BSD"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "Modified BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": [],
}
_GNU_FAMILIES = {
    "AGPL": ("Affero", ["3.0"]),
    "GPL": ("", ["2.0", "3.0"]),
    "LGPL": ("Lesser", ["2.1", "3.0"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Prefixes of one-line licence notices.
_NOTICE_SUBJECTS = (
    "",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")
# Copies of a long licence often end at this line, omitting the appendix on how to apply it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_full_texts() -> dict[str, str]:
    """Load the licence files bundled in `licence_texts`, keyed by SPDX id."""
    paths = sorted(
        (files(__package__) / "licence_texts").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".txt")
    }


def entries() -> Iterator[tuple[str, str]]:
    """Yield (licence id, text) pairs for each licence, with and without a title, and for each notice variant."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    names = {
        licence: [licence, *aliases]
        for licence, aliases in (
            _LICENCE_NAMES | dict(_generate_family_names())
        ).items()
    }
    for licence, base_names in names.items():
        names[licence] = [
            f"{article} {name} {suffix}"
            for name in base_names
            for article in ("", "the")
            for suffix in ("", "License")
        ]
        for subject in _NOTICE_SUBJECTS:
            yield from (
                (licence, f"{subject} {verb} under {name}")
                for verb in _NOTICE_VERBS
                for name in names[licence]
            )
        yield licence, f"SPDX-License-Identifier: {licence}"
    for licence, text in LICENCE_TEXTS.items():
        for title in ["", *names.get(licence, [])]:
            yield from (
                (licence, f"{title}\n{rights_notice}\n{text}")
                for rights_notice in ("", "All rights reserved.")
            )
    for licence, text in load_full_texts().items():
        yield licence, text
        terms, end_marker, appendix = text.partition(_END_OF_TERMS)
        if appendix.strip():
            yield licence, terms + end_marker


def _generate_family_names() -> Iterator[tuple[str, list[str]]]:
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        for version in versions:
            name = f"GNU {qualifier} General Public License"
            short_version = version.removesuffix(".0")
            yield f"{family}-{version}", [
                f"{family}v{short_version}",
                f"{name} v{version}",
                f"{name}, version {short_version}",
            ]
    for terms in _CREATIVE_COMMONS:
        name = "Creative Commons " + "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items():
            yield f"CC-{terms}-{version}", [
                f"{name} {version}",
                f"{name} {version} {jurisdiction}",
            ]
