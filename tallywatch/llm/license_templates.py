"""Text templates for detecting common public licences, labelled by SPDX identifier."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """A licence text variant. A passage matches only if it contains every word in ``required``.

    Short notices differ mainly in the licence name and version, so those words are required.
    """

    license: str
    terms: str
    text: str
    required: str = ""


# Phrases that precede the licence name in a one-sentence notice.
_SUBJECTS = ("", "This work is", "This software is", "This project is", "Content is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")

# SPDX identifier -> (terms, required keywords, licence names used in notices).
_NAMED_LICENSES = {
    "MIT": ("permissive", "MIT", ["MIT License"]),
    "ISC": ("permissive", "ISC", ["ISC License"]),
    "BSD-2-Clause": (
        "permissive",
        "BSD 2",
        ["BSD 2-Clause License", "2-Clause BSD License"],
    ),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3",
        ["BSD 3-Clause License", "3-Clause BSD License"],
    ),
    "Apache-2.0": (
        "permissive",
        "Apache 2",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla 2",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "CC0-1.0": ("public-domain", "CC0", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public-domain", "Unlicense", ["Unlicense"]),
}

# Abbreviation -> (qualifier before "General Public License", versions).
_GNU_LICENSES = {
    "GPL": ("", ["2", "3"]),
    "LGPL": ("Lesser", ["2.1", "3"]),
    "AGPL": ("Affero", ["3"]),
}

# Creative Commons: terms for each combination of conditions, condition names, and versions.
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Standard licence texts and file headers, without their copyright lines.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)


def standard_templates() -> list[Template]:
    """Build the default templates: full texts, file headers, SPDX tags and one-sentence notices."""
    templates = [
        Template("MIT", "permissive", MIT_TEXT),
        Template("ISC", "permissive", ISC_TEXT),
        Template("BSD-2-Clause", "permissive", BSD_CONDITIONS + BSD_DISCLAIMER),
        Template(
            "BSD-3-Clause",
            "permissive",
            BSD_CONDITIONS + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
        ),
        Template("Apache-2.0", "permissive", APACHE_HEADER),
        Template("MPL-2.0", "copyleft", MOZILLA_HEADER),
        Template("Unlicense", "public-domain", UNLICENSE_HEADER),
        Template("LicenseRef-all-rights-reserved", "reserved", "All rights reserved."),
    ]
    for spdx_id, (terms, required, names) in _NAMED_LICENSES.items():
        templates += _generate_notices(spdx_id, terms, required, names)
    for abbrev, (variant, versions) in _GNU_LICENSES.items():
        name = f"GNU {variant} General Public License"
        for version in versions:
            spdx_id = f"{abbrev}-{float(version)}"
            required = f"{variant} General {version}"
            header = GNU_HEADER.format(name=name, version=version)
            templates.append(Template(spdx_id, "copyleft", header, required))
            templates += _generate_notices(
                spdx_id, "copyleft", required, [f"{name}, version {version}"]
            )
            short_names = [f"{abbrev} {version}", f"GNU {abbrev} version {version}"]
            templates += _generate_notices(
                spdx_id, "copyleft", f"{abbrev} {version}", short_names
            )
    for code, terms in _CC_TERMS.items():
        conditions = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        for version, scope in _CC_VERSIONS.items():
            spdx_id = f"CC-{code}-{version}"
            abbrev = f"CC {code} {version}"
            name = f"Creative Commons {conditions} {version} {scope} License"
            templates += _generate_notices(spdx_id, terms, abbrev, [abbrev])
            templates += _generate_notices(
                spdx_id, terms, f"{conditions} {version}", [name]
            )
    return list(dict.fromkeys(templates))


def _generate_notices(
    spdx_id: str, terms: str, required: str, names: list[str]
) -> Iterator[Template]:
    yield Template(spdx_id, terms, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
    for parts in product(_SUBJECTS, _VERBS, _ARTICLES, names):
        yield Template(spdx_id, terms, " ".join(parts), required)
