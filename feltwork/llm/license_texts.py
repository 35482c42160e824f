"""Built-in license texts: the full text of short licenses, and the standard notices for every supported license."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# The published text of each license or notice, without its copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_GIVEN_IN_FULL = ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")

# (SPDX identifier, category, titles, license or notice text)
_SOFTWARE_LICENSES = (
    ("0BSD", "permissive", ["BSD Zero Clause License"], _ISC.format(condition="")),
    (
        "Apache-2.0",
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0"],
        _APACHE_HEADER,
    ),
    (
        "BSD-2-Clause",
        "permissive",
        ["BSD 2-Clause License"],
        _BSD.format(third_clause=""),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        ["BSD 3-Clause License"],
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    ("CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"], None),
    ("ISC", "permissive", ["ISC License"], _ISC.format(condition=_ISC_CONDITION)),
    ("MIT", "permissive", ["MIT License", "The MIT License (MIT)"], MIT),
    (
        "MPL-2.0",
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
        _MOZILLA_HEADER,
    ),
    ("Unlicense", "public_domain", [], None),
)
# (abbreviation, title, versions)
_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GPL", "GNU General Public License", ["2", "3"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
)
# Creative Commons condition codes and their full names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
# Fragments that are combined to generate one-line notices.
_NOTICE_SUBJECTS = (
    "",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
)
_NOTICE_VERBS = ("distributed", "licensed", "released")
_NOTICE_CONNECTORS = ("under", "under the", "under the terms of the")


def _iter_licenses() -> Iterator[tuple[str, str, list[str], str | None]]:
    yield from _SOFTWARE_LICENSES
    for abbr, title, versions in _GNU_LICENSES:
        for version in versions:
            titles = [
                f"{title}, version {version}",
                f"{title} v{float(version)}",
                f"{abbr}v{version}",
            ]
            yield f"{abbr}-{float(version)}", "copyleft", titles, _GNU_HEADER.format(
                title=title, version=version
            )
    for code, category in _CC_CATEGORIES.items():
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            title = f"Creative Commons {full_name} {version} {jurisdiction} License"
            yield f"CC-{code}-{version}", category, [
                title,
                f"a {title}",
                f"a CC {code} {version} License",
            ], None


def iter_license_texts() -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(license_id, category, is_notice, text)`` for every built-in license text and notice variant."""
    yield ALL_RIGHTS_RESERVED, "proprietary", True, "All rights reserved."
    for license_id, category, titles, body in _iter_licenses():
        names = [license_id, f"{license_id} License", *titles]
        notices = [
            f"SPDX-License-Identifier: {license_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        notices += [
            " ".join(parts)
            for parts in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS, names
            )
        ]
        titled_texts = [f"{title}\n\n{body}" for title in ("", *titles)] if body else []
        if license_id in _GIVEN_IN_FULL:
            yield from ((license_id, category, False, text) for text in titled_texts)
        elif body:
            notices += [*titled_texts, body.split("\n\n")[0]]
        yield from ((license_id, category, True, text) for text in notices)
