"""Built-in licence texts, keyed by SPDX identifier, that need no external files."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The full text of short licences, and the standard file header notices of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)
_LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
}

# Start and end phrases used to extract a licence's terms from a longer file.
PASSAGE_DELIMITERS = (
    ("permission is hereby granted free of charge", "other dealings in the software"),
    ("permission to use copy modify", "use or performance of this software"),
    ("redistribution and use in source", "advised of the possibility of such damage"),
    ("licensed under the apache license", "limitations under the license"),
    (
        "terms and conditions for use reproduction and distribution",
        "or additional liability",
    ),
    ("everyone is permitted to copy and distribute", "end of terms and conditions"),
    (
        "everyone is permitted to copy and distribute",
        "choose that version for the library",
    ),
    (
        "everyone is permitted to copy and distribute",
        "addendum how to use this license",
    ),
    (
        "contributor means each individual",
        "as defined by the mozilla public license v 2 0",
    ),
    ("this source code form is subject", "mozilla org mpl 2 0"),
    ("statement of purpose the laws", "this cc0 or use of the work"),
    (
        "this license agreement is between the python",
        "bound by the terms and conditions",
    ),
)

# Licence families, mapped to their full names and versions.
_GNU_LICENCES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_VERSIONED_LICENCES = {
    **_GNU_LICENCES,
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "Apache": ("Apache License", ("2.0",)),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "CC0": ("Creative Commons Zero", ("1.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _iter_licence_aliases() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, alias) pairs for the names used in one-line notices."""
    for licence in (*_LICENCE_TEXTS, "Unlicense", "Zlib"):
        yield licence, licence
    for family, (title, versions) in _VERSIONED_LICENCES.items():
        for version in versions:
            for name in (
                (family, title, f"GNU {family}")
                if family in _GNU_LICENCES
                else (family, title)
            ):
                for prefix in ("", "v", "version"):
                    for number in dict.fromkeys([version, version.removesuffix(".0")]):
                        yield f"{family}-{version}", f"{name} {prefix} {number}"
                        yield f"{family}-{version}", f"{name} {prefix} {number} only"
                        if family in _GNU_LICENCES:
                            yield f"{family}-{version}-or-later", f"{name} {prefix} {number} or later"
    for variant in _CC_VARIANTS:
        title = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in variant.split("-")
        )
        for version, scope in (
            ("2.0", "Generic"),
            ("3.0", "Unported"),
            ("4.0", "International"),
        ):
            full_name = f"{title} {version}"
            for name in (f"CC {variant} {version}", full_name, f"{full_name} {scope}"):
                yield f"CC-{variant}-{version}", name


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for the built-in licence texts and notices."""
    for licence, licence_text in _LICENCE_TEXTS.items():
        for title in ("", f"{licence} License", f"The {licence} License ({licence})"):
            yield licence, f"{title}\n{licence_text}"
    yield "Apache-2.0", _APACHE_NOTICE
    yield "Apache-2.0", _APACHE_NOTICE.partition("http")[0]
    yield "MPL-2.0", _MOZILLA_NOTICE
    yield "Unlicense", _UNLICENSE_NOTICE
    for family, (name, versions) in _GNU_LICENCES.items():
        for version in versions:
            notice = _GNU_NOTICE.format(name=name, version=version.removesuffix(".0"))
            yield f"{family}-{version}-or-later", notice
    for licence, name in _iter_licence_aliases():
        for template in ("{}", "{} License", "a {} License"):
            yield licence, "Licensed under " + template.format(name)
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
