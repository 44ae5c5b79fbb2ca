"""Default catalog of license texts and notices for license detection, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

# Published texts of the short licenses, and the standard notices of the long ones.
_MIT = """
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
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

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
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_THIRD_CLAUSE_SINGLE_AUTHOR = """
3. The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_APACHE_NOTICE_END = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_GPL_NOTICE_END = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, {source}.
"""
_GPL_COPY_INSTRUCTIONS = [
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "write to the Free Software Foundation, Inc., 51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
]
_GNU_LICENSES = {
    "GPL-2.0": {"name": "GNU General Public License", "version": 2},
    "GPL-3.0": {"name": "GNU General Public License", "version": 3},
    "LGPL-3.0": {"name": "GNU Lesser General Public License", "version": 3},
    "AGPL-3.0": {"name": "GNU Affero General Public License", "version": 3},
}
_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_NOTICE,
    **{
        spdx_id: _GPL_NOTICE.format(**fields)
        for spdx_id, fields in _GNU_LICENSES.items()
    },
    "MPL-2.0": _MPL_NOTICE,
}

# In long licenses, the text after this line only explains how to apply the license and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# License names used in titles and one-line statements, in addition to the SPDX identifiers.
_LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
# The conditions that make up Creative Commons licenses.
_CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

# Phrases that precede the license name in a one-line statement.
_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "the", "the terms of the"]

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each license, with and without its title, and for each statement naming it."""
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    yield "BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE_SINGLE_AUTHOR)
    yield from _iter_full_gnu_notices()
    yield from _read_published_texts()
    for spdx_id, names in (_LICENSE_NAMES | _build_creative_commons_names()).items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield spdx_id, f"License: {spdx_id}"
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, [spdx_id, *names]):
            yield spdx_id, " ".join(parts)
        if spdx_id in LICENSE_TEXTS:
            for title in ["", *names, *(f"The {name}" for name in names)]:
                yield spdx_id, title + LICENSE_TEXTS[spdx_id]


def _iter_full_gnu_notices() -> Iterator[tuple[str, str]]:
    yield "Apache-2.0", _APACHE_NOTICE + _APACHE_NOTICE_END
    for (spdx_id, fields), source in product(
        _GNU_LICENSES.items(), _GPL_COPY_INSTRUCTIONS
    ):
        yield spdx_id, (_GPL_NOTICE + _GPL_NOTICE_END).format(**fields, source=source)


def _read_published_texts() -> Iterator[tuple[str, str]]:
    """Yield the text of each ``license_texts/<spdx_id>.txt``, with and without its appendix."""
    files = (resources.files(__package__) / "license_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".txt")
    }
    for spdx_id, text in sorted(texts.items()):
        yield spdx_id, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield spdx_id, terms
            yield spdx_id, terms + end_marker
    yield "Unlicense", texts["Unlicense"].partition("For more information")[0]
    # The LGPL only adds permissions to the GPL, so the two are often distributed in one file.
    yield "LGPL-3.0", f"{texts['LGPL-3.0']}\n{texts['GPL-3.0']}"


def _build_creative_commons_names() -> dict[str, list[str]]:
    names = {}
    for commercial_terms, derivative_terms, version in product(
        [[], ["NC"]], [[], ["SA"], ["ND"]], ["3.0", "4.0"]
    ):
        codes = ["BY", *commercial_terms, *derivative_terms]
        full_name = f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_ELEMENTS.get, codes))} {version}"
        jurisdiction = "International" if version == "4.0" else "Unported"
        names[f"CC-{'-'.join(codes)}-{version}"] = [
            full_name,
            f"{full_name} {jurisdiction} License",
        ]
    return names
