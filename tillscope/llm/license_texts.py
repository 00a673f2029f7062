"""The built-in licences: public licence texts, standard headers and one-line notices."""

from collections.abc import Iterator
from importlib.resources import files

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
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Short licences and the headers of long ones, keyed by SPDX identifier. The long texts are in license_files/.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0": _GPL_HEADER.replace("GNU General", "GNU Affero General"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-3.0": _GPL_HEADER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}
# Maps each SPDX identifier to its licence category and the aliases used in titles and notices.
_LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    ),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "2-Clause BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "3-Clause BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": ("permissive", ["CC0", "CC0 1.0 Universal"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    ),
    "ISC": ("permissive", ["ISC License"]),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    ),
    "MIT": ("permissive", ["MIT License", "MIT License (MIT)"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
}
# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed", "released", "distributed")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def iter_builtin_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield (license, terms, text) rows for each full text, with and without a title, and for each notice variant."""
    for spdx_id, (terms, aliases) in _LICENSES.items():
        for text in _load_text_variants(spdx_id):
            for title in ("", *aliases, *(f"The {name}" for name in aliases)):
                yield spdx_id, terms, f"{title}\n{text}"
        for prefix in (
            f"{subject} {verb} under {article}"
            for subject in _NOTICE_PREFIXES
            for verb in _NOTICE_VERBS
            for article in _NOTICE_ARTICLES
        ):
            for name in (spdx_id, *aliases):
                yield spdx_id, terms, f"{prefix} {name}"
        yield spdx_id, terms, f"SPDX-License-Identifier: {spdx_id}"
    yield "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."


def _load_text_variants(spdx_id: str) -> Iterator[str]:
    """Yield a licence's text variants, with and without the "how to apply" appendix, which copies often omit."""
    if spdx_id in LICENSE_TEXTS:
        yield LICENSE_TEXTS[spdx_id]
    file = files(__package__) / "license_files" / f"{spdx_id}.txt"
    if file.is_file():
        terms, end_marker, appendix = file.read_text(encoding="utf-8").partition(
            _END_OF_TERMS
        )
        yield terms + end_marker + appendix
        if appendix:
            yield terms + end_marker
