"""Templates for common licences: short notices, standard headers and full texts.

Template markup defines every allowed variation: `[a|b]` is optional, `{a|b}` is a required choice, and `<...>` is a
placeholder for a name or an address. Longer licences are stored verbatim, as published upstream, in `license_texts`.
"""

import re
from importlib.resources import files
from typing import NamedTuple

_INNERMOST_GROUP = re.compile(r"[\[{]([^\[\]{}]*)[\]}]")


class Template(NamedTuple):
    """One form of a licence statement. `license` is the SPDX identifier where one exists.

    `before` and `after` define the only prefix and suffix allowed in the first and last sentence of `text`.
    """

    license: str
    text: str
    before: str = ""
    after: str = ""

    def wording(self, variant: int = 0) -> str:
        """Render the text. Variant 0 takes each first choice and omits optional parts; higher ones take the rest in turn."""

        def select_alternative(match: re.Match) -> str:
            alternatives = [""] * match[0].startswith("[") + match[1].split("|")
            return alternatives[min(variant, len(alternatives) - 1)]

        text, n_groups = self.text, 1
        while n_groups:
            text, n_groups = _INNERMOST_GROUP.subn(select_alternative, text)
        return text


# The full name, short name and version of each GNU licence.
_GNU = {
    "GPL-2.0": ("General Public License", "GPL", "2"),
    "GPL-3.0": ("General Public License", "GPL", "3"),
    "LGPL-2.1": ("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("Affero General Public License", "AGPL", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GRANT = """
[License: | [[this|the|our|all] {work|project|software|program|library|package|file|code|source code|content|text|
article|document|page|site|data|dataset|it} is] [licensed|released|distributed|published|available|made available|
provided] under [the terms [and conditions] of]] [the|a|an]
"""
_HOLDER = "[Copyright <holder>]"

_GNU_HEADER = """
This {program|library|file} is free software: you can redistribute it and/or modify it under the terms of the GNU
%(name)s as published by the Free Software Foundation, either version %(version)s of the License, or (at your option)
any later version. This {program|library|file} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
%(name)s for more details.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice [(including the next paragraph)] shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {NONINFRINGEMENT|NON-INFRINGEMENT}.
IN NO EVENT SHALL <THE AUTHORS OR COPYRIGHT HOLDERS> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, {and/or|and} distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. [THE SOFTWARE IS
PROVIDED "AS IS" AND <THE AUTHOR> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <THE AUTHOR> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.]
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
[3.] Neither the name of <the copyright holder> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
[THIS SOFTWARE IS PROVIDED BY <THE COPYRIGHT HOLDERS AND CONTRIBUTORS> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <THE COPYRIGHT HOLDER OR CONTRIBUTORS> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.]
"""


def _gnu_names(name: str, short_name: str, version: str) -> tuple[str, str]:
    version_markup = version if "." in version else f"{{{version}|{version}.0}}"
    return (
        f"GNU {name}, [{short_name}] {{version|}} {version_markup}",
        f"[GNU] {short_name} {{version|}} {version_markup}",
    )


def _full_text(raw_text: str) -> str:
    """Convert a full licence to markup, allowing for a changed publisher address and an often omitted appendix."""
    sanitised = re.sub(r"[\[\]{}<>|]", " ", raw_text)
    markup = re.sub(
        r"(?s)(Foundation, Inc\.).*?(Everyone is permitted)",
        r"\1 <address> \2",
        sanitised,
        count=1,
    )
    return re.sub(r"(?s)(END OF TERMS AND CONDITIONS)(.*)", r"[\1 [\2]]", markup)


# The names used for each licence in short notices.
_NAMES = {
    "MIT": ("MIT License [(MIT)]", "{License:|licensed under} MIT"),
    "ISC": ("ISC License",),
    **{
        f"BSD-{n}-Clause": (f"{{BSD {n}-Clause|{n}-Clause BSD}} License",)
        for n in (2, 3)
    },
    "Apache-2.0": ("Apache License, {Version|} 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, {Version|} 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    **{
        key: tuple(f"{name} [only|or later]" for name in _gnu_names(*names))
        for key, names in _GNU.items()
    },
    **{
        f"CC-{code}-4.0": (
            f"CC {code} 4.0",
            f"Creative Commons {name} 4.0 [International]",
        )
        for code, name in _CREATIVE_COMMONS.items()
    },
}
_TEXTS = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (key, _GNU_HEADER % {"name": name, "version": version})
        for key, (name, _, version) in _GNU.items()
    ),
    *sorted(
        (file.name.removesuffix(".txt"), _full_text(file.read_text(encoding="utf-8")))
        for file in (files(__package__) / "license_texts").iterdir()
    ),
)

# This tag is followed by an SPDX expression that identifies the licence.
SPDX_TAG = Template("SPDX", "SPDX-License-Identifier:")
RIGHTS_RESERVED = Template(
    "All-Rights-Reserved", "All rights reserved.", before="[<holder>]"
)
TEMPLATES = (
    *(
        Template(key, name, _GRANT, "[License]")
        for key, names in _NAMES.items()
        for name in names
    ),
    *(Template(key, text, _HOLDER) for key, text in _TEXTS),
    SPDX_TAG,
    RIGHTS_RESERVED,
)
