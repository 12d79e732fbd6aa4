"""Text templates for detecting common licences, keyed by SPDX identifier."""

import re
from importlib.resources import files

PROPRIETARY = "LicenseRef-Proprietary"

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "Unlicense": ["the Unlicense"],
}
# Creative Commons conditions that apply in addition to attribution.
_CC_CONDITIONS = {
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "NC-SA": "NonCommercial-ShareAlike",
    "NC-ND": "NonCommercial-NoDerivatives",
}
_LICENSE_NAMES |= {
    f"CC-BY-{code}-4.0": [
        f"CC BY-{code} 4.0",
        f"a Creative Commons Attribution-{name} 4.0 International License",
    ]
    for code, name in _CC_CONDITIONS.items()
}
_NOTICES = (
    "{}",
    "under {}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)
# Aliases. Those that could also be a program name require an adjacent "under" or "license".
_SHORT_NAMES = {
    **{spdx: [spdx] for spdx in ("MIT", "ISC", "Apache-2.0", "MPL-2.0")},
    **{f"BSD-{n}-Clause": [f"BSD {n}-Clause", f"{n}-Clause BSD"] for n in (2, 3)},
    "CC0-1.0": ["CC0"],
}
_SHORT_NOTICES = ("{} License", "{} licensed", "License: {}", "licensed under {}")
_ALIASES = [
    *[(spdx, spdx) for spdx in _LICENSE_NAMES if "GPL" in spdx],
    *[(spdx, f"under {spdx}") for spdx in ("Apache-2.0", "MPL-2.0")],
    *[
        (spdx, notice.format(name))
        for spdx, names in _SHORT_NAMES.items()
        for name in names
        for notice in _SHORT_NOTICES
    ],
    *[
        (spdx, re.sub(pattern, replacement, name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for pattern, replacement in [("^(?:the|a) ", ""), ("(.+), (.+)", r"\2 of \1")]
        if re.match(pattern, name)
    ],
]

# Standard file headers, and the full text of the MIT, ISC and BSD licences.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
{name} along with this program."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
        DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
        ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "AGPL-3.0": _GNU_HEADER.format(
        name="GNU Affero General Public License", version="3"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

# Full licence texts, as distributed.
LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
}

# The remaining licences are nearly identical to one in LICENSE_TEXTS, so their templates are
# derived by substituting the name and clauses. The results are accurate enough to distinguish
# related licences, but are not the official legal text.
_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software."""
_AFFERO_PURPOSE = """The GNU Affero General Public License is designed specifically to ensure that,
in such cases, the modified source code becomes available to the community. It requires the operator
of a network server to provide the source code of the modified version running there to the users of
that server. """
_CC_CLAUSES = {
    "NC": """NonCommercial means not primarily intended for or directed towards commercial advantage
        or monetary compensation. For purposes of this Public License, the exchange of the Licensed
        Material for other material subject to Copyright and Similar Rights by digital file-sharing
        or similar means is NonCommercial provided there is no payment of monetary compensation in
        connection with the exchange. Reproduce and Share the Licensed Material, in whole or in
        part, for NonCommercial purposes only.""",
    "ND": """Produce and reproduce, but not Share, Adapted Material. For the avoidance of doubt, You
        do not have permission under this Public License to Share Adapted Material.""",
}
_CC_FREE_ADAPTATION = """If You Share Adapted Material You produce, the Adapter's License You apply
must not prevent recipients of the Adapted Material from complying with this Public License."""
_SHARE_ALIKE_CLAUSES = (
    r"c\. BY-SA Compatible.*?(?=d\. Copyright)|g\. License Elements.*?(?=h\. Licensed)"
    r"|b\. Additional offer.*?(?=c\. No downstream)|b\. ShareAlike\..*?(?=Section 4)"
    r"|including for purposes of Section 3\(b\)"
)


def _build_affero_text() -> str:
    text = " ".join(LICENSE_TEXTS["GPL-3.0"].split())
    text = re.sub("(?i)GNU (?=General)", "GNU Affero ", text)
    text = re.sub(
        "To protect your rights.*?(?=The precise terms)", _AFFERO_PURPOSE, text
    )
    text = text.replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_SECTION
    )
    return text.partition("If the program does terminal interaction")[0]


def _build_creative_commons_text(conditions: list[str]) -> str:
    text = " ".join(LICENSE_TEXTS["CC-BY-SA-4.0"].split())
    name = "-".join(["Attribution", *map(_CC_CONDITIONS.get, conditions)])
    clauses = [_CC_CLAUSES[condition] for condition in conditions if condition != "SA"]
    if "SA" not in conditions:
        text = re.sub(_SHARE_ALIKE_CLAUSES, "", text)
        if "ND" in conditions:
            text = re.sub(r"b\. Adapter's License means.*?\.", "", text)
        else:
            clauses.append(_CC_FREE_ADAPTATION)
    return " ".join([text.replace("Attribution-ShareAlike", name), *clauses])


TEMPLATES = [
    *_TEXTS.items(),
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES],
    *[
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICES
    ],
    *_ALIASES,
    *LICENSE_TEXTS.items(),
    ("AGPL-3.0", _build_affero_text()),
    ("CC-BY-4.0", _build_creative_commons_text([])),
    *[
        (f"CC-BY-{code}-4.0", _build_creative_commons_text(code.split("-")))
        for code in _CC_CONDITIONS
    ],
]
