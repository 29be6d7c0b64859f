"""Text templates for common licenses and license notices."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for a license, named by its SPDX identifier.

    ``marks`` lists the semicolon-separated key phrases that a match must contain verbatim. They
    give the name and version, or other text that distinguishes this license from similar ones.
    """

    license: str
    marks: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make
this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law."""

# Licenses whose full text is in ``license_files``. Key phrases are short so that minor edits rarely
# affect them; the best alignment decides between similar licenses.
_FULL_TEXTS = {
    "Apache-2.0": "intentionally submitted",
    "Artistic-1.0-Perl": "semblance",
    "CC0-1.0": "Fallback",
    "GFDL-1.2": "Version 1.2",
    "GFDL-1.3": "Multiauthor",
    "GPL-1.0": "license agreements",
    "GPL-2.0": "announcement",
    "GPL-3.0": "GNU GPL",
    "LGPL-2.0": "Library General",
    "LGPL-2.1": "Lesser General",
    "LGPL-3.0": "Minimal Corresponding",
    "MPL-1.1": "Netscape",
    "MPL-2.0": "steward",
}
# Text after this marker explains how to apply the license and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""
_GNU_NOTICE = "Licensed under the GNU {kind} General Public License, version {version}."
_GNU_LICENSES = [
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.0", "Lesser", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICE = (
    "Licensed under a Creative Commons {} 4.0 International License."
)


def license_text(name: str) -> str:
    """Read the full text of a license bundled in ``license_files``."""
    return (
        files("footfall.llm")
        .joinpath("license_files", f"{name}.txt")
        .read_text("utf-8")
    )


def _build_template_variants(
    name: str, key_phrases: str, grant: str, suffix: str
) -> list[LicenseTemplate]:
    """Build grant-only and full-text templates, since short licenses are quoted in both forms."""
    return [
        LicenseTemplate(name, key_phrases, grant),
        LicenseTemplate(name, key_phrases, f"{grant} {suffix}"),
    ]


TEMPLATES = (
    *_build_template_variants("MIT", "sublicense; furnished", _MIT, _MIT_DISCLAIMER),
    *_build_template_variants(
        "ISC", "without fee; permission notice", _ISC, _ISC_DISCLAIMER
    ),
    *_build_template_variants(
        "BSD-2-Clause", "must retain; must reproduce", _BSD_2, _BSD_DISCLAIMER
    ),
    *_build_template_variants(
        "BSD-3-Clause", "must reproduce; to endorse", _BSD_3, _BSD_DISCLAIMER
    ),
    *_build_template_variants(
        "Unlicense",
        "unencumbered",
        _UNLICENSE,
        f"{_UNLICENSE_DEDICATION} {_MIT_DISCLAIMER}",
    ),
    *(
        LicenseTemplate(
            name, key_phrases, license_text(name).partition(_END_OF_TERMS)[0].strip()
        )
        for name, key_phrases in _FULL_TEXTS.items()
    ),
    LicenseTemplate("MIT", "MIT License", "Released under the MIT License."),
    LicenseTemplate("Apache-2.0", "Apache License Version 2", _APACHE),
    LicenseTemplate(
        "Apache-2.0",
        "Apache License; 2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    LicenseTemplate("MPL-2.0", "Mozilla Public License; 2.0", _MPL),
    *(
        LicenseTemplate(
            name,
            f"GNU {kind} General Public License; version {version}",
            template.format(kind=kind, version=version),
        )
        for name, kind, version in _GNU_LICENSES
        for template in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-4.0", f"CC {code} 4.0", f"Licensed under CC {code} 4.0."
        )
        for code in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-4.0",
            f"Commons {terms} 4.0",
            _CREATIVE_COMMONS_NOTICE.format(terms),
        )
        for code, terms in _CREATIVE_COMMONS.items()
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "rights reserved", "All rights reserved."
    ),
)
