"""Wordings by which texts name their license, by SPDX identifier: sentences, file headers and full texts."""

from __future__ import annotations

# One sentence per license, as found under articles and pages.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Short phrases that name a license inside any sentence.
PHRASES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "under the AGPLv3"],
    "Apache-2.0": ["under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License"],
    "BSD-2-Clause": ["under the BSD 2-Clause License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "under the GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "under the GPLv3"],
    "ISC": ["under the ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "under the LGPLv3"],
    "MIT": ["under the MIT License", "under the terms of the MIT License"],
    "MPL-2.0": ["under the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0"],
}

MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files"""
MIT_REST = """(the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE_OPENING = "This is free and unencumbered software released into the public domain."

# File headers and full license texts, without the line that names the owner.
TEXTS = {
    "AGPL-3.0": [GNU_HEADER.format(name="Affero General Public License", version=3)],
    "Apache-2.0": [APACHE_HEADER],
    "BSD-2-Clause": [f"{BSD_TWO_CLAUSES}\n\n{BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{BSD_TWO_CLAUSES}\n\n{BSD_THIRD_CLAUSE}\n\n{BSD_DISCLAIMER}"],
    "GPL-2.0": [GNU_HEADER.format(name="General Public License", version=2)],
    "GPL-3.0": [GNU_HEADER.format(name="General Public License", version=3)],
    "ISC": [ISC_TEXT],
    "LGPL-3.0": [GNU_HEADER.format(name="Lesser General Public License", version=3)],
    "MIT": [MIT_OPENING, f"{MIT_OPENING} {MIT_REST}"],
    "MPL-2.0": [MPL_HEADER],
    "Unlicense": [UNLICENSE_OPENING],
}


def all_templates() -> dict[str, list[str]]:
    """Every wording of every license, with the tag line that names it by its identifier."""
    names = sorted(NOTICES.keys() | PHRASES.keys() | TEXTS.keys())
    return {
        name: [
            f"SPDX-License-Identifier: {name}",
            *([NOTICES[name]] if name in NOTICES else []),
            *PHRASES.get(name, []),
            *TEXTS.get(name, []),
        ]
        for name in names
    }
