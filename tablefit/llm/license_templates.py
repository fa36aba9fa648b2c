"""Templates of the license notices and texts to scan for, labeled with SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's text. A match must contain all `essential` words to rule out similar licenses."""

    license: str
    text: str
    essential: str = ""


# Prefixes and license names used to build one-line notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 License"),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
}
# Words in a license name that a notice may omit or spell differently.
OPTIONAL_WORDS = ("a", "the", "license", "version")

# Standard license texts and file headers.
BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version.
"""
GNU_VARIANTS = {
    "GPL-2.0": ("General", 2),
    "GPL-3.0": ("General", 3),
    "LGPL-3.0": ("Lesser General", 3),
    "AGPL-3.0": ("Affero General", 3),
}
MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""


def _strip_optional_words(name: str) -> str:
    return " ".join(
        word for word in name.split() if word.strip(",").lower() not in OPTIONAL_WORDS
    )


TEMPLATES = (
    *(
        LicenseTemplate(
            spdx_id, f"{prefix} {name}", f"under {_strip_optional_words(name)}"
        )
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            spdx_id, GNU_HEADER.format(kind=kind, version=version), f"{kind} {version}"
        )
        for spdx_id, (kind, version) in GNU_VARIANTS.items()
    ),
    LicenseTemplate("BSD-2-Clause", BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CONDITION, "endorse"),
    LicenseTemplate("MIT", MIT_GRANT),
    LicenseTemplate("ISC", ISC_GRANT),
    LicenseTemplate("Apache-2.0", APACHE_HEADER, "Apache"),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER, "Mozilla"),
    LicenseTemplate("Unlicense", UNLICENSE_GRANT),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "all rights reserved"
    ),
)
