"""Built-in templates for common licenses, keyed by SPDX identifier: short notices and distinctive excerpts."""

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"


def _build_short_notices(*names: str) -> list[str]:
    """Build the standard one-line notices for each of a license's names."""
    formats = (
        "Licensed under the {}.",
        "Released under the {}.",
        "This work is licensed under {}.",
    )
    return [fmt.format(name) for name in names for fmt in formats]


def _build_gnu_notices(
    name: str, abbreviation: str, version: str, release_date: str
) -> list[str]:
    return [
        *_build_short_notices(
            f"GNU {name}, version {version}", f"{abbreviation}v{version} license"
        ),
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more
        details.""",
        f"""GNU {name} Version {version}, {release_date}. Copyright (C) Free Software Foundation, Inc. Everyone is
        permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.""",
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        *_build_short_notices(f"Creative Commons {name} 4.0 International License"),
    ]


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""

TEMPLATES: dict[str, list[str]] = {
    "AGPL-3.0": _build_gnu_notices(
        "Affero General Public License", "AGPL", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        *_build_short_notices("Apache License, Version 2.0", "Apache 2.0 license"),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION""",
    ],
    "BSD-2-Clause": [
        *_build_short_notices("BSD 2-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_build_short_notices("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        *_build_short_notices("CC0 1.0 Universal Public Domain Dedication"),
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ],
    "GPL-2.0": _build_gnu_notices("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General Public License", "GPL", "3", "29 June 2007"),
    "ISC": [
        *_build_short_notices("ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    ],
    "LGPL-2.1": _build_gnu_notices(
        "Lesser General Public License", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_notices(
        "Lesser General Public License", "LGPL", "3", "29 June 2007"
    ),
    "MIT": [
        *_build_short_notices("MIT License"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    ],
    "MPL-2.0": [
        *_build_short_notices("Mozilla Public License, Version 2.0"),
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        *_build_short_notices("Unlicense"),
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
