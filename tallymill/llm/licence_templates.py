"""Templates for common licences: one-line notices, standard headers, operative paragraphs and full texts."""

from __future__ import annotations

import re
from importlib.resources import files

RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version."""

_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
    details. You should have received a copy of the {name} along with this program."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    See the License for the specific language governing permissions and limitations under the License."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
    the MPL was not distributed with this file, You can obtain one at"""


def _build_notices(name: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under {name}.",
        f"Licensed under {name}.",
        f"Released under {name}.",
    )


def _build_gnu_notices(name: str, version: str) -> tuple[str, ...]:
    header = _GNU_HEADER.format(name=name, version=version)
    return (
        *_build_notices(f"the {name}, version {version}"),
        header,
        f"{header} {_GNU_DISCLAIMER.format(name=name)}",
    )


def _build_creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return (
        *_build_notices(f"CC {code} 4.0"),
        *_build_notices(f"a Creative Commons {terms} 4.0 International License"),
    )


# Notice templates, keyed by SPDX identifier.
_WORDINGS = {
    "Apache-2.0": (
        *_build_notices("the Apache License, Version 2.0"),
        _APACHE_GRANT,
        f"{_APACHE_GRANT} {_APACHE_DISCLAIMER}",
    ),
    "MIT": (*_build_notices("the MIT License"), _MIT_GRANT),
    "ISC": (*_build_notices("the ISC License"), _ISC_GRANT),
    "BSD-2-Clause": (*_build_notices("the BSD 2-Clause License"), _BSD_TWO_CLAUSES),
    "BSD-3-Clause": (
        *_build_notices("the BSD 3-Clause License"),
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ),
    "MPL-2.0": (*_build_notices("the Mozilla Public License 2.0"), _MOZILLA_HEADER),
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES: dict[str, tuple[str, ...]] = {
    **{
        licence: (*notices, f"SPDX-License-Identifier: {licence}")
        for licence, notices in _WORDINGS.items()
    },
    RIGHTS_RESERVED: ("All rights reserved.", "Copyright (c). All rights reserved."),
}

_AFFERO_CLAUSE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
    provision of this License, if you modify the Program, your modified version must prominently offer all users
    interacting with it remotely through a computer network (if your version supports such interaction) an opportunity
    to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network
    server at no charge, through some standard or customary means of facilitating copying of software."""

_NON_COMMERCIAL_CLAUSE = """NonCommercial means not primarily intended for or directed towards commercial advantage or
    monetary compensation. For purposes of this Public License, the exchange of the Licensed Material for other material
    subject to Copyright and Similar Rights by digital file-sharing or similar means is NonCommercial provided there is
    no payment of monetary compensation in connection with the exchange."""


def _to_affero(gpl_text: str) -> str:
    renamed = re.sub("(?i)GNU General", "GNU Affero General", gpl_text).replace(
        "29 June 2007", "19 November 2007"
    )
    return renamed.replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_CLAUSE
    )


def _to_non_commercial(text: str) -> str:
    renamed = re.sub(r"Attribution(?=(-\w+)? 4\.0)", "Attribution-NonCommercial", text)
    restricted = renamed.replace(
        "in whole or in part; and",
        "in whole or in part, for NonCommercial purposes only; and",
    )
    return restricted.replace("Share means", f"{_NON_COMMERCIAL_CLAUSE} Share means")


def _to_no_derivatives(text: str) -> str:
    renamed = text.replace("Attribution 4.0", "Attribution-NoDerivatives 4.0")
    return renamed.replace(
        "produce, reproduce, and Share Adapted",
        "produce and reproduce, but not Share, Adapted",
    )


_PUBLISHED_TEXTS = {
    file.name.removesuffix(".txt"): " ".join(file.read_text(encoding="utf-8").split())
    for file in (files(__package__) / "licence_texts").iterdir()
}

# Five texts are not verbatim: each is derived from the most similar licence by substituting its name and defining clause.
FULL_TEXTS: dict[str, str] = {
    **_PUBLISHED_TEXTS,
    "AGPL-3.0": _to_affero(_PUBLISHED_TEXTS["GPL-3.0"]),
    "CC-BY-ND-4.0": _to_no_derivatives(_PUBLISHED_TEXTS["CC-BY-4.0"]),
    "CC-BY-NC-4.0": _to_non_commercial(_PUBLISHED_TEXTS["CC-BY-4.0"]),
    "CC-BY-NC-SA-4.0": _to_non_commercial(_PUBLISHED_TEXTS["CC-BY-SA-4.0"]),
    "CC-BY-NC-ND-4.0": _to_non_commercial(
        _to_no_derivatives(_PUBLISHED_TEXTS["CC-BY-4.0"])
    ),
}
