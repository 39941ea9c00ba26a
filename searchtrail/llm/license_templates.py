"""Default templates for the license scan."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is its SPDX identifier, if it has one."""

    license: str
    family: str
    text: str


# Grant clauses and standard headers of public licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# License family -> license identifier -> text excerpts and short notices.
_LICENSE_TEXTS = {
    "permissive": {
        "MIT": [_MIT, "MIT License", "MIT Licence"],
        "ISC": [_ISC, "ISC License"],
        "BSD-2-Clause": [_BSD_2, "BSD 2-Clause", "Simplified BSD License"],
        "BSD-3-Clause": [_BSD_3, "BSD 3-Clause", "New BSD License"],
        "Apache-2.0": [
            _APACHE,
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
        ],
    },
    "copyleft": {
        "MPL-2.0": [
            _MPL,
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ],
        "EPL-2.0": ["Eclipse Public License v. 2.0", "Eclipse Public License 2.0"],
    },
    "public-domain": {
        "Unlicense": [_UNLICENSE],
        "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    },
}
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def standard_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for common software and content licenses, plus the "All rights reserved" notice."""
    for family, licenses in _LICENSE_TEXTS.items():
        for name, variants in licenses.items():
            yield from (
                LicenseTemplate(name, family, text)
                for text in (*variants, f"SPDX-License-Identifier: {name}")
            )
    for acronym, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            name = f"{acronym}-{float(version)}"
            header = f"{title} as published by the Free Software Foundation, either version {version} of the License"
            notices = (
                f"{title} version {version}",
                f"{title} v{version}",
                f"{acronym} v{version}",
                name,
            )
            yield from (
                LicenseTemplate(name, "copyleft", text) for text in (header, *notices)
            )
    for terms, family in _CREATIVE_COMMONS_FAMILIES.items():
        title = "Creative Commons " + "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for version in ("3.0", "4.0"):
            name = f"CC-{terms}-{version}"
            yield from (
                LicenseTemplate(name, family, text)
                for text in (name, f"{title} {version}")
            )
    yield LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved.")
