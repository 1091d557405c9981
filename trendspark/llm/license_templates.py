"""Built-in catalogue of license templates, keyed by SPDX identifier where one exists."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text snippet that identifies a license."""

    license: str
    text: str


# License names used in one-line notices such as "Released under the ...".
_NAMES = {
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "GPL": ["GNU General Public License"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License"],
    "GFDL": ["GNU Free Documentation License"],
    "ODbL-1.0": ["Open Database License"],
}

# Phrases that precede a bare license identifier.
_IDENTIFIER_PREFIXES = (
    "SPDX-License-Identifier:",
    "Licensed under",
    "Released under",
    "Distributed under",
)

# Creative Commons condition codes and their full names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""

# Grant clauses from standard license texts and headers, plus other boilerplate phrases.
_PASSAGES = {
    "MIT": f"""{_MIT_GRANT},
        subject to the following conditions: The above copyright notice and this permission notice shall be included
        in all copies or substantial portions of the Software.""",
    "MIT-0": f"""{_MIT_GRANT}.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
    "CC0-1.0": "CC0 1.0",
    "All-Rights-Reserved": "All rights reserved.",
}


def _build_catalogue() -> list[Template]:
    templates = [Template(*passage) for passage in _PASSAGES.items()]
    for license_id, names in _NAMES.items():
        prefixes = ("under the", "under the terms of the")
        templates += [
            Template(license_id, f"{prefix} {name}")
            for name in names
            for prefix in prefixes
        ]
        templates += [
            Template(license_id, f"{prefix} {license_id}")
            for prefix in _IDENTIFIER_PREFIXES
        ]
    for code in _CC_CODES:
        conditions = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        for version in ("3.0", "4.0"):
            for name in (f"CC {code}", f"Creative Commons {conditions}"):
                templates.append(Template(f"CC-{code}-{version}", f"{name} {version}"))
    return templates


COMMON_LICENSES = tuple(_build_catalogue())
"""License passages and notices of at least three words."""

LICENSE_FIELDS = tuple(
    Template(license_id, f"License: {license_id}") for license_id in _NAMES
)
"""License fields from package metadata, some of which are only two words long."""
