"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license notice. A license may have multiple templates.

    `telling` lists the required phrases: they distinguish the template from similar ones and must match in full.
    """

    license: str
    category: str
    text: str
    telling: tuple[str, ...] = ()


# (SPDX identifier, category, names used in license notices)
_NAMED_LICENSES = [
    ("MIT", "permissive", ["the MIT License"]),
    (
        "Apache-2.0",
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause", "2-Clause BSD"]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause", "3-Clause BSD"]),
    ("ISC", "permissive", ["the ISC License"]),
    ("BSL-1.0", "permissive", ["Boost Software License, Version 1.0"]),
    (
        "MPL-2.0",
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    ("CC0-1.0", "public-domain", ["CC0 1.0"]),
    ("Unlicense", "public-domain", ["under the Unlicense"]),
]

# GNU licenses: (abbreviation, qualifier before "Public License", versions)
_GNU_LICENSES = [
    ("GPL", "General", ["1.0", "2.0", "3.0"]),
    ("LGPL", "Library General", ["2.0"]),
    ("LGPL", "Lesser General", ["2.0", "2.1", "3.0"]),
    ("AGPL", "Affero General", ["3.0"]),
]
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {}
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# Creative Commons licenses: (abbreviation, category, titles). Each is combined with every version below.
_CREATIVE_COMMONS = [
    ("BY", "permissive", ["Attribution"]),
    ("BY-SA", "copyleft", ["Attribution-ShareAlike", "Attribution-Share Alike"]),
    ("BY-ND", "restricted", ["Attribution-NoDerivatives", "Attribution-NoDerivs"]),
    (
        "BY-NC",
        "restricted",
        ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    ),
    (
        "BY-NC-SA",
        "restricted",
        [
            "Attribution-NonCommercial-ShareAlike",
            "Attribution-NonCommercial-Share Alike",
        ],
    ),
    (
        "BY-NC-ND",
        "restricted",
        [
            "Attribution-NonCommercial-NoDerivatives",
            "Attribution-NonCommercial-NoDerivs",
        ],
    ),
]
_CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

# Grant clauses taken from the official license texts and standard headers.
_PASSAGE_TEMPLATES = [
    LicenseTemplate(
        "MIT",
        "permissive",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        """under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at""",
        ("Apache License, Version 2.0",),
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License, v. 2.0",),
    ),
    LicenseTemplate(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
    ),
]


def _generate_name_templates(
    license_id: str, category: str, names: list[str]
) -> Iterator[LicenseTemplate]:
    """Yield a template for each license name and identifier tag. These match regardless of the preceding verb."""
    for phrase in (
        *names,
        f"SPDX-License-Identifier: {license_id}",
        f"License: {license_id}",
    ):
        yield LicenseTemplate(license_id, category, phrase, (phrase,))


def _generate_gnu_templates(
    abbreviation: str, qualifier: str, version: str
) -> Iterator[LicenseTemplate]:
    license_id = f"{abbreviation}-{version}"
    title = f"GNU {qualifier} Public License"
    short_version = version.removesuffix(".0")
    fsf_title = f"{title} as published by the Free Software Foundation"
    yield LicenseTemplate(
        license_id,
        "copyleft",
        _GNU_HEADER.format(title, short_version),
        (title, f"either version {short_version} of"),
    )
    names = [
        f"{prefix} version {short_version}"
        for prefix in (f"{title},", f"{fsf_title};", f"{fsf_title}; either")
    ]
    names += [
        f"{title} v{short_version}",
        f"GNU {abbreviation} v{short_version}",
        f"version {short_version} of the {title}",
    ]
    yield from _generate_name_templates(license_id, "copyleft", names)


def _generate_templates() -> Iterator[LicenseTemplate]:
    yield from _PASSAGE_TEMPLATES
    for license_spec in _NAMED_LICENSES:
        yield from _generate_name_templates(*license_spec)
    for abbreviation, qualifier, versions in _GNU_LICENSES:
        for version in versions:
            yield from _generate_gnu_templates(abbreviation, qualifier, version)
    for abbreviation, category, titles in _CREATIVE_COMMONS:
        for version in _CREATIVE_COMMONS_VERSIONS:
            names = [
                f"CC {abbreviation} {version}",
                *(f"Creative Commons {title} {version}" for title in titles),
            ]
            yield from _generate_name_templates(
                f"CC-{abbreviation}-{version}", category, names
            )


TEMPLATES = tuple(dict.fromkeys(_generate_templates()))
