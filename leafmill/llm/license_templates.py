"""Default notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Licenses in a ``family`` have similar text, so only the best match is reported."""

    license: str
    family: str
    text: str


def _gnu_notices() -> list[LicenseTemplate]:
    licenses = [
        ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ]
    variants = [
        "{name}, version {version}",
        "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
        "Foundation, either version {version} of the License, or (at your option) any later version.",
    ]
    return [
        LicenseTemplate(spdx_id, "GNU", variant.format(name=name, version=version))
        for spdx_id, name, version in licenses
        for variant in variants
    ]


def _creative_commons_notices() -> list[LicenseTemplate]:
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    notices = []
    for short_name in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        full_name = "-".join(terms[term] for term in short_name.split("-"))
        for version in ("3.0", "4.0"):
            for variant in (
                f"CC {short_name} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                notices.append(
                    LicenseTemplate(f"CC-{short_name}-{version}", "CC", variant)
                )
    return notices


# SPDX identifiers with the standard one-line notices and the opening sentences of the published license texts.
TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "BSD",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    *_creative_commons_notices(),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    *_gnu_notices(),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
