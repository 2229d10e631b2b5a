"""Full texts and short notices of common licenses, labeled with their SPDX identifiers."""

from dataclasses import dataclass
from importlib import resources

BODY, NOTICE = "body", "notice"


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license's text: either its full ``BODY`` or a ``NOTICE`` that applies it to a work.

    :param required: semicolon-separated phrases that distinguish this template from similar ones.
    """

    license: str
    text: str
    required: str = ""
    kind: str = NOTICE


# Required phrases for each license in the ``license_texts`` directory: its title or its distinguishing clauses.
_BODY_REQUIRED_PHRASES = {
    "MIT": "permission notice; shall be included",
    "ISC": "with or without fee; permission notice appear in all copies",
    "BSD-2-Clause": "must retain; must reproduce",
    "BSD-3-Clause": "must retain; must reproduce; endorse or promote",
    "BSD-4-Clause": "advertising materials; endorse or promote",
    "Zlib": "must not be misrepresented; is not required",
    "Unlicense": "free and unencumbered software",
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "Artistic License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Names used in notices for licenses not covered by the version- or family-specific templates below.
_LICENSE_NAMES = {
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
}

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_GNU_NOTICES = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License",
    "under the terms of the GNU {} Public License, version {}",
    "under the GNU {} Public License, version {}",
)

# SPDX identifier, name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons license abbreviations and their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _load_license_text(spdx_id: str) -> str:
    return (
        resources.files(__package__)
        .joinpath(f"license_texts/{spdx_id}.txt")
        .read_text(encoding="utf-8")
        .strip()
    )


TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, _load_license_text(spdx_id), required, BODY)
        for spdx_id, required in _BODY_REQUIRED_PHRASES.items()
    ),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}", f"under; {name}")
        for spdx_id, name in _LICENSE_NAMES.items()
        for prefix in ("under the", "under the terms of the")
    ),
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE, "Apache License; 2"),
    LicenseTemplate(
        "Apache-2.0",
        "under the Apache License, Version 2.0",
        "under; Apache License; 2",
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA_NOTICE, "Mozilla Public License; 2"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            spdx_id,
            notice.format(name, version),
            f"under; GNU {name}; version {version}",
        )
        for spdx_id, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(
            f"CC-{abbreviation}-{version}",
            f"under {name} {version}",
            f"{name} {version}",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
)
