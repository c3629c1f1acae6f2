"""Templates for detecting common licenses: their standard notices and usual short mentions.

Licenses are named by SPDX identifier. Licenses in the same ``family`` have similar text and can match the same passage.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, at least three words long. Matching ignores case and punctuation."""

    license: str
    family: str
    category: str
    text: str


_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at
"""

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

COMMON_LICENSES = (
    LicenseTemplate("MIT", "MIT", "permissive", _MIT),
    LicenseTemplate("MIT", "MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "MIT", "permissive", "terms of the MIT License"),
    LicenseTemplate("ISC", "ISC", "permissive", _ISC),
    LicenseTemplate("ISC", "ISC", "permissive", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", "BSD", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-2-Clause", "BSD", "permissive", "BSD 2-Clause"),
    LicenseTemplate(
        "BSD-3-Clause", "BSD", "permissive", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE
    ),
    LicenseTemplate("BSD-3-Clause", "BSD", "permissive", "BSD 3-Clause"),
    LicenseTemplate("Apache-2.0", "Apache", "permissive", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "Apache", "permissive", "Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "Apache", "permissive", "Apache License 2.0"),
    LicenseTemplate("MPL-2.0", "MPL", "copyleft", "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "MPL-2.0", "MPL", "copyleft", "Mozilla Public License, Version 2.0"
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "public domain",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "public domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "reserved",
        "restricted",
        "All rights reserved",
    ),
    *(
        LicenseTemplate(
            spdx_id, "GNU", "copyleft", variant.format(name=name, version=version)
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for variant in (_GNU_NOTICE, "{name}, version {version}", "{name} v{version}")
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", "CC", category, f"{variant} {version}")
        for code, (name, category) in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for variant in (f"CC {code}", f"Creative Commons {name}")
    ),
    *(
        LicenseTemplate(
            spdx_id, family, category, f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id, family, category in (
            ("MIT", "MIT", "permissive"),
            ("ISC", "ISC", "permissive"),
            ("Apache-2.0", "Apache", "permissive"),
            ("MPL-2.0", "MPL", "copyleft"),
            *((spdx_id, "GNU", "copyleft") for spdx_id in _GNU_LICENSES),
        )
    ),
)
