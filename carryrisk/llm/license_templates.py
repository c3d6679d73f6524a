"""Notice templates for well-known licenses."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice variant for a license, named by its SPDX identifier where available."""

    license: str
    terms: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Common name and category of each license, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", PERMISSIVE),
    "MIT": ("the MIT License", PERMISSIVE),
    "BSD-2-Clause": ("the BSD 2-Clause License", PERMISSIVE),
    "BSD-3-Clause": ("the BSD 3-Clause License", PERMISSIVE),
    "ISC": ("the ISC License", PERMISSIVE),
    "Unlicense": ("the Unlicense", PERMISSIVE),
    "CC0-1.0": ("CC0 1.0", PERMISSIVE),
    "CC-BY-4.0": ("CC BY 4.0", PERMISSIVE),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", COPYLEFT),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", COPYLEFT),
    "GPL-2.0": ("the GNU General Public License, version 2", COPYLEFT),
    "GPL-3.0": ("the GNU General Public License, version 3", COPYLEFT),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", COPYLEFT),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", COPYLEFT),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", RESTRICTED),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", RESTRICTED),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", RESTRICTED),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", RESTRICTED),
}
# License families, for notices that do not specify a version.
_LICENSE_FAMILIES = {
    "Apache": ("the Apache License", PERMISSIVE),
    "BSD": ("the BSD License", PERMISSIVE),
    "GPL": ("the GNU General Public License", COPYLEFT),
    "LGPL": ("the GNU Lesser General Public License", COPYLEFT),
    "AGPL": ("the GNU Affero General Public License", COPYLEFT),
}
# Full names of the Creative Commons condition codes.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Grant clauses from the standard license headers.
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} "
    "of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "GPL-2.0": _GNU_GRANT.format("General", 2),
    "GPL-3.0": _GNU_GRANT.format("General", 3),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", 3),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", 3),
}


def _generate_notice_variants(spdx: str, name: str) -> Iterator[str]:
    for verb in ("Licensed", "Released", "Distributed"):
        yield f"{verb} under {name}"
    if spdx in _LICENSE_NAMES:
        yield f"SPDX-License-Identifier: {spdx}"
    if spdx in _GRANTS:
        yield _GRANTS[spdx]
    if spdx.startswith("CC-"):
        _, *codes, version = spdx.split("-")
        conditions = "-".join(_CC_CONDITIONS[code] for code in codes)
        yield f"Creative Commons {conditions} {version} International"


TEMPLATES = (
    LicenseTemplate("All-rights-reserved", RESTRICTED, "All rights reserved."),
    *(
        LicenseTemplate(spdx, terms, notice)
        for spdx, (name, terms) in (_LICENSE_NAMES | _LICENSE_FAMILIES).items()
        for notice in _generate_notice_variants(spdx, name)
    ),
)
