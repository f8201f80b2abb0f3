"""Templates for license detection: the common names, SPDX identifiers and boilerplate text of each license family."""

from __future__ import annotations

from dataclasses import dataclass

# License notice templates, formatted with a license name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "This software is released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "License: {}",
)
IDENTIFIER_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "License: {}",
)

# Negative examples: fictional names and ordinary sentences that share words with notices but state no known license.
UNKNOWN_NAMES = (
    "Example Corp License",
    "General Terms of Service",
    "Public Transport Act",
    "Vendor License 2.0",
)
UNKNOWN_SENTENCES = (
    "You need a license to drive a taxi, and a copy of it must be kept in the car.",
    "The general public has the right to use the park free of charge.",
    "She studied at MIT and wrote software for the Mozilla and Apache web projects.",
    "Version 2.0 of the program was released under great pressure, and version 3 is planned.",
    "All seats are reserved, and the rights of passengers are listed in the terms and conditions.",
    "Permission was granted to the creative team by the House of Commons.",
    "The restaurant is licensed under the laws of the state.",
    "This work is distributed among the members of the foundation.",
)


@dataclass(frozen=True)
class LicenseFamily:
    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()

    def notices(self) -> list[str]:
        """Return complete license notices to use as training examples."""
        name_notices = [
            template.format(name)
            for template in NOTICE_TEMPLATES
            for name in self.names
        ]
        return name_notices + [
            template.format(identifier)
            for template in IDENTIFIER_TEMPLATES
            for identifier in self.identifiers
        ]

    def templates(self) -> list[str]:
        """Return the minimal phrases used to confirm a license match."""
        prefixed_identifiers = [
            f"{prefix} {name}"
            for prefix in ("identifier", "under", "license")
            for name in self.identifiers
        ]
        return [*self.names, *prefixed_identifiers, *self.passages]


LICENSE_FAMILIES = {
    "AGPL": LicenseFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
        ),
        ("AGPL-3.0", "AGPL-3.0-or-later", "AGPLv3"),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache 2.0 license",
            "Apache Software License",
        ),
        ("Apache-2.0",),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "Creative Commons Attribution 4.0 International License",
            "Creative Commons Attribution License",
            "CC BY 4.0",
        ),
        ("CC-BY-3.0", "CC-BY-4.0"),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial",
            "CC BY-NC",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
        ),
        ("CC-BY-NC-3.0", "CC-BY-NC-4.0"),
    ),
    "CC-BY-ND": LicenseFamily(
        ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
        ("CC-BY-ND-3.0", "CC-BY-ND-4.0"),
    ),
    "CC-BY-SA": LicenseFamily(
        ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
        ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU GPL",
            "GPL version 3",
        ),
        ("GPL-2.0", "GPL-3.0", "GPL-3.0-or-later", "GPLv2", "GPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "GNU LGPL",
        ),
        ("LGPL-2.1", "LGPL-3.0", "LGPLv3"),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License 2.0"),
        ("MPL-1.1", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        passages=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "Creative Commons Zero", "Public Domain Dedication"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}
