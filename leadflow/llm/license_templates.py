"""Reference text for identifying license families: license names and excerpts from their public texts."""

from __future__ import annotations

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common notice formats, with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
)

# SPDX identifiers and common names for each family.
_LICENSE_NAMES = {
    "AGPL": (
        ["AGPL-3.0"],
        [
            "GNU Affero General Public License, version 3",
            "GNU AGPL v3",
            "AGPLv3 license",
        ],
    ),
    "Apache": (
        ["Apache-2.0"],
        [
            "Apache License, Version 2.0",
            "Apache 2.0 license",
            "Apache Software License",
        ],
    ),
    "BSD": (
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD License", "BSD 3-Clause License", "BSD-style license"],
    ),
    "CC-BY": (
        ["CC-BY-4.0"],
        [
            "CC BY 4.0",
            "CC BY 3.0",
            "Creative Commons Attribution 4.0 International License",
        ],
    ),
    "CC-BY-NC": (
        ["CC-BY-NC-4.0"],
        [
            "CC BY-NC 4.0",
            "CC BY-NC-SA 3.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial License",
        ],
    ),
    "CC-BY-ND": (
        ["CC-BY-ND-4.0"],
        ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 License"],
    ),
    "CC-BY-SA": (
        ["CC-BY-SA-4.0"],
        [
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike License",
        ],
    ),
    "GFDL": (["GFDL-1.2", "GFDL-1.3"], ["GNU Free Documentation License", "GNU FDL"]),
    "GPL": (
        ["GPL-2.0", "GPL-3.0"],
        [
            "GNU General Public License, version 3",
            "GNU General Public License v2",
            "GNU GPL",
            "GPLv3 license",
        ],
    ),
    "ISC": (["ISC"], ["ISC License"]),
    "LGPL": (
        ["LGPL-2.1", "LGPL-3.0"],
        [
            "GNU Lesser General Public License, version 3",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPLv3 license",
        ],
    ),
    "MIT": (["MIT"], ["MIT License", "MIT Licence", "Expat License"]),
    "MPL": (
        ["MPL-2.0"],
        [
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License Version 1.1",
            "MPL 2.0",
        ],
    ),
    "public-domain": (
        ["CC0-1.0", "Unlicense"],
        ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
    ),
}

# Characteristic sentences from each family's license text.
_LICENSE_SENTENCES = {
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Hard negatives: licenses outside the supported families, and ordinary sentences that share words with notices.
_OTHER_LICENSES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2",
    "European Union Public Licence",
    "Open Font License",
    "Open Government Licence v3.0",
    "same license",
)
_HARD_NEGATIVES = (
    "A driving license is required for all vehicles.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "Both studied at the MIT campus and at Berkeley.",
    "Restart the Apache web server after installing version 2.0.",
    "The album was released under the name of the band.",
    "The gnu is an antelope that the general public can see at the zoo.",
    "The letter went out with a cc to the House of Commons.",
    "The museum is free of charge to any person under twelve.",
    "The server has a public address and its own domain.",
    "This program is written for GNU tools, BSD systems and the Mozilla browser.",
    "This work is creative, but its attribution is uncertain.",
)


def templates() -> dict[str, list[str]]:
    """Return the reference notices for each license family."""
    notices = {
        family: list(_LICENSE_SENTENCES.get(family, []))
        for family in sorted({*_LICENSE_NAMES, *_LICENSE_SENTENCES})
    }
    for family, (identifiers, names) in _LICENSE_NAMES.items():
        notices[family] += [
            f"SPDX-License-Identifier: {identifier}" for identifier in identifiers
        ]
        notices[family] += [
            template.format(name) for name in names for template in NOTICE_TEMPLATES
        ]
    return notices


def build_hard_negatives() -> list[str]:
    """Return texts that resemble a license notice but belong to no supported family."""
    return [
        *(
            template.format(name)
            for name in _OTHER_LICENSES
            for template in NOTICE_TEMPLATES
        ),
        *_HARD_NEGATIVES * 3,
    ]
