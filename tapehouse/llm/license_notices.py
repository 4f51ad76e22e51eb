"""License notice phrases, used as training data and to validate predictions."""

# Common license names, by license family.
_LICENSE_NAMES = {
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "Apache Software License",
    ],
    "mit": ["MIT License", "MIT licence", "Expat license"],
    "bsd": [
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "new BSD license",
    ],
    "gpl": ["GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPLv3"],
    "mpl": ["Mozilla Public License", "MPL 2.0"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution 4.0 International",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "Unlicense"],
}

# SPDX identifiers, by license family.
_SPDX_IDENTIFIERS = {
    "apache": ["Apache-2.0"],
    "mit": ["MIT"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "gpl": ["GPL-2.0", "GPL-3.0"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0"],
    "agpl": ["AGPL-3.0"],
    "mpl": ["MPL-2.0"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "cc-by-nd": ["CC-BY-ND-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Boilerplate sentences that identify the family without naming a license.
_NOTICE_SENTENCES = {
    "apache": ["http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification"
    ],
    "public-domain": [
        "dedicated to the public domain",
        "released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced",
    ],
}

_GRANT_VERBS = ["licensed", "released", "distributed", "available", "published"]
_GRANT_PHRASES = [
    *(
        f"{verb} under {article}"
        for verb in _GRANT_VERBS
        for article in ("", "the ", "a ")
    ),
    "the terms of the ",
    "License: ",
]

# Hard negatives: synthetic names and sentences that only resemble a notice of a known family.
_UNKNOWN_LICENSE_NAMES = [
    "Example Community License",
    "Vendor Software License, Version 2.0",
    "Open Data Licence 4.0",
]
_NON_NOTICE_MENTIONS = [
    "She studied at MIT and later applied for a driving license.",
    "The Apache web server was released in a new version 2.0.",
    "The report is available to the general public.",
    "All seats are reserved, and all rights of way stay open.",
    "The gnu is an antelope that is distributed over the plains.",
    "A copy is sent free of charge to any person who asks.",
    "Send it by post with a CC to the creative team.",
    "The domain is public, but its source is not.",
]

# Phrases that often precede a notice but do not indicate its license family.
NOTICE_PREFIXES = [
    "This work is",
    "This program is free software",
    "Copyright 2020 the authors.",
    "The text is",
]


def known_notices() -> list[tuple[str, str]]:
    """Return ``(family, notice)`` pairs, where each notice is a minimal phrase declaring that family."""
    return [
        *(
            (family, grant + name)
            for family, names in _LICENSE_NAMES.items()
            for name in names
            for grant in _GRANT_PHRASES
        ),
        *(
            (family, f"SPDX-License-Identifier: {spdx_id}")
            for family, spdx_ids in _SPDX_IDENTIFIERS.items()
            for spdx_id in spdx_ids
        ),
        *(
            (family, sentence)
            for family, sentences in _NOTICE_SENTENCES.items()
            for sentence in sentences
        ),
    ]


def hard_negatives() -> list[str]:
    """Return examples of the unknown class that share vocabulary with known license notices."""
    return [
        *(grant + name for name in _UNKNOWN_LICENSE_NAMES for grant in _GRANT_PHRASES),
        *_NON_NOTICE_MENTIONS,
    ]
