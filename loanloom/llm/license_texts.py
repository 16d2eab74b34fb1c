"""License names and notice templates, and a generator of synthetic training paragraphs based on them."""

from collections.abc import Iterator, Sequence
from random import Random

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common license names by family.
LICENSE_NAMES = {
    "mit": ("MIT License", "MIT Licence", "Expat License"),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "isc": ("ISC License",),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPL v3",
        "GPL v2",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-3.0",
        "LGPL-2.1",
    ),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
    PROPRIETARY: (),
}

# Distinctive sentences from each family's license texts and standard notices.
LICENSE_PASSAGES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
        "sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "SPDX-License-Identifier: MIT",
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
}

# Templates that grant a named license. The bare name represents the title of the full license text.
GRANT_PHRASES = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "This project is available under {}",
    "Distributed under the terms of {}",
    "Use of this source code is governed by {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}",
    "This library is free software; you can redistribute it and/or modify it under the terms of {} as published by the "
    "Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "You should have received a copy of {} along with this program.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Templates that mention a license without granting it.
MENTION_PHRASES = (
    "We discussed {} at length",
    "Many people have never read {}",
    "What is the difference between this and {}?",
    "This work is not licensed under {}",
    "A short history of {}",
    "It is compatible with {}",
)

# Hard negatives: unrelated prose that uses license vocabulary.
PROSE_SENTENCES = (
    "She lost her driving license and had to take the bus.",
    "All seats are reserved for the general public.",
    "Human rights belong to all of us.",
    "The album was released under a new label.",
    "He studied at MIT and works on creative software.",
    "The Apache server was updated to version 2.0.",
    "The bar is licensed to sell wine under the new terms.",
    "Permission to land was granted by the tower.",
)

# Licenses outside the supported families, which must be classified as unknown.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Font License",
    "European Union Public Licence",
    "Open Database License",
    "GNU Free Documentation License",
    "Academic Free License",
    "zlib License",
    "Open Government Licence",
)

TEMPLATES = {
    family: (*names, *LICENSE_PASSAGES.get(family, ()))
    for family, names in LICENSE_NAMES.items()
}

_COMMON_WORDS = "the of and to a in is it that was for on are as with by this be from or at not any all you".split()


def _random_phrase(rng: Random, templates: Sequence[str], names: Sequence[str]) -> str:
    version = rng.choice(
        (
            "",
            "",
            " 4.0",
            " 3.0",
            " 2.0",
            ", version 2",
            ", version 3",
            " 4.0 International",
        )
    )
    return rng.choice(templates).format(
        rng.choice(("the ", "the ", "a ", "")) + rng.choice(names) + version
    )


def _random_excerpt(rng: Random, passage: str) -> str:
    """Return the full passage or a random span of its words, simulating one line of hard-wrapped text."""
    words = passage.split()
    length = rng.randint(min(12, len(words)), len(words))
    start = rng.randint(0, len(words) - length)
    return " ".join(words[start : start + length])


def _embed_in_prose(rng: Random, notice: str) -> str:
    prefix, suffix = (
        rng.choices(_COMMON_WORDS, k=rng.choice((0, 0, 0, 3, 10, 30))) for _ in range(2)
    )
    return " ".join(
        [*prefix, rng.choice(("", "", "Copyright (c) the authors.")), notice, *suffix]
    )


def generate_example_paragraphs(
    examples_per_family: int, other_names: Sequence[str], seed: int
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (paragraph, family) pairs. Prose, mentions and grants of `other_names` are labelled unknown."""
    rng = Random(seed)
    all_names = [name for names in LICENSE_NAMES.values() for name in names]
    for _ in range(examples_per_family):
        for family, names in LICENSE_NAMES.items():
            if names and (family not in LICENSE_PASSAGES or rng.random() < 0.6):
                yield _embed_in_prose(
                    rng, _random_phrase(rng, GRANT_PHRASES, names)
                ), family
            else:
                yield _embed_in_prose(
                    rng, _random_excerpt(rng, rng.choice(LICENSE_PASSAGES[family]))
                ), family
        grants = [_random_phrase(rng, GRANT_PHRASES, other_names) for _ in range(2)]
        mentions = [_random_phrase(rng, MENTION_PHRASES, all_names) for _ in range(2)]
        for paragraph in (*grants, *mentions, rng.choice(PROSE_SENTENCES), ""):
            yield _embed_in_prose(rng, paragraph), UNKNOWN
