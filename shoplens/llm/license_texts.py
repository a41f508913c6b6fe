"""Reference phrases, names and templates for license detection, as (label, text) pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from itertools import permutations, product

LabeledTexts = tuple[tuple[str, str], ...]

# Phrases reported at every occurrence, even inside another match.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Versioned licenses: short name -> (full names, versions).
LICENSE_FAMILIES = {
    "agpl": (("Affero General Public License", "Affero GPL", "GNU AGPL"), ("3.0",)),
    "apache": (("Apache License", "Apache Software License"), ("1.1", "2.0")),
    "artistic": (
        ("Perl Artistic License", "under the Artistic License"),
        ("1.0", "2.0"),
    ),
    "epl": (("Eclipse Public License",), ("1.0", "2.0")),
    "gfdl": (("Free Documentation License", "GNU FDL"), ("1.1", "1.2", "1.3")),
    "gpl": (("General Public License", "GNU GPL"), ("1.0", "2.0", "3.0")),
    "lgpl": (
        ("Lesser General Public License", "Library General Public License", "GNU LGPL"),
        ("2.0", "2.1", "3.0"),
    ),
    "mpl": (("Mozilla Public License",), ("1.0", "1.1", "2.0")),
}
VERSION_PREFIXES = (" ", "v", " v", " v. ", " version ")

LICENSE_ALIASES = {
    "bsd": ("BSD License",),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "bsd-3-clause": (
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
        "Modified BSD License",
    ),
    "cc0": ("CC0 1.0", "CC0 License", "Creative Commons Zero"),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "mit": ("MIT License", "MIT licensed", "SPDX-License-Identifier: MIT"),
    "unlicense": ("The Unlicense", "SPDX-License-Identifier: Unlicense"),
}

# Creative Commons name prefixes, and spelling variants of the restrictions that may follow them.
CC_ATTRIBUTION_NAMES = (
    "CC BY",
    "CC Attribution",
    "Creative Commons BY",
    "Creative Commons Attribution",
    "creativecommons.org/licenses/by",
)
CC_RESTRICTIONS = {
    "nc": ("NC", "NonCommercial", "Non-Commercial"),
    "sa": ("SA", "ShareAlike", "Share-Alike"),
    "nd": (
        "ND",
        "NoDerivatives",
        "No Derivatives",
        "NoDerivs",
        "No Derivs",
        "No Derivative Works",
    ),
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
    "General Public License as published by the Free Software Foundation, either version {1} of "
    "the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the GNU {0} General Public License for more details. You should have received a copy of the "
    "GNU {0} General Public License along with this program"
)
_GNU_VERSIONS = {
    "agpl-3.0": ("Affero", "3"),
    "gpl-2.0": ("", "2"),
    "gpl-3.0": ("", "3"),
    "lgpl-2.0": ("Library", "2"),
    "lgpl-2.1": ("Lesser", "2.1"),
    "lgpl-3.0": ("Lesser", "3"),
    "gpl": ("", ""),
    "lgpl": ("Lesser", ""),
}

# Standard license notices, used in place of the full license text.
NOTICES = (
    *(
        (label, template.format(*version))
        for label, version in _GNU_VERSIONS.items()
        for template in (_GNU_NOTICE, _GNU_NOTICE + _GNU_WARRANTY)
    ),
    (
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)


@cache
def license_names() -> LabeledTexts:
    """Return the usual spellings of common public license names, with and without versions."""
    labeled_names = [*_iter_versioned_names(), *_iter_creative_commons_names()]
    labeled_names += [
        (label, name) for label, names in LICENSE_ALIASES.items() for name in names
    ]
    uk_spellings = [
        (label, name.replace("License", "Licence")) for label, name in labeled_names
    ]
    return tuple(dict.fromkeys(labeled_names + uk_spellings))


@cache
def whole_licenses() -> LabeledTexts:
    """Load the full license texts bundled with the package."""
    resources = sorted(
        (files(__package__) / "license_data").iterdir(), key=lambda file: file.name
    )
    text_files = (file for file in resources if file.name.endswith(".txt"))
    return tuple(
        (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in text_files
    )


def _iter_versioned_names() -> Iterator[tuple[str, str]]:
    for family, (names, versions) in LICENSE_FAMILIES.items():
        yield from ((family, name) for name in names)
        for name, prefix, version in product(
            (family, *names), VERSION_PREFIXES, versions
        ):
            yield f"{family}-{version}", name + prefix + version
            if prefix.strip() or name.lower().endswith("gpl"):
                yield f"{family}-{version}", name + prefix + version.removesuffix(".0")


def _iter_creative_commons_names() -> Iterator[tuple[str, str]]:
    for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        prefixes = (
            (*CC_ATTRIBUTION_NAMES, "Attribution") if terms else CC_ATTRIBUTION_NAMES
        )
        for ordered_terms in permutations(terms):
            for name_parts in product(
                prefixes, *(CC_RESTRICTIONS[term] for term in ordered_terms)
            ):
                yield "-".join(["cc-by", *terms]), " ".join(name_parts)
