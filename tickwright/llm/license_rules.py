"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lower case, single spaces, no punctuation except the dots in
version numbers, no trailing ``.0``, ``license`` for ``licence``, and ``version 2`` for ``v2``.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its category, and the ids of the consecutive sentences that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# A keyword flags a sentence as legal text, even if no pattern matches it. Every pattern in CLAUSES
# must contain one.
KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights reserved",
        "public domain",
        "creative commons",
    ),
    *(
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "redistribut",
        "permission",
        "warrant",
        "as is",
        "as-is",
    ),
    *("advertising", "rechte vorbehalten", "droits réservés", "derechos reservados"),
)
# A grant without a keyword must contain one of GRANT_WORDS to match GRANT_PATTERN, and one of
# NAME_WORDS to match FAMILIES.
GRANT_WORDS = ("under", "terms", "governed", "reuse")
NAME_WORDS = ("mit", "isc", "bsd", "apache", "mpl", "epl", "gfdl")

_LICENSED_UNDER_PATTERN = r"(licensed|released|distributed|available|published|provided|offered|shared) under\b"
# A licence name only counts if the sentence grants the licence or contains little besides the name.
GRANT_PATTERN = (
    rf"\b{_LICENSED_UNDER_PATTERN}"
    r"|\b(under|subject to) the terms of\b|\bgoverned by\b|\b(redistribute|reuse) (it|this)\b"
    r"|^(spdx license identifier|license) |^(the )?(mit|isc|apache) license( version 2\b.*)?$"
    r"|^(cc by|cc0|gnu( \w+)? general public license|mozilla public license)( \S+){0,6}$"
)
DENIAL_PATTERN = rf"\b(not|never|no longer) (\w+ )?{_LICENSED_UNDER_PATTERN}"

# Distinctive phrases from full licence texts and standard headers, keyed by sentence id.
CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .*shall be included",
    "isc-grant": "permission to use copy modify and (or )?distribute this software for any purpose",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "to endorse or promote products derived from .* permission",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "apache-terms": "you may not use this file except in compliance with the license$",
    "no-warranty": "provided (by .* )?as is|without any warranty",
    "public-domain": r"(is in|released into|placed in(to)?|dedicated to) the public domain",
    "reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "copyright": r"^copyright (c |copyright )?\d{4}",
}

# (licence id, full-name pattern, versions) for each GNU licence family.
_GNU_FAMILIES = (
    ("AGPL", "affero general", ("3.0",)),
    ("LGPL", "(lesser|library) general", ("3.0", "2.1", "2.0")),
    ("GPL", "gnu general", ("3.0", "2.0", "1.0")),
)
# Creative Commons terms and their valid combinations, most specific first.
_CC_TERM_PATTERNS = {
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w*( works)?",
    "SA": "sa|share ?alike",
}
_CC_VARIANTS = (
    (("NC", "ND"), "restricted"),
    (("NC", "SA"), "restricted"),
    (("NC",), "restricted"),
    (("ND",), "restricted"),
    (("SA",), "copyleft"),
    ((), "permissive"),
)
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


class NamedLicense(NamedTuple):
    """A licence that a single sentence can grant by name. The licence id is the sentence id."""

    license: str
    category: str
    pattern: str


def _build_version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + "( |$)"


def _build_gnu_licenses(
    license_id: str, full_name_pattern: str, versions: tuple[str, ...]
) -> list[NamedLicense]:
    name_pattern = rf"\b({full_name_pattern} public license|{license_id.lower()})\b"
    or_later_pattern = r"or (at your option )?(any )?later\b"
    licenses = []
    for version in versions:
        versioned_pattern = (
            f"{name_pattern} (.*version )?{_build_version_pattern(version)}"
        )
        licenses.append(
            NamedLicense(
                f"{license_id}-{version}-or-later",
                "copyleft",
                f"{versioned_pattern}.*{or_later_pattern}",
            )
        )
        licenses.append(
            NamedLicense(f"{license_id}-{version}-only", "copyleft", versioned_pattern)
        )
    return [*licenses, NamedLicense(license_id, "copyleft", name_pattern)]


def _build_cc_licenses() -> list[NamedLicense]:
    licenses = []
    for terms, category in _CC_VARIANTS:
        license_id = "-".join(("CC-BY", *terms))
        name_pattern = r"\b(cc by|creative commons attribution)" + "".join(
            f" ({_CC_TERM_PATTERNS[t]})" for t in terms
        )
        for version in _CC_VERSIONS:
            versioned_pattern = f"{name_pattern} (license )?(version )?{_build_version_pattern(version)}"
            licenses.append(
                NamedLicense(f"{license_id}-{version}", category, versioned_pattern)
            )
        licenses.append(NamedLicense(license_id, category, name_pattern + r"\b"))
    return licenses


# A sentence matches at most one licence per family; the first match takes precedence.
FAMILIES = (
    *(_build_gnu_licenses(*family) for family in _GNU_FAMILIES),
    _build_cc_licenses(),
    [NamedLicense("CC0-1.0", "public_domain", r"\b(cc0|creative commons zero)\b")],
    [
        NamedLicense(
            "Apache-2.0",
            "permissive",
            rf"\bapache (license )?(version )?{_build_version_pattern('2.0')}",
        )
    ],
    [
        NamedLicense(
            "MPL-2.0",
            "copyleft",
            rf"\b(mozilla public license|mpl) (version )?{_build_version_pattern('2.0')}",
        )
    ],
    [
        NamedLicense(
            "EPL-2.0",
            "copyleft",
            rf"\b(eclipse public license|epl) (version )?{_build_version_pattern('2.0')}",
        )
    ],
    [NamedLicense("GFDL", "copyleft", r"\b(gnu free documentation license|gfdl)\b")],
    [
        NamedLicense(
            "BSD-3-Clause",
            "permissive",
            r"\b(bsd 3 clause|(3 clause|new|modified) bsd)\b",
        ),
        NamedLicense(
            "BSD-2-Clause",
            "permissive",
            r"\b(bsd 2 clause|(2 clause|simplified) bsd)\b",
        ),
        NamedLicense("BSD", "permissive", r"\bbsd\b"),
    ],
    [NamedLicense("MIT", "permissive", r"\bmit\b")],
    [NamedLicense("ISC", "permissive", r"\bisc\b")],
    [NamedLicense("Unlicense", "public_domain", r"\bunlicense\b")],
)

_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    LicenseRule("ISC", "permissive", ("isc-grant", "no-warranty")),
    LicenseRule("Zlib", "permissive", ("zlib-grant",)),
    LicenseRule("BSL-1.0", "permissive", ("boost-grant",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense-grant",)),
    *(
        LicenseRule(entry.license, entry.category, (entry.license,))
        for family in FAMILIES
        for entry in family
    ),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
)

# Applies only if no other rule matches, since open licences often start with "all rights reserved".
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", "proprietary", ("reserved",))
