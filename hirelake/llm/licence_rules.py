"""Sentence patterns for common licence notices, and the rules that map sequences of them to licences."""

# Prefilter: a lowercased sentence is classified only if it contains one of these or matches `SHORT_NAME_PATTERN`.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "droits",
    "domain",
    "redistribut",
    "permission",
    "warrant",
    "advertising",
    "commons",
    "cc0",
    "gpl",
    "apache",
)

# Licence names that also occur inside ordinary words, such as "permit", "discuss" and "simple".
SHORT_NAME_PATTERN = (
    r"(?<![a-z])(?:mit|bsd|isc|mpl(?:v|version|either|as)?|cc[^a-z]++by)(?![a-z])"
)

# Unrecognised sentences that match this pattern are flagged for review.
UNKNOWN_LICENCE_PATTERN = r"\b(?:licen[cs]ed|license (?:agreement|terms|identifier)|under (?:\S+ ){1,8}license|redistribut)"

_GRANT = (
    r"\b(?:under|subject to|governed by|covered by|license|licensed)(?: \S+){0,12}? "
)
_VERSION = (
    r"(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_CREATIVE_COMMONS = (
    r"\b(?:cc by|creative commons attribution|creativecommons org licenses by)"
)
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"
_NO_FURTHER_TERM = rf"\b(?!(?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)"
_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl) ?"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl) ?"

# Patterns for sentences that name a licence explicitly, keyed by SPDX identifier or licence family. Like the other
# classification patterns, they match normalised sentences: lowercase words and version numbers, single-spaced.
LICENCE_NAME_PATTERNS = {
    "MIT": _GRANT + r"mit(?= license|$| or\b| and\b)|\bmit licensed\b",
    "ISC": _GRANT + r"isc\b",
    "Apache-2.0": _GRANT + r"apache (?:software )?(?:license )?(?:version |v ?)?2\b",
    "BSD-2-Clause": _GRANT + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "BSD-3-Clause": _GRANT + r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)\b",
    "MPL-2.0": _GRANT + rf"(?:mozilla public license|mpl) ?{_VERSION}2\b",
    "GPL-2.0": _GRANT + rf"{_GPL}{_VERSION}2\b",
    "GPL-3.0": _GRANT + rf"{_GPL}{_VERSION}3\b",
    "LGPL-2.1": _GRANT + rf"{_LGPL}{_VERSION}2\.1\b",
    "LGPL-3.0": _GRANT + rf"{_LGPL}{_VERSION}3\b",
    "AGPL-3.0": _GRANT + rf"(?:affero general public license|agpl) ?{_VERSION}3\b",
    "CC-BY": _CREATIVE_COMMONS + _NO_FURTHER_TERM,
    "CC-BY-SA": _CREATIVE_COMMONS + _SHARE_ALIKE + r"\b",
    "CC-BY-ND": _CREATIVE_COMMONS + _NO_DERIVATIVES + r"\b",
    "CC-BY-NC": _CREATIVE_COMMONS + _NON_COMMERCIAL + _NO_FURTHER_TERM,
    "CC-BY-NC-SA": _CREATIVE_COMMONS + _NON_COMMERCIAL + _SHARE_ALIKE + r"\b",
    "CC-BY-NC-ND": _CREATIVE_COMMONS + _NON_COMMERCIAL + _NO_DERIVATIVES + r"\b",
    "CC0-1.0": _GRANT + r"(?:cc0|creative commons zero)\b",
    "Public-Domain": r"\b(?:released|dedicated|placed) (?:in|into|to) the public domain\b",
}

# Matches negated licence mentions, such as "not licensed under".
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|available|covered)\b"

# Patterns for clauses from full licence texts and standard licence headers.
CLAUSE_PATTERNS = {
    "copyright": r"^copyright (?:c |copyright )?\d{4}\b",
    "reserved": r"\ball rights reserved\b|\btous droits réservés",
    "or-later": r"\bany later version\b|\d or later\b",
    "mit-grant": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit-notice": r"\bcopyright notice and this permission notice shall be included in all copies\b",
    "isc-grant": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-grant": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "bsd-source": r"\bredistributions of source code must retain\b",
    "bsd-binary": r"\bredistributions in binary form must reproduce\b",
    "bsd-advertising": r"\ball advertising materials mentioning features\b",
    "bsd-endorsement": r"\bbe used to endorse or promote products derived from\b",
    "as-is": r"\bsoftware is provided (?:by (?:\S+ ){1,8})?as is\b",
}

# Each rule pairs a licence with a sequence of consecutive sentence IDs; `?` marks an optional ID.
# Rules run in order and consume the sentences they match, so a longer notice takes precedence over its parts.
RULES = (
    (
        "BSD-4-Clause",
        "reserved? bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    (
        "BSD-3-Clause",
        "reserved? bsd-grant bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    ("BSD-2-Clause", "reserved? bsd-grant bsd-source bsd-binary as-is?"),
    ("MIT", "reserved? mit-grant mit-notice as-is?"),
    ("MIT-0", "reserved? mit-grant as-is"),
    ("ISC", "reserved? isc-grant as-is?"),
    *(
        (f"{name}-or-later", f"names-{name} or-later")
        for name in LICENCE_NAME_PATTERNS
        if "GPL" in name
    ),
    *((name, f"names-{name}") for name in LICENCE_NAME_PATTERNS),
    ("All-Rights-Reserved", "reserved"),
)

# Licence name pattern for each category, ordered from least to most restrictive.
CATEGORIES = {
    "public_domain": "CC0|Public-Domain",
    "permissive": "MIT|ISC|Apache|BSD|CC-BY$",
    "copyleft": "GPL|MPL|-SA",
    "restricted": "-NC|-ND",
    "proprietary": "All-Rights-Reserved",
}
