"""Sentence patterns for common licence notices, and rules that map their sequences to licences."""

from dataclasses import dataclass

# Case-insensitive prefilter: a sentence must contain one of these stems or one of the words below.
# Any text matched by ``SENTENCE_PATTERNS`` must contain one. No stem spans two words, because the
# prefilter runs before word separators are normalised.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "domain",
    "commons",
    "gpl",
    "apache",
    "bsd",
    "provided",
    "basis",
    "hereby",
    "endorse",
    "unencumbered",
    "later",
)
# These names are substrings of common words, so they match only when no letter is adjacent.
LEGAL_WORDS = ("mit", "isc", "mpl", "epl", "cc")

_GRANT = (
    r"(?<!not )(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|governed by|subject to|covered by|^license|license identifier) (?:\S+ ){0,12}?"
)
_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_UP_TO_VERSION = r" (?:[a-z]+ ){0,10}?"
_CC = rf"(?:cc by|{_GRANT}creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv[a-z]*)"
_NO_EXTRA_CC_TERMS = f"(?!{_NC}|{_SA}|{_ND})"

# Regexes for normalised sentences: lowercase words and version numbers separated by single spaces.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "all_rights_reserved": "all rights reserved",
    "as_is": r"provided (?:\S+ ){0,8}?as is|as is basis",
    "no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "copyright notice and this permission notice shall be included in all copies",
    "mit_named": f"{_GRANT}mit|^(?:the )?mit license(?: mit)?$",
    "isc_grant": "distribute this software for any purpose with or without fee is hereby granted",
    "isc_named": f"{_GRANT}isc",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_2_named": f"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_named": f"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache_2_named": f"{_GRANT}apache (?:software )?(?:license )?2",
    "mpl_2_named": f"{_GRANT}(?:mozilla public license|mpl) 2",
    "epl_2_named": f"{_GRANT}(?:eclipse public license|epl) 2",
    "gpl_2_named": f"{_GRANT}{_GPL}{_UP_TO_VERSION}2",
    "gpl_3_named": f"{_GRANT}{_GPL}{_UP_TO_VERSION}3",
    "gpl_named": f"{_GRANT}{_GPL}(?!{_UP_TO_VERSION}[23])",
    "lgpl_2_named": rf"{_GRANT}{_LGPL}{_UP_TO_VERSION}2\.1",
    "lgpl_3_named": f"{_GRANT}{_LGPL}{_UP_TO_VERSION}3",
    "agpl_3_named": f"{_GRANT}(?:affero general public license|agpl){_UP_TO_VERSION}3",
    "or_later": "any later|(?<=[0-9] )or later",
    "cc_by": f"{_CC}{_NO_EXTRA_CC_TERMS}",
    "cc_by_sa": f"{_CC}{_SA}",
    "cc_by_nd": f"{_CC}{_ND}",
    "cc_by_nc": f"{_CC}{_NC}{_NO_EXTRA_CC_TERMS}",
    "cc_by_nc_sa": f"{_CC}{_NC}{_SA}",
    "cc_by_nc_nd": f"{_CC}{_NC}{_ND}",
    "cc_3": r"(?<=(?:cc by|commons attribution)[a-z ]{1,40})3\.0",
    "cc_4": r"(?<=(?:cc by|commons attribution)[a-z ]{1,40})4\.0",
    "cc_zero": rf"{_GRANT}cc0|cc0 1\.0|creative commons zero",
    "unlicense": f"free and unencumbered software released into|{_GRANT}unlicense",
    "public_domain": "(?<!not )(?:dedicated to|released into|placed in|is in) the public domain",
}
# Context required in the same sentence, to avoid false positives like "needs Apache 2 or later".
CONTEXT_PATTERNS = {"or_later": "licens|gpl|your option"}
UNKNOWN_SENTENCE = "unknown"
# A sentence that matches none of the above is classified as unknown if it mentions licence terms.
UNKNOWN_PATTERN = f"licensed under|{_GRANT}license|license agreement"

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unknown",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that maps a sequence of sentence identifiers to a licence.

    The sentences must appear in order, with no other recognised sentence between them. A ``?``
    suffix marks a sentence as optional. A ``fallback`` applies only if no regular rule matches.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


def _build_gnu_rules(name: str, category: str, sentence_id: str) -> list[LicenseRule]:
    or_later_rule = LicenseRule(
        f"{name}-or-later", category, f"{sentence_id} or_later no_warranty?"
    )
    return [
        or_later_rule,
        LicenseRule(f"{name}-only", category, f"{sentence_id} no_warranty?"),
    ]


def _build_creative_commons_rules(sentence_id: str, category: str) -> list[LicenseRule]:
    name = sentence_id.upper().replace("_", "-")
    versioned_rules = [
        LicenseRule(f"{name}-{n}.0", category, f"{sentence_id} cc_{n}") for n in (4, 3)
    ]
    return [*versioned_rules, LicenseRule(name, category, sentence_id)]


# Each rule consumes the sentences it matches, so a longer sequence must precede those it contains.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is?"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_named"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_named"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("MIT", "permissive", "mit_named"),
    LicenseRule("ISC", "permissive", "isc_grant as_is?"),
    LicenseRule("ISC", "permissive", "isc_named"),
    LicenseRule("Apache-2.0", "permissive", "apache_2_named as_is?"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl_2_named"),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl_2_named"),
    *_build_gnu_rules("AGPL-3.0", "copyleft", "agpl_3_named"),
    *_build_gnu_rules("LGPL-3.0", "weak_copyleft", "lgpl_3_named"),
    *_build_gnu_rules("LGPL-2.1", "weak_copyleft", "lgpl_2_named"),
    *_build_gnu_rules("GPL-3.0", "copyleft", "gpl_3_named"),
    *_build_gnu_rules("GPL-2.0", "copyleft", "gpl_2_named"),
    LicenseRule("GPL", "copyleft", "gpl_named"),
    *_build_creative_commons_rules("cc_by_nc_nd", "non_commercial"),
    *_build_creative_commons_rules("cc_by_nc_sa", "non_commercial"),
    *_build_creative_commons_rules("cc_by_nc", "non_commercial"),
    *_build_creative_commons_rules("cc_by_nd", "no_derivatives"),
    *_build_creative_commons_rules("cc_by_sa", "copyleft"),
    *_build_creative_commons_rules("cc_by", "permissive"),
    LicenseRule("CC0-1.0", "public_domain", "public_domain? cc_zero public_domain?"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain?"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule(
        "All-Rights-Reserved", "proprietary", "all_rights_reserved", fallback=True
    ),
    LicenseRule("Unknown", "unknown", UNKNOWN_SENTENCE, fallback=True),
    LicenseRule("Unknown", "unknown", "mit_grant", fallback=True),
    LicenseRule("Unknown", "unknown", "bsd_grant", fallback=True),
)
