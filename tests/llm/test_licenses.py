"""Tests for detecting common license notices. Copyright holders and years are fictitious."""

import pytest

from gaugehouse.llm.license_rules import SENTENCE_PATTERNS, LicenseRule
from gaugehouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
)

MIT_GRANT = """ * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software, subject to the following conditions:
 *
"""
MIT_CONDITION = """ * The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software.
"""
BSD_NOTICE = """# Copyright (c) 2031 Nobody. All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """# 3. The name of Nobody may not be used to endorse or promote products
# derived from this software without specific prior written permission.
"""
GNU_NOTICE_TEMPLATE = """You can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""

NOTICES = [
    (MIT_GRANT + MIT_CONDITION, ["MIT"], "permissive"),
    (MIT_CONDITION + MIT_GRANT, ["Unknown"], "unknown"),
    (BSD_NOTICE, ["BSD-2-Clause"], "permissive"),
    (BSD_NOTICE + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (GNU_NOTICE_TEMPLATE.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (GNU_NOTICE_TEMPLATE.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under GPLv2", ["GPL-2.0-only"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "int x;\n// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("RELEASED  UNDER THE\nMIT LICENCE!!", ["MIT"], "permissive"),
    ("Photo: CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"], "non_commercial"),
    (
        "Licensed under a Creative Commons Attribution 4.0 License.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        f"Released under the MIT License. {generate_text(0, 100_000)}\nLicensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("© 2031 Nobody. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("Licensed under the Frobnitz License.", ["Unknown"], "unknown"),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Distributed under MIT.", ["MIT"], "permissive"),
    ("Available under BSD 3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Published under MPL 2.0.", ["MPL-2.0"], "weak_copyleft"),
    ("Released under GPL 2. It needs Apache 2 or later.", ["GPL-2.0-only"], "copyleft"),
    ("This is not released under the MIT License.", [], "none"),
    ("She studied at MIT and lost her driving licence.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]
MINIMAL_SENTENCES = {
    **{
        name: [pattern]
        for name, pattern in SENTENCE_PATTERNS.items()
        if pattern.replace(" ", "").isalpha()
    },
    "copyright": ["Copyright 2031", "©2031"],
    "as_is": ['Provided "as is"', "As-is basis"],
    "mit_named": ["Subject to MIT", "MIT License"],
    "isc_named": ["Subject to ISC"],
    "bsd_2_named": ["Subject to BSD-2-Clause", "Subject to simplified BSD"],
    "bsd_3_named": ["Subject to 3-clause BSD", "Subject to new BSD"],
    "apache_2_named": ["Subject to Apache 2"],
    "mpl_2_named": ["Subject to MPL-2"],
    "epl_2_named": ["Subject to EPL_2"],
    "gpl_2_named": ["Subject to GPLv2"],
    "gpl_3_named": ["Subject to GPL 3"],
    "gpl_named": ["Subject to GPL"],
    "lgpl_2_named": ["Subject to LGPL 2.1"],
    "lgpl_3_named": ["Subject to LGPL 3"],
    "agpl_3_named": ["Subject to AGPL 3"],
    "or_later": ["GPL 2 or later", "At your option, any later version"],
    "cc_by": ["CC BY", "CC\nBY", "CC_BY", "CC\N{EN DASH}BY"],
    "cc_by_sa": ["CC BY-SA"],
    "cc_by_nd": ["CC BY-ND"],
    "cc_by_nc": ["CC BY-NC"],
    "cc_by_nc_sa": ["CC BY-NC-SA"],
    "cc_by_nc_nd": ["CC BY-NC-ND"],
    "cc_3": ["CC  BY 3.0"],
    "cc_4": ["Commons Attribution 4.0"],
    "cc_zero": ["CC0 1.0", "Subject to CC0", "Creative Commons Zero"],
    "unlicense": [
        "Free and unencumbered software released into",
        "Subject to Unlicense",
    ],
    "public_domain": ["Is in the public domain"],
}


def test_detects_license_notices(spark):
    scanned_df = scan_licenses(
        build_corpus(spark, enumerate_texts(*(text for text, *_ in NOTICES)))
    )
    assert collect_by_doc_id(scanned_df, "licenses", "category") == [
        notice[1:] for notice in NOTICES
    ]


def test_every_pattern_matches_its_minimal_sentences(spark):
    cases = [
        (name, text) for name in SENTENCE_PATTERNS for text in MINIMAL_SENTENCES[name]
    ]
    scanned_df = scan_licenses(
        build_corpus(spark, enumerate_texts(*(text for _, text in cases)))
    )
    results = zip(cases, collect_by_doc_id(scanned_df, "sentences"), strict=True)
    assert [
        text for (name, text), matched_names in results if name not in matched_names
    ] == []


def test_preserves_sentence_order_with_null_and_duplicate_ids(spark):
    scanned_df = scan_licenses(
        build_corpus(spark, [(None, BSD_NOTICE), (1, BSD_NOTICE), (1, BSD_NOTICE)])
    )
    sentences = [
        "copyright",
        "all_rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert [row.sentences for row in scanned_df.collect()] == [sentences] * 3


def test_rejects_rule_with_unknown_sentence(spark):
    with pytest.raises(ValueError, match="no known sentence"):
        scan_licenses(
            build_corpus(spark, []),
            [LicenseRule("Mine", "permissive", "mit_grant mine")],
        )
