"""Tests for licence detection on labelled notices. Authors and years are fictitious."""

from collections import Counter

import pytest

from hirelake.llm.licence_rules import LICENCE_NAME_PATTERNS
from hirelake.llm.licences import scan_licences
from hirelake.llm.queries import document_licences
from tests.helpers import collect_rows, read_stored_rows
from tests.llm.samples import documents, make_edge_case_documents

BSD_GRANT = """/* Copyright (c) 2020 Some One. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from it without permission.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software. The above copyright notice and this permission notice shall be
# included in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU_NOTICE_TEMPLATE = """You can redistribute it under the terms of the GNU {}General Public License as published
by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

NOTICE_CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive", False),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive", False),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: (["All-Rights-Reserved"], "proprietary", True),
    MIT: (["MIT"], "permissive", False),
    GNU_NOTICE_TEMPLATE.format("", 2): (["GPL-2.0-or-later"], "copyleft", False),
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): (
        ["LGPL-2.1-or-later"],
        "copyleft",
        False,
    ),
    GNU_NOTICE_TEMPLATE.format("Affero ", 3): (
        ["AGPL-3.0-or-later"],
        "copyleft",
        False,
    ),
    "It is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
        False,
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
        False,
    ),
    "© 2021 Some One. All rights reserved. Licensed under the ISC licence.": (
        ["ISC"],
        "permissive",
        False,
    ),
    "Text: CC BY 4.0. Photos: CC BY-NC-SA 3.0.": (
        ["CC-BY", "CC-BY-NC-SA"],
        "restricted",
        False,
    ),
    "This is free software released into the public domain.": (
        ["Public-Domain"],
        "public_domain",
        False,
    ),
    "Tous droits réservés.": (["All-Rights-Reserved"], "proprietary", False),
    "This is not released under the MIT License.": ([], "unknown", True),
    "Licensed under the Made-Up License.": ([], "unknown", True),
    "They studied human rights at MIT and hold a driving licence.": ([], "none", False),
    "word " * 200_000
    + "\nReleased under the MIT License.": (["MIT"], "permissive", False),
}


@pytest.fixture(scope="module")
def findings(spark):
    return {
        row.doc_id: row
        for row in scan_licences(
            documents(spark, list(enumerate(NOTICE_CASES)))
        ).collect()
    }


@pytest.mark.parametrize(("number", "expected"), list(enumerate(NOTICE_CASES.values())))
def test_classifies_notice(findings, number, expected):
    assert findings[number][1:4] == expected


def test_detects_minimal_licence_mentions(spark):
    minimal_mentions = {
        "MIT": ["Under MIT", "Released under MIT.", "Released under _MIT_."],
        "ISC": ["Under ISC."],
        "Apache-2.0": ["Under Apache 2."],
        "BSD-2-Clause": ["Under BSD-2-Clause.", "Under simplified BSD."],
        "BSD-3-Clause": ["Distributed under BSD-3-Clause.", "Under new BSD."],
        "MPL-2.0": ["Available under MPL 2.0.", "Under MPL2.", "Under MPLv2."],
        **{name: [f"Under {name}."] for name in LICENCE_NAME_PATTERNS if "GPL" in name},
        **{
            name: [name.replace("-", sep) for sep in "- _\n"]
            for name in LICENCE_NAME_PATTERNS
            if "CC-BY" in name
        },
        "CC0-1.0": ["Under CC0."],
        "Public-Domain": ["Placed in the public domain."],
    }
    assert minimal_mentions.keys() == LICENCE_NAME_PATTERNS.keys()
    expected = {
        text: [name] for name, texts in minimal_mentions.items() for text in texts
    } | {"They met at MIT.": []}
    texts = list(expected)
    actual = scan_licences(documents(spark, list(enumerate(texts)))).collect()
    assert {texts[row.doc_id]: row.licences for row in actual} == expected


def test_sentences_are_listed_in_order(findings):
    assert findings[1].sentences == [
        "copyright",
        "reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_edge_case_rows_have_no_licence(spark, rows):
    actual = (
        scan_licences(documents(spark, rows)).select("doc_id", "category").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, "none") for doc_id, _ in rows
    )


def test_query_detects_notices_in_sample_data(spark, data_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    expected = {
        doc_id: sorted(notices[line] for line in notices if line in text)
        for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: row["licences"]
        for row in collect_rows(document_licences(spark, data_dir))
    } == expected
