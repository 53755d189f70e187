"""Tests for license detection. Copyright holders and works in the test data are fictional."""

from random import Random

import pytest

from demandlens.llm.licenses import RULES, SENTENCE_PATTERNS, LicenseRule, scan_licenses
from demandlens.llm.queries import license_findings, read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.rows import collect_sorted_tuples

BSD_PREAMBLE = """# Copyright (c) 2020 Example Works. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    "# 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = "# 2. Redistributions in binary form must reproduce the above\n#    copyright notice.\n"
BSD_NON_ENDORSEMENT_CLAUSE = (
    "# 3. The name of Example Works may not be used to endorse or promote products."
)
GPL_HEADER = """You can redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""

LICENSES_BY_STATEMENT = {
    "Released under the MIT License.": ["MIT"],
    "LICENCED UNDER THE   mit LICENCE": ["MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\n"
    "The above copyright notice and this permission notice shall be included in all copies.": [
        "MIT"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License").': ["Apache-2.0"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GPLv2": ["GPL-2.0-only"],
    "Released under the GNU GPL.": ["GPL-1.0-or-later"],
    GPL_HEADER: ["GPL-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Copyright 2020 Example Works. All rights reserved.": ["All-Rights-Reserved"],
    BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["All-Rights-Reserved"],
    "Licensed under CC BY 4.0\nReleased under the MIT License\nReleased under the MIT License": [
        "CC-BY-4.0",
        "MIT",
    ],
    "Released under MIT.": ["MIT"],
    "Available under the terms of the 3-clause BSD.": ["BSD-3-Clause"],
    "Provided under Apache 2.0": ["Apache-2.0"],
    "Released under a BSD-style license.": ["BSD"],
    "Licensed under the Apache License.": ["Apache"],
    "Licensed under the Mozilla Public License Version 1.1.": ["MPL"],
    "Released under the LGPL.": ["LGPL"],
    "Released under the GNU Library General Public License, version 2.": [
        "LGPL-2.0-only"
    ],
    "Released under the GNU Affero General Public License.": ["AGPL"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "// SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND ISC": [
        "GPL-2.0-or-later",
        "MIT",
        "ISC",
    ],
    "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL-1.0-or-later"],
    "Licensed under either the Apache License, Version 2.0 or, at your option, the MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "Licensed under MIT, Apache-2.0, ISC or GPL-3.0.": [
        "MIT",
        "Apache-2.0",
        "ISC",
        "GPL-3.0-only",
    ],
    "Released under the Apache License, Version 2.0, the LGPL, and the MIT License.": [
        "Apache-2.0",
        "LGPL",
        "MIT",
    ],
    "Available under ISC,3-clause BSD or, at your option, MPL 2.0.": [
        "ISC",
        "BSD-3-Clause",
        "MPL-2.0",
    ],
    "Released under MIT, Apache 2 or another web server is required.": ["MIT"],
    "This file is not licensed under MIT, ISC or the GPL.": [],
    "Licensed under the MIT License, not the LGPL or the GPL.": ["MIT"],
    "Licensed under the MIT License, and the GPL does not apply.": ["MIT"],
    "This file isn't licensed under the MIT License or the GPL.": [],
    "It is no longer available under the GPL. It has not been placed in the public domain.": [],
    "The site is available under Apache and other web servers.": [],
    "The MIT License and the GPL differ. A driving licence is neither.": [],
    "This file is not licensed under the MIT License.": [],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.": [],
}


@pytest.mark.parametrize("words_around", [0, 5_000])
def test_detects_standalone_and_embedded_license_statements(spark, words_around):
    filler = generate_text(Random(1), words_around)
    findings = collect_by_doc_id(
        scan_licenses(
            create_documents_df(
                spark, [f"{filler}\n{text}\n{filler}" for text in LICENSES_BY_STATEMENT]
            )
        )
    )
    assert {
        text: findings[doc_id]["licenses"]
        for doc_id, text in enumerate(LICENSES_BY_STATEMENT)
    } == LICENSES_BY_STATEMENT


def test_reports_most_restrictive_license_and_matched_sentences(spark):
    text = "Released under the MIT License. See the licence file. Licensed under CC BY-NC 4.0."
    sentences = ["mit_named", "unknown", "cc-by-nc-4.0"]
    expected = ("CC-BY-NC-4.0", "restricted", ["MIT", "CC-BY-NC-4.0"], sentences)
    assert (
        collect_sorted_tuples(
            scan_licenses(create_documents_df(spark, [(None, text)] * 2))
        )
        == [(None, *expected)] * 2
    )


def test_finds_no_licenses_in_edge_case_texts_or_empty_input(spark):
    findings_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    )
    assert collect_sorted_tuples(findings_df.drop("doc_id")) == [
        (None, None, [], [])
    ] * len(EDGE_CASE_TEXTS)
    assert collect_sorted_tuples(
        scan_licenses(create_documents_df(spark, []))
    ) == [] and not uses_python_udf(findings_df)


def test_rules_reference_defined_patterns_and_can_be_customized(spark):
    assert {
        name for rule in RULES for name in rule.sentences
    } <= SENTENCE_PATTERNS.keys()
    patterns = {"house": "house license applies"}
    rules = [LicenseRule("House", "restricted", ("house",))]
    docs = create_documents_df(spark, ["The House Licence applies."])
    assert collect_sorted_tuples(scan_licenses(docs, patterns, rules), "license") == [
        ("House",)
    ]


def test_detects_licenses_declared_in_sample_documents(spark, sample_dir):
    license_by_line = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    findings = collect_by_doc_id(license_findings(spark, sample_dir))
    seen_licenses = set()
    for doc_id, text in collect_sorted_tuples(
        read_documents(spark, sample_dir), "doc_id", "text"
    ):
        expected_licenses = {
            name for line, name in license_by_line.items() if line in text
        }
        assert expected_licenses <= set(findings[doc_id]["licenses"])
        assert not findings[doc_id]["licenses"] or "under" in text or "reserved" in text
        seen_licenses |= expected_licenses
    assert seen_licenses == set(license_by_line.values())
