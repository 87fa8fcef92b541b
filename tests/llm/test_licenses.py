"""Tests for license detection, using synthetic notices based on the wording of public licenses."""

import textwrap
import time

import pytest

from feedlens.llm import license_rules, queries
from feedlens.llm.license_rules import ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE
from feedlens.llm.licenses import find_statements, scan_licenses
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, get_physical_plan

BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, and so on.",
    "2. Redistributions in binary form must reproduce the above copyright notice, and so on.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.",
]
ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must say so."
)
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " to deal in it, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.",
]
GNU = (
    "This library is free software; you can redistribute it and/or modify it under the terms of"
    " the GNU Lesser General Public License as published by the Free Software Foundation; either"
    " version 2.1 of the License, or (at your option) any later version. It is distributed in the"
    " hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU Lesser General Public"
    " License for more details."
)
APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy of the License at example.org."
    ' Unless agreed to in writing, software distributed under the License is distributed on an "AS'
    ' IS" BASIS. See the License for the specific language governing permissions.'
)
SAMPLE_LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}
CASES = {
    " ".join(BSD[:3]): ["BSD-2-Clause"],
    " ".join(BSD): ["BSD-3-Clause"],
    " ".join([*BSD[:3], ADVERTISING_CLAUSE, BSD[3]]): ["BSD-4-Clause"],
    " ".join(MIT): ["MIT"],
    " ".join([MIT[0], *MIT[2:]]): ["MIT-0"],
    GNU: ["LGPL-2.1-or-later"],
    f"Copyright (c) 2020 Nobody. {APACHE_NOTICE}": ["Apache-2.0"],
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007. Everyone is permitted to copy"
    " and distribute verbatim copies of this license document.": ["AGPL-3.0-only"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "Dual-licenced under the MIT licence or GPLv2+": ["MIT", "GPL-2.0-or-later"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/ for more.": [
        "CC-BY-NC-ND-4.0"
    ],
    "The MIT License.": ["MIT"],
    "License: BSD-3-Clause": ["BSD-3-Clause"],
    "This work is in the public domain.": [license_rules.PUBLIC_DOMAIN],
    "Licensed under the Frobnicator Community License.": [UNKNOWN_LICENSE],
    " ".join([BSD[2], BSD[1], BSD[0]]): [UNKNOWN_LICENSE] * 3,
    f"{MIT[0]} Yes. One. Two. Three. Four. {MIT[1]}": [UNKNOWN_LICENSE] * 2,
    "She studied the GPL and the MIT License at MIT.": [],
    "This file is not licensed under the GPL. It isn't released under the MIT License.": [],
    "The suspect was released under supervision.": [],
    "The story was covered by MIT News.": [],
}


def _detect_licenses(text):
    return [statement.license for statement in find_statements(text)]


@pytest.mark.parametrize("text, expected", CASES.items(), ids=range(len(CASES)))
def test_detects_licenses_from_sentence_sequences(text, expected):
    assert _detect_licenses(text) == expected
    assert _detect_licenses(text.upper().replace("V. ", "v. ")) == expected
    assert _detect_licenses(textwrap.indent(textwrap.fill(text, 31), " * ")) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under MIT.", "MIT"),
        ("Available under CC BY 4.0.", "CC-BY-4.0"),
        ("This file is subject to the terms of the MPL 2.0.", "MPL-2.0"),
        ("Its use is governed by the EPL 2.0.", "EPL-2.0"),
        ("The code is covered by Apache 2.0.", "Apache-2.0"),
    ],
)
def test_detects_grant_without_license_keyword_and_across_line_breaks(text, expected):
    assert (
        _detect_licenses(text)
        == _detect_licenses(text.replace(" ", "\n"))
        == [expected]
    )


def test_mpl_statement_includes_both_notice_sentences():
    (statement,) = find_statements(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at example.org."
    )
    assert statement.sentences == ["grant", "mpl_copy"]


def test_detects_every_license_in_spdx_expression():
    tag = "/* SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Some-exception) */\nint x;"
    assert _detect_licenses(tag) == ["MIT", "GPL-2.0-only"]


@pytest.mark.parametrize(
    "rest, expected",
    [
        ("Apache-2.0 Copyright 2020 Example Inc", ["Apache-2.0"]),
        ("MIT and then the page goes on. Licensed under the GPL.", ["MIT", "GPL"]),
        (
            "GPL-2.0-or-later or ( MIT AND 0BSD ) int x",
            ["GPL-2.0-or-later", "MIT", "0BSD"],
        ),
        ("\nMIT", [UNKNOWN_LICENSE]),
    ],
)
def test_spdx_tag_parsing_stops_at_end_of_expression(rest, expected):
    assert _detect_licenses(f"SPDX-License-Identifier: {rest}") == expected


def test_scans_long_punctuation_run_in_linear_time():
    start_time = time.process_time()
    assert _detect_licenses(f"{'.!?' * 10_000}x. Released under the MIT License.") == [
        "MIT"
    ]
    assert time.process_time() - start_time < 1


def test_statement_records_span_and_matched_sentences():
    text = f"Ünïcode comes first. {MIT[0]} {MIT[1]} And this comes after."
    (statement,) = find_statements(text)
    assert text[statement.start : statement.end] == f"{MIT[0]} {MIT[1]}"
    assert statement.sentences == ["mit_permission", "mit_notice"]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    referenced_patterns = {
        step.rstrip("?") for _, steps in license_rules.RULES for step in steps.split()
    }
    assert referenced_patterns == {
        *license_rules.SENTENCE_PATTERNS,
        "spdx_tag",
        "title",
    }


def test_detects_sample_licenses_without_false_positives(spark, sample_dir):
    expected = [
        (
            doc_id,
            sorted(
                license_id for line, license_id in SAMPLE_LINES.items() if line in text
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(license_ids for _, license_ids in expected)
    result_df = queries.license_scan(spark, sample_dir)
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_classifies_terms_with_edge_case_rows_and_conflicting_columns(spark):
    expected_terms = {
        f"{generate_text(1, 100_000)}\nReleased under the MIT License": "permissive",
        "All rights reserved.": "reserved",
        "All rights reserved. Licensed under the GPL.": "copyleft",
        "Licensed under CC BY-NC 4.0. Code is released under the MIT License.": "non_commercial",
    }
    rows = make_edge_case_rows() + [(0, text) for text in expected_terms]
    result_df = scan_licenses(
        add_conflicting_columns(documents(spark, rows), "terms", "license")
    )
    assert result_df.columns[2:] == [
        "license",
        "a.b c",
        "licenses",
        "terms",
        "statements",
    ]
    assert_rows_equal(
        result_df.select("doc_id", "terms"),
        [(doc_id, expected_terms.get(text, "none")) for doc_id, text in rows],
    )
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
