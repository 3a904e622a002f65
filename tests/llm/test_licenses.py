"""Test license detection on synthetic notices that use standard wording."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tickwright.llm.license_rules import CLAUSES, FAMILIES, RULES, LicenseRule
from tickwright.llm.licenses import drop_by_license, scan_licenses

BSD_GRANT = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that these conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = """ * 3. Neither the name of Example may be used to endorse or promote products
 *    derived from this software without specific prior written permission. */"""
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it without restriction.
#
# The above copyright notice and this permission notice shall be included in all copies."""
GNU = """// You can redistribute it under the terms of the GNU {}General Public License as
// published by the Free Software Foundation; either version {} of the License,
// or (at your option) any later version."""

NOTICES = {
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "a | b |\nReleased under the MIT Licence.\nMore.": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under GPLv2+.": (["GPL-2.0-or-later"], "copyleft"),
    GNU.format("", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    "x = 1\n// SPDX-License-Identifier: MIT OR Apache-2.0\ny": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; see terms": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "CC0 1.0 Universal": (["CC0-1.0"], "public_domain"),
    MIT: (["MIT"], "permissive"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: (["All-Rights-Reserved"], "proprietary"),
    "© 2020 Example, ALL RIGHTS RESERVED": (["All-Rights-Reserved"], "proprietary"),
    "Released under the MIT License. " * 3
    + "Pictures are licensed under CC BY-ND.": (
        ["CC-BY-ND", "MIT"],
        "restricted",
    ),
    "Plain words. " * 100_000
    + "Released under the ISC license": (["ISC"], "permissive"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They got a driving licence while at MIT.": ([], "unknown"),
    **{text: ([], "none") for text in EDGE_CASE_TEXTS},
}


def test_detects_license_notices(spark):
    results = collect_by_id(scan_licenses(documents(spark, NOTICES)))
    actual = [(results[i].licenses, results[i].category) for i in range(len(NOTICES))]
    assert actual == list(NOTICES.values())


def scan_texts(spark, texts, *columns):
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    return {row.text: tuple(row[name] for name in columns) for row in results.values()}


def test_detects_short_and_line_wrapped_notices(spark):
    notices = {
        "Released under MIT.": (["MIT"], "permissive"),
        "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Available under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
        "Distributed under MPL 2.0.": (["MPL-2.0"], "copyleft"),
        "Published under the GFDL.": (["GFDL"], "copyleft"),
        "All rights reserved. Released under MIT.": (["MIT"], "permissive"),
        "All rights\nreserved.": (["All-Rights-Reserved"], "proprietary"),
        "Shared under Creative\nCommons Attribution-NonCommercial 4.0.": (
            ["CC-BY-NC-4.0"],
            "restricted",
        ),
        "Not released under MIT.": ([], "unknown"),
        "A talk on Creative\nCommons.": ([], "unknown"),
    }
    assert scan_texts(spark, notices, "licenses", "category") == notices


def test_ignores_license_keywords_in_non_legal_text(spark):
    texts = [
        "We reserved a table on the commons.",
        "A simple example under discussion.",
        "They studied under a professor at MIT.",
        "The reply is not available under this domain.",
        "Good ideas, isolated.",
        "What it is known as, is unclear.",
    ]
    assert scan_texts(spark, texts, "sentence_ids", "category") == dict.fromkeys(
        texts, ([], "none")
    )


def test_prefilter_does_not_change_results(spark, monkeypatch):
    grants = [
        "Offered under",
        "Not shared under",
        "Subject to the terms of",
        "Governed by",
    ]
    grants += ["Reuse it as", "Redistribute this as", "Licence:", ""]
    names = [
        "MIT",
        "ISC",
        "BSD",
        "Apache v2",
        "MPL 2.0",
        "EPL-2.0",
        "GFDL",
        "Unlicense",
        "CC BY",
    ]
    names += [
        "CC0",
        "Creative Commons Zero",
        "AGPL",
        "LGPL",
        "GNU General Public Licence",
    ]
    sentences = [
        *(f"{grant} {name}." for grant in grants for name in names),
        *(MIT, BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_NAME),
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "Permission is granted to anyone to use this software for any purpose",
        "Permission is hereby granted, free of charge, to any person or organization",
        "All advertising materials mentioning features",
        "This is free and unencumbered software released into the public domain",
        "You may not use this file except in compliance with the License",
        *(
            "Provided as is",
            "Without any warranty",
            "It is in the public domain",
            "© 2020",
        ),
        *(
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
    ]
    separators = [" ", "  ", "\n", "\r\n", "\n * ", "\t", "\xa0", "-", "_"]
    texts = [
        sentence.replace(" ", separator)
        for sentence in sentences
        for separator in separators
    ]
    prefiltered_results = scan_texts(
        spark, texts, "sentence_ids", "licenses", "category"
    )
    monkeypatch.setattr(
        "tickwright.llm.licenses._may_be_legal", lambda text: F.lit(True)
    )
    assert prefiltered_results == scan_texts(
        spark, texts, "sentence_ids", "licenses", "category"
    )
    matched_ids = {
        sentence_id for ids, _, _ in prefiltered_results.values() for sentence_id in ids
    }
    assert matched_ids >= {*CLAUSES, *(family[-1].license for family in FAMILIES)}


def test_earlier_rule_consumes_matched_sentences(spark):
    custom_rule = LicenseRule("House-Terms", "restricted", ("mit-grant",))
    row = scan_licenses(documents(spark, [MIT]), [custom_rule, *RULES]).first()
    assert row.sentence_ids == ["mit-grant", "mit-notice"]
    assert (row.licenses, row.category) == (["House-Terms"], "restricted")


def test_drops_documents_by_category_without_python_udf_or_shuffle(spark):
    filtered_df = drop_by_license(documents(spark, ["All rights reserved.", MIT, None]))
    assert set(collect_by_id(filtered_df)) == {1, 2}
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan
