"""Notices are found with their differences, and other mentions of licenses aren't."""

from __future__ import annotations

from clickgraph.llm.licenses import NOTICES, LicenseScanner, find_licenses

# Made-up documents around real notices.
DOCS = {
    1: "text\nLicensed under the Apache License, Version 2.0.\nmore",
    2: "This book is licensed under the GNU General Public License, version 3.",
    3: "You need a fishing license, under the law of the land.",
    4: None,
    5: "",
    6: "word " * 3000 + "Released under the MIT License. " + "word " * 3000,
    7: "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
}


def test_notices_and_differences(spark):
    docs = spark.createDataFrame([(k, t, 0) for k, t in DOCS.items()], "doc_id long, text string, line int")
    got = sorted((r.doc_id, r.line, r.license, r.missing, r.added) for r in find_licenses(docs).collect())
    assert got == [
        (1, 1, "Apache-2.0", [], []), (2, 0, "GPL-3.0", ["work"], ["book"]),
        (6, 0, "MIT", [], []), (7, 0, "CC-BY-NC-4.0", [], []), (7, 1, "CC-BY-4.0", [], []),
    ]
    assert find_licenses(docs.limit(0)).count() == 0


def found(text: str) -> list[tuple]:
    return [(n.line, n.word, n.license) for n in LicenseScanner(NOTICES).scan(text)]


def test_notices_that_wrap():
    # Made-up files with the usual headers.
    assert found("/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software") == [(1, 0, "MIT-text")]
    assert found("x\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted") == [(1, 0, "BSD-3-Clause")]
    assert found("dnl This Source Code Form is subject to the terms of the Mozilla Public\ndnl License, v. 2.0. If") == [(0, 0, "MPL-2.0")]


def test_whole_texts_are_one_notice_without_differences():
    for license, wordings in NOTICES.items():
        for wording in wordings:
            text = wording.replace("[", "").replace("]", "")
            notices = LicenseScanner(NOTICES).scan("word word\n" + text.replace(", ", ",\n// "))
            assert [(n.line, n.word, n.license, n.missing, n.added) for n in notices] == [(1, 0, license, [], [])], wording


def test_common_wordings_and_two_licenses_in_a_line():
    assert found("Licensed under the MIT License") == [(0, 0, "MIT")]
    assert [x[2] for x in found("Licensed under the MIT License or the Apache License, Version 2.0.")] in (["MIT", "Apache-2.0"], ["Apache-2.0", "MIT"])
    assert found("Licensed under the GNU General Public License, version 9") == found("a license for fishing") == []
    assert found("The MIT License is short. Er kommt mit dem Rad.") == []
