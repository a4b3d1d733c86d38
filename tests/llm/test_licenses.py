"""Licence notices: places of phrases, identifier tags and the value of licence expressions."""

from __future__ import annotations

import re

import pytest

from quarry.llm.licenses import BASE_PHRASES, Scanner, evaluate, scan_licenses, to_postfix


@pytest.mark.parametrize("expression,postfix", [
    ("MIT", "MIT"), ("MIT OR Apache-2.0 AND ISC", "MIT Apache-2.0 ISC and or"), ("(MIT or ISC) and BSD-3-Clause", "MIT ISC or BSD-3-Clause and"),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", "GPL-2.0-only Classpath-exception-2.0 with MIT or"),
    ("MIT OR", "MIT"), ("MIT OR (ISC AND", "MIT ISC or"), ("(MIT", "MIT"), ("MIT) and ISC", "MIT"), ("MIT some words", "MIT"), ("or", None), ("", None),
    ("()", None),
])
def test_expressions_to_postfix(expression, postfix):
    found = to_postfix(expression)
    assert (found and " ".join(found)) == postfix


@pytest.mark.parametrize("expression,labels,restriction", [
    ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.1), ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.6),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.3), ("(MIT OR CC-BY-NC-4.0) AND CC-BY-4.0", {"mit", "cc-by-nc", "cc-by"}, 0.2),
    ("Own-1.0", {"own-1.0"}, 0.5),
])
def test_values_of_expressions(expression, labels, restriction):
    assert evaluate(to_postfix(expression)) == (labels, restriction)


TEXTS = [
    "CC-BY cc by\nCC.BY 4.0, all rights reserved", "GNU General Public License, version 3.", "cc bypass xcc by cc by", "All rights reserved",
    "", "...", "Licensed under the MIT License. All Rights -- Reserved.", "é cc by é", "general public general public license",
]


@pytest.mark.parametrize("text", TEXTS)
def test_places_of_base_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    expected = sorted(i for phrase in BASE_PHRASES for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split())
    found = Scanner().scan(text)
    assert (found.words, sorted(found.places)) == (len(words), expected)


def test_rows_of_all_kinds(spark):
    rows = [(1, None), (2, "# SPDX-License-Identifier: MIT OR GPL-2.0-only\ncode"), (2, "x" * 2_000_000 + " cc by"), (None, "cc by")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.id, r.n_words, r.places, r.labels) for r in found] == [
        (1, 0, [], []), (2, 10, [], ["gpl", "mit"]), (2, 3, [1], ["cc-by"]), (None, 2, [0], ["cc-by"])]
    assert found[1].expressions == ["MIT GPL-2.0-only or"]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
