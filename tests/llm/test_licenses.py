from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from castmart.llm import licenses, queries
from castmart.llm.licenses import Rule, LicenseScanner
from tests.compare import assert_same_rows
from tests.llm import corpus

RULES = licenses.builtin_rules()
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
# Synthetic license statements mapped to their expected labels.
STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    " * Licensed under the Apache\n * License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU AFFERO GENERAL PUBLIC LICENSE": ["agpl-3.0"],
    "distributed under the GNU GPL version 2 or any later version": [
        "gpl-2.0-or-later"
    ],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["apache-2.0", "mit"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Licensed under CC BY-NC 4.0. Tous droits réservés.": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "This is not licensed under the MIT License.": [],
    "Submit license forms; émit license; nur mit Lizenz; the general public": [],
    "mit license mit_license MIT\tLICENSE general public license": ["gpl", "mit"],
}


def expected_base_metrics(doc_id: int, text: str) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def assert_query_matches_brute_force(spark, data_dir: str) -> None:
    actual = queries.license_mentions(spark, data_dir).collect()
    expected = [
        expected_base_metrics(*document)
        for document in corpus.read_texts_by_id(data_dir).items()
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_query_matches_brute_force(spark, any_corpus):
    assert_query_matches_brute_force(spark, any_corpus)


def test_suppressed_phrases_are_still_counted(spark, tmp_path):
    texts = [*STATEMENTS, "x " * 100_000 + "MIT License " * 5_000]
    data_dir = corpus.write_corpus(tmp_path, corpus.document_table(texts))
    assert_query_matches_brute_force(spark, data_dir)


def test_assigns_most_specific_label(spark):
    docs_df = corpus.documents(spark, [*STATEMENTS, None])
    actual = (
        licenses.scan_licenses(docs_df.union(docs_df))
        .select("doc_id", "labels")
        .collect()
    )
    assert_same_rows(actual, list(enumerate([*STATEMENTS.values(), []])) * 2)


def test_resolves_overlaps_by_priority_containment_and_rule_order():
    rules = [
        Rule("inner", "name", ("b",), "b"),
        Rule("outer", "name", ("b",), "a b c"),
        Rule("twin", "name", ("b",), "a b c"),
        Rule("beside", "name", ("c",), "c d"),
        Rule("long", "name", ("x",), "x y z"),
        Rule("strong", "tag", ("y",), "y"),
        Rule("gated", "tag", ("absent",), "a"),
    ]
    detections = LicenseScanner(rules).detect(b"a b c d x y z".split())
    assert [d[0] for d in detections if not d[4]] == ["outer", "beside", "strong"]
    assert sorted(d[0] for d in detections if d[4]) == ["inner", "long", "twin"]


def test_builtin_rules_have_over_250_unique_patterns():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250


@settings(max_examples=1_500, deadline=None)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from([rule for rule in RULES if rule.kind != "tag"]))
    example = data.draw(
        st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True)
    )
    assert LicenseScanner([rule]).detect(licenses.split_words(example.encode()))
