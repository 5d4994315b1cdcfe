import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_row_counts, create_corpus_df
from understudy.llm import queries
from understudy.llm.license_rules import BASE_PHRASES
from understudy.llm.license_scan import (
    Match,
    Scanner,
    resolve_overlaps,
    scan_licenses,
    standard_rules,
)

SCANNER = Scanner(standard_rules(), BASE_PHRASES)


def reference_phrase_positions(text):
    words = [
        word.decode()
        for word in re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower()
        )
    ]
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (label, pos)
        for pos in range(len(words))
        for tokens, label in phrases
        if words[pos : pos + len(tokens)] == tokens
    ]
    return len(words), matches


@given(
    st.lists(
        st.sampled_from(
            [
                *" -_\n É1",
                "CC",
                "by",
                "cc by ",
                "MIT ",
                "License",
                "gnu general public ",
            ]
        )
    )
)
def test_word_count_and_base_phrase_positions_match_reference(parts):
    text = "".join(parts)
    assert SCANNER.report(text.encode())[:2] == reference_phrase_positions(text)


def test_keyword_prefilter_has_no_false_negatives():
    def check_rule(rule):
        @settings(
            max_examples=5,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        def assert_contains_keyword(example):
            assert rule.keyword in example

        assert_contains_keyword()

    assert len(SCANNER.rules) > 250
    for rule in SCANNER.rules:
        check_rule(rule)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("Creative Commons Attribution-NonCommercial-ShareAlike", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nd/3.0/", ["cc-by-nd"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2",
            ["gpl-2.0"],
        ),
        ("// SPDX-License-Identifier: MIT", ["mit"]),
        ("SPDX-License-Identifier: Frobnitz", ["other-spdx"]),
        (
            "GPLv3 or Apache License 2.0. All rights reserved.",
            ["gpl-3.0", "apache-2.0", "all-rights-reserved"],
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this",
            ["mit"],
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software",
            ["ofl"],
        ),
        ("Tous droits réservés", ["all-rights-reserved"]),
        ("This is not licensed under the MIT License.", []),
        ("Submit licenses for the Apache helicopter by Monday.", []),
    ],
)
def test_most_specific_rule_determines_label(text, labels):
    assert [label for label, *_ in SCANNER.report(text.encode())[2]] == labels


def test_overlaps_are_resolved_by_containment_then_priority():
    outer = Match(0, 9, 5)
    inner = Match(2, 4, 0)
    same_span = Match(0, 9, 6)
    overlapping = Match(8, 12, 7)
    disjoint = Match(12, 14, 9)
    assert resolve_overlaps([disjoint, overlapping, same_span, inner, outer]) == [
        outer,
        disjoint,
    ]
    assert resolve_overlaps([outer, Match(8, 12, 1)]) == [Match(8, 12, 1)]


def test_scan_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "See CC BY-SA"),
        (2, "See CC BY-SA"),
        (3, "a " * 1_000_000 + "MIT license"),
    ]
    assert collect_row_counts(
        scan_licenses(create_corpus_df(spark, rows)),
        "doc_id",
        "n_words",
        "detections",
        "labels",
    ) == {
        (1, 0, (), ()): 1,
        (None, 0, (), ()): 1,
        (2, 4, (("cc-by-sa", 1, 4, 0.85),), ("cc-by", "cc-by-sa")): 2,
        (3, 1_000_002, (("mit", 1_000_000, 1_000_002, 0.7),), ("mit",)): 1,
    }
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []


def test_query_aggregates_base_phrase_matches(spark, tables):
    expected = Counter()
    for doc_id, text in (
        queries.documents(spark, tables).select("doc_id", "text").collect()
    ):
        n_words, matches = reference_phrase_positions(text or "")
        starts = [pos for _, pos in matches]
        labels = ",".join(sorted({label for label, _ in matches}))
        expected[
            doc_id,
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        ] += 1
    result_rows = queries.license_labels(spark, tables).collect()
    assert Counter(row[:6] for row in result_rows) == expected
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result_rows
    )
    assert all(
        0 < row.score <= 1 if row.labels else row.score == 0 for row in result_rows
    )
