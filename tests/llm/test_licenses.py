import re
import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import licenses, queries
from shoplens.llm.license_texts import NOTICES, PHRASES, license_names, whole_licenses
from shoplens.llm.licenses import (
    MatchChain,
    LicenseScanner,
    tokenize_license_text,
    scan_licenses,
)
from shoplens.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_corpus import make_documents, generate_text, read_stored_rows

FULL_LICENSE_TEXTS = dict(whole_licenses())
SCANNER = LicenseScanner(PHRASES, license_names(), whole_licenses() + NOTICES, 0.6)
MIT_NOTICE = dict(NOTICES)["mit"]

word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=9)


def scan(text):
    return SCANNER.scan(text.encode())


def scan_notices(text):
    result = scan(text)
    return result.texts + result.mentions


def find_match_ends(pattern, templates):
    return [
        (template_index, stop)
        for template_index, words in enumerate(templates)
        for stop in range(len(pattern), len(words) + 1)
        if words[stop - len(pattern) : stop] == pattern
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(word_lists, max_size=4), word_lists)
def test_matching_statistics_and_phrases_match_brute_force(templates, words):
    automaton = SuffixAutomaton(templates)
    expected = []
    for stop in range(1, len(words) + 1):
        suffixes = (words[start:stop] for start in range(stop))
        if longest := next(
            (suffix for suffix in suffixes if find_match_ends(suffix, templates)), None
        ):
            expected.append((stop, find_match_ends(longest, templates), len(longest)))
    actual = automaton.matching_statistics(words)
    assert [
        (stop, automaton.ends[state], length) for stop, state, length in actual
    ] == expected

    phrases = [
        (str(n), b" ".join(template).decode()) for n, template in enumerate(templates)
    ]
    matches = LicenseScanner(phrases, [], [], 1).scan(b" ".join(words)).phrases
    assert sorted((int(match.label), match.stop) for match in matches) == [
        (n, stop)
        for n, template in enumerate(templates)
        for _, stop in find_match_ends(template, [words])
    ]


def test_each_template_matches_in_full_with_correct_label():
    for label, template in license_names() + whole_licenses() + NOTICES:
        n_words = len(tokenize_license_text(template.encode()))
        assert scan_notices(
            f"{generate_text(1, 9)} {template} {generate_text(2, 9)}"
        ) == [(label, 9, 9 + n_words, n_words, 1)]


@pytest.mark.parametrize("label", FULL_LICENSE_TEXTS)
def test_detects_rewrapped_license_with_different_copyright_holder(label):
    holder = "Made-Up Widgets Incorporated of Nowhere and its many friends"
    modified_text = re.sub(
        "COPYRIGHT HOLDERS?|THE AUTHOR|Free Software Foundation",
        holder,
        FULL_LICENSE_TEXTS[label],
    )
    comment = textwrap.fill(
        re.sub(r'"(\w+)"', r"“\1”", modified_text), 50, subsequent_indent=" * "
    )
    result = scan(f"Copyright 2020 {holder}. All rights reserved.\n{comment}")
    assert (
        [match.label for match in result.texts + result.mentions]
        == [result.best_label]
        == [label]
    )
    assert result.score > 0.95


@pytest.mark.parametrize(
    ("wording", "label"),
    [
        ("Creative Commons Attribution Non-Commercial 4.0", "cc-by-nc"),
        ("Creative Commons Attribution – NonCommercial – ShareAlike", "cc-by-nc-sa"),
        (
            "Creative Commons Attribution-Noncommercial-No Derivative Works 3.0",
            "cc-by-nc-nd",
        ),
        ("creative commons attribution share alike", "cc-by-sa"),
        ("CC\u00a0BY\u2011NC", "cc-by-nc"),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa"),
        ("GNU Library General Public Licence, version 2", "lgpl-2.0"),
        ("LGPLv2.1", "lgpl-2.1"),
        ("SPDX-License-Identifier: AGPL-3.0-or-later", "agpl-3.0"),
    ],
)
def test_name_variants_preserve_restrictions_and_versions(wording, label):
    assert [match.label for match in scan_notices(f"See {wording} here")] == [label]


def test_score_increases_from_isolated_phrase_to_full_license():
    name = "the GNU General Public License, version 3"
    excerpt = FULL_LICENSE_TEXTS["gpl-3.0"][500:3500]
    texts = [
        "nothing",
        "please send it cc by monday",
        name,
        excerpt,
        FULL_LICENSE_TEXTS["gpl-3.0"],
    ]
    labels, scores = zip(*(scan(text)[-2:] for text in texts))
    assert labels == (None, "cc-by", "gpl-3.0", "gpl-3.0", "gpl-3.0")
    assert scores == (0, 1 / 6, 5 / 18, pytest.approx(0.54, abs=0.01), 1)


def test_detects_consecutive_licenses_and_breaks_ties_by_position_then_label():
    labels = ["bsd-2-clause", "bsd-3-clause", "mit", "mit", "lgpl-3.0", "gpl-3.0"]
    assert [
        match.label
        for match in scan_notices("\n".join(map(FULL_LICENSE_TEXTS.get, labels)))
    ] == labels
    assert scan("MIT License or ISC License").best_label == "mit"
    duplicate_scanner = LicenseScanner(
        [], [], [("later", MIT_NOTICE), ("earlier", MIT_NOTICE)], 0.6
    )
    assert [
        match.label for match in duplicate_scanner.scan(MIT_NOTICE.encode()).texts
    ] == ["earlier"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(3, 40), st.integers(0, 90), st.integers(0, 90)),
        max_size=7,
    )
)
def test_chain_coverage_matches_brute_force_optimum(spans):
    matches = [
        MatchChain(size, start, start + size, template_start + size)
        for size, start, template_start in spans
    ]
    matches.sort(key=lambda match: match.stop)

    def count_covered_words(selection):
        total = selection[0].covered
        for previous, match in pairwise(selection):
            advance = min(
                match.stop - previous.stop, match.template_stop - previous.template_stop
            )
            if advance <= 0 or match.start - previous.stop > licenses.MAX_GAP_WORDS:
                return 0
            total += min(advance, match.covered)
        return total

    for end, chain in enumerate(licenses.find_best_chains(matches)):
        subsets = (
            subset for n in range(end + 1) for subset in combinations(matches[:end], n)
        )
        assert chain.covered == max(
            count_covered_words([*subset, matches[end]]) for subset in subsets
        )


def test_detects_license_name_within_prefix_of_longer_notice():
    for text in (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0. The end.",
    ):
        assert scan_notices(text) == [("apache-2.0", 3, 8, 5, 1)]


def test_chains_matches_across_gaps_in_reworded_notice():
    reworded = MIT_NOTICE.replace("any person", "every reader of ours").replace(
        "merge, ", ""
    )
    [match] = scan_notices(reworded)
    n_words = len(tokenize_license_text(MIT_NOTICE.encode()))
    assert (match.label, match.start, match.stop) == ("mit", 0, n_words + 1)
    assert match.coverage == pytest.approx((n_words - 3) / n_words)


def test_ignores_scattered_reversed_or_partial_notices():
    clauses = MIT_NOTICE.split(",")
    assert scan_notices(f" {generate_text(1, 30)} ".join(clauses)) == []
    assert scan_notices(",".join(reversed(clauses))) == []
    assert scan_notices("Some other License, Version 2.0") == []


def test_edge_case_documents(spark):
    long_text = f"{generate_text(1, 100_000)} ALL rights\nreserved"
    rows = [(0, None), (1, ""), (2, "écc by cc_by cc byé"), (3, long_text)]
    result_df = scan_licenses(
        make_documents(spark, [*rows, *[(None, "CC BY-SA, cc by")] * 2])
    )
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "n_words", "phrases.start", "mentions.label")
    ) == [
        (0, 0, [], []),
        (1, 0, [], []),
        (2, 6, [2], ["cc-by"]),
        (3, 100_003, [100_000], []),
        *[(None, 5, [0, 3], ["cc-by-sa", "cc-by"])] * 2,
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, shop_dir):
    texts = dict(read_stored_rows(shop_dir, "documents", "doc_id", "text"))
    results = queries.license_findings(spark, shop_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        matches = sorted(
            (stop - len(phrase.split()), label)
            for label, phrase in PHRASES
            for _, stop in find_match_ends(phrase.split(), [words])
        )
        labels = sorted({label for _, label in matches})
        position_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        assert row[1:6] == (len(words), len(matches), *position_range, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert ("apache-2.0" in row.labels) == (
            "apache license version 2 0" in " ".join(words)
        )
        assert (row.score > 0) == bool(row.labels)
