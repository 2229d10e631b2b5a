import re
import time
from collections import Counter
from itertools import combinations, pairwise, takewhile
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casario.llm import queries
from casario.llm.alignment import longest_increasing_subsequence, patience_align
from casario.llm.license_templates import BODY, TEMPLATES, LicenseTemplate
from casario.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_rows, table_rows, values

LICENSE_BODIES = {
    template.license: template.text for template in TEMPLATES if template.kind == BODY
}
MIT = LICENSE_BODIES["MIT"]


def scan_texts(spark, texts, **options):
    return collect_rows(
        scan_licenses(make_documents(spark, list(enumerate(texts))), **options).orderBy(
            "doc_id"
        )
    )


@given(st.permutations(range(8)))
@settings(database=None, deadline=None)
def test_longest_increasing_subsequence(permutation):
    increasing = (
        subseq
        for size in range(9)
        for subseq in combinations(permutation, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(longest_increasing_subsequence(list(enumerate(permutation)))) == max(
        map(len, increasing)
    )


@given(st.text("abcde", max_size=14), st.text("abcde", max_size=14))
@settings(database=None, deadline=None)
def test_alignment_is_strictly_increasing_and_matches_equal_words(text, template):
    matches = patience_align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in matches
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))
    assert len(patience_align(text, text)) == len(text)


def test_aligns_repeated_words_between_unique_anchors():
    assert patience_align(
        "x the A y the B the".split(), "the A the B z the".split()
    ) == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 5)]


def test_each_template_matches_only_its_own_license(spark):
    results = scan_texts(
        spark,
        [
            f"{generate_prose(n)} {template.text}. {generate_prose(-n)}"
            for n, template in enumerate(TEMPLATES)
        ],
    )
    assert [
        [(match["license"], match["coverage"]) for match in row["matches"]]
        for row in results
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_detects_edited_and_repeated_licenses_but_not_scattered_words(spark):
    edited, repeated, reversed_words, scattered, unrelated = scan_texts(
        spark,
        [
            MIT.upper()
            .replace("FREE OF CHARGE", "at no cost")
            .replace('"', "“")
            .replace("\n", "\n * "),
            f"🏠 é {MIT}\n{generate_prose(0, 50_000)} © All\xa0rights reserved. {MIT}",
            " ".join(reversed(MIT.split())),
            " filler words ".join(MIT.split()),
            "Released under the Zlib License. The rights are reserved.",
        ],
    )
    assert edited["license"] == "MIT" and 0.9 < edited["coverage"] < 1
    assert [match["license"] for match in repeated["matches"]] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]
    assert (repeated["matches"][0]["start"], repeated["matches"][0]["end"]) == (
        4,
        4 + len(MIT) - 1,
    )
    assert (
        reversed_words["matches"] == scattered["matches"] == unrelated["matches"] == []
    )


def reference_alignment_count(text, template):
    """Count the words matched by standard patience alignment, without filtering, seeding or windowing."""
    if not text or not template:
        return 0
    for step in (1, -1):
        if common_len := len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1], zip(text[::step], template[::step])
                )
            )
        ):
            return common_len + reference_alignment_count(
                text[::step][common_len:][::step], template[::step][common_len:][::step]
            )
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_positions = {word: pos for pos, word in enumerate(template)}
    unique_matches = [
        (pos, template_positions[word])
        for pos, word in enumerate(text)
        if text_counts[word] == template_counts[word] == 1
    ]
    gaps = (
        pairwise(
            [
                (-1, -1),
                *longest_increasing_subsequence(unique_matches),
                (len(text), len(template)),
            ]
        )
        if unique_matches
        else []
    )
    return sum(
        1 + reference_alignment_count(text[a + 1 : b], template[c + 1 : d])
        for (a, c), (b, d) in gaps
    ) - bool(unique_matches)


def test_license_and_coverage_of_edited_bodies_match_reference_alignment(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    def apply_random_edits(body):
        words = tokenize(body)
        words[125::4] = [
            rng.choice([word, word, word, f"{word} added", "other", ""])
            for word in words[125::4]
        ]
        return " ".join(words)

    rng = Random(0)
    templates = {name: tokenize(body) for name, body in LICENSE_BODIES.items()}
    texts = [
        f"Lorem ipsum dolor. {apply_random_edits(body)} Sit amet."
        for body in LICENSE_BODIES.values()
    ]
    for name, text, row in zip(LICENSE_BODIES, texts, scan_texts(spark, texts)):
        match_counts = {
            candidate: reference_alignment_count(tokenize(text), template)
            for candidate, template in templates.items()
        }
        best_license = max(
            match_counts,
            key=lambda candidate: match_counts[candidate] ** 2
            / len(templates[candidate]),
        )
        assert (row["license"], row["kind"]) == (best_license, BODY) == (name, BODY)
        assert row["coverage"] == pytest.approx(
            match_counts[best_license] / len(templates[best_license]), abs=0.02
        )


def test_detects_bodies_with_insertions_or_missing_appendix_but_ignores_mentions(spark):
    split_pos = MIT.index("The above")
    apache_terms = LICENSE_BODIES["Apache-2.0"].partition("APPENDIX")[0]
    texts = [
        f"{MIT[:split_pos]} {generate_prose(1, count)} {MIT[split_pos:]}"
        for count in (50, 5_000)
    ]
    texts += [
        apache_terms,
        "We compared the MIT License with others.",
        f"All rights reserved. {generate_prose(2)} {LICENSE_BODIES['ISC']}",
    ]
    results = scan_texts(spark, texts)
    assert [
        (row["license"], row["coverage"], [match["kind"] for match in row["matches"]])
        for row in results
    ] == [
        ("MIT", 1, ["body"]),
        ("MIT", 1, ["body"]),
        ("Apache-2.0", pytest.approx(0.9, abs=0.02), ["body"]),
        (None, None, []),
        ("ISC", 1, ["notice", "body"]),
    ]


@pytest.mark.parametrize("name", ["GFDL-1.3", "LGPL-2.0", "GPL-2.0"])
def test_unknown_license_is_not_misclassified_as_similar_license(spark, name):
    [row] = scan_texts(
        spark,
        [LICENSE_BODIES[name]],
        templates=[template for template in TEMPLATES if template.license != name],
    )
    assert (row["license"], row["kind"]) == (UNKNOWN_LICENSE, BODY)


def test_scans_many_license_copies_within_time_limit(spark):
    scan_texts(spark, [MIT])
    start_time = time.perf_counter()
    [row] = scan_texts(spark, [f"{MIT}\n{LICENSE_BODIES['BSD-3-Clause']}\n" * 1_000])
    assert [match["license"] for match in row["matches"]] == [
        "MIT",
        "BSD-3-Clause",
    ] * 1_000
    assert time.perf_counter() - start_time < 15


def test_breaks_ties_by_template_order(spark):
    custom_templates = [LicenseTemplate(name, "for house use only") for name in "BAC"]
    assert (
        scan_texts(spark, ["For house use only."], templates=custom_templates)[0][
            "license"
        ]
        == "B"
    )


def test_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "só para uso interno da casa", "interno")
    ]
    results = scan_texts(
        spark,
        ["Só para uso interno de casa!", "só para uso externo da casa"],
        templates=custom_templates,
    )
    assert [row["coverage"] for row in results] == [5 / 6, None]
    with pytest.raises(ValueError):
        scan_texts(
            spark, [], templates=[LicenseTemplate("Broken", "some words", "other")]
        )


def test_edge_case_rows_and_empty_table(spark):
    no_match = {"license": None, "kind": None, "coverage": None, "matches": []}
    assert_same_rows(
        scan_licenses(make_edge_case_documents(spark)),
        [no_match | {"doc_id": doc_id} for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert scan_texts(spark, []) == []


def test_query_finds_exactly_the_notices_in_sample_data(spark, sample_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    notices["All rights reserved"] = "LicenseRef-All-Rights-Reserved"
    docs = table_rows(sample_dir, "documents")
    expected = sorted(
        (doc["doc_id"], name)
        for doc in docs
        for notice, name in notices.items()
        if notice in doc["text"]
    )
    assert (
        expected
        and values(
            queries.document_licenses(spark, sample_dir).dropna(), "doc_id", "license"
        )
        == expected
    )
