import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from casario.llm import queries
from casario.llm.count_trees import CountForest
from casario.llm.divergence import ShareSmoothing, audit_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

SCHEMA = "lang string, source string, text string"


def reference_audit(rows, min_docs, top_terms):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.encode().lower()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in term_freqs.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_docs
        ]

        def compute_shares(counts):
            smoothed_total = sum(counts[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 5) // smoothed_total
                for term in vocabulary
            }

        overall_shares, source_shares = compute_shares(
            sum(sources.values(), Counter())
        ), {name: compute_shares(counts) for name, counts in sources.items()}
        for name, p in source_shares.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in vocabulary), other.encode())
                for other, q in source_shares.items()
                if q is not p
            ]
            terms = [
                (overall_shares[t] - p[t], t)
                for t in vocabulary
                if sources[name][t] and p[t] > overall_shares[t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                for rank, (value, item) in enumerate(items, 1):
                    yield lang, name, part, item.decode(), -value, rank


def assert_audit_matches_reference(spark, rows, min_docs, top_terms=5):
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "term", lit(1)
    )
    expected = as_dicts(
        "lang source part item value rank", reference_audit(rows, min_docs, top_terms)
    )
    assert_same_rows(
        audit_sources(docs, min_docs=min_docs, top_terms=top_terms), expected
    )


def test_handles_edge_case_rows_ties_and_groups_without_terms(spark):
    rows = [
        (None if i % 5 else "", [None, "", "É", "z"][i % 4], text)
        for i, (_, text) in enumerate(EDGE_CASE_ROWS * 2)
    ]
    rows += [
        ("bare", source, text)
        for source, text in [("a", None), ("b", "once"), ("c", "12")]
    ]
    rows += (
        [("alone", "a", "x y")] * 2
        + [("tie", name, "É é Z z 🏠 ￿") for name in "ab"]
        + [("tie", "c", "")]
    )
    assert_audit_matches_reference(
        spark, rows + [("tie", "d", "w w w w")] * 2, min_docs=2
    )


def test_audit_matches_reference_with_small_fan_out_blocks_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("casario.llm.term_counts.FAN_OUT", 2)
    monkeypatch.setattr("casario.llm.divergence.TERMS_PER_BLOCK", 7)
    monkeypatch.setattr("casario.llm.divergence.SOURCES_PER_TILE", 4)
    rng = Random(0)
    terms = [first + second for first in "abcDEFé" for second in "ghiJKL"]

    def generate_text():
        return "_".join(
            terms[int(len(terms) * rng.random() ** 3)]
            for _ in range(rng.randint(0, 12))
        )

    rows = [
        (rng.choice("xy"), f"s{max(rng.randint(-9, 17), 0)}", generate_text())
        for _ in range(300)
    ]
    # Disable broadcast joins and AQE so that sources reach each block in a different order, as on a cluster.
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        assert_audit_matches_reference(spark, rows, min_docs=6)


def test_empty_table(spark):
    assert_audit_matches_reference(spark, [], min_docs=1)


def test_deduplicates_identical_subtrees_and_computes_each_pair_cost_once():
    counts = np.array([[1, 0] * 500, [1, 0] * 500, [1, 0] * 499 + [7, 0]])
    forest, evaluated_pairs = CountForest(counts), []

    def compute_cost(left, right, cost_model):
        evaluated_pairs.extend(zip(left.tolist(), right.tolist()))
        return np.abs(2 * left - right)

    assert (
        forest.roots[0] == forest.roots[1] != forest.roots[2]
        and max(forest.nodes_per_level) <= 4
    )
    assert forest.prices(
        np.array([0, 0]), np.array([1, 2]), np.array([0, 0]), compute_cost
    ).tolist() == [500, 504]
    assert sorted(evaluated_pairs) == [(0, 0), (1, 1), (1, 7)]


@pytest.mark.parametrize(
    ("uses", "total"), [(0, 0), (10**13 - 6, 3 * 10**13 - 15), (10**17, 10**18)]
)
def test_shares_are_exact_for_counts_of_any_size(spark, uses, total):
    df = spark.createDataFrame(
        [(uses, total, 3)], "uses long, total long, n_terms long"
    )
    expected = 1 + 10**9 * (uses + 5) // (total + 15)
    assert df.select(ShareSmoothing().column("uses", "total")).first()[0] == expected
    assert ShareSmoothing().array(
        np.array([uses]), np.array([total + 15])
    ).tolist() == [expected]


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.source_divergence(spark, sample_dir)
    expected = run_duckdb_query(sample_dir, queries.SOURCE_DIVERGENCE_SQL)
    assert [dtype for _, dtype in actual.dtypes] == ["string"] * 4 + ["bigint", "int"]
    assert_same_rows(actual, expected.to_pylist())
