import math
from collections import Counter
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from casario.llm import queries
from casario.llm.label_model import fit_label_model
from casario.llm.quality import RULES, Rule, drop_low_quality, fit_rules, score_quality
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_rows, table_rows, values


def check_base_signals(result_df, rows):
    expected = [{"doc_id": doc_id} | plain.base_signals(text) for doc_id, text in rows]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert result_df.where("base_failed AND kept").isEmpty()


def test_base_signals_match_reference_for_similar_adjacent_rows(spark):
    rng = Random(0)
    fragments = [
        "a b c d e ",
        "a ",
        "b",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "é🏠",
        "#<",
        "A ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(1_500)
    ]
    check_base_signals(score_quality(make_documents(spark, rows)), rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    check_base_signals(score_quality(docs), EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == [None, None, -9, 7, 7, 8, 8]
    assert (
        score_quality(make_documents(spark, [])).isEmpty()
        and drop_low_quality(make_documents(spark, [])).isEmpty()
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    acc_good = np.array([0.99, 0.95, 0.9, 0.7, 0.98])
    acc_bad = np.array([0.8, 0.6, 0.9, 0.5, 0.3])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(is_good, acc_good, acc_bad)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(pa.table(list(votes.T), list("abcde")))
    model = fit_label_model(votes_df, [votes_df[name] for name in votes_df.columns])
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*acc_good, *acc_bad], abs=0.03
    )


def test_fit_deduplicates_by_text_not_by_signals(spark):
    # Synthetic low-quality documents.
    junk_rows = [
        (-n, generate_prose(n, 100 + n).upper().replace(" ", "$$$ "))
        for n in range(1, 21)
    ]
    rows = [(n, f"Item{n:03} {generate_prose(0)}") for n in range(200)] + junk_rows
    votes_df = score_quality(make_documents(spark, rows)).select("votes.*")
    expected = fit_label_model(votes_df, [votes_df[name] for name in votes_df.columns])
    assert fit_rules(
        make_documents(spark, rows + junk_rows * 5)
    ).good_share == pytest.approx(expected.good_share)


def test_noisy_rule_alone_does_not_reject_documents(spark):
    # Every fifth document is synthetic low-quality text.
    rows = [
        (
            n,
            (
                generate_prose(n, 100 + n)
                if n % 5
                else generate_prose(n, 100 + n).upper().replace(" ", "$$$ ")
            ),
        )
        for n in range(600)
    ]
    noisy_rule = Rule("arbitrary", bad="n_words % 3 = 0", good="true")
    retained_ids = values(
        drop_low_quality(make_documents(spark, rows), rules=[*RULES, noisy_rule]),
        "doc_id",
    )
    assert retained_ids == [n for n in range(600) if n % 5]


@pytest.mark.parametrize("junk_copies", [0, 3_000])
def test_drops_only_junk_regardless_of_class_balance(spark, junk_copies):
    clean_rows = [(n, generate_prose(n, 30 + n).rstrip(".")) for n in range(300)]
    junk_rows = [(-1, "spam " * 80)] * junk_copies + [
        (-2, generate_prose(1).replace(" ", " | ")),
        (-3, generate_prose(2).upper().replace(" ", "!! ")),
    ]
    assert values(
        drop_low_quality(make_documents(spark, clean_rows + junk_rows)), "doc_id"
    ) == list(range(300))


def reference_posterior(pattern_counts):
    """Run expectation-maximisation on raw probabilities and return a function that computes P(good | votes)."""

    def smoothed_mean(weights, predicate, prior):
        return (
            sum(weights[votes] for votes in weights if predicate(votes)) + 50 * prior
        ) / (sum(weights.values()) + 50)

    def posterior(votes):
        p_good = class_prior * math.prod(
            acc if vote > 0 else 1 - acc for vote, acc in zip(votes, acc_good) if vote
        )
        p_bad = (1 - class_prior) * math.prod(
            acc if vote < 0 else 1 - acc for vote, acc in zip(votes, acc_bad) if vote
        )
        return p_good / (p_good + p_bad)

    class_prior, acc_good, acc_bad = 0.85, [0.99] * len(RULES), [0.3] * len(RULES)
    for _ in range(500):
        good_counts = {
            votes: count * posterior(votes) for votes, count in pattern_counts.items()
        }
        class_prior = (sum(good_counts.values()) + 50 * 0.85) / (
            pattern_counts.total() + 50
        )
        for i in range(len(RULES)):
            covered_patterns = [votes for votes in pattern_counts if votes[i]]
            acc_good[i] = smoothed_mean(
                {votes: good_counts[votes] for votes in covered_patterns},
                lambda votes: votes[i] > 0,
                0.99,
            )
            bad_counts = {
                votes: pattern_counts[votes] - good_counts[votes]
                for votes in covered_patterns
            }
            acc_bad[i] = max(
                smoothed_mean(bad_counts, lambda votes: votes[i] < 0, 0.3),
                1 - acc_good[i],
            )
    return posterior


def test_query_scores_and_decisions_match_reference(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(sample_dir, "documents")}
    rows = collect_rows(queries.document_quality(spark, sample_dir))
    posterior = reference_posterior(
        Counter(
            {
                texts[row["doc_id"]]: tuple(row["votes"].values()) for row in rows
            }.values()
        )
    )
    for row in rows:
        quality = posterior(tuple(row["votes"].values()))
        assert row["quality"] == pytest.approx(quality, abs=1e-5)
        assert row["kept"] == (quality >= 0.5 and not row["base_failed"])


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    result_df = queries.document_quality(spark, sample_dir)
    assert result_df.columns[:8] == ["doc_id", *plain.base_signals(""), "kept"]
    check_base_signals(
        result_df,
        [(doc["doc_id"], doc["text"]) for doc in table_rows(sample_dir, "documents")],
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(result_df.where("NOT base_failed"))
    }
    labels = [
        label
        for label in table_rows(sample_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert (
        fmean(predictions[label["doc_id"]] == label["quality"] for label in labels)
        > 0.99
    )
