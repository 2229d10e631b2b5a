import time
from random import Random

import numpy as np
import pytest

from casario.llm.periodic_runs import collapse_runs, find_candidate_segments
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import get_executed_plan, values


def assert_runs_match_reference(docs, rows, min_length=12):
    def build_expected_row(doc_id, text):
        words = plain.words(text)
        runs = plain.periodic_runs(words, min_length)
        remaining_words = plain.remove_repeated_runs(words, runs)
        return (
            doc_id,
            len(words),
            runs,
            len(words) - len(remaining_words),
            remaining_words,
        )

    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.runs)),
            row.n_dropped,
            plain.words(row.text),
        )
        for row in collapse_runs(docs, min_length=min_length).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_overlapping_and_nested_runs_with_small_vocabulary(
    spark, monkeypatch, min_length
):
    monkeypatch.setattr("casario.llm.periodic_runs.PROBES_AT_ONCE", 500)
    monkeypatch.setattr("casario.llm.periodic_runs.BATCH_ROUNDS", min_length // 2)
    rng = Random(min_length)

    def generate_repeats(depth):
        if not depth:
            return rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 4))
        return generate_repeats(depth - 1) * rng.randint(1, 3) + generate_repeats(
            depth - 1
        )

    rows = [(doc_id, " ".join(generate_repeats(doc_id % 6))) for doc_id in range(600)]
    assert_runs_match_reference(make_documents(spark, rows), rows, min_length)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_runs_match_reference(make_edge_case_documents(spark), EDGE_CASE_ROWS)
    assert collapse_runs(make_documents(spark, [])).isEmpty()


def test_collapse_preserves_whitespace_and_first_period(spark):
    rows = [
        (1, " Sale:\n" + "buy now " * 6 + "buy\n\nThe end. "),
        (2, "no " * 11),
        (3, "no " * 6),
        (4, "no " * 6),
    ]
    collapsed_df = collapse_runs(make_documents(spark, rows).coalesce(1))
    assert values(collapsed_df, "doc_id", "text") == [
        (1, " Sale:\nbuy now\n\nThe end. "),
        *rows[1:],
    ]
    assert "Exchange" not in get_executed_plan(collapsed_df)


def test_detects_very_long_runs_and_periods(spark):
    rows = [(1, "ha " * 200_000), (2, f"{generate_prose(1, 40_000)} " * 3)]
    actual = {
        row.doc_id: list(map(tuple, row.runs))
        for row in collapse_runs(make_documents(spark, rows)).collect()
    }
    assert actual == {1: [(0, 200_000, 1)], 2: [(0, 120_000, 40_000)]}


def test_segments_are_split_until_they_contain_only_repeated_words():
    word_ids = np.array([1, 2, 3, 3, 3, 4, 2, 1, 9, 4, 5, 6, 5, 6])
    starts, stops = find_candidate_segments(word_ids, np.array([0, len(word_ids)]), 3)
    assert list(zip(starts, stops)) == [(2, 5), (10, 14)]


def test_cascading_splits_run_in_near_linear_time():
    indices = np.arange(200_000)
    start_time = time.process_time()
    word_ids = np.concatenate(
        [np.stack([indices + 2, indices + 1], axis=1).ravel(), np.zeros(20, int)]
    )
    assert np.ravel(
        find_candidate_segments(word_ids, np.array([0, len(word_ids)]), 12)
    ).tolist() == [400_000, 400_020]
    assert time.process_time() - start_time < 10
