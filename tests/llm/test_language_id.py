"""Language identification tests using three synthetic languages generated from syllables."""

from itertools import combinations
from random import Random
from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casario.llm import queries
from casario.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    infer_mixtures,
    compute_word_likelihoods,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    table_rows,
    values,
)

SYLLABLES = {
    "aa": "ta ko mi nu re sa",
    "bb": "sch ung ei ver ta ß",
    "cc": "ка ро ми ст ов",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(seed, **words):
    rng = Random(seed)
    word_languages = (
        language for language, count in words.items() for _ in range(count)
    )
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for language in word_languages
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_language_text(seed, **{language: 80}), language)
        for seed, language in enumerate(["aa", "aa", "bb", "cc"] * 10)
    ]
    rows += [(None, "dd"), ("12 !", "dd"), (generate_language_text(0, aa=900), None)]
    return fit_language_profiles(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def test_fit_skips_languages_without_alphabetic_text(profiles):
    assert profiles.languages == ("aa", "bb", "cc")
    assert np.exp(profiles.log_priors) == pytest.approx([0.5, 0.25, 0.25])


@pytest.mark.parametrize(
    "words", [{"bb": 40}, {"cc": 140, "aa": 60}, {"aa": 150, "bb": 90, "cc": 60}]
)
def test_recovers_mixture_proportions(spark, profiles, words):
    [row] = identify_languages(
        make_documents(spark, [(1, generate_language_text(99, **words).upper())]),
        profiles,
    ).collect()
    assert [component.language for component in row.mixture] == list(
        words
    ) and row.language == next(iter(words))
    shares = [count / sum(words.values()) for count in words.values()]
    assert [
        row.score,
        *(component.share for component in row.mixture),
    ] == pytest.approx([shares[0], *shares], abs=0.05)


def test_ignores_single_loanword_but_detects_language_at_end_of_long_text(
    spark, profiles
):
    rows = [
        (1, generate_language_text(1, aa=200, cc=1)),
        (2, generate_language_text(2, aa=50_000, cc=50_001)),
    ]
    predictions = identify_languages(make_documents(spark, rows), profiles)
    assert values(predictions, "doc_id", "mixture.language") == [
        (1, ["aa"]),
        (2, ["cc", "aa"]),
    ]
    assert "Exchange" not in get_executed_plan(predictions)


def test_selected_languages_maximize_penalized_likelihood(profiles):
    def penalized_log_likelihood(likelihoods, subset):
        subset_likelihoods = likelihoods[list(subset)].astype(float)
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            shares = (
                shares[:, None] * subset_likelihoods / (shares @ subset_likelihoods)
            ).mean(axis=1)
        return np.log(shares @ subset_likelihoods).sum() - len(subset) * (
            10 + np.log(subset_likelihoods.shape[1]) / 2
        )

    rng = Random(3)
    texts = [
        generate_language_text(
            n, aa=rng.randint(3, 40), bb=rng.randint(0, 6), cc=rng.randint(0, 4)
        )
        for n in range(60)
    ]
    likelihoods, lengths = compute_word_likelihoods(pa.array(texts), profiles)
    shares, _ = infer_mixtures(likelihoods, lengths, profiles.log_priors, penalty=10)
    subsets = [subset for size in (1, 2, 3) for subset in combinations(range(3), size)]
    for doc_likelihoods, doc_shares in zip(
        np.split(likelihoods, np.cumsum(lengths), axis=1), shares.T
    ):
        best_score = max(
            penalized_log_likelihood(doc_likelihoods, subset) for subset in subsets
        )
        assert penalized_log_likelihood(
            doc_likelihoods, np.flatnonzero(doc_shares)
        ) == pytest.approx(best_score, abs=0.05)
    assert set(np.count_nonzero(shares, axis=0)) == {1, 2, 3}


def test_edge_case_predictions_are_independent_of_batching(
    spark, profiles, monkeypatch
):
    predictions = identify_languages(make_edge_case_documents(spark), profiles).drop(
        "mixture"
    )
    assert (
        predictions.count() == len(EDGE_CASE_ROWS)
        and predictions.where("score NOT BETWEEN 0 AND 1").isEmpty()
    )
    assert values(predictions.where("language = 'und'"), "doc_id", "score") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    monkeypatch.setattr("casario.llm.arrays.BATCH_BYTES", 10)
    assert_same_rows(
        predictions,
        identify_languages(make_edge_case_documents(spark).coalesce(1), profiles),
    )


def test_texts_without_letters_or_in_unseen_script(spark, profiles):
    predictions = identify_languages(
        make_documents(spark, [(1, "12 ½ € 🏠 ́"), (2, "你好")]), profiles
    )
    assert values(predictions, "doc_id", "language", "score") == [
        (1, "und", 0),
        (2, "aa", pytest.approx(0.5, abs=0.15)),
    ]


def test_empty_tables(spark, profiles):
    assert identify_languages(make_documents(spark, []), profiles).isEmpty()
    empty_profiles = fit_language_profiles(spark.createDataFrame([], LABELLED_SCHEMA))
    assert values(
        identify_languages(make_documents(spark, [(1, "word")]), empty_profiles),
        "language",
        "mixture",
    ) == [("und", [])]


def test_rejects_profiles_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="cell_bits"):
        fit_language_profiles(
            spark.range(300).selectExpr("'word' AS text", "id AS lang")
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = {row["doc_id"]: row for row in table_rows(sample_dir, "documents")}
    held_out_ids = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 4 == 2}
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    assert (
        len(predictions) == len(docs)
        and {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    )
    assert (
        fmean(
            row["lang_pred"] == docs[row["doc_id"]]["lang"]
            for row in predictions
            if row["held_out"]
        )
        > 0.95
    )

    masked_rows = [
        row | {"lang": "xx", "source": None} if doc_id in held_out_ids else row
        for doc_id, row in docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)).drop("mixture"), predictions
    )
