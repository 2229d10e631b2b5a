import math
from collections import Counter
from functools import cache
from itertools import pairwise
from random import Random
from statistics import fmean

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from casario.llm import queries
from casario.llm.lm_scoring import fit_models, score_corpus, score_texts
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, table_rows, values


def reference_scores(rows, target, background, smoothing):
    def get_bigrams(text, vocabulary=()):
        tokens = [
            word if word in vocabulary else " unknown" for word in plain.words(text)
        ]
        return list(pairwise([" edge", *tokens, " edge"])) if tokens else []

    def get_fold(text):
        return xxhash.xxh64_intdigest((text or "").encode(), 42) % 2

    @cache
    def fit_bigram_model(held_out_fold, is_target):
        train_texts = [
            text for _, text in target + background if get_fold(text) != held_out_fold
        ]
        word_counts = Counter(
            word for text in train_texts for word in plain.words(text)
        )
        vocabulary = {word for word in word_counts if word_counts[word] > 1}
        corpus = [
            text
            for _, text in (target if is_target else background)
            if get_fold(text) != held_out_fold
        ]
        bigram_counts = Counter(
            bigram for text in corpus for bigram in get_bigrams(text, vocabulary)
        )
        return (
            vocabulary,
            bigram_counts,
            Counter(first for first, _ in bigram_counts.elements()),
            bigram_counts.total() + len(vocabulary) + 2,
        )

    def cross_entropy(text, corpus):
        vocabulary, bigram_counts, unigram_counts, total = fit_bigram_model(
            get_fold(text), corpus is target
        )
        probabilities = [
            (bigram_counts[a, b] + smoothing * (unigram_counts[b] + 1) / total)
            / (unigram_counts[a] + smoothing)
            for a, b in get_bigrams(text, vocabulary)
        ]
        return -fmean(map(math.log2, probabilities)) if probabilities else None

    for doc_id, text in rows:
        losses = {
            "target_bits": cross_entropy(text, target),
            "background_bits": cross_entropy(text, background),
        }
        difference = (
            losses["target_bits"] - losses["background_bits"]
            if get_bigrams(text)
            else None
        )
        yield {
            "doc_id": doc_id,
            "n_tokens": len(get_bigrams(text)),
            **losses,
            "difference": difference,
        }


def test_edge_case_scores_are_independent_of_batching(spark, monkeypatch):
    target = [(n, generate_prose(n % 5)) for n in range(9)] + [(None, None)]
    unseen = [(20, "in in the of and and unheard")]
    models = fit_models(make_documents(spark, target), make_edge_case_documents(spark))
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, unseen), allowMissingColumns=True
    )
    expected = list(
        reference_scores(EDGE_CASE_ROWS + unseen, target, EDGE_CASE_ROWS, smoothing=5)
    )
    assert_same_rows(score_texts(docs, models, smoothing=5), expected)
    monkeypatch.setattr("casario.llm.arrays.BATCH_BYTES", 10)
    monkeypatch.setattr("casario.llm.lm_scoring.BATCHES_PER_BUCKET", 1)
    assert_same_rows(score_texts(docs, models, smoothing=5), expected)


def test_vocabulary_includes_all_repeated_words_from_both_corpora_without_size_limit(
    spark,
):
    large_vocab_text = " ".join(f"w{number}" for number in range(70_000))
    target = [(1, f"{large_vocab_text} {large_vocab_text}")]
    background = [(n, f"only in the background {n}") for n in range(20)]
    rows = [
        (1, "w9997 w9998 w9999"),
        (2, "w9999 w9998 w9997"),
        (3, "only in the background"),
        (4, "never seen"),
    ]
    rows += [(n, f"w{n} w{n + 1} in the background") for n in range(9_990, 9_996)]
    models = fit_models(
        make_documents(spark, target), make_documents(spark, background)
    )
    assert_same_rows(
        score_texts(make_documents(spark, rows), models),
        reference_scores(rows, target, background, 1_000),
    )
    assert models.tokens.max() == 70_000 + 4 + 2


def test_score_corpus_accepts_corpus_subset_as_target(spark):
    target = EDGE_CASE_ROWS[5:12]
    scored = score_corpus(
        make_edge_case_documents(spark), make_documents(spark, target)
    )
    assert_same_rows(
        scored, reference_scores(EDGE_CASE_ROWS, target, EDGE_CASE_ROWS, 1_000)
    )


def test_score_corpus_accepts_filter_condition_as_target(spark):
    target = [row for row in EDGE_CASE_ROWS if row[0] is not None and row[0] > 5]
    scored = score_corpus(make_edge_case_documents(spark), col("doc_id") > 5)
    assert_same_rows(
        scored, reference_scores(EDGE_CASE_ROWS, target, EDGE_CASE_ROWS, 1_000)
    )


def test_empty_corpora_give_uniform_models(spark):
    empty_df = make_documents(spark, [])
    models = fit_models(empty_df, empty_df)
    assert score_texts(empty_df, models).isEmpty()
    assert values(
        score_texts(make_documents(spark, [(1, "a b")]), models),
        "target_bits",
        "difference",
    ) == [(1, 0)]


def test_distinguishes_held_out_texts_by_word_order_alone(spark):
    rng = Random(0)

    def generate_random_walk(direction):
        return " ".join(
            f"w{position % 30}"
            for position in np.cumsum(rng.choices([1, 2, 3], k=60)) * direction
        )

    corpus = make_documents(
        spark, [(n, generate_random_walk(1 if n < 20 else -1)) for n in range(200)]
    )
    models = fit_models(
        make_documents(spark, [(n, generate_random_walk(1)) for n in range(200)]),
        corpus,
    )
    assert values(
        score_texts(corpus, models).orderBy("difference").limit(20), "doc_id"
    ) == list(range(20))


def test_query_matches_brute_force_and_ranks_documents_by_quality(spark, sample_dir):
    result = queries.cross_entropy_scores(spark, sample_dir)
    labels = table_rows(sample_dir, "labels")
    rows = [(doc["doc_id"], doc["text"]) for doc in table_rows(sample_dir, "documents")]
    target_ids = {
        row["doc_id"] for row in labels if row["quality"] == 1 and row["toxic"] == 0
    }
    assert_same_rows(
        result,
        reference_scores(
            rows, [row for row in rows if row[0] in target_ids], rows, 1_000
        ),
    )
    scores = dict(values(result, "doc_id", "difference"))
    low_quality_scores, high_quality_scores = (
        np.array([scores[row["doc_id"]] for row in labels if row["quality"] == label])
        for label in (0, 1)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() == pytest.approx(
        1, abs=0.2
    )
