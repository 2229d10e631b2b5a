"""Tests for PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import time
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit

from casario.llm import queries
from casario.llm.pii import (
    default_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from casario.llm.pii_examples import generate_synthetic_examples
from casario.llm.pii_features import Tokens
from casario.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from casario.llm.semi_crf import Segment, SemiCrf, _TrainingExample
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    make_documents,
    make_edge_case_documents,
)
from tests.llm.written_sentences import ANNOTATED_SENTENCES, unmarked
from tests.support import assert_same_rows, collect_rows, table_rows, values

FRAGMENTS = [
    *"@.+-_ ()aé٣0125",
    "255",
    "256",
    "0001",
    "1.2.3.4",
    "4111111111111111",
    "0000000",
    "a@b.c",
    "+1 555",
    "🏠",
]

TOKENS, LABELS = 4, 3


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
@settings(max_examples=3_000, database=None, deadline=None)
def test_linear_scans_match_reference_patterns(text):
    assert sorted(
        find_pattern_spans(text), key=lambda span: span.start
    ) == plain.pattern_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1", "1 "])
def test_repetitive_text_is_scanned_quickly(unit):
    start_time = time.perf_counter()
    find_pattern_spans(unit * 200_000 + ".1.1.1 a@b.c")
    assert time.perf_counter() - start_time < 5


def iter_segmentations(start=0):
    if start == TOKENS:
        yield []
    for stop in range(start + 1, min(start + 3, TOKENS) + 1):
        for label in range(stop > start + 1, LABELS):
            yield from (
                [Segment(start, stop, label), *rest]
                for rest in iter_segmentations(stop)
            )


def reference_span_scores(crf, lattice):
    """Score every candidate span for each entity label by summing its feature weights, without pruning."""

    def sum_weights(features):
        return (
            crf.weights[crf.features.get_indexer(features.ravel())]
            .reshape(*features.shape, -1)
            .sum(0, float)
        )

    spans = lattice.spans()
    opening, closing, joining = map(
        sum_weights, (lattice.opening, lattice.closing, lattice.joining)
    )
    return {
        (start, stop): opening[start]
        + joining[start + 1 : stop].sum(axis=0)
        + closing[stop - 1]
        + span_level_score
        for start, stop, span_level_score in zip(
            spans.starts, spans.stops, sum_weights(lattice.whole_features(spans))
        )
    }


def score(crf, span_scores, segmentation):
    labels = [0, *(label for *_, label in segmentation)]
    emission_score = sum(
        span_scores[start, stop][label - 1]
        for start, stop, label in segmentation
        if label
    )
    return emission_score + crf.steps[labels[:-1], labels[1:]].sum()


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_gradients_match_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    gold = [Segment(0, 1, 0), Segment(1, 3, 2), Segment(3, 4, 1)]
    lattice = Tokens(["ask Vera 12 b7"]).lattice()._replace(max_length=3)
    example = _TrainingExample(lattice, gold[1:])
    features = pd.Index(
        np.unique(np.concatenate([group.ravel() for group in example.features]))
    )
    is_span_level = features.isin(example.features[-1].ravel())
    example.number(features)

    def sample_params(scale):
        weights = (
            np.round(
                scale
                * rng.normal(-0.02 * seed, size=(len(features), LABELS - 1))
                * 2**20
            )
            / 2**20
        )
        return weights, np.pad(
            3 * scale * rng.normal(size=(LABELS - 1, LABELS - 1)), (1, 0)
        )

    def log_likelihood(model):
        scores = reference_span_scores(model, lattice)
        return score(model, scores, gold) - np.logaddexp.reduce(
            [score(model, scores, path) for path in iter_segmentations()]
        )

    params = sample_params(1)
    deltas = sample_params(1e-4)
    crf = SemiCrf(features.to_numpy(), is_span_level, *params)
    best_path = max(
        iter_segmentations(),
        key=lambda path: score(crf, reference_span_scores(crf, lattice), path),
    )
    assert crf.decode(lattice) == [segment for segment in best_path if segment.label]

    crf_plus, crf_minus = (
        SemiCrf(features.to_numpy(), is_span_level, *map(op, params, deltas))
        for op in (np.add, np.subtract)
    )
    directional_derivative = sum(
        map(np.vdot, example.gradients(*params), (deltas[0][example.rows], deltas[1]))
    )
    assert directional_derivative == pytest.approx(
        (log_likelihood(crf_plus) - log_likelihood(crf_minus)) / 2, rel=1e-3
    )


def reference_entities(tagger, text):
    """Decode the entities in one text with standard semi-Markov Viterbi over all spans and labels."""
    tokens = Tokens([text])
    spans_by_stop = defaultdict(list)
    for (start, stop), scores in reference_span_scores(
        tagger.field, tokens.lattice()
    ).items():
        spans_by_stop[stop] += [
            (start, label, span_score)
            for label, span_score in enumerate(scores.tolist(), 1)
        ]
    transitions = tagger.field.steps.tolist()
    best_incoming = [[(0, ())] * len(transitions)]
    for stop in range(1, len(tokens.starts) + 1):
        best_by_label = {0: best_incoming[-1][0]}
        for start, label, span_score in spans_by_stop[stop]:
            total, path = best_incoming[start][label]
            if (
                label not in best_by_label
                or total + span_score > best_by_label[label][0]
            ):
                entity = (
                    tagger.kinds[label - 1],
                    tokens.starts[start],
                    tokens.ends[stop - 1],
                )
                best_by_label[label] = total + span_score, (*path, entity)
        candidates = [
            [
                (total + transitions[a][b], path)
                for a, (total, path) in best_by_label.items()
            ]
            for b in range(len(transitions))
        ]
        best_incoming.append(list(map(max, candidates)))
    return list(best_incoming[-1][0][1])


def test_pruning_preserves_best_segmentation_of_full_documents(sample_dir):
    docs = [doc["text"] for doc in table_rows(sample_dir, "documents")]
    texts = [text for text in docs if "@" in text or "token" in text or "555" in text][
        :25
    ] + docs[:10]
    texts += [
        " ".join(unmarked(sentence)[0] for sentence in ANNOTATED_SENTENCES),
        *(text for text, _ in generate_synthetic_examples(200, seed=2)),
    ]
    assert list(default_tagger().spans(texts)) == [
        reference_entities(default_tagger(), text) for text in texts
    ]


def precision_and_recall(examples):
    texts, gold_spans = zip(*examples)
    span_sources = default_tagger().spans(texts), gold_spans
    predicted, expected = (
        {(n, span) for n, spans in enumerate(source) for span in spans}
        for source in span_sources
    )
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_precision_and_recall_on_held_out_examples():
    assert min(precision_and_recall(generate_synthetic_examples(600, seed=1))) > 0.95


def test_precision_and_recall_on_handwritten_sentences():
    assert min(precision_and_recall(map(unmarked, ANNOTATED_SENTENCES))) > 0.85


def test_numeric_text_is_tagged_quickly():
    tagger = default_tagger()
    numeric_text = " ".join(str(number**3 % 99_991) for number in range(100_000))
    start_time = time.process_time()
    list(tagger.spans([numeric_text]))
    assert time.process_time() - start_time < 10


def test_redaction_replaces_only_pii(spark):
    redactions = {
        "🏠 Mail ana.lima@post.example, or rui [at] post [dot] org.": "🏠 Mail [EMAIL], or [MAILBOX].",
        "Ring +1 (555) 010-4477 or (555) 010-4478 from 10.0.0.7 today": "Ring [PHONE] or [TELEPHONE] from [IP] today",
        "Pay by 4111 1111 1111 1111 or with 4111111111111112.": "Pay by [CARD] or with [ACCOUNT].",
        "Ask Dr. Vera Quental about SSN 900-12-3456": "Ask Dr. [PERSON] about SSN [IDENTITY]",
        'token = "ab4111111111111111cdef0a1b2c3d4e5f6a7b8c" ends': 'token = "[SECRET]" ends',
        'token = "QWERTYuiopASDFghjklZXCVbnmQWERTYuiop"': 'token = "[SECRET]"',
        "IBAN GB82 WEST 1234 5698 7654 32": "IBAN [ACCOUNT]",
        "Tel: 912 345 678": "Tel: [TELEPHONE]",
    }
    non_pii_texts = [
        "On 2024-03-05 at 10:45 the 3 flats cost $291,000.50 each.",
        "Apache License, Version 2.0.",
        "From 1999 to 2004",
    ]
    non_pii_texts += ["pi is 3.141592653589793", "Dear Customer"]
    docs = make_documents(
        spark, list(enumerate([*redactions, *non_pii_texts]))
    ).withColumn("length", lit(-1))
    expected = [(text, len(text)) for text in redactions.values()] + [
        (text, -1) for text in non_pii_texts
    ]
    assert values(
        redact_personal_data(docs, length_column="length"), "text", "length"
    ) == sorted(expected)


def test_tagger_learns_new_entity_types_from_labelled_rows(spark):
    rows = [
        (f"bed {n} has patient P-{1000 + 37 * n} now", [("patient", 19, 25)])
        for n in range(10, 60)
    ] + [(None, None)]
    tagger = fit_tagger(
        spark.createDataFrame(
            rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
        )
    )
    redacted_df = redact_personal_data(
        make_documents(spark, [(1, "moved P-9001 to bed 77")]), tagger=tagger
    )
    assert values(redacted_df, "text") == ["moved [PATIENT] to bed 77"]


def test_tagger_learns_names_without_titles_and_warns_on_unlearnable_spans(spark):
    names = [
        f"{first} {last}"
        for first in ("Ana", "Rui", "Vera", "Tiago")
        for last in ("Lima", "Quental", "Sousa")
    ]
    rows = [
        (f"we met {name} at noon", [("person", 7, 7 + len(name))]) for name in names
    ]
    rows.append(("we met nobody at noon", [("person", 8, 11)]))
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    with pytest.warns(UserWarning, match="{'person': 1}"):
        tagger = fit_tagger(labelled_df)
    redacted_df = redact_personal_data(
        make_documents(spark, [(1, "they met Ines Prado at home"), (2, "")]),
        tagger=tagger,
    )
    assert values(redacted_df, "text") == ["", "they met [PERSON] at home"]


def test_tagger_trained_without_annotations_predicts_no_spans(spark):
    labelled_df = spark.createDataFrame(
        [("a b", [])], "text string, spans array<struct<kind: string>>"
    )
    assert list(fit_tagger(labelled_df).spans(["call 555-0100", ""])) == [[], []]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        find_personal_data(docs).select("doc_id", "spans"),
        [{"doc_id": row[0], "spans": []} for row in EDGE_CASE_ROWS],
    )
    assert redact_personal_data(docs).dtypes == docs.dtypes
    assert_same_rows(
        redact_personal_data(docs).select("doc_id", "text"),
        as_dicts("doc_id text", EDGE_CASE_ROWS),
    )
    trailing_email_df = find_personal_data(
        docs.withColumn("text", concat_ws(" ", "text", lit("a@b.example")))
    )
    assert values(trailing_email_df, "n_email") == [1] * len(EDGE_CASE_ROWS)
    assert (
        find_personal_data(make_documents(spark, [])).isEmpty()
        and redact_personal_data(make_documents(spark, [])).isEmpty()
    )


def test_query_keeps_all_pattern_spans_and_detects_secrets(spark, sample_dir):
    result_df = queries.personal_data(spark, sample_dir)
    assert (
        result_df.columns
        == "doc_id n_email n_ip n_card n_phone base_sha256 spans".split()
    )
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(sample_dir, "documents")}
    for row in collect_rows(result_df):
        text = texts.pop(row["doc_id"])
        base_spans = [":".join(map(str, span)) for span in plain.pattern_spans(text)]
        assert row["base_sha256"] == plain.sha256(",".join(base_spans))
        assert [
            span for span in row["spans"].split(",") if span.startswith(PATTERN_KINDS)
        ] == base_spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in PATTERN_KINDS
        )
        assert row["spans"].count("secret") >= text.count('token = "')
        assert not row["spans"] or sum(map(str.isdigit, text)) > 2 or "@" in text
    assert not texts
