"""Detect and redact personally identifiable information (PII) without a shuffle.

Strict patterns match email addresses, IP addresses, card numbers and international phone numbers, and these spans are
always kept. A semi-Markov conditional random field (CRF) tags every token and adds spans that the patterns miss. The
default tagger is trained on synthetic text and recognises the kinds ``account``, ``device``, ``identity``,
``mailbox``, ``person``, ``secret`` and ``telephone``.
"""

import warnings
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, xxhash64

from casario.llm import arrays
from casario.llm.frames import (
    build_keyed_schema,
    sanitize_text,
    select_texts,
    unique_column_name,
)
from casario.llm.pii_examples import generate_synthetic_examples
from casario.llm.pii_features import MAX_TOKENS
from casario.llm.pii_patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from casario.llm.pii_tagger import Tagger

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)


@cache
def default_tagger() -> Tagger:
    """Return the tagger to use when no labelled data is available. Training takes a few seconds, once per process."""
    return Tagger.fit(list(generate_synthetic_examples(5_000)))


def fit_tagger(labelled: DataFrame, max_texts: int = 20_000) -> Tagger:
    """Train a tagger on ``labelled(text, spans)``, where each span has a ``kind``, ``start`` and ``end``.

    At most ``max_texts`` rows, sampled by hash, are collected to the driver. Null spans mean the text contains no PII.
    Annotations that the tagger cannot represent are counted in a warning and in ``Tagger.skipped``.
    """
    sample = labelled.select(sanitize_text("text").alias("text"), "spans").orderBy(
        xxhash64("text", "spans")
    )
    rows = sample.limit(max_texts).collect()
    tagger = Tagger.fit(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or ()])
            for text, spans in rows
        ]
    )
    if tagger.skipped:
        warnings.warn(
            f"Marks not learned, by kind: {dict(tagger.skipped)}. A mark must cover 1 to {MAX_TOKENS} whole tokens, "
            "begin with a letter, digit, + or (, end with a letter or digit, and overlap no other.",
            stacklevel=2,
        )
    return tagger


def _detect_spans(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with its ``(kind, start, end, learned)`` spans, sorted by start."""
    for chunk in arrays.slice_texts(texts):
        chunk_texts = texts[chunk].to_pylist()
        prefilter_mask = pc.match_substring_regex(
            texts[chunk], PREFILTER_PATTERN
        ).to_pylist()
        for text, may_match, learned_spans in zip(
            chunk_texts, prefilter_mask, tagger.spans(chunk_texts)
        ):
            pattern_spans, covered = (
                find_pattern_spans(text) if may_match else []
            ), np.zeros(len(text), bool)
            for _, start, end in pattern_spans:
                covered[start:end] = True
            extra_spans = [
                (*span, True)
                for span in learned_spans
                if not covered[span.start : span.end].all()
            ]
            yield text, sorted(
                [(*span, False) for span in pattern_spans] + extra_spans,
                key=lambda span: span[1],
            )


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tagger: Tagger | None = None,
) -> DataFrame:
    """Detect PII, returning ``doc_id``, per-pattern match counts (``n_email`` etc.) and all ``spans`` per input row.

    A span is ``(kind, start, end, learned)``, with offsets in code points and an exclusive end. Spans are sorted by
    start, then by pattern, with learned spans last. A learned span is dropped if pattern matches fully cover it.

    Null and empty texts have no spans, and texts are never truncated. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input returns no rows.
    """
    tagger = tagger or default_tagger()

    def detect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                [doc_spans for _, doc_spans in _detect_spans(batch["text"], tagger)],
                pa.list_(_SPAN_TYPE),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    texts = select_texts(docs, id_column, text_column)
    output_fields = (
        "spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
    )
    count_exprs = map(
        "bigint(size(filter(spans, s -> s.kind = '{0}' AND NOT s.learned))) AS n_{0}".format,
        PATTERN_KINDS,
    )
    return texts.mapInArrow(
        detect_partition, build_keyed_schema(texts, "doc_id", output_fields)
    ).selectExpr("doc_id", *count_exprs, "spans")


def _redact_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    length_column: str | None = None,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first. Null texts and texts without spans are unchanged. When
    a text changes, ``length_column`` is set to its new character count. Texts are never truncated. All rows and
    columns are preserved, duplicate rows are redacted identically, and empty input returns no rows.
    """
    tagger = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_spans(text, spans) if spans else None
            for text, spans in _detect_spans(texts, tagger)
        ]
        return pa.array(redacted_texts, pa.string())

    temp_column = unique_column_name("new_text", docs)
    updates = {text_column: coalesce(temp_column, text_column)}
    if length_column:
        updates[length_column] = coalesce(
            length(temp_column).cast(docs.schema[length_column].dataType), length_column
        )
    redacted = docs.withColumn(
        temp_column, arrow_udf(redact_batch, "string")(sanitize_text(text_column))
    )
    return redacted.withColumns(updates).drop(temp_column)
