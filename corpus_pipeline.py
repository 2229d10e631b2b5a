"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage except the
last preserves all input columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casario.llm.exact_dedup import drop_exact_duplicates
from casario.llm.frames import limit_arrow_batch_size, materialize
from casario.llm.jaccard_join import drop_near_duplicates
from casario.llm.packing import pack_documents
from casario.llm.pii import redact_personal_data
from casario.llm.quality import drop_low_quality
from casario.llm.queries import (
    BYTE_TOKENIZER_FILE,
    END_TOKEN_ID,
    select_piece_layout,
    read_corpus_table,
    resolve_tokenizer_path,
)
from casario.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are not truncated, duplicate rows are all kept or all dropped, and empty input yields empty output.
    """
    with limit_arrow_batch_size(spark):
        return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID. Null text equals empty text; null IDs rank last.

    Long texts are compared in full, duplicate rows are kept once, and empty input yields empty output.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster. Texts without words never match.

    Long texts are shingled in full, duplicate rows are kept at most once, and empty input yields empty output.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating ``n_chars``, if present, for modified texts.

    Nulls are preserved, long texts are scanned in full, duplicates are redacted identically, and empty input yields empty output.
    """
    return redact_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its ``ids``. Null text counts as empty.

    Long texts are split into multiple pieces, duplicate rows are each packed, and empty input yields empty output.
    """
    return select_piece_layout(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), END_TOKEN_ID),
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage for the next stage.

    Empty input yields empty output at every stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    with limit_arrow_batch_size(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a table of documents."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
