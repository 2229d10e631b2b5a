"""Queries that apply each operator to the tables in a data directory, as functions of ``(spark, data_dir)``.

The tables are ``documents(doc_id, text, ...)``, ``labels(doc_id, quality, toxic)``, ``pages(page_id, url, html)`` and
``conversations(conv_id, turn, role, text)``. Large outputs such as token ids are reported as digests, which is enough
to compare two runs.
"""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from casario.llm.divergence import audit_sources
from casario.llm.exact_dedup import mark_duplicates
from casario.llm.jaccard_join import cluster_near_duplicates
from casario.llm.language_id import fit_language_profiles, identify_languages
from casario.llm.licenses import scan_licenses
from casario.llm.line_dedup import remove_repeated_chunks
from casario.llm.lm_scoring import score_corpus
from casario.llm.packing import pack_conversations, pack_documents
from casario.llm.pieces import PieceModel, encode_texts
from casario.llm.pii import find_personal_data
from casario.llm.quality import score_quality
from casario.llm.url_filters import classify_urls, label_by_content
from casario.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN_ID = 1

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# DuckDB reference implementations of some queries, not optimized for scale. Tests compare the Spark jobs against them.
EXACT_DUPLICATES_SQL = (
    resources.files(__package__)
    .joinpath("sql/exact_duplicates.sql")
    .read_text(encoding="utf-8")
)
NEAR_DUPLICATES_SQL = (
    resources.files(__package__)
    .joinpath("sql/near_duplicates.sql")
    .read_text(encoding="utf-8")
)
SOURCE_DIVERGENCE_SQL = (
    resources.files(__package__)
    .joinpath("sql/source_divergence.sql")
    .read_text(encoding="utf-8")
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the file's path under ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id retained by deduplication: the largest among documents with identical text."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return mark_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses whose text appears in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return encode_texts(
        read_corpus_table(spark, data_dir), model, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def select_piece_layout(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's source and position in its sequence, with a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into sequences of 2,048 tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    return select_piece_layout(
        pack_documents(
            read_corpus_table(spark, data_dir), tokenizer_path, END_TOKEN_ID
        ),
        "loss_tokens",
    )


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all conversations in sequences of at most 2,048 tokens, 16 segments and 1,536 assistant tokens."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    pieces = pack_conversations(
        turns, resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir), END_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids", "loss_mask")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the content quality of its host's pages."""
    return classify_urls(
        label_by_content(read_corpus_table(spark, data_dir, "pages")), URL_RULES
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    detections = find_personal_data(read_corpus_table(spark, data_dir))
    digest = sha2(format_spans(F.filter("spans", lambda span: ~span["learned"])), 256)
    return detections.select(
        *detections.columns[:-1],
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, filter decision, quality probability and rule votes."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(read_corpus_table(spark, data_dir))
    return scored.select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality", "votes"
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that already occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, comparing the good, non-toxic subset with the whole corpus."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    good_labels = read_corpus_table(spark, data_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    # The labels table grows with the corpus, so force a sort-merge join instead of a broadcast.
    good_doc_ids = (
        good_labels.select("doc_id", lit(True).alias("is_good"))
        .distinct()
        .hint("merge")
    )
    return score_corpus(docs.join(good_doc_ids, "doc_id", "left"), col("is_good"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise term divergence between sources per language, and each source's 50 most distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. A quarter of the documents is ``held_out`` from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "mixture",
    )
