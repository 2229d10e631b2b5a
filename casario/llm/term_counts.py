"""Exact term counts by language and source, without creating a Spark row for each of the many rare terms.

Each batch of texts is pre-aggregated, so neither a common term nor a large source becomes a hot key. The partial counts
are hash-partitioned by term and shuffled as small in-memory Parquet files. With more than ``FAN_OUT`` buckets, the
shuffle runs in several stages, each of which merges the partial counts it receives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from casario.llm import arrays
from casario.llm.exchange import (
    choose_bucket_count,
    argsort_by_bucket,
    repartition_and_group,
)

TEXT_BYTES_PER_BUCKET = 32 << 20
FAN_OUT = 128

GROUP_KEYS = ("lang", "source")

_PARTIAL_COUNTS_SCHEMA = "bucket long, counts binary"


def _count_batch_terms(unsorted_batch: pa.RecordBatch) -> pa.Table:
    """Count the terms in a batch, returning ``(lang, source, term, uses, n_docs)``."""
    batch = unsorted_batch.sort_by([(name, "ascending") for name in GROUP_KEYS])
    lang_codes, source_codes = (
        batch[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
    )
    data, byte_offsets = arrays.to_utf8_buffers(pc.ascii_lower(batch["text"]))
    terms = arrays.split_by_mask(
        data, byte_offsets, (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    )
    encoded = terms.values.dictionary_encode()
    term_doc_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32
        | arrays.offsets_to_parent_indices(terms.bounds)
    )

    doc_offsets = arrays.run_offsets(term_doc_keys)
    term_codes = term_doc_keys[doc_offsets[:-1]] >> 32
    doc_indices = term_doc_keys[doc_offsets[:-1]] & 0xFFFFFFFF
    group_offsets = arrays.run_offsets(
        term_codes, lang_codes[doc_indices], source_codes[doc_indices]
    )
    columns = {
        name: batch[name].take(doc_indices[group_offsets[:-1]]) for name in GROUP_KEYS
    }
    columns["term"] = encoded.dictionary.cast(pa.string()).take(
        term_codes[group_offsets[:-1]]
    )
    return pa.table(
        {
            **columns,
            "uses": np.diff(doc_offsets[group_offsets]),
            "n_docs": np.diff(group_offsets),
        }
    )


def _partition_counts(counts: pa.Table, num_buckets: int) -> pa.RecordBatch:
    def serialize_rows(row_indices: np.ndarray) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            counts.take(row_indices),
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    encoded = counts["term"].combine_chunks().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    bucket_ids = (hashes % num_buckets)[encoded.indices.to_numpy()]
    order = argsort_by_bucket(bucket_ids, num_buckets)
    offsets = arrays.run_offsets(bucket_ids[order])
    payloads = pa.array(
        [serialize_rows(order[start:stop]) for start, stop in pairwise(offsets)],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]], "counts": payloads}
    )


def _sum_counts(counts: pa.Table, *keys: str) -> pa.Table:
    sums = counts.group_by(keys, use_threads=False).aggregate(
        [("uses", "sum"), ("n_docs", "sum")]
    )
    return sums.rename_columns(
        {"uses_sum": "uses", "n_docs_sum": "n_docs"}
    ).combine_chunks()


def _merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in partial_counts["counts"]
    )
    return _sum_counts(
        pa.concat_tables(file.read(use_threads=False) for file in files),
        *GROUP_KEYS,
        "term"
    )


def _merge_and_repartition(
    partial_counts_df: DataFrame,
    input_buckets: int,
    output_buckets: int,
    num_partitions: int,
) -> DataFrame:
    """Merge partial counts and repartition them from ``input_buckets`` to ``output_buckets`` buckets."""

    def merge_group(partial_counts: pa.Table) -> pa.Table:
        return pa.table(
            _partition_counts(_merge_partial_counts(partial_counts), output_buckets)
        )

    salted_df = partial_counts_df.withColumn(
        "lane",
        pmod(
            xxhash64("counts", spark_partition_id()),
            lit(num_partitions // input_buckets),
        ),
    )
    return repartition_and_group(
        salted_df, num_partitions, "bucket", "lane"
    ).applyInArrow(merge_group, _PARTIAL_COUNTS_SCHEMA)


def count_common_terms(texts: DataFrame, text_bytes: int, min_docs: int) -> DataFrame:
    """Return ``(lang, source, term, uses)`` for each term a group uses. ``texts(lang, source, text)`` must have no nulls.

    Only terms that occur in at least ``min_docs`` texts of their language are included.
    """
    num_buckets = (
        1
        << (
            choose_bucket_count(texts.sparkSession, text_bytes, TEXT_BYTES_PER_BUCKET)
            - 1
        ).bit_length()
    )
    stage_buckets = [min(num_buckets, FAN_OUT)]
    while stage_buckets[-1] < num_buckets:
        stage_buckets.append(min(num_buckets, stage_buckets[-1] * FAN_OUT))

    def count_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_counts(_count_batch_terms(batch), stage_buckets[0])
            for batch in arrays.split_batches(batches)
        )

    def filter_common_terms(partial_counts: pa.Table) -> pa.Table:
        counts = _merge_partial_counts(partial_counts)
        common_terms = _sum_counts(counts, "lang", "term").filter(
            pc.field("n_docs") >= min_docs
        )
        return counts.drop_columns("n_docs").join(
            common_terms, ["lang", "term"], join_type="left semi", use_threads=False
        )

    partial_counts_df = texts.mapInArrow(count_and_partition, _PARTIAL_COUNTS_SCHEMA)
    for input_buckets, output_buckets in pairwise(stage_buckets):
        partial_counts_df = _merge_and_repartition(
            partial_counts_df, input_buckets, output_buckets, num_buckets
        )
    schema = "lang string, source string, term string, uses long"
    return repartition_and_group(partial_counts_df, num_buckets, "bucket").applyInArrow(
        filter_common_terms, schema
    )
