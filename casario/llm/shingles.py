"""Build word shingle sets and find the shingles each set shares with other sets, ordered by ascending frequency.

Shingles and sets are identified by 64-bit hashes. Identical sets have the same ``set_id``, so any number of duplicates
collapse into one set from the first step. Nearly all shingles in a corpus occur only once; finding the rest takes one
shuffle of all the hashes.
"""

from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod

from casario.llm import arrays
from casario.llm.exchange import (
    Columns,
    choose_bucket_count,
    first_stage_bucket_count,
    map_buckets,
    pack_by_bucket,
    rebucket,
    unpack_columns,
)
from casario.llm.frames import build_keyed_schema, materialize

SHINGLES_PER_TASK = 2_000_000
MAX_HOT_SHINGLES = 250_000
MIN_HOT_SETS = 500
_MIN_SETS_IN_BATCH = 4


class _ShingleSets(NamedTuple):
    """Each text's set id and size, plus the ``shingles`` and their set ids (``holders``) for sets new to the task."""

    ids: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray


def _build_shingle_sets(
    texts: pa.Array, width: int, seen_ids: set[int]
) -> _ShingleSets:
    words = arrays.split_words(*arrays.to_utf8_buffers(pc.ascii_lower(texts)))
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    ).view(np.int64)

    # Pad texts shorter than the shingle width so that all their words form a single shingle.
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(words.bounds[1:], padding), 0
    )
    text_indices = arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets(word_counts + padding)
    )
    positions, shingles = arrays.window_hashes(padded_hashes, text_indices, width)

    text_indices = text_indices[positions]
    for start, stop in pairwise(arrays.run_offsets(text_indices).tolist()):
        shingles[start:stop].sort()
    unique_indices = arrays.run_offsets(text_indices, shingles)[:-1]
    text_indices = text_indices[unique_indices]
    shingles = shingles[unique_indices]
    sizes = np.bincount(text_indices, minlength=len(texts))
    set_ids = arrays.segment_sums(
        arrays.mix64(shingles), arrays.lengths_to_offsets(sizes)
    )

    is_new = np.zeros(len(texts), bool)
    for i, set_id in enumerate(set_ids.tolist()):
        is_new[i] = set_id not in seen_ids
        seen_ids.add(set_id)
    in_new_set = is_new[text_indices]
    return _ShingleSets(
        set_ids, sizes, shingles[in_new_set], set_ids[text_indices[in_new_set]]
    )


def compute_shingle_set_stats(texts: DataFrame, width: int) -> DataFrame:
    """Materialize ``(row, set_id, size, frequent)`` for ``texts(row, text)``. Texts without words get a null ``set_id``.

    ``frequent`` is populated on one row per batch, with the counts of shingles that occur in several sets of that batch.
    """

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for batch in arrays.split_batches(batches):
            sets = _build_shingle_sets(batch["text"], width, seen_ids)
            shingles, counts = np.unique(sets.shingles, return_counts=True)
            is_frequent = counts >= _MIN_SETS_IN_BATCH
            entries = pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "sets"]
            )
            frequent = arrays.to_list_array(
                entries, np.r_[0, np.full(len(batch), len(entries))]
            )
            set_ids = pa.array(sets.ids, mask=sets.sizes == 0)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "set_id": set_ids,
                    "size": sets.sizes,
                    "frequent": frequent,
                }
            )

    stats_fields = (
        "set_id long, size long, frequent array<struct<shingle: long, sets: long>>"
    )
    return materialize(
        texts.mapInArrow(compute_stats, build_keyed_schema(texts, "row", stats_fields))
    )


def _find_hot_shingles(set_stats: DataFrame, total_shingles: int) -> pa.Table:
    """Collect shingles too frequent for one task. Each exceeds ``1 / MAX_HOT_SHINGLES`` of the total, capping their number."""
    shingle_counts = (
        set_stats.select(inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
    )
    return shingle_counts.where(
        col("sets") > max(total_shingles // MAX_HOT_SHINGLES, MIN_HOT_SETS)
    ).toArrow()


def _lookup_hot_counts(shingles: np.ndarray, hot_shingles: pa.Table) -> np.ndarray:
    """Return the count of each shingle in ``hot_shingles``, or 0 if it is not hot."""
    return (
        hot_shingles["sets"]
        .take(pc.index_in(shingles, hot_shingles["shingle"]))
        .fill_null(0)
        .to_numpy()
    )


def _find_shared_in_bucket(
    shingles: np.ndarray, holders: np.ndarray, hot_shingles: pa.Table
) -> Columns:
    """Return the ``shingles`` that occur in multiple sets, with their ``counts``, sorted by set id (``holders``)."""
    order = np.argsort(shingles)
    run_lengths = np.diff(arrays.run_offsets(shingles[order]))
    is_repeated = _lookup_hot_counts(shingles, hot_shingles) > 0
    is_repeated[order[np.repeat(run_lengths > 1, run_lengths)]] = True
    shingles = shingles[is_repeated]
    holders = holders[is_repeated]

    # Deduplicate (shingle, set id) pairs: every task with a copy of a set emits it, but it must be counted only once.
    order = np.lexsort((holders, shingles))
    order = order[arrays.run_offsets(shingles[order], holders[order])[:-1]]
    shingles = shingles[order]
    holders = holders[order]
    run_lengths = np.diff(arrays.run_offsets(shingles))
    hot_counts = _lookup_hot_counts(shingles, hot_shingles)
    counts = np.where(hot_counts > 0, hot_counts, np.repeat(run_lengths, run_lengths))

    shared_indices = np.flatnonzero(counts > 1)
    shared_indices = shared_indices[np.argsort(holders[shared_indices])]
    return {
        "shingles": shingles[shared_indices],
        "holders": holders[shared_indices],
        "counts": counts[shared_indices],
    }


def _sort_shingles_by_frequency(shared: pa.Table, sizes: pa.Table) -> pa.Table:
    shingles, counts, holders = unpack_columns(
        shared.to_batches(), "shingles", "counts", "holders"
    )
    order = np.lexsort((shingles, counts, holders))
    offsets = arrays.run_offsets(holders[order])
    set_ids = holders[order[offsets[:-1]]]
    set_columns = {
        "set_id": set_ids,
        "size": sizes["size"].take(pc.index_in(set_ids, sizes["set_id"])),
        "shared": np.diff(offsets),
    }
    return pa.table(
        {**set_columns, "shingles": arrays.to_list_array(shingles[order], offsets)}
    )


def find_shared_shingles(
    texts: DataFrame, set_stats: DataFrame, width: int
) -> DataFrame:
    """Return ``(set_id, size, shared, shingles)``: the count and list of each set's shingles that occur in another set.

    Shingles follow one global order, by the number of sets that contain them. To avoid skew, a hot shingle is spread
    across all tasks and ranked by its count in ``set_stats``. That count may be slightly low, which can slow down a
    join but never changes its result.
    """
    spark = texts.sparkSession
    total_shingles = set_stats.agg(F.sum("size")).first()[0] or 0
    num_buckets = choose_bucket_count(spark, total_shingles, SHINGLES_PER_TASK)
    fan_out = first_stage_bucket_count(num_buckets)
    hot_broadcast = spark.sparkContext.broadcast(
        _find_hot_shingles(set_stats, total_shingles)
    )

    def get_partition_keys(columns: Columns) -> np.ndarray:
        return np.where(
            _lookup_hot_counts(columns["shingles"], hot_broadcast.value) > 0,
            columns["holders"],
            columns["shingles"],
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for batch in arrays.split_batches(batches):
            sets = _build_shingle_sets(batch["text"], width, seen_ids)
            columns = {"shingles": sets.shingles, "holders": sets.holders}
            yield pack_by_bucket(get_partition_keys(columns), fan_out, **columns)

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _find_shared_in_bucket(
            *unpack_columns(batches, "shingles", "holders"), hot_broadcast.value
        )
        yield pack_by_bucket(shared["holders"], fan_out, **shared)

    packed_schema = "bucket int, shingles binary, holders binary"
    by_shingle = rebucket(
        texts.select("text").mapInArrow(partition_shingles, packed_schema),
        num_buckets,
        get_partition_keys,
    )
    shared_counts = map_buckets(
        by_shingle, num_buckets, count_shared, f"{packed_schema}, counts binary"
    )
    by_set = rebucket(shared_counts, num_buckets, itemgetter("holders")).groupBy(
        "bucket"
    )
    sizes = set_stats.where("size > 0").select("set_id", "size").distinct()
    sizes_by_set = sizes.withColumn(
        "bucket", pmod("set_id", lit(num_buckets)).cast("int")
    ).groupBy("bucket")
    output_schema = "set_id long, size long, shared long, shingles array<long>"
    return by_set.cogroup(sizes_by_set).applyInArrow(
        _sort_shingles_by_frequency, output_schema
    )
