"""Shuffle large volumes of 64-bit integers as packed arrays. One Spark row per value would be several times larger.

Partitioning a batch into millions of buckets would leave about one value per bucket. Each task therefore writes to at
most ``MAX_FAN_OUT`` buckets, and when more are needed, a second shuffle stage splits each of those further.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from casario.llm import arrays

MAX_FAN_OUT = 4_096
MAX_TASKS = 100_000

Columns = dict[str, np.ndarray]
BatchMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def choose_bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Choose enough buckets for each to fit in task memory, and at least the session's shuffle partition count."""
    min_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // per_bucket)
    )
    return -(
        -min_buckets // first_stage_bucket_count(min_buckets)
    ) * first_stage_bucket_count(min_buckets)


def first_stage_bucket_count(buckets: int) -> int:
    """Return the bucket count to pack for before ``rebucket``. It divides any result of ``choose_bucket_count``."""
    return min(buckets, MAX_FAN_OUT)


def argsort_by_bucket(partition_keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the indices that stably sort values by bucket, which is the order ``pack_by_bucket`` uses."""
    return np.argsort(
        (partition_keys % buckets).astype(np.min_scalar_type(buckets)), kind="stable"
    )


def pack_by_bucket(
    partition_keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty ``bucket``, with that bucket's values from each column packed as bytes."""
    order = argsort_by_bucket(partition_keys, buckets)
    bucket_ids = partition_keys[order] % buckets
    offsets = arrays.run_offsets(bucket_ids)
    packed_columns = {
        name: arrays.to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]].astype(np.int32), **packed_columns}
    )


def unpack_columns(batches: Iterable[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    """Unpack the named columns of packed rows, concatenating each into a single int64 array."""
    buffers = {name: bytearray() for name in names}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer.extend(arrays.to_utf8_buffers(batch[name])[0])
    return [np.frombuffer(buffer, np.int64) for buffer in buffers.values()]


def repartition_and_group(rows: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by key over ``num_groups`` partitions, up to ``MAX_TASKS``. Packed size is a poor estimate of the work."""
    return rows.repartition(min(num_groups, MAX_TASKS), *keys).groupBy(*keys)


def rebucket(
    rows: DataFrame, buckets: int, partition_key_fn: Callable[[Columns], np.ndarray]
) -> DataFrame:
    """Repack first-stage rows into the full number of buckets. A task holds one bucket's worth of data at a time."""
    num_splits = buckets // first_stage_bucket_count(buckets)
    column_names = rows.columns[1:]
    if num_splits == 1:
        return rows

    def repack(group: pa.Table) -> pa.Table:
        columns = dict(
            zip(column_names, unpack_columns(group.to_batches(), *column_names))
        )
        return pa.table(pack_by_bucket(partition_key_fn(columns), buckets, **columns))

    salted_df = rows.withColumn("lane", pmod(xxhash64(*column_names), lit(num_splits)))
    return repartition_and_group(salted_df, buckets, "bucket", "lane").applyInArrow(
        repack, rows.schema
    )


def map_buckets(
    rows: DataFrame, buckets: int, func: BatchMap, schema: str
) -> DataFrame:
    """Apply ``func`` to all packed rows of each bucket. Above ``MAX_TASKS``, a task processes several sequentially."""
    if buckets <= MAX_TASKS:
        return rows.repartitionById(buckets, col("bucket").cast("int")).mapInArrow(
            func, schema
        )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        results = list(func(bucket.to_batches()))
        return pa.Table.from_batches(results) if results else pa.table({})

    return repartition_and_group(rows, buckets, "bucket").applyInArrow(
        process_bucket, schema
    )
