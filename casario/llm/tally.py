"""Aggregate counts of high-cardinality keys across a cluster, and return to each sender the totals for its own keys.

Keys are uniformly distributed and range-partitioned into buckets. A sender's sorted keys therefore split into
contiguous *messages*, which are delta-encoded for the shuffle. *Replies* preserve that order, so they omit the keys.
The same task aggregates a bucket and replies, so the totals need not be materialized.

With more buckets than ``exchange.MAX_FAN_OUT``, each message would hold only about one key. In that case, relay tasks
merge messages from many senders for a range of buckets, forward them, and split the replies back out by sender.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from casario.llm import arrays
from casario.llm.exchange import (
    first_stage_bucket_count,
    repartition_and_group,
    map_buckets,
)

MESSAGE_SCHEMA = "bucket long, sender long, keys binary, counts binary"

_REPLY_SCHEMA = "bucket long, sender long, values array<binary>"
_BINARY_LIST_TYPE = pa.list_(pa.binary())
_NO_SENDER = -1

# Maps a bucket's id, keys and totals to its reply values: a matrix with one column per key.
ReplyFunction = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a non-negative integer matrix with zstd, splitting each row into only as many byte planes as it needs."""
    byte_widths = [
        -(-row_max.bit_length() // 8)
        for row_max in matrix.max(axis=1, initial=0).tolist()
    ]
    planes = [
        (row >> 8 * byte).astype(np.uint8)
        for row, width in zip(matrix, byte_widths)
        for byte in range(width)
    ]
    header = matrix.shape[1].to_bytes(4, "big") + bytes(
        [len(byte_widths), *byte_widths]
    )
    return header + pa.compress(b"".join(planes), "zstd", asbytes=True)


def restored(packed: pa.Scalar) -> np.ndarray:
    """Decompress a matrix produced by ``compress_matrix``."""
    data = packed.as_py()
    num_columns = int.from_bytes(data[:4], "big")
    byte_widths = data[5 : 5 + data[4]]
    planes = pa.decompress(
        data[5 + len(byte_widths) :], num_columns * sum(byte_widths), "zstd"
    )
    planes = iter(
        np.frombuffer(planes, np.uint8).reshape(sum(byte_widths), num_columns)
    )
    matrix = np.zeros((len(byte_widths), num_columns, 8), np.uint8)
    for row, width in zip(matrix, byte_widths):
        for byte in range(width):
            row[:, byte] = next(planes)
    return matrix.view("<i8")[:, :, 0]


def compress_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys, which must be in ascending order."""
    return compress_matrix(np.diff(keys, prepend=0)[None])


def decompress_keys(packed: pa.Scalar) -> np.ndarray:
    """Decompress keys produced by ``compress_keys``."""
    return np.cumsum(restored(packed))


def decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode all replies to one sender into a matrix with one column per key it sent."""
    return np.hstack(
        [
            np.vstack(list(map(restored, rows)))
            for rows in replies.sort_by("bucket")["values"]
        ]
    )


def _build_messages(
    sender: int, keys: np.ndarray, counts: np.ndarray, bucket_width: int
) -> pa.RecordBatch:
    offsets = arrays.run_offsets(keys // bucket_width)
    bucket_slices = [slice(start, stop) for start, stop in pairwise(offsets)]
    columns = {
        "bucket": keys[offsets[:-1]] // bucket_width,
        "sender": np.full(len(bucket_slices), sender),
        "keys": pa.array(
            [compress_keys(keys[bucket_slice]) for bucket_slice in bucket_slices],
            pa.binary(),
        ),
        "counts": pa.array(
            [
                compress_matrix(counts[:, bucket_slice])
                for bucket_slice in bucket_slices
            ],
            pa.binary(),
        ),
    }
    return pa.record_batch(columns)


def _aggregate_messages(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their totals, and each message's indices into those keys."""
    per_message = [decompress_keys(keys) for keys in messages["keys"]]
    keys = np.concatenate(per_message)
    keys.sort()
    keys = keys[arrays.run_offsets(keys)[:-1]]
    per_message = [
        np.searchsorted(keys, message_keys).astype(np.int32)
        for message_keys in per_message
    ]
    totals = np.zeros((len(restored(messages["counts"][0])), len(keys)), np.int64)
    for indices, counts in zip(per_message, messages["counts"]):
        for total_row, count_row in zip(totals, restored(counts)):
            total_row[indices] += count_row
    return keys, totals, per_message


def _replies(
    messages: pa.Table, values: np.ndarray, key_indices: Iterable[np.ndarray]
) -> pa.Table:
    needs_reply = messages["sender"].to_numpy() != _NO_SENDER
    payloads = pa.array(
        (
            [compress_matrix(row[None, indices]) for row in values]
            for indices in compress(key_indices, needs_reply)
        ),
        _BINARY_LIST_TYPE,
    )
    return (
        messages.select(["bucket", "sender"])
        .filter(needs_reply)
        .append_column("values", payloads)
    )


@dataclass(frozen=True)
class DistributedCounter:
    """Aggregates counts for keys below ``2 ** key_bits``. ``buckets`` must come from ``exchange.choose_bucket_count``.

    :param copies: number of tasks that reply for each bucket, for when lookups far outnumber the counted keys.
    """

    key_bits: int
    buckets: int
    copies: int = 1

    @property
    def _width(self) -> int:
        return -(-(1 << self.key_bits) // self.buckets)

    @property
    def _lanes(self) -> int:
        return self.buckets // first_stage_bucket_count(self.buckets)

    def packer(self) -> Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch]:
        """Return a function that packs a sender id, its ascending keys and their count matrix into ``MESSAGE_SCHEMA``."""
        bucket_width = self._width * self._lanes
        return lambda sender, keys, counts: _build_messages(
            sender, keys, counts, bucket_width
        )

    def totals(self, messages_df: DataFrame) -> DataFrame:
        """Aggregate the messages into one per bucket, dropping keys whose totals are all zero."""
        bucket_width = self._width

        def aggregate_bucket(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if messages := list(batches):
                keys, totals, _ = _aggregate_messages(pa.Table.from_batches(messages))
                is_nonzero = totals.any(axis=0)
                yield _build_messages(
                    _NO_SENDER, keys[is_nonzero], totals[:, is_nonzero], bucket_width
                )

        return map_buckets(
            self._forwarded(messages_df), self.buckets, aggregate_bucket, MESSAGE_SCHEMA
        )

    def replies(
        self,
        messages_df: DataFrame,
        totals_df: DataFrame | None = None,
        reply_fn: ReplyFunction | None = None,
    ) -> DataFrame:
        """Return ``(bucket, sender, values)`` for ``decode_replies``, summing all messages and any existing ``totals_df``.

        ``values`` has one element per row of the reply matrix, so callers can drop the rows they do not need.
        """
        num_buckets = self.buckets

        def build_bucket_replies(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if messages := list(batches):
                messages = pa.Table.from_batches(messages)
                keys, totals, key_indices = _aggregate_messages(messages)
                values = (
                    reply_fn(messages["bucket"][0].as_py() % num_buckets, keys, totals)
                    if reply_fn
                    else totals
                )
                yield from _replies(messages, values, key_indices).to_batches()

        def split_relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
            return _replies(
                messages, decode_replies(replies), _aggregate_messages(messages)[2]
            )

        salted_df = self._forwarded(messages_df).withColumn(
            "copy", pmod(xxhash64("sender"), lit(self.copies))
        )
        if totals_df is not None:
            salted_df = salted_df.union(
                totals_df.withColumn(
                    "copy", explode(sequence(lit(0), lit(self.copies - 1)))
                )
            )
        salted_df = salted_df.withColumn(
            "bucket", col("bucket") + num_buckets * col("copy")
        ).drop("copy")
        replies_df = map_buckets(
            salted_df, num_buckets * self.copies, build_bucket_replies, _REPLY_SCHEMA
        )
        if self._lanes == 1:
            return replies_df
        by_relay = repartition_and_group(
            self._with_relay(messages_df), num_buckets * self.copies, "relay"
        )
        return by_relay.cogroup(
            repartition_and_group(replies_df, num_buckets * self.copies, "sender")
        ).applyInArrow(split_relay_replies, _REPLY_SCHEMA)

    def _with_relay(self, messages_df: DataFrame) -> DataFrame:
        relays_per_bucket = self._lanes * self.copies
        return messages_df.withColumn(
            "relay",
            col("bucket") * relays_per_bucket
            + pmod(xxhash64("sender"), lit(relays_per_bucket)),
        )

    def _forwarded(self, messages_df: DataFrame) -> DataFrame:
        bucket_width = self._width

        def merge_messages(messages: pa.Table) -> pa.Table:
            return pa.table(
                _build_messages(
                    messages["relay"][0].as_py(),
                    *_aggregate_messages(messages)[:2],
                    bucket_width,
                )
            )

        if self._lanes == 1:
            return messages_df
        return repartition_and_group(
            self._with_relay(messages_df), self.buckets * self.copies, "relay"
        ).applyInArrow(merge_messages, MESSAGE_SCHEMA)
