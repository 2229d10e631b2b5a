"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). Each step adds the pending piece that fits and maximises the dot product of its demand and the remaining
capacity, both normalised by the limits. Each task tokenizes and packs its own examples from a bounded pool, so
tokens are never shuffled and only a task's last sequences are left underfilled.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from casario.llm import arrays
from casario.llm.frames import build_keyed_schema, materialize, sanitize_text
from casario.llm.tokens import BatchTokenizer
from casario.operators.skew import lookup_join

POOL_PIECES = 1_024
_ROWS_PER_BATCH = 1_000
_PACKED_PIECE_SCHEMA = (
    "start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (pieces) and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class Piece(NamedTuple):
    """A slice of an example's token ``ids`` beginning at ``start``, with its loss mask."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        """Return the number of tokens, segments and loss tokens this piece uses."""
        return len(self.ids), 1, int(np.count_nonzero(self.loss))

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within the given limits and the remainder. Either may be empty."""
        loss_positions = np.flatnonzero(self.loss[:tokens])
        length = (
            int(loss_positions[loss_tokens])
            if len(loss_positions) > loss_tokens
            else tokens
        )
        head = self._replace(
            ids=self.ids[:length].copy(), loss=self.loss[:length].copy()
        )
        return head, self._replace(
            start=self.start + length, ids=self.ids[length:], loss=self.loss[length:]
        )


def _split_to_fit(examples: Iterable[Piece], limits: SequenceLimits) -> Iterator[Piece]:
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield head


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Pack examples into sequences, splitting any example that exceeds a limit on its own.

    If ``max_gap`` is set, a sequence that would have more unused tokens than that is filled with a prefix of one
    more piece.
    """
    pending = _split_to_fit(examples, limits)
    pool = list(islice(pending, POOL_PIECES))
    demands = (
        np.array([piece.demand() for piece in pool], float).reshape(-1, 3).T.copy()
    )
    occupied = np.ones(len(pool), bool)
    capacity = np.array(astuple(limits), float)

    def refill_slot(slot: int, piece: Piece | None) -> None:
        pool[slot], occupied[slot] = piece, piece is not None
        demands[:, slot] = piece.demand() if piece else 0

    while occupied.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and occupied.any():
            scores = (remaining / capacity**2) @ demands
            fits = (
                occupied & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if fits.any():
                slot = (scores * fits).argmax()
                piece, replacement = pool[slot], next(pending, None)
            elif max_gap is not None and remaining[0] > max_gap and remaining[2]:
                slot = scores.argmax()
                piece, replacement = pool[slot].cut(
                    int(remaining[0]), int(remaining[2])
                )
            else:
                break
            refill_slot(slot, replacement)
            sequence.append(piece)
            remaining -= piece.demand()
        yield sequence


def _tokenize_examples(
    batches: Iterable[pa.RecordBatch], tokenizer: BatchTokenizer, end_id: int
) -> Iterator[Piece]:
    for input_batch in batches:
        for chunk in arrays.slice_by_size(
            input_batch["bytes"].to_numpy(), arrays.BATCH_BYTES
        ):
            batch = input_batch[chunk]
            texts, has_loss = batch["parts"].flatten().flatten()
            ids, offsets = tokenizer.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            loss_mask = np.repeat(
                has_loss.to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            doc_offsets = offsets[
                arrays.lengths_to_offsets(batch["parts"].value_lengths().to_numpy())
            ].tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
            ):
                yield Piece(
                    doc_id, stop - start, 0, ids[start:stop], loss_mask[start:stop]
                )


def _placed(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand()
            payload = piece.ids.tobytes(), piece.loss.tobytes()
            yield piece.doc_id, piece.start, length, loss_tokens, piece.doc_tokens, sequence_id, offset, *payload
            offset += length


def _pack_examples(
    examples: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits,
    max_gap: int | None,
) -> DataFrame:
    """Tokenize and pack ``examples(doc_id, parts)``, where each part has a ``text`` and a ``loss`` flag."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = build_keyed_schema(examples, "doc_id", _PACKED_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            _tokenize_examples(batches, BatchTokenizer(tokenizer_json), end_id),
            limits,
            max_gap,
        )
        rows = _placed(sequences, TaskContext.get().partitionId() << 32)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    # Sort to keep packing deterministic: a retried task may receive its rows in a different order.
    num_bytes = aggregate(
        "parts", lit(0).cast("long"), lambda acc, part: acc + octet_length(part["text"])
    )
    return (
        examples.sortWithinPartitions("doc_id", "parts")
        .withColumn("bytes", num_bytes)
        .mapInArrow(pack_partition, schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int | None = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack plain texts, appending ``end_id`` to each, and return one row per piece. All tokens count towards the loss.

    A piece holds ``length`` of its document's ``doc_tokens`` ids, beginning at ``start``, and is placed at ``offset``
    in sequence ``sequence_id``, with no gaps between pieces. ``ids`` is encoded as little-endian uint32, and
    ``loss_mask`` has one byte per token, set to 1 for each of the ``loss_tokens``. A text is split when it exceeds a
    limit, or to fill a gap larger than ``max_gap``.

    Null and empty texts produce only ``end_id``. Every row is packed, even with a null or duplicate id. Other columns
    are ignored, and empty input returns no rows. The output is deterministic for a given input partitioning.
    """
    parts = array(
        struct(sanitize_text(text_column).alias("text"), lit(True).alias("loss"))
    )
    examples = docs.select(col(id_column).alias("doc_id"), parts.alias("parts"))
    return _pack_examples(examples, tokenizer_path, end_id, limits, max_gap)


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(segments=16, loss_tokens=1536),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_example: int = 1_000,
) -> DataFrame:
    """Pack ``turns(conv_id, turn, role, text)`` like documents, keyed by ``(conv_id, section, share)``, not ``doc_id``.

    ``end_id`` is appended to each turn, and only turns from ``loss_roles`` count towards the loss. Each range of
    ``turns_per_example`` turn numbers in a conversation forms one ``section``, which is split only if it exceeds a
    limit on its own. Turns are deduplicated. A null text is treated as empty, a null role is masked out of the loss,
    and a null turn number sorts first in section 0.

    ``share`` is a salt that is 0 except for malformed input. A turn with a null id becomes its own example, and a
    section with more than ``2 * turns_per_example`` rows is split into hash buckets. Other columns are ignored, and
    empty input returns no rows.
    """
    has_loss = coalesce(col("role").isin(list(loss_roles)), lit(False))
    part = struct(sanitize_text("text").alias("text"), has_loss.alias("loss"))
    section = floor(coalesce("turn", lit(0)) / turns_per_example)
    rows = turns.select("conv_id", section.alias("section"), "turn", part.alias("part"))
    keys = ["conv_id", "section"]
    skewed_keys = materialize(
        rows.groupBy(keys).count().where(col("count") > 2 * turns_per_example)
    )
    turn_hash = xxhash64("turn", "part")
    num_buckets = coalesce(ceil(col("count") / turns_per_example), lit(1))
    salt = when(col("conv_id").isNull(), turn_hash).otherwise(
        pmod(turn_hash, num_buckets)
    )
    grouped = lookup_join(rows, skewed_keys, keys, "left").groupBy(
        struct(*keys, salt.alias("share")).alias("doc_id")
    )
    examples = grouped.agg(
        sort_array(collect_set(struct("turn", "part")))["part"].alias("parts")
    )
    pieces = _pack_examples(examples, tokenizer_path, end_id, limits, max_gap=None)
    return pieces.select("doc_id.*", *pieces.columns[1:])


def assemble_sequences(
    pieces: DataFrame, pad_id: int, tokens: int = SequenceLimits.tokens
) -> DataFrame:
    """Assemble packed pieces into training rows: ``(sequence_id, n_tokens, segment_lengths, ids, loss_mask)``.

    ``ids`` and ``loss_mask`` are concatenated in offset order and padded to ``tokens``. Padding uses ``pad_id`` and is
    masked out of the loss. ``segment_lengths`` marks where attention and positions reset. A sequence longer than
    ``tokens`` raises an error, and empty input returns no rows. The packing limits bound the size of each group.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = when(col("n_tokens") <= tokens, tokens).otherwise(
        raise_error(f"A sequence exceeds {tokens} tokens")
    )

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(
            col("pieces")[field], lit(b""), lambda acc, piece: concat(acc, piece)
        )
        return rpad(concatenated, padded_length * len(pad_bytes), lit(pad_bytes)).alias(
            field
        )

    padded_columns = concat_and_pad(
        "ids", pad_id.to_bytes(4, "little")
    ), concat_and_pad("loss_mask", b"\0")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("segment_lengths"),
        *padded_columns,
    )
