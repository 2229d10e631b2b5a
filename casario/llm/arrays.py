"""Batches of texts as flat NumPy arrays, for work inside a task.

A ragged array is a pair of ``values`` and ``bounds``: item ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


class WordBatch(NamedTuple):
    """The words of a batch of texts in order, the byte at which each starts, and the bounds of each text's words."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices, each of which exceeds ``limit`` by no more than the size of its first item."""
    cuts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array) -> list[slice]:
    """Slices of about ``BATCH_BYTES``, which bound a task's working memory. No text is cut."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``BATCH_BYTES`` of their column ``text``."""
    return (batch[part] for batch in batches for part in slice_texts(batch["text"]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of items with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each item in turn, ``lengths`` consecutive numbers from its start."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, found by a hash table, and each value's number among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each item's values; 0 for an empty item."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of the columns changes."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts without nulls as a ragged array of UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow binaries that hold the bytes of each item's values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def concat_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """For each item, the concatenation of the lists within its bounds."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[bounds])


def split_at(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray) -> WordBatch:
    """Cut texts into parts that leave nothing out; ``cuts[i]`` asks for a cut after byte ``i``."""
    edges = np.zeros(len(data) + 1, bool)
    edges[1:-1] = cuts
    edges[bounds] = True
    starts = np.flatnonzero(edges)
    return WordBatch(
        to_binary_array(data, starts), starts[:-1], np.searchsorted(starts, bounds)
    )


def split_words(data: np.ndarray, bounds: np.ndarray) -> WordBatch:
    """The runs of bytes other than ASCII white space."""
    return split_by_mask(data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_by_mask(
    data: np.ndarray, bounds: np.ndarray, inside: np.ndarray
) -> WordBatch:
    """The runs of bytes that are marked as ``inside`` a word."""
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    return WordBatch(
        to_binary_array(data[inside], lengths_to_offsets(lasts + 1 - starts)),
        starts,
        np.searchsorted(starts, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers; the constants are those of the SplitMix64 generator."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return (values ^ (values >> np.uint64(31))).view(np.int64)


def window_hashes(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The position and a 64-bit hash of every ``width`` values in a row that belong to one item."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for step in range(1, width):
        combined = mix64(combined) + hashes[step : step + count]
    positions = np.flatnonzero(owners[:count] == owners[width - 1 : width - 1 + count])
    return positions, combined[positions]
