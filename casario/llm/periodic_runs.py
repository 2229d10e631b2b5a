"""Detect consecutively repeated word sequences, such as looping generated text and keyword stuffing.

A *run* is a maximal periodic span at least twice as long as its smallest period. Every word in a run occurs at least
twice in it, so a segment of text can be split at any word that is unique within that segment. Splitting repeats until
it converges, which prunes almost all ordinary prose. Only the remaining segments are scanned at each lag.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casario.llm import arrays
from casario.llm.frames import build_keyed_schema, select_texts

PROBES_AT_ONCE = 1 << 20
BATCH_ROUNDS = 16

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, text string"


class _Runs(NamedTuple):
    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray


def _prev_and_next_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each word's previous and next occurrence, or -1 and ``len(ids)`` if there is none."""
    sorted_keys = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
    positions = sorted_keys & 0xFFFFFFFF
    is_same_word = np.diff(sorted_keys >> 32) == 0
    earlier = positions[:-1][is_same_word]
    later = positions[1:][is_same_word]
    prev_pos = np.full(len(ids), -1)
    next_pos = np.full(len(ids), len(ids))
    prev_pos[later], next_pos[earlier] = earlier, later
    return prev_pos, next_pos


def _split_at_unique_words(
    segments: list, prev_pos: np.ndarray, next_pos: np.ndarray, min_length: int
) -> Iterator[list]:
    """Split each segment at the unique word nearest to either end, so each split is linear in the smaller part."""
    while segments:
        start, stop = segments.pop()
        if stop - start >= min_length:
            scan_order = (
                pos
                for step in range((stop - start + 1) // 2)
                for pos in (start + step, stop - 1 - step)
            )
            split_pos = next(
                (
                    pos
                    for pos in scan_order
                    if prev_pos[pos] < start and next_pos[pos] >= stop
                ),
                None,
            )
            if split_pos is None:
                yield [[start], [stop]]
            else:
                segments += (start, split_pos), (split_pos + 1, stop)


def find_candidate_segments(
    ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal segments of at least ``min_length`` words in which no word is unique.

    All segments are split together for ``BATCH_ROUNDS`` vectorised rounds. When each split only exposes the next one,
    as in a numbered list where every item names its predecessor, further rounds would take quadratic time, so the
    remaining segments are split by scanning from both ends.
    """
    prev_pos, next_pos = _prev_and_next_occurrences(ids)
    segments = np.stack([offsets[:-1], offsets[1:]])
    converged = []
    for _ in range(BATCH_ROUNDS):
        segments = segments[:, segments[1] - segments[0] >= min_length]
        starts, stops = segments
        lengths = stops - starts
        positions = arrays.concat_ranges(starts, lengths)
        is_unique = (prev_pos[positions] < starts.repeat(lengths)) & (
            next_pos[positions] >= stops.repeat(lengths)
        )
        splits = positions[is_unique]
        has_split = (
            arrays.segment_sums(is_unique, arrays.lengths_to_offsets(lengths)) > 0
        )
        converged.append(segments[:, ~has_split])
        segments = np.sort(np.hstack([segments[:, has_split], [splits + 1, splits]]))
    converged += _split_at_unique_words(
        segments.T.tolist(), prev_pos, next_pos, min_length
    )
    return tuple(np.sort(np.hstack(converged)))


class _CommonExtensionIndex:
    """Longest common extension (LCE) index, built from collision-free ids for all windows of 1, 2, 4, ... symbols.

    The first and last symbols must be unique sentinels, and no match may be longer than ``max_length``.
    """

    def __init__(self, symbols: np.ndarray, max_length: int):
        self._names = {1: arrays.factorize(symbols)[1]}
        while 2 * (width := max(self._names)) <= max_length:
            window_ids = self._names[width]
            right_ids = window_ids.take(np.arange(len(window_ids)) + width, mode="clip")
            self._names[2 * width] = arrays.factorize(
                window_ids.astype(np.int64) << 32 | right_ids
            )[1].astype(np.int32)

    def around(self, positions: np.ndarray, lags: np.ndarray) -> _Runs:
        """Return the maximal span around each position in which symbols are equal at the corresponding lag."""
        starts, stops = positions.copy(), positions.copy()
        for width, window_ids in reversed(self._names.items()):
            stops += width * (window_ids[stops] == window_ids[stops + lags])
            window_starts = np.maximum(starts - width, 0)
            starts -= width * (
                window_ids[window_starts] == window_ids[window_starts + lags]
            )
        return _Runs(starts, stops + lags, lags)


def _keep_smallest_periods(spans: np.ndarray) -> np.ndarray:
    """Deduplicate spans, keeping the smallest period. A run has the same bounds at every multiple of its period."""
    starts, stops, _ = spans = spans[:, np.lexsort(spans[::-1])]
    return spans[:, arrays.run_offsets(starts, stops)[:-1]]


def _find_periodic_runs(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_length: int
) -> _Runs:
    """Return all runs within the segments, sorted by start and period.

    A run with lag ``q`` has ``max(min_length - q, q)`` consecutive words that recur ``q`` positions later. Probing at
    that stride finds every run, and takes ``O(n log n)`` probes across all lags for a segment of ``n`` words.
    """
    lengths = stops - starts
    source_pos = np.insert(
        arrays.concat_ranges(starts, lengths), arrays.lengths_to_offsets(lengths), -1
    )
    symbols = -1 - np.arange(len(source_pos))
    symbols[source_pos >= 0] = ids[source_pos[source_pos >= 0]]
    lce_index = _CommonExtensionIndex(symbols, lengths.max(initial=0))
    offsets = arrays.lengths_to_offsets(lengths + 1)[:-1]

    lags = arrays.concat_ranges(np.ones_like(lengths), lengths // 2)
    segment_ids = np.arange(len(lengths)).repeat(lengths // 2)
    strides = np.maximum(min_length - lags, lags)
    n_probes = (lengths[segment_ids] - lags) // strides
    run_chunks = [np.zeros((3, 0), np.int64)]
    for chunk in arrays.slice_by_size(n_probes, PROBES_AT_ONCE):
        scan_ids = np.arange(chunk.start, chunk.stop).repeat(n_probes[chunk])
        positions = offsets[segment_ids[scan_ids]] + strides[
            scan_ids
        ] * arrays.concat_ranges(np.ones_like(n_probes[chunk]), n_probes[chunk])
        is_match = symbols[positions] == symbols[positions + lags[scan_ids]]
        spans = lce_index.around(positions[is_match], lags[scan_ids[is_match]])
        is_run = spans.stops - spans.starts >= np.maximum(min_length, 2 * spans.periods)
        run_chunks.append(_keep_smallest_periods(np.stack(spans)[:, is_run]))

    run_starts, run_stops, periods = _keep_smallest_periods(np.hstack(run_chunks))
    order = np.lexsort([periods, run_starts])
    return _Runs(
        source_pos[run_starts[order]],
        source_pos[run_stops[order] - 1] + 1,
        periods[order],
    )


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _collapse_runs(texts: pa.Array, min_length: int) -> list[pa.Array | np.ndarray]:
    data, byte_offsets = arrays.to_utf8_buffers(texts)
    words = arrays.split_words(data, byte_offsets)
    ids = words.values.dictionary_encode().indices.to_numpy()
    starts, stops, periods = _find_periodic_runs(
        ids, *find_candidate_segments(ids, words.bounds, min_length), min_length
    )

    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = (
        starts - words.bounds[arrays.offsets_to_parent_indices(run_offsets)]
    )
    runs = pa.StructArray.from_arrays(
        [relative_starts, stops - starts, periods], ["start", "length", "period"]
    )
    n_dropped = arrays.segment_sums(
        _coverage_mask(len(ids), starts + periods, stops), words.bounds
    )
    word_ends = words.starts + np.diff(arrays.to_utf8_buffers(words.values)[1])
    keep_mask = ~_coverage_mask(
        len(data), word_ends[starts + periods - 1], word_ends[stops - 1]
    )
    collapsed = arrays.to_binary_array(
        data[keep_mask],
        arrays.lengths_to_offsets(arrays.segment_sums(keep_mask, byte_offsets)),
    )
    return [
        np.diff(words.bounds),
        arrays.to_list_array(runs, run_offsets),
        n_dropped,
        collapsed.cast(pa.string()),
    ]


def collapse_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 12,
) -> DataFrame:
    """Collapse periodic runs without a shuffle, returning ``(doc_id, n_words, runs, n_dropped, text)`` per input row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` holds the ``start``, ``length``
    and ``period`` of every run of at least ``min_length`` words, sorted by start and then period; runs may overlap or
    be nested. The ``n_dropped`` words that follow the first period of any run are removed from ``text``, along with
    their preceding whitespace. The text is otherwise unchanged.

    A null text is treated as empty and has no runs. There is no limit on text or period length. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input returns no rows.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words")

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *_collapse_runs(batch["text"], min_length)],
                schema.names,
            )

    texts = select_texts(docs, id_column, text_column)
    schema = build_keyed_schema(texts, "doc_id", _RESULT_SCHEMA)
    return texts.mapInArrow(collapse_partition, schema)
