"""Vectorized byte-pair encoding (BPE) merges over batches of words.

Each word is encoded by repeatedly merging its lowest-ranked adjacent pair, choosing the leftmost on ties.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from casario.llm import arrays

LONG_WORD_THRESHOLD = 128
_MAX_BATCH_SYMBOLS = 100_000
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, built from a mapping of ``(left, right)`` to ``(rank, merged)``. Lower ranks merge first."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._merges = dict(merges)
        self._rows = pd.Index([left << 32 | right for left, right in merges], np.int64)
        self._ranks, self._merged = np.array([*merges.values(), (_NO_RANK, 0)]).T.copy()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index of each pair, or -1 (the trailing sentinel row) if it has no merge rule."""
        return self._rows.get_indexer(left << 32 | right)

    def _in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Merge the symbols at ``positions`` in place, one pair per word per round. Consumed symbols are set to -1."""
        pair_rows = np.full(len(positions), -1)
        stale = np.arange(len(positions) - 1)
        while len(positions):
            stale = stale[(stale >= 0) & (stale < len(positions) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            pair_rows[stale] = self._find(
                symbols[positions[stale]], symbols[positions[stale + 1]]
            )

            # Pack the position into the low bits so that one segmented minimum finds the leftmost lowest-ranked pair.
            offsets = arrays.run_offsets(word_ids)
            best = np.minimum.reduceat(
                self._ranks[pair_rows] << 32 | np.arange(len(positions)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_RANK
            lefts = best[has_merge] & 0xFFFFFFFF
            symbols[positions[lefts]], symbols[positions[lefts + 1]] = (
                self._merged[pair_rows[lefts]],
                -1,
            )
            pair_rows[lefts] = -1

            is_active = np.repeat(has_merge, np.diff(offsets))
            is_active[lefts + 1] = False
            active = np.flatnonzero(is_active)
            new_lefts = np.searchsorted(active, lefts)
            positions = positions[active]
            word_ids = word_ids[active]
            pair_rows = pair_rows[active]
            stale = np.concatenate([new_lefts - 1, new_lefts])

    def _by_heap(self, word: list[int]) -> list[int]:
        """Apply the merges to a single word using a heap, in near-linear time in the word's length."""
        word = [*word, -1]
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word) - 1))
        heap = [
            (self._merges[pair][0], pos, pair)
            for pos, pair in enumerate(pairwise(word))
            if pair in self._merges
        ]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if (word[left], word[right]) != pair:
                continue
            word[left], word[right] = self._merges[pair][1], -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (
                    pos >= 0
                    and (pair := (word[pos], word[next_pos[pos]])) in self._merges
                ):
                    heapq.heappush(heap, (self._merges[pair][0], pos, pair))
        return word[:-1]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a ragged array of words until no mergeable pair remains.

        The vectorized path needs one round per merge, so the rare words with more than ``LONG_WORD_THRESHOLD`` symbols
        use a heap instead.
        """
        symbols = symbols.astype(np.int64)
        is_long = np.diff(offsets) > LONG_WORD_THRESHOLD
        for batch_slice in arrays.slice_by_size(np.diff(offsets), _MAX_BATCH_SYMBOLS):
            word_ids = arrays.offsets_to_parent_indices(
                offsets[batch_slice.start : batch_slice.stop + 1]
            )
            positions = np.flatnonzero(~is_long[batch_slice][word_ids])
            self._in_rounds(
                symbols, offsets[batch_slice.start] + positions, word_ids[positions]
            )
        for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            symbols[start:stop] = self._by_heap(symbols[start:stop].tolist())
        remaining = np.flatnonzero(symbols >= 0)
        return symbols[remaining], np.searchsorted(remaining, offsets)
