"""Hash-consed segment trees over rows of counts, for comparing many rows with each other inside a task.

Equal stretches of counts are one node, whichever row and place they stand in. Where rare terms lie side by side, most
of a row is the same few patterns of zeros and ones.
"""

from collections.abc import Callable

import numpy as np

from casario.llm import arrays

# The cost of pairs of counts, given the tariff under which each pair is compared.
LeafCostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_PADDING = -1


class CountForest:
    """One tree for each row of a matrix of counts. ``roots`` are their nodes, which are equal if the rows are."""

    def __init__(self, counts: np.ndarray):
        rows, width = counts.shape
        leaves = np.full(
            (rows, 1 << max(width - 1, 0).bit_length()), _PADDING, np.int64
        )
        leaves[:, :width] = counts
        self._leaf_counts, nodes = arrays.factorize(leaves.ravel())
        self._children: list[np.ndarray] = []
        while len(nodes) > rows:
            distinct, nodes = arrays.factorize(nodes[0::2] << 32 | nodes[1::2])
            self._children.append(
                np.stack([distinct >> 32, distinct & 0xFFFFFFFF], axis=1)
            )
        self.roots = nodes

    @property
    def nodes_per_level(self) -> list[int]:
        """The number of distinct nodes on each level, from the leaves up."""
        return [len(self._leaf_counts), *map(len, self._children)]

    def prices(
        self,
        lefts: np.ndarray,
        rights: np.ndarray,
        tariffs: np.ndarray,
        leaf_price: LeafCostFn,
    ) -> np.ndarray:
        """For each pair of rows, the sum of ``leaf_price`` over their places.

        All pairs of trees are descended together, a level at a time. A pair of nodes is priced once for each tariff
        under which it is met, and every further meeting takes that price without descending.
        """
        sizes = self.nodes_per_level
        tariff_count = tariffs.max(initial=0) + 1

        def priced(level: int, *meetings: np.ndarray) -> np.ndarray:
            shape = sizes[level], sizes[level], tariff_count
            distinct, memo_places = arrays.factorize(
                np.ravel_multi_index(meetings, shape)
            )
            left, right, tariff = np.unravel_index(distinct, shape)
            if level:
                children = self._children[level - 1]
                halves = priced(
                    level - 1,
                    children[left].ravel(),
                    children[right].ravel(),
                    tariff.repeat(2),
                )
                return (halves[0::2] + halves[1::2])[memo_places]
            memo = np.zeros(len(distinct), np.int64)
            is_real = self._leaf_counts[left] != _PADDING
            counts = self._leaf_counts[left[is_real]], self._leaf_counts[right[is_real]]
            memo[is_real] = leaf_price(*counts, tariff[is_real])
            return memo[memo_places]

        return priced(
            len(self._children), self.roots[lefts], self.roots[rights], tariffs
        )
