"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

import numpy as np

Match = tuple[int, int]


def _unique_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions = {}
    for position in range(start, stop):
        positions[words[position]] = -1 if words[position] in positions else position
    return {word: position for word, position in positions.items() if position >= 0}


def longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return a longest subsequence with increasing second positions. ``matches`` must be sorted by first position."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable], seed: Match | None = None
) -> list[Match]:
    """Return the position pairs of matching words, increasing in both sequences and including ``seed`` if given.

    Words that occur exactly once in each sequence are anchors. Their longest increasing subsequence is matched, and
    each match is extended over adjacent equal words. The remaining gaps are aligned the same way, since a word that is
    common overall is often unique within a gap. If a gap has no anchors, equal words at its two ends are matched and
    the remainder is retried.
    """
    matches = []
    gaps = [(0, len(text), 0, len(template))]
    if seed:
        i, j = seed
        matches = [seed]
        gaps = [(0, i, 0, j), (i + 1, len(text), j + 1, len(template))]
    while gaps:
        start, stop, template_start, template_stop = gaps.pop()
        while (
            0 < start < stop
            and template_start < template_stop
            and text[start] == template[template_start]
        ):
            matches.append((start, template_start))
            start = start + 1
            template_start = template_start + 1
        while start < stop < len(text) and template_start < template_stop:
            if text[stop - 1] != template[template_stop - 1]:
                break
            stop, template_stop = stop - 1, template_stop - 1
            matches.append((stop, template_stop))
        if start >= stop or template_start >= template_stop:
            continue
        text_positions = _unique_positions(text, start, stop)
        template_positions = _unique_positions(template, template_start, template_stop)
        anchors = [
            (i, template_positions[word])
            for word, i in text_positions.items()
            if word in template_positions
        ]
        if not anchors:
            endpoints = (start, template_start), (stop - 1, template_stop - 1)
            anchors = [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
        for i, j in longest_increasing_subsequence(anchors):
            matches.append((i, j))
            gaps.append((start, i, template_start, j))
            start, template_start = i + 1, j + 1
        if anchors:
            gaps.append((start, stop, template_start, template_stop))
    return sorted(matches)


def best_local_alignment(matches: Sequence[Match]) -> Sequence[Match]:
    """Return the highest-scoring contiguous segment of an alignment, dropping distant spurious matches.

    Each match scores 1. If one side skips ``n`` more words than the other, the gap penalty is ``1.5 * log2(1 + n)``, so
    a matching phrase outweighs an insertion of any realistic length but a single word does not.
    """
    indel_lengths = np.abs(np.diff([i - j for i, j in matches]))
    cumulative_scores = np.concatenate(
        [[0], np.cumsum(1 - 1.5 * np.log2(1 + indel_lengths))]
    )
    last = np.argmax(cumulative_scores - np.minimum.accumulate(cumulative_scores))
    return matches[np.argmin(cumulative_scores[: last + 1]) : last + 1]
