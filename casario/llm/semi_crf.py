"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), vectorised over batches of sequences.

A token sequence is segmented into entities of bounded length (labels 1 and up) and single non-entity tokens (label 0).
A segmentation's score is the sum of its entities' feature weights and the transition weights between adjacent entities.

Every span of every sequence is a candidate. A span whose score is not positive even with its best transitions does no
better than non-entity tokens, so it can be pruned. Upper bounds derived from the weights prune nearly all spans before
their span-level features are computed, and Viterbi decoding runs over the rest.
"""

import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from casario.llm import arrays

TRAIT_BITS = 5

_TEMPLATE_BITS = 4
_IMPOSSIBLE_SCORE = -1e9
_SPAN_STARTS_PER_BATCH = 20_000
# Weights are rounded to multiples of this so that sums are exact and results do not depend on the rest of the batch.
_QUANTIZATION_STEP = 2.0**-10


class Segment(NamedTuple):
    """A labelled token range ``[start, stop)``."""

    start: int
    stop: int
    label: int


class Spans(NamedTuple):
    """Candidate spans ``[starts, stops)``, where ``traits`` is the bitwise OR of each span's token flags."""

    starts: np.ndarray
    stops: np.ndarray
    traits: np.ndarray

    def where(self, mask: np.ndarray) -> "Spans":
        return Spans(*(column[mask] for column in self))


class Lattice(NamedTuple):
    """A batch of concatenated token sequences. Features are 64-bit integers, with one row per feature template.

    :param opening: per-token features for a span that starts at the token; ``closing`` is for one that ends at it.
    :param joining: per-token features for a span that contains both the token and the previous one.
    :param whole: computes span-level features from span starts and stops.
    :param traits: ``TRAIT_BITS`` flags per token. Span-level features have separate weights for each flag combination,
        which keeps the upper bound low for spans with no sign of an entity.
    """

    bounds: np.ndarray
    may_open: np.ndarray
    may_close: np.ndarray
    opening: np.ndarray
    closing: np.ndarray
    joining: np.ndarray
    whole: Callable[[np.ndarray, np.ndarray], np.ndarray]
    traits: np.ndarray
    max_length: int

    def spans(self, starts: np.ndarray | None = None) -> Spans:
        """Return the candidate spans beginning at ``starts`` (all by default), ordered by start and stop."""
        starts = np.flatnonzero(self.may_open) if starts is None else starts
        sequence_ends = self.bounds[np.searchsorted(self.bounds, starts, "right"), None]
        last_tokens = starts[:, None] + np.arange(self.max_length)
        traits = np.bitwise_or.accumulate(
            self.traits.take(last_tokens, mode="clip"), axis=1
        )
        is_valid = (last_tokens < sequence_ends) & self.may_close.take(
            last_tokens, mode="clip"
        )
        return Spans(
            starts.repeat(is_valid.sum(axis=1)),
            last_tokens[is_valid] + 1,
            traits[is_valid],
        )

    def whole_features(self, spans: Spans) -> np.ndarray:
        """Return the span-level features, with the template index and the span's traits packed into the low bits."""
        features = self.whole(spans.starts, spans.stops)
        return (
            features << _TEMPLATE_BITS | np.arange(len(features))[:, None]
        ) << TRAIT_BITS | spans.traits


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_value, -50)).sum(axis=axis)
    ) + max_value.squeeze(axis)


def _sliding_window_reduce(
    ufunc: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each row with at least the next ``width - 1`` rows."""
    values = values.copy()
    for power in range((width - 1).bit_length()):
        values[: -(1 << power)] = ufunc(values[: -(1 << power)], values[1 << power :])
    return values


def _span_boundary_scores(
    opening: np.ndarray, closing: np.ndarray, joining: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end scores by token and label. A span's score is its start, end and span-level scores summed."""
    prefix_sums = np.cumsum(joining, axis=0, dtype=float)
    return opening - prefix_sums, closing + prefix_sums


class _TrainingExample:
    """A lattice with its gold entities and four groups of ``features``, which ``number`` maps to weight rows."""

    def __init__(self, lattice: Lattice, gold_segments: Sequence[Segment]):
        self.spans = lattice.spans()
        self.max_length = lattice.max_length
        self.features = (
            lattice.opening,
            lattice.closing,
            lattice.joining,
            lattice.whole_features(self.spans),
        )
        self.lengths, self.sequences = (
            np.diff(lattice.bounds),
            arrays.offsets_to_parent_indices(lattice.bounds)[self.spans.starts],
        )
        self.places = self.spans.starts - lattice.bounds[self.sequences]
        starts, stops, self.labels = (
            np.array(sorted(gold_segments), np.int64).reshape(-1, 3).T
        )
        self.true_spans = np.searchsorted(
            self.spans.starts << 32 | self.spans.stops, starts << 32 | stops
        )
        is_adjacent = (starts[1:] == stops[:-1]) & ~np.isin(starts[1:], lattice.bounds)
        self.true_steps = self.labels[:-1][is_adjacent], self.labels[1:][is_adjacent]

    def number(self, feature_index: pd.Index) -> None:
        """Set ``rows`` to the weight rows this example uses, and replace ``features`` with indices into ``rows``."""
        self.rows, codes = arrays.factorize(
            feature_index.get_indexer(
                np.concatenate([group.ravel() for group in self.features])
            )
        )
        groups = np.split(
            codes.astype(np.int32), np.cumsum([group.size for group in self.features])
        )
        self.features = [
            group.reshape(original.shape)
            for group, original in zip(groups, self.features)
        ]

    def _expected(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get the span marginals per entity label and the expected transition counts."""
        max_seq_len = self.lengths.max()
        batch_size = len(self.lengths)
        max_span_len = self.max_length
        span_lengths = self.spans.stops - self.spans.starts
        by_start, by_stop = np.full(
            (2, max_seq_len + 1, max_span_len, batch_size, len(transitions) - 1),
            _IMPOSSIBLE_SCORE,
        )
        by_start[self.places, span_lengths - 1, self.sequences] = scores
        by_stop[
            self.places + span_lengths, max_span_len - span_lengths, self.sequences
        ] = scores

        # Shorter sequences are padded with non-entity tokens, which score zero.
        alpha, beta = np.full(
            (2, max_seq_len + 1, batch_size, len(transitions)), _IMPOSSIBLE_SCORE
        )
        alpha_in, beta_out = np.zeros(
            (2, max_seq_len + 1 + max_span_len, batch_size, len(transitions))
        )
        alpha[0, :, 0] = 0
        for pos in range(1, max_seq_len + 1):
            alpha[pos, :, 0] = alpha_in[max_span_len + pos - 1, :, 0]
            alpha[pos, :, 1:] = _logsumexp(
                alpha_in[pos : max_span_len + pos, :, 1:] + by_stop[pos], 0
            )
            alpha_in[max_span_len + pos] = _logsumexp(
                alpha[pos].T[:, :, None] + transitions[:, None], 0
            )
        for pos in reversed(range(max_seq_len)):
            beta[pos, :, 0] = beta_out[pos + 1, :, 0]
            beta[pos, :, 1:] = _logsumexp(
                beta_out[pos + 1 : pos + 1 + max_span_len, :, 1:] + by_start[pos], 0
            )
            beta_out[pos] = _logsumexp(
                beta[pos].T[:, :, None] + transitions.T[:, None], 0
            )

        log_z = beta_out[0, :, 0]
        outside_scores = (
            alpha_in[max_span_len + self.places, self.sequences]
            + beta_out[self.places + span_lengths, self.sequences]
        )
        transition_counts = np.exp(
            alpha[..., None] + transitions + beta[:, :, None] - log_z[:, None, None]
        ).sum(axis=(0, 1))
        return (
            np.exp(outside_scores[:, 1:] + scores - log_z[self.sequences, None]),
            transition_counts,
        )

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed minus expected counts) for ``weights[rows]`` and the transitions."""
        active_weights = weights[self.rows]
        last_tokens = self.spans.stops - 1
        *token_scores, span_scores = (
            active_weights.take(group, axis=0).sum(axis=0) for group in self.features
        )
        start_scores, end_scores = _span_boundary_scores(*token_scores)
        span_grads, transition_grads = map(
            np.negative,
            self._expected(
                start_scores[self.spans.starts] + end_scores[last_tokens] + span_scores,
                transitions,
            ),
        )
        span_grads[self.true_spans, self.labels - 1] += 1
        np.add.at(transition_grads, self.true_steps, 1)
        transition_grads[0] = transition_grads[:, 0] = 0

        def compute_label_gradient(span_grad: np.ndarray) -> np.ndarray:
            start_grad, end_grad = (
                np.bincount(tokens, span_grad, len(start_scores))
                for tokens in (self.spans.starts, last_tokens)
            )
            join_grad = np.cumsum((end_grad - start_grad)[::-1])[::-1]
            group_grads = zip(
                self.features, (start_grad, end_grad, join_grad, span_grad)
            )
            return sum(
                np.bincount(
                    group.ravel(), np.tile(grad, len(group)), len(active_weights)
                )
                for group, grad in group_grads
            )

        return (
            np.stack(
                [compute_label_gradient(span_grad) for span_grad in span_grads.T],
                axis=1,
            )
            * (self.rows >= 0)[:, None],
            transition_grads,
        )


class SemiCrf:
    """A semi-Markov CRF with ``weights`` per feature and entity label, and weights for label ``transitions``.

    Transitions to and from label 0 have zero weight, as do unknown features. ``is_span_feature`` marks the span-level
    features, which determine the pruning bounds: for each combination of traits, the maximum score a span can gain from
    span-level features and transitions.
    """

    def __init__(
        self,
        features: np.ndarray,
        is_span_feature: np.ndarray,
        weights: np.ndarray,
        transitions: np.ndarray,
    ):
        self.features = pd.Index(features)
        self.steps = transitions
        num_entity_labels = len(transitions) - 1
        self.weights = np.vstack([weights, np.zeros(num_entity_labels)]).astype(
            np.float32
        )
        max_weights = np.zeros((1 << _TEMPLATE_BITS + TRAIT_BITS, num_entity_labels))
        np.maximum.at(
            max_weights,
            features[is_span_feature] % len(max_weights),
            self.weights[:-1][is_span_feature],
        )
        self._best_steps = (transitions.max(axis=0) + transitions.max(axis=1))[1:]
        self._ceilings = (
            max_weights.reshape(
                1 << _TEMPLATE_BITS, 1 << TRAIT_BITS, num_entity_labels
            ).sum(axis=0)
            + self._best_steps
        )
        # A span's traits are a superset of its first token's, and a subset of those within the maximum span length.
        min_traits, max_traits, span_traits = np.indices(
            (1 << TRAIT_BITS,) * 3
        ).reshape(3, -1, 1 << TRAIT_BITS)
        is_between = (min_traits & span_traits == min_traits) & (
            span_traits & max_traits == span_traits
        )
        self._ceilings_between = np.where(
            is_between[:, :, None], self._ceilings, 0
        ).max(axis=1)

    @classmethod
    def fit(
        cls,
        training_data: Iterable[tuple[Lattice, Sequence[Segment]]],
        num_labels: int,
        epochs: int = 3,
        min_steps: int = 100,
        learning_rate: float = 0.5,
        min_count: int = 3,
    ) -> "SemiCrf":
        """Maximise the likelihood of the gold entities with AdaGrad, one lattice per step in a seeded random order.

        Features that occur on fewer than ``min_count`` tokens or spans are dropped.
        """
        examples = [
            _TrainingExample(lattice, gold_segments)
            for lattice, gold_segments in training_data
            if lattice.may_open.any()
        ]

        def find_frequent_features(groups: slice) -> np.ndarray:
            flattened = [
                group.ravel()
                for example in examples
                for group in example.features[groups]
            ]
            features, counts = np.unique(
                np.concatenate([np.zeros(0, np.int64), *flattened]), return_counts=True
            )
            return features[counts >= min_count]

        span_features = find_frequent_features(slice(3, 4))
        feature_index = pd.Index(
            np.union1d(find_frequent_features(slice(3)), span_features)
        )
        for example in examples:
            example.number(feature_index)

        weights, transitions = np.zeros(
            (len(feature_index) + 1, num_labels - 1)
        ), np.zeros((num_labels, num_labels))
        weight_sq_grads = np.full_like(weights, 0.1)
        transition_sq_grads = np.full_like(transitions, 0.1)
        rng = random.Random(0)
        for _ in range(max(epochs, -(-min_steps // max(len(examples), 1)))):
            for example in rng.sample(examples, len(examples)):
                weight_grads, transition_grads = example.gradients(weights, transitions)
                weight_grads = weight_grads.clip(-2, 2)
                weight_sq_grads[example.rows] += weight_grads**2
                transition_sq_grads += transition_grads**2
                weights[example.rows] += (
                    learning_rate
                    * weight_grads
                    / np.sqrt(weight_sq_grads[example.rows])
                )
                transitions += (
                    learning_rate * transition_grads / np.sqrt(transition_sq_grads)
                )
        weights, transitions = (
            np.round(params / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            for params in (weights[:-1], transitions)
        )
        keep_mask = np.abs(weights).max(axis=1, initial=0) > 0.02
        return cls(
            feature_index[keep_mask].to_numpy(),
            feature_index[keep_mask].isin(span_features),
            weights[keep_mask],
            transitions,
        )

    def _weighed(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((features.shape[1], self.weights.shape[1]), np.float32)
        for template in features:
            scores += self.weights.take(self.features.get_indexer(template), axis=0)
        return scores

    def promising(self, lattice: Lattice) -> list[tuple[Segment, float]]:
        """Return every entity that could be part of an optimal segmentation, with its score, ordered by start."""
        start_scores, end_scores = _span_boundary_scores(
            *map(self._weighed, (lattice.opening, lattice.closing, lattice.joining))
        )
        end_scores[~lattice.may_close] = -np.inf
        window_traits = _sliding_window_reduce(
            np.bitwise_or, lattice.traits, lattice.max_length
        )
        max_gains = self._ceilings_between.take(
            lattice.traits.astype(int) << TRAIT_BITS | window_traits, axis=0
        )
        upper_bounds = (
            start_scores
            + _sliding_window_reduce(np.maximum, end_scores, lattice.max_length)
            + max_gains
        )
        starts = np.flatnonzero((upper_bounds > 0).any(axis=1) & lattice.may_open)
        candidates = []

        for offset in range(0, len(starts), _SPAN_STARTS_PER_BATCH):
            spans = lattice.spans(starts[offset : offset + _SPAN_STARTS_PER_BATCH])
            scores = start_scores.take(spans.starts, axis=0) + end_scores.take(
                spans.stops - 1, axis=0
            )
            keep_mask = (scores + self._ceilings.take(spans.traits, axis=0) > 0).any(
                axis=1
            )
            spans = spans.where(keep_mask)
            scores = scores[keep_mask] + self._weighed(lattice.whole_features(spans))
            rows, labels = np.nonzero(scores + self._best_steps > 0)
            segments = map(
                Segment,
                spans.starts[rows].tolist(),
                spans.stops[rows].tolist(),
                (labels + 1).tolist(),
            )
            candidates += zip(segments, scores[rows, labels].tolist())
        return candidates

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities in each sequence's Viterbi segmentation, which optimises boundaries and labels jointly."""
        sequence_starts = set(lattice.bounds.tolist())
        transitions = self.steps.tolist()
        # A path is (total score, last entity, previous path). ``paths_by_stop`` holds the best one per stop and label.
        best_path = (0.0, None, None)
        paths_by_stop = defaultdict(dict)
        for segment, score in [
            *self.promising(lattice),
            (Segment(len(lattice.traits) + 1, 0, 0), 0),
        ]:
            for stop in sorted(stop for stop in paths_by_stop if stop < segment.start):
                best_path = max(
                    best_path,
                    *paths_by_stop.pop(stop).values(),
                    key=lambda path: path[0],
                )
            prev_score, prev_path = best_path[0], best_path
            for label, path in paths_by_stop.get(segment.start, {}).items():
                path_score = path[0] + (
                    0
                    if segment.start in sequence_starts
                    else transitions[label][segment.label]
                )
                prev_score, prev_path = (
                    (path_score, path)
                    if path_score > prev_score
                    else (prev_score, prev_path)
                )
            existing_path = paths_by_stop[segment.stop].get(segment.label)
            if not existing_path or prev_score + score > existing_path[0]:
                paths_by_stop[segment.stop][segment.label] = (
                    prev_score + score,
                    segment,
                    prev_path,
                )

        entities = []
        while best_path[1]:
            _, entity, best_path = best_path
            entities.append(entity)
        return entities[::-1]
