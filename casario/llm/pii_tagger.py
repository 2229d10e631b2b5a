"""Detect PII that strict patterns cannot match, using a semi-Markov conditional random field (CRF).

Every span of up to ``MAX_TOKENS`` tokens, anywhere in a text, is a candidate. It is scored on its overall shape, its
individual tokens, and its left and right context.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from casario.llm import arrays
from casario.llm.pii_features import MAX_TOKENS, Tokens
from casario.llm.pii_patterns import Span
from casario.llm.semi_crf import Lattice, Segment, SemiCrf

# Batch sizes in characters, for inference and for one training step.
_MAX_BATCH_CHARS = 200_000
_CHARS_PER_STEP = 2_500
# Training texts are split into chunks of about this many tokens, never inside an annotated span.
_TOKENS_PER_SEGMENT = 32

LabelledText = tuple[str, Sequence[Span]]


def _slice_by_length(texts: Sequence[str], max_chars: int) -> list[slice]:
    return arrays.slice_by_size(np.array([len(text) + 1 for text in texts]), max_chars)


def _placed(
    tokens: Tokens, lattice: Lattice, text_index: int, annotations: Sequence[Span]
) -> dict[Span, range]:
    """Align a text's annotations to token ranges, skipping any that are not candidates or overlap an aligned one."""
    token_range = range(*tokens.bounds[text_index : text_index + 2])
    token_by_start, token_by_end = (
        dict(zip(offsets[token_range.start : token_range.stop].tolist(), token_range))
        for offsets in (tokens.starts, tokens.ends)
    )
    aligned, prev_stop = {}, 0
    for span in sorted(annotations, key=lambda span: (span.start, -span.end)):
        first = token_by_start.get(span.start, -1)
        last = token_by_end.get(span.end, -1)
        if (
            prev_stop <= first <= last < first + MAX_TOKENS
            and lattice.may_open[first]
            and lattice.may_close[last]
        ):
            aligned[span], prev_stop = range(first, last + 1), last + 1
    return aligned


def _split_lattice(lattice: Lattice, gold_segments: Sequence[Segment]) -> Lattice:
    split_points = np.flatnonzero(
        arrays.concat_ranges(0 * lattice.bounds[1:], np.diff(lattice.bounds))
        % _TOKENS_PER_SEGMENT
        == 0
    )
    interior_tokens = [
        token for start, stop, _ in gold_segments for token in range(start + 1, stop)
    ]
    return lattice._replace(
        bounds=np.union1d(
            lattice.bounds, split_points[~np.isin(split_points, interior_tokens)]
        )
    )


@dataclass(frozen=True)
class Tagger:
    """A fitted semi-Markov CRF and the PII kinds corresponding to its labels, numbered from 1.

    :param skipped: number of training annotations of each kind that the model could not represent.
    """

    kinds: tuple[str, ...]
    field: SemiCrf
    skipped: tuple[tuple[str, int], ...] = ()

    @classmethod
    def fit(cls, examples: Sequence[LabelledText]) -> "Tagger":
        """Train a tagger on texts in which all PII is annotated."""
        kinds = tuple(
            sorted({span.kind for _, annotations in examples for span in annotations})
        )
        skipped = Counter()
        texts = [text for text, _ in examples]

        def iter_training_batches() -> Iterator[tuple[Lattice, list[Segment]]]:
            for batch in _slice_by_length(texts, _CHARS_PER_STEP) if kinds else ():
                tokens, gold_segments = Tokens(texts[batch]), []
                lattice = tokens.lattice()
                for text_index, (_, annotations) in enumerate(examples[batch]):
                    aligned = _placed(tokens, lattice, text_index, annotations)
                    gold_segments += [
                        Segment(indices.start, indices.stop, kinds.index(span.kind) + 1)
                        for span, indices in aligned.items()
                    ]
                    skipped.update(
                        span.kind for span in set(annotations) - aligned.keys()
                    )
                yield _split_lattice(lattice, gold_segments), gold_segments

        return cls(
            kinds,
            SemiCrf.fit(iter_training_batches(), len(kinds) + 1),
            tuple(sorted(skipped.items())),
        )

    def spans(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield the predicted non-overlapping entity spans of each text, in order."""
        for batch in _slice_by_length(texts, _MAX_BATCH_CHARS):
            tokens = Tokens(texts[batch])
            predictions = [[] for _ in texts[batch]]
            text_indices = arrays.offsets_to_parent_indices(tokens.bounds)
            for start, stop, label in self.field.decode(tokens.lattice()):
                span = Span(
                    self.kinds[label - 1],
                    tokens.starts.item(start),
                    tokens.ends.item(stop - 1),
                )
                predictions[text_indices[start]].append(span)
            yield from predictions
