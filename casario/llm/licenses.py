"""Detect license text in documents by patience alignment against templates. Requires no shuffle.

Word comparison ignores ASCII case and punctuation. A text can only meet the coverage threshold if it contains enough of
a template's words, so whole batches are prefiltered on word counts. Each occurrence of a template is then aligned once,
extending from its longest exact match up to the neighboring occurrence on either side. This keeps words unique within
the alignment window when a text repeats a license.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, expr

from casario.llm import arrays
from casario.llm.alignment import Match, best_local_alignment, patience_align
from casario.llm.frames import build_keyed_schema, select_texts
from casario.llm.license_templates import BODY, NOTICE, TEMPLATES, LicenseTemplate

UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Seed length by template kind. Occurrences are located by word n-grams that appear only once in the template.
SEED_WORDS = {BODY: 5, NOTICE: 2}

_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "kind": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _CandidateMatch(NamedTuple):
    """A template match spanning words ``first`` to ``last`` of a text, inclusive.

    ``standing`` is the match priority: 2 for a known license body, 1 for an unknown body, 0 for a notice.
    """

    standing: int
    matched: int
    coverage: float
    template: int
    first: int
    last: int


def _split_normalized_words(texts: pa.Array) -> arrays.WordBatch:
    data, offsets = arrays.to_utf8_buffers(texts)
    normalized = np.frombuffer(
        bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8
    )
    # Treat U+0080 to U+00BF and U+2000 to U+2FFF as separators: they contain spaces, quotes, dashes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        normalized[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            0x20
        )
    return arrays.split_words(normalized, offsets)


def _seeds(words: np.ndarray, kind: str) -> np.ndarray:
    return arrays.window_hashes(words, np.zeros(len(words)), SEED_WORDS[kind])[1]


def _find_phrase(phrase: list[int], words: list[int]) -> range | None:
    starts = (
        start
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )
    return next((range(start, start + len(phrase)) for start in starts), None)


class _EncodedTemplate:
    """A license template encoded as word ids from the scanner's vocabulary."""

    def __init__(
        self,
        index: int,
        template: LicenseTemplate,
        phrases: Sequence[np.ndarray],
        min_coverage: float,
    ):
        words, *required = phrases
        self.number = index
        self.kind = template.kind
        self.words = words.tolist()
        self.needed = math.ceil(min_coverage * len(words) - 1e-9)
        self._uses = np.pad(np.bincount(words), 1)
        self._required = [
            _find_phrase(phrase.tolist(), self.words)
            for phrase in required
            if len(phrase)
        ]
        self.indispensable = (
            np.unique(np.concatenate(required)) if self.kind == NOTICE else []
        )
        seeds, offsets, counts = np.unique(
            _seeds(words, self.kind), return_index=True, return_counts=True
        )
        self._seeds = pd.Index(seeds[counts == 1])
        self._offsets = offsets[counts == 1]
        if not len(self._seeds) or None in self._required:
            raise ValueError(
                f"A template of {template.license} is too short, or lacks a phrase that it requires"
            )

    def _has_required(self, matches: Sequence[Match]) -> bool:
        """Return whether every required phrase aligns contiguously with its first occurrence in the template."""
        shifts = {
            template_pos: text_pos - template_pos for text_pos, template_pos in matches
        }
        return all(
            span[0] in shifts and len({shifts.get(pos) for pos in span}) == 1
            for span in self._required
        )

    def _verbatim_stretches(
        self, seeds: np.ndarray, n_words: int
    ) -> Iterator[list[int]]:
        """Return the exact matches as ``[text_pos, template_pos, start, stop]``, longest first.

        ``start`` and ``stop`` delimit the window of the text in which the match's first seed occurs only once.
        """
        seed_indices = self._seeds.get_indexer(seeds)
        text_pos = np.flatnonzero(seed_indices >= 0)
        template_pos = self._offsets[seed_indices[text_pos]]
        by_seed = np.argsort(template_pos, kind="stable")
        repeats = np.flatnonzero(np.diff(template_pos[by_seed]) == 0)
        earlier = by_seed[repeats]
        later = by_seed[repeats + 1]
        starts = 0 * text_pos
        stops = np.full(len(text_pos), n_words)
        starts[later], stops[earlier] = text_pos[earlier] + 1, text_pos[later]
        run_offsets = arrays.run_offsets(
            text_pos - template_pos, text_pos - np.arange(len(text_pos))
        )
        longest_first = run_offsets[np.argsort(-np.diff(run_offsets), kind="stable")]
        return iter(
            np.stack([text_pos, template_pos, starts, stops], axis=1)[
                longest_first
            ].tolist()
        )

    def reach(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return an upper bound on the aligned occurrences of each distinct word, given its count in a text."""
        return np.minimum(self._uses.take(words + 1, mode="clip"), counts)

    def passages(
        self,
        words: np.ndarray,
        seeds: np.ndarray,
        best_matched: np.ndarray,
        upper_bound: int,
    ) -> Iterator[_CandidateMatch]:
        """Yield the matches in a text that meet the coverage threshold.

        Seed positions that cannot align at least ``best_matched[position]`` words are skipped.
        """
        should_skip = best_matched > upper_bound
        for text_pos, template_pos, start, stop in self._verbatim_stretches(
            seeds, len(words)
        ):
            if should_skip[text_pos]:
                continue
            if self.reach(
                *np.unique(words[start:stop], return_counts=True)
            ).sum() < max(self.needed, best_matched[text_pos]):
                continue
            matches = best_local_alignment(
                patience_align(
                    words[start:stop].tolist(),
                    self.words,
                    (text_pos - start, template_pos),
                )
            )
            first = start + matches[0][0]
            last = start + matches[-1][0]
            should_skip[first : last + 1] = True
            has_required = self._has_required(matches)
            if len(matches) >= self.needed and (has_required or self.kind == BODY):
                priority = 1 + has_required if self.kind == BODY else 0
                yield _CandidateMatch(
                    priority,
                    len(matches),
                    len(matches) / len(self.words),
                    self.number,
                    first,
                    last,
                )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        phrases = [
            [template.text, *template.required.split(";")] for template in templates
        ]
        words = _split_normalized_words(
            pa.array([phrase for group in phrases for phrase in group], pa.string())
        )
        encoded = words.values.dictionary_encode()
        encoded_phrases = iter(
            np.split(encoded.indices.to_numpy().astype(np.int64), words.bounds[1:-1])
        )
        self._vocabulary = encoded.dictionary
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _EncodedTemplate(
                index,
                template,
                [next(encoded_phrases) for _ in phrases[index]],
                min_coverage,
            )
            for index, template in enumerate(templates)
        ]

    def _candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, list[tuple[int, _EncodedTemplate]]]:
        """Map each text index to the templates that pass the prefilter, each with an upper bound on aligned words."""
        vocab_size = len(self._vocabulary)
        candidates = defaultdict(list)
        keys, counts = np.unique(
            (arrays.offsets_to_parent_indices(offsets) * vocab_size + word_ids)[
                word_ids >= 0
            ],
            return_counts=True,
        )
        text_indices, words = np.divmod(keys, vocab_size)
        for template in self._wordings:
            upper_bounds = np.bincount(text_indices, template.reach(words, counts))
            n_required_found = np.bincount(
                text_indices,
                np.isin(np.arange(vocab_size), template.indispensable)[words],
            )
            for text_index in np.flatnonzero(
                (upper_bounds >= template.needed)
                & (n_required_found == len(template.indispensable))
            ).tolist():
                candidates[text_index].append((upper_bounds[text_index], template))
        return candidates

    def _best_passages(
        self, words: np.ndarray, candidates: Sequence[tuple[int, _EncodedTemplate]]
    ) -> list[_CandidateMatch]:
        """Return the best non-overlapping matches in one text, ordered by position.

        A template is skipped wherever a known license body already aligns more words than the template could.
        """
        seeds = {
            kind: _seeds(words, kind)
            for kind in {template.kind for _, template in candidates}
        }
        matches = []
        best_matched = np.zeros(len(words), np.int64)
        for upper_bound, template in sorted(
            candidates, key=lambda candidate: -candidate[0]
        ):
            for match in template.passages(
                words, seeds[template.kind], best_matched, upper_bound
            ):
                matches.append(match)
                if match.standing == 2:
                    covered = best_matched[match.first : match.last + 1]
                    np.maximum(covered, match.matched, out=covered)
        selected = []
        is_covered = np.zeros(len(words), bool)
        for match in sorted(
            matches, key=lambda m: (-m.standing, -m.matched, -m.coverage, *m[3:])
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as ``(license, kind, coverage, start, end)`` tuples, ordered by position."""
        words, (data, byte_offsets) = _split_normalized_words(
            texts
        ), arrays.to_utf8_buffers(texts)
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
        matches = [[] for _ in range(len(texts))]
        for text_index, candidates in self._candidates(word_ids, words.bounds).items():
            word_slice = slice(*words.bounds[text_index : text_index + 2])
            for match in self._best_passages(word_ids[word_slice], candidates):
                first = word_slice.start + match.first
                last = word_slice.start + match.last
                byte_positions = (
                    byte_offsets[text_index],
                    words.starts[first],
                    words.starts[last] + len(words.values[last].as_py()),
                )
                code_points = byte_positions - np.searchsorted(
                    continuation_bytes, byte_positions
                )
                license = (
                    UNKNOWN_LICENSE
                    if match.standing == 1
                    else self._licenses[match.template]
                )
                kind = self._wordings[match.template].kind
                matches[text_index].append(
                    (
                        license,
                        kind,
                        match.coverage,
                        *(code_points[1:] - code_points[0]).tolist(),
                    )
                )
        return matches


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Detect licenses and return one ``(doc_id, license, kind, coverage, matches)`` row per input row.

    ``matches`` is an array of ``(license, kind, coverage, start, end)``, with offsets in code points and ``end``
    exclusive. ``kind`` is ``body`` or ``notice``. ``coverage`` is the fraction of the template's words that are aligned,
    regardless of the gaps between them. A body that is missing a required phrase is treated as a different license and
    reported as ``UNKNOWN_LICENSE``.

    When matches overlap, known bodies take precedence over unknown bodies, and those over notices. Ties are broken by
    more aligned words, then higher coverage, then template order. The top-level ``license``, ``kind`` and ``coverage``
    come from the longest body, or the longest notice if there is no body. The first match wins a tie, and the columns
    are null if there are no matches.

    Null and empty texts have no matches, and long texts are never truncated. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie in (0, 1]")
    scanner = _LicenseScanner(templates, min_coverage)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            matches = pa.array(scanner.scan(batch["text"]), pa.list_(_MATCH_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    texts = select_texts(docs, id_column, text_column)
    matches_ddl = "matches array<struct<license: string, kind: string, coverage: double, start: long, end: long>>"
    ranking_expr = f"transform(matches, m -> struct(m.kind = '{BODY}', m.end - m.start, -m.start, m AS found))"
    best_match = array_max(expr(ranking_expr))["found"]
    scanned = texts.mapInArrow(
        scan_batches, build_keyed_schema(texts, "doc_id", matches_ddl)
    ).withColumn("best", best_match)
    return scanned.select(
        "doc_id", "best.license", "best.kind", "best.coverage", "matches"
    )
