"""Tokenize a batch of texts and extract span features for PII tagging.

A token is a run of alphanumerics, or any other single non-whitespace character. Its *kind* distinguishes numbers, words
by casing, mixed alphanumerics and punctuation, and its *shape* adds its length. Its *context words* are the two nearest
preceding words.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np

from casario.llm import arrays
from casario.llm.semi_crf import Lattice

MAX_TOKENS = 16

# Bit flags for the character classes present in a token.
_DIGIT, _LOWER, _UPPER, _NOT_HEX, _LATER_UPPER, _SPACE = (1 << bit for bit in range(6))
# Token kinds. Each ASCII punctuation character gets its own code after these; all non-ASCII symbols share one.
(
    _NONE,
    _NUMBER,
    _WORD,
    _NAME,
    _CAPITALS,
    _MIXED_CASE,
    _HEX,
    _CODE,
    _MIXTURE,
    _AT,
    _DOT,
    _FIRST_SIGN,
) = range(12)
# Type of whitespace between a token and the previous one.
_NO_GAP, _ONE_SPACE, _BREAK = range(3)

_CONTEXT_WINDOW = 4
_SENTENCE_PUNCTUATION = ".,;:!?'\"-|"
_COUNTED_PUNCTUATION = ".-:/@_+(,"

# Odd base for polynomial hashing, and its modular inverse, which normalizes a span's hash to position 0.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_HASH_BASES = _HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64)


def _classify_token(flags: int) -> int:
    if flags & _DIGIT and flags & (_LOWER | _UPPER):
        return _HEX if not flags & _NOT_HEX else _MIXTURE if flags & _LOWER else _CODE
    if flags & _LATER_UPPER:
        return _MIXED_CASE if flags & _LOWER else _CAPITALS
    return (
        _NUMBER
        if flags & _DIGIT
        else _NAME if flags & _UPPER else _WORD if flags else _NONE
    )


def _punctuation_codes(characters: str) -> list[int]:
    return [_FIRST_SIGN + ord(character) for character in characters]


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    characters = np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    is_letter = np.char.isalpha(characters)
    is_hex = np.isin(characters, list("abcdefABCDEF"))
    letter_flags = (
        np.where(np.char.isupper(characters), _UPPER, _LOWER) | _NOT_HEX * ~is_hex
    )
    classes = np.select(
        [is_letter, np.char.isdigit(characters), np.char.isspace(characters)],
        [letter_flags, _DIGIT, _SPACE],
    )
    return classes.astype(np.uint8)[code_points]


def _hash_features(group: int, *templates: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of feature hashes per template, salted by template index and group."""
    salts = arrays.mix64(np.arange(len(templates)) + 100 * group)[:, None]
    rows = (
        reduce(lambda acc, part: (acc + part) * _HASH_MULTIPLIER, parts, salt)
        for salt, parts in zip(salts, templates)
    )
    return np.stack(list(rows))


class Tokens:
    """A tokenized batch of texts.

    ``starts`` and ``ends`` are code point offsets within each token's text. ``bounds`` delimits each text's tokens.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            "".join(f"{text}\n" for text in texts).encode("utf-32-le", "surrogatepass"),
            "<u4",
        )
        classes = _classify_characters(code_points)
        is_non_space = classes != _SPACE
        is_alphanumeric = classes & (_DIGIT | _LOWER | _UPPER) > 0
        is_continuation = is_alphanumeric & np.roll(is_alphanumeric, 1)
        starts = np.flatnonzero(is_non_space & ~is_continuation)
        ends = np.flatnonzero(is_non_space & ~np.roll(is_continuation, -1)) + 1
        text_starts = arrays.lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        self.bounds = np.searchsorted(starts, text_starts)
        self._sizes = ends - starts
        self._owners = arrays.offsets_to_parent_indices(self.bounds)
        self.starts, self.ends = (
            starts - text_starts[self._owners],
            ends - text_starts[self._owners],
        )

        is_upper = classes & _UPPER > 0
        classes = classes * is_non_space | np.uint8(_LATER_UPPER) * (
            is_upper & is_continuation
        )
        kinds = np.array([_classify_token(flags) for flags in range(_SPACE)])[
            np.bitwise_or.reduceat(classes, starts)
        ]
        kinds = np.where(
            kinds == _NONE, _FIRST_SIGN + np.minimum(code_points[starts], 128), kinds
        )
        # In Latin-1, Greek and basic Cyrillic, a lowercase letter is 32 code points after its uppercase form.
        lowercased = (code_points + 32 * is_upper)[is_non_space]
        char_positions = arrays.concat_ranges(np.zeros_like(starts), self._sizes)
        multipliers = arrays.mix64(np.arange(64))
        self._words = arrays.segment_sums(
            lowercased * multipliers[char_positions & 63],
            arrays.lengths_to_offsets(self._sizes),
        )
        for word, kind in (("at", _AT), ("dot", _DOT)):
            kinds[
                self._words == np.dot(list(word.encode()), multipliers[: len(word)])
            ] = kind
        self._kinds = kinds
        self._initials = code_points[starts]

        gap_lengths = starts - np.roll(ends, 1)
        is_one_space = (gap_lengths == 1) & (code_points[starts - 1] != ord("\n"))
        self._gaps = np.select(
            [gap_lengths == 0, is_one_space], [_NO_GAP, _ONE_SPACE], _BREAK
        )

    def _beside(self, values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        """Return each token's neighboring value at ``offset``, or ``fill_value`` beyond the boundary of its text."""
        padded = np.pad(values, 2)
        text_indices = np.pad(self._owners, 2, constant_values=-1)
        shifted = slice(2 + offset, 2 + offset + len(values))
        return np.where(
            text_indices[shifted] == self._owners, padded[shifted], fill_value
        )

    def _cues(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.arange(len(is_word))
        prev_word_indices = self._beside(
            np.maximum.accumulate(np.where(is_word, indices, -1)), -1, -1
        )
        in_window = (prev_word_indices >= self.bounds[self._owners]) & (
            indices - prev_word_indices <= _CONTEXT_WINDOW
        )
        prev_word = self._words[prev_word_indices] * in_window
        return prev_word, prev_word[prev_word_indices] * in_window

    def lattice(self) -> Lattice:
        """Build the lattice of candidate spans, which start with an alphanumeric, ``+`` or ``(`` and end with an alphanumeric."""
        kinds = self._kinds
        lengths = self._sizes
        gaps = self._gaps

        def is_kind(*target_kinds: int) -> np.ndarray:
            return np.isin(np.arange(_FIRST_SIGN + 129), target_kinds)[kinds]

        is_number = kinds == _NUMBER
        is_punct = kinds >= _FIRST_SIGN
        is_mixed = is_kind(_HEX, _CODE, _MIXTURE)
        is_word = ~(is_number | is_punct | is_mixed)
        length_buckets = np.where(
            is_word,
            (lengths > 1) + 2 * (lengths >= 20),
            np.frexp(np.minimum(lengths, 64))[1],
        )
        shapes = 32 * kinds + np.where(
            is_number, np.minimum(lengths, 20), length_buckets
        )
        words, (prev_word, prev2_word) = self._words * is_word, self._cues(is_word)
        prev_kind, prev2_kind, next_kind, next2_kind = (
            self._beside(kinds, offset, _NONE) for offset in (-1, -2, 1, 2)
        )
        prev_gap, next_gap, next2_gap = (
            self._beside(gaps, offset, _BREAK) for offset in (-1, 1, 2)
        )

        powers, inverses = (
            np.cumprod(np.full(len(kinds), base, np.uint64)).view(np.int64)
            for base in _HASH_BASES
        )
        summands = [
            is_number * lengths,
            lengths,
            (4 * shapes + gaps) * powers,
            (4 * kinds + gaps) * powers,
        ]
        punct_bit_fields = np.zeros(_FIRST_SIGN + 129, np.int64)
        punct_bit_fields[_punctuation_codes(_COUNTED_PUNCTUATION)] = 32 ** np.arange(
            len(_COUNTED_PUNCTUATION)
        )
        summands += (
            punct_bit_fields[kinds],
            gaps != _NO_GAP,
            is_kind(_AT, *_punctuation_codes("@")),
        )
        prefix_sums = [arrays.lengths_to_offsets(values) for values in summands]

        def compute_span_features(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            (
                n_digits,
                length,
                shape_hash,
                kind_hash,
                punct_counts,
                n_spaces,
                n_at_signs,
            ) = (sums[stops] - sums[starts] for sums in prefix_sums)
            shape_hash = shape_hash * inverses[starts] - gaps[starts]
            kind_hash = kind_hash * inverses[starts] - gaps[starts]
            n_digits = np.minimum(n_digits, 24)
            length = np.frexp(np.minimum(length, 64))[1]
            n_spaces = n_spaces - (gaps[starts] != _NO_GAP)
            boundary_kinds = (kinds[starts], kinds[stops - 1])
            return _hash_features(
                0,
                [shape_hash],
                [kind_hash],
                [n_digits],
                [n_at_signs],
                [length, n_spaces, *boundary_kinds],
                [punct_counts, n_digits, n_spaces],
                [punct_counts, *boundary_kinds],
                [prev_word[starts], length, n_spaces > 0],
                [prev_word[starts], n_digits // 3],
                [
                    prev_kind[starts],
                    next_kind[stops - 1],
                    gaps[starts] == _NO_GAP,
                    next_gap[stops - 1] == _NO_GAP,
                    length,
                ],
            )

        token_flags = (
            is_number,
            is_mixed | is_kind(_MIXED_CASE),
            is_kind(_NAME),
            is_kind(_WORD, _CAPITALS),
        )
        token_flags += (
            is_punct & ~is_kind(*_punctuation_codes(_SENTENCE_PUNCTUATION)),
        )
        start_templates = (
            [shapes],
            [kinds, gaps, prev_kind],
            [gaps, prev_kind, prev_gap, prev2_kind],
            [words],
            [prev_word],
            [prev_word, prev2_word],
        )
        start_templates += [prev_word, kinds, gaps, prev_kind], [
            shapes,
            self._initials * ~is_word,
        ]
        end_templates = (
            [shapes],
            [kinds, next_gap, next_kind],
            [next_gap, next_kind, next2_gap, next2_kind],
            [words],
        )
        return Lattice(
            bounds=self.bounds,
            may_open=~is_punct | is_kind(*_punctuation_codes("+(")),
            may_close=~is_punct,
            opening=_hash_features(1, *start_templates),
            closing=_hash_features(2, *end_templates, [self._beside(words, 1, 0)]),
            joining=_hash_features(
                3,
                [prev_kind, gaps, kinds],
                [self._beside(shapes, -1, _NONE), gaps, shapes],
                [gaps],
            ),
            whole=compute_span_features,
            traits=sum(
                flag.astype(np.uint8) << bit for bit, flag in enumerate(token_flags)
            ),
            max_length=MAX_TOKENS,
        )
