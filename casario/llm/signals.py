"""Count-based text quality signals. A word is a run of characters other than ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from casario.llm import arrays
from casario.llm.frames import sanitize_text

REPEAT_WINDOW = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"[.!?:;…。！？؟।][\pP]*$"

# Signals that count the words matching a regex.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_capital_words": r"^[^\p{Ll}]*\p{Lu}\p{Lu}[^\p{Ll}]*$",
    "n_short_words": r"^\pL{1,3}$",
    "n_noisy_words": r"[!?#*$%&|<>~^=+_@]{2}",
}

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_closed_lines",
    "n_distinct_words",
    "n_stutters",
    *_WORD_PATTERNS,
)


def _count_lines_and_duplicates(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_window_mask(
    text_word_keys: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    positions, hashes = arrays.window_hashes(
        arrays.mix64(text_word_keys), text_indices, REPEAT_WINDOW
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = positions[
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _compute_batch_signals(texts: pa.Array) -> pa.Array:
    data, byte_offsets = arrays.to_utf8_buffers(texts)
    words = arrays.split_words(data, byte_offsets)
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string())
    codes = encoded.indices.to_numpy()
    text_indices = arrays.offsets_to_parent_indices(words.bounds)
    text_word_keys = text_indices << 32 | codes

    def expand_to_words(dictionary_values: pa.Array) -> np.ndarray:
        return dictionary_values.to_numpy(zero_copy_only=False)[codes]

    ends_line = np.zeros(len(codes) + 1, bool)
    ends_line[np.searchsorted(words.starts, np.flatnonzero(data == 0x0A))] = ends_line[
        words.bounds
    ] = True
    word_signals = {
        "word_chars": expand_to_words(pc.utf8_length(distinct_words)),
        "n_symbols": expand_to_words(
            pc.count_substring_regex(distinct_words, _SYMBOL_PATTERN)
        ),
        "n_repeat_words": _repeated_window_mask(text_word_keys, text_indices),
        "n_closed_lines": ends_line[1:]
        & expand_to_words(
            pc.match_substring_regex(distinct_words, _SENTENCE_END_PATTERN)
        ),
        "n_distinct_words": np.diff(np.sort(text_word_keys), prepend=-1) != 0,
        "n_stutters": np.diff(text_word_keys, prepend=-1) == 0,
        **{
            name: expand_to_words(pc.match_substring_regex(distinct_words, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    counts = {
        name: arrays.segment_sums(values, words.bounds)
        for name, values in word_signals.items()
    }
    line_counts = np.array(
        [
            _count_lines_and_duplicates(data[start:stop].tobytes())
            for start, stop in pairwise(byte_offsets)
        ]
    )
    counts |= {
        "n_words": np.diff(words.bounds),
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
    }
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def text_signals(text: str | Column) -> Column:
    """Return a struct column of the ``SIGNALS`` computed over the full text. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, of which ``n_dup_lines`` duplicate an earlier line and ``n_closed_lines`` end in terminal
    punctuation. ``n_repeat_words`` counts words inside a repeated 5-gram, and ``n_stutters`` counts words equal to the
    previous word. The remaining signals count words that contain a letter, are all caps, consist of up to three
    letters, or contain two consecutive symbols.
    """

    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_signals(texts[chunk])
                for chunk in arrays.slice_texts(texts)
            ]
        )

    fields = ", ".join(f"{name}: long" for name in SIGNALS)
    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and evaluates it twice per text.
    return arrow_udf(compute_signals, f"struct<{fields}>").asNondeterministic()(
        sanitize_text(text)
    )
