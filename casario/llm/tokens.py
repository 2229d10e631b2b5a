"""Batch tokenization with a ``tokenizers`` JSON file, encoding each distinct word in a batch only once."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casario.llm import arrays
from casario.llm.merges import MergeTable

# Latin, Greek or Cyrillic letters with an optional leading space. A byte-level pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+$"
_WORDS_PER_CALL = 2_000

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the token ids of a word, including leading whitespace, depend only on its bytes and the merges."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    ]
    unsupported_options += [
        pre_tokenizer.get("add_prefix_space"),
        config.get("normalizer"),
    ]
    for token in config.get("added_tokens") or ():
        unsupported_options += [
            token["rstrip"],
            token["single_word"],
            re.search(r"[\s.,]|^\w+$", token["content"]),
        ]
    return is_byte_level and model.get("type") == "BPE" and not any(unsupported_options)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark bytes that must end a token: a visible character before a space or newline, or a-z before a period or comma."""
    is_visible = (data > 0x20) & (data < 0x80)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] == 0xE0) | ((data[:-2] >= 0xE4) & (data[:-2] <= 0xEF))
    current_byte, next_byte = data[:-1], data[1:]
    before_punctuation = (
        (current_byte >= ord("a"))
        & (current_byte <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    return before_punctuation | (
        is_visible[:-1] & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    )


class BatchTokenizer:
    """Produces the same ids as the tokenizer in ``tokenizer_json``, without added special tokens, padding or truncation.

    For byte-level BPE, words of plain letters go through vectorised merge rounds, and only the remaining distinct words
    are passed to the ``tokenizers`` library. Any other tokenizer type falls back to the library entirely.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_padding()
        self._library.no_truncation()
        config = json.loads(tokenizer_json)
        self._table = None
        if _is_plain_byte_bpe(config):
            vocab = config["model"]["vocab"]
            remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
            self._byte_ids = np.array(
                [
                    vocab[
                        chr(256 + remapped_bytes.index(n) if n in remapped_bytes else n)
                    ]
                    for n in range(256)
                ]
            )
            merges = (
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in config["model"]["merges"]
            )
            self._table = MergeTable(
                {
                    (vocab[a], vocab[b]): (rank, vocab[a + b])
                    for rank, (a, b) in enumerate(merges)
                }
            )

    def _by_merging(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.to_utf8_buffers(words)
        ids, offsets = self._table.apply(self._byte_ids[data], offsets)
        return arrays.to_binary_array(ids.astype("<u4"), offsets)

    def _by_library(self, words: pa.Array) -> pa.Array:
        encoding = self._library.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return arrays.to_binary_array(
            np.array(encoding.ids, "<u4"),
            np.searchsorted(encoding.word_ids, range(len(words) + 1)),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null texts into a ragged array: flat little-endian uint32 token ids and per-text offsets."""
        if self._table is None:
            id_lists = [
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain(*id_lists), "<u4"), arrays.lengths_to_offsets(
                [len(ids) for ids in id_lists]
            )
        data, offsets = arrays.to_utf8_buffers(texts)
        words = arrays.split_at(data, offsets, _find_word_boundaries(data))
        encoded = words.values.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())

        is_plain = pc.match_substring_regex(
            distinct_words, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_words = distinct_words.filter(is_plain)
        fallback_words = distinct_words.filter(~is_plain)
        fallback_chunks = (
            fallback_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(fallback_words), _WORDS_PER_CALL)
        )
        ids_per_word = pa.concat_arrays(
            [self._by_merging(plain_words), *map(self._by_library, fallback_chunks)]
        )
        word_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        id_bytes, byte_offsets = arrays.to_utf8_buffers(
            ids_per_word.take(word_indices[encoded.indices.to_numpy()])
        )
        return id_bytes.view("<u4"), byte_offsets[words.bounds] // 4
