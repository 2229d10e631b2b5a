"""Batched SentencePiece encoding and decoding that matches the library's output exactly.

The library is only used to load the model. Texts are split into words, BPE merges are applied to the distinct words of
a batch in vectorised rounds, and the token ids are gathered back per text. No shuffle is required.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from casario.llm import arrays
from casario.llm.frames import build_keyed_schema, select_texts
from casario.llm.merges import MergeTable

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Sample inputs used to detect model options that this encoder does not support.
_PROBE_TEXTS = [
    "Unbelievably tokenised words,  in 2024",
    "  \tＦｕｌｌ ﬁ é\n",
    " ",
    "\U0001fae0▁\x00",
]


class PieceModel:
    """A SentencePiece BPE model with byte fallback, a leading space (dummy prefix) and no other normalisation.

    Raises ``ValueError`` for any other kind of model. ``path`` is read on the driver.
    """

    def __init__(self, path: str | Path):
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self.size = processor.get_piece_size()
        ids = list(range(self.size))
        self._is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

        texts = [
            piece.replace(_SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        is_normal = ~(self._is_byte | self._is_control | processor.is_unknown(ids))
        vocab = {
            texts[token_id]: token_id for token_id in np.flatnonzero(is_normal).tolist()
        }
        self._letters = np.array(
            [
                (ord(text), token_id)
                for text, token_id in vocab.items()
                if len(text) == 1
            ]
        ).T
        self._opens_word = is_normal & [text.startswith(" ") for text in texts]

        # A pair merges if its concatenation is in the vocabulary, ranked by the merged piece's score.
        ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[
            1
        ].tolist()
        splits = (
            (text[:i], text[i:], token_id)
            for text, token_id in vocab.items()
            for i in range(1, len(text))
        )
        merges = {
            (vocab[a], vocab[b]): (ranks[token_id], token_id)
            for a, b, token_id in splits
            if a in vocab and b in vocab
        }
        self._table = MergeTable(merges)

        surfaces = [
            text.encode() if normal else b"" for text, normal in zip(texts, is_normal)
        ]
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array(
            surfaces + [surface[1:] for surface in surfaces], pa.large_binary()
        )

        has_unsupported_pieces = any(
            " " in text.lstrip(" ") or not vocab.keys() >= set(text) for text in vocab
        )
        matches_reference = self.encode(
            pa.array(_PROBE_TEXTS)
        ).to_pylist() == processor.encode(_PROBE_TEXTS)
        if (
            has_unsupported_pieces
            or any(processor.is_unused(ids))
            or not matches_reference
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves its input as it is"
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = arrays.to_utf8_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        code_point_to_id = np.full(_NUM_CODE_POINTS, -1, np.int32)
        code_point_to_id[self._letters[0]] = self._letters[1]

        # Byte fallback: an out-of-vocabulary character becomes one symbol per byte, and these never merge.
        is_first_byte = (data & 0xC0) != 0x80
        char_ids = code_point_to_id[code_points][np.cumsum(is_first_byte) - 1]
        symbol_starts = np.flatnonzero(is_first_byte | (char_ids < 0))
        symbols = np.where(char_ids < 0, self._byte_ids[data], char_ids)[symbol_starts]
        ids, offsets = self._table.apply(
            symbols, np.searchsorted(symbol_starts, byte_offsets)
        )
        return arrays.to_list_array(ids.astype(np.int32), offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, without BOS or EOS. Texts must not be null."""
        prefixed = [
            text and " " + text.replace(_SPACE_MARKER, " ")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        data, offsets = arrays.to_utf8_buffers(pa.array(prefixed, pa.large_string()))
        words = arrays.split_at(data, offsets, (data[:-1] != 0x20) & (data[1:] == 0x20))
        dict_array = words.values.dictionary_encode()
        return arrays.concat_lists(
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
            words.bounds,
        )

    def _decode_damaged(self, ids: np.ndarray, surfaces: pa.Array) -> str:
        """Decode each run of byte tokens separately, replacing every invalid UTF-8 byte with U+FFFD."""
        runs = groupby(
            zip(self._is_byte[ids], surfaces.to_pylist()), lambda token: token[0]
        )
        text = "".join(
            b"".join(surface for _, surface in run).decode(errors="surrogateescape")
            for _, run in runs
        )
        return _ESCAPED_BYTE.sub("�", text)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Lists must not be null; null or out-of-range ids decode as the unknown piece."""
        ids, offsets = id_lists.flatten().fill_null(
            -1
        ).to_numpy(), arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown)
        is_control = self._is_control[ids]

        # Strip the leading space added during encoding from the first non-control piece of each text.
        non_control_pos = np.append(np.flatnonzero(~is_control), len(ids))
        first_pos = non_control_pos[np.searchsorted(non_control_pos, offsets[:-1])]
        first_pos = first_pos[first_pos < offsets[1:]]
        surface_indices = ids.copy()
        surface_indices[first_pos[self._opens_word[ids[first_pos]]]] += self.size
        surfaces = self._surfaces.take(surface_indices)
        data, byte_offsets = arrays.to_utf8_buffers(surfaces)

        def decode_range(start: int, stop: int) -> str:
            decoded = (
                data[byte_offsets[start] : byte_offsets[stop]]
                .tobytes()
                .decode(errors="replace")
            )
            is_clean = "�" not in decoded and not is_control[start:stop].any()
            return (
                decoded
                if is_clean
                else self._decode_damaged(ids[start:stop], surfaces[start:stop])
            )

        return pa.array(list(map(decode_range, offsets[:-1], offsets[1:])), pa.string())


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize texts, returning ``(doc_id, ids)`` per input row, plus the ``decoded`` text if ``round_trip`` is set.

    Null and empty texts produce no ids and decode to an empty string. Texts are never truncated. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input returns no rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", model.decode(encoded["ids"]))
                if round_trip
                else encoded
            )

    texts = select_texts(docs, id_column, text_column)
    output_fields = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return texts.mapInArrow(
        encode_partition, build_keyed_schema(texts, "doc_id", output_fields)
    )


def decode_ids(
    df: DataFrame, model: PieceModel, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """Return ``(doc_id, decoded)`` per input row. A null list decodes to an empty string; see ``PieceModel.decode``."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_size(
                batch["ids"].value_lengths().to_numpy(), arrays.BATCH_BYTES // 4
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "decoded": model.decode(batch["ids"][chunk]),
                    }
                )

    ids = coalesce(col(ids_column).cast("array<long>"), array())
    id_lists = df.select(col(id_column).alias("doc_id"), ids.alias("ids"))
    return id_lists.mapInArrow(
        decode_partition, build_keyed_schema(id_lists, "doc_id", "decoded string")
    )
