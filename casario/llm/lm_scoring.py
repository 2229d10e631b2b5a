"""Score texts by the cross-entropy difference between a target and a background language model.

A lower difference means a text resembles the target rather than just being predictable (Moore and Lewis, 2010). Both
are bigram models that share a vocabulary built from the two corpora and use the same smoothing towards a unigram prior.

Scoring a text with a model trained on it would leak training data, so texts are split by hash into two folds (the
``half`` column). Every text is counted, and each is scored with the vocabulary and counts of the other fold. Duplicate
texts land in the same fold.

All counts stay in a ``DistributedCounter``, so no single machine holds the vocabulary. Each batch of texts emits every
distinct word and bigram once, so even the most frequent ones do not become hot keys. Words are shuffled as 62-bit hashes
and resolved to compact vocabulary ids, and a bigram key is built from two ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from casario.llm import arrays
from casario.llm.exchange import choose_bucket_count, repartition_and_group
from casario.llm.frames import build_keyed_schema, materialize, sanitize_text
from casario.llm.tally import (
    MESSAGE_SCHEMA,
    DistributedCounter,
    decompress_keys,
    decode_replies,
    restored,
    compress_matrix,
    compress_keys,
)

BATCHES_PER_BUCKET = 6

_HASH_BITS = 62
# Reserved ids for the start/end-of-text token (whose id is also its hash) and for out-of-vocabulary words.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_TARGET, _BACKGROUND = 0, 1
_MODEL_FLAG_COLUMNS = "in_target", "in_background"


class _Vocabulary(NamedTuple):
    """Vocabulary statistics shared with every task.

    :param id_limit: exclusive upper bound on vocabulary ids.
    :param tokens: vocabulary size per fold, including the boundary and unknown tokens.
    :param totals: total token count by fold and model.
    :param unknown: out-of-vocabulary token count by fold and model.
    """

    min_count: int
    id_limit: int
    tokens: np.ndarray
    totals: np.ndarray
    unknown: np.ndarray

    @property
    def bigram_bits(self) -> int:
        return min(2 * self.id_limit.bit_length(), _HASH_BITS)


@dataclass(frozen=True)
class PairedModels:
    """Materialized counts of ``words`` and ``bigrams``. Each key has four counts: target and background per fold."""

    words: DataFrame
    bigrams: DataFrame | None
    buckets: int
    vocabulary: _Vocabulary

    @property
    def tokens(self) -> np.ndarray:
        """Vocabulary size per fold, including the boundary and unknown tokens."""
        return self.vocabulary.tokens


class _EncodedCorpus(NamedTuple):
    """A tokenized corpus, materialized as one row per batch of texts, with a bucket count chosen for its size.

    Each row holds the batch id (``sender``), per-text metadata (``texts``), the sorted hashes of its distinct ``words``,
    and all tokens as indices into those hashes (``ids``). Every text that has words ends with the boundary token.
    """

    batches: DataFrame
    buckets: int

    def with_replies(self, replies: DataFrame):
        grouped_batches = repartition_and_group(
            self.batches.select("sender", "texts", "ids"), self.buckets, "sender"
        )
        return grouped_batches.cogroup(
            repartition_and_group(replies, self.buckets, "sender")
        )


def _texts(
    docs: DataFrame, doc_id: Column, text_column: str, *model_flags: Column | bool
) -> DataFrame:
    flags = (
        coalesce(lit(flag), lit(False)).alias(name)
        for name, flag in zip(_MODEL_FLAG_COLUMNS, model_flags)
    )
    fold = pmod(xxhash64(sanitize_text(text_column)), lit(2))
    return docs.select(
        doc_id.alias("doc_id"),
        fold.alias("half"),
        *flags,
        sanitize_text(text_column).alias("text"),
    )


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.to_utf8_buffers(batch["text"])
        words = arrays.split_words(data, offsets)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.bounds)
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = (
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct_words),
                np.uint64,
                len(distinct_words),
            )
            >> 64 - _HASH_BITS
        )
        hashes, hash_indices = np.unique(
            np.append(hashes.view(np.int64), _BOUNDARY), return_inverse=True
        )
        ids = np.insert(
            hash_indices[encoded.indices.to_numpy()],
            words.bounds[1:][word_counts > 0],
            _BOUNDARY,
        )
        texts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(word_counts + (word_counts > 0))
        )
        yield pa.record_batch(
            {
                "texts": arrays.to_list_array(texts.to_struct_array(), [0, len(batch)]),
                "words": [compress_keys(hashes)],
                "ids": [compress_matrix(ids[None])],
                "size": [len(data)],
            }
        )


def _encode_corpus(texts: DataFrame) -> _EncodedCorpus:
    metadata_field = StructField(
        "texts", ArrayType(texts.drop("text").schema.add("n_tokens", "long"))
    )
    schema = StructType(
        [metadata_field, *StructType.fromDDL("words binary, ids binary, size long")]
    )
    batches = materialize(
        texts.mapInArrow(_encode_batches, schema).withColumn(
            "sender", monotonically_increasing_id()
        )
    )
    total_bytes, n_batches = batches.agg(F.sum("size"), count("*")).first()
    bucket_bytes = BATCHES_PER_BUCKET * arrays.BATCH_BYTES
    return _EncodedCorpus(
        batches,
        choose_bucket_count(
            texts.sparkSession,
            min(total_bytes or 0, n_batches * bucket_bytes),
            bucket_bytes,
        ),
    )


def _repeat_per_token(texts: pa.StructArray, field_name: str) -> np.ndarray:
    return (
        texts.field(field_name)
        .to_numpy(zero_copy_only=False)
        .repeat(texts.field("n_tokens").to_numpy())
    )


def _count_keys(
    texts: pa.StructArray, key_indices: np.ndarray, n_keys: int
) -> np.ndarray:
    """Count keys by fold and model, given each token's key index, and return a ``(4, n_keys)`` matrix.

    A text only contributes to the models it is flagged for.
    """
    bins = _repeat_per_token(texts, "half") * n_keys + key_indices
    by_model = [
        np.bincount(bins[_repeat_per_token(texts, name)], minlength=2 * n_keys).reshape(
            2, n_keys
        )
        for name in _MODEL_FLAG_COLUMNS
    ]
    return np.stack(by_model, axis=1).reshape(4, n_keys)


def _is_in_vocabulary(counts: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask, indexed by fold and word, of the words in each fold's vocabulary."""
    return counts[0::2] + counts[1::2] >= min_count


def _build_word_messages(
    encoded: _EncodedCorpus, counter: DistributedCounter, is_counting: bool
) -> DataFrame:
    pack = counter.packer()

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            words = decompress_keys(row["words"])
            counts = np.zeros((4, len(words)), np.int64)
            if is_counting:
                counts = _count_keys(
                    row["texts"].values, restored(row["ids"])[0], len(words)
                )
            yield pack(row["sender"].as_py(), words, counts)

    return (
        encoded.batches if is_counting else encoded.batches.select("sender", "words")
    ).mapInArrow(build_messages, MESSAGE_SCHEMA)


def _fit_unigram_models(encoded: _EncodedCorpus, min_count: int) -> PairedModels:
    if min_count < 1:
        raise ValueError("min_count must be at least 1")

    def summarize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            counts = restored(row["counts"])
            is_word = decompress_keys(row["keys"]) != _BOUNDARY
            in_vocabulary = _is_in_vocabulary(counts, min_count)
            stats = (
                in_vocabulary & is_word,
                counts,
                counts * (~in_vocabulary & is_word).repeat(2, axis=0),
            )
            yield pa.record_batch(
                {
                    "ids": [in_vocabulary.any(axis=0).sum()],
                    "sums": [np.vstack(stats).sum(axis=1)],
                }
            )

    counter = DistributedCounter(_HASH_BITS, encoded.buckets)
    word_counts = materialize(
        counter.totals(_build_word_messages(encoded, counter, is_counting=True))
    )
    aggregations = F.max("ids"), *(F.sum(col("sums")[i]) for i in range(10))
    bucket_stats = word_counts.mapInArrow(
        summarize_buckets, "ids long, sums array<long>"
    )
    max_ids_per_bucket, *sums = (
        value or 0 for value in bucket_stats.agg(*aggregations).first()
    )
    id_limit = (_FIRST_WORD + max_ids_per_bucket * encoded.buckets) | 1
    vocabulary = _Vocabulary(
        min_count,
        id_limit,
        np.array(sums[:2]) + _FIRST_WORD,
        *np.reshape(sums[2:], (2, 2, 2)),
    )
    return PairedModels(word_counts, None, encoded.buckets, vocabulary)


def _create_tally(
    key_bits: int, encoded: _EncodedCorpus, models: PairedModels
) -> DistributedCounter:
    return DistributedCounter(
        key_bits, models.buckets, copies=-(-encoded.buckets // models.buckets)
    )


def _lookup_words(encoded: _EncodedCorpus, models: PairedModels) -> DataFrame:
    """Look up the words of each batch and materialize the replies.

    For each word, a reply holds its vocabulary id packed with one membership bit per fold, followed by its counts.
    """
    counter = _create_tally(_HASH_BITS, encoded, models)
    min_count = models.vocabulary.min_count
    n_buckets = models.buckets

    def assign_ids(bucket: int, _: np.ndarray, totals: np.ndarray) -> np.ndarray:
        fold_mask = [1, 2] @ _is_in_vocabulary(totals, min_count)
        ids = _FIRST_WORD + bucket + n_buckets * (np.cumsum(fold_mask > 0) - 1)
        return np.vstack([(fold_mask > 0) * ids << 2 | fold_mask, totals])

    return materialize(
        counter.replies(
            _build_word_messages(encoded, counter, is_counting=False),
            models.words,
            assign_ids,
        )
    )


class _BatchBigrams:
    """The distinct bigram ``keys`` of a batch.

    ``own`` and ``other`` hold each token's index into ``keys`` under the vocabulary of its own and the other fold.
    """

    def __init__(
        self, batch: pa.Table, word_replies: pa.Table, vocabulary: _Vocabulary
    ):
        self.texts, [self.ids] = batch["texts"][0].values, restored(batch["ids"][0])
        self._replies, self.halves = decode_replies(word_replies), _repeat_per_token(
            self.texts, "half"
        )
        self._replies[0, _BOUNDARY] = _BOUNDARY << 2 | 3
        self._known = self._replies[0] & [[1], [2]] > 0
        self._unknown = vocabulary.unknown

        tokens = np.where(self._known, self._replies[0] >> 2, _UNKNOWN)[
            [self.halves, 1 - self.halves], self.ids
        ]
        pairs = np.roll(tokens, 1, axis=1) * vocabulary.id_limit + tokens
        bits = vocabulary.bigram_bits
        # Fibonacci hashing: an odd multiplier derived from the golden ratio spreads pairs evenly and keeps them distinct.
        hashed_pairs = pairs * (0x9E3779B97F4A7C15 >> 64 - bits | 1) & (1 << bits) - 1
        self.keys, key_indices = np.unique(hashed_pairs.ravel(), return_inverse=True)
        self.own, self.other = np.split(key_indices, 2)

    def unigrams(self, model: int) -> np.ndarray:
        """Return the model's unigram counts by fold and word. Out-of-vocabulary words get the total unknown count."""
        return np.where(
            self._known, self._replies[1 + model :: 2], self._unknown[:, model, None]
        )


def _build_bigram_messages(
    encoded: _EncodedCorpus, word_replies: DataFrame, models: PairedModels
) -> tuple[DistributedCounter, DataFrame]:
    """Return a bigram counter and the messages that each batch sends to it.

    Bigrams are counted under the vocabulary of their own fold. Their keys under the other fold's vocabulary are also
    included, so that they can be looked up for scoring.
    """
    vocabulary = models.vocabulary
    counter = _create_tally(vocabulary.bigram_bits, encoded, models)
    pack = counter.packer()

    def build_messages(batch: pa.Table, replies: pa.Table) -> pa.Table:
        bigrams = _BatchBigrams(batch, replies, vocabulary)
        return pa.table(
            pack(
                batch["sender"][0].as_py(),
                bigrams.keys,
                _count_keys(bigrams.texts, bigrams.own, len(bigrams.keys)),
            )
        )

    id_replies = word_replies.withColumn("values", F.slice("values", 1, 1))
    return counter, encoded.with_replies(id_replies).applyInArrow(
        build_messages, MESSAGE_SCHEMA
    )


def _score_encoded_corpus(
    encoded: _EncodedCorpus, models: PairedModels, smoothing: float
) -> DataFrame:
    vocabulary = models.vocabulary
    prior_totals = vocabulary.totals + vocabulary.tokens[:, None]

    def score_batch(batch: pa.Table, replies: pa.Table) -> pa.Table:
        bigrams = _BatchBigrams(batch, replies.filter(replies["is_word"]), vocabulary)
        bigram_counts = (
            decode_replies(replies.filter(pc.invert(replies["is_word"])))
            if len(bigrams.keys)
            else np.zeros((4, 0))
        )
        other_fold = 1 - bigrams.halves
        lengths = bigrams.texts.field("n_tokens").to_numpy()

        def compute_cross_entropy(model: int) -> pa.Array:
            unigram_counts = bigrams.unigrams(model)
            prior = (unigram_counts[other_fold, bigrams.ids] + 1) / prior_totals[
                other_fold, model
            ]
            context_counts = unigram_counts[other_fold, np.roll(bigrams.ids, 1)]
            bits = -np.log2(
                (
                    bigram_counts[2 * other_fold + model, bigrams.other]
                    + smoothing * prior
                )
                / (context_counts + smoothing)
            )
            total_bits = arrays.segment_sums(
                bits, arrays.lengths_to_offsets(lengths), float
            )
            return pa.array(total_bits / np.maximum(lengths, 1), mask=lengths == 0)

        scores = [
            bigrams.texts.field("doc_id"),
            lengths,
            compute_cross_entropy(_TARGET),
            compute_cross_entropy(_BACKGROUND),
        ]
        is_target_only = pc.and_not(*map(bigrams.texts.field, _MODEL_FLAG_COLUMNS))
        return pa.table(scores, schema.names).filter(pc.invert(is_target_only))

    scores_ddl = "n_tokens long, target_bits double, background_bits double"
    schema = build_keyed_schema(
        encoded.batches.select(inline("texts")), "doc_id", scores_ddl
    )
    word_replies = _lookup_words(encoded, models)
    counter, messages = _build_bigram_messages(encoded, word_replies, models)
    bigram_replies = materialize(counter.replies(messages, models.bigrams))
    replies = word_replies.withColumn("is_word", lit(True)).union(
        bigram_replies.withColumn("is_word", lit(False))
    )
    scored = encoded.with_replies(replies).applyInArrow(score_batch, schema)
    return scored.withColumn("difference", col("target_bits") - col("background_bits"))


def fit_models(
    target: DataFrame,
    background: DataFrame,
    text_column: str = "text",
    min_count: int = 2,
) -> PairedModels:
    """Fit the target and background bigram models without pruning. Words are split on ASCII whitespace.

    A fold's vocabulary contains every word that occurs at least ``min_count`` times across its target and background
    texts. The vocabulary is held out like the counts, because a word seen only in the scored text would bias the score
    towards the model with less training data.

    Null and empty texts contribute nothing, long texts are never truncated, duplicate rows are counted every time, and
    an empty corpus produces a uniform model.
    """
    target_texts = _texts(target, lit(0), text_column, True, False)
    encoded = _encode_corpus(
        target_texts.union(_texts(background, lit(0), text_column, False, True))
    )
    models = _fit_unigram_models(encoded, min_count)
    counter, messages = _build_bigram_messages(
        encoded, _lookup_words(encoded, models), models
    )
    return replace(models, bigrams=materialize(counter.totals(messages)))


def score_texts(
    docs: DataFrame,
    models: PairedModels,
    id_column: str = "doc_id",
    text_column: str = "text",
    smoothing: float = 1_000.0,
) -> DataFrame:
    """Score texts and return one ``(doc_id, n_tokens, target_bits, background_bits, difference)`` row per input row.

    Scores are in bits per token. The tokens are all the words of a text, without truncation, plus an end-of-text token.
    ``smoothing`` is the weight of the unigram prior in each context, expressed as a pseudocount of tokens.

    Null texts and texts without words have zero tokens and null scores. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    return _score_encoded_corpus(
        _encode_corpus(_texts(docs, col(id_column), text_column, False, False)),
        models,
        smoothing,
    )


def score_corpus(
    docs: DataFrame,
    target: DataFrame | Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_count: int = 2,
    smoothing: float = 1_000.0,
) -> DataFrame:
    """Fit the models and score ``docs``, reading each text once and without storing the bigram totals.

    Equivalent to ``score_texts(docs, fit_models(target, docs))``. If the target is a subset of ``docs``, pass it as a
    boolean column; null is treated as false.
    """
    if isinstance(target, Column):
        texts = _texts(docs, col(id_column), text_column, target, True)
    else:
        target_texts = _texts(target, lit(None), text_column, True, False)
        texts = _texts(docs, col(id_column), text_column, False, True).union(
            target_texts
        )
    encoded = _encode_corpus(texts)
    return _score_encoded_corpus(
        encoded, _fit_unigram_models(encoded, min_count), smoothing
    )
