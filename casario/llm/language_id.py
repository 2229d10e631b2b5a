"""Identify the languages of a text and estimate the proportion of each.

A text is modeled as a mixture in which every word is drawn from one language, and a word's likelihood in a language
comes from its byte n-grams. Expectation-maximization (EM) estimates the mixture weights, and a language is selected
only if it improves the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from casario.llm import arrays
from casario.llm.frames import build_keyed_schema, sanitize_text, select_texts

UNDETERMINED = "und"
MAX_ORDER = 4
MAX_PROFILE_BYTES = 256 << 20

# Interpolation weight of the pooled distribution in each language's n-gram probabilities.
_SMOOTHING = 0.01
# Floor on a word's likelihood relative to its best language, since names and loanwords can occur in any language.
_MIN_LIKELIHOOD = 1e-4
# EM stops for a text once an iteration improves its log-likelihood by less than this.
_TOLERANCE = 0.01

_RESULT_SCHEMA = "language string, score double, mixture array<struct<language: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted n-gram profiles for ``languages``, which are sorted by descending number of training texts.

    :param log_priors: the log of each language's fraction of the labeled texts.
    :param evidence: by language and n-gram hash bucket, the log-probability relative to the pooled distribution.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    evidence: np.ndarray


class _NormalizedWords(NamedTuple):
    """A batch's words that contain a letter, encoded as a ``distinct`` vocabulary and a ragged array of ``ids``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def _normalize_words(texts: pa.Array) -> _NormalizedWords:
    """Lowercase words, replace everything but letters and combining marks with spaces, and space-pad both ends."""
    words = arrays.split_words(*arrays.to_utf8_buffers(texts))
    encoded = words.values.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    ids = encoded.indices.to_numpy()
    normalized = pc.ascii_trim(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", " "), " "
    )
    has_letter = pc.match_substring_regex(normalized, r"\pL").to_numpy(
        zero_copy_only=False
    )[ids]
    offsets = arrays.lengths_to_offsets(arrays.segment_sums(has_letter, words.bounds))
    return _NormalizedWords(
        pc.binary_join_element_wise("", normalized, "", " "), ids[has_letter], offsets
    )


def _hash_ngrams(
    data: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each byte, or 0 if it starts before its word."""
    positions = arrays.concat_ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
    )
    ngrams = np.zeros(len(data), np.int64)
    for order in range(MAX_ORDER):
        ngrams = np.roll(ngrams, 1) << 8 | data
        yield (arrays.mix64(ngrams) & (num_buckets - 1)) * (positions >= order)


def _count_ngrams(texts: pa.Array, num_buckets: int) -> np.ndarray:
    words = _normalize_words(texts)
    data, offsets = arrays.to_utf8_buffers(words.distinct)
    weights = (
        np.bincount(words.ids, minlength=len(words.distinct))
        .astype(float)
        .repeat(np.diff(offsets))
    )
    return sum(
        np.bincount(bucket_ids, weights, num_buckets)
        for bucket_ids in _hash_ngrams(data, offsets, num_buckets)
    ).astype(np.int64)


def fit_language_profiles(
    labeled_docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    hash_bits: int = 18,
) -> LanguageProfiles:
    """Fit profiles by counting the n-grams of all labeled texts, hashed into ``2 ** hash_bits`` buckets per language.

    Each task emits its counts once, so a dominant language does not become a hot key. Raises ``ValueError`` before
    counting n-grams if the profiles would exceed ``MAX_PROFILE_BYTES``. Rows with a null language or no letters are
    skipped, duplicate rows are each counted, and empty input gives profiles with no languages.
    """
    num_buckets = 1 << hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in arrays.split_batches(batches):
            for language in batch["language"].unique():
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], language)
                )
                totals[languages.index(language.as_py())] += _count_ngrams(
                    language_texts, num_buckets
                )
        for language_index, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "cell": language_index * num_buckets + nonzero_buckets,
                    "uses": counts[nonzero_buckets],
                }
            )

    texts = labeled_docs.select(
        col(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = MAX_PROFILE_BYTES // (4 * num_buckets)
    doc_counts = (
        texts.groupBy("language")
        .count()
        .orderBy(desc("count"), "language")
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The profiles of more than {max_languages} languages need a lower cell_bits than {hash_bits}"
        )
    languages = tuple(language for language, _ in doc_counts)
    priors = np.array([count for _, count in doc_counts], float)

    ngram_counts = (
        texts.mapInArrow(count_partition, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    frequencies = np.zeros((len(languages), num_buckets), np.float32)
    frequencies.flat[ngram_counts["cell"].to_numpy()] = ngram_counts["uses"].to_numpy()
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    pooled = frequencies.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(
        frequencies, pooled, out=np.ones_like(frequencies), where=pooled > 0
    )
    return LanguageProfiles(
        languages,
        np.log(priors / priors.sum()),
        np.log((1 - _SMOOTHING) * ratios + _SMOOTHING),
    )


def compute_word_likelihoods(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods by language and word, relative to each word's best language, and the word count per text."""
    words = _normalize_words(texts)
    data, offsets = arrays.to_utf8_buffers(words.distinct)
    scores = np.zeros((len(profiles.languages), len(words.distinct)), np.float32)
    for bucket_ids in _hash_ngrams(data, offsets, profiles.evidence.shape[1]):
        for language_scores, log_ratios in zip(scores, profiles.evidence):
            language_scores += arrays.segment_sums(
                log_ratios[bucket_ids], offsets, np.float32
            )
    # Each n-gram order covers the whole word, so average the scores across orders.
    likelihoods = np.maximum(
        np.exp((scores - scores.max(axis=0)) / MAX_ORDER), _MIN_LIKELIHOOD
    )
    return likelihoods.take(words.ids, axis=1), np.diff(words.bounds)


def _fit_mixture_weights(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the EM mixture weights of the ``allowed`` languages, by language and text, and their log-likelihoods."""
    weights = allowed / allowed.sum(axis=0)
    log_likelihoods = np.full(len(lengths), -np.inf)
    active_texts = np.arange(len(lengths))
    while len(active_texts):
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        responsibilities = (
            weights[:, active_texts].astype(np.float32).repeat(lengths, axis=1)
            * likelihoods
        )
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        new_log_likelihoods = np.add.reduceat(np.log(marginals), starts, dtype=float)
        is_improving, log_likelihoods[active_texts] = (
            new_log_likelihoods - log_likelihoods[active_texts] > _TOLERANCE,
            new_log_likelihoods,
        )
        expected_counts = np.add.reduceat(responsibilities, starts, axis=1).astype(
            float
        )
        weights[:, active_texts] = expected_counts / expected_counts.sum(axis=0)
        if not is_improving.all():
            likelihoods = likelihoods.compress(is_improving.repeat(lengths), axis=1)
            active_texts = active_texts[is_improving]
            lengths = lengths[is_improving]
    return weights, log_likelihoods


def infer_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, log_priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture weights by language and text, and the confidence in each top language. Texts must have words.

    Selection starts from a text's best single language and adds the others in order of their weight in the
    unrestricted mixture. That mixture's likelihood is an upper bound for every subset of languages, so the search
    stops immediately for most texts.
    """
    text_indices = np.arange(len(lengths))
    penalties = penalty + np.log(lengths) / 2
    monolingual_scores = np.add.reduceat(
        np.log(likelihoods),
        arrays.lengths_to_offsets(lengths)[:-1],
        axis=1,
        dtype=float,
    )
    log_posteriors = monolingual_scores + log_priors[:, None]
    unrestricted_weights, upper_bounds = _fit_mixture_weights(
        likelihoods, lengths, np.ones_like(monolingual_scores)
    )
    unrestricted_weights[log_posteriors.argmax(axis=0), text_indices] = np.inf
    ranks = np.argsort(np.argsort(-unrestricted_weights, axis=0, kind="stable"), axis=0)

    best_weights = (ranks == 0).astype(float)
    best_scores = monolingual_scores[log_posteriors.argmax(axis=0), text_indices]
    for num_extra in range(1, len(log_priors)):
        can_improve = upper_bounds - num_extra * penalties > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(can_improve.repeat(lengths), axis=1)
        weights, scores = _fit_mixture_weights(
            active_likelihoods, lengths[can_improve], ranks[:, can_improve] <= num_extra
        )
        scores -= num_extra * penalties[can_improve]
        improved = scores > best_scores[can_improve]
        (
            best_weights[:, text_indices[can_improve][improved]],
            best_scores[text_indices[can_improve][improved]],
        ) = (weights[:, improved], scores[improved])

    unselected_log_mass = np.logaddexp.reduce(
        np.where(best_weights > 0, -np.inf, log_posteriors), axis=0
    )
    top_log_posteriors = log_posteriors[best_weights.argmax(axis=0), text_indices]
    return best_weights, np.exp(
        top_log_posteriors - np.logaddexp(top_log_posteriors, unselected_log_mass)
    )


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> list[pa.Array | np.ndarray]:
    weights = np.zeros((len(profiles.languages), len(texts)))
    confidences = np.zeros(len(texts))
    if profiles.languages:
        likelihoods, lengths = compute_word_likelihoods(texts, profiles)
        if (has_words := lengths > 0).any():
            inferred = infer_mixtures(
                likelihoods, lengths[has_words], profiles.log_priors, penalty
            )
            weights[:, has_words], confidences[has_words] = inferred
    language_indices, text_indices = np.nonzero(weights)
    order = np.lexsort(
        [language_indices, -weights[language_indices, text_indices], text_indices]
    )
    labels = pa.array([*profiles.languages, UNDETERMINED])
    offsets = arrays.lengths_to_offsets(np.count_nonzero(weights, axis=0))
    fields = [
        labels.take(language_indices[order]),
        weights[language_indices, text_indices][order],
    ]
    mixtures = arrays.to_list_array(
        pa.StructArray.from_arrays(fields, ["language", "share"]), offsets
    )
    with_fallback = np.vstack([weights, ~weights.any(axis=0)])
    return [
        labels.take(with_fallback.argmax(axis=0)),
        with_fallback.max(axis=0) * confidences,
        mixtures,
    ]


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    id_column: str = "doc_id",
    text_column: str = "text",
    penalty: float = 10.0,
) -> DataFrame:
    """Return ``(doc_id, language, score, mixture)`` per input row, based only on its text and without a shuffle.

    ``mixture`` lists each selected ``language`` and its ``share`` of the words, largest first. Every language after
    the first costs ``penalty`` plus half the log of the word count. ``language`` is the one with the largest share,
    with ties going to the more common language. ``score`` is that share times the probability of that language
    relative to the unselected ones, so it is low for mixed-language and very short texts.

    A text that is null or has no letters gets ``und``, score 0 and an empty mixture, as does every text if the profiles
    contain no languages. Texts are never truncated. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input returns no rows.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))
    # A task holds one value per word and language, so use smaller slices when there are many languages.
    slice_bytes = arrays.BATCH_BYTES * 4 // max(len(profiles.languages), 4)

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                predictions = _identify_batch(
                    batch["text"][row_slice],
                    LanguageProfiles(**broadcast_profiles.value),
                    penalty,
                )
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *predictions], schema.names
                )

    texts = select_texts(docs, id_column, text_column)
    schema = build_keyed_schema(texts, "doc_id", _RESULT_SCHEMA)
    return texts.mapInArrow(identify_partition, schema)
