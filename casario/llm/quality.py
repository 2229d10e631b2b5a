"""Quality filtering by weak supervision.

Rules act as labeling functions that vote on a text's signals or abstain. Their accuracies are estimated from the corpus
itself, and texts are filtered on their posterior probability of being good. A single vote from a rule that often flags
good texts is therefore not enough to reject a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from casario.llm.frames import materialize
from casario.llm.label_model import LabelModel, fit_label_model
from casario.llm.signals import SIGNALS, text_signals


@dataclass(frozen=True)
class Rule:
    """A labeling function of two SQL predicates over ``SIGNALS``. Abstains if neither holds, or below ``min_words``."""

    name: str
    bad: str
    good: str
    min_words: int = 10

    def vote(self) -> Column:
        """Return a column that is 1 for good, -1 for bad and 0 for abstain."""
        label = when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)
        return when(col("n_words") >= self.min_words, label).otherwise(0)


RULES = (
    Rule(
        "repeated_phrases",
        bad="n_repeat_words / n_words > 0.2",
        good="n_repeat_words / n_words < 0.1",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines / n_lines > 0.4",
        good="n_dup_lines = 0 AND n_lines >= 3",
    ),
    Rule(
        "stutter", bad="n_stutters / n_words > 0.25", good="n_stutters / n_words < 0.05"
    ),
    Rule(
        "variety",
        bad="n_distinct_words < 2.2 * sqrt(n_words)",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule("symbols", bad="n_symbols / n_words > 0.1", good="n_symbols / n_words < 0.02"),
    Rule(
        "symbol_runs",
        bad="n_noisy_words / n_words > 0.15",
        good="n_noisy_words / n_words < 0.02",
    ),
    Rule(
        "letters",
        bad="n_letter_words / n_words < 0.7",
        good="n_letter_words / n_words > 0.9",
        min_words=20,
    ),
    Rule(
        "capitals",
        bad="n_capital_words / n_words > 0.4",
        good="n_capital_words / n_words < 0.1",
    ),
    Rule(
        "word_length",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
        good="word_chars / n_words BETWEEN 4 AND 7",
    ),
    Rule(
        "function_words",
        bad="n_short_words / n_words < 0.05",
        good="n_short_words / n_words > 0.15",
        min_words=30,
    ),
    Rule(
        "sentences",
        bad="n_closed_lines / n_lines < 0.25 AND n_lines >= 4",
        good="n_closed_lines / n_lines > 0.9",
    ),
)

# Hard filter: very short or highly repetitive texts are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def _with_signals(docs: DataFrame, passthrough: Column, text_column: str) -> DataFrame:
    text_hash = xxhash64(coalesce(text_column, lit(""))).alias("text_hash")
    signals = docs.select(
        passthrough.alias("carried"),
        text_hash,
        text_signals(text_column).alias("signals"),
    )
    return signals.select("carried", "text_hash", "signals.*")


def _apply_rules(
    signals: DataFrame, rules: Sequence[Rule], model: LabelModel, min_quality: float
) -> DataFrame:
    with_votes = signals.withColumn(
        "votes", struct(*(rule.vote().alias(rule.name) for rule in rules))
    )
    quality = model.posterior([col("votes")[rule.name] for rule in rules])
    scored = with_votes.withColumns(
        {"quality": quality, "base_failed": expr(BASE_FAILURE_CONDITION)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def _fit_on_distinct_texts(signals: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    """Fit the label model on deduplicated texts, so that one heavily duplicated text cannot dominate the bad class."""
    return fit_label_model(
        signals.select("text_hash", *SIGNALS).distinct(),
        [rule.vote() for rule in rules],
    )


def fit_rules(
    docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all texts. Reuse the returned model to score later texts consistently."""
    return _fit_on_distinct_texts(_with_signals(docs, lit(0), text_column), rules)


def score_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    model: LabelModel | None = None,
    min_quality: float = 0.5,
) -> DataFrame:
    """Score each input row, returning ``doc_id``, the ``SIGNALS``, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    If no ``model`` is given, one is fitted on ``docs``. Null and empty texts have no words and fail the hard filter.
    Long texts are not truncated. Null ids and duplicate rows pass through, other columns are ignored, and empty input
    returns no rows.
    """
    signals = _with_signals(docs, col(id_column), text_column).withColumnRenamed(
        "carried", "doc_id"
    )
    if model is None:
        signals = materialize(signals)
        model = _fit_on_distinct_texts(signals, rules)
    return _apply_rules(signals.drop("text_hash"), rules, model, min_quality)


def drop_low_quality(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    model: LabelModel | None = None,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged.

    Signals are computed once to fit the model and again to filter, which avoids shuffling or persisting the texts. Null
    and empty texts are dropped, long texts are not truncated, duplicate rows are kept or dropped together, and empty
    input returns no rows.
    """
    model = model or fit_rules(docs, text_column, rules)
    scored = _apply_rules(
        _with_signals(docs, struct("*"), text_column), rules, model, min_quality
    )
    return scored.where("kept").select("carried.*")
