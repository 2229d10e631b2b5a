"""A weak supervision label model: estimates the accuracy of rules that vote good (1), bad (-1) or abstain (0).

Each item has a latent class, good or bad. Rules are conditionally independent given that class, and each has one
accuracy on good items and another on bad ones (Dawid and Skene, 1979). Expectation-maximization (EM) estimates the
accuracies from the agreement between rules, without ground-truth labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

MAX_RULES = 13

# Prior means and their strength as a pseudo-count. Each rule detects a single defect, so it passes nearly all good
# items, but also bad items that have a different defect.
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_ITEMS = 50


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good items, and each rule's accuracy when it votes on a good or a bad item."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's log-likelihood ratios for good and bad votes."""
        good_accuracy = np.array(self.accuracy_on_good)
        bad_accuracy = np.array(self.accuracy_on_bad)
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior_log_odds,
            np.log(good_accuracy / (1 - bad_accuracy)),
            np.log((1 - good_accuracy) / bad_accuracy),
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that an item with these votes is good."""
        prior_log_odds, good_weights, bad_weights = self.log_odds()
        weighted_votes = zip(
            votes, bad_weights.tolist(), good_weights.tolist(), strict=True
        )
        logit = sum(
            (lit([bad, 0.0, good])[vote + 1] for vote, bad, good in weighted_votes),
            lit(prior_log_odds),
        )
        return 1 / (1 + exp(-logit))


def _em_step(model: LabelModel, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    prior_log_odds, good_weights, bad_weights = model.log_odds()
    voted_good, voted_bad = votes > 0, votes < 0
    expected_good = counts / (
        1
        + np.exp(
            -(prior_log_odds + voted_good @ good_weights + voted_bad @ bad_weights)
        )
    )
    expected_bad = counts - expected_good

    def smoothed_rate(
        successes: np.ndarray, failures: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_ITEMS * prior) / (
            successes + failures + _PRIOR_ITEMS
        )

    good_accuracy = smoothed_rate(
        expected_good @ voted_good, expected_good @ voted_bad, _PRIOR_ON_GOOD
    )
    # Constrain each rule to be no worse than chance, or the two classes could swap (label switching).
    bad_accuracy = np.maximum(
        smoothed_rate(
            expected_bad @ voted_bad, expected_bad @ voted_good, _PRIOR_ON_BAD
        ),
        1 - good_accuracy,
    )
    good_share = float(
        smoothed_rate(expected_good.sum(), expected_bad.sum(), _PRIOR_GOOD_SHARE)
    )
    return LabelModel(
        good_share, tuple(good_accuracy.tolist()), tuple(bad_accuracy.tolist())
    )


def fit_label_model(
    df: DataFrame, votes: Sequence[Column], max_steps: int = 500
) -> LabelModel:
    """Fit the model on all rows. Only the counts of the at most ``3 ** len(votes)`` vote patterns are collected."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules")
    pattern_counts = (
        df.groupBy(
            *(vote.cast("byte").alias(f"rule_{i}") for i, vote in enumerate(votes))
        )
        .count()
        .toArrow()
    )
    matrix = np.column_stack(
        pattern_counts.sort_by(
            [(name, "ascending") for name in pattern_counts.column_names]
        ).columns
    )
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * len(votes), (_PRIOR_ON_BAD,) * len(votes)
    )
    for _ in range(max_steps):
        previous = model
        model = _em_step(model, matrix[:, :-1], matrix[:, -1])
        if np.allclose(
            np.hstack(model.log_odds()),
            np.hstack(previous.log_odds()),
            rtol=0,
            atol=1e-7,
        ):
            break
    return model
