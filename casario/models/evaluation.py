"""Holdout splitting and model evaluation helpers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    median,
    substring,
    try_divide,
)


def with_holdout_flag(listings: DataFrame) -> DataFrame:
    """Flag a deterministic 20% of listings as ``held_out``: those whose id ends in 0 or 5."""
    return listings.withColumn(
        "held_out", substring("listing_id", -1, 1).isin("0", "5")
    )


def log_median(log_value: Column) -> Column:
    """Return the median of log values rounded to three decimals. Rounding keeps the aggregation buffer small."""
    return median(F.round(log_value, 3))


def clip_and_fill(
    value: Column | str, lower: float, upper: float, missing: float = 0.0
) -> Column:
    """Fill nulls with ``missing`` and clip to ``[lower, upper]``, so that a typo cannot dominate a fit."""
    return least(greatest(coalesce(value, lit(missing)), lit(lower)), lit(upper)).cast(
        "double"
    )


def evaluate_probabilities(
    predictions: DataFrame, label_column: str, probability_column: str
) -> dict:
    """Evaluate probabilities against known labels: ``rows``, ``actual`` and ``predicted`` positive rates, and ``auc``.

    Rows are first binned by probability rounded to four decimals, so the ranking window covers at most 10,001 bins.
    """
    positives = col("true")
    negatives = col("false")
    score = col("score")
    score_bins = (
        predictions.dropna(subset=[label_column, probability_column])
        .groupBy(F.round(probability_column, 4).alias("score"))
        .agg(
            count_if(label_column).alias("true"),
            count_if(~col(label_column)).cast("double").alias("false"),
        )
        .withColumn(
            "false_below", F.sum(negatives).over(Window.orderBy(score)) - negatives / 2
        )
    )
    metrics = score_bins.agg(
        F.sum(positives + negatives).cast("long").alias("rows"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("actual"),
        (F.sum(score * (positives + negatives)) / F.sum(positives + negatives)).alias(
            "predicted"
        ),
        try_divide(
            F.sum(positives * col("false_below")), F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
    )
    return metrics.first().asDict()
