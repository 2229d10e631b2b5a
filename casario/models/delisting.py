"""Predict which listings will be delisted by their market's next run."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_diff,
    desc,
    first,
    lead,
    lit,
    log,
    log1p,
    row_number,
    to_date,
    when,
)

from casario.lineage import checkpoint_df
from casario.models.evaluation import clip_and_fill, log_median
from casario.operators.history import with_market_runs
from casario.operators.skew import lookup_join
from casario.schemas import MARKET_KEYS


def _build_training_examples(silver: DataFrame) -> DataFrame:
    """Build ``(run_id, listing_id, gone, features)``. To avoid leakage, features use no data from later runs."""
    listings = with_market_runs(
        silver.select(
            "run_id",
            "listing_id",
            *MARKET_KEYS,
            "parish",
            "price_eur",
            log(col("price_eur") / col("area_m2")).alias("log_eur_m2"),
            date_diff(to_date("scraped_at"), "updated_on").alias("days_stale"),
        )
    )
    peer_keys = ["run_id", *MARKET_KEYS, "parish"]
    peer_medians = listings.groupBy(peer_keys).agg(
        log_median(col("log_eur_m2")).alias("peer_level")
    )
    listing_window = Window.partitionBy("listing_id", *MARKET_KEYS).orderBy("run_num")
    first_price = first("price_eur", ignorenulls=True).over(listing_window)
    numeric_features = {
        "price_above_peers": clip_and_fill(
            col("log_eur_m2") - col("peer_level"), -0.5, 0.5
        ),
        "price_drift": clip_and_fill(log(col("price_eur") / first_price), -0.2, 0.2),
        "log_runs_listed": log(row_number().over(listing_window)),
        "listed_before_first_run": (first("run_num").over(listing_window) == 1).cast(
            "double"
        ),
        "log_days_stale": log1p(clip_and_fill("days_stale", 0, 120, missing=14)),
    }
    is_delisted = when(
        col("next_run_id").isNotNull(),
        ~lead("run_id").over(listing_window).eqNullSafe(col("next_run_id")),
    )
    examples = lookup_join(listings, peer_medians, peer_keys).withColumns(
        {**numeric_features, "gone": is_delisted}
    )
    hasher = FeatureHasher(
        inputCols=["operation", "property_type"], outputCol="segment", numFeatures=128
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "segment"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples)).select(
        "run_id", "listing_id", "gone", "features"
    )


def predict_delisting_risk(silver: DataFrame, held_out_runs: int = 4) -> DataFrame:
    """Predict each silver row's ``risk`` of delisting by the next run, alongside the outcome ``gone`` (null if unknown).

    Trains a logistic regression on all but the last ``held_out_runs`` runs, whose rows are flagged ``held_out``.
    """
    examples = checkpoint_df(_build_training_examples(silver))
    latest_runs = (
        examples.select("run_id").distinct().orderBy(desc("run_id")).take(held_out_runs)
    )
    examples = examples.withColumn(
        "held_out", col("run_id").isin([row.run_id for row in latest_runs])
    )
    training = examples.where("NOT held_out AND gone IS NOT NULL").withColumn(
        "label", col("gone").cast("double")
    )

    distinct_labels = [
        row.label for row in training.select("label").distinct().collect()
    ]
    if len(distinct_labels) < 2:
        risk = lit(max(distinct_labels, default=None)).cast("double")
    else:
        examples = (
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
            .fit(training)
            .transform(examples)
        )
        risk = vector_to_array("probability")[1]
    return examples.select(
        "run_id", "listing_id", "held_out", "gone", risk.alias("risk")
    )
