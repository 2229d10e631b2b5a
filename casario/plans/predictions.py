"""Jobs that train models on the listings. Jobs with a holdout set log their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, size

from casario.lineage import checkpoint_df, new_folder, written
from casario.models import (
    delisting,
    dwelling_types,
    prices,
    recrawl,
    segments,
    selectors,
)
from casario.models.evaluation import evaluate_probabilities, with_holdout_flag
from casario.operators.skew import first_per_key
from casario.plans.inputs import read_latest, read_listing_captures, read_silver
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile
from casario.sources.run_folders import write_runs
from casario.sources.tables import read_documents, read_table
from casario.sources.versions import next_version_path, write_version

log = logging.getLogger(__name__)


def price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the asking price of every listing with a known area, from its size, location and features.

    Writes a new version of ``price_model``, which can be loaded with ``PriceModel.load`` to score other listings.
    """
    inputs = checkpoint_df(
        prices.prepare_price_inputs(
            with_holdout_flag(read_latest(spark, data_dir)), "listing_id", "held_out"
        )
    )
    model = prices.PriceModel.fit(inputs.where(~col("held_out")))
    if model is None:
        log.warning("No priced listing to learn from")
        predictions = inputs.withColumn("predicted_eur", lit(None).cast("double"))
    else:
        model.save(
            next_version_path(
                spark, f"{output_dir or new_folder(spark, 'price_model')}/price_model"
            )
        )
        predictions = checkpoint_df(model.predict(inputs))
        log.info(
            "Held-out median log error of prices: %s",
            prices.evaluate_price_predictions(predictions.where("held_out")),
        )
    return predictions.select("listing_id", "held_out", "price_eur", "predicted_eur")


def area_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit asking price as a function of floor area for each market."""
    return prices.fit_area_price_curves(read_latest(spark, data_dir))


def infer_dwelling_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dwelling type of every listing with a bedroom count, since many listings omit it."""
    dwellings = with_holdout_flag(
        read_latest(spark, data_dir).dropna(subset="bedrooms")
    )
    predictions, metrics = dwelling_types.infer_dwelling_types(dwellings)
    log.info("Held-out accuracy of dwelling types: %s", metrics)
    return predictions


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listing in each snapshot is delisted by the next snapshot."""
    predictions = delisting.predict_delisting_risk(read_silver(spark, data_dir))
    metrics = evaluate_probabilities(predictions.where("held_out"), "gone", "risk")
    log.info("Held-out quality of delisting risks: %s", metrics)
    return predictions


def market_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster sale and rental listings into segments by size and price level."""
    return segments.market_segments(read_latest(spark, data_dir), count)


def suggest_selectors(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Suggest replacement selectors for fields that are no longer populated, ready to add to the site profile."""
    bronze = read_table(spark, data_dir, "bronze_listings")
    return selectors.suggest_selectors(
        read_listing_captures(spark, data_dir), bronze, site
    )


def recover_after_redesign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Backfill the fields left empty by a redesign by reparsing the stored pages with the suggested selectors.

    Writes a new version of ``selectors``, and the latest capture of each page to ``repaired``, partitioned by run.
    Logs the number of empty values per run and field before and after the backfill.
    """
    output_dir = output_dir or new_folder(spark, "recover_after_redesign")
    suggestions = write_version(
        suggest_selectors(spark, data_dir, site).coalesce(1), f"{output_dir}/selectors"
    )
    pages = selectors.recover_fields(
        read_listing_captures(spark, data_dir), suggestions, site
    )
    latest = first_per_key(
        pages, [*PAGE_KEYS, "source"], [desc("fetched_at"), desc("capture_id")]
    )
    latest = written(
        latest.select("source", *PAGE_KEYS, "capture_id", *site.fields, "recovered")
    )
    repaired = latest.withColumn("recovered", size("recovered"))
    write_runs(repaired, f"{output_dir}/repaired")
    for report_row in sorted(selectors.build_recovery_report(latest, site).collect()):
        log.info("Run %s, field %s: %d values empty before, %d after", *report_row)
    return repaired


def recrawl_schedule(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = 0.25,
    days_ahead: float = 7.0,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Prioritise the active listings so that the next run detects the most changes within a fetch budget."""
    observations = recrawl.extract_card_observations(
        read_documents(spark, data_dir, "result_pages"), site
    )
    change_rates = recrawl.estimate_change_rates(
        read_silver(spark, data_dir), observations
    )
    return recrawl.build_recrawl_schedule(change_rates, budget_share, days_ahead)
