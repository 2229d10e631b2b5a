"""Property market analytics computed from the listings."""

from pyspark.sql import DataFrame, SparkSession

from casario.operators import history, market, matching
from casario.plans.inputs import read_latest, read_silver
from casario.sources.tables import read_table


def price_per_m2_by_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical asking price per square metre, by parish and number of bedrooms."""
    return market.price_per_m2_by_parish(read_latest(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and median prices per snapshot and city, with subtotals by property type and operation."""
    return market.summarise_market(read_silver(spark, data_dir))


def price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price cuts and increases per run and market, and compute the typical cut."""
    return market.compute_price_cuts(read_silver(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a matched-sample asking price index per city, which is unaffected by changes in the listing mix."""
    return market.matched_price_index(read_silver(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's spells, i.e. its continuous periods on the market."""
    return history.build_listing_spells(read_silver(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still on the market by elapsed days, treating active ones as right-censored."""
    return history.compute_survival_curves(listing_spells(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield per parish."""
    return market.compute_rental_yield(read_latest(spark, data_dir))


def agency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the advertisers in each city by their share of its listings."""
    return market.compute_agency_share(read_latest(spark, data_dir))


def listing_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time since advertisers last updated their listings, per run and city."""
    return market.listing_staleness(read_silver(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose price per square metre is an outlier for their market, such as typos and placeholders."""
    return market.find_price_outliers(read_latest(spark, data_dir))


def best_value_listings(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Find the active listings with the lowest price per square metre in each parish."""
    return market.find_best_value_listings(read_silver(spark, data_dir), count)


def comparable_listings(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each dwelling's closest comparables by size, for use in valuation."""
    return matching.find_comparable_listings(read_latest(spark, data_dir), count)


def duplicate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that advertise the same property under different ids."""
    return matching.find_duplicate_properties(read_latest(spark, data_dir))


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link properties relisted under a new id to their original listing and compute their total time on the market."""
    states = history.build_listing_states(
        read_table(spark, data_dir, "bronze_listings")
    )
    return matching.build_relisting_chains(history.summarise_states(states))


def canonical_parishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a parish name to its most common spelling."""
    return market.canonical_parishes(read_silver(spark, data_dir))
