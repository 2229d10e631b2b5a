"""Approximate queries backed by sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from casario.lineage import new_folder
from casario.operators import sketches
from casario.operators.links import explode_links
from casario.plans.inputs import read_result_pages, read_silver
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile
from casario.sources.tables import read_table
from casario.sources.versions import write_version


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct listing count per city and month, per city, per month and overall.

    Writes a new version of ``listing_sketches``, one sketch per city and month, and derives all estimates from it.
    """
    path = f"{output_dir or new_folder(spark, 'approx_distinct_listings')}/listing_sketches"
    stored_sketches = write_version(
        sketches.build_listing_sketches(read_table(spark, data_dir, "bronze_listings")),
        path,
    )
    return sketches.estimate_distinct_listings(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price quantiles per snapshot, operation and property type."""
    return sketches.estimate_price_quantiles(read_silver(spark, data_dir))


def approx_seen_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Check whether each link may have been seen, using a Bloom filter that is small enough to distribute.

    Writes a new version of ``seen_filter``, one Bloom filter per run, and probes only the stored filter.
    """
    path = f"{output_dir or new_folder(spark, 'approx_seen_filter')}/seen_filter"
    seen_filter = write_version(
        sketches.build_seen_filter(read_table(spark, data_dir, "seen_links")),
        path,
        "run_id",
    )
    links = (
        explode_links(read_result_pages(spark, data_dir, site))
        .select(*PAGE_KEYS)
        .distinct()
    )
    return sketches.probe_seen_filter(links, seen_filter)


def frequent_links(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Find the heavy hitters, URLs that make up about 1% or more of a run's links: promoted listings and adverts."""
    return sketches.find_frequent_urls(
        explode_links(read_result_pages(spark, data_dir, site))
    )
