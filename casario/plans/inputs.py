"""Derived inputs shared by several queries."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casario.concurrency import run_concurrently
from casario.lineage import checkpoint_df, written
from casario.operators import harvest, links, silver
from casario.operators.captures import filter_loaded
from casario.operators.listings import to_bronze
from casario.schemas import PAGE_KEYS
from casario.site import SiteProfile
from casario.sources.folders import exists
from casario.sources.tables import (
    read_documents,
    read_table,
    repartition_if_few_splits,
    table_path,
)


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(capture_id, html)`` for the loaded listing pages, including duplicates."""
    return filter_loaded(read_documents(spark, data_dir, "detail_pages")).select(
        "capture_id", "html"
    )


def read_listing_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``detail_pages`` with ``redesigned_pages``, if it exists, adding the table name as ``source``."""
    has_redesigned_pages = exists(spark, table_path(data_dir, "redesigned_pages"))
    table_names = (
        ["detail_pages", "redesigned_pages"]
        if has_redesigned_pages
        else ["detail_pages"]
    )
    tables = (
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in table_names
    )
    return repartition_if_few_splits(reduce(DataFrame.unionByName, tables))


def read_result_pages(
    spark: SparkSession,
    data_dir: str,
    site: SiteProfile,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Return the links and next-page link from the latest loaded capture of each result page."""
    return links.parse_latest_result_pages(
        read_documents(spark, data_dir, "result_pages", runs), site
    )


def read_visits(
    spark: SparkSession,
    data_dir: str,
    site: SiteProfile,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Return the result pages reached by following each search target's pagination."""
    targets = read_table(spark, data_dir, "search_targets", runs)
    return links.follow_pagination(
        targets, checkpoint_df(read_result_pages(spark, data_dir, site, runs)), site
    )


def read_harvest(
    spark: SparkSession,
    data_dir: str,
    site: SiteProfile,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Materialise one bronze row per run and link, with its ``search_url``.

    ``scraped_at`` is null if the page never loaded.
    """

    def discover_links() -> DataFrame:
        visits = read_visits(spark, data_dir, site, runs)
        return harvest.get_links_with_search(
            read_table(spark, data_dir, "search_targets", runs), visits
        )

    def build_extraction_plan() -> DataFrame:
        return harvest.extract_latest_listings(
            read_documents(spark, data_dir, "detail_pages", runs), site
        )

    discovered_links, pages = run_concurrently(
        spark, discover_links, build_extraction_plan
    )
    # Both sides are already partitioned and sorted by the join keys, so the sort-merge join adds no shuffle and the
    # wide rows are materialised only once.
    return written(
        to_bronze(
            discovered_links.join(pages.hint("merge"), list(PAGE_KEYS), "left"),
            "run_id",
            "search_url",
        )
    )


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per run and listing."""
    return silver.silver_listings(read_table(spark, data_dir, "bronze_listings"))


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed row for each listing."""
    return silver.get_latest_listings(read_table(spark, data_dir, "bronze_listings"))
