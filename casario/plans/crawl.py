"""Jobs that follow search pagination and track the discovered listing links."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from casario.lineage import checkpoint_df, new_folder
from casario.operators import harvest, links
from casario.plans.inputs import read_result_pages, read_visits
from casario.schemas import PAGE_KEYS, TABLE_SCHEMAS
from casario.site import PORTAL, SiteProfile
from casario.sources.folders import read_parquet_or_empty
from casario.sources.run_folders import append_new, write_runs
from casario.sources.tables import read_table


def listing_links(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract every listing link from the captured result pages, with its position and kind."""
    return links.listing_links(read_result_pages(spark, data_dir, site), site)


def first_links_per_page(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL, count: int = 2
) -> DataFrame:
    """Return the first ``count`` links of each result page, for spot-checking a crawl."""
    return links.take_first_links(read_result_pages(spark, data_dir, site), count)


def next_page_links(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return each captured result page's next-page link and the rule that matched it."""
    return read_result_pages(spark, data_dir, site).drop("links")


def walk_pagination(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return the result pages of each search, numbered in pagination order."""
    return read_visits(spark, data_dir, site).select(*links.VISIT_KEYS, "page_url")


def discovered_links(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return each run's distinct listing links, with their first occurrence and occurrence count."""
    return harvest.aggregate_discovered_links(read_visits(spark, data_dir, site))


def failed_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Find the links whose page never loaded and write them to ``retry_queue``, partitioned by run."""
    output_dir = output_dir or new_folder(spark, "failed_links")
    discovered = harvest.aggregate_discovered_links(
        read_visits(spark, data_dir, site, runs)
    )
    retry_queue = harvest.find_failed_links(
        discovered, read_table(spark, data_dir, "detail_pages", runs)
    )
    return write_runs(
        retry_queue,
        f"{output_dir}/retry_queue",
        covering=read_table(spark, data_dir, "search_targets", runs),
    )


def unseen_links(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return the links not yet processed in their run, with their position on the page."""
    pages = read_result_pages(spark, data_dir, site).select(
        "run_id", "page_url", "links"
    )
    return harvest.filter_unseen(
        links.explode_links(pages), read_table(spark, data_dir, "seen_links")
    )


def update_seen_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add every successfully loaded URL to the seen set, so that only failed URLs are retried.

    Appends to ``seen_links``, which is partitioned by run and seeded from the input table of the same name.
    """
    path = f"{output_dir or new_folder(spark, 'update_seen_links')}/seen_links"
    seen = read_table(spark, data_dir, "seen_links").unionByName(
        read_parquet_or_empty(spark, path, TABLE_SCHEMAS["seen_links"])
    )
    merged = checkpoint_df(
        harvest.merge_seen(seen, read_table(spark, data_dir, "detail_pages"))
    )
    append_new(merged.select(*PAGE_KEYS), path, PAGE_KEYS)
    return merged


def page_link_stats(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Count the cards, links and not yet harvested links on each visited result page."""
    detail_pages = read_table(spark, data_dir, "detail_pages")
    return harvest.compute_page_link_stats(
        read_visits(spark, data_dir, site), detail_pages, site
    )


def running_progress(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return each harvested listing's position on its page and the running count of listings for its search."""
    return harvest.compute_running_progress(
        read_visits(spark, data_dir, site), read_table(spark, data_dir, "detail_pages")
    )


def run_totals(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Count the searches, pages, links, listings and failures per run, including runs with no results."""
    runs, targets, detail_pages = (
        read_table(spark, data_dir, name)
        for name in ("crawl_runs", "search_targets", "detail_pages")
    )
    return harvest.compute_run_totals(
        runs, targets, read_visits(spark, data_dir, site), detail_pages
    )
