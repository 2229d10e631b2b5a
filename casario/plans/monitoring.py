"""Jobs that monitor crawl completeness, request pacing and extraction quality."""

from pyspark.sql import DataFrame, SparkSession

from casario.lineage import checkpoint_df
from casario.operators import (
    archive,
    harvest,
    links,
    logs,
    monitoring,
    quality,
    searches,
)
from casario.plans.inputs import read_visits
from casario.site import PORTAL, SiteProfile
from casario.sources.tables import read_documents, read_table


def pagination_outcomes(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Report each search's pagination depth and stop reason, to detect incomplete crawls."""
    targets = read_table(spark, data_dir, "search_targets")
    return links.summarise_pagination(targets, read_visits(spark, data_dir, site), site)


def orphan_captures(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Find loaded pages that are not reachable from any search in their run."""
    result_pages = read_table(spark, data_dir, "result_pages")
    detail_pages = read_table(spark, data_dir, "detail_pages")
    return harvest.find_orphan_captures(
        read_visits(spark, data_dir, site), result_pages, detail_pages
    )


def search_coverage(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Report when each configured search was last crawled, if ever."""
    profiles = checkpoint_df(
        searches.load_profiles(read_table(spark, data_dir, "site_configs"))
    )
    return searches.compute_search_coverage(
        searches.plan_searches(profiles, site),
        read_table(spark, data_dir, "result_pages"),
    )


def search_rank_moves(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Compute the change in each link's search rank since that search's previous run."""
    return harvest.compute_search_rank_changes(read_visits(spark, data_dir, site))


def selector_coverage(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Compute the share of each run's listing pages where each selector finds text. A drop indicates a redesign."""
    return monitoring.compute_selector_coverage(
        read_documents(spark, data_dir, "detail_pages"), site
    )


def soft_failures(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Find pages that count as loaded but are blank, blocked or withdrawn, and so produce an empty snapshot row."""
    return monitoring.soft_failures(
        read_documents(spark, data_dir, "detail_pages"), site
    )


def card_price_checks(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Find listings whose extracted price is missing or differs from the result card price, a possible fallback."""
    result_pages = read_documents(spark, data_dir, "result_pages")
    detail_pages = read_documents(spark, data_dir, "detail_pages")
    return monitoring.find_card_price_mismatches(result_pages, detail_pages, site)


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each extracted column per run. A drop indicates a broken selector."""
    return quality.compute_fill_rates(read_table(spark, data_dir, "bronze_listings"))


def capture_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between listing page loads per run and city, to check that the crawl delay is respected."""
    return monitoring.compute_capture_pacing(
        read_table(spark, data_dir, "detail_pages")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing pages per run that loaded on the first attempt, after retries, or never."""
    return monitoring.summarise_retries(read_table(spark, data_dir, "detail_pages"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawl outages, defined as two or more consecutive failed listing page loads."""
    return monitoring.find_failure_streaks(read_table(spark, data_dir, "detail_pages"))


def parse_scraper_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawler logs into records, keeping multiline messages intact."""
    return logs.parse_records(read_table(spark, data_dir, "scraper_logs"))


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the duration, errors and completion status of each logged crawler session."""
    return logs.log_sessions(parse_scraper_logs(spark, data_dir))


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged sessions with the archived CSV files to find missing, incomplete and unlogged snapshots."""
    files = archive.audit_layouts(read_documents(spark, data_dir, "bronze_files"))
    return logs.reconcile_files(parse_scraper_logs(spark, data_dir), files)
