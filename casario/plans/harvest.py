"""End-to-end pipeline that turns configured searches and captured pages into one listing snapshot per run."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from casario.concurrency import run_concurrently
from casario.lineage import checkpoint_df, new_folder, written
from casario.operators import searches
from casario.operators.harvest import (
    extract_selected_listings,
    get_links_with_search,
    get_latest_capture_ids,
    extract_latest_listings,
    filter_unseen,
)
from casario.operators.links import follow_pagination
from casario.operators.listings import to_bronze
from casario.operators.skew import lookup_join
from casario.plans.inputs import read_harvest, read_result_pages, read_visits
from casario.schemas import MARKET_KEYS, PAGE_KEYS, TABLE_SCHEMAS
from casario.site import PORTAL, SiteProfile
from casario.sources.files import read_config_files
from casario.sources.folders import read_parquet_or_empty
from casario.sources.run_folders import (
    append_csv_runs,
    append_new,
    read_snapshots,
    collect_run_ids,
    write_csv_headers,
    write_csv_runs,
    write_runs,
)
from casario.sources.tables import (
    filter_by_runs,
    read_documents,
    read_table,
    repartition_if_few_splits,
)
from casario.sources.versions import write_version

log = logging.getLogger(__name__)


def _read_profiles(
    spark: SparkSession, data_dir: str, config_dir: str | None
) -> DataFrame:
    files = (
        read_config_files(spark, config_dir)
        if config_dir
        else read_table(spark, data_dir, "site_configs")
    )
    profiles = checkpoint_df(searches.load_profiles(files))
    fallbacks = profiles.where("default_lists OR default_slugs").select(
        "profile", "default_lists", "default_slugs"
    )
    for profile, default_lists, default_slugs in fallbacks.toLocalIterator(
        prefetchPartitions=True
    ):
        if default_lists:
            log.warning(
                "Profile %s has a missing or malformed search list; using the default search",
                profile,
            )
        if default_slugs:
            log.warning(
                "Profile %s has a missing or malformed slug file; using the default slugs",
                profile,
            )
    return profiles


def _export_snapshots(listings: DataFrame, path: str, runs: DataFrame) -> None:
    """Write a CSV snapshot for each run, header-only for empty runs, and log each run's listing count."""
    rows = listings.select(*PAGE_KEYS).unionByName(
        runs.select("run_id"), allowMissingColumns=True
    )
    counts_by_run = rows.groupBy("run_id").agg(count("url"))
    totals, _ = run_concurrently(
        listings.sparkSession,
        counts_by_run.collect,
        lambda: write_csv_runs(listings, path),
    )
    if empty_runs := [run_id for run_id, total in totals if not total]:
        write_csv_headers(filter_by_runs(runs, empty_runs), path, listings.columns)
    for run_id, total in sorted(totals):
        log.info("Run %s: %d listings", run_id, total)


def plan_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Expand each profile's configuration into the searches to crawl, with their URLs.

    Reads ``<config_dir>/<profile>/*.json`` if ``config_dir`` is given, otherwise the ``site_configs`` table, and logs
    a warning for each profile that falls back to defaults. Writes a new version of ``planned_searches``.
    """
    path = f"{output_dir or new_folder(spark, 'plan_searches')}/planned_searches"
    return write_version(
        searches.plan_searches(_read_profiles(spark, data_dir, config_dir), site), path
    )


def harvest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Build each run's snapshot from its searches and captures, with one bronze row per linked page that loaded.

    Writes ``snapshots`` as CSV and the links with no loaded page to ``rejects``, and logs each run's listing count.
    Both outputs are partitioned by run, and only the partitions of the processed runs are overwritten.
    """
    output_dir = output_dir or new_folder(spark, "harvest_run")
    targets = read_table(spark, data_dir, "search_targets", runs)
    selected_runs = (
        read_table(spark, data_dir, "crawl_runs", runs)
        .select("run_id")
        .union(targets.select("run_id"))
    )

    harvest_df = read_harvest(spark, data_dir, site, runs)
    has_page = col("scraped_at").isNotNull()
    listings = harvest_df.where(has_page).drop("search_url")
    rejects = harvest_df.where(~has_page).select(*PAGE_KEYS, "search_url", *MARKET_KEYS)

    run_concurrently(
        spark,
        lambda: _export_snapshots(listings, f"{output_dir}/snapshots", selected_runs),
        lambda: write_runs(rejects, f"{output_dir}/rejects", covering=selected_runs),
    )
    return listings


def harvest_from_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Plan each profile's searches and harvest them for every run, independently per profile.

    Reads the configuration in the same way as ``plan_searches``. Writes ``profile_snapshots`` as CSV, partitioned by
    run, with a ``profile`` column.
    """
    output_dir = output_dir or new_folder(spark, "harvest_from_config")
    selected_runs = read_table(spark, data_dir, "crawl_runs", runs)

    def discover_profile_links() -> DataFrame:
        planned_searches = searches.plan_searches(
            _read_profiles(spark, data_dir, config_dir), site
        )
        result_pages = checkpoint_df(read_result_pages(spark, data_dir, site, runs))
        targets = checkpoint_df(
            searches.find_started_searches(
                planned_searches, result_pages, selected_runs
            )
        )
        return get_links_with_search(
            targets, follow_pagination(targets, result_pages, site), per=["profile"]
        )

    links, pages = run_concurrently(
        spark,
        discover_profile_links,
        lambda: checkpoint_df(
            extract_latest_listings(
                read_documents(spark, data_dir, "detail_pages", runs), site
            )
        ),
    )
    listings = written(
        to_bronze(lookup_join(links, pages, PAGE_KEYS), "profile", "run_id")
    )

    _export_snapshots(listings, f"{output_dir}/profile_snapshots", selected_runs)
    return listings


def resume_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Resume interrupted runs by extracting and returning only the pending listings.

    Appends to ``snapshots`` and then to ``seen_links``. Rows already in a snapshot count as processed even if they are
    missing from the seen set, so the job can be safely restarted after stopping at any point.
    """
    output_dir = output_dir or new_folder(spark, "resume_harvest")
    snapshots_path = f"{output_dir}/snapshots"
    seen_path = f"{output_dir}/seen_links"
    processed_links = (
        read_table(spark, data_dir, "seen_links")
        .unionByName(
            read_parquet_or_empty(spark, seen_path, TABLE_SCHEMAS["seen_links"])
        )
        .unionByName(read_snapshots(spark, snapshots_path).select(*PAGE_KEYS))
    )
    processed_links = written(filter_by_runs(processed_links, runs).distinct())

    targets = read_table(spark, data_dir, "search_targets", runs)
    pending_links = written(
        filter_unseen(
            get_links_with_search(targets, read_visits(spark, data_dir, site, runs)),
            processed_links,
        )
    )
    captures = read_table(
        spark, data_dir, "detail_pages", collect_run_ids(pending_links)
    )
    listings = written(
        extract_selected_listings(
            written(get_latest_capture_ids(pending_links, captures)),
            repartition_if_few_splits(captures),
            site,
        )
    )

    append_csv_runs(listings, snapshots_path)
    append_new(
        processed_links.unionByName(listings.select(*PAGE_KEYS)), seen_path, PAGE_KEYS
    )
    return listings
