"""Jobs that turn bronze rows into validated, typed and historised listing tables."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, size, when

from casario.concurrency import run_concurrently
from casario.functions.urls import extract_run_id
from casario.lineage import checkpoint_df, new_folder, written
from casario.operators import archive, backfill, history, listings, quality, silver
from casario.operators.captures import filter_loaded
from casario.operators.skew import first_per_key
from casario.plans.inputs import read_harvest, read_latest, read_silver
from casario.schemas import RUN_BRONZE_SCHEMA
from casario.site import PORTAL, SiteProfile
from casario.sources.keyed_table import KeyedTable, bucket_partition
from casario.sources.run_folders import collect_run_ids, write_runs
from casario.sources.tables import (
    filter_by_runs,
    read_documents,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)


def validate_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Check bronze rows for known extraction errors and return one row per rule violation.

    Fails if a bronze column is missing or has the wrong type. Writes ``clean`` and ``quarantine``, partitioned by run,
    and logs the number of violations per run and rule.
    """
    output_dir = output_dir or new_folder(spark, "validate_bronze")
    bronze_df = filter_by_runs(
        quality.validate_bronze_schema(
            spark.read.parquet(table_path(data_dir, "bronze_listings"))
        ),
        runs,
    )
    checked_df = checkpoint_df(quality.with_rule_violations(bronze_df))
    is_valid = size("rules") == 0
    run_concurrently(
        spark,
        lambda: write_runs(
            checked_df.where(is_valid).drop("rules"),
            f"{output_dir}/clean",
            covering=bronze_df,
        ),
        lambda: write_runs(
            checked_df.where(~is_valid), f"{output_dir}/quarantine", covering=bronze_df
        ),
    )

    violations = checked_df.select(
        "listing_id", "scraped_at", explode("rules").alias("rule"), "run_id", "url"
    )
    for run_id, rule, count in sorted(
        violations.groupBy("run_id", "rule").count().collect()
    ):
        log.info("Run %s: %d rows break %s", run_id, count, rule)
    return violations


def silver_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Build one typed row per run and listing, with numeric price and area, parish and update date.

    Writes ``silver``, partitioned by run.
    """
    silver_df = silver.silver_listings(
        read_table(spark, data_dir, "bronze_listings", runs)
    )
    return write_runs(
        silver_df, f"{output_dir or new_folder(spark, 'silver_listings')}/silver"
    )


def current_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Return the latest state of each listing, with its first-seen time and run count.

    Upserts ``runs`` into the ``current_listings`` table. Runs can be processed in any order and safely reprocessed.
    """
    path = f"{output_dir or new_folder(spark, 'current_listings')}/current_listings"
    incoming_df = history.build_listing_states(
        read_table(spark, data_dir, "bronze_listings", runs)
    )
    table = KeyedTable(
        spark, path, incoming_df.schema, ["listing_id"], bucket_partition("listing_id")
    )
    table.upsert(
        incoming_df
        if table.is_new()
        else history.merge_states(table.read(), incoming_df)
    )
    return history.summarise_states(table.read())


def price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Return each listing's asking price history, with a new dated version for every change (SCD Type 2).

    Merges ``runs`` into the ``price_history`` table. Runs can be processed in any order and safely reprocessed.
    """
    path = f"{output_dir or new_folder(spark, 'price_history')}/price_history"
    incoming_df = silver.silver_listings(
        read_table(spark, data_dir, "bronze_listings", runs)
    )
    versions = history.build_price_versions(incoming_df)
    table = KeyedTable(
        spark,
        path,
        versions.schema,
        ["listing_id", "version"],
        bucket_partition("listing_id"),
    )
    if table.is_new():
        table.replace(versions)
    else:
        incoming_df = checkpoint_df(
            incoming_df.select("listing_id", "run_id", "scraped_at", "price_eur")
        )
        existing_versions = table.read().join(incoming_df, "listing_id", "left_semi")
        table.exchange(
            existing_versions,
            history.merge_price_versions(existing_versions, incoming_df),
        )
    return table.read().drop("sightings")


def merge_new_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Upsert the listing pages of ``runs`` into the ``listings`` table and return each listing with its merge action.

    The table is initialised from each listing's latest bronze row. Pages with neither title nor price are blank or
    blocked, and never overwrite existing data.
    """
    output_dir = output_dir or new_folder(spark, "merge_new_captures")
    table = KeyedTable(
        spark,
        f"{output_dir}/listings",
        RUN_BRONZE_SCHEMA,
        ["listing_id"],
        bucket_partition("listing_id"),
    )
    if table.is_new():
        table.replace(
            silver.get_latest_rows(read_table(spark, data_dir, "bronze_listings"))
        )
    existing_df = table.read()

    pages = listings.extract(
        read_documents(spark, data_dir, "detail_pages", runs), site
    )
    valid_pages = silver.filter_numeric_ids(pages).where(listings.has_listing_content())
    incoming_df = first_per_key(
        valid_pages, ["listing_id"], [desc("scraped_at"), desc("capture_id")]
    )
    changes = checkpoint_df(
        history.filter_upsert_rows(
            existing_df, listings.to_bronze(incoming_df, "run_id")
        )
    )
    table.upsert(changes)

    unchanged_df = existing_df.join(changes, "listing_id", "left_anti").withColumn(
        "action", lit("kept")
    )
    return changes.unionByName(unchanged_df)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Migrate saved files, CSV snapshots, bronze rows and new captures into one typed row per run and listing.

    Writes the result to ``history``. Malformed CSV records and rows without a valid id or run go to ``quarantine``.
    Both are partitioned by run, and only the partitions of processed runs are overwritten. Logs the kept, superseded
    and quarantined row counts for each source.
    """
    output_dir = output_dir or new_folder(spark, "backfill_history")
    saved_pages = filter_by_runs(
        listings.parse_saved_listing_paths(
            read_documents(spark, data_dir, "saved_pages")
        ),
        runs,
    )
    files = read_documents(spark, data_dir, "bronze_files").withColumn(
        "run_id", extract_run_id("file_path")
    )
    rejected_text = when(col("reason").isNotNull(), col("record"))
    captured_df, records, saved_df = run_concurrently(
        spark,
        lambda: read_harvest(spark, data_dir, site, runs),
        lambda: written(
            archive.read_records(filter_by_runs(files, runs)).withColumn(
                "record", rejected_text
            )
        ),
        lambda: written(
            backfill.saved_pages_to_bronze(
                saved_pages, read_table(spark, data_dir, "crawl_runs"), site
            )
        ),
    )
    sources = {
        "bronze": read_table(spark, data_dir, "bronze_listings", runs),
        "captured": captured_df.dropna(subset="scraped_at"),
        "csv": archive.accepted(records),
        "saved": saved_df,
    }
    combined_df = backfill.union_sources(sources)
    quarantined_df = written(
        backfill.quarantine(combined_df, archive.rejected(records))
    )
    input_runs = combined_df.select("run_id").union(records.select("run_id"))
    # Deduplication is the only shuffle of the combined rows, and it also distributes them evenly for the write.
    history_df, _, processed_run_ids = run_concurrently(
        spark,
        lambda: write_runs(
            backfill.build_history(combined_df),
            f"{output_dir}/history",
            covering=input_runs,
            gather=False,
        ),
        lambda: write_runs(
            quarantined_df, f"{output_dir}/quarantine", covering=input_runs
        ),
        lambda: collect_run_ids(input_runs),
    )
    backfilled_df = filter_by_runs(history_df, processed_run_ids)
    for source_counts in sorted(
        backfill.count_rows_by_source(
            combined_df, backfilled_df, quarantined_df
        ).collect()
    ):
        log.info(
            "Source %s: %d rows kept, %d superseded, %d quarantined", *source_counts
        )
    return backfilled_df


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the added, removed and repriced listings between consecutive snapshots of each market."""
    return history.snapshot_diff(read_silver(spark, data_dir))


def fill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's stable attributes per run, forward-filling missing values from earlier runs."""
    stable_columns = ("area_m2", "bedrooms", "bathrooms", "parish", "agency")
    return silver.forward_fill_fields(read_silver(spark, data_dir), stable_columns)


def listing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which each listing appears, across saved files, CSV snapshots, bronze rows and captures."""
    sources = {
        "saved": listings.parse_saved_listing_paths(
            read_table(spark, data_dir, "saved_pages")
        ),
        "csv": archive.accepted(
            archive.read_records(read_documents(spark, data_dir, "bronze_files"))
        ),
        "bronze": read_table(spark, data_dir, "bronze_listings"),
        "captured": listings.with_identity(
            filter_loaded(read_table(spark, data_dir, "detail_pages"))
        ),
    }
    return history.build_listing_timeline(sources)


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dwelling kind, typology, street and door number from each listing's latest title."""
    parsed_df = silver.with_title_parts(read_latest(spark, data_dir))
    return parsed_df.select("listing_id", "kind", "typology", "street", "door")
