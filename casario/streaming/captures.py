"""Streaming jobs for page captures. Each stores its tables and checkpoint in ``output_dir``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window

from casario.functions.times import to_utc_instant, to_local_time
from casario.lineage import new_folder
from casario.operators.captures import filter_loaded, with_load_status
from casario.operators.html import select_fields
from casario.operators.links import explode_links, parse_result_pages
from casario.operators.listings import extract_attempts
from casario.operators.monitoring import CITY_CRAWL_KEYS, crawl_sessions, link_latency
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile
from casario.sources.keyed_table import KeyedTable, hour_partition
from casario.sources.listing_store import ListingStore
from casario.sources.tables import repartition_if_few_splits, stream_table
from casario.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    make_upsert_recompute_sink,
    run_stream,
    stream_documents,
)


def _stream_link_observations(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, site: SiteProfile
) -> DataFrame:
    pages_df = parse_result_pages(
        stream_documents(spark, data_dir, "result_pages", pace), site
    )
    return explode_links(pages_df.withColumnRenamed("url", "page_url"))


def _group_by_window(
    captures: DataFrame, keys: Sequence[str], window_duration: str
) -> GroupedData:
    """Deduplicate captures and group them by ``keys`` and a tumbling event-time ``window``."""
    events_df = captures.withColumn("event_time", to_utc_instant(col("fetched_at")))
    return events_df.dropDuplicates(["capture_id", "event_time"]).groupBy(
        *keys, window("event_time", window_duration)
    )


def stream_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Extract listings from incoming pages, keeping the earliest successfully loaded capture per run and URL.

    Writes listings to ``bronze`` and failed captures to ``rejects``, both readable through ``ListingStore``. The
    tables are partitioned by run and hour, and each micro-batch rewrites only the partitions it changes.
    """
    output_dir = output_dir or new_folder(spark, "stream_listings")
    store = ListingStore(spark, output_dir)
    captures_df = stream_table(spark, data_dir, "detail_pages", pace.files_per_batch)
    run_stream(
        captures_df,
        lambda batch_df: store.add(
            extract_attempts(repartition_if_few_splits(batch_df), site)
        ),
        output_dir,
        pace,
    )
    return store.bronze.read().drop("capture_id")


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Upsert result page links into ``link_queue``: one row per run and link, with its first-seen time and page."""
    output_dir = output_dir or new_folder(spark, "stream_new_links")
    observation = struct(
        col("fetched_at").alias("first_seen_at"), "capture_id", "page_url"
    )
    links_df = (
        _stream_link_observations(spark, data_dir, pace, site)
        .groupBy(*PAGE_KEYS)
        .agg(F.min(observation).alias("first"))
        .select(*PAGE_KEYS, "first.first_seen_at", "first.page_url")
    )
    hour_col = hour_partition("first_seen_at")
    queue_table = KeyedTable(
        spark,
        f"{output_dir}/link_queue",
        links_df.schema,
        PAGE_KEYS,
        col("run_id"),
        period=hour_col,
    )
    run_stream(links_df, queue_table.upsert, output_dir, pace)
    return queue_table.read()


def stream_capture_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Maintain ``capture_health``: counts of captures, failures and missing prices per run and 10-minute window."""
    output_dir = output_dir or new_folder(spark, "stream_capture_health")
    captures_df = stream_documents(spark, data_dir, "detail_pages", pace)
    pages_df = select_fields(
        captures_df.withColumn("is_failed", col("html").isNull()),
        {"price": site.fields["price"]},
    )
    counts_df = (
        _group_by_window(pages_df, ["run_id"], "10 minutes")
        .agg(
            count("*").alias("captures"),
            count_if("is_failed").alias("failed"),
            count_if(~col("is_failed") & (col("price") == "")).alias("no_price"),
        )
        .select(
            "run_id",
            to_local_time(col("window.start")).alias("period_start"),
            "captures",
            "failed",
            "no_price",
        )
        .withColumn("failure_rate", col("failed") / col("captures"))
    )
    table = KeyedTable(
        spark,
        f"{output_dir}/capture_health",
        counts_df.schema,
        ["run_id", "period_start"],
        col("run_id"),
    )
    run_stream(counts_df, table.upsert, output_dir, pace)
    return table.read()


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    pause_seconds: int = 300,
) -> DataFrame:
    """Sessionize page loads per run and city into ``sessions``, splitting on gaps longer than ``pause_seconds``.

    Loads are pre-aggregated into ``slots``, tumbling windows of ``pause_seconds`` that cannot span a session boundary.
    Sessions are recomputed from these windows, so a late-arriving load can still merge two sessions.
    """
    output_dir = output_dir or new_folder(spark, "stream_crawl_sessions")
    captures_df = with_load_status(
        stream_table(spark, data_dir, "detail_pages", pace.files_per_batch)
    )
    counts_df = _group_by_window(
        captures_df, CITY_CRAWL_KEYS, f"{pause_seconds} seconds"
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("captures"),
        count_if(~col("is_loaded")).alias("failed"),
    )
    sessionize = partial(crawl_sessions, pause_seconds=pause_seconds)
    slots_table = KeyedTable(
        spark,
        f"{output_dir}/slots",
        counts_df.schema,
        [*CITY_CRAWL_KEYS, "window"],
        col("run_id"),
    )
    schema = sessionize(slots_table.read(parts=())).schema
    sessions_table = KeyedTable(
        spark,
        f"{output_dir}/sessions",
        schema,
        [*CITY_CRAWL_KEYS, "started_at"],
        slots_table.part,
    )
    run_stream(
        counts_df,
        make_upsert_recompute_sink(
            slots_table, sessions_table, CITY_CRAWL_KEYS, sessionize
        ),
        output_dir,
        pace,
    )
    return sessions_table.read()


def stream_link_latency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    site: SiteProfile = PORTAL,
    limit_seconds: int = 3600,
) -> DataFrame:
    """Maintain ``link_latency``: the time from each link's discovery to its load, if within ``limit_seconds``.

    Link observations and page loads are unioned into ``link_events``. A stream-stream join would match every
    observation of a promoted link with every load of that link.
    """
    output_dir = output_dir or new_folder(spark, "stream_link_latency")
    observations_df = _stream_link_observations(spark, data_dir, pace, site)
    loads_df = filter_loaded(
        stream_table(spark, data_dir, "detail_pages", pace.files_per_batch)
    )
    events_df = observations_df.select(
        *PAGE_KEYS, "fetched_at", lit(False).alias("is_load")
    ).unionByName(loads_df.select(*PAGE_KEYS, "fetched_at", lit(True).alias("is_load")))
    compute_latency = partial(link_latency, limit_seconds=limit_seconds)
    run_col = col("run_id")
    hour_col = hour_partition("fetched_at")
    events_table = KeyedTable(
        spark,
        f"{output_dir}/link_events",
        events_df.schema,
        events_df.columns,
        run_col,
        period=hour_col,
    )
    schema = compute_latency(events_table.read(parts=())).schema
    latency_table = KeyedTable(
        spark,
        f"{output_dir}/link_latency",
        schema,
        PAGE_KEYS,
        run_col,
        period=hour_partition("first_seen_at"),
    )
    sink = make_upsert_recompute_sink(
        events_table, latency_table, PAGE_KEYS, compute_latency
    )
    run_stream(events_df, lambda batch_df: sink(batch_df.distinct()), output_dir, pace)
    return latency_table.read()
