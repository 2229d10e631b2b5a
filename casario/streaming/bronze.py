"""Streaming jobs for bronze rows and CSV snapshots. Each stores its tables and checkpoint in ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from casario.functions.values import price_eur
from casario.lineage import new_folder
from casario.operators.history import price_changes
from casario.operators.silver import get_latest_rows, filter_numeric_ids
from casario.schemas import RUN_BRONZE_SCHEMA
from casario.sources.archive_store import ArchiveStore
from casario.sources.files import read_empty_files, stream_csv_files
from casario.sources.keyed_table import KeyedTable, bucket_partition
from casario.sources.tables import repartition_if_few_splits, stream_table
from casario.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    make_upsert_recompute_sink,
    run_stream,
)


def stream_current_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each listing's latest raw row into ``listings``. A late-arriving row never overwrites a newer one."""
    output_dir = output_dir or new_folder(spark, "stream_current_listings")
    latest_first = [desc("scraped_at")]
    table = KeyedTable(
        spark,
        f"{output_dir}/listings",
        RUN_BRONZE_SCHEMA,
        ["listing_id"],
        bucket_partition("listing_id"),
        latest_first,
    )
    bronze_df = stream_table(spark, data_dir, "bronze_listings", pace.files_per_batch)
    run_stream(
        bronze_df,
        lambda batch_df: table.upsert(get_latest_rows(batch_df)),
        output_dir,
        pace,
    )
    return table.read()


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``alerts``, with one row per scrape whose price differs from the listing's previous price.

    The full price history is stored in ``prices`` so that late-arriving scrapes can update or retract earlier alerts.
    """
    output_dir = output_dir or new_folder(spark, "stream_price_changes")
    bronze_df = filter_numeric_ids(
        stream_table(spark, data_dir, "bronze_listings", pace.files_per_batch)
    )
    prices_df = bronze_df.select(
        "listing_id", "scraped_at", "run_id", price_eur("price").alias("price_eur")
    ).dropna()
    bucket_col = bucket_partition("listing_id")
    run_col = col("run_id")
    prices_table = KeyedTable(
        spark,
        f"{output_dir}/prices",
        prices_df.schema,
        ["listing_id", "scraped_at"],
        bucket_col,
        period=run_col,
    )
    alert_schema = price_changes(prices_table.read(parts=())).schema
    alerts_table = KeyedTable(
        spark,
        f"{output_dir}/alerts",
        alert_schema,
        ["listing_id", "changed_at"],
        bucket_col,
    )
    sink = make_upsert_recompute_sink(
        prices_table, alerts_table, ["listing_id"], price_changes
    )
    run_stream(prices_df, lambda batch_df: sink(batch_df.distinct()), output_dir, pace)
    return alerts_table.read()


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest each CSV snapshot once as crawlers deliver it, and return the ledger of per-file results.

    Monitors the run directories under ``files_dir`` if given, otherwise the ``bronze_files`` table. Writes the same
    tables as ``load_bronze_archive``.
    """
    store = ArchiveStore(
        spark, output_dir or new_folder(spark, "stream_archive_ingest")
    )

    def ingest_batch(batch_df: DataFrame) -> None:
        store.ingest(
            batch_df.unionByName(read_empty_files(spark, files_dir, "*.csv"))
            if files_dir
            else repartition_if_few_splits(batch_df)
        )

    if files_dir:
        files_df = stream_csv_files(spark, files_dir, pace.files_per_batch)
    else:
        files_df = stream_table(spark, data_dir, "bronze_files", pace.files_per_batch)
    run_stream(files_df, ingest_batch, store.path, pace)
    return store.ledger()
