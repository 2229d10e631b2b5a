"""Storage jobs for captures and snapshots: compaction, export, partition overwrite and archive ingestion."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from casario.concurrency import run_concurrently
from casario.lineage import new_folder
from casario.operators import archive
from casario.operators.captures import (
    count_attempts_per_page,
    latest_per_page,
    filter_loaded,
)
from casario.operators.skew import first_per_key
from casario.schemas import PAGE_KEYS
from casario.sources.archive_store import ArchiveStore
from casario.sources.files import read_csv_files
from casario.sources.run_folders import (
    read_snapshots,
    list_run_folders,
    write_runs,
    write_snapshots,
)
from casario.sources.tables import (
    last_run_id,
    filter_by_runs,
    read_documents,
    read_table,
)


def latest_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Compact the captures to the latest loaded one per page, and count the load attempts per page.

    Writes the retained captures with their HTML to ``captures``, partitioned by kind and run.
    """
    output_dir = output_dir or new_folder(spark, "latest_captures")

    def compact(kind: str) -> DataFrame:
        captures = read_table(spark, data_dir, f"{kind}_pages", runs)
        latest = latest_per_page(filter_loaded(captures)).withColumn(
            "html_length", length("html")
        )
        compacted = write_runs(
            latest, f"{output_dir}/captures/kind={kind}", covering=captures
        )
        pages = (
            count_attempts_per_page(captures)
            .join(compacted, list(PAGE_KEYS), "left")
            .withColumn("kind", lit(kind))
        )
        return pages.select(
            "kind",
            *PAGE_KEYS,
            "capture_id",
            "fetched_at",
            "html_length",
            "attempts",
            "failures",
        )

    result_pages, detail_pages = run_concurrently(
        spark, lambda: compact("result"), lambda: compact("detail")
    )
    return result_pages.unionByName(detail_pages)


def export_bronze_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Export the bronze rows to ``snapshots`` as CSV, partitioned by run, then read back and return the export."""
    path = f"{output_dir or new_folder(spark, 'export_bronze_csv')}/snapshots"
    bronze = read_table(spark, data_dir, "bronze_listings", runs)
    write_snapshots(bronze, path, read_table(spark, data_dir, "crawl_runs", runs))
    return read_snapshots(spark, path)


def replace_run_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the snapshots of ``runs`` (default: the latest run), keeping only the earliest scrape of each URL.

    Maintains ``bronze``, partitioned by run. Runs missing from it are first written unchanged; all other partitions
    are left untouched. Returns the full table.
    """
    path = f"{output_dir or new_folder(spark, 'replace_run_snapshot')}/bronze"
    bronze = read_table(spark, data_dir, "bronze_listings")
    write_runs(
        bronze.where(~col("run_id").isin(list(list_run_folders(spark, path)))), path
    )
    selected_rows = filter_by_runs(bronze, runs or [last_run_id(bronze)])
    return write_runs(
        first_per_key(selected_rows, PAGE_KEYS, ["scraped_at", "listing_id"]), path
    )


def load_bronze_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest archived CSV snapshots of any layout into one bronze table, and return that table.

    Reads the run folders under ``files_dir`` if given, otherwise the ``bronze_files`` table. Maintains ``bronze``,
    ``quarantine`` for malformed records and a ``ledger`` of ingested files, so that no file is loaded twice.
    """
    files = (
        read_csv_files(spark, files_dir)
        if files_dir
        else read_documents(spark, data_dir, "bronze_files")
    )
    store = ArchiveStore(spark, output_dir or new_folder(spark, "load_bronze_archive"))
    store.ingest(files)
    return store.bronze().drop("record_num")


def audit_csv_layouts(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Report the layout of each archived CSV file and whether its records match its header."""
    files = (
        read_csv_files(spark, files_dir)
        if files_dir
        else read_documents(spark, data_dir, "bronze_files")
    )
    return archive.audit_layouts(files)
