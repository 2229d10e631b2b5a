"""Target tables for archived CSV files, shared by the batch and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casario.concurrency import run_concurrently
from casario.lineage import checkpoint_df
from casario.operators import archive
from casario.schemas import (
    ARCHIVE_BRONZE_SCHEMA,
    ARCHIVE_LEDGER_SCHEMA,
    ARCHIVE_QUARANTINE_SCHEMA,
)
from casario.sources.folders import read_parquet_or_empty
from casario.sources.run_folders import append_new


@dataclass(frozen=True)
class ArchiveStore:
    """The ``bronze``, ``quarantine`` and ``ledger`` tables under ``path``, each partitioned by run."""

    spark: SparkSession
    path: str

    def bronze(self) -> DataFrame:
        """Read the valid records."""
        return read_parquet_or_empty(
            self.spark, f"{self.path}/bronze", ARCHIVE_BRONZE_SCHEMA
        )

    def quarantine(self) -> DataFrame:
        """Read the rejected records, with their rejection reason and raw text."""
        return read_parquet_or_empty(
            self.spark, f"{self.path}/quarantine", ARCHIVE_QUARANTINE_SCHEMA
        )

    def ledger(self) -> DataFrame:
        """Read the ingestion ledger, which has one row per loaded file."""
        return read_parquet_or_empty(
            self.spark, f"{self.path}/ledger", ARCHIVE_LEDGER_SCHEMA
        )

    def ingest(self, files: DataFrame) -> None:
        """Load the files that are not yet in the ledger.

        The ledger is written last and appends skip existing keys, so an interrupted load can be safely retried.
        """
        new_files = files.join(self.ledger(), "file_path", "left_anti")
        records = checkpoint_df(archive.read_records(new_files))
        run_concurrently(
            self.spark,
            lambda: append_new(
                archive.accepted(records), f"{self.path}/bronze", archive.RECORD_KEYS
            ),
            lambda: append_new(
                archive.rejected(records),
                f"{self.path}/quarantine",
                archive.RECORD_KEYS,
            ),
        )
        append_new(
            archive.ledger(new_files, records), f"{self.path}/ledger", ["file_path"]
        )
