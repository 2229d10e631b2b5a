"""Sink tables for the listings stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casario.concurrency import run_concurrently
from casario.lineage import cached
from casario.operators.captures import deduplicate_captures
from casario.operators.listings import split_attempts
from casario.operators.skew import first_per_key
from casario.schemas import CAPTURE_BRONZE_SCHEMA, FAILED_CAPTURES_SCHEMA, PAGE_KEYS
from casario.sources.keyed_table import KeyedTable, hour_partition

_EARLIEST_CAPTURE_ORDER = ("scraped_at", "capture_id")


class ListingStore:
    """The ``bronze`` and ``rejects`` keyed tables under ``path``, each partitioned by run and then by capture hour.

    ``bronze`` holds the earliest successful capture for each run and URL, and ``rejects`` holds every failed capture.
    Both can be read while a stream writes to them.
    """

    def __init__(self, spark: SparkSession, path: str):
        run_id = col("run_id")
        self.bronze = KeyedTable(
            spark,
            f"{path}/bronze",
            CAPTURE_BRONZE_SCHEMA,
            PAGE_KEYS,
            run_id,
            _EARLIEST_CAPTURE_ORDER,
            hour_partition("scraped_at"),
        )
        self.rejects = KeyedTable(
            spark,
            f"{path}/rejects",
            FAILED_CAPTURES_SCHEMA,
            ["run_id", "capture_id"],
            run_id,
            period=hour_partition("fetched_at"),
        )

    def add(self, attempts: DataFrame) -> None:
        """Upsert the output of ``extract_attempts``. Handles out-of-order and duplicate attempts."""
        with cached(attempts):
            listings, failures = split_attempts(attempts)
            run_concurrently(
                self.bronze.spark,
                lambda: self.bronze.upsert(
                    first_per_key(listings, PAGE_KEYS, _EARLIEST_CAPTURE_ORDER)
                ),
                lambda: self.rejects.upsert(deduplicate_captures(failures)),
            )
