"""Operators on capture tables, which hold one row per attempt to load a page. Null HTML means the attempt failed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, max_by, struct

from casario.operators.skew import first_per_key
from casario.schemas import PAGE_KEYS


def filter_loaded(captures: DataFrame) -> DataFrame:
    """Return the captures with non-null ``html``, including empty pages."""
    return captures.where(col("html").isNotNull())


def filter_failed(captures: DataFrame) -> DataFrame:
    """Return the failed captures, without the ``html`` column."""
    return captures.where(col("html").isNull()).drop("html")


def with_load_status(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with an ``is_loaded`` flag."""
    return captures.withColumn("is_loaded", col("html").isNotNull()).drop("html")


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Keep one row per ``capture_id``. Rows with the same id are duplicates caused by redelivery."""
    return first_per_key(captures, ["capture_id"], ["capture_id"])


def latest_per_page(captures: DataFrame) -> DataFrame:
    """Return the latest capture per run and URL. Extract fields before calling this to avoid shuffling HTML."""
    return first_per_key(captures, PAGE_KEYS, [desc("fetched_at"), desc("capture_id")])


def deduplicate_hot_pages(captures: DataFrame, max_pages: int = 10_000) -> DataFrame:
    """Return the loaded captures, keeping only the latest for the ``max_pages`` most frequently loaded pages.

    This avoids parsing promoted listings repeatedly. The list of hot pages is bounded, so it is broadcast and no HTML
    is shuffled. ``latest_per_page`` is still required to deduplicate the remaining pages.
    """
    captures = filter_loaded(captures)
    latest_capture_id = max_by("capture_id", struct("fetched_at", "capture_id")).alias(
        "_latest"
    )
    duplicated_pages = (
        captures.groupBy(*PAGE_KEYS)
        .agg(latest_capture_id, count("*").alias("_loads"))
        .where("_loads > 1")
    )
    hot_pages = duplicated_pages.orderBy(desc("_loads"), *PAGE_KEYS).limit(max_pages)
    joined = captures.join(broadcast(hot_pages), list(PAGE_KEYS), "left")
    return joined.where("_latest IS NULL OR _latest = capture_id").select(
        captures.columns
    )


def get_loaded_urls(captures: DataFrame) -> DataFrame:
    """Return the distinct ``(run_id, url)`` pairs that loaded at least once."""
    return filter_loaded(captures).select(*PAGE_KEYS).distinct()


def count_attempts_per_page(captures: DataFrame) -> DataFrame:
    """Count the distinct ``attempts`` and ``failures`` per run and URL, with the ``last_attempt_at`` timestamp."""
    return (
        with_load_status(
            captures.select("capture_id", *PAGE_KEYS, "fetched_at", "html")
        )
        .distinct()
        .groupBy(*PAGE_KEYS)
        .agg(
            count("*").alias("attempts"),
            count_if(~col("is_loaded")).alias("failures"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
