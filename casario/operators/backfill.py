"""Backfill a single typed listing history from all legacy and current output formats."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from casario.functions.text import is_digits, non_empty
from casario.operators.listings import extract_page_values
from casario.operators.silver import parse_bronze_columns
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import BRONZE_SCHEMA, RUN_BRONZE_SCHEMA
from casario.site import PORTAL, SiteProfile


def saved_pages_to_bronze(
    files: DataFrame, runs: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract bronze rows from the output of ``parse_saved_listing_paths``.

    Saved files have no timestamp, so ``scraped_at`` is set to the run's start time.
    """
    run_start_times = runs.select("run_id", col("started_at").alias("scraped_at"))
    return lookup_join(
        extract_page_values(files, site), run_start_times, ["run_id"], "left"
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the bronze rows of all sources, adding a ``source`` column and converting empty strings to null.

    ``reason`` is null for valid rows and otherwise states why the row is excluded from the history.
    """
    columns = [
        (
            non_empty(field.name).alias(field.name)
            if field.dataType == StringType()
            else field.name
        )
        for field in RUN_BRONZE_SCHEMA
    ]
    labelled_dfs = (
        df.select(*columns, lit(name).alias("source")) for name, df in sources.items()
    )
    reason = (
        when(col("run_id").isNull(), "no_run")
        .when(is_digits("listing_id"), None)
        .otherwise("bad_id")
    )
    return reduce(DataFrame.unionByName, labelled_dfs).withColumn("reason", reason)


def build_history(combined: DataFrame) -> DataFrame:
    """Deduplicate valid rows to the latest typed row per run and listing.

    Ties are broken by source and then by column values, both ascending.
    """
    order = [
        desc_nulls_last("scraped_at"),
        "source",
        *map(asc_nulls_last, BRONZE_SCHEMA.names),
    ]
    return parse_bronze_columns(
        first_per_key(
            combined.where("reason IS NULL"), ["listing_id", "run_id"], order
        ),
        "source",
    )


def quarantine(combined: DataFrame, rejected_records: DataFrame) -> DataFrame:
    """Union the distinct invalid rows, serialized as JSON in ``record``, with the rejected CSV records."""
    record = to_json(struct(*BRONZE_SCHEMA.names)).alias("record")
    invalid_rows = (
        combined.where("reason IS NOT NULL")
        .select("run_id", "source", "reason", record)
        .distinct()
    )
    return invalid_rows.unionByName(
        rejected_records.withColumn("source", lit("csv")), allowMissingColumns=True
    )


def _row_hash() -> Column:
    """Return the SHA-256 of a row's run id and bronze values, length-prefixed to keep the encoding unambiguous."""
    string_values = [col(name).cast("string") for name in RUN_BRONZE_SCHEMA.names]
    lengths = [
        coalesce(octet_length(value), lit(-1)).cast("string") for value in string_values
    ]
    return unhex(sha2(concat_ws(",", *lengths, *string_values), 256))


def count_rows_by_source(
    combined: DataFrame, history: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count the distinct ``kept``, ``superseded`` and ``quarantined`` rows per source."""
    valid_rows = (
        combined.where("reason IS NULL")
        .select("source", _row_hash().alias("digest"))
        .distinct()
    )
    indicators = (
        valid_rows.selectExpr("source", "0 AS kept", "1 AS usable", "0 AS quarantined")
        .union(history.selectExpr("source", "1", "0", "0"))
        .union(quarantined.selectExpr("source", "0", "0", "1"))
    )
    aggregations = (
        "sum(kept) AS kept",
        "sum(usable - kept) AS superseded",
        "sum(quarantined) AS quarantined",
    )
    return indicators.groupBy("source").agg(*map(expr, aggregations))
