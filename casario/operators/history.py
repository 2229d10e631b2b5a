"""Listing history across runs. Every window partition and array here holds at most one entry per run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from casario.functions.times import time_bucket
from casario.lineage import checkpoint_df, written
from casario.operators.ordered import with_nearest
from casario.operators.silver import (
    STATE_COLUMNS,
    get_latest_rows,
    parse_bronze_columns,
    filter_numeric_ids,
)
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import MARKET_KEYS

_PRICE_CHUNK_SECONDS = 10


def build_listing_states(bronze: DataFrame) -> DataFrame:
    """Return each listing's latest typed row with ``sightings``, its latest ``scraped_at`` in each run."""
    scrapes = filter_numeric_ids(bronze).select("listing_id", "run_id", "scraped_at")
    return parse_bronze_columns(get_latest_rows(bronze)).join(
        _collect_observations(scrapes), "listing_id"
    )


def _collect_observations(scrapes: DataFrame) -> DataFrame:
    latest_per_run = scrapes.groupBy("listing_id", "run_id").agg(
        F.max("scraped_at").alias("scraped_at")
    )
    observations = sort_array(collect_list(struct("run_id", "scraped_at")))
    return latest_per_run.groupBy("listing_id").agg(observations.alias("sightings"))


def merge_states(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming listing states with the existing states of the same listings, regardless of arrival order."""
    incoming = checkpoint_df(incoming)
    combined = incoming.unionByName(existing.join(incoming, "listing_id", "left_semi"))
    latest = first_per_key(
        combined.drop("sightings"), ["listing_id"], [desc("scraped_at")]
    )
    return latest.join(
        _collect_observations(combined.select("listing_id", inline("sightings"))),
        "listing_id",
    )


def summarise_states(states: DataFrame) -> DataFrame:
    """Replace each listing state's ``sightings`` with ``first_seen_at``, ``first_run_id`` and ``runs_seen``."""
    return states.select(
        "listing_id",
        "run_id",
        *STATE_COLUMNS,
        array_min("sightings.scraped_at").alias("first_seen_at"),
        array_min("sightings.run_id").alias("first_run_id"),
        size("sightings").cast("long").alias("runs_seen"),
    )


def filter_upsert_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep incoming rows that are new listings (``action`` "inserted") or newer than the existing row ("updated")."""
    stored_at = col("_stored_at")
    return (
        incoming.join(
            existing.select("listing_id", col("scraped_at").alias("_stored_at")),
            "listing_id",
            "left",
        )
        .where(stored_at.isNull() | (col("scraped_at") > stored_at))
        .select(
            *incoming.columns,
            when(stored_at.isNull(), "inserted").otherwise("updated").alias("action"),
        )
    )


def build_price_versions(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history: one row per listing and period of constant price, with its ``sightings``."""
    time_window = Window.partitionBy("listing_id").orderBy("scraped_at")
    version_window = Window.partitionBy("listing_id").orderBy("version")
    return (
        silver.where(col("price_eur").isNotNull())
        .withColumn(
            "is_change",
            ~col("price_eur").eqNullSafe(lag("price_eur").over(time_window)),
        )
        .withColumn("version", count_if("is_change").over(time_window).cast("int"))
        .groupBy("listing_id", "version", "price_eur")
        .agg(
            F.min("scraped_at").alias("valid_from"),
            count("*").alias("observations"),
            sort_array(collect_list(struct("run_id", "scraped_at"))).alias("sightings"),
        )
        .select(
            "listing_id",
            "version",
            "price_eur",
            lag("price_eur").over(version_window).alias("previous_price_eur"),
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            "observations",
            "sightings",
        )
    )


def merge_price_versions(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """Rebuild existing price versions with additional silver rows, which may be late-arriving or duplicates."""
    existing = versions.select("listing_id", "price_eur", inline("sightings"))
    combined = existing.unionByName(silver.select(*existing.columns))
    return build_price_versions(
        first_per_key(combined, ["listing_id", "run_id"], [desc("scraped_at")])
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Given distinct priced scrapes, return those whose ``price_eur`` differs from the listing's previous scrape.

    The input has one row per scrape rather than per run, so promoted listings cause skew and rows are sorted in chunks.
    """
    chunk = time_bucket(col("scraped_at"), _PRICE_CHUNK_SECONDS)
    lag_columns = {"old_price_eur": col("price_eur")}
    with_previous = with_nearest(
        prices,
        ["listing_id"],
        ["scraped_at"],
        chunk,
        lag_columns,
        chunks_per_block=10_000,
    )
    return with_previous.where(col("old_price_eur") != col("price_eur")).select(
        "listing_id",
        col("scraped_at").alias("changed_at"),
        "run_id",
        "old_price_eur",
        col("price_eur").alias("new_price_eur"),
    )


def with_market_runs(silver: DataFrame) -> DataFrame:
    """Add ``run_num``, ``previous_run_id`` and ``next_run_id``, based on the runs that covered each row's market.

    The input is checkpointed, so pass only the required columns.
    """
    silver = checkpoint_df(silver)
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy("run_id")
    run_columns = {
        "run_num": row_number().over(market_window),
        "previous_run_id": lag("run_id").over(market_window),
        "next_run_id": lead("run_id").over(market_window),
    }
    market_runs = written(
        silver.select(*MARKET_KEYS, "run_id").distinct().withColumns(run_columns)
    )
    return lookup_join(silver, market_runs, [*MARKET_KEYS, "run_id"])


def snapshot_diff(silver: DataFrame) -> DataFrame:
    """Return the listings that were added, removed or repriced between consecutive runs of each market."""
    listing_window = Window.partitionBy("listing_id", *MARKET_KEYS).orderBy("run_num")
    price = col("price_eur")
    null_price = lit(None).cast("long")
    snapshots = with_market_runs(
        silver.select(*MARKET_KEYS, "run_id", "listing_id", "price_eur")
    ).withColumns(
        {
            "was_there": lag("run_num")
            .over(listing_window)
            .eqNullSafe(col("run_num") - 1),
            "stays": lead("run_num")
            .over(listing_window)
            .eqNullSafe(col("run_num") + 1),
            "last_price": lag(price).over(listing_window),
        }
    )
    previous_run_diff = struct(
        "run_id",
        "listing_id",
        "previous_run_id",
        when(~col("was_there"), "arrived")
        .when(col("last_price") != price, "repriced")
        .alias("change"),
        when(col("was_there"), col("last_price")).alias("old_price_eur"),
        price.alias("new_price_eur"),
    )
    next_run_diff = struct(
        col("next_run_id").alias("run_id"),
        "listing_id",
        col("run_id").alias("previous_run_id"),
        when(~col("stays"), "departed").alias("change"),
        price.alias("old_price_eur"),
        null_price.alias("new_price_eur"),
    )
    diffs = snapshots.select(
        *MARKET_KEYS, inline(array(previous_run_diff, next_run_diff))
    )
    return diffs.dropna(subset=["run_id", "previous_run_id", "change"])


def build_listing_spells(silver: DataFrame) -> DataFrame:
    """Return one row per spell, a sequence of consecutive market runs containing a listing (gaps and islands).

    ``ended`` is true if the market has a run after the spell.
    """
    listing_window = Window.partitionBy("listing_id", *MARKET_KEYS).orderBy("run_num")
    return (
        with_market_runs(
            silver.select(
                *MARKET_KEYS, "run_id", "listing_id", to_date("scraped_at").alias("day")
            )
        )
        .withColumn("runs_missed", col("run_num") - row_number().over(listing_window))
        .groupBy("listing_id", *MARKET_KEYS, "runs_missed")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            count("*").cast("int").alias("runs"),
            date_diff(max_by("day", "run_num"), min_by("day", "run_num")).alias("days"),
            bool_and(col("next_run_id").isNotNull()).alias("ended"),
        )
        .select(
            "listing_id",
            "first_run_id",
            "last_run_id",
            *MARKET_KEYS,
            "runs",
            "days",
            "ended",
        )
    )


def compute_survival_curves(spells: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per operation and property type, with one row per spell duration in days."""
    curve_window = Window.partitionBy("operation", "property_type")
    return (
        spells.groupBy("operation", "property_type", "days")
        .agg(
            count_if("ended").alias("departed"),
            count_if(~col("ended")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(col("departed") + col("censored")).over(
                curve_window.orderBy(desc("days"))
            ),
        )
        .withColumn(
            "survival",
            product(1 - col("departed") / col("at_risk")).over(
                curve_window.orderBy("days")
            ),
        )
        .select(
            "operation",
            "property_type",
            "days",
            "at_risk",
            "departed",
            "censored",
            "survival",
        )
    )


def build_listing_timeline(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each listing's first and last run and its run count, overall (``runs``) and per source (``<source>_runs``)."""
    observations = reduce(
        DataFrame.unionByName,
        [
            df.select("listing_id", "run_id", lit(name).alias("source"))
            for name, df in sources.items()
        ],
    )
    per_run = (
        filter_numeric_ids(observations)
        .where(col("run_id").isNotNull())
        .groupBy("listing_id", "run_id")
        .agg(*[bool_or(col("source") == name).alias(name) for name in sources])
    )
    return per_run.groupBy("listing_id").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        count("*").alias("runs"),
        *[count_if(name).alias(f"{name}_runs") for name in sources],
    )
