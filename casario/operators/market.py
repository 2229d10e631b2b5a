"""Market metrics. ``silver`` has one row per run and listing; ``listings`` has one row per listing."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    date_diff,
    desc,
    desc_nulls_last,
    exp,
    explode,
    first,
    lag,
    lit,
    log,
    lower,
    percentile,
    regexp_replace,
    to_date,
    when,
)

from casario.functions.text import WHITESPACE_PATTERN
from casario.lineage import checkpoint_df, written
from casario.operators.history import with_market_runs
from casario.operators.quantiles import Quantile, aggregate
from casario.operators.silver import with_unit_price
from casario.operators.skew import first_per_key, lookup_join, top_per_key
from casario.schemas import MARKET_KEYS


def price_per_m2_by_parish(listings: DataFrame) -> DataFrame:
    """Compute the median price and the median and mean unit price per market, parish and number of bedrooms."""
    keys = [*MARKET_KEYS, "parish", "bedrooms"]
    return aggregate(
        with_unit_price(listings).select(*keys, "price_eur", "eur_m2"),
        keys,
        listings=count("*"),
        median_price_eur=Quantile("price_eur"),
        median_eur_m2=Quantile("eur_m2"),
        mean_eur_m2=avg("eur_m2"),
    )


def summarise_market(silver: DataFrame) -> DataFrame:
    """Compute listing counts and median prices per run at three rollup levels: operation, property type and city."""
    level = col("level")
    rollup_rows = (
        silver.select(
            "run_id",
            *MARKET_KEYS,
            "price_eur",
            (col("price_eur") / col("area_m2")).alias("eur_m2"),
        )
        .withColumn("level", explode(lit(list(MARKET_KEYS))))
        .withColumn("property_type", when(level != "operation", col("property_type")))
        .withColumn("city", when(level == "city", col("city")))
    )
    return aggregate(
        rollup_rows,
        ["run_id", "level", *MARKET_KEYS],
        listings=count("*"),
        priced=count("price_eur"),
        median_price_eur=Quantile("price_eur"),
        median_eur_m2=Quantile("eur_m2"),
    )


def compute_price_cuts(silver: DataFrame) -> DataFrame:
    """Count cuts and rises against each listing's previous price per run and market, with the median relative cut."""
    previous_price = lag("price_eur").over(
        Window.partitionBy("listing_id").orderBy("scraped_at")
    )
    relative_drop = col("fall")
    comparisons = (
        silver.where(col("price_eur").isNotNull())
        .select(
            "run_id",
            *MARKET_KEYS,
            ((previous_price - col("price_eur")) / previous_price).alias("fall"),
        )
        .where(relative_drop.isNotNull())
        .withColumn("cut", when(relative_drop > 0, relative_drop))
    )
    return aggregate(
        comparisons,
        ["run_id", *MARKET_KEYS],
        compared=count("*"),
        cuts=count("cut"),
        rises=count_if(relative_drop < 0),
        cut_share=count("cut") / count("*"),
        median_cut=Quantile("cut"),
    )


def matched_price_index(silver: DataFrame, max_price_ratio: int = 2) -> DataFrame:
    """Compute a chained price index per operation and city from listings priced in two consecutive runs of that series.

    Prices that differ by more than a factor of ``max_price_ratio`` are excluded as typos. Listings are pre-aggregated
    per pair of runs, so the windows over a series only process those aggregates.
    """
    series_keys = ["operation", "city"]
    listing_window = Window.partitionBy("listing_id", *series_keys).orderBy("run_id")
    new = col("price_eur")
    old = lag("price_eur").over(listing_window)
    log_ratio = when(
        (new <= max_price_ratio * old) & (old <= max_price_ratio * new), log(new / old)
    )
    run_pairs = (
        silver.select(
            *series_keys,
            "run_id",
            lag("run_id").over(listing_window).alias("since"),
            log_ratio.alias("log_ratio"),
        )
        .groupBy(*series_keys, "run_id", "since")
        .agg(count("log_ratio").alias("matched"), avg("log_ratio").alias("log_step"))
    )
    series_window = Window.partitionBy(*series_keys).orderBy("run_id")
    is_consecutive = (col("since") == lag("run_id").over(series_window)) & (
        col("matched") > 0
    )
    steps = first_per_key(
        run_pairs, [*series_keys, "run_id"], [desc_nulls_last("since")]
    ).withColumns(
        {
            name: when(is_consecutive, col(name)).otherwise(0)
            for name in ("matched", "log_step")
        }
    )
    return steps.select(
        *series_keys,
        "run_id",
        "matched",
        exp("log_step").alias("step_ratio"),
        (100 * exp(F.sum("log_step").over(series_window))).alias("price_index"),
    )


def compute_rental_yield(listings: DataFrame) -> DataFrame:
    """Compute gross yield as annual median rent over median sale price, both per square metre, for parishes with both."""
    keys = ["city", "parish", "property_type"]
    unit_prices = [
        when(col("operation") == operation, col("eur_m2")).alias(operation)
        for operation in ("sale", "rent")
    ]
    parish_stats = aggregate(
        with_unit_price(listings)
        .where(col("parish").isNotNull())
        .select(*keys, *unit_prices),
        keys,
        sale_listings=count("sale"),
        rent_listings=count("rent"),
        sale_eur_m2=Quantile("sale"),
        rent_eur_m2=Quantile("rent"),
    )
    with_sale_and_rent = parish_stats.where(
        (col("sale_listings") > 0) & (col("rent_listings") > 0)
    )
    return with_sale_and_rent.withColumn(
        "gross_yield", 12 * col("rent_eur_m2") / col("sale_eur_m2")
    )


def compute_agency_share(listings: DataFrame) -> DataFrame:
    """Compute each agency's share of listings and its rank per city, matching names case-insensitively.

    Ranks are computed over a city's distinct listing counts, of which there are at most ``sqrt(2n)`` for ``n`` listings.
    """
    agency_counts = checkpoint_df(
        listings.where(col("agency").isNotNull())
        .groupBy("city", lower("agency").alias("agency"))
        .agg(count("*").alias("listings"))
    )
    city_window = Window.partitionBy("city")
    num_larger_agencies = F.sum("count").over(
        city_window.orderBy(desc("listings"))
    ) - col("count")
    ranking_columns = {
        "share": col("listings")
        / F.sum(col("listings") * col("count")).over(city_window),
        "agency_rank": (num_larger_agencies + 1).cast("int"),
    }
    rank_lookup = (
        agency_counts.groupBy("city", "listings")
        .count()
        .withColumns(ranking_columns)
        .drop("count")
    )
    return lookup_join(agency_counts, rank_lookup, ["city", "listings"])


def listing_staleness(silver: DataFrame) -> DataFrame:
    """Summarise the days since listings were last updated, per run, operation and city.

    Update dates have no year, so ages have at most a few thousand distinct values and Spark's built-in ``percentile``
    is safe to use.
    """
    return (
        silver.withColumn("age", date_diff(to_date("scraped_at"), "updated_on"))
        .groupBy("run_id", "operation", "city")
        .agg(
            count("*").alias("listings"),
            count("age").alias("dated"),
            percentile("age", 0.5).alias("median_age_days"),
            percentile("age", 0.9).alias("p90_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def find_price_outliers(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find listings whose unit price is more than ``iqr_multiplier`` interquartile ranges outside their market's quartiles."""
    priced = checkpoint_df(
        with_unit_price(listings).select("listing_id", *MARKET_KEYS, "eur_m2")
    )
    quartiles = aggregate(
        priced.drop("listing_id"),
        MARKET_KEYS,
        q1=Quantile("eur_m2", 0.25),
        q3=Quantile("eur_m2", 0.75),
    )
    unit_price = col("eur_m2")
    q1 = col("q1")
    q3 = col("q3")
    side = when(unit_price < q1 - iqr_multiplier * (q3 - q1), "low").when(
        unit_price > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    return (
        lookup_join(priced, written(quartiles), MARKET_KEYS)
        .withColumn("side", side)
        .where(col("side").isNotNull())
    )


def find_best_value_listings(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` listings with the lowest unit price per market and parish, from each market's latest run."""
    keys = [*MARKET_KEYS, "parish"]
    with_runs = with_market_runs(
        silver.select(*keys, "run_id", "listing_id", "price_eur", "area_m2")
    )
    current_listings = with_unit_price(
        with_runs.where(col("next_run_id").isNull() & col("parish").isNotNull())
    )
    top_listings = top_per_key(
        current_listings, keys, ["eur_m2", "listing_id"], top_n, "value_rank"
    )
    return top_listings.select(
        *keys, "value_rank", "listing_id", "price_eur", "area_m2", "eur_m2"
    )


def _normalise_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC with a UDF, since Spark has no built-in function for it."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", value) for value in texts.to_pylist()],
            pa.string(),
        )

    return to_nfc(text)


def canonical_parishes(silver: DataFrame) -> DataFrame:
    """Map each parish spelling to the most frequent variant that differs only in case, whitespace or Unicode composition."""
    spellings = (
        silver.where(col("parish").isNotNull())
        .groupBy("city", "parish")
        .agg(count("*").alias("uses"))
    )
    normalised_name = regexp_replace(
        lower(_normalise_nfc(col("parish"))), f"{WHITESPACE_PATTERN}+", " "
    )
    frequency_window = Window.partitionBy("city", "name").orderBy(
        desc("uses"), "parish"
    )
    normalised = spellings.withColumn("name", normalised_name)
    return normalised.select(
        "city",
        "parish",
        first("parish").over(frequency_window).alias("canonical_parish"),
        "uses",
    )
