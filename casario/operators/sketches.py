"""Approximate aggregations using compact, mergeable sketches that each task builds independently."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    substring,
    to_date,
    xxhash64,
)

from casario.lineage import written
from casario.operators.silver import filter_numeric_ids
from casario.operators.skew import lookup_join

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# Five URLs per 64-bit word, with five bits each, give a false positive rate of about 1%.
_URLS_PER_WORD = 5
_BITS_PER_URL = 5
# Padding keeps a small Bloom filter from saturating by chance.
_PADDING_WORDS = 256

# With this many counters, the frequent-items sketch has an error below 0.1% of the row count.
_MAX_TRACKED_URLS = 4096


def build_listing_sketches(bronze: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the listing ids per city and month."""
    month = substring(to_date("scraped_at").cast("string"), 1, len("yyyy-MM")).alias(
        "month"
    )
    sketch = hll_sketch_agg("listing_id", _HLL_LOG_REGISTERS)
    return filter_numeric_ids(bronze).groupBy("city", month).agg(sketch.alias("sketch"))


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct listings per city and month, per city, per month and overall."""
    level = get(lit(["city_month", "city", "month", "all"]), grouping_id().cast("int"))
    return (
        sketches.cube("city", "month")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listings"),
        )
        .select("level", "city", "month", "listings")
    )


def estimate_price_quantiles(
    silver: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate price percentiles per run, operation and property type, with a rank error of at most 0.1%."""
    keys = ["run_id", "operation", "property_type"]
    estimates = percentile_approx(
        "price_eur", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        silver.groupBy(keys)
        .agg(count("price_eur").alias("listings"), estimates.alias("prices"))
        .where(col("listings") > 0)
        .select(
            *keys,
            "listings",
            *[
                get("prices", i).alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_frequent_urls(links: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the URLs whose estimated ``occurrences`` are at least ``min_share`` of their run's ``total_links``."""
    top_urls = call_function(
        "approx_top_k", col("url"), lit(int(2 / min_share)), lit(_MAX_TRACKED_URLS)
    )
    return (
        links.groupBy("run_id")
        .agg(top_urls.alias("leaders"), count("*").alias("total_links"))
        .select("run_id", inline("leaders").alias("url", "occurrences"), "total_links")
        .where(col("occurrences") >= min_share * col("total_links"))
    )


def _bloom_word_index(url_hash: Column) -> Column:
    return pmod(url_hash, col("words")).alias("word")


def _bloom_bit_mask(url_hash: Column) -> Column:
    positions = [
        pmod(F.hash(url_hash, lit(seed)), lit(64)) for seed in range(_BITS_PER_URL)
    ]
    one = lit(1).cast("long")
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, position) for position in positions],
    )


def build_seen_filter(seen_urls: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of each run's URLs, as ``(run_id, words, word, bits)`` rows.

    All bits of a URL fall in one 64-bit word. The filter is therefore a regular table, built with an aggregation and
    probed with a join, and never has to fit on a single machine.
    """
    url_hash = xxhash64("url")
    num_words = (
        ceil(hll_sketch_estimate(hll_sketch_agg(url_hash)) / _URLS_PER_WORD)
        + _PADDING_WORDS
    )
    with_filter_size = lookup_join(
        seen_urls,
        written(seen_urls.groupBy("run_id").agg(num_words.alias("words"))),
        ["run_id"],
    )
    return with_filter_size.groupBy("run_id", "words", _bloom_word_index(url_hash)).agg(
        bit_or(_bloom_bit_mask(url_hash)).alias("bits")
    )


def probe_seen_filter(links: DataFrame, seen_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is true for every link in the Bloom filter, with about 1% false positives."""
    url_hash = xxhash64("url")
    with_filter_size = lookup_join(
        links,
        written(seen_filter.select("run_id", "words").distinct()),
        ["run_id"],
        "left",
    )
    probes = with_filter_size.select(
        *links.columns,
        _bloom_word_index(url_hash),
        _bloom_bit_mask(url_hash).alias("mask"),
    )
    maybe_seen = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return lookup_join(probes, seen_filter, ["run_id", "word"], "left").select(
        *links.columns, maybe_seen.alias("maybe_seen")
    )
