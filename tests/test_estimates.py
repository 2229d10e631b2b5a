"""Tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from casario.operators import sketches
from casario.plans import estimates
from casario.sources.versions import write_version
from tests import brute_force
from tests.brute_force import page_key, group_rows
from tests.support import files_under, collect_rows, run_reference_sql, table_rows


def test_distinct_listings(spark, data_dir):
    ids_by_group = defaultdict(set)
    for row in brute_force.filter_valid_id_rows(
        table_rows(data_dir, "bronze_listings")
    ):
        city = row["city"]
        month = f"{row['scraped_at']:%Y-%m}"
        for group in (
            ("city_month", city, month),
            ("city", city, None),
            ("month", None, month),
            ("all", None, None),
        ):
            ids_by_group[group].add(row["listing_id"])
    approx_counts = {
        tuple(row[:3]): row.listings
        for row in estimates.approx_distinct_listings(spark, data_dir).collect()
    }
    assert approx_counts.keys() == ids_by_group.keys()
    assert all(
        abs(approx_counts[group] - len(ids)) <= max(2, 0.05 * len(ids))
        for group, ids in ids_by_group.items()
    )


def test_price_quantiles(spark, data_dir):
    priced_rows = [
        row
        for row in run_reference_sql(data_dir, "silver_listings").to_pylist()
        if row["price_eur"]
    ]
    groups = group_rows(priced_rows, "run_id", "operation", "property_type")
    for row in estimates.approx_price_quantiles(spark, data_dir).collect():
        prices = sorted(listing["price_eur"] for listing in groups.pop(tuple(row[:3])))
        assert row.listings == len(prices)
        for percentile in (10, 25, 50, 75, 90):
            min_rank = bisect_left(prices, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(prices, row[f"p{percentile}"])
            tolerance = 0.01 * len(prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(prices)
                <= max_rank + tolerance
            )
    assert not groups


def test_frequent_links(spark, data_dir):
    links = brute_force.listing_links(data_dir)
    totals = Counter(link["run_id"] for link in links)
    estimates_by_key = {
        page_key(row): row
        for row in collect_rows(estimates.frequent_links(spark, data_dir))
    }
    for (run_id, url), count in Counter(map(page_key, links)).items():
        if row := estimates_by_key.pop((run_id, url), None):
            assert row["total_links"] == totals[run_id]
            assert abs(row["occurrences"] - count) <= 0.005 * totals[run_id] <= count
        else:
            assert count <= 0.01 * totals[run_id]
    assert not estimates_by_key


def test_frequent_links_when_cardinality_exceeds_sketch_capacity(spark):
    url = (
        when(col("id") % 99 == 0, "promoted")
        .when(col("id") % 201 == 1, "common")
        .otherwise(F.hex("id"))
    )
    links_df = spark.range(300_000).select(lit("a").alias("run_id"), url.alias("url"))
    [row] = sketches.find_frequent_urls(links_df).collect()
    assert row.url == "promoted" and abs(row.occurrences - 3031) <= 1500


def test_seen_filter(spark, data_dir):
    seen_keys = set(map(page_key, table_rows(data_dir, "seen_links")))
    rows = collect_rows(estimates.approx_seen_filter(spark, data_dir))
    assert sorted(map(page_key, rows)) == sorted(
        set(map(page_key, brute_force.listing_links(data_dir)))
    )
    assert all(row["maybe_seen"] for row in rows if page_key(row) in seen_keys)
    false_positive_flags = [
        row["maybe_seen"] for row in rows if page_key(row) not in seen_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_large_seen_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    links_df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS run_id", "hex(id) AS url", "id"
    )
    filter_df = write_version(
        sketches.build_seen_filter(links_df.where("id < 300000")),
        str(tmp_path),
        "run_id",
    )
    assert sum(map(len, files_under(tmp_path).values())) <= 4 * 300_000
    positives_df = sketches.probe_seen_filter(links_df, filter_df).where("maybe_seen")
    assert positives_df.where("id < 300000").count() == 300_000
    assert positives_df.where("id >= 300000").count() <= 0.015 * 100_000
