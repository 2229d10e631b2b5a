"""Compare the operators for large groups and graphs with naive reference implementations."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, last, row_number

from casario.operators.archive import read_records
from casario.operators.captures import (
    latest_per_page,
    filter_loaded,
    deduplicate_hot_pages,
)
from casario.operators.graphs import connected_components, find_roots, traverse_paths
from casario.operators.monitoring import compute_capture_pacing, find_failure_streaks
from casario.operators.ordered import with_nearest, with_row_number
from casario.operators.quantiles import Quantile, aggregate
from casario.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, values


@pytest.mark.parametrize("small_group_rows", [0, 200, 20_000])
def test_quantiles_are_exact(spark, monkeypatch, small_group_rows):
    monkeypatch.setattr(
        "casario.operators.quantiles.SMALL_GROUP_ROWS", small_group_rows
    )
    rng = Random(0)
    groups = {
        "spread": [rng.lognormvariate(5, 3) for _ in range(2000)],
        "crowded": [1000 + rng.random() for _ in range(501)],
        "ties": [float(rng.choice([-2, 0, 0, 0, 7])) for _ in range(100)],
        "apart": [-1e12, 1e12],
        None: [3.0],
    }
    rows = [(key, value) for key, samples in groups.items() for value in samples] + [
        ("ties", None),
        ("none", None),
    ]
    quantiles = {
        f"q{index}": Quantile("x", p) for index, p in enumerate((0, 0.25, 0.5, 0.9, 1))
    }
    result = aggregate(
        spark.createDataFrame(rows, "key string, x double"),
        ["key"],
        n=count("x"),
        **quantiles,
    )
    expected = [
        {"key": key, "n": len(samples)}
        | {name: float(np.quantile(samples, q.p)) for name, q in quantiles.items()}
        for key, samples in groups.items()
    ]
    assert_same_rows(
        result, [*expected, {"key": "none", "n": 0} | dict.fromkeys(quantiles)]
    )


@pytest.fixture(scope="module")
def sparse_rows(spark):
    rng = Random(1)
    numbers = rng.sample(range(-500, 500), 300)
    rows = [(rng.choice("aab"), n, n if rng.random() < 0.1 else None) for n in numbers]
    return spark.createDataFrame(rows, "key string, n int, value int")


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("chunks_per_block", [None, 4])
def test_nearest_non_null_value_propagates_across_chunks(
    sparse_rows, following, chunks_per_block
):
    window = Window.partitionBy("key").orderBy(desc("n") if following else "n")
    nearest = last("value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk = floor(col("n") / 15)
    options = {"following": following, "chunks_per_block": chunks_per_block}
    result = with_nearest(
        sparse_rows, ["key"], ["n"], chunk, {"nearest": col("value")}, **options
    )
    assert_same_rows(result, sparse_rows.withColumn("nearest", nearest))


@pytest.fixture(scope="module")
def crowded_loads(spark):
    """Return sorted captures (mostly tied on timestamp, with dense and sparse IDs) and a DataFrame with duplicates."""
    rng, start = Random(2), datetime(2024, 1, 1)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 18, 42, 63)
        for _ in range(150)
    }
    timestamps = [
        start + timedelta(seconds=rng.choice([2, 2, 2, rng.randrange(40) / 8]))
        for _ in ids
    ]
    captures = sorted(
        (timestamp, capture_id, rng.choice([None, None, ""]))
        for timestamp, capture_id in zip(timestamps, ids)
    )
    captures_df = spark.createDataFrame(
        captures[::-1] + captures[::5],
        "fetched_at timestamp_ntz, capture_id long, html string",
    )
    return captures, captures_df.selectExpr("*", "'run' AS run_id", "'city' AS city")


def test_failure_streaks_break_timestamp_ties_by_capture_id(crowded_loads):
    captures, captures_df = crowded_loads
    streaks = [
        list(streak) for _, streak in groupby(captures, lambda capture: capture[2])
    ]
    expected = [
        {
            "first_capture_id": streak[0][1],
            "ended_at": streak[-1][0],
            "failures": len(streak),
            "recovered_at": next_streak[0][0],
        }
        for streak, next_streak in zip(streaks, [*streaks[1:], [[None]]])
        if streak[0][2] is None and len(streak) > 1
    ]
    assert_same_rows(find_failure_streaks(captures_df).select(*expected[0]), expected)


def test_captures_with_same_timestamp_have_zero_gaps(crowded_loads):
    captures, captures_df = crowded_loads
    gaps = [
        gap.total_seconds()
        for gap in np.diff([timestamp for timestamp, _, _ in captures])
    ]
    expected = {
        "captures": len(captures),
        "mean_gap_s": sum(gaps) / len(gaps),
        "short_gaps": gaps.count(0),
    }
    assert_same_rows(
        compute_capture_pacing(captures_df, pause_seconds=0.01).select(*expected),
        [expected],
    )


def test_rows_are_numbered_across_chunks(sparse_rows):
    window = Window.partitionBy("key")
    rank = row_number().over(window.orderBy("n"))
    group_size = count("*").over(window)
    expected = sparse_rows.withColumns({"rank": rank, "of": group_size})
    assert_same_rows(
        with_row_number(
            sparse_rows, ["key"], ["n"], floor(col("n") / 15), "rank", "of"
        ),
        expected,
    )


@pytest.mark.parametrize("blocks", [1, 2, 1000])
@pytest.mark.parametrize("max_nodes", [1, 2, 8, 21])
def test_traverses_paths_in_random_graph(spark, max_nodes, blocks):
    rng = Random(2)
    edges = {
        (scope, f"n/{n}"): f"n/{rng.randrange(420)}"
        for scope in "ab"
        for n in range(400)
    }
    starts = [(scope, f"n/{n}") for scope in "abc" for n in range(0, 420, 7)]
    expected = []
    for scope, start in starts:
        path, node = [], start
        while node is not None and node not in path and len(path) < max_nodes:
            path.append(node)
            node = edges.get((scope, node))
        expected += [
            {"run": scope, "start": start, "step": step, "node": node}
            for step, node in enumerate(path)
        ]
    edges_df = spark.createDataFrame(
        [(*key, successor) for key, successor in edges.items()],
        ["run", "node", "successor"],
    )
    starts_df = spark.createDataFrame(starts * 2, ["run", "start"])
    assert_same_rows(
        traverse_paths(
            starts_df, edges_df, "run", max_nodes, lambda node: F.hash(node) % blocks
        ),
        expected,
    )


@pytest.mark.parametrize("max_pages", [1, 10_000])
def test_deduplicating_hot_pages_preserves_latest_captures(spark, odd_dir, max_pages):
    captures_df = read_table(spark, odd_dir, "detail_pages")
    deduplicated_df = deduplicate_hot_pages(captures_df, max_pages)
    assert deduplicated_df.count() < filter_loaded(captures_df).count()
    assert_same_rows(
        latest_per_page(deduplicated_df), latest_per_page(filter_loaded(captures_df))
    )


def test_files_are_scanned_once_and_records_are_rebalanced_before_parsing(
    spark, odd_dir
):
    plan = get_executed_plan(read_records(read_table(spark, odd_dir, "bronze_files")))
    assert plan.count("FileScan") == 1
    assert plan.index("[fields#") < plan.index("REBALANCE")


def test_finds_roots_of_deep_and_wide_trees(spark):
    edges = [(n, n - 1) for n in range(1, 34)] + [(n, 100) for n in range(101, 120)]
    roots_df = find_roots(spark.createDataFrame(edges, ["node", "parent"]))
    assert values(roots_df, "node", "root", "depth") == [
        (n, 0, n) if n < 100 else (n, 100, 1) for n, _ in edges
    ]


def test_finds_connected_components_of_long_paths_with_random_node_ids(spark):
    nodes = Random(3).sample(range(600), 600)
    paths = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    components_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert values(components_df, "node", "component") == sorted(
        (n, min(path)) for path in paths for n in sorted(path)[1:]
    )
