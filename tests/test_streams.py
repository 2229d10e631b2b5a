"""Streaming jobs must produce the same tables regardless of input order, batching and restarts."""

from random import Random

import pytest

from casario.catalog import jobs
from casario.sources.listing_store import ListingStore
from casario.streaming import runner
from casario.streaming.bronze import stream_archive_ingest, stream_price_changes
from casario.streaming.captures import (
    stream_capture_health,
    stream_crawl_sessions,
    stream_listings,
)
from casario.streaming.runner import TriggerConfig
from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    backdate,
    make_capture,
    make_listing_page,
    make_bronze_row,
    run_reference_sql,
    table_rows,
    values,
)
from tests.test_results import BRUTE_FORCE_REFERENCES, SQL_REFERENCES

STREAM_INPUT_TABLES = {
    "stream_listings": ["detail_pages"],
    "stream_new_links": ["result_pages"],
    "stream_capture_health": ["detail_pages"],
    "stream_crawl_sessions": ["detail_pages"],
    "stream_link_latency": ["detail_pages", "result_pages"],
    "stream_current_listings": ["bronze_listings"],
    "stream_price_changes": ["bronze_listings"],
    "stream_archive_ingest": ["bronze_files"],
}


def delete_last_commit(output_dir):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "_progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_matches_reference_despite_out_of_order_batches_crash_and_backdated_file(
    spark, odd_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"

    def append_and_run(*splits, days_old=0):
        for table in STREAM_INPUT_TABLES[name]:
            rows = table_rows(odd_dir, table)
            for split in splits:
                add_parquet_file(
                    data_dir,
                    table,
                    Random(0).sample(rows, len(rows))[split::3],
                    days_old,
                )
        return jobs()[name](
            spark, str(data_dir), str(output_dir), TriggerConfig(files_per_batch=1)
        )

    append_and_run(0, 1)
    delete_last_commit(output_dir)
    expected = (
        run_reference_sql(odd_dir, SQL_REFERENCES[name]).to_pylist()
        if name in SQL_REFERENCES
        else BRUTE_FORCE_REFERENCES[name](odd_dir)
    )
    assert_same_rows(append_and_run(2, days_old=30), expected)

    if name == "stream_listings":
        failures = [
            row
            for row in brute_force.attempts(odd_dir, "detail_pages")
            if row["html"] is None
        ]
        assert_same_rows(ListingStore(spark, str(output_dir)).rejects.read(), failures)


def test_late_capture_merges_two_sessions(spark, tmp_path):
    def append_and_run(*seconds):
        add_parquet_file(
            tmp_path,
            "detail_pages",
            [make_capture(second, "a", "url", "") for second in seconds],
        )
        return values(
            stream_crawl_sessions(spark, str(tmp_path), f"{tmp_path}/out"),
            "started_at",
            "captures",
        )

    assert append_and_run(0, 600, 901) == [(at(0), 1), (at(600), 1), (at(901), 1)]
    assert append_and_run(300) == [(at(0), 3), (at(901), 1)]


def test_state_partition_count_is_configurable(spark, tmp_path):
    add_parquet_file(tmp_path, "detail_pages", [make_capture(1, "a", "url", "")])
    stream_capture_health(
        spark, str(tmp_path), f"{tmp_path}/out", TriggerConfig(state_partitions=3)
    )
    assert len(list(tmp_path.glob("out/_progress/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_listings_are_read_once_per_batch(spark, tmp_path, monkeypatch):
    queries, original_start = [], runner._start
    monkeypatch.setattr(
        runner,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    for file_index in range(2):
        add_parquet_file(
            tmp_path,
            "detail_pages",
            [
                make_capture(2 * file_index, "a", "url", ""),
                make_capture(2 * file_index + 1, "a", "url", None),
            ],
        )
    stream_listings(
        spark, str(tmp_path), f"{tmp_path}/out", TriggerConfig(files_per_batch=1)
    )
    assert [progress.numInputRows for progress in queries[0].recentProgress] == [2, 2]


def test_batch_rewrites_only_changed_hourly_partitions_of_its_run(spark, tmp_path):
    def append_and_run(*pages):
        rows = [
            make_capture(
                hour, "a", url, make_listing_page(f"at {hour}"), seconds=3_600 * hour
            )
            for url, hour in pages
        ]
        add_parquet_file(tmp_path, "detail_pages", rows)
        existing_partitions = set(tmp_path.glob("out/bronze/data/*/part=a/*"))
        listings = values(
            stream_listings(spark, str(tmp_path), f"{tmp_path}/out"), "url", "title"
        )
        return listings, sorted(
            int(path.name[-2:])
            for path in set(tmp_path.glob("out/bronze/data/*/*/*"))
            - existing_partitions
        )

    assert append_and_run(("x", 2), ("y", 3)) == (
        [("x", "at 2"), ("y", "at 3")],
        [2, 3],
    )
    assert append_and_run(("z", 4), ("x", 5)) == (
        [("x", "at 2"), ("y", "at 3"), ("z", "at 4")],
        [4],
    )
    assert append_and_run(("y", 1)) == (
        [("x", "at 2"), ("y", "at 1"), ("z", "at 4")],
        [1],
    )


def test_late_arriving_price_moves_alert_to_earlier_run(spark, tmp_path):
    def append_and_run(prices_by_run):
        add_parquet_file(
            tmp_path,
            "bronze_listings",
            [
                make_bronze_row(1, run, price=price)
                for run, price in prices_by_run.items()
            ],
        )
        return values(
            stream_price_changes(spark, str(tmp_path), f"{tmp_path}/out"), "run_id"
        )

    assert append_and_run({0: "5 €", 2: "1,000 €"}) == ["r002"]
    assert append_and_run({1: "1.000 €"}) == ["r001"]


def test_csv_files_are_ingested_from_run_directories_even_if_old_or_empty(
    spark, tmp_path
):
    def append_and_run(
        run, days_old, content="header\n1,u,2024-01-01T00:00:00" + "," * 14 + "\nshort"
    ):
        csv_path = tmp_path / f"files/run_{run}/a.csv"
        csv_path.parent.mkdir(parents=True)
        csv_path.write_text(content)
        backdate(csv_path, days_old)
        ingest_log_df = stream_archive_ingest(
            spark, "unused", f"{tmp_path}/out", files_dir=f"{tmp_path}/files"
        )
        return values(ingest_log_df, "run_id", "accepted", "rejected")

    assert append_and_run("a", 0) == [("a", 1, 1)]
    assert append_and_run("b", 30) == [("a", 1, 1), ("b", 1, 1)]
    assert append_and_run("c", 0, content="") == [("a", 1, 1), ("b", 1, 1), ("c", 0, 0)]
