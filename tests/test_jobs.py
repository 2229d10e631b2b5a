"""Tests for batch job outputs, idempotent reruns and failure recovery."""

import csv
import logging
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from casario.plans import crawl, extraction, harvest, storage, warehouse
from casario.schemas import BRONZE_SCHEMA
from casario.site import PORTAL, TextField
from casario.sources import archive_store
from casario.sources.run_folders import read_snapshots
from tests import brute_force
from tests.odd_tables import RUNS
from tests.support import (
    ORIGIN,
    SEARCH,
    add_parquet_file,
    assert_same_rows,
    at,
    make_capture,
    files_under,
    make_listing_page,
    listing_url,
    make_result_page,
    collect_rows,
    make_bronze_row,
    run_reference_sql,
    table_rows,
    values,
    write_tables,
)


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def read_csv_records(run_dir):
    """Return a run's sorted CSV records, asserting that every file starts with the bronze header."""
    files = [
        list(csv.reader(path.read_text("utf-8").splitlines(keepends=True)))
        for path in run_dir.glob("*.csv")
    ]
    assert files and all(file[0] == BRONZE_SCHEMA.names for file in files)
    return sorted(record for file in files for record in file[1:])


@pytest.fixture
def crawl_dir(tmp_path):
    """Write crawl tables where runs a and b link to listings 1 to 3, listing 3 fails to load, and run c is empty."""
    pages = {1: make_listing_page('One, "first"'), 2: "", 3: None}
    return write_tables(
        tmp_path / "data",
        crawl_runs=[{"run_id": run, "started_at": at()} for run in "abc"],
        search_targets=[
            {"run_id": run, "search_url": f"{ORIGIN}/s"} | SEARCH for run in "ab"
        ],
        result_pages=[
            make_capture(ord(run), run, f"{ORIGIN}/s", make_result_page(*pages))
            for run in "ab"
        ],
        detail_pages=[
            make_capture(10 * ord(run) + n, run, listing_url(n), pages[n])
            for run in "ab"
            for n in pages
        ],
        seen_links=[{"run_id": "a", "url": listing_url(1)}],
    )


def test_harvest_writes_snapshots_and_rejects_and_logs_counts(
    spark, crawl_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "casario")
    harvest.harvest_run(spark, crawl_dir, str(tmp_path))
    first, second = read_csv_records(tmp_path / "snapshots/run_id=a")
    assert first[:8] == [
        "1",
        listing_url(1),
        "2024-01-01T00:16:11.000000",
        *SEARCH.values(),
        'One, "first"',
        "1,000 €",
    ]
    assert second[6:] == [""] * 11
    assert read_csv_records(tmp_path / "snapshots/run_id=c") == []
    assert values(spark.read.parquet(f"{tmp_path}/rejects"), "run_id", "url") == [
        (run, listing_url(3)) for run in "ab"
    ]
    assert caplog.messages == [
        "Run a: 2 listings",
        "Run b: 2 listings",
        "Run c: 0 listings",
    ]


def test_harvest_rerun_overwrites_only_selected_run_partitions(
    spark, crawl_dir, tmp_path
):
    harvest.harvest_run(spark, crawl_dir, str(tmp_path))
    other_partitions = [
        tmp_path / name
        for name in ("snapshots/run_id=a", "snapshots/run_id=c", "rejects/run_id=a")
    ]
    files_before = list(map(files_under, other_partitions))
    add_parquet_file(
        tmp_path / "data",
        "detail_pages",
        [make_capture(1, "b", listing_url(3), make_listing_page("Three"))],
    )

    assert (
        values(
            harvest.harvest_run(spark, crawl_dir, str(tmp_path), runs=["b"]), "run_id"
        )
        == ["b"] * 3
    )
    assert [
        record[0] for record in read_csv_records(tmp_path / "snapshots/run_id=b")
    ] == ["1", "2", "3"]
    assert values(spark.read.parquet(f"{tmp_path}/rejects"), "run_id") == ["a"]
    assert list(map(files_under, other_partitions)) == files_before


def test_failed_write_fails_the_job(spark, crawl_dir, tmp_path):
    (tmp_path / "taken").write_text("a file in the place of the output folder")
    with pytest.raises((Py4JJavaError, PySparkException)):
        harvest.harvest_run(spark, crawl_dir, str(tmp_path / "taken"))


def test_resume_recovers_from_failure_between_writes(
    spark, crawl_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(harvest, "append_new", stop)
        harvest.resume_harvest(spark, crawl_dir, str(tmp_path))
    files_before = files_under(tmp_path / "snapshots")
    add_parquet_file(
        tmp_path / "data",
        "detail_pages",
        [make_capture(1, "b", listing_url(3), make_listing_page("Three"))],
    )

    assert values(
        harvest.resume_harvest(spark, crawl_dir, str(tmp_path)), "run_id", "listing_id"
    ) == [("b", "3")]
    assert harvest.resume_harvest(spark, crawl_dir, str(tmp_path)).isEmpty()
    assert files_before.items() <= files_under(tmp_path / "snapshots").items()
    harvested_keys = [(run, listing_url(n)) for run, n in ("a2", "b1", "b2", "b3")]
    assert (
        values(read_snapshots(spark, f"{tmp_path}/snapshots"), "run_id", "url")
        == harvested_keys
    )
    assert values(spark.read.parquet(f"{tmp_path}/seen_links"), "run_id", "url") == [
        ("a", listing_url(1)),
        *harvested_keys,
    ]


def test_harvest_from_configuration_files(spark, tmp_path, caplog):
    config_files = {
        "good/operations": '[\n"sale"\n]',
        "good/property_types": '["homes"]',
        "good/cities": '["alfa"]',
    }
    for name, content in (
        config_files | {"good/url_mapping": "{}", "blank/cities": ""}
    ).items():
        path = tmp_path / f"config/{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    search_urls = (
        f"{ORIGIN}/en/sale-homes/alfa/",
        f"{ORIGIN}/en/venda-apartamento/lisboa/",
    )
    data_dir = write_tables(
        tmp_path / "data",
        crawl_runs=[{"run_id": "a", "started_at": at()}],
        result_pages=[
            make_capture(n, "a", url, make_result_page(1))
            for n, url in enumerate(search_urls)
        ],
        detail_pages=[make_capture(1, "a", listing_url(1), "")],
    )
    harvest.harvest_from_config(
        spark, data_dir, str(tmp_path), config_dir=f"{tmp_path}/config"
    )
    snapshots_df = spark.read.csv(f"{tmp_path}/profile_snapshots", header=True)
    assert values(snapshots_df, "profile", "run_id", "city") == [
        ("blank", "a", "lisbon"),
        ("good", "a", "alfa"),
    ]
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [("blank",)] * 2


def test_extraction_accepts_custom_site_profile_and_writes_rejects(
    spark, crawl_dir, tmp_path
):
    site = replace(
        PORTAL,
        fields={
            **PORTAL.fields,
            "title": TextField((".gone", ".info-data-price"), max_chars=5),
        },
    )
    assert values(
        extraction.extract_listings(spark, crawl_dir, str(tmp_path), ["a"], site),
        "title",
    ) == ["", "1,000"]
    assert values(spark.read.parquet(f"{tmp_path}/rejects"), "run_id", "url") == [
        ("a", listing_url(3))
    ]


def test_update_seen_links_is_idempotent(spark, odd_dir, tmp_path):
    crawl.update_seen_links(spark, odd_dir, str(tmp_path))
    rerun_df = crawl.update_seen_links(spark, odd_dir, str(tmp_path))
    assert not any(values(rerun_df, "added"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/seen_links"), rerun_df)


def test_capture_compaction_preserves_html(spark, odd_dir, tmp_path):
    storage.latest_captures(spark, odd_dir, str(tmp_path))
    for kind in ("result", "detail"):
        compacted_df = spark.read.parquet(f"{tmp_path}/captures/kind={kind}").drop(
            "html_length"
        )
        assert_same_rows(
            compacted_df, brute_force.standing(odd_dir, f"{kind}_pages").values()
        )


def test_csv_export_uses_minimal_quoting(spark, tmp_path):
    row = make_bronze_row(
        1,
        0,
        0.000001,
        title='a "b"',
        price="1,0",
        area=" c\\ ",
        description="d\ne",
        agency="",
    )
    storage.export_bronze_csv(
        spark, write_tables(tmp_path / "data", bronze_listings=[row]), str(tmp_path)
    )
    expected_record = f'1,{listing_url(1)},2024-01-01T00:00:00.000001,sale,homes,alfa,"a ""b""","1,0", c\\ ,,,,"d\ne",,,,\n'
    assert list(files_under(tmp_path / "snapshots").values()) == [
        f"{','.join(BRONZE_SCHEMA.names)}\n{expected_record}".encode()
    ]


def test_replacing_a_run_preserves_other_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        bronze_listings=[make_bronze_row(1, run, s) for run in (0, 1) for s in (1, 2)],
    )
    initial_rows = collect_rows(
        storage.replace_run_snapshot(spark, data_dir, str(tmp_path))
    )
    files_before = files_under(tmp_path / "bronze/run_id=r000")
    assert_same_rows(
        storage.replace_run_snapshot(spark, data_dir, str(tmp_path)), initial_rows
    )
    assert (
        len(initial_rows) == 3
        and files_under(tmp_path / "bronze/run_id=r000") == files_before
    )


def test_archive_load_from_folder_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    for file in table_rows(odd_dir, "bronze_files"):
        path = tmp_path / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())

    def load_archive():
        return storage.load_bronze_archive(
            spark, "unused", f"{tmp_path}/out", files_dir=f"{tmp_path}/data"
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(archive_store.archive, "ledger", stop)
        load_archive()
    load_archive()
    assert_same_rows(
        load_archive().drop("file_path"), brute_force.load_bronze_archive(odd_dir)
    )
    store = archive_store.ArchiveStore(spark, f"{tmp_path}/out")
    expected_ledger = list(brute_force.stream_archive_ingest(odd_dir))
    assert_same_rows(store.ledger().drop("file_path"), expected_ledger)
    assert store.quarantine().dropna(subset="reason").count() == sum(
        file["rejected"] for file in expected_ledger
    )


def test_backfill_quarantines_logs_counts_and_overwrites_only_selected_runs(
    spark, crawl_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "casario")
    add_parquet_file(
        tmp_path / "data",
        "bronze_listings",
        [
            make_bronze_row(1, 0, run_id="a"),
            make_bronze_row("x", 0),
            *[make_bronze_row(1, 0)] * 2,
        ],
    )
    add_parquet_file(
        tmp_path / "data",
        "bronze_files",
        [{"file_path": "run_b/a.csv", "content": "header\nshort"}],
    )
    warehouse.backfill_history(spark, crawl_dir, str(tmp_path))
    assert caplog.messages == [
        "Source bronze: 1 rows kept, 1 superseded, 1 quarantined",
        "Source captured: 4 rows kept, 0 superseded, 0 quarantined",
        "Source csv: 0 rows kept, 0 superseded, 1 quarantined",
    ]
    quarantined_rows = values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "run_id", "source", "reason"
    )
    assert quarantined_rows == [
        ("b", "csv", "unknown_width"),
        ("r000", "bronze", "bad_id"),
    ]

    files_before = files_under(tmp_path / "history/run_id=a")
    assert values(
        warehouse.backfill_history(spark, crawl_dir, str(tmp_path), ["b"]), "run_id"
    ) == ["b", "b"]
    assert files_under(tmp_path / "history/run_id=a") == files_before
    assert values(spark.read.parquet(f"{tmp_path}/history"), "run_id") == [
        "a",
        "a",
        "b",
        "b",
        "r000",
    ]


def test_validation_quarantines_invalid_rows_and_logs_violations(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "casario")
    rows = [make_bronze_row(1, 0, title="a")] * 2 + [
        make_bronze_row("x", 0, price="ask")
    ]
    warehouse.validate_bronze(
        spark, write_tables(tmp_path / "data", bronze_listings=rows), str(tmp_path)
    )
    assert values(spark.read.parquet(f"{tmp_path}/clean"), "listing_id") == ["1"]
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "rules") == [
        ["bad_id", "bad_price"]
    ]
    assert caplog.messages == [
        "Run r000: 1 rows break bad_id",
        "Run r000: 1 rows break bad_price",
    ]


def test_validation_rejects_schema_mismatch(spark, odd_dir, tmp_path):
    bronze_df = spark.read.parquet(f"{odd_dir}/bronze_listings.parquet")
    bronze_df.drop("agency").withColumn("bedrooms", lit("2")).write.parquet(
        f"{tmp_path}/bronze_listings.parquet"
    )
    with pytest.raises(ValueError, match="bedrooms is string.*agency is missing"):
        warehouse.validate_bronze(spark, str(tmp_path))


@pytest.mark.parametrize("job", [warehouse.current_listings, warehouse.price_history])
def test_incremental_loads_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, job
):
    for runs in (RUNS[1::3], RUNS[2::3], RUNS[0::3], RUNS[3:5]):
        result_df = job(spark, odd_dir, str(tmp_path), runs)
    assert_same_rows(result_df, run_reference_sql(odd_dir, job.__name__).to_pylist())


def test_late_arriving_scrape_without_price_removes_price_version(spark, tmp_path):
    rows = [
        make_bronze_row(1, run, price=f"{price} €")
        for run, price in enumerate((5, 6, 5))
    ]
    data_dir = write_tables(tmp_path / "data", bronze_listings=rows)
    assert warehouse.price_history(spark, data_dir, str(tmp_path)).count() == 3
    add_parquet_file(
        tmp_path / "data", "bronze_listings", [make_bronze_row(1, 1, seconds=9)]
    )
    history_df = warehouse.price_history(spark, data_dir, str(tmp_path), ["r001"])
    assert values(history_df, "version", "observations") == [(1, 2)]


def test_merge_new_captures_is_idempotent(spark, odd_dir, tmp_path):
    initial_rows = collect_rows(
        warehouse.merge_new_captures(spark, odd_dir, str(tmp_path))
    )
    rerun_df = warehouse.merge_new_captures(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, [row | {"action": "kept"} for row in initial_rows])
