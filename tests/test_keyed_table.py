"""Tests for upserts into Parquet tables: correctness, atomicity, partition rewrites and I/O cost."""

import shutil
from collections import Counter
from functools import partial
from random import Random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from casario.sources import folders, keyed_table
from casario.sources.keyed_table import KeyedTable
from tests.support import files_under, get_executed_plan, values

TABLE_SCHEMA = pa.schema(
    {"run_id": pa.string(), "id": pa.int32(), "hour": pa.int32(), "value": pa.string()}
)


@pytest.fixture
def rows(spark):
    def make_df(*records):
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(TABLE_SCHEMA.names, row)) for row in records], TABLE_SCHEMA
            )
        )

    return make_df


@pytest.fixture
def open_table(spark, rows, tmp_path):
    return partial(
        KeyedTable, spark, str(tmp_path), rows().schema, ["run_id", "id"], col("run_id")
    )


def read_row_set(table, partitions=None):
    return set(values(table.read(partitions), *TABLE_SCHEMA.names))


@pytest.mark.parametrize("has_periods", [False, True])
def test_random_upserts_keep_highest_precedence_row_per_key(
    open_table, rows, has_periods
):
    rng, expected = Random(1), {}
    keys = [
        (run, row_id)
        for run in ("a", "b/c=50% *", "", None)
        for row_id in (1, 2, 3, None)
    ]
    for batch in range(6):
        table = open_table(
            precedence=["hour"], period=col("hour") if has_periods else None
        )
        updates = [
            (*key, rng.randint(0, 4), f"batch {batch}") for key in rng.sample(keys, 7)
        ]
        table.upsert(rows(*updates))
        expected |= {
            row[:2]: row for row in updates if row[2] <= expected.get(row[:2], row)[2]
        }
        assert Counter(values(table.read(), *TABLE_SCHEMA.names)) == Counter(
            expected.values()
        )
    assert read_row_set(table, ["b/c=50% *"]) == {
        row for row in expected.values() if row[0] == "b/c=50% *"
    }
    assert "Exchange" not in get_executed_plan(table.read())


def test_failed_write_leaves_table_unchanged(open_table, rows, monkeypatch):
    table = open_table()
    initial_rows = {("a", row_id, 0, "old") for row_id in (1, 2, 3)}
    table.upsert(rows(*initial_rows))
    snapshot_df = table.read()
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(
            rows(*initial_rows).withColumn("value", raise_error("stop").cast("string"))
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(keyed_table, "publish_text", lambda *_: 1 / 0)
        table.upsert(rows(("a", 1, 0, "lost")))
    assert read_row_set(open_table()) == initial_rows

    table.exchange(table.read().where("id < 3"), rows(("a", 1, 0, "new")))
    open_table().upsert(rows(("a", 4, 0, "new")))
    assert values(table.read(), "id", "value") == [(1, "new"), (3, "old"), (4, "new")]
    assert values(snapshot_df, "value") == ["old"] * 3


def test_only_changed_partitions_are_rewritten(open_table, rows, tmp_path):
    table = open_table(precedence=["hour"])
    table.upsert(rows(("a", 1, 0, "x"), ("b", 1, 0, "x"), ("c", 1, 0, "x")))
    files_before = files_under(tmp_path)
    table.upsert(rows())
    table.upsert(rows(("a", 1, 9, "later")))
    table.exchange(table.read(["a", "b"]), rows(("a", 1, 0, "x")))
    assert files_under(tmp_path) == files_before
    assert read_row_set(table) == {("a", 1, 0, "x"), ("c", 1, 0, "x")}


def test_upsert_filesystem_calls_do_not_grow_with_version_count(
    open_table, rows, tmp_path, monkeypatch
):
    calls, original_locate = [], folders._locate
    monkeypatch.setattr(
        folders,
        "_locate",
        lambda spark, path: calls.append(path) or original_locate(spark, path),
    )

    def count_upsert_calls(table, version):
        calls.clear()
        table.upsert(rows(("b", version % 5, 0, str(version))))
        return len(calls)

    table = open_table()
    table.upsert(rows(("a", 0, 0, "finished"), ("b", 1, 0, "1")))
    calls_after_restart = count_upsert_calls(open_table(), 2)
    call_counts = [count_upsert_calls(table, version) for version in range(3, 13)]
    # Each upsert takes about a second, so simulate the intermediate versions by copying the latest one.
    for version in range(13, 100):
        shutil.copy(
            tmp_path / f"versions/{12:010d}", tmp_path / f"versions/{version:010d}"
        )
    assert (
        max(call_counts)
        == call_counts[0]
        <= count_upsert_calls(open_table(), 100)
        == calls_after_restart
    )
    assert (
        len(list(tmp_path.glob("data/*/part=a"))) == 1
        and len(table.read().inputFiles()) == 2
    )
    assert read_row_set(table, ["b"]) == {
        ("b", version % 5, 0, str(version)) for version in (8, 9, 11, 12, 100)
    }


def test_legacy_layout_raises_instead_of_reading_as_empty(open_table, tmp_path):
    (tmp_path / "0000000001-tier0").mkdir()
    with pytest.raises(ValueError, match="earlier layout"):
        open_table().read()


def test_published_file_is_never_overwritten(spark, tmp_path):
    folders.publish_text(spark, f"{tmp_path}/1", "é")
    with pytest.raises(FileExistsError):
        folders.publish_text(spark, f"{tmp_path}/1", "other")
    assert folders.read_text(spark, f"{tmp_path}/1") == "é"
