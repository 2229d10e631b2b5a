"""Tests for how often a backfill writes and shuffles full rows, and for its row counts."""

import re

import pyarrow.parquet as pq

from casario.operators import backfill
from casario.plans import warehouse
from casario.sources.tables import read_table
from tests.support import files_under, make_bronze_row, values, write_tables


def test_bronze_row_is_written_only_to_history(spark, tmp_path, monkeypatch):
    scratch_dirs = [f"{tmp_path}/out/scratch-{i}" for i in range(100)]
    monkeypatch.setattr("casario.lineage.new_folder", lambda *_: scratch_dirs.pop())
    data_dir = write_tables(
        tmp_path / "data",
        bronze_listings=[make_bronze_row(1, 0, run_id="007", description="Sunny")],
    )
    history_df = warehouse.backfill_history(spark, data_dir, f"{tmp_path}/out")
    assert values(history_df, "run_id", "description") == [("007", "Sunny")]
    written_rows = [
        row
        for path in files_under(tmp_path / "out")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert sum(row.get("description") == "Sunny" for row in written_rows) == 1


def test_row_counts_distinguish_similar_rows_without_shuffling_text_columns(
    spark, tmp_path, capsys
):
    similar_rows = [
        {"title": "a,b"},
        {"title": "a", "price": "b"},
        {"price": "a", "area": "b"},
        {"seconds": 1e-6},
        {},
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_listings=[make_bronze_row(1, 0, **row) for row in similar_rows] * 2,
    )
    combined_df = backfill.union_sources(
        {"bronze": read_table(spark, data_dir, "bronze_listings")}
    )
    history_df = spark.sql("SELECT 'bronze' AS source")
    counts_df = backfill.count_rows_by_source(
        combined_df, history_df, history_df.limit(0)
    )
    counts_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*?: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "description" in columns for columns in shuffle_inputs
    )
    assert values(counts_df, *counts_df.columns) == [("bronze", 1, 4, 0)]
