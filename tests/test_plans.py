"""Tests for physical plan properties that matter at scale, plus package-level checks."""

import re
import subprocess
import sys
from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casario import cli
from casario.catalog import jobs
from casario.lineage import written
from casario.operators.harvest import extract_selected_listings, get_latest_capture_ids
from casario.operators.listings import extract, to_bronze
from casario.operators.skew import lookup_join
from casario.plans import extraction, inputs
from casario.schemas import MARKET_KEYS, PAGE_KEYS
from casario.site import PORTAL
from casario.sources.tables import read_table
from tests.support import files_under, get_executed_plan, settings, values, write_tables


def test_extraction_parses_once_and_does_not_shuffle(spark, tiny_dir):
    plan = get_executed_plan(
        to_bronze(extract(read_table(spark, tiny_dir, "detail_pages"))).where(
            "title <> ''"
        )
    )
    assert plan.count("EvalPython") == 1
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(html)]" in plan


@pytest.mark.parametrize(
    "name",
    [
        "listing_links",
        "find_elements_by_text",
        "probe_price_selectors",
        "other_site_links",
        "soft_failures",
    ],
)
def test_pages_are_parsed_once(spark, tiny_dir, name):
    assert get_executed_plan(jobs()[name](spark, tiny_dir)).count("EvalPython") == 1


@pytest.mark.parametrize(
    "name", ["parse_titles", "listing_staleness", "matched_price_index"]
)
def test_listing_queries_prune_columns_and_reduce_before_shuffle(spark, tiny_dir, name):
    plan = get_executed_plan(jobs()[name](spark, tiny_dir))
    assert "1, Partial" in plan
    assert "description" not in plan and "Python" not in plan


def test_lookup_join_splits_skewed_key_when_table_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "md5(hex(id)) AS payload"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in get_executed_plan(joined_df)


def get_hash_exchanges(df, capsys) -> list[tuple[str, str]]:
    """Return the input columns and partitioning keys of each hash exchange in the plan."""
    df.explain("formatted")
    return re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: hashpartitioning(.*)",
        capsys.readouterr().out,
    )


def test_resumed_extraction_shuffles_html_only_by_capture_id(spark, tiny_dir, capsys):
    captures_df = read_table(spark, tiny_dir, "detail_pages")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        latest_ids_df = get_latest_capture_ids(
            written(captures_df.select(*PAGE_KEYS, *MARKET_KEYS)), captures_df
        )
        listings_df = extract_selected_listings(written(latest_ids_df), captures_df)
        [keys] = [
            keys
            for df in (latest_ids_df, listings_df)
            for columns, keys in get_hash_exchanges(df, capsys)
            if "html" in columns
        ]
        assert "capture_id" in keys and "url" not in keys
        assert (
            "Anti" not in get_executed_plan(listings_df)
            and get_executed_plan(listings_df).count("EvalPython") == 1
        )


def test_extracted_rows_are_shuffled_once_before_write(
    spark, tiny_dir, monkeypatch, capsys
):
    writes = {}
    monkeypatch.setattr(
        extraction,
        "write_runs",
        lambda df, path, **options: writes.update({path: (df, options)}),
    )
    extraction.extract_listings(spark, tiny_dir, "out")
    bronze_df, options = writes["out/bronze"]
    assert (
        len(get_hash_exchanges(bronze_df, capsys)) == 1
        and not options["gather"]
        and "InMemoryRelation" not in get_executed_plan(bronze_df)
    )
    assert "EvalPython" not in get_executed_plan(writes["out/rejects"][0])


def test_harvested_rows_are_shuffled_once_and_neither_cached_nor_broadcast(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(inputs, "written", lambda df: df)
    listings_df = inputs.read_harvest(spark, tiny_dir, PORTAL)
    assert (
        sum(
            "description" in columns
            for columns, _ in get_hash_exchanges(listings_df, capsys)
        )
        == 1
    )
    assert re.search(r"\w+Join", get_executed_plan(listings_df))[
        0
    ] == "SortMergeJoin" and "InMemoryRelation" not in get_executed_plan(listings_df)


@pytest.mark.parametrize("partitions", [3, 24])
def test_file_count_per_run_is_independent_of_shuffle_partitions(
    spark, tiny_dir, tmp_path, partitions
):
    conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        run_ids = set(
            values(jobs()["silver_listings"](spark, tiny_dir, str(tmp_path)), "run_id")
        )
    assert len(files_under(tmp_path)) == len(run_ids)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", jobs())
def test_empty_input_returns_declared_schema_and_no_rows(result_of, empty_dir, name):
    schema_config = ConfigParser()
    schema_config.read(Path(__file__).with_name("job_columns.ini"))
    result = result_of(name, empty_dir)
    expected_schema = to_arrow_schema(
        StructType.fromDDL(schema_config["columns"][name])
    )
    assert (result.schema.names, result.schema.types) == (
        expected_schema.names,
        expected_schema.types,
    )
    assert result.num_rows == 0


def test_cli_passes_options_to_job(spark, tiny_dir, tmp_path):
    run_id = values(read_table(spark, tiny_dir, "bronze_listings"), "run_id")[0]
    options = [
        "--output-dir",
        str(tmp_path),
        "--runs",
        run_id,
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["silver_listings", tiny_dir, *options])
    assert set(values(spark.read.parquet(f"{tmp_path}/result"), "run_id")) == {run_id}
    assert all(name in cli.build_parser().format_help() for name in jobs())


def test_tasks_run_without_package_on_worker_python_path(tiny_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from casario.catalog import jobs
from casario.session import build_session
spark = build_session("local[2]", {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}})
for name in ("walk_pagination", "market_segments", "canonical_parishes"):
    assert jobs()[name](spark, {tiny_dir!r}).collect()
assert jobs()["index_saved_pages"](spark, "unused", files_dir={str(tmp_path)!r}, runs=["1"]).collect()
"""
    (tmp_path / "run_1/sale/homes/alfa/listings").mkdir(parents=True)
    (tmp_path / "run_1/sale/homes/alfa/listings/1.html").write_text("<h1>Home")
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
