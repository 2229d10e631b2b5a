"""Readers and writers for outputs partitioned by run, as ``<path>/run_id=<id>/``.

Writing a run overwrites only its own partition, so a job can be rerun for any set of runs. Run ids are low-cardinality
partition values, so these functions collect them to the driver as Python sets.
"""

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from casario.schemas import BRONZE_SCHEMA, RUN_BRONZE_SCHEMA
from casario.sources.folders import (
    list_child_names,
    exists,
    create_empty_df,
    read_parquet_or_empty,
)

_FOLDER_PREFIX = "run_id="

# Snapshot CSV dialect: RFC 4180 quoting, leading and trailing whitespace preserved, ISO timestamps with microseconds.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def collect_run_ids(df: DataFrame) -> set[str]:
    """Collect the distinct run ids in ``df``."""
    return {row.run_id for row in df.select("run_id").distinct().collect()}


def _partitioned_writer(df: DataFrame, gather: bool = True) -> DataFrameWriter:
    """Return a writer partitioned by run. ``gather`` rebalances to avoid small files while splitting large runs."""
    return (df.hint("rebalance", "run_id") if gather else df).write.partitionBy(
        "run_id"
    )


def _dynamic_overwrite_writer(df: DataFrame, gather: bool = True) -> DataFrameWriter:
    return (
        _partitioned_writer(df, gather)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def list_run_folders(spark: SparkSession, path: str) -> Mapping[str, str]:
    """Return the path of each existing run partition, keyed by run id."""
    names = [
        name
        for name in list_child_names(spark, path)
        if name.startswith(_FOLDER_PREFIX)
    ]
    return {
        unquote(name.removeprefix(_FOLDER_PREFIX)): f"{path}/{name}" for name in names
    }


def write_runs(
    df: DataFrame, path: str, covering: DataFrame | None = None, gather: bool = True
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting the partitions of its runs, and return the full stored table.

    ``covering`` holds the ``run_id`` of every run that the job processed. If one of them has an existing partition but
    no rows in ``df``, that partition is emptied so that no stale rows remain.

    With ``gather=False`` the rebalance shuffle is skipped, and each task writes a file for each of its runs.
    """
    spark = df.sparkSession
    run_folders = {} if covering is None else list_run_folders(spark, path)
    reprocessed_runs = (
        run_folders.keys() & collect_run_ids(covering) if run_folders else ()
    )
    previous_files = {
        run_folders[run_id]: list_child_names(spark, run_folders[run_id])
        for run_id in reprocessed_runs
    }
    _dynamic_overwrite_writer(df, gather).parquet(path)
    for folder, files in previous_files.items():
        if list_child_names(spark, folder) == files:
            create_empty_df(spark, df.schema).drop("run_id").write.mode(
                "overwrite"
            ).parquet(folder)
    return read_parquet_or_empty(spark, path, df.schema)


def prune_run_partitions(df: DataFrame, runs: Collection[str | None]) -> DataFrame:
    """Filter ``df`` to the given runs using partition pruning. Rows with a null ``run_id`` are always kept."""
    return df.where(
        col("run_id").isin([run_id for run_id in runs if run_id])
        | col("run_id").isNull()
    )


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows whose key is not already stored, so that repeated calls are idempotent."""
    if exists(df.sparkSession, path):
        existing_df = prune_run_partitions(
            read_parquet_or_empty(df.sparkSession, path, df.schema), collect_run_ids(df)
        )
        df = df.join(existing_df, list(keys), "left_anti")
    _partitioned_writer(df).mode("append").parquet(path)


def write_csv_runs(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header in every file, overwriting the partitions of its runs."""
    _dynamic_overwrite_writer(df).options(**_CSV_OPTIONS).csv(
        path, header=True, emptyValue=""
    )


def write_csv_headers(runs: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite the partition of each ``run_id`` with a header-only CSV file."""
    header = [lit(name).alias(name) for name in columns if name != "run_id"]
    header_df = runs.select("run_id").distinct().select("run_id", *header)
    _dynamic_overwrite_writer(header_df).options(**_CSV_OPTIONS).csv(path, header=False)


def append_csv_runs(df: DataFrame, path: str) -> None:
    """Append ``df`` to its run partitions as new CSV files."""
    _partitioned_writer(df).options(**_CSV_OPTIONS).csv(
        path, mode="append", header=True, emptyValue=""
    )


def write_snapshots(listings: DataFrame, path: str, runs: DataFrame) -> None:
    """Export listings as one CSV snapshot per run. Any run in ``runs`` without listings gets a header-only snapshot."""
    write_csv_runs(listings, path)
    write_csv_headers(
        runs.join(listings.select("run_id").distinct(), "run_id", "left_anti"),
        path,
        listings.columns,
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze CSV snapshots. Empty fields become null; a mismatched header or malformed record raises an error."""
    if not exists(spark, path):
        return create_empty_df(spark, RUN_BRONZE_SCHEMA)
    reader = spark.read.schema(RUN_BRONZE_SCHEMA).options(**_CSV_OPTIONS)
    df = reader.csv(
        path,
        header=True,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.select("run_id", *BRONZE_SCHEMA.names)
