"""Readers for the input tables. Each table is a single file or a directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from casario.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def filter_by_runs(df: DataFrame, run_ids: Collection[str] | None) -> DataFrame:
    """Filter to the given run IDs, or return all rows if ``run_ids`` is ``None``."""
    return df if run_ids is None else df.where(col("run_id").isin(list(run_ids)))


def last_run_id(df: DataFrame) -> str | None:
    """Return the latest run ID, or ``None`` if the DataFrame is empty."""
    return df.agg(F.max("run_id")).first()[0]


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run_ids: Collection[str] | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered by run ID."""
    return filter_by_runs(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name)),
        run_ids,
    )


def repartition_if_few_splits(
    df: DataFrame, num_splits: int | None = None
) -> DataFrame:
    """Repartition evenly if the scan has too few splits to use all cores. Large inputs are not shuffled.

    One split per core is not enough, because a file with few row groups can produce empty splits.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions() if num_splits is None else num_splits
    return df.repartition(num_cores) if num_splits < 2 * num_cores else df


def read_documents(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run_ids: Collection[str] | None = None,
) -> DataFrame:
    """Read a table of pages or files, repartitioning small inputs since parsing is costly for their compressed size."""
    return repartition_if_few_splits(read_table(spark, data_dir, name, run_ids))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file stream source only accepts a single file if the path is a glob, so wrap the name in braces.
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )
