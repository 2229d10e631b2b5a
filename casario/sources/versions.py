"""Immutable, versioned outputs. Each write creates the next numbered directory under the output path."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from casario.sources.folders import list_child_names, exists, read_parquet_or_empty

_VERSION_DIGITS = 10


def _list_version_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in list_child_names(spark, path)
        if name[:_VERSION_DIGITS].isdigit()
    ]


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the next version, numbered after all existing versions, including uncommitted ones."""
    next_version = (
        max(
            (int(name[:_VERSION_DIGITS]) for name in _list_version_names(spark, path)),
            default=0,
        )
        + 1
    )
    return f"{path}/{next_version:0{_VERSION_DIGITS}d}"


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over the paths of versions that have a ``_SUCCESS`` marker, newest first."""
    version_dirs = (
        f"{path}/{name}" for name in reversed(_list_version_names(spark, path))
    )
    return (
        version_dir
        for version_dir in version_dirs
        if exists(spark, f"{version_dir}/_SUCCESS")
    )


def write_version(
    df: DataFrame, path: str, *partition_by: str, suffix: str = ""
) -> DataFrame:
    """Write the DataFrame as Parquet to the next version directory and read it back."""
    version_dir = next_version_path(df.sparkSession, path) + suffix
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.partitionBy(*partition_by).parquet(version_dir)
    return read_parquet_or_empty(df.sparkSession, version_dir, df.schema)
