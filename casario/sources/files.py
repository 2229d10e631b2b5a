"""Readers that load whole text files into DataFrames with the same schemas as the input tables."""

import re
from collections.abc import Collection, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
)
from pyspark.sql.types import StructType

from casario.sources.folders import create_empty_df, qualify_path, list_subfolder_names
from casario.sources.listing import FileFilter, open_store
from casario.sources.tables import file_stream_reader

_SCHEME_AND_HOST_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def _file_path() -> Column:
    return regexp_replace("path", _SCHEME_AND_HOST_PATTERN, "").alias("file_path")


def _decode_content(files: DataFrame) -> DataFrame:
    return files.select(
        _file_path(), make_valid_utf8(col("content").cast("string")).alias("content")
    )


def _find_run_folders(
    spark: SparkSession, folder: str, file_filter: FileFilter
) -> Iterator[str]:
    """Yield the top-most folders of the selected runs, without listing the contents of any run folder."""
    if file_filter.covers(folder):
        yield folder
        return
    for name in list_subfolder_names(spark, folder):
        if file_filter.takes(f"{folder}/{name}", is_folder=True):
            yield from _find_run_folders(spark, f"{folder}/{name}", file_filter)


def _read_via_hadoop(
    spark: SparkSession, folder: str, file_filter: FileFilter
) -> tuple[DataFrame, DataFrame]:
    """Return the matching files as ``(non-empty, empty)``, from a single listing by Spark's built-in reader."""
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for path in _find_run_folders(spark, folder, file_filter)
    ]
    if not escaped_paths:
        return (
            create_empty_df(
                spark, StructType.fromDDL("file_path string, content string")
            ),
        ) * 2
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=file_filter.name_pattern
    )
    binary_df = reader.load(escaped_paths)
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(map(unquote, binary_df.inputFiles()), pa.string())})
    )
    empty_files = listed_files.select(_file_path()).join(
        binary_df.select(_file_path()), "file_path", "left_anti"
    )
    return _decode_content(binary_df), empty_files.withColumn("content", lit(""))


def read_empty_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return ``(file_path, content)`` for zero-byte files, which Spark's readers skip."""
    (base_uri, root_path), file_filter = qualify_path(spark, folder), FileFilter(
        name_pattern
    )
    if store := open_store(base_uri, root_path):
        return (
            store.list_files(spark, root_path, file_filter)
            .where("size = 0")
            .selectExpr("path AS file_path", "'' AS content")
        )
    return _read_via_hadoop(spark, base_uri + root_path, file_filter)[1]


def read_text_files(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Recursively read the UTF-8 files matching ``name_pattern`` as ``(file_path, content)``, including empty files.

    If ``runs`` is given, only files under their ``run_<id>`` folders are read, and other ``run_...`` folders are never
    listed. Listing and reading run on the executors. The driver holds the matching file names only when Arrow cannot
    open the file system.
    """
    (base_uri, root_path), file_filter = qualify_path(spark, folder), FileFilter(
        name_pattern, runs
    )
    if store := open_store(base_uri, root_path):
        return _decode_content(
            store.read_files(store.list_files(spark, root_path, file_filter))
        )
    non_empty_files, empty_files = _read_via_hadoop(
        spark, base_uri + root_path, file_filter
    )
    return non_empty_files.union(empty_files)


def read_saved_pages(
    spark: SparkSession, folder: str, runs: Collection[str] | None = None
) -> DataFrame:
    """Read a tree of HTML files with the ``saved_pages`` schema. ``url`` is null because the files do not record it."""
    files = read_text_files(spark, folder, "*.html", runs)
    return files.select(
        "file_path", lit(None).cast("string").alias("url"), col("content").alias("html")
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV snapshots in run folders with the ``bronze_files`` schema."""
    return read_text_files(spark, folder, "*.csv")


def stream_csv_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV snapshots as they are moved into run folders. A zero-byte file triggers a batch but yields no row."""
    reader = file_stream_reader(spark, files_per_batch).format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    return _decode_content(
        reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        ).load(folder)
    )


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<profile>/<name>.json`` files with the ``site_configs`` schema."""
    segments = split("file_path", "/")
    return read_text_files(spark, folder, "*.json").select(
        element_at(segments, -2).alias("profile"),
        element_at(segments, -1).alias("file_name"),
        "content",
    )
