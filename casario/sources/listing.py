"""Distributed listing and reading of large directory trees of small files.

Spark's built-in readers keep every file name on the driver, list the whole tree before applying filters, and skip
empty files. Here the executors list the tree one level at a time, and folders of unselected runs are never opened.
"""

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from casario.lineage import checkpoint_df
from casario.sources.folders import create_empty_df

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 128 << 20
FILES_PER_TASK = 5_000

_RUN_PREFIX = "run_"
_BATCH_BYTES = 16 << 20
_FILE_ENTRY_SCHEMA = "path string, size long"


@dataclass(frozen=True)
class FileFilter:
    """Select files that match ``name_pattern`` and, if ``runs`` is given, are under one of their ``run_<id>`` folders.

    As in Spark, names that start with ``_`` or ``.`` are skipped.
    """

    name_pattern: str
    runs: Collection[str] | None = None

    def covers(self, folder: str) -> bool:
        """Return whether everything under ``folder`` belongs to a selected run."""
        return self.runs is None or any(
            f"/{_RUN_PREFIX}{run_id}/" in f"{folder}/" for run_id in self.runs
        )

    def takes(self, path: str, is_folder: bool) -> bool:
        """Return whether ``path`` is a matching file, or a folder that may contain matching files."""
        parent, _, name = path.rpartition("/")
        if name.startswith(("_", ".")):
            return False
        if is_folder:
            return self.covers(path) or not name.startswith(_RUN_PREFIX)
        return fnmatchcase(name, self.name_pattern) and self.covers(parent)


class ArrowFileStore(NamedTuple):
    """A file system that executors can access through Arrow. Paths are absolute, without scheme or host."""

    file_system: fs.FileSystem
    root: str

    def list_files(
        self, spark: SparkSession, folder: str, choice: FileFilter
    ) -> DataFrame:
        """Recursively list the ``path`` and ``size`` of each matching file under ``folder``."""
        file_system, root = self

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch["path"].to_pylist():
                    file_infos = file_system.get_file_info(
                        fs.FileSelector(root + path, allow_not_found=True)
                    )
                    entries = (
                        {"path": info.path.removeprefix(root), "size": info.size}
                        for info in file_infos
                    )
                    matches = [
                        entry
                        for entry in entries
                        if choice.takes(entry["path"], entry["size"] is None)
                    ]
                    yield pa.RecordBatch.from_pylist(matches, batch.schema)

        folders = spark.createDataFrame([(folder, None)], _FILE_ENTRY_SCHEMA)
        files = create_empty_df(spark, folders.schema)
        num_partitions = spark.sparkContext.defaultParallelism
        while not folders.isEmpty():
            children = checkpoint_df(
                folders.repartition(num_partitions, "path").mapInArrow(
                    list_folders, _FILE_ENTRY_SCHEMA
                )
            )
            folders = children.where("size IS NULL")
            files = files.union(children.where("size IS NOT NULL"))
        return files

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read ``files`` as ``path`` and binary ``content``, repartitioning to spread large folders across tasks."""
        file_system, root = self

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for num_read, path in enumerate(batch["path"].to_pylist(), 1):
                    with file_system.open_input_stream(
                        root + path, compression=None
                    ) as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                        yield pa.record_batch(
                            {
                                "path": batch["path"][
                                    num_read - len(contents) : num_read
                                ],
                                "content": contents,
                            }
                        )
                        contents, buffered_bytes = [], 0

        num_files, total_bytes = files.agg(count("*"), F.sum("size")).first()
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            num_files // FILES_PER_TASK,
            (total_bytes or 0) // BYTES_PER_TASK,
        )
        return files.repartition(num_partitions, "path").mapInArrow(
            read_contents, "path string, content binary"
        )


def open_store(base_uri: str, folder: str) -> ArrowFileStore | None:
    """Open the store at a URI such as ``s3a://bucket``, or return ``None`` if Arrow cannot access ``folder`` in it."""
    try:
        file_system, root = fs.FileSystem.from_uri(
            f"{base_uri}/".replace("s3a://", "s3://", 1)
        )
        is_accessible = (
            file_system.get_file_info(root.rstrip("/") + folder).type
            == fs.FileType.Directory
        )
    except (pa.ArrowException, OSError):
        return None
    return ArrowFileStore(file_system, root.rstrip("/")) if is_accessible else None
