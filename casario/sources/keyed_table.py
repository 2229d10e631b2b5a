"""Upserts on plain Parquet folders, for sessions without a table format such as Delta or Iceberg."""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lit,
    pmod,
    substring,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from casario.functions.text import non_empty
from casario.lineage import cached, written
from casario.operators.skew import lookup_join
from casario.sources.folders import (
    list_child_names,
    exists,
    create_empty_df,
    publish_text,
    read_text,
)

# A partition's ``part`` value, followed by its ``period`` value if the table is sub-partitioned.
_PartitionValues = tuple[str, ...]


def bucket_partition(key: str, buckets: int = 32) -> Column:
    """Return a hash-bucket ``part`` for tables not partitioned by run. A table's bucket count must never change."""
    return pmod(xxhash64(key), lit(buckets))


def hour_partition(timestamp_col: str) -> Column:
    """Return an hourly ``period`` such as ``2024-04-08T09`` from a local timestamp column."""
    return translate(substring(col(timestamp_col).cast("string"), 1, 13), " ", "T")


@dataclass
class KeyedTable:
    """A single-writer table with one row per key, partitioned by ``part``, an expression over the key columns.

    Writes are copy-on-write: each change is merged with the affected partitions, which are written to new folders
    under ``data``. A manifest file under ``versions`` then lists the table's current folders. As a result, reads need
    no shuffle, an interrupted write leaves the table unchanged, and a DataFrame from ``read`` remains a valid snapshot
    after later writes.

    :param precedence: sort order for resolving upserts on the same key. The first row is kept, and ties go to the
        most recent write.
    :param period: optional sub-partition expression over any columns. If it follows arrival order, such as a row's
        hour, a batch rewrites only the latest period of a large partition and reads just the key and precedence
        columns of the others.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    part: Column
    precedence: Sequence[Column | str] = ()
    period: Column | None = None
    _version: int = field(default=0, init=False, repr=False)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``parts``. The result is empty before the first write."""
        return self._rows_in(
            folder
            for partition, folder in self._folders().items()
            if parts is None or partition[0] in parts
        )

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct ``part`` values of ``rows``."""
        return {
            row.part
            for row in self._placed(rows, "part").select("part").distinct().collect()
        }

    def is_new(self) -> bool:
        """Return whether the table has no committed version yet."""
        return not self._newest_version()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, beside=())

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys. Rows ranked below the existing row cause no rewrite."""
        if self.is_new():
            return self.replace(rows)
        incoming_df = written(rows.select(self.schema.names))
        matched_df = self._with_keys_of(
            incoming_df, self.read(self.parts_of(incoming_df))
        )
        candidates = incoming_df.withColumn("_is_new", lit(True)).union(
            matched_df.withColumn("_is_new", lit(False))
        )
        window = Window.partitionBy(*self.keys).orderBy(
            *self.precedence, desc("_is_new")
        )
        self._rewrite(
            candidates.withColumn("_wins", first("_is_new").over(window)).where(
                "_wins"
            ),
            incoming_df,
        )

    def exchange(self, existing_df: DataFrame, fresh: DataFrame) -> None:
        """Replace the stored rows in ``existing_df`` with ``fresh``, rewriting only partitions where they differ."""
        with cached(existing_df.select(self.schema.names)) as old_df, cached(
            fresh.select(self.schema.names)
        ) as new_df:
            self._rewrite(
                old_df.exceptAll(new_df).union(new_df.exceptAll(old_df)), new_df
            )

    @property
    def _levels(self) -> tuple[str, ...]:
        return ("part",) if self.period is None else ("part", "period")

    def _placed(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        exprs = {"part": self.part, "period": self.period}
        return rows.withColumns(
            {
                name: coalesce(non_empty(exprs[name].cast("string")), lit("none"))
                for name in partition_cols
            }
        )

    def _with_keys_of(
        self, keys_df: DataFrame, rows: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return lookup_join(rows, keys_df.select(*self.keys), self.keys, how)

    def _rows_in(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}"

    def _newest_version(self) -> int:
        """Return the latest version. Once one is cached, probe for its successors instead of listing the folder."""
        if not self._version:
            names = list_child_names(self.spark, f"{self.path}/versions")
            self._version = max(
                (int(name) for name in names if name.isdigit()), default=0
            )
        if not self._version and any(
            name[0].isdigit() for name in list_child_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds a table of an earlier layout; start on a new folder"
            )
        while exists(self.spark, self._version_file(self._version + 1)):
            self._version += 1
        return self._version

    def _folders(self) -> Mapping[_PartitionValues, str]:
        version = self._newest_version()
        folders = (
            read_text(self.spark, self._version_file(version)).split("\n")[:-1]
            if version
            else []
        )
        return {
            tuple(
                unquote(name.partition("=")[2]) for name in folder.split("/")[2:]
            ): folder
            for folder in folders
        }

    def _rewrite(self, changed_df: DataFrame, fresh: DataFrame) -> None:
        """Replace the stored rows for the keys in ``changed_df`` with the matching rows from ``fresh``.

        ``changed_df`` must hold both the old and new rows for those keys, so that every affected partition is found.
        """
        with cached(
            self._placed(changed_df, *self._levels).select(*self.keys, *self._levels)
        ) as changed_keys:
            if affected_partitions := set(
                map(tuple, changed_keys.select(*self._levels).distinct().collect())
            ):
                folders = self._folders()
                existing_df = self._rows_in(
                    folders[partition]
                    for partition in affected_partitions & folders.keys()
                )
                merged_df = self._with_keys_of(
                    changed_keys, existing_df, "left_anti"
                ).union(self._with_keys_of(changed_keys, fresh))
                self._write(
                    merged_df,
                    beside=[
                        folders[partition]
                        for partition in folders.keys() - affected_partitions
                    ],
                )

    def _write(self, rows: DataFrame, beside: Sequence[str]) -> None:
        version = self._newest_version() + 1
        folders = [f"data/{version:010d}-{uuid.uuid4().hex[:8]}"]
        output_df = self._placed(rows.select(self.schema.names), *self._levels)
        output_df.hint("rebalance", *self._levels).write.partitionBy(
            *self._levels
        ).parquet(f"{self.path}/{folders[0]}")
        for partition_col in self._levels:
            entries = (
                (parent, name)
                for parent in folders
                for name in list_child_names(self.spark, f"{self.path}/{parent}")
            )
            folders = [
                f"{parent}/{name}"
                for parent, name in entries
                if name.startswith(f"{partition_col}=")
            ]
        manifest_lines = (f"{folder}\n" for folder in sorted([*beside, *folders]))
        publish_text(self.spark, self._version_file(version), "".join(manifest_lines))
