"""Truncate lineage by checkpointing to shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _create_local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="casario-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _create_local_checkpoint_dir())
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for all writes in the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is used more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_df``, but materialize as Parquet so that the planner gets accurate size statistics.

    A checkpoint only inherits its plan's size estimate. With the actual size, a small aggregate of a large table is
    broadcast before the other side of a join is shuffled, and estimates cannot grow unbounded across iterative joins.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
