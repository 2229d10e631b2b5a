"""Shared helpers for running streaming queries and incrementally updating derived tables from fact tables.

Late data must be processed however late it arrives, so no stream sets a watermark. Small per-key values are kept in
Spark's disk-backed state store. Full rows and histories are kept in the output tables instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casario.lineage import checkpoint_df
from casario.operators.skew import lookup_join
from casario.session import default_settings
from casario.sources.keyed_table import KeyedTable
from casario.sources.tables import read_table, repartition_if_few_splits, stream_table

MIN_STATE_PARTITIONS = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and state partitioning settings for a streaming query.

    :param files_per_batch: maximum number of files per micro-batch, or ``None`` for all available files.
    :param every: processing-time trigger interval, such as ``"1 minute"``. If ``None``, the query processes the
        available files and stops.
    :param state_partitions: number of shuffle partitions, which cannot change after the query's first start. If
        ``None``, uses the session's setting if set, otherwise one per core and at least ``MIN_STATE_PARTITIONS``.
    """

    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_documents(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Stream a table of pages for parsing. Repartitions only small, bounded (``availableNow``) inputs."""
    pages_df = stream_table(spark, data_dir, name, pace.files_per_batch)
    return (
        pages_df
        if pace.every
        else repartition_if_few_splits(
            pages_df, read_table(spark, data_dir, name).rdd.getNumPartitions()
        )
    )


def _start(
    writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None
) -> StreamingQuery:
    """Start the query with temporary config overrides. It copies the session config at startup, so they can be reverted."""
    defaults = {
        _SHUFFLE_PARTITIONS_KEY: max(
            spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
        ),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    with _QUERY_START_LOCK, default_settings(spark, defaults):
        previous_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions or previous_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_partitions)


def run_stream(
    rows: DataFrame,
    sink: Callable[[DataFrame], object],
    output_dir: str,
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch's new or updated rows to ``sink``, blocking until the query terminates.

    The checkpoint location is ``<output_dir>/_progress``. An interrupted batch is replayed after a restart,
    so ``sink`` must be idempotent.
    """
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_progress")
        .foreachBatch(lambda batch_df, _: sink(batch_df))
        .trigger(
            **({"processingTime": pace.every} if pace.every else {"availableNow": True})
        )
    )
    query = _start(writer, rows.sparkSession, pace.state_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_recompute_sink(
    fact_table: KeyedTable,
    result_table: KeyedTable,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], None]:
    """Build a ``run_stream`` sink for results that late data can update or retract.

    The sink upserts each batch into ``fact_table`` and recomputes ``result_table`` for the affected groups. Both tables
    must be partitioned the same way, with each group in a single partition. Only the affected partitions are read.
    """

    def process_batch(batch_df: DataFrame) -> None:
        if result_table.is_new():
            fact_table.upsert(batch_df)
            result_table.replace(transform(fact_table.read()))
            return
        checkpointed_df = checkpoint_df(batch_df)
        fact_table.upsert(checkpointed_df)
        affected_partitions = fact_table.parts_of(checkpointed_df)

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            return lookup_join(
                table.read(affected_partitions),
                checkpointed_df.select(*group_keys).distinct(),
                group_keys,
                "left_semi",
            )

        result_table.exchange(
            read_affected_rows(result_table), transform(read_affected_rows(fact_table))
        )

    return process_batch
