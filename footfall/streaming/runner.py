"""Checkpointed streaming queries that can restart at any point without losing or duplicating rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.runtime import cached
from footfall.sinks.store import Load
from footfall.streaming.progress import BatchProgressLog

BatchHandler = Callable[[DataFrame, Load], None]

# Keep state on disk in RocksDB, checkpoint only changes, and skip eviction-only no-data batches.
_STATE_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each task writes to several partitions concurrently and only falls back to sorting at this limit.
_BACKFILL_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for streaming queries.

    ``checkpoints`` is a directory on shared storage. With ``every=None`` a query processes all
    available data and then stops. ``state_partitions`` (default: one per core) is fixed on a stateful
    query's first run. ``log`` records micro-batch progress for all queries that write store tables.
    """

    checkpoints: str
    every: str | None = "5 seconds"
    state_partitions: int | None = None
    log: BatchProgressLog | None = None

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``name`` if one exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoints}/{name}")
        return writer.trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, schedule: StreamConfig, name: str
) -> StreamingQuery:
    """Call ``handler`` with the new rows of each micro-batch and the ``Load`` that identifies it.

    After a failure Spark replays the last micro-batch with the same query ID and batch ID, so writes
    are idempotent: tables that already committed the batch skip it.
    """
    return _start_foreach_batch(stream, "append", handler, schedule, name)


def for_each_update(
    stateful_df: DataFrame,
    handler: BatchHandler,
    schedule: StreamConfig,
    name: str,
    reads_all: bool = False,
) -> StreamingQuery:
    """Like ``for_each_batch``, but for the updated rows of a stateful query.

    The query runs in an isolated session, so its settings do not affect the caller's. ``handler``
    receives a cached DataFrame bound to the caller's session. State is committed only once all rows
    are computed, so a count materializes them first. Set ``reads_all`` to skip the count if
    ``handler`` always consumes every row.
    """
    caller_session = stateful_df.sparkSession
    isolated_session = _create_isolated_session(
        stateful_df.sparkSession, _STATE_SETTINGS
    )
    num_partitions = (
        schedule.state_partitions or caller_session.sparkContext.defaultParallelism
    )
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)

    def materialize_and_process(updates_df: DataFrame, load: Load) -> None:
        with cached(_bind_to_session(updates_df, caller_session)) as cached_df:
            if not reads_all:
                cached_df.count()
            handler(cached_df, load)

    return _start_foreach_batch(
        _bind_to_session(stateful_df, isolated_session),
        "update",
        materialize_and_process,
        schedule,
        name,
    )


def _create_isolated_session(
    caller_session: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = caller_session.newSession()
    inherited = dict(caller_session.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited, **settings}.items():
        session.conf.set(key, value)
    return session


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def _start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    schedule: StreamConfig,
    name: str,
) -> StreamingQuery:
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Load(query_id.result(), batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if schedule.log:
        writer = schedule.log.follow(writer, stream.sparkSession, name)
    query = schedule.start(writer, name)
    query_id.set_result(str(query.id))
    return query


def start_parquet_sink(
    stream: DataFrame, path: str, schedule: StreamConfig, *partition_cols: str
) -> StreamingQuery:
    """Append a stream to a Parquet table through Spark's exactly-once file sink.

    A partitioned backfill (``every=None``) runs in an isolated session without a shuffle: each input
    task writes directly to the output partitions. Live micro-batches and writes to unpartitioned
    tables are rebalanced first to avoid producing many small files.
    """
    if partition_cols and not schedule.every:
        output_df = _bind_to_session(
            stream, _create_isolated_session(stream.sparkSession, _BACKFILL_SETTINGS)
        )
    else:
        output_df = stream.hint("rebalance", *partition_cols)
    writer = output_df.writeStream.format("parquet").options(
        path=path, compression="zstd"
    )
    return schedule.start(
        writer.partitionBy(*partition_cols), name=path.rpartition("/")[2]
    )


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
