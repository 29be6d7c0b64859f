"""Per-micro-batch metrics for streaming queries: row counts, and duration against a target.

No extra scan is needed. Rows are counted by ``observe`` as the query reads them, and a listener
collects those counts from Spark's progress events, outside the query's execution thread.
"""

from __future__ import annotations

import logging
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, listener

from footfall.functions.literals import create_literal_df
from footfall.sinks.store import Load, Store, Table
from footfall.sinks.tables import counts

STREAM_DELIVERY = Table(
    "stream_delivery",
    {
        "stream": "string",
        "delivery": "bigint",
        "started_at": "timestamp",
        "duration_ms": "bigint",
        "on_time": "boolean",
        **counts("received", "malformed", "settled", "waiting"),
    },
)

_OBSERVATION_NAME = "delivery"
_LOG = logging.getLogger(__name__)


def observe_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    """Observe the row count as ``received``, plus ``metrics``. The stream must be read only once."""
    return df.observe(_OBSERVATION_NAME, expr("count(*) AS received"), *metrics)


class BatchProgressLog:
    """Writes a row to ``stream_delivery`` after each micro-batch of the monitored queries.

    Metrics that are neither observed nor passed to ``note`` are null. The row is written after the
    batch commits, so a crash in between loses the metrics row, but never data.
    """

    def __init__(self, store: Store, target: timedelta = timedelta(seconds=5)) -> None:
        self._store, self._target = store, target
        self._noted: dict[Load, dict[str, int]] = {}
        self._listeners: list[_ProgressListener] = []
        # Write asynchronously: a blocking listener would stall Spark's event bus and could drop events.
        self._writer = ThreadPoolExecutor(max_workers=1)
        self._failure: Exception | None = None

    def follow(
        self, writer: DataStreamWriter, spark: SparkSession, name: str
    ) -> DataStreamWriter:
        """Register a listener on ``spark`` for the query that ``writer`` is about to start."""
        self._listeners.append(
            progress_listener := _ProgressListener(self, spark, name)
        )
        spark.streams.addListener(progress_listener)
        return writer.queryName(progress_listener.query_name)

    def note(self, load: Load, **metrics: int) -> None:
        """Attach metrics that a micro-batch has already computed to its progress row."""
        self._noted[load] = metrics

    def record(self, load: Load, duration: timedelta, **columns: object) -> None:
        """Queue the progress row of a completed micro-batch for writing."""
        timing = {
            "duration_ms": duration // timedelta(milliseconds=1),
            "on_time": duration <= self._target,
        }
        self._writer.submit(
            self._write, columns | timing | self._noted.pop(load, {}), load
        )

    def wait(self) -> None:
        """Wait for the monitored queries and pending writes to finish; raise if a write failed."""
        for progress_listener in self._listeners:
            progress_listener.ended.wait()
        self._writer.submit(lambda: None).result()
        if self._failure:
            raise self._failure

    def _write(self, row: dict[str, object], load: Load) -> None:
        fields = STREAM_DELIVERY.fields
        try:
            progress_df = create_literal_df(
                self._store.spark, fields, [[row.get(name) for name in fields]]
            )
            self._store.write(STREAM_DELIVERY, progress_df, load)
        except Exception as error:
            _LOG.exception("Could not record %s.", load)
            self._failure = error


class _ProgressListener(listener.StreamingQueryListener):
    def __init__(self, log: BatchProgressLog, spark: SparkSession, stream: str) -> None:
        self.query_name = f"{stream}-{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._log = log
        self._spark = spark
        self._stream = stream
        self._run: uuid.UUID | None = None

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run and "addBatch" in progress.durationMs:
            observed = progress.observedMetrics.get(_OBSERVATION_NAME)
            self._log.record(
                Load(str(progress.id), progress.batchId),
                timedelta(milliseconds=progress.batchDuration),
                stream=self._stream,
                delivery=progress.batchId + 1,
                started_at=progress.timestamp,
                **(observed.asDict() if observed else {}),
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self._spark.streams.removeListener(self)
            self.ended.set()
