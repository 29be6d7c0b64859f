"""Collect Spark input, shuffle and memory metrics from the event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's task metrics on exit.

    ``rows`` counts input records and ``shuffled_rows`` counts shuffle records written.
    ``working_bytes`` sums each task's peak execution memory (sorts, joins and aggregations).
    """
    totals = Counter()
    with tempfile.TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield totals
        for event in map(json.loads, Path(folder, "events").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                input_metrics, shuffle_metrics = (
                    metrics["Input Metrics"],
                    metrics["Shuffle Write Metrics"],
                )
                totals["rows"] += input_metrics["Records Read"]
                totals["shuffled_rows"] += shuffle_metrics["Shuffle Records Written"]
                totals["working_bytes"] += metrics["Peak Execution Memory"]


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Enable event logging for one block, since enabling it globally would slow every test."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
