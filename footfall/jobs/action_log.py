"""Ingestion, quarantine and compaction jobs for the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from footfall.operators.actions import (
    ID_LISTS,
    compact_actions,
    first_validation_error,
    filter_rejected_rows,
    parse_actions,
)
from footfall.runtime import run_concurrently
from footfall.sinks.store import Store, Table
from footfall.sources.feeds import action_json_files
from footfall.sources.schemas import ACTION_FIELDS
from footfall.sources.warehouse import read_parquet
from footfall.streaming.runner import (
    StreamConfig,
    start_parquet_sink,
    await_all_queries,
)

ACTION_QUARANTINE = Table("action_quarantine", {**ACTION_FIELDS, "reason": "string"})

TYPED_ACTION_FIELDS = {
    **ACTION_FIELDS,
    "date": "date",
    "action_time": "timestamp",
    **dict.fromkeys(ID_LISTS, "array<bigint>"),
}


def ingest_files(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Ingest new JSON Lines files from ``source_dir`` and return the typed table.

    Valid rows are written to ``<output_dir>/actions``, partitioned by date. Invalid rows are
    written unchanged to ``<output_dir>/action_quarantine``. Spark checkpoints track processed
    files, so this can be rerun whenever files arrive without creating duplicates.
    """
    raw_df = action_json_files(spark, source_dir)
    log_df = raw_df.filter("unreadable_line IS NULL").drop("unreadable_line")
    reason = when(isnotnull("unreadable_line"), "unreadable").otherwise(
        first_validation_error()
    )
    rejected_df = raw_df.withColumn("reason", reason).filter("reason IS NOT NULL")
    config = StreamConfig(f"{output_dir}/_checkpoints", every=None)
    await_all_queries(
        start_parquet_sink(
            parse_actions(log_df), f"{output_dir}/actions", config, "date"
        ),
        start_parquet_sink(
            rejected_df, f"{output_dir}/{ACTION_QUARANTINE.name}", config
        ),
    )
    return read_parquet(spark, f"{output_dir}/actions", TYPED_ACTION_FIELDS)


def quarantine_invalid(log_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the quarantine table with the log's invalid rows and return the table."""
    store.overwrite(ACTION_QUARANTINE, filter_rejected_rows(log_df))
    return store.read(ACTION_QUARANTINE)


def write_compacted(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the log, with late rows moved to their event date.

    The copy is written to ``<output_dir>/actions``, partitioned by date, and invalid rows to
    ``<output_dir>/action_quarantine``. Fails if either path already exists.
    """
    spark = log_df.sparkSession
    compacted_df = compact_actions(log_df)
    run_concurrently(
        spark,
        [
            lambda: compacted_df.write.partitionBy("date").parquet(
                f"{output_dir}/actions"
            ),
            lambda: filter_rejected_rows(log_df).write.parquet(
                f"{output_dir}/{ACTION_QUARANTINE.name}"
            ),
        ],
    )
    return read_parquet(
        spark, f"{output_dir}/actions", {**ACTION_FIELDS, "copies": "bigint"}
    )
