"""Data quality checks and cleanup for the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import action_log
from footfall.jobs.purge import purge
from footfall.operators.actions import build_quality_report
from footfall.operators.clicks import malformed_messages
from footfall.runtime import unique_folder_path
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Store
from footfall.sinks.tables import AD_LINE_QUARANTINE
from footfall.sources.warehouse import FolderWarehouse


def quarantine_actions(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Write invalid action log rows to the quarantine table with their rejection reasons."""
    log = FolderWarehouse(spark, folder).action_log()
    return action_log.quarantine_invalid(log, store or ParquetStore.new(spark))


def quarantine_ad_lines(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Write malformed ad feed messages to the quarantine table with their rejection reasons."""
    messages = FolderWarehouse(spark, folder).ad_messages()
    store = store or ParquetStore.new(spark)
    store.overwrite(AD_LINE_QUARANTINE, malformed_messages(messages))
    return store.read(AD_LINE_QUARANTINE)


def action_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving rows, and unknown users and products, per day."""
    warehouse = FolderWarehouse(spark, folder)
    return build_quality_report(
        warehouse.action_log(), warehouse.users(), warehouse.products()
    )


def compact_action_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the action log with late rows moved to the correct partition."""
    log = FolderWarehouse(spark, folder).action_log()
    return action_log.write_compacted(
        log, output or unique_folder_path(spark, "compacted")
    )


def purge_deleted_accounts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write copies of the logs and totals without deleted accounts, and return removal counts."""
    report = purge(
        FolderWarehouse(spark, folder), output or unique_folder_path(spark, "purged")
    )
    return report if output else report.drop("earlier_copies")
