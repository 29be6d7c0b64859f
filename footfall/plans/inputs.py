"""Readers for the typed inputs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.actions import parse_actions
from footfall.operators.blacklist import drop_listed
from footfall.operators.clicks import parse_clicks
from footfall.sources.warehouse import FolderWarehouse


def read_actions(spark: SparkSession, folder: str, *filter_columns: str) -> DataFrame:
    """Read the action log and return the valid actions with typed columns.

    If ``filter_columns`` are given, rows where all of those string columns are empty are filtered
    out at scan time to avoid the cost of validating them.
    """
    log = FolderWarehouse(spark, folder).action_log()
    if filter_columns:
        log = log.filter(" OR ".join(f"{column} <> ''" for column in filter_columns))
    return parse_actions(log)


def read_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all clicks from the archived ad feed."""
    return parse_clicks(FolderWarehouse(spark, folder).ad_messages())


def read_non_blacklisted_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ad clicks, excluding users on the stored blacklist."""
    warehouse = FolderWarehouse(spark, folder)
    return drop_listed(
        parse_clicks(warehouse.ad_messages()), warehouse.stored_blacklist()
    )
