"""Batch loads that update published tables.

The ad loads import the stored state into a new store, merge the archived feed into it as one load,
and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.jobs import action_loads, ad_stats
from footfall.operators.ad_counts import province_top_ads
from footfall.operators.blacklist import reconcile_click_totals, with_verdict
from footfall.operators.clicks import parse_messages
from footfall.runtime import unique_folder_path
from footfall.sinks.catalog import CatalogStore
from footfall.sinks.export import export_tables
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Load, Store, Table
from footfall.sinks.tables import (
    AD_BLACKLIST,
    AD_PROVINCE_TOP3,
    AD_STAT,
    AD_USER_CLICK_COUNT,
)
from footfall.sources.warehouse import FolderWarehouse, Warehouse

ARCHIVED_FEED = Load("archived feed")
# By default, split the action log into three deliveries: before, on and after a given day.
DELIVERY_CUTOFFS = (date(2024, 3, 9), date(2024, 3, 10))
SECOND_LOAD_START = datetime(2024, 3, 8, tzinfo=UTC)


def _load_initial_state(
    spark: SparkSession, folder: str, *tables: Table
) -> tuple[Warehouse, Store]:
    warehouse = FolderWarehouse(spark, folder)
    store = ParquetStore.new(spark)
    ad_stats.import_stored_state(warehouse, store, tables)
    return warehouse, store


def _with_previous_count(store: Store, table: Table, snapshot: DataFrame) -> DataFrame:
    previous_counts = snapshot.withColumnRenamed("click_count", "previous_count")
    return store.read(table).join(previous_counts, list(table.keys), "left")


def ad_stats_backfill(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Backfill the live ad job's tables from the archived feed and return per-message verdicts."""
    warehouse = FolderWarehouse(spark, folder)
    store = store or ParquetStore.new(spark)
    ad_stats.import_stored_state(warehouse, store)
    ad_stats.apply_messages(warehouse.ad_messages(), ARCHIVED_FEED, store)
    classified = with_verdict(
        parse_messages(warehouse.ad_messages()), store.read(AD_BLACKLIST)
    )
    return classified.select("message_id", "verdict", "user_id", "ad_id")


def catalog_top_ads(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Backfill the catalog ad tables in two loads and return each top ad's top city by clicks."""
    warehouse = FolderWarehouse(spark, folder)
    store = CatalogStore.new(spark)
    ad_stats.import_stored_state(warehouse, store, ad_stats.BAN_TABLES)
    is_before_cutoff = col("arrival_time") < cutoff
    reports = [AD_STAT, AD_PROVINCE_TOP3]
    for load_number, predicate in enumerate([is_before_cutoff, ~is_before_cutoff]):
        messages = warehouse.ad_messages().filter(predicate)
        ad_stats.apply_messages(
            messages, Load("feed", load_number), store, reports=reports
        )
    return spark.sql(f"""
        SELECT date, province, ad_id, top.click_count,
            min_by(city, struct(-stat.click_count, city)) AS best_city
        FROM {store.namespace}.ad_province_top3 top
        JOIN {store.namespace}.ad_stat stat USING (date, province, ad_id)
        GROUP BY ALL""")


def reconcile_ad_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored user totals against the stored regional totals and the blacklist."""
    warehouse = FolderWarehouse(spark, folder)
    return reconcile_click_totals(
        warehouse.stored_user_counts(),
        warehouse.stored_ad_stat(),
        warehouse.stored_blacklist(),
    )


def merge_daily_sessions(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
    store: Store | None = None,
) -> DataFrame:
    """Build the session table incrementally, merging each delivery into the existing sessions."""
    store = store or ParquetStore.new(spark)
    for log, load in action_loads.deliveries(
        FolderWarehouse(spark, folder).action_log(), cutoffs
    ):
        action_loads.merge_sessions(log, load, store)
    return store.read(action_loads.SESSION).drop("home_date")


def refresh_daily_categories(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
    store: Store | None = None,
) -> DataFrame:
    """Build daily category counts incrementally, updating past days for late-arriving rows."""
    store = store or ParquetStore.new(spark)
    for log, load in action_loads.deliveries(
        FolderWarehouse(spark, folder).action_log(), cutoffs
    ):
        action_loads.merge_categories(log, load, store)
    return store.read(action_loads.DAILY_CATEGORY)
