"""Purge the records of accounts that are no longer in the user table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from footfall.functions.parsing import ID_PATTERN, matches_pattern
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize, run_concurrently
from footfall.sinks.export import replace_folder
from footfall.sources.warehouse import FolderWarehouse, Warehouse

PURGED_TABLES = (
    "user_visit_action",
    "audited_visit_action",
    "ad_click_log",
    "stored_ad_user_count",
)


def purge(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write purged copies to ``<folder>/<table>.parquet`` and return before/after row counts.

    Both valid and invalid rows of deleted accounts are removed, along with anonymous rows from
    their sessions. All other rows are copied unchanged. The source tables are not modified.

    Output from previous purges into the same folder is moved, not deleted, and may contain accounts
    deleted since. ``earlier_copies`` lists those paths; remove them to complete the purge.
    """
    steps = [partial(_purge_table, warehouse, name, folder) for name in PURGED_TABLES]
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, steps))


def _extract_user_id(df: DataFrame) -> Column:
    if "user_id" in df.columns:
        return col("user_id")
    user_id_expr = "split_part(value, ',', 4)"
    return when(
        matches_pattern(user_id_expr, ID_PATTERN),
        expr(f"try_cast({user_id_expr} AS bigint)"),
    )


def _purge_table(warehouse: Warehouse, name: str, folder: str) -> DataFrame:
    source = warehouse.table(name)
    with_account = source.withColumn("account", _extract_user_id(source))
    known_accounts = warehouse.users().selectExpr("user_id AS account", "true AS known")
    account_stats = materialize(
        with_account.groupBy("account")
        .agg(expr("count(*) AS row_count"))
        .join(known_accounts, "account", "left")
        .selectExpr(
            "account", "row_count", "account IS NOT NULL AND known IS NULL AS deleted"
        )
    )
    deleted_accounts = account_stats.filter("deleted").select("account")
    retained = join_lookup(with_account, deleted_accounts, ["account"], "left_anti")
    if "session_id" in with_account.columns:
        sessions_to_purge = materialize(
            join_lookup(
                with_account.filter("session_id <> ''"),
                deleted_accounts,
                ["account"],
                "left_semi",
            )
            .selectExpr("session_id AS visit")
            .distinct()
        )
        with_session_key = retained.withColumn(
            "visit", expr("IF(account IS NULL, session_id, NULL)")
        )
        retained = join_lookup(
            with_session_key, sessions_to_purge, ["visit"], "left_anti"
        )
    backup_paths = replace_folder(
        retained.select(*source.columns), folder, f"{name}.parquet"
    )
    return account_stats.selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(row_count), 0) AS rows_before",
        f"{FolderWarehouse(warehouse.spark, folder).table(name).count()}L AS rows_after",
        "count_if(deleted) AS deleted_accounts",
    ).withColumn("earlier_copies", lit(backup_paths).cast("array<string>"))
