"""Reports on the archived ad feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import abuse, ad_counts, attribution, blacklist
from footfall.plans.inputs import read_actions, read_clicks, read_non_blacklisted_clicks
from footfall.sources.warehouse import FolderWarehouse


def province_ad_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-blacklisted clicks per date, province and ad, as used to rank the top ads."""
    return ad_counts.aggregate_by_province(
        ad_counts.region_counts(read_non_blacklisted_clicks(spark, folder))
    )


def listed_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ad's daily clicks from blacklisted users, which are excluded from billing."""
    blacklisted_users = FolderWarehouse(spark, folder).stored_blacklist()
    return blacklist.count_blacklisted_clicks(
        read_clicks(spark, folder), blacklisted_users
    )


def ad_region_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ad's daily clicks and users by city, with province and overall subtotals."""
    return ad_counts.compute_region_subtotals(
        read_non_blacklisted_clicks(spark, folder)
    )


def ad_audience_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each ad's audience by sex and age band against the distribution of all ad clicks."""
    users = FolderWarehouse(spark, folder).users()
    return ad_counts.build_audience_profile(
        read_non_blacklisted_clicks(spark, folder), users
    )


def ad_payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute shop payments to the user's last ad click within a one-hour lookback window."""
    payments = read_actions(spark, folder, "pay_category_ids")
    return attribution.attribute_purchases(
        read_non_blacklisted_clicks(spark, folder), payments
    )


def click_abuse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the evidence for each user, ad and day that exceeds the daily click limit."""
    blacklisted_users = FolderWarehouse(spark, folder).stored_blacklist()
    return abuse.find_limit_breaches(read_clicks(spark, folder), blacklisted_users)


def rolling_day_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who exceed the click limit in a rolling 24-hour window, even across midnight."""
    return abuse.find_rolling_day_breaches(read_clicks(spark, folder))


def ad_click_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect per-minute spikes in an ad's clicks, and show whether a single user caused each."""
    return abuse.detect_click_spikes(read_clicks(spark, folder))


def click_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect rings of accounts with coordinated ad clicks."""
    return abuse.detect_click_rings(read_clicks(spark, folder))


def blacklist_threshold_sweep(
    spark: SparkSession, folder: str, limits: Sequence[int] = (10, 20, 50, 100, 200)
) -> DataFrame:
    """Count the users and clicks that automatic blacklisting would affect at each daily limit."""
    stored_counts = FolderWarehouse(spark, folder).stored_user_counts()
    return blacklist.sweep_click_limits(
        read_non_blacklisted_clicks(spark, folder), stored_counts, limits
    )


def retract_barred_user_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Correct each ad's daily total by retracting all clicks from abusive users."""
    warehouse = FolderWarehouse(spark, folder)
    return blacklist.retract_abusive_clicks(
        read_clicks(spark, folder),
        warehouse.stored_user_counts(),
        warehouse.stored_blacklist(),
    )
