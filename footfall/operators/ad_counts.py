"""Ad click counts by user, region and minute. Published tables format dates as ``yyyy-MM-dd``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from footfall.functions.buckets import age_band, fill_unknown
from footfall.functions.clock import MINUTE, window_start
from footfall.operators.ranking import top_n

TOP_ADS = 3

USER_KEY = ("date", "user_id", "ad_id")
REGION_KEY = ("date", "province", "city", "ad_id")
MINUTE_KEY = ("date", "hour", "minute", "ad_id")


def count_clicks() -> Column:
    """Count the rows in a group as ``click_count``."""
    return expr("count(*) AS click_count")


def sum_clicks() -> Column:
    """Sum pre-aggregated click counts as ``click_count``."""
    return expr("sum(click_count) AS click_count")


def aggregate_daily(
    clicks: DataFrame, keys: tuple[str, ...], *aggregations: Column
) -> DataFrame:
    """Aggregate clicks by an output table's key, casting the date to string only once per group."""
    grouped = (
        clicks.withColumnRenamed("click_date", "date").groupBy(*keys).agg(*aggregations)
    )
    return grouped.withColumn("date", expr("string(date)"))


def user_counts(clicks: DataFrame) -> DataFrame:
    """Count clicks per date, user and ad."""
    return aggregate_daily(clicks, USER_KEY, count_clicks())


def region_counts(clicks: DataFrame) -> DataFrame:
    """Count clicks per date, province, city and ad."""
    return aggregate_daily(clicks, REGION_KEY, count_clicks())


def aggregate_by_province(regions: DataFrame) -> DataFrame:
    """Roll up ``region_counts`` from city to province level."""
    return regions.groupBy("date", "province", "ad_id").agg(sum_clicks())


def province_top_ads(regions: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """Return the ``n`` most clicked ads per date and province, breaking ties by smallest id."""
    order_by = [desc("click_count"), "ad_id"]
    return top_n(aggregate_by_province(regions), ["date", "province"], order_by, n)


def minute_counts(clicks: DataFrame, *within: str) -> DataFrame:
    """Count clicks per ad and minute of click time; hour and minute are two-digit strings."""
    return (
        clicks.groupBy(
            *within, window_start("click_time", MINUTE).alias("start"), "ad_id"
        )
        .agg(count_clicks())
        .selectExpr(
            *within,
            "date_format(start, 'yyyy-MM-dd') AS date",
            "date_format(start, 'HH') AS hour",
            "date_format(start, 'mm') AS minute",
            "ad_id",
            "click_count",
        )
    )


def compute_region_subtotals(clicks: DataFrame) -> DataFrame:
    """Count each ad's daily clicks and distinct users by city, by province and overall."""
    daily_keys = ["click_date", "ad_id"]
    region_columns = ["province", "city"]
    level = "CASE grouping(province) + grouping(city) WHEN 0 THEN 'city' WHEN 1 THEN 'province'"
    per_user = clicks.groupingSets(
        [[*daily_keys, "user_id", *region_columns[:depth]] for depth in range(3)],
        *daily_keys,
        "user_id",
        *region_columns,
    ).agg(expr(f"{level} ELSE 'total' END AS level"), count_clicks())
    return (
        per_user.fillna("all", region_columns)
        .groupBy(*daily_keys, "level", *region_columns)
        .agg(sum_clicks(), expr("count(*) AS user_count"))
    )


def build_audience_profile(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Break down each ad's clicks by sex and age band.

    ``affinity`` is a segment's share of the ad's clicks divided by its share of all clicks.
    """
    segment_columns = ["sex", "age_band"]
    segment_counts = (
        clicks.groupBy("ad_id", "user_id")
        .agg(count_clicks())
        .join(users, "user_id", "left")
        .groupBy("ad_id", fill_unknown("sex"), age_band())
        .agg(sum_clicks(), expr("count(*) AS user_count"))
    )
    overall_shares = (
        segment_counts.groupBy(*segment_columns)
        .agg(sum_clicks())
        .select(*segment_columns, _share_of_clicks().alias("overall_share"))
    )
    return (
        segment_counts.withColumn("ad_share", _share_of_clicks("ad_id"))
        .join(overall_shares, segment_columns)
        .selectExpr(*segment_counts.columns, "ad_share / overall_share AS affinity")
    )


def _share_of_clicks(*partition_columns: str) -> Column:
    return col("click_count") / F.sum("click_count").over(
        Window.partitionBy(*partition_columns)
    )
