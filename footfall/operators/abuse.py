"""Click abuse detection, including patterns that the daily limit does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, zeroifnull

from footfall.functions.clock import MINUTE, window_index
from footfall.operators.ad_counts import count_clicks, sum_clicks
from footfall.operators.blacklist import DAILY_LIMIT, over_limit
from footfall.operators.components import with_components
from footfall.operators.joins import join_lookup
from footfall.operators.pairs import group_equivalent_members, find_overlapping_pairs
from footfall.operators.ranking import top_n
from footfall.operators.sequences import compute_hourly_peak_concurrency
from footfall.runtime import materialize


def find_limit_breaches(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Summarize each date, user and ad over the limit, including when the limit was exceeded."""
    keys = ["click_date", "user_id", "ad_id"]
    totals = clicks.groupBy(*keys).agg(
        count_clicks(),
        expr("min(click_time) AS first_click"),
        expr("max(click_time) AS last_click"),
    )
    over_limit_totals = materialize(over_limit(totals, limit))
    suspect_clicks = join_lookup(clicks, over_limit_totals, keys, "left_semi")
    breach_times = (
        top_n(suspect_clicks, keys, ["click_time"], limit + 1, rank="click_number")
        .filter(f"click_number > {limit:d}")
        .selectExpr(*keys, "click_time AS limit_passed_at")
    )
    breaches = over_limit_totals.join(breach_times, keys)
    blacklisted_users = blacklist.selectExpr("user_id", "true AS listed").distinct()
    return breaches.join(blacklisted_users, "user_id", "left").selectExpr(
        *breaches.columns, "listed IS NOT NULL AS already_listed"
    )


def find_rolling_day_breaches(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Find users who exceed the click limit for an ad in any rolling 24-hour window.

    Each click is treated as a 24-hour interval, so the rolling count is the number of overlapping
    intervals. Only user-ad pairs with more than ``limit`` total clicks need to be checked.
    """
    keys = ["user_id", "ad_id"]
    candidates = materialize(
        over_limit(clicks.groupBy(*keys).agg(count_clicks()), limit)
    )
    intervals = join_lookup(clicks, candidates, keys, "left_semi").selectExpr(
        *keys, "click_time AS opens", "click_time + INTERVAL 24 HOURS AS closes"
    )
    earliest_peak_time = expr("min_by(peak_time, (-peak, peak_time)) AS peak_time")
    return (
        compute_hourly_peak_concurrency(intervals, keys)
        .groupBy(*keys, to_date("hour_start"))
        .agg(
            expr("max(peak) AS peak"),
            earliest_peak_time,
            expr("sum(opened) AS day_count"),
        )
        .groupBy(*keys)
        .agg(
            expr("max(peak) AS peak_count"),
            earliest_peak_time,
            expr("max(day_count) AS best_day_count"),
        )
        .filter(f"peak_count > {limit:d}")
        .selectExpr("*", f"best_day_count <= {limit:d} AS evaded")
    )


def detect_click_spikes(
    clicks: DataFrame, min_clicks: int = 10, factor: int = 5, lookback_minutes: int = 60
) -> DataFrame:
    """Find minutes in which an ad's click count exceeds ``factor`` times its trailing average.

    Clicks are pre-aggregated, so the window processes one row per minute regardless of volume.
    """
    minute_counts = (
        clicks.groupBy(
            "ad_id", window_index("click_time", MINUTE).alias("minute"), "user_id"
        )
        .agg(count_clicks())
        .groupBy("ad_id", "minute")
        .agg(
            expr("count(*) AS user_count"),
            expr("max(click_count) AS top_user_clicks"),
            sum_clicks(),
        )
    )
    lookback_window = (
        Window.partitionBy("ad_id")
        .orderBy("minute")
        .rangeBetween(-lookback_minutes, -1)
    )
    return (
        minute_counts.withColumn(
            "previous_hour_count",
            zeroifnull(F.sum("click_count").over(lookback_window)),
        )
        .filter(f"click_count >= {min_clicks:d}")
        .filter(
            f"{lookback_minutes:d} * click_count > {factor:d} * previous_hour_count"
        )
        .selectExpr(
            "ad_id",
            f"timestamp_seconds(minute * {MINUTE}) AS minute_start",
            "click_count",
            "previous_hour_count",
            "user_count",
            "top_user_clicks",
        )
    )


def detect_click_rings(clicks: DataFrame, min_cooccurrences: int = 3) -> DataFrame:
    """Group users who repeatedly click the same ad from the same location in the same second.

    Two users are linked if they co-occur at least ``min_cooccurrences`` times. A ring is a
    connected component, identified by its smallest user id.

    Users with identical click events are first merged into equivalence classes. Their links are
    counted rather than enumerated, so the cost of a fully synchronized botnet is linear in clicks.
    """
    click_events = clicks.selectExpr(
        "ad_id",
        "province",
        "city",
        "unix_seconds(click_time) AS second",
        "user_id AS member",
    )
    equivalent_users = group_equivalent_members(
        materialize(click_events.distinct()), min_cooccurrences
    )
    links = materialize(
        find_overlapping_pairs(equivalent_users.memberships, min_cooccurrences)
    )
    classes = materialize(
        with_components(_count_links_per_class(equivalent_users.classes, links), links)
    )
    ring_sizes = materialize(
        classes.groupBy("component").agg(expr("sum(twins) AS ring_size"))
    )
    users = join_lookup(
        equivalent_users.members.withColumnRenamed("leader", "node"), classes, ["node"]
    )
    return join_lookup(users, ring_sizes, ["component"]).selectExpr(
        "member AS user_id", "component AS ring_id", "ring_size", "links"
    )


def _count_links_per_class(classes: DataFrame, links: DataFrame) -> DataFrame:
    """For each equivalence class, count one user's ``links`` within it and to linked classes."""
    bidirectional_links = links.selectExpr("stack(2, a, b, b, a) AS (node, leader)")
    external_links = join_lookup(bidirectional_links, classes, ["leader"]).selectExpr(
        "node", "twins AS links"
    )
    return (
        classes.selectExpr("leader AS node", "twins - 1 AS links", "twins")
        .unionByName(external_links, allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("sum(links) AS links"), expr("sum(twins) AS twins"))
        .filter("links > 0")
    )
