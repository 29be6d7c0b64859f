"""Automatic blacklisting of users who exceed the daily click limit on an ad.

The rule is evaluated at the end of every 5-second interval of arrival time. A user is permanently
banned if an interval adds to one of their totals, per click date and ad, and that total ends above
the limit. That interval still counts in full; all of the user's later clicks are blocked, on any ad.

No iteration over intervals is needed. None of a user's clicks is blocked before their ban, so the
ban occurs where the running sum of their unfiltered clicks first exceeds the limit. The same query
plan therefore handles five seconds or a year of the feed, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from footfall.functions.clock import window_end
from footfall.operators.ad_counts import (
    USER_KEY,
    count_clicks,
    aggregate_daily,
    sum_clicks,
    user_counts,
)
from footfall.operators.bloom import BloomFilter
from footfall.operators.joins import BROADCAST_BYTES, join_lookup

DAILY_LIMIT = 100
INTERVAL_SECONDS = 5


class BanCandidates(NamedTuple):
    """The only users who can exceed the limit on ``dates``. No user can on ``clear_dates``.

    ``keys`` holds distinct ``click_date`` and ``user_id`` pairs; ``count`` is its row count, if known.
    """

    keys: DataFrame
    count: int | None
    dates: set[str]
    clear_dates: set[str]

    def among(self, clicks: DataFrame) -> DataFrame:
        """Keep the candidates' clicks on ``dates``, and all clicks on other dates."""
        if not (
            date_literals := ", ".join(f"DATE'{day}'" for day in sorted(self.dates))
        ):
            return clicks
        flags = self.keys.selectExpr("*", "true AS is_suspect")
        flagged = join_lookup(
            clicks, flags, ["click_date", "user_id"], "left", count=self.count
        )
        return flagged.filter(
            f"is_suspect OR click_date NOT IN ({date_literals})"
        ).drop("is_suspect")


def drop_listed(
    clicks: DataFrame, blacklist: DataFrame, **sizes: int | None
) -> DataFrame:
    """Remove all clicks by blacklisted users. Null and duplicate entries have no effect."""
    users = blacklist.select("user_id")
    return join_lookup(clicks, users, ["user_id"], "left_anti", is_rare=True, **sizes)


def with_verdict(
    messages: DataFrame, blacklist: DataFrame, **sizes: int | None
) -> DataFrame:
    """Add each parsed message's ``verdict``: malformed, accepted, listed or banned.

    ``blacklist`` has one row per user. Users with a ``banned_at`` are blocked from that arrival
    time on; users without one were blacklisted externally and are always blocked.

    If the blacklist is too large to broadcast, only the clicks that pass its Bloom filter are
    shuffled. ``sizes`` are the ``count`` and ``broadcast_bytes`` arguments of ``join_lookup``.
    """
    entries = blacklist.selectExpr("user_id", "banned_at", "true AS _on_list")
    verdict = """
        CASE WHEN user_id IS NULL THEN 'malformed'
             WHEN _on_list IS NULL OR arrival_time < banned_at THEN 'accepted'
             WHEN banned_at IS NULL THEN 'listed'
             ELSE 'banned' END AS verdict"""
    joined = join_lookup(messages, entries, ["user_id"], "left", is_rare=True, **sizes)
    return joined.selectExpr(*messages.columns, verdict)


def blocked_clicks(judged: DataFrame) -> DataFrame:
    """Count the clicks per user that ``with_verdict`` classified as listed or banned."""
    blocked = judged.filter("verdict IN ('listed', 'banned')")
    return blocked.groupBy("user_id").agg(expr("count(*) AS blocked_clicks"))


def count_blacklisted_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count blacklisted users and their clicks per date and ad, for a blacklist of any size.

    A Bloom filter on the blacklist drops nearly all other clicks in the scan, before any shuffle.
    """
    bloom = BloomFilter.of(blacklist, ["user_id"], blacklist.count(), BROADCAST_BYTES)
    candidates, _ = bloom.split(clicks)
    return (
        user_counts(candidates)
        .join(blacklist, "user_id", "left_semi")
        .groupBy("date", "ad_id")
        .agg(sum_clicks(), expr("count(*) AS user_count"))
    )


def count_clicks_per_interval(clicks: DataFrame) -> DataFrame:
    """Count clicks per date, user, ad and interval, giving at most one row per key per 5 seconds."""
    intervals = clicks.withColumn(
        "interval_end", window_end("arrival_time", INTERVAL_SECONDS)
    )
    return aggregate_daily(intervals, (*USER_KEY, "interval_end"), count_clicks())


def compute_running_totals(
    interval_counts: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Add the running daily ``total`` to ``interval_counts``, starting from ``previous_counts``."""
    window_spec = (
        f"PARTITION BY {', '.join(USER_KEY)} ORDER BY interval_end NULLS FIRST"
    )
    return (
        interval_counts.unionByName(previous_counts, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"sum(click_count) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS total",
        )
        .filter("interval_end IS NOT NULL")
    )


def find_bans(
    interval_counts: DataFrame, previous_counts: DataFrame, limit: int
) -> DataFrame:
    """Return the users whose running total exceeds the limit, with the time of their ban."""
    violations = compute_running_totals(interval_counts, previous_counts).filter(
        f"total > {limit:d}"
    )
    return violations.groupBy("user_id").agg(expr("min(interval_end) AS banned_at"))


def add_previous_counts(counts: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Add each key's ``earlier_count`` to its click count. Keys without new clicks are excluded."""
    previous = previous_counts.withColumnRenamed("click_count", "earlier_count")
    return counts.join(previous, list(USER_KEY), "left").withColumn(
        "click_count", expr("click_count + coalesce(earlier_count, 0)")
    )


def over_limit(totals: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Keep the totals that are strictly above the limit."""
    return totals.filter(f"click_count > {limit:d}")


def offenders(totals: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return the distinct users with a total above the limit."""
    return over_limit(totals, limit).select("user_id").distinct()


def reconcile_click_totals(
    user_totals: DataFrame,
    region_totals: DataFrame,
    blacklist: DataFrame,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Reconcile user and region click totals per date and ad, and count missed bans."""
    missed_bans = drop_listed(over_limit(user_totals, limit), blacklist)
    status = """
        CASE WHEN user_total IS NULL THEN 'no_user_rows'
             WHEN region_total IS NULL THEN 'no_region_rows'
             WHEN difference = 0 THEN 'equal'
             ELSE 'differs' END AS status"""
    return (
        user_totals.selectExpr("date", "ad_id", "click_count", "NULL", "0")
        .union(region_totals.selectExpr("date", "ad_id", "NULL", "click_count", "0"))
        .union(missed_bans.selectExpr("date", "ad_id", "NULL", "NULL", "1"))
        .toDF("date", "ad_id", "by_user", "by_place", "missed")
        .groupBy("date", "ad_id")
        .agg(
            expr("sum(by_user) AS user_total"),
            expr("sum(by_place) AS region_total"),
            expr(
                "coalesce(sum(by_place), 0) - coalesce(sum(by_user), 0) AS difference"
            ),
            expr("sum(missed) AS missed_bans"),
        )
        .selectExpr("* EXCEPT (missed_bans)", status, "missed_bans")
    )


def sweep_click_limits(
    clicks: DataFrame, previous_counts: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count the banned users and blocked clicks under each of several limits.

    The running totals do not depend on the limit, so they are computed once. A user's clicks in an
    interval are blocked under every limit below their maximum total in the preceding intervals.
    """
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("interval_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        compute_running_totals(count_clicks_per_interval(clicks), previous_counts)
        .groupBy("user_id", "interval_end")
        .agg(sum_clicks(), expr("max(total) AS reached"))
        .withColumn("before", zeroifnull(F.max("reached").over(preceding_window)))
    )
    outcomes = ", ".join(
        f"""struct({limit:d} AS threshold,
            count_if(before <= {limit:d} AND reached > {limit:d}) AS banned_users,
            coalesce(sum(click_count) FILTER (WHERE before > {limit:d}), 0) AS blocked_clicks,
            coalesce(sum(click_count) FILTER (WHERE before <= {limit:d}), 0) AS accepted_clicks)"""
        for limit in limits
    )
    return intervals.selectExpr(f"array({outcomes}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def retract_abusive_clicks(
    clicks: DataFrame,
    previous_counts: DataFrame,
    blacklist: DataFrame,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Split each ad's daily click count into abusive and billable clicks.

    A user is abusive on all ads and days if they are blacklisted or any total exceeds the limit.
    """
    # The join infers a null filter on only one branch. Filtering both lets them reuse the shuffle.
    totals = (
        user_counts(clicks)
        .unionByName(previous_counts)
        .filter("user_id IS NOT NULL")
        .groupBy(*USER_KEY)
        .agg(sum_clicks())
    )
    abusive_users = (
        over_limit(totals, limit)
        .select("user_id")
        .union(blacklist.select("user_id"))
        .distinct()
        .withColumn("abusive", lit(True))
    )
    return (
        totals.join(abusive_users, "user_id", "left")
        .groupBy("date", "ad_id")
        .agg(
            expr("sum(click_count) AS gross_count"),
            expr("sum(IF(abusive, click_count, 0)) AS retracted_count"),
            expr("sum(IF(abusive, 0, click_count)) AS net_count"),
            expr("count(abusive) AS abusive_users"),
        )
    )
