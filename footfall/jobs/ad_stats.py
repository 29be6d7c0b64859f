"""Ad click statistics: a dynamic blacklist and click counts by user, region and minute.

``apply_messages`` runs the whole job for a batch of archived messages. The streaming job processes
each micro-batch the same way, so both produce the same tables and either can resume from the other.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.jobs.stored_blacklist import StoredBlacklist
from footfall.operators import ad_counts, blacklist
from footfall.operators.ad_counts import USER_KEY
from footfall.operators.clicks import malformed_messages, parse_messages_with_rejects
from footfall.operators.joins import join_lookup
from footfall.runtime import cached, run_concurrently
from footfall.sinks.store import Load, Store, Table, collect_partition_values
from footfall.sinks.tables import (
    AD_ACCEPTED_STAT,
    AD_BAN,
    AD_BLACKLIST,
    AD_BLOCKED_CLICKS,
    AD_CLICK_TREND,
    AD_LINE_QUARANTINE,
    AD_MESSAGE_VERDICT,
    AD_PROVINCE_TOP3,
    AD_STAT,
    AD_USER_CLICK_COUNT,
)
from footfall.sources.warehouse import Warehouse

# Ban detection depends on these tables, so they are always written. Reports are optional.
BAN_TABLES = (AD_BLACKLIST, AD_USER_CLICK_COUNT)
ALL_REPORTS = (
    AD_STAT,
    AD_PROVINCE_TOP3,
    AD_CLICK_TREND,
    AD_BLOCKED_CLICKS,
    AD_LINE_QUARANTINE,
)
AUDIT_TRAIL = (AD_BAN, AD_MESSAGE_VERDICT)
STORED_STATE = (*BAN_TABLES, AD_STAT)

Report = Callable[[DataFrame], DataFrame]


def to_blacklist_rows(users: DataFrame) -> DataFrame:
    """Convert external user IDs to blacklist rows that apply regardless of click time."""
    return users.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "NULL AS banned_at"
    )


def import_stored_state(
    warehouse: Warehouse, store: Store, tables: Collection[Table] = STORED_STATE
) -> None:
    """Seed the store's tables with the state of a previous run. The import is applied only once."""
    readers = [
        (AD_BLACKLIST, lambda: to_blacklist_rows(warehouse.stored_blacklist())),
        (AD_USER_CLICK_COUNT, warehouse.stored_user_counts),
        (AD_STAT, warehouse.stored_ad_stat),
    ]
    writes = [(table, read()) for table, read in readers if table in tables]
    store.write_all(writes, Load("stored state"))


def pardon(store: Store, users: DataFrame | None = None) -> None:
    """Remove the given ``user_id``s (default: all) from the blacklist. Call between deliveries.

    Click counts are not reset, so another click on a count above the limit bans the user again.
    """
    blacklisted = store.read(AD_BLACKLIST)
    remaining = (
        blacklisted.limit(0)
        if users is None
        else blacklisted.join(users, "user_id", "left_anti")
    )
    store.overwrite(AD_BLACKLIST, remaining)


def summarise_user_status(store: Store, *extra_users: DataFrame) -> DataFrame:
    """Aggregate clicks and bans for every user in the stored tables or in ``extra_users``.

    Requires the job to have run with the ``ad_ban`` and ``ad_blocked_clicks`` reports enabled.
    """
    dfs = [
        store.read(AD_USER_CLICK_COUNT).select("user_id", "click_count"),
        store.read(AD_BLOCKED_CLICKS),
        store.read(AD_BAN),
        store.read(AD_BLACKLIST).selectExpr("user_id", "true AS is_listed"),
        *(users.select("user_id").dropna() for users in extra_users),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
        .groupBy("user_id")
        .agg(
            expr("coalesce(sum(click_count), 0) AS total_clicks"),
            expr("coalesce(sum(blocked_clicks), 0) AS blocked_clicks"),
            expr("count(banned_at) AS bans"),
            expr("max(banned_at) AS banned_at"),
            expr("count(is_listed) > 0 AS listed"),
        )
    )


def apply_messages(
    messages: DataFrame,
    load: Load,
    store: Store,
    limit: int = blacklist.DAILY_LIMIT,
    reports: Collection[Table] = ALL_REPORTS,
) -> None:
    """Incrementally update the tables with messages that arrived after all previous loads."""
    with cached(parse_messages_with_rejects(messages)) as parsed:
        AdTables(store, limit, reports).apply(parsed, load)


@dataclass(frozen=True)
class AdTables:
    """Maintains the ban detection tables and the selected ``reports`` in a store."""

    store: Store
    limit: int = blacklist.DAILY_LIMIT
    reports: Collection[Table] = ALL_REPORTS

    def apply(
        self,
        messages: DataFrame,
        load: Load,
        delivery: int = 1,
        dates: list[str] | None = None,
        suspects: blacklist.BanCandidates | None = None,
    ) -> None:
        """Update bans and counts from the cached output of ``parse_messages_with_rejects``.

        Passing the click ``dates`` saves a scan. Passing ``suspects`` restricts the lookup of
        stored totals to those ban candidates.

        Bans are written first, with their timestamps. The blacklist alone then determines which
        clicks count, so a load can be retried safely after a failure at any point.
        """
        clicks = messages.filter("user_id IS NOT NULL")
        dates = (
            collect_partition_values(clicks, "click_date") if dates is None else dates
        )
        apply_bans = (
            partial(self._ban_suspects, suspects=suspects)
            if suspects
            else self._ban_anyone
        )

        def ban_and_count() -> None:
            # Once the totals include this load, its bans are final and must not be recomputed.
            if not self.store.has_load(AD_USER_CLICK_COUNT, load):
                apply_bans(clicks, dates, load)
            self.count(messages, dates, load, delivery)

        rejects = messages.filter("user_id IS NULL")
        write_trend = partial(
            self._add, AD_CLICK_TREND, ad_counts.minute_counts, clicks, load
        )
        write_quarantine = partial(
            self._add, AD_LINE_QUARANTINE, malformed_messages, rejects, load
        )
        run_concurrently(
            self.store.spark, [ban_and_count, write_trend, write_quarantine]
        )

    def count(
        self, messages: DataFrame, dates: list[str], load: Load, delivery: int = 1
    ) -> None:
        """Classify messages against the current blacklist and update the dependent tables."""
        with self._blacklist.judge(messages) as classified:
            self._add_judged(classified, dates, load, delivery)

    @cached_property
    def _blacklist(self) -> StoredBlacklist:
        return StoredBlacklist(self.store)

    def _add_judged(
        self, classified: DataFrame, dates: list[str], load: Load, delivery: int
    ) -> None:
        accepted = classified.filter("verdict = 'accepted'")
        audit_columns = (
            f"{delivery:d} AS settled_in",
            "to_date(arrival_time) AS arrival_date",
        )
        reports = [
            (AD_USER_CLICK_COUNT, ad_counts.user_counts, accepted),
            (AD_BLOCKED_CLICKS, blacklist.blocked_clicks, classified),
            (
                AD_MESSAGE_VERDICT,
                lambda df: df.selectExpr("*", *audit_columns),
                classified,
            ),
        ]
        steps = [partial(self._add, *report, load) for report in reports]
        run_concurrently(
            self.store.spark,
            [partial(self._add_regions, accepted, dates, load), *steps],
        )

    def _add(self, table: Table, report: Report, df: DataFrame, load: Load) -> None:
        if table in (*BAN_TABLES, *self.reports):
            self.store.write(table, report(df), load)

    def _ban_suspects(
        self,
        clicks: DataFrame,
        dates: list[str],
        load: Load,
        suspects: blacklist.BanCandidates,
    ) -> None:
        """Detect bans among candidates not yet blacklisted, looking up only their totals."""
        if not (dates := sorted(set(dates) - suspects.clear_dates)):
            return
        candidate_counts = blacklist.count_clicks_per_interval(suspects.among(clicks))
        with cached(self._blacklist.unlisted(candidate_counts)) as intervals:
            previous_counts = lookup_stored_totals(intervals, dates, self.store)
            if not intervals.isEmpty():
                self._write_bans(intervals, previous_counts, load)

    def _ban_anyone(self, clicks: DataFrame, dates: list[str], load: Load) -> None:
        """Detect bans among all users. Only totals ending above the limit can have crossed it."""
        with cached(ad_counts.user_counts(clicks)) as counts:
            totals = blacklist.add_previous_counts(
                counts, lookup_stored_totals(counts, dates, self.store)
            )
            over_limit = blacklist.over_limit(totals, self.limit)
            with cached(self._blacklist.unlisted(over_limit)) as violations:
                if count := violations.count():
                    keys = violations.selectExpr(
                        "to_date(date) AS click_date", "user_id", "ad_id"
                    )
                    matched_clicks = join_lookup(
                        clicks, keys, keys.columns, "left_semi", count=count
                    )
                    previous_counts = violations.selectExpr(
                        *USER_KEY, "earlier_count AS click_count"
                    )
                    self._write_bans(
                        blacklist.count_clicks_per_interval(matched_clicks),
                        previous_counts,
                        load,
                    )

    def _write_bans(
        self, intervals: DataFrame, previous_counts: DataFrame, load: Load
    ) -> None:
        bans = blacklist.find_bans(intervals, previous_counts, self.limit)
        if AD_BAN in self.reports:
            self.store.write(AD_BAN, bans, load)
        self.store.write(AD_BLACKLIST, bans, load)

    def _add_regions(self, accepted: DataFrame, dates: list[str], load: Load) -> None:
        """Publish click totals and top ads for the regions affected by a load."""
        if AD_STAT not in self.reports and AD_PROVINCE_TOP3 not in self.reports:
            return

        def publish(table: Table, report: Report) -> None:
            updated_totals = self.store.read(
                AD_ACCEPTED_STAT, dates, increments.selectExpr(*table.keys)
            )
            self._add(table, report, updated_totals, load)

        steps = [
            (AD_STAT, AD_STAT.conform),
            (AD_PROVINCE_TOP3, ad_counts.province_top_ads),
        ]
        with cached(ad_counts.region_counts(accepted)) as increments:
            self.store.write(AD_ACCEPTED_STAT, increments, load)
            run_concurrently(
                self.store.spark, [partial(publish, *step) for step in steps]
            )


def lookup_stored_totals(
    counts: DataFrame, dates: list[str], store: Store
) -> DataFrame:
    """Look up the stored totals for cached ``counts``, reading only their dates and users."""
    return store.read(AD_USER_CLICK_COUNT, dates, counts.selectExpr(*USER_KEY))
