"""A job picks up every blacklist change, and only occasionally scans a large blacklist in full."""

from __future__ import annotations

from footfall.jobs.ad_stats import AdTables, to_blacklist_rows, pardon
from footfall.operators.clicks import parse_messages_with_rejects
from footfall.sinks.store import Load
from footfall.sinks.tables import AD_BLACKLIST, AD_BLOCKED_CLICKS, AD_USER_CLICK_COUNT
from tests.measures import measured
from tests.rows import at, click, make_input_df, make_message, collect_sorted_rows


def _make_parsed_messages(spark, user_ids, start: int = 0):
    clicks = [
        click(at(start + 10 * n), user_id, 1) for n, user_id in enumerate(user_ids)
    ]
    return parse_messages_with_rejects(
        make_input_df(spark, "ad_click_log", [*clicks, make_message(None, at(start))])
    )


def _blacklist_users(store, *id_range: int) -> None:
    users_df = store.spark.range(*id_range, numPartitions=2).toDF("user_id")
    store.write(AD_BLACKLIST, to_blacklist_rows(users_df), Load.unique())


def test_later_batches_avoid_full_scan_and_shuffle_of_large_blacklist(spark, store):
    blacklist_size = 1_500_000
    _blacklist_users(store, 0, 2 * blacklist_size, 2)
    tables = AdTables(store, limit=1, reports=[AD_BLOCKED_CLICKS])
    tables.apply(_make_parsed_messages(spark, [0, 1, 1]), Load("feed", 0))
    with measured(spark) as metrics:
        tables.apply(
            _make_parsed_messages(spark, [1, 2, 3, 3, 3], start=60), Load("feed", 1)
        )
    assert collect_sorted_rows(
        store.read(AD_USER_CLICK_COUNT), "user_id", "click_count"
    ) == [(1, 2), (3, 2)]
    assert collect_sorted_rows(store.read(AD_BLOCKED_CLICKS)) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert metrics["rows"] < blacklist_size / 15 and metrics["shuffled_rows"] < 200
