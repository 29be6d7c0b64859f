"""Test the ad job against a reference implementation that blacklists interval by interval."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql.functions import col
from footfall.jobs.ad_stats import apply_messages, import_stored_state
from footfall.sinks import tables
from footfall.sinks.catalog import CatalogStore
from footfall.sinks.store import Load, Store
from footfall.sources.warehouse import FolderWarehouse
from tests.failures import FailingStore, retry_injected_failures
from tests.rows import (
    at,
    click,
    make_input_df,
    make_message,
    collect_sorted_rows,
    write_tables,
)

CLICK_THRESHOLD = 4
BLACKLISTED_USERS = [1, 1, None, 99]
STORED_COUNTS = {
    ("2024-01-01", 2, 1): 4,
    ("2024-01-01", 3, 9): 50,
    ("2023-12-31", 4, 1): 3,
}
STORED_STAT = {("2024-01-01", "P1", "C1", 1): 1000, ("2023-01-01", "P9", "C9", 1): 7}
# These boundaries fall inside 5-second intervals, which must not affect the result.
BATCH_BOUNDARIES = [at(22), at(43.5)]


def _make_messages() -> list[dict]:
    rng = random.Random(1)
    clicks = [
        click(
            at(arrival - rng.choice([0, 0, 0, 30, 90])),
            user=rng.randrange(1, 15),
            ad=rng.choice([1, 1, 1, 2, 3, 4, 5]),
            place=rng.choice(["P1,C1", "P1,C2", "P2,C1", ","]),
            arrival=at(arrival),
        )
        for arrival in (rng.randrange(140) / 2 for _ in range(300))
    ]
    # Append synthetic malformed messages.
    return [*clicks, make_message("not a click", at(3)), make_message(None, at(50))]


MESSAGES = _make_messages()


def _compute_expected_tables() -> list[tuple[tables.Table, list[tuple]]]:
    blacklist = dict.fromkeys(user for user in BLACKLISTED_USERS if user is not None)
    user_counts = Counter(STORED_COUNTS)
    region_counts = Counter()
    trend = Counter()
    blocked = Counter()
    clicks = sorted(MESSAGES[:-2], key=lambda row: row["arrival_time"])
    for interval, rows in groupby(
        clicks, lambda row: row["arrival_time"].timestamp() // 5
    ):
        updated_keys = set()
        for row in rows:
            millis, province, city, user, ad = row["value"].split(",")
            time, user, ad = (
                datetime.fromtimestamp(int(millis) / 1000, UTC),
                int(user),
                int(ad),
            )
            trend[f"{time:%F}", f"{time:%H}", f"{time:%M}", ad] += 1
            if user in blacklist:
                blocked[user,] += 1
            else:
                user_counts[f"{time:%F}", user, ad] += 1
                region_counts[f"{time:%F}", province, city, ad] += 1
                updated_keys.add((f"{time:%F}", user, ad))
        interval_end = datetime.fromtimestamp(5 * interval + 5, UTC)
        blacklist |= {
            key[1]: interval_end
            for key in updated_keys
            if user_counts[key] > CLICK_THRESHOLD
        }

    province_counts = Counter()
    for (day, province, _, ad), count in region_counts.items():
        province_counts[day, province, ad] += count
    ranked = sorted(
        province_counts, key=lambda key: (key[:2], -province_counts[key], key[2])
    )
    top_keys = [
        key for _, ads in groupby(ranked, lambda key: key[:2]) for key in list(ads)[:3]
    ]
    expected = [
        (tables.AD_BLACKLIST, {(user,): time for user, time in blacklist.items()}),
        (tables.AD_USER_CLICK_COUNT, user_counts),
        (tables.AD_STAT, {**STORED_STAT, **region_counts}),
        (tables.AD_PROVINCE_TOP3, {key: province_counts[key] for key in top_keys}),
        (tables.AD_CLICK_TREND, trend),
        (tables.AD_BLOCKED_CLICKS, blocked),
    ]
    assert 4 < len(blacklist) < 14
    return [
        (table, sorted((*key, n) for key, n in rows.items()))
        for table, rows in expected
    ]


def assert_matches_expected_tables(store: Store) -> None:
    for table, rows in _compute_expected_tables():
        assert collect_sorted_rows(store.read(table)) == rows, table.name
    quarantine_df = store.read(tables.AD_LINE_QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "reason") == [
        ("empty",),
        ("field_count",),
    ]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> FolderWarehouse:
    def make_rows(table, counts):
        return [
            dict(zip(table.fields, (*key, n), strict=True)) for key, n in counts.items()
        ]

    folder = write_tables(
        tmp_path_factory.mktemp("ads"),
        ad_click_log=MESSAGES,
        stored_ad_blacklist=[{"user_id": user} for user in BLACKLISTED_USERS],
        stored_ad_user_count=make_rows(tables.AD_USER_CLICK_COUNT, STORED_COUNTS),
        stored_ad_stat=make_rows(tables.AD_STAT, STORED_STAT),
    )
    return FolderWarehouse(spark, folder)


def test_backfill_matches_reference_and_is_idempotent(warehouse, store):
    for _ in range(2):
        import_stored_state(warehouse, store)
        apply_messages(warehouse.ad_messages(), Load("archive"), store, CLICK_THRESHOLD)
    assert_matches_expected_tables(store)


def test_backfill_matches_reference_with_catalog_store(spark, warehouse, tmp_path):
    store = CatalogStore(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))
    import_stored_state(warehouse, store)
    is_first_batch = col("arrival_time") < BATCH_BOUNDARIES[0]
    for batch_id, predicate in enumerate([is_first_batch, ~is_first_batch]):
        apply_messages(
            warehouse.ad_messages().filter(predicate),
            Load("archive", batch_id),
            store,
            CLICK_THRESHOLD,
        )
    assert_matches_expected_tables(store)


def test_retried_load_does_not_double_count_or_blacklist(spark, tmp_path):
    store = FailingStore(spark, tmp_path)
    store.fail_on = [tables.AD_CLICK_TREND]
    at_threshold_df = make_input_df(
        spark, "ad_click_log", [click(at(n), 1, 1) for n in range(CLICK_THRESHOLD)]
    )
    run_load = partial(
        apply_messages,
        at_threshold_df,
        Load("s"),
        store,
        CLICK_THRESHOLD,
        [tables.AD_CLICK_TREND],
    )
    assert retry_injected_failures(run_load) == 1
    assert collect_sorted_rows(store.read(tables.AD_BLACKLIST)) == []
    assert collect_sorted_rows(store.read(tables.AD_USER_CLICK_COUNT)) == [
        ("2024-01-01", 1, 1, CLICK_THRESHOLD)
    ]
