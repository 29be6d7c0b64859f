"""Key lookups avoid full table scans, and large blacklist joins shuffle only candidate matches."""

from __future__ import annotations

import pytest

from footfall.jobs import action_loads
from footfall.jobs.ad_stats import apply_messages, to_blacklist_rows
from footfall.operators.blacklist import drop_listed, with_verdict
from footfall.operators.bloom import BloomFilter
from footfall.operators.joins import fits_broadcast, join_lookup
from footfall.sinks import lookups
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Load
from footfall.sinks.tables import AD_BLACKLIST, AD_BLOCKED_CLICKS, AD_USER_CLICK_COUNT
from tests.measures import measured
from tests.rows import make_action, at, click, make_input_df, collect_sorted_rows

HISTORY_SIZES = 40_000, 400_000


def _make_session_store(spark, root, row_count: int) -> ParquetStore:
    store = ParquetStore(spark, root)
    time_cols = ("start_time", "end_time", "last_date", "home_date")
    columns = dict.fromkeys(action_loads.SESSION.fields, "1") | dict.fromkeys(
        time_cols, "'2024-01-01'"
    )
    columns["session_id"] = "md5(string(id))"
    select_exprs = [f"{value} AS {name}" for name, value in columns.items()]
    sessions_df = spark.range(row_count, numPartitions=2).selectExpr(*select_exprs)
    store.write(action_loads.SESSION, sessions_df, Load("history"))
    return store


def test_session_merge_rows_read_do_not_grow_with_history(spark, tmp_path):
    (existing_id,) = spark.sql("SELECT md5('7')").first()
    log_df = make_input_df(
        spark,
        "user_visit_action",
        [make_action(s, at(9)) for s in (existing_id, "new")],
    )
    rows_read = []
    for size in HISTORY_SIZES:
        store = _make_session_store(spark, tmp_path / str(size), size)
        with measured(spark) as metrics:
            action_loads.merge_sessions(log_df, Load("new"), store)
        updated_df = store.read(action_loads.SESSION).filter("end_time > '2024-01-01'")
        assert collect_sorted_rows(updated_df, "session_id", "step_length") == [
            (existing_id, 2),
            ("new", 1),
        ]
        rows_read.append(metrics["rows"])
    assert 0 < rows_read[1] <= 1.1 * rows_read[0] < HISTORY_SIZES[0] / 4


def test_bloom_filters_skip_scan_for_many_missing_keys(spark, tmp_path):
    store = _make_session_store(spark, tmp_path, HISTORY_SIZES[1])
    missing_keys_df = spark.range(-3000, 0, numPartitions=1).selectExpr(
        "md5(string(id)) AS session_id"
    )
    matched_df = store.read(action_loads.SESSION, matching=missing_keys_df)
    with measured(spark) as metrics:
        assert matched_df.count() == 0
    assert metrics["rows"] <= 3000


def test_lookup_above_pushdown_limit_avoids_shuffling_history(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = _make_session_store(session, tmp_path, HISTORY_SIZES[1])
    shuffled_rows = []
    keys_df = session.range(-5000, 15_000).selectExpr("md5(string(id)) AS session_id")
    for large_bytes in (2**40, 0):
        monkeypatch.setattr(lookups, "_LARGE_BYTES", large_bytes)
        matched_df = store.read(action_loads.SESSION, matching=keys_df)
        with measured(session) as metrics:
            assert matched_df.count() == 15_000
        shuffled_rows.append(metrics["shuffled_rows"])
    # The keys are shuffled twice (for the filter and for the join), plus the matching rows.
    assert (
        shuffled_rows[0] > HISTORY_SIZES[1] and shuffled_rows[1] < 2 * 20_000 + 15_100
    )


@pytest.mark.parametrize(
    ("pushed_keys", "large_bytes"), [(0, 2**40), (0, 0), (100, 2**40)]
)
def test_keys_match_exactly_with_and_without_pushdown(
    spark, store, monkeypatch, pushed_keys, large_bytes
):
    monkeypatch.setattr(lookups, "PUSHED_KEYS", pushed_keys)
    monkeypatch.setattr(lookups, "_LARGE_BYTES", large_bytes)
    ids = ["a", "a ", "A", "o'\\", "茶", "\x00"]
    log_df = make_input_df(
        spark,
        "user_visit_action",
        [make_action(session_id, at(0)) for session_id in ids],
    )
    action_loads.merge_sessions(log_df, Load("all"), store)
    keys_df = make_input_df(
        spark, "user_visit_action", [{"session_id": s} for s in [*ids[1:], None, "b"]]
    )
    matched_df = store.read(action_loads.SESSION, matching=keys_df.select("session_id"))
    assert collect_sorted_rows(matched_df, "session_id") == sorted(zip(ids[1:]))


@pytest.mark.parametrize(
    ("max_bytes", "most_false_hits"), [(2**20, 400), (16_000, 30_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_size(
    spark, max_bytes, most_false_hits
):
    bloom = BloomFilter.of(spark.range(0, 20_000), ["id"], 20_000, max_bytes)
    candidates_df, non_members_df = bloom.split(
        spark.range(120_000).selectExpr("int(id) AS id")
    )
    assert non_members_df.filter("id < 20000").isEmpty()
    assert (
        candidates_df.count()
        == 120_000 - non_members_df.count()
        < 20_000 + most_false_hits
    )
    assert 80 * bloom.table.count() <= max_bytes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(spark, how):
    df = spark.range(3000).selectExpr("id AS row", "nullif(id % 1000, 5) AS key")
    lookup_df = spark.range(0, 600, 3).selectExpr(
        "nullif(id div 6, 7) AS key", "id AS block"
    )
    joined_df = join_lookup(
        df, lookup_df, ["key"], how, broadcast_bytes=400, is_rare=True
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("screen", [with_verdict, drop_listed])
def test_large_blacklist_shuffles_only_candidate_clicks(spark, screen):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    clicks_df = session.range(300_000).selectExpr(
        "id AS user_id", "timestamp(id) AS arrival_time"
    )
    blacklist_df = session.range(0, 300_000, 100).selectExpr(
        "id AS user_id", "timestamp(nullif(id % 300 * 1000, 0)) AS banned_at"
    )
    result_df = screen(clicks_df, blacklist_df, broadcast_bytes=20_000)
    with measured(session) as metrics:
        result = result_df.toArrow()
    assert result.sort_by("user_id").equals(
        screen(clicks_df, blacklist_df).toArrow().sort_by("user_id")
    )
    assert 2 * 3000 <= metrics["shuffled_rows"] < 2 * 3000 + 1000

    few_matches_df = clicks_df.filter("user_id % 100 > 0 OR user_id < 1000")
    result_df = screen(few_matches_df, blacklist_df, broadcast_bytes=20_000)
    with measured(session) as metrics:
        result = result_df.toArrow()
    assert (
        result.equals(screen(few_matches_df, blacklist_df).toArrow())
        and metrics["shuffled_rows"] == 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_stored_rows_are_prefiltered_before_shuffle(spark, tmp_path, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.range(100_000).selectExpr("id AS key", "-id AS other").write.parquet(
        f"{tmp_path}/rows"
    )
    df = session.read.parquet(f"{tmp_path}/rows")
    lookup_df = session.range(3000).toDF("key")
    joined_df = join_lookup(
        df, lookup_df, ["key"], how, broadcast_bytes=20_000, is_rare=True
    )
    with measured(session) as metrics:
        assert joined_df.count() == {"left": 100_000, "left_anti": 97_000}.get(
            how, 3000
        )
    assert metrics["shuffled_rows"] < 2 * 3000 + 500


def test_ad_job_handles_blacklist_above_broadcast_limit(spark, store):
    blacklist_df = to_blacklist_rows(spark.range(0, 3_000_000, 2).toDF("user_id"))
    store.write(AD_BLACKLIST, blacklist_df, Load("bought list"))
    assert not fits_broadcast(store.read(AD_BLACKLIST))
    messages_df = make_input_df(
        spark, "ad_click_log", [click(at(10 * n), n % 4, 1) for n in range(12)]
    )
    apply_messages(
        messages_df, Load("clicks"), store, limit=1, reports=[AD_BLOCKED_CLICKS]
    )
    assert collect_sorted_rows(
        store.read(AD_USER_CLICK_COUNT), "user_id", "click_count"
    ) == [(1, 2), (3, 2)]
    assert collect_sorted_rows(store.read(AD_BLOCKED_CLICKS)) == [
        (0, 3),
        (1, 1),
        (2, 3),
        (3, 1),
    ]
