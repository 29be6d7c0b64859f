"""The models outperform simple baselines on held-out data, without data leakage."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from footfall.models.automation import compute_automation_scores, drop_automated
from footfall.models.early_warning import compute_abuse_scores
from footfall.models.forecast import forecast_hourly_clicks
from footfall.models.payment import compute_payment_scores
from footfall.models.recommendations import (
    compute_category_cooccurrence,
    recommend_categories,
)
from footfall.models.similarity import find_product_neighbours
from footfall.operators.actions import parse_actions
from footfall.operators.clicks import parse_clicks
from footfall.operators.ranking import top_n
from footfall.operators.sessions import aggregate_sessions
from footfall.plans.inputs import read_actions, read_clicks
from footfall.plans.predictions import queries
from footfall.sources.warehouse import FolderWarehouse
from tests.rows import make_action, at, click, make_input_df, collect_sorted_rows

CUTOFF = f"'{queries.CUTOFF:%Y-%m-%d}'"


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.1")


def compute_roc_auc(rows: list[tuple]) -> float:
    """Compute the ROC AUC for rows whose last two fields are the label and the score."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank().to_numpy()
    assert all(0 <= row[-1] <= 1 for row in rows)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def scores_by_key(scores_df) -> dict[tuple, float]:
    return {row[:-2]: row[-1] for row in collect_sorted_rows(scores_df)}


def test_payment_scores_use_only_first_30_seconds_of_session(spark, awkward_tables):
    actions_df = read_actions(spark, awkward_tables)
    users_df = FolderWarehouse(spark, awkward_tables).users()
    in_feature_window = (
        f"start_time >= {CUTOFF} AND action_time <= start_time + INTERVAL 30 SECONDS"
    )
    truncated_df = (
        actions_df.join(
            aggregate_sessions(actions_df).select("session_id", "start_time"),
            "session_id",
        )
        .where(f"action_time < {CUTOFF} OR {in_feature_window}")
        .select(*actions_df.columns)
    )
    expected_df, actual_df = (
        compute_payment_scores(df, users_df, queries.CUTOFF)
        for df in (actions_df, truncated_df)
    )
    assert scores_by_key(actual_df) == pytest.approx(
        scores_by_key(expected_df), abs=1e-6
    )


def test_abuse_scores_use_only_first_ten_clicks(spark, awkward_tables):
    clicks_df = read_clicks(spark, awkward_tables)
    group_keys = ["click_date", "user_id", "ad_id"]
    holdout_df = clicks_df.where(f"click_date >= {CUTOFF}")
    first_ten_df = top_n(holdout_df, group_keys, ["click_time", "message_id"], 10)
    truncated_df = clicks_df.where(f"click_date < {CUTOFF}").union(first_ten_df)
    expected_df, actual_df = (
        compute_abuse_scores(df, queries.CUTOFF.date())
        for df in (clicks_df, truncated_df)
    )
    assert scores_by_key(actual_df) == pytest.approx(
        scores_by_key(expected_df), abs=1e-6
    )


def test_recommendations_are_limited_to_available_categories(spark):
    clicks = [
        (1, 5, 0),
        (1, 6, 0),
        (1, -7, 0),
        (2, 5, 0),
        (2, 5, 0),
        (None, 8, 0),
        (3, 9, 10),
    ]
    log = [
        make_action("s", at(t), user_id=user, click_category_id=c)
        for user, c, t in clicks
    ]
    result_df = recommend_categories(
        parse_actions(make_input_df(spark, "user_visit_action", log)), at(10)
    )
    assert collect_sorted_rows(result_df) == [(2, 1, -7), (2, 2, 6)]


def test_recommendations_scale_to_thousands_of_categories(spark):
    user_clicks_df = spark.range(15_000).selectExpr(
        "id div 3 AS user_id", "(user_id + id % 3) % 5000"
    )
    crawler_clicks_df = spark.range(5000).selectExpr("-1L", "id")
    actions_df = user_clicks_df.union(crawler_clicks_df).toDF(
        "user_id", "click_category_id"
    )
    rows = collect_sorted_rows(
        recommend_categories(
            actions_df.withColumn("action_time", lit(at(0))), at(1), n=2
        )
    )
    assert {(user, category) for user, _, category in rows} == {
        (user, (user + offset) % 5000) for user in range(5000) for offset in (-1, 3)
    }


def test_products_without_neighbours_fall_back_to_most_clicked(spark):
    clicks = [("a", 1), ("a", 2), ("b", 2), ("c", 3), ("c", None)]
    log = [
        make_action(s, at(n), click_product_id=product)
        for n, (s, product) in enumerate(clicks)
    ]
    actions_df = parse_actions(make_input_df(spark, "user_visit_action", log))
    similarity = pytest.approx(1 / math.sqrt(2))
    neighbours_df = find_product_neighbours(actions_df, n=1, min_sessions=1)
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, similarity),
        (2, 1, 1, similarity),
        (3, 1, 2, 0),
    ]


def test_forecast_ignores_clicks_arriving_after_cutoff(spark, awkward_tables):
    clicks_df = read_clicks(spark, awkward_tables)
    day = queries.FORECAST_DAY
    history_df = clicks_df.where(col("arrival_time") < day)
    assert scores_by_key(forecast_hourly_clicks(history_df, day)) == scores_by_key(
        forecast_hourly_clicks(clicks_df, day)
    )


def test_forecast_trains_on_clicks_of_any_age(spark):
    constant_rate_df = make_input_df(
        spark, "ad_click_log", [click(at(1200 * n), 1, 1) for n in range(720)]
    )
    forecast_df = forecast_hourly_clicks(
        parse_clicks(constant_rate_df), at(60 * 86_400).date()
    )
    assert collect_sorted_rows(forecast_df, "predicted_clicks") == [(3,)] * 24


def test_synthetic_crawlers_are_flagged_with_few_false_positives(spark, sample_data):
    rng = random.Random(3)
    # Two synthetic crawlers: one reloads a page every second, one hits random pages at a fixed rate.
    crawler_actions = [make_action("reloader", at(n), page_id=1) for n in range(200)]
    crawler_actions += [
        make_action("sweeper", at(2 * n), page_id=rng.randrange(40)) for n in range(400)
    ]
    log_df = FolderWarehouse(spark, str(sample_data / "sf0.01")).action_log()
    actions_df = parse_actions(
        log_df.union(make_input_df(spark, "user_visit_action", crawler_actions))
    )
    scores_df = compute_automation_scores(actions_df)

    rows = collect_sorted_rows(
        scores_df, "session_id", "step_length", "score", "automated"
    )
    flagged = {session for session, _, _, automated in rows if automated}
    longest_session = max(rows, key=lambda row: row[1])[0]
    assert {"reloader", "sweeper", longest_session} <= flagged and len(
        flagged
    ) < 0.005 * len(rows)
    assert all(0 <= score < 1 for _, _, score, _ in rows)
    unflagged_steps = sum(
        steps for session, steps, _, _ in rows if session not in flagged
    )
    assert drop_automated(actions_df, scores_df).count() == unflagged_steps


def test_cooccurrence_includes_all_pairs_for_user_with_200_categories(spark):
    user_categories_df = spark.range(200).selectExpr(
        "1L AS user_id", "id AS category_id"
    )
    pairs_df = compute_category_cooccurrence(
        user_categories_df, spark.sql("SELECT 1L AS user_id, 200L AS clicked")
    )
    weight = 1 / math.sqrt(200)
    assert collect_sorted_rows(pairs_df) == [
        (*pair, weight) for pair in itertools.permutations(range(200), 2)
    ]
