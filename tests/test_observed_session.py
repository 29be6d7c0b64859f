"""The classifiers work in a SparkSession where an earlier job used an Observation."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from footfall.models.early_warning import compute_abuse_scores
from footfall.models.payment import compute_payment_scores
from footfall.operators.actions import parse_actions
from footfall.operators.clicks import parse_clicks
from footfall.runtime import configure_session
from tests.rows import make_action, at, click, make_input_df, collect_sorted_rows

DAY = 86_400


@pytest.fixture
def observed(spark) -> SparkSession:
    session = configure_session(spark.newSession())
    session.range(1).observe(Observation(), F.count("*")).collect()
    return session


def test_payment_scoring_works_after_observation(observed):
    log = [
        make_action(
            f"{day}-{page}",
            at(day * DAY + second),
            page_id=page,
            pay_category_ids=paid_ids,
        )
        for day in range(2)
        for page, second, paid_ids in [(1, 0, None), (2, 0, None), (2, 60, "7")]
    ]
    actions_df = parse_actions(make_input_df(observed, "user_visit_action", log))
    non_buyer, buyer = collect_sorted_rows(
        compute_payment_scores(
            actions_df, make_input_df(observed, "user_info", []), at(DAY)
        )
    )
    assert (non_buyer[:2], buyer[:2]) == (("1-1", False), ("1-2", True))
    assert 0 < non_buyer[2] < buyer[2] < 1


def test_abuse_scoring_works_after_observation(observed):
    log = [
        click(at(day * DAY + i * interval), user, 1)
        for day in range(2)
        for user, interval, count in [(1, 600, 10), (2, 1, 12)]
        for i in range(count)
    ]
    clicks_df = parse_clicks(make_input_df(observed, "ad_click_log", log))
    scores_df = compute_abuse_scores(clicks_df, at(DAY).date(), limit=11)
    slow_user, fast_user = collect_sorted_rows(
        scores_df, "user_id", "over_limit", "score"
    )
    assert (slow_user[:2], fast_user[:2]) == ((1, False), (2, True))
    assert 0 < slow_user[2] < fast_user[2] < 1
