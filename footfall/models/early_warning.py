"""Predict from a user's first clicks on an ad whether they will exceed the daily limit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, unix_millis, when

from footfall.models.logistic import fit_and_score
from footfall.operators.blacklist import DAILY_LIMIT
from footfall.operators.ranking import top_n
from footfall.runtime import materialize

FIRST_CLICKS = 10

_ENTITY_KEY = ["click_date", "user_id", "ad_id"]
# Bots click at short, regular intervals, and reaching the limit requires enough time left in the day.
_FEATURES = {
    "typical_gap": "avg(log1p(gap_seconds))",
    "longest_gap": "max(log1p(gap_seconds))",
    "unevenness": "stddev_pop(log1p(gap_seconds))",
    "day_gone": "max(IF(gap_seconds IS NULL, NULL, hour(click_time) / 24))",
}


def compute_abuse_scores(
    clicks: DataFrame, cutoff: date, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Score each (date, user, ad) group with at least ten clicks on or after ``cutoff``.

    The model is trained on earlier dates, and ``over_limit`` is the ground-truth label. It takes
    only ``limit + 1`` clicks to determine the label and the first ten to compute the features, so
    later clicks in a group are not shuffled.
    """
    previous_click_time = lag("click_time").over(
        Window.partitionBy(*_ENTITY_KEY).orderBy("number")
    )
    gap_seconds = (unix_millis("click_time") - unix_millis(previous_click_time)) / 1000
    features = materialize(
        top_n(
            clicks,
            _ENTITY_KEY,
            ["click_time", "message_id"],
            max(limit + 1, FIRST_CLICKS),
            "number",
        )
        .withColumn("gap_seconds", when(col("number") <= FIRST_CLICKS, gap_seconds))
        .groupBy(*_ENTITY_KEY)
        .agg(
            expr("count(*) AS clicks"),
            expr(f"count(*) > {limit:d} AS over_limit"),
            *[
                expr(f"{expression} AS {name}")
                for name, expression in _FEATURES.items()
            ],
        )
        .filter(f"clicks >= {FIRST_CLICKS}")
    )
    is_train = col("click_date") < cutoff
    scored = fit_and_score(
        features.filter(is_train),
        features.filter(~is_train),
        "over_limit",
        list(_FEATURES),
    )
    return scored.select(*_ENTITY_KEY, "over_limit", "score")
