"""Predict from a session's early activity whether it will include a payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from footfall.functions.buckets import age_band
from footfall.functions.clock import seconds_between
from footfall.models.logistic import fit_and_score
from footfall.operators.actions import ID_LISTS, IS_PAYMENT, IS_SEARCH
from footfall.operators.joins import join_lookup
from footfall.operators.sessions import aggregate_sessions
from footfall.runtime import materialize

OBSERVATION_WINDOW_SECONDS = 30

_COUNT_FEATURES = {
    "actions": "count(*)",
    "searches": f"count_if({IS_SEARCH})",
    "category_clicks": "count(click_category_id)",
    "product_clicks": "count(click_product_id)",
}
_FEATURES = [
    *_COUNT_FEATURES,
    "time_used",
    "entry_page",
    "age_band",
    "professional",
    "sex",
]


def compute_payment_scores(
    actions: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ``score`` and actual ``paid`` label of each session starting at or after ``cutoff``.

    The model is trained only on events before the cutoff. Features come from the user's profile and
    the session's first 30 seconds, excluding orders and payments to prevent target leakage.
    """
    first_payment = expr(f"min(action_time) FILTER (WHERE {IS_PAYMENT}) AS paid_at")
    sessions = materialize(
        aggregate_sessions(actions, first_payment)
        .select("session_id", "start_time", "paid_at")
        .withColumn("is_example", col("start_time") < cutoff)
    )
    profiles = users.select("user_id", age_band(), "professional", "sex")
    session_features = sessions.join(
        _build_early_session_features(actions, sessions, cutoff), "session_id", "left"
    )
    features = join_lookup(materialize(session_features), profiles, ["user_id"], "left")

    train_df = features.filter("is_example").withColumn(
        "paid", coalesce(col("paid_at") < cutoff, lit(False))
    )
    test_df = features.filter("NOT is_example").withColumn("paid", isnotnull("paid_at"))
    scored = fit_and_score(train_df, test_df, "paid", _FEATURES)
    return scored.select("session_id", "paid", "score")


def _build_early_session_features(
    actions: DataFrame, sessions: DataFrame, cutoff: datetime
) -> DataFrame:
    browsing_actions = actions.filter(
        " AND ".join(f"size({name}) = 0" for name in ID_LISTS)
    )
    duration_seconds = seconds_between("min(action_time)", "max(action_time)")
    return (
        join_lookup(browsing_actions, sessions.drop("paid_at"), ["session_id"])
        .filter(
            seconds_between("start_time", "action_time") <= OBSERVATION_WINDOW_SECONDS
        )
        .filter(~col("is_example") | (col("action_time") < cutoff))
        .groupBy("session_id")
        .agg(
            expr("min(user_id) AS user_id"),
            expr("string(min_by(page_id, (action_time, page_id))) AS entry_page"),
            (duration_seconds / OBSERVATION_WINDOW_SECONDS).alias("time_used"),
            *[
                expr(f"log1p({expression}) AS {name}")
                for name, expression in _COUNT_FEATURES.items()
            ],
        )
    )
