"""Session anomaly scoring for detecting and filtering out crawlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log, log1p

from footfall.functions.clock import seconds_between
from footfall.operators.joins import join_lookup
from footfall.operators.navigation import build_page_views
from footfall.operators.sessions import aggregate_sessions
from footfall.runtime import materialize

# Maps each signal to its session feature and anomalous direction (+1 for high, -1 for low).
AUTOMATION_SIGNALS = {
    "depth": ("log_steps", +1),
    "pace": ("mean_log_gap", -1),
    "rhythm": ("gap_spread", -1),
    "odd_paths": ("surprise", +1),
    "repetition": ("variety", -1),
}
# Transition-based signals get half weight at this many page transitions, so that noise in short
# sessions is not mistaken for a pattern.
_SHRINKAGE_TRANSITIONS = 10
# A session this many standard deviations from the median scores 0.5.
_ANOMALY_THRESHOLD = 4.0
# The 10th to 90th percentile of a normal distribution spans this many standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_STDDEV = 0.2


def compute_automation_scores(actions: DataFrame) -> DataFrame:
    """Return each session's ``score`` from 0 to 1, ``automated`` flag and underlying signals.

    Scoring is unsupervised: most sessions are human, so each feature's median is the human baseline.
    Each signal is a one-sided robust z-score in the direction that indicates automation.
    """
    features = materialize(
        aggregate_sessions(actions).join(
            _compute_transition_features(actions), "session_id", "left"
        )
    )
    features = features.withColumn("log_steps", log("step_length"))
    deciles = features.approxQuantile(
        [feature for feature, _ in AUTOMATION_SIGNALS.values()], [0.1, 0.5, 0.9], 1e-4
    )

    shrinkage_factor = expr(f"moves / (moves + {_SHRINKAGE_TRANSITIONS})")
    signals = {}
    for (signal, (feature, direction)), quantiles in zip(
        AUTOMATION_SIGNALS.items(), deciles, strict=True
    ):
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        stddev = max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, _MIN_STDDEV)
        z_score = (col(feature) - median) * (direction / stddev)
        signals[signal] = greatest(
            lit(0.0), z_score if signal == "depth" else z_score * shrinkage_factor
        )

    sum_of_squares = " + ".join(f"{signal} * {signal}" for signal in AUTOMATION_SIGNALS)
    return features.withColumns(signals).selectExpr(
        "session_id",
        "user_id",
        "step_length",
        "visit_length",
        *AUTOMATION_SIGNALS,
        f"({sum_of_squares}) / ({sum_of_squares} + {_ANOMALY_THRESHOLD**2}D) AS score",
        "score > 0.5 AS automated",
    )


def drop_automated(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove the sessions flagged by ``compute_automation_scores`` from a raw or typed log."""
    flagged_sessions = materialize(scores.filter("automated").select("session_id"))
    filtered_df = join_lookup(df, flagged_sessions, ["session_id"], "left_anti")
    return filtered_df.select(*df.columns)


def _compute_transition_features(actions: DataFrame) -> DataFrame:
    """Compute timing, rarity and diversity features from each session's page transitions."""
    transition_key = ["previous_page", "page_id"]
    log_gap = log1p(seconds_between("previous_time", "action_time"))
    transition_stats = materialize(
        build_page_views(actions)
        .filter("previous_page IS NOT NULL")
        .groupBy("session_id", *transition_key)
        .agg(
            expr("count(*) AS times"),
            F.sum(log_gap).alias("gaps"),
            F.sum(log_gap * log_gap).alias("squared_gaps"),
        )
    )
    # Count each transition once per session, so a crawler cannot make its own transitions look common.
    outgoing_total = F.sum("count").over(Window.partitionBy("previous_page"))
    rarity = materialize(
        transition_stats.groupBy(*transition_key)
        .count()
        .select(*transition_key, log(outgoing_total / col("count")).alias("rarity"))
    )
    return (
        join_lookup(transition_stats, rarity, transition_key)
        .groupBy("session_id")
        .agg(
            expr("sum(times) AS moves"),
            expr("sum(gaps) / sum(times) AS mean_log_gap"),
            expr("sum(squared_gaps) / sum(times) AS mean_square"),
            expr("sum(times * rarity) / sum(times) AS surprise"),
            expr("ln(count(*) / sum(times)) AS variety"),
        )
        .withColumn(
            "gap_spread", expr("sqrt(greatest(mean_square - pow(mean_log_gap, 2), 0))")
        )
    )
