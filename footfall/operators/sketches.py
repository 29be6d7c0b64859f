"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from footfall.operators.actions import IS_CATEGORY_CLICK, IS_SEARCH
from footfall.operators.ad_counts import count_clicks

# Sketches have 2**14 registers or entries, for a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Enough counters to keep the error in a keyword's count below 0.05% of all searches.
_KEYWORD_COUNTERS = 8_000
# Number of intermediate groups in which per-task keyword sketches merge before the final merge.
_MERGE_GROUPS = 256


def estimate_daily_reach(clicks: DataFrame) -> DataFrame:
    """Count each ad's daily clicks and estimate its distinct users.

    A theta sketch depends only on the set of users, so duplicate records and row order cannot
    change a previously reported estimate.
    """
    reach = theta_sketch_estimate(theta_sketch_agg("user_id", _SKETCH_BITS))
    return clicks.groupBy("click_date", "ad_id").agg(
        count_clicks(), reach.alias("reach")
    )


def build_daily_category_sketches(actions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 KiB) of the users who clicked each category daily."""
    return (
        actions.filter(f"user_id IS NOT NULL AND {IS_CATEGORY_CLICK}")
        .groupBy(
            expr("to_date(action_time) AS action_date"),
            expr("click_category_id AS category_id"),
        )
        .agg(count_clicks(), hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
    )


def weekly_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users over the trailing ``days`` from ``build_daily_category_sketches``."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS age")
        .groupBy(expr("date_add(action_date, age) AS action_date"), "category_id")
        .agg(
            expr("sum(click_count) FILTER (WHERE age = 0) AS click_count"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS weekly_users"),
        )
        .filter("click_count IS NOT NULL")
    )


def estimate_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each day's session duration and depth."""
    percentiles_sql = ", ".join(f"{percentile:d}" for percentile in percentiles)
    fractions = [percentile / 100 for percentile in percentiles]
    measures = ["visit_length", "step_length"]
    estimates = [
        percentile_approx(name, fractions, _PERCENTILE_ACCURACY).alias(name)
        for name in measures
    ]
    return (
        sessions.groupBy(expr("to_date(start_time) AS start_date"))
        .agg(expr("count(*) AS session_count"), *estimates)
        .unpivot(["start_date", "session_count"], measures, "measure", "estimates")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "start_date",
            "measure",
            f"array({percentiles_sql})[place] AS percentile",
            "session_count",
            "estimate",
        )
    )


def find_heavy_hitter_keywords(actions: DataFrame) -> DataFrame:
    """Find all keywords with at least 0.2% of searches, and none below 0.1%, in a single pass.

    Each task builds a frequent-items sketch, so the long tail of keywords is never shuffled. The
    threshold is midway between the two bounds, with a margin larger than the sketch's error.
    """
    threshold = 0.0015
    return (
        actions.filter(IS_SEARCH)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(search_keyword, {_KEYWORD_COUNTERS}) AS summary"
            ),
            expr("count(*) AS searches"),
        )
        # Without a grouping key, empty partitions would emit an empty sketch that cannot be merged.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {_KEYWORD_COUNTERS}) AS summary"),
            expr("sum(searches) AS total_searches"),
        )
        .selectExpr("inline(approx_top_k_estimate(summary, 1000))", "total_searches")
        .toDF("keyword", "estimated_searches", "total_searches")
        .filter(f"estimated_searches >= {threshold} * total_searches")
    )


def estimate_audience_overlap(clicks: DataFrame, num_ads: int = 20) -> DataFrame:
    """Estimate pairwise combined reach and Jaccard similarity for the ``num_ads`` most clicked ads.

    Builds a theta sketch per ad in one pass. The top ads' sketches are then collected into a single
    row and compared there, which avoids a user-level self-join.
    """
    top_ad_sketches = (
        clicks.groupBy("ad_id")
        .agg(count_clicks(), theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
        .orderBy(desc("click_count"), "ad_id")
        .limit(num_ads)
        .agg(expr("sort_array(collect_list(struct(ad_id, users))) AS ads"))
    )
    union_expr = f"theta_union(a.users, b.users, {_SKETCH_BITS})"
    return (
        top_ad_sketches.selectExpr("ads", "posexplode(ads) AS (place, a)")
        .selectExpr("a", "explode(slice(ads, place + 2, size(ads))) AS b")
        .selectExpr(
            "a.ad_id AS ad_a",
            "b.ad_id AS ad_b",
            f"theta_sketch_estimate({union_expr}) AS combined_users",
            "theta_sketch_estimate(theta_intersection(a.users, b.users)) AS common_users",
        )
        .selectExpr(
            "* EXCEPT (common_users)",
            "least(common_users / combined_users, 1) AS overlap",
        )
    )
