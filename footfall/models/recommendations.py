"""Category recommendations using item-based collaborative filtering (Deshpande and Karypis, 2004).

The model is a sparse table of each category's nearest neighbours. It is kept in DataFrames, so it
scales with the number of categories as well as the number of users.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, row_number

from footfall.operators.actions import IS_CATEGORY_CLICK
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import top_n
from footfall.runtime import materialize

_NEIGHBOURS_PER_RECOMMENDATION = 3
_CATEGORIES_PER_BLOCK = 64
# A neighbour's weight is divided by its popularity raised to this exponent.
_POPULARITY_DISCOUNT = 0.25


def recommend_categories(
    actions: DataFrame, cutoff: datetime, n: int = 10
) -> DataFrame:
    """Recommend the top ``n`` unseen categories to each user who clicked before ``cutoff``.

    Falls back to the most popular categories when a user's categories have too few neighbours.
    """
    interactions = materialize(
        actions.filter(f"user_id IS NOT NULL AND {IS_CATEGORY_CLICK}")
        .filter(col("action_time") < cutoff)
        .selectExpr("user_id", "click_category_id AS category_id")
        .distinct()
    )
    user_counts = materialize(
        interactions.groupBy("user_id").agg(expr("count(*) AS clicked"))
    )
    category_counts = materialize(
        interactions.groupBy("category_id").agg(expr("count(*) AS clickers"))
    )

    neighbours = materialize(
        _find_similar_categories(
            interactions,
            user_counts,
            category_counts,
            _NEIGHBOURS_PER_RECOMMENDATION * n,
        )
    )
    neighbour_candidates = join_lookup(
        interactions.toDF("user_id", "known"), neighbours, ["known"]
    )
    popularity_rank = row_number().over(Window.orderBy(desc("clickers"), "category_id"))
    ranked_categories = materialize(
        category_counts.select(
            "category_id", popularity_rank.cast("bigint").alias("place")
        )
    )
    fallback_ranks = user_counts.selectExpr(
        "user_id", f"explode(sequence(1, clicked + {n:d})) AS place"
    )
    candidates = (
        neighbour_candidates.unionByName(
            join_lookup(fallback_ranks, ranked_categories, ["place"]),
            allowMissingColumns=True,
        )
        .unionByName(
            interactions.withColumn("is_known", lit(True)), allowMissingColumns=True
        )
        .groupBy("user_id", "category_id")
        .agg(
            # Round so that equal scores tie regardless of floating-point summation order.
            expr("round(sum(weight), 9) AS score"),
            expr("min(place) AS place"),
            expr("count(is_known) = 0 AS is_new"),
        )
        .filter("is_new")
    )
    order_by = [desc("score"), asc_nulls_last("place"), "category_id"]
    return top_n(candidates, ["user_id"], order_by, n, "slot").select(
        "user_id", "slot", "category_id"
    )


def compute_category_cooccurrence(
    interactions: DataFrame, user_counts: DataFrame
) -> DataFrame:
    """Compute the co-occurrence of each category pair, down-weighting users with many categories.

    To limit skew, such a user's categories are hashed into blocks. Each pair of blocks has its own
    join key, so the self-join still produces all of the user's pairs but spreads them over tasks.
    """
    num_blocks = f"ceil(clicked / {_CATEGORIES_PER_BLOCK})"
    replicated = join_lookup(interactions, user_counts, ["user_id"]).selectExpr(
        "user_id",
        "clicked",
        f"pmod(xxhash64(user_id, category_id), {num_blocks}) AS own_lane",
        f"explode(sequence(0, {num_blocks} - 1)) AS other_lane",
        "category_id",
    )
    left = replicated.toDF("user_id", "clicked", "row", "column", "known")
    right = replicated.toDF("user_id", "clicked", "column", "row", "category_id")
    return (
        left.join(right, ["user_id", "clicked", "row", "column"])
        .filter("known <> category_id")
        .groupBy("known", "category_id")
        .agg(expr("sum(1 / sqrt(clicked)) AS together"))
    )


def _find_similar_categories(
    interactions: DataFrame, user_counts: DataFrame, category_counts: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` neighbours of each ``known`` category, with their similarity weights."""
    cooccurrence = compute_category_cooccurrence(interactions, user_counts)
    weight = (
        f"round(together / known_clickers / pow(clickers, {_POPULARITY_DISCOUNT}), 12)"
    )
    weighted_pairs = (
        cooccurrence.join(category_counts.toDF("known", "known_clickers"), "known")
        .join(category_counts, "category_id")
        .selectExpr("known", "category_id", f"{weight} AS weight")
    )
    return top_n(weighted_pairs, ["known"], [desc("weight"), "category_id"], n)
