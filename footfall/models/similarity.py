"""Product similarity based on consecutive clicks within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from footfall.operators.navigation import build_product_transitions
from footfall.operators.ranking import top_n
from footfall.runtime import materialize


def find_product_neighbours(
    actions: DataFrame, n: int = 5, min_sessions: int = 20
) -> DataFrame:
    """Return the top ``n`` neighbours of each product clicked in ``min_sessions`` or more sessions.

    Similarity is the number of sessions that clicked both products consecutively, in either order,
    divided by the geometric mean of their session counts. Pairing only consecutive clicks keeps the
    cost linear rather than quadratic in clicks, and a crawler session counts only once. Remaining
    slots are filled with the most clicked products, at similarity 0.
    """
    transitions = materialize(build_product_transitions(actions))
    products = materialize(
        transitions.groupBy(expr("target AS product_id"))
        .agg(expr("count(DISTINCT session_id) AS sessions"))
        .filter(f"sessions >= {min_sessions:d}")
    )
    observed_pairs = (
        transitions.filter("source <> target")
        .groupBy(
            expr("least(source, target) AS a"), expr("greatest(source, target) AS b")
        )
        .agg(expr("count(DISTINCT session_id) AS shared"))
        .join(products.toDF("a", "sessions_a"), "a")
        .join(products.toDF("b", "sessions_b"), "b")
        .selectExpr(
            "stack(2, a, b, b, a) AS (product_id, similar_product_id)",
            "shared / sqrt(double(sessions_a) * sessions_b) AS similarity",
        )
    )
    most_clicked = (
        products.orderBy(desc("sessions"), "product_id")
        .limit(n + 1)
        .selectExpr(
            "sort_array(collect_list(struct(-sessions, product_id))).product_id"
        )
    )
    fallback_pairs = (
        products.withColumn("most_clicked", most_clicked.scalar())
        .selectExpr(
            "product_id", "posexplode(most_clicked) AS (place, similar_product_id)"
        )
        .filter("product_id <> similar_product_id")
    )
    candidates = (
        observed_pairs.unionByName(fallback_pairs, allowMissingColumns=True)
        .groupBy("product_id", "similar_product_id")
        .agg(
            expr("coalesce(max(similarity), 0) AS similarity"),
            expr("max(place) AS place"),
        )
    )
    order_by = [desc("similarity"), "place", "similar_product_id"]
    ranked = top_n(candidates, ["product_id"], order_by, n, rank="slot")
    return ranked.select("product_id", "slot", "similar_product_id", "similarity")
