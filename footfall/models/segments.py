"""User segmentation based on session, search, click, order and payment counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit, log1p

from footfall.operators.actions import (
    IS_CATEGORY_CLICK,
    IS_ORDER,
    IS_PAYMENT,
    IS_SEARCH,
)
from footfall.runtime import materialize

_ACTION_COUNTS = {
    "searches": IS_SEARCH,
    "category_clicks": IS_CATEGORY_CLICK,
    "orders": IS_ORDER,
    "payments": IS_PAYMENT,
}


def compute_user_totals(actions: DataFrame) -> DataFrame:
    """Count sessions and actions of each type per user, ignoring anonymous rows."""
    return (
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("count(DISTINCT session_id) AS sessions"),
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _ACTION_COUNTS.items()
            ],
        )
    )


def segment_users(
    actions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``compute_user_totals`` with a ``segment`` column, numbered from least to most active.

    Runs k-means on ln(1 + count). Users with identical counts are fitted as one weighted point.
    Initial centroids are sampled uniformly so that a single outlier does not get its own segment.
    """
    totals = materialize(compute_user_totals(actions))
    if totals.isEmpty():
        return totals.withColumn("segment", lit(0))
    feature_columns = ["sessions", *_ACTION_COUNTS]
    features = array_to_vector(array(*map(log1p, feature_columns)))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        initMode="random",
        seed=seed,
        maxIter=50,
        tol=0.005,
    )
    model = kmeans.fit(
        totals.groupBy(*feature_columns).count().withColumn("features", features)
    )

    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    predictions = model.transform(totals.withColumn("features", features))
    return predictions.select(*totals.columns, segment.cast("int").alias("segment"))
