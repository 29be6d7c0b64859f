"""PageRank and an iterative solver for random walks on a graph."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from footfall.functions.literals import literal_structs
from footfall.operators.joins import find_hot_keys, join_lookup, join_salted
from footfall.runtime import cached, checkpoint_rows, materialize

# Nodes with an out-degree above this threshold are salted across several tasks.
HUB_EDGE_THRESHOLD = 1_000_000

_MIN_EDGES_PER_TASK = 40_000
_MAX_EDGES_PER_TASK = 2_000_000
_ITERATIONS_PER_CHECK = 6
_CHECKS_PER_CYCLE = 8
_MAX_CYCLES = 50
_SKETCH_BUCKETS = 512


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``(source, target, weight)`` edges.

    Teleportation is uniform, including from dangling nodes. The score is therefore proportional to
    a node's expected visits when one walk starts at every node and ends at its first teleport.
    """
    out_weights = materialize(edges.groupBy("source").agg(expr("sum(weight) AS total")))
    transitions = join_lookup(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping!r}D * weight / total AS share"
    )
    visits = propagate(
        transitions, nodes.selectExpr("node", "1D AS value"), tolerance=2e-7
    )
    total_visits = visits.agg(F.sum("value")).scalar()
    return visits.select("node", (col("value") / total_visits).alias("score"))


def propagate(
    transitions: DataFrame,
    base: DataFrame,
    tolerance: float,
    hub_steps: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Solve ``value[target] = base[target] + sum(share * value[source])`` for every ``node``.

    The solution is the Neumann series formed by repeatedly applying the transitions to ``base``.
    It converges slowly, so its terms are weighted to minimize the residual (reduced rank
    extrapolation). The root mean square residual of the result is at most ``tolerance``.
    """
    # Every iteration shuffles about the same amount of data, so use a separate SparkSession with a
    # fixed partition count. Edges are then not reshuffled unless hub nodes require salting.
    spark = transitions.sparkSession.newSession()
    edges = materialize(transitions.select("source", "target", "share"), spark)
    state = materialize(
        base.selectExpr("node AS source", "0D AS value", "value AS error"), spark
    )
    num_nodes = state.count()
    num_edges = edges.count()
    hot_keys = (
        find_hot_keys(edges, ["source"], hub_steps) if num_edges > hub_steps else []
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + num_edges // _MIN_EDGES_PER_TASK
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions",
        max(parallelism, 1 + num_edges // _MAX_EDGES_PER_TASK),
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    # Let the many identical branches of a union of residuals share one generated class.
    spark.conf.set("spark.sql.codegen.useIdInClassName", False)

    with cached(edges if hot_keys else edges.repartition("source")) as cached_edges:

        def apply_transitions(residual: DataFrame) -> DataFrame:
            joined = join_salted(
                cached_edges,
                residual.hint("shuffle_hash"),
                ["source"],
                "inner",
                hot_keys,
            )
            by_target = joined.groupBy(expr("target AS source"))
            return checkpoint_rows(
                by_target.agg(
                    expr("sum(share * height) AS height"), expr("max(age) + 1 AS age")
                )
            )

        for cycle in range(_MAX_CYCLES):
            state = checkpoint_rows(
                _reduce_residual(
                    state, apply_transitions, tolerance * math.sqrt(num_nodes), cycle
                )
            )
            (squared_error,) = state.selectExpr(
                "coalesce(sum(error * error), 0)"
            ).first()
            if squared_error <= num_nodes * tolerance**2:
                solution = state.selectExpr("source AS node", "value + error AS value")
                return materialize(solution, transitions.sparkSession)
    raise RuntimeError("The walk did not settle; some of its paths may never end.")


def _reduce_residual(
    state: DataFrame,
    apply_transitions: Callable[[DataFrame], DataFrame],
    target_norm: float,
    seed: int,
) -> DataFrame:
    """Run one extrapolation cycle: iterate the residual and apply the minimum-norm combination."""
    residuals = [state.selectExpr("source", "error AS height", "0 AS age")]
    sketches = np.empty((0, _SKETCH_BUCKETS))
    for _ in range(_CHECKS_PER_CYCLE):
        for _ in range(_ITERATIONS_PER_CHECK):
            residuals.append(apply_transitions(residuals[-1]))
        num_sketched = len(sketches)
        sketches = np.vstack(
            [
                sketches,
                _compute_count_sketch(residuals[num_sketched:], num_sketched, seed),
            ]
        )
        # The weights sum to 1, so the last is determined by the others.
        free_weights = np.linalg.lstsq(
            (sketches[:-1] - sketches[-1]).T, -sketches[-1], rcond=1e-15
        )[0]
        weights = np.append(free_weights, 1 - free_weights.sum())
        if np.linalg.norm(weights @ sketches) <= 0.8 * target_norm:
            break

    # The partial sum before term n has term n as its residual. When partial sums are combined, each
    # term therefore gets the sum of all later weights in ``value`` and its own weight in ``error``.
    coefficients = literal_structs(
        {"of_value": "double", "of_error": "double"},
        zip((1 - weights.cumsum()).tolist(), weights.tolist(), strict=True),
    )
    return (
        reduce(DataFrame.union, residuals)
        .withColumn("mix", get(coefficients, "age"))
        .selectExpr(
            "source", "mix.of_value * height AS value", "mix.of_error * height AS error"
        )
        .union(state.selectExpr("source", "value", "0D"))
        .groupBy("source")
        .agg(expr("sum(value) AS value"), expr("sum(error) AS error"))
    )


def _compute_count_sketch(
    residuals: Sequence[DataFrame], first_iteration: int, seed: int
) -> np.ndarray:
    """Compute a count sketch of each residual vector, approximately preserving norms and angles."""
    bucket_expr = (
        f"pmod(xxhash64({seed}, 'bucket', source), {_SKETCH_BUCKETS}) AS bucket"
    )
    signed_expr = f"signum(xxhash64({seed}, 'sign', source)) * height AS height"
    grouped = (
        reduce(DataFrame.union, residuals)
        .selectExpr("age", bucket_expr, signed_expr)
        .groupBy("age", "bucket")
    )
    sketches = np.zeros((len(residuals), _SKETCH_BUCKETS))
    for iteration, bucket, total in grouped.sum("height").collect():
        sketches[iteration - first_iteration, bucket] = total
    return sketches
