"""Connected components by iterative graph contraction.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs
only one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

EDGES_PER_TASK = 500_000


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add each node's ``component``, the smallest node connected to it, and ``component_size``.

    ``edges`` is a materialized edge list with endpoints ``a`` and ``b``. The algorithm is randomised
    contraction (Bögeholz, Brand and Todor, 2020): the edges are repartitioned evenly, and every node
    is mapped to the node with the smallest hash that it can reach within one partition. The graph
    shrinks by a constant factor per iteration, even along chains, until no edges remain.
    """
    mappings = []
    while edge_count := edges.count():
        partitioned = edges.repartition(math.ceil(edge_count / edges_per_task))
        mappings.append(materialize(_moves(partitioned, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    if not mappings:
        return nodes.selectExpr("*", "node AS component", "1L AS component_size")

    roots = mappings.pop().toDF("node", "root")
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, roots.toDF("moved_to", "root"), ["moved_to"], "left"
        )
        roots = materialize(
            resolved.selectExpr("node", "coalesce(root, moved_to) AS root")
        )
    components = materialize(
        roots.groupBy("root").agg(
            expr("min(node) AS component"), expr("count(*) AS component_size")
        )
    )
    return nodes.join(
        join_lookup(roots, components, ["root"]), "node", "left"
    ).selectExpr(
        *nodes.columns,
        "coalesce(component, node) AS component",
        "coalesce(component_size, 1) AS component_size",
    )


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node reachable over the given edges."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    # For a fixed seed this hash has no collisions on ids, so the result is independent of row order.
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS x", f"xxhash64({seed}, b) AS y"
        )
        .mapInArrow(_find_local_components, "node bigint, target bigint")
        .groupBy("node")
        .agg(expr(f"min_by(target, xxhash64({seed}, target)) AS moved_to"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    src, dst, src_hash, dst_hash = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches)
    )
    _, first_indices, ranks = np.unique(
        np.append(src_hash, dst_hash), return_index=True, return_inverse=True
    )
    nodes = np.append(src, dst)[first_indices]
    targets = label_components(ranks[: len(src)], ranks[len(src) :], len(nodes))
    yield pa.record_batch({"node": nodes, "target": nodes[targets]})


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    src_mapped = join_lookup(edges, mapping.toDF("a", "new_a"), ["a"])
    return (
        join_lookup(src_mapped, mapping.toDF("b", "new_b"), ["b"], keys_like=edges)
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
