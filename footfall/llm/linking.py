"""Link similar members within groups of any size without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from footfall.llm.arrays import RaggedArray
from footfall.llm.batches import group_batches_by_key
from footfall.operators.components import label_components
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

BLOCK_MEMBERS = 512
# A member whose payload exceeds this many elements counts as several, to bound memory per block.
_MEMBER_NUMBERS = 1024
_TILES_PER_BATCH = 256


class Similarity(Protocol):
    """A symmetric similarity predicate on payloads, which are bigint arrays."""

    def holds(self, left: str, right: str) -> Column:
        """Evaluate the predicate on two columns, row by row."""

    def matrix(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Evaluate the predicate for every pair of rows from ``left`` and ``right``."""

    def narrow(
        self, members: DataFrame, payloads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prune groups too large to compare in full; return edges and members left to compare."""


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return materialized edges ``a``-``b`` spanning each group's similarity graph components.

    ``members`` has ``group``, ``id`` and the group's ``pivot``; ``payloads`` has ``id`` and
    ``payload``. Each member is first compared with its pivot, which resolves a group of
    near-duplicates in linear time. Only unmatched members are compared with the whole group, in
    bounded-size tiles that are distributed across the cluster and each return a spanning forest.
    Groups with more than ``block_members`` unmatched members are first pruned by
    ``similarity.narrow``.
    """
    compared = materialize(
        members.filter("id <> pivot")
        .join(payloads, "id")
        .join(payloads.toDF("pivot", "pivot_payload"), "pivot")
        .select(
            "group",
            "id",
            "pivot",
            expr(
                f"greatest(size(payload) / {_MEMBER_NUMBERS}, 1) / {block_members} AS share"
            ),
            similarity.holds("payload", "pivot_payload").alias("settled"),
        )
    )
    edges = compared.filter("settled").selectExpr("id AS a", "pivot AS b")
    unmatched_counts = compared.filter("NOT settled").groupBy("group").count()
    large_groups = materialize(
        unmatched_counts.filter(col("count") > block_members).select("group")
    )
    if not large_groups.isEmpty():
        new_edges, remaining = similarity.narrow(
            join_lookup(compared, large_groups, ["group"]), payloads
        )
        small_group_members = join_lookup(
            compared, large_groups, ["group"], "left_anti"
        )
        edges = edges.union(new_edges)
        compared = materialize(small_group_members.unionByName(remaining))
    forests = (
        _build_tiles(compared, payloads)
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(
            partial(_build_spanning_forests, similarity=similarity),
            "a bigint, b bigint",
        )
    )
    return materialize(edges.union(forests).distinct())


def _build_tiles(compared: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build a tile grid per group, with unmatched members as rows and all members as columns."""
    grids = materialize(
        compared.groupBy("group")
        .agg(
            expr("ceil(sum(share) FILTER (WHERE NOT settled)) AS height"),
            expr("ceil(sum(share)) AS width"),
            expr("count(*) AS members"),
        )
        .filter("height > 0 AND members > 1")
    )
    column_tiles = "sequence(x, x + (height - 1) * width, width)"
    row_tiles = "IF(settled, array(), sequence(y * width, (y + 1) * width - 1))"
    return (
        compared.join(grids, "group")
        .join(payloads, "id")
        .selectExpr(
            "*", "pmod(xxhash64(id), width) AS x", "pmod(xxhash64(id), height) AS y"
        )
        .withColumn("tile", expr(f"explode(array_union({column_tiles}, {row_tiles}))"))
        .selectExpr(
            "group",
            "tile",
            "id",
            "payload",
            "NOT settled AND tile div width = y AS in_row",
            "tile % width = x AS in_column",
        )
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    forests = (
        _build_spanning_forest(tile, similarity)
        for tile in group_batches_by_key(batches, "group", "tile")
    )
    for forest_batch in batched(forests, _TILES_PER_BATCH):
        a, b = np.concatenate(forest_batch, axis=1)
        yield pa.record_batch({"a": a, "b": b})


def _build_spanning_forest(tile: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    ids = tile["id"].to_numpy()
    payloads = RaggedArray.from_arrow(tile["payload"])
    rows = np.flatnonzero(tile["in_row"].to_numpy(zero_copy_only=False))
    columns = np.flatnonzero(tile["in_column"].to_numpy(zero_copy_only=False))
    if not len(rows) or not len(columns):
        return np.empty((2, 0), dtype=np.int64)
    row_idx, column_idx = np.nonzero(
        similarity.matrix(payloads.take(rows), payloads.take(columns))
    )
    roots = ids[label_components(rows[row_idx], columns[column_idx], len(ids))]
    return np.stack([ids, roots])[:, ids != roots]
