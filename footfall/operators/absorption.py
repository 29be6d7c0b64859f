"""Absorption probabilities of a Markov chain, computed by block elimination.

Eliminating a block replaces each transition into it with transitions to the nodes it exits to. Once
all blocks are eliminated, each node has a single transition, directly to the absorbing state. The
method is exact and takes one pass per block, regardless of mixing time. Each task holds three tiles
of the transition matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.runtime import materialize

BLOCK_NODES = 1000


def compute_absorption_probabilities(
    transitions: DataFrame, block_size: int = BLOCK_NODES
) -> DataFrame:
    """Return the absorption probability (``chance``) of each ``source`` where it is nonzero.

    A transition moves to ``target`` with probability ``share``; a null target is the absorbing
    state. With the remaining probability the walk ends without reaching it. Every walk must be able
    to terminate.
    """
    # Cast node ids to strings so that the empty string can represent the absorbing state.
    transitions = materialize(
        transitions.selectExpr(
            "string(source)", "coalesce(string(target), '') AS target", "share"
        )
    )
    blocks = max(
        math.ceil(transitions.select("source").distinct().count() / block_size), 1
    )
    for pivot in range(blocks):
        transitions = materialize(_eliminate_block(transitions, pivot, blocks))
    return transitions.selectExpr(
        "bigint(source)", "least(round(share, 14), 1) AS chance"
    )


def _eliminate_block(transitions: DataFrame, pivot: int, blocks: int) -> DataFrame:
    tiled = transitions.selectExpr(
        "*",
        f"pmod(hash(source), {blocks}) AS i",
        f"IF(target = '', {blocks}, pmod(hash(target), {blocks})) AS j",
    )
    # Updating tile (i, j) requires tiles (i, pivot), (pivot, pivot) and (pivot, j).
    tile_rows = f"IF(i = {pivot}, sequence(0, {blocks - 1}), array(i))"
    tile_columns = f"IF(j = {pivot}, sequence({pivot + 1}, {blocks}), array(j))"
    bypass_transitions = (
        tiled.where(f"{pivot} IN (i, j)")
        .withColumn("row", expr(f"explode({tile_rows})"))
        .withColumn("column", expr(f"explode({tile_columns})"))
        .groupBy("row", "column")
        .applyInPandas(
            lambda tiles: _compute_bypass_transitions(tiles, pivot), transitions.schema
        )
    )
    remaining_transitions = tiled.where(f"j <> {pivot}").select(*transitions.columns)
    return (
        remaining_transitions.union(bypass_transitions)
        .groupBy("source", "target")
        .agg(expr("sum(share) AS share"))
    )


def _compute_bypass_transitions(tiles: pd.DataFrame, pivot: int) -> pd.DataFrame:
    """Sum the probabilities of paths of any length through the pivot block."""
    incoming = tiles[(tiles["i"] == tiles["row"]) & (tiles["j"] == pivot)]
    internal = tiles[(tiles["i"] == pivot) & (tiles["j"] == pivot)]
    outgoing = tiles[tiles["j"] != pivot]
    pivot_nodes = pd.Index(tiles["source"][tiles["i"] == pivot].unique())
    sources = pd.Index(incoming["source"].unique())
    targets = pd.Index(outgoing["target"].unique())
    exit_probabilities = np.linalg.solve(
        np.eye(len(pivot_nodes))
        - _to_transition_matrix(internal, pivot_nodes, pivot_nodes),
        _to_transition_matrix(outgoing, pivot_nodes, targets),
    )
    probabilities = (
        _to_transition_matrix(incoming, sources, pivot_nodes) @ exit_probabilities
    )
    row, column = np.nonzero(probabilities > 0)
    return pd.DataFrame(
        {
            "source": sources[row],
            "target": targets[column],
            "share": probabilities[row, column],
        }
    )


def _to_transition_matrix(
    transitions: pd.DataFrame, sources: pd.Index, targets: pd.Index
) -> np.ndarray:
    """Build a dense transition matrix, dropping transitions to dead ends not in ``targets``."""
    matrix = np.zeros((len(sources), len(targets) + 1))
    indices = sources.get_indexer(transitions["source"]), targets.get_indexer(
        transitions["target"]
    )
    np.add.at(matrix, indices, transitions["share"].to_numpy())
    return matrix[:, :-1]
