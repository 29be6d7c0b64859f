"""Test top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa

from footfall.llm.inner_products import (
    CandidateBucket,
    quantize_embeddings,
    top_inner_products,
)
from tests.llm.corpus import table
from tests.rows import collect_sorted_rows

COLUMNS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
INT64_MAX = 2**63 - 1


def _clamped_inner_product(left: list[int], right: list[int]) -> int:
    return min(max(sum(map(mul, left, right)), -INT64_MAX), INT64_MAX)


def _brute_force_top_k(
    vectors: dict[int, list[int]], query_stride: int, k: int
) -> list[tuple]:
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = [
            (-_clamped_inner_product(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


def test_search_is_exact_with_varying_norms_and_ties(spark):
    rng = np.random.default_rng(1)
    varying_norm = rng.normal(size=(500, 4)) * rng.lognormal(3, 1, size=(500, 1))
    fixed_norm = (
        2000 * varying_norm / np.linalg.norm(varying_norm, axis=1, keepdims=True)
    )
    duplicates = np.tile([1000, -1000, 1000, 1000], (400, 1))
    rows = rng.permutation(
        np.vstack([varying_norm, fixed_norm, duplicates, np.zeros((30, 4))]).round()
    )
    vectors = quantize_embeddings(
        table(spark, COLUMNS, enumerate(rows.tolist())), scale=1
    )
    top_k_df = top_inner_products(
        vectors.filter("vec_id % 7 = 0"), vectors, k=5, block_rows=100
    )
    assert collect_sorted_rows(top_k_df) == _brute_force_top_k(
        dict(enumerate(rows.astype(int).tolist())), 7, 5
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid = {
        0: [0.26, -0.26],
        1: [],
        2: [1.0],
        3: [5e8 + 0.25, 1, 2],
        4: [-5e8 - 0.25, 0.25],
    }
    valid |= {5: [1e12], 6: [1e12, -1e12, 1], 7: [1e12, 1e12, 3], 8: [1e300]}
    invalid = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [*valid.items(), (2, [1.0]), (None, [1.0]), *enumerate(invalid, start=9)]
    vectors = quantize_embeddings(table(spark, COLUMNS, rows), scale=4)
    quantized = {
        n: [min(math.floor(4 * x), INT64_MAX) for x in v] for n, v in valid.items()
    }
    for k in (1, 10):
        top_k_df = top_inner_products(vectors, vectors, k, block_rows=2)
        assert collect_sorted_rows(top_k_df) == _brute_force_top_k(quantized, 1, k)

    empty_df = quantize_embeddings(table(spark, COLUMNS, []), scale=4)
    assert top_inner_products(vectors, empty_df).isEmpty()
    assert top_inner_products(empty_df, vectors).isEmpty()


def test_coordinate_pruning_drops_most_rows_without_false_negatives():
    vectors = np.random.default_rng(2).integers(-999, 999, size=(5000, 4))
    bucket = CandidateBucket(np.arange(5000), vectors)
    direction = np.array([0.8, 0, -0.6, 0])
    candidates = bucket.aligned_with(direction, 0.95)
    true_matches = np.flatnonzero(vectors @ direction >= 0.95 * bucket.lengths)
    assert 0 < len(true_matches) <= len(candidates) < 250
    assert np.isin(true_matches, candidates).all()
