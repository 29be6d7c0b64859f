"""Exact top-k inner product search over buckets of similar norm (Teflioudi et al., 2015).

The bucket with the largest norms is searched first, giving each query a lower bound on its k-th
score. A query then probes only the buckets whose norms are large enough to reach that bound. Within
a bucket, the bound becomes a local cosine threshold. A high threshold allows coordinate-based
pruning; a low one allows only norm-based pruning. The remaining candidates are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from footfall.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from footfall.llm.batches import group_batches_by_key
from footfall.runtime import materialize

BLOCK_ROWS = 8192

# Norms are bucketed in steps of 1%. All norms above the maximum share the first norm bucket.
_LENGTH_STEP, _TOP_LENGTH = 1.01, 2**32
_NUM_NORM_BUCKETS = math.ceil(math.log(_TOP_LENGTH, _LENGTH_STEP))

_COORDINATE_COSINE = 0.8
_FOCUS_COORDINATES = 4
_QUERIES_PER_PRODUCT = 128
# Bounds are widened by this tolerance so that rounding errors never prune a candidate.
_TOLERANCE = 1e-7
_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` using ``floor(scale * x)``.

    Null and non-finite components become null. Values outside the bigint range are clamped to that
    range.
    """
    component = f"IF(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component}) AS vector"
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest vector. Rows with a null id, vector or component are
    dropped. Scores that overflow a bigint are clamped to +/-(2**63 - 1). Vectors may have any
    dimension. If either input is empty, the result is empty.
    """
    query_df = _with_norms(queries)
    candidate_df = _with_norms(candidates)
    counts = np.zeros(_NUM_NORM_BUCKETS + 1, dtype=np.int64)
    for norm_bucket, count in (
        candidate_df.groupBy(_norm_bucket("length")).count().collect()
    ):
        counts[norm_bucket] = count
    offsets = from_json(lit(str(sizes_to_offsets(counts).tolist())), "array<bigint>")

    # Assign positions by norm bucket, largest norms first, and by hash within each norm bucket.
    start = offsets[_norm_bucket("length")]
    end = offsets[_norm_bucket("length") + 1]
    position = start + pmod(xxhash64("vec_id"), end - start)
    bucketed = candidate_df.withColumn("bucket", floor(position / block_rows))
    search = partial(
        _search_buckets, k=k, blocks=max(math.ceil(query_df.count() / block_rows), 1)
    )

    initial_probes = query_df.selectExpr(
        "*", "0L AS bucket", f"{_NO_SCORE + 1}L AS floor"
    )
    initial_top_k = materialize(search(initial_probes, bucketed.filter("bucket = 0")))
    min_scores = initial_top_k.groupBy(col("query_id").alias("vec_id")).agg(
        expr(f"IF(count(*) = {k}, min(score), NULL) AS floor")
    )
    min_norm = f"greatest(try_divide(floor, length) * {1 - _TOLERANCE}D, 0D)"
    last_bucket = floor((offsets[_norm_bucket(min_norm) + 1] - 1) / block_rows)
    remaining_probes = (
        query_df.join(min_scores, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(_NO_SCORE + 1)))
        .withColumn(
            "bucket", explode(when(last_bucket > 0, sequence(lit(1), last_bucket)))
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_top_k.union(search(remaining_probes, bucketed.filter("bucket > 0")))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _with_norms(vectors: DataFrame) -> DataFrame:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return materialize(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(expr("min(vector) AS vector"))
        .withColumn("length", expr(norm_expr))
    )


def _norm_bucket(norm_expr: str) -> Column:
    """Return the norm bucket index, where bucket 0 holds the largest norms."""
    return expr(
        f"int(greatest({_NUM_NORM_BUCKETS} - floor(log({_LENGTH_STEP}D, {norm_expr} + 1)), 0))"
    )


def _search_buckets(
    queries: DataFrame, candidates: DataFrame, k: int, blocks: int
) -> DataFrame:
    """Co-partition each bucket with each block of queries that probe it, and search those tiles."""
    query_blocks = queries.selectExpr(
        "bucket",
        f"pmod(xxhash64(vec_id), {blocks}) AS block",
        "vec_id",
        "vector",
        "floor",
    )
    replicated_candidates = candidates.selectExpr(
        "bucket",
        f"explode(sequence(0L, {blocks - 1})) AS block",
        "vec_id",
        "vector",
        "NULL",
    )
    return (
        query_blocks.union(replicated_candidates)
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block", "vec_id")
        .mapInArrow(
            partial(_search_tiles, k=k), "query_id bigint, vec_id bigint, score bigint"
        )
    )


class CandidateBucket:
    """Candidate vectors sorted by id, with norm-based and coordinate-based pruning."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)

    @cached_property
    def _directions(self) -> np.ndarray:
        return np.ascontiguousarray(
            (self.vectors / np.maximum(self.lengths, 1)[:, None]).T
        )

    @cached_property
    def _by_coordinate(self) -> np.ndarray:
        return np.argsort(self._directions, axis=1)

    def long_enough(self, min_norm: float) -> np.ndarray:
        """Return the indices of rows whose norm is at least ``min_norm``."""
        return np.flatnonzero(self.lengths >= min_norm)

    def aligned_with(self, direction: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the indices of rows whose coordinates allow ``min_cosine`` with a unit vector."""
        top_dims = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        angles = np.arccos(direction[top_dims].clip(-1, 1))
        max_angle = math.acos(min_cosine)
        low = np.cos(np.minimum(angles + max_angle, math.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE
        order = self._by_coordinate[top_dims[0]]
        bounds = np.searchsorted(
            self._directions[top_dims[0]], [low[0], high[0]], sorter=order
        )
        rows = order[slice(*bounds)]
        values = self._directions[np.ix_(top_dims, rows)].T
        return np.sort(rows[((values >= low) & (values <= high)).all(axis=1)])

    def best(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Score queries against ``rows``; return the top ``k`` as query ids, ids and scores."""
        score_bound = np.linalg.norm(queries, axis=1).max() * self.lengths.max()
        scores = _exact_inner_products(queries, self.vectors[rows], score_bound)
        scores[ids[:, None] == self.ids[rows]] = _NO_SCORE
        keep = scores >= min_scores[:, None]
        if len(rows) > k:
            kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
            above = scores > kth_score
            tied = scores == kth_score
            keep &= above | tied & (
                tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)
            )
        query_idx, row_idx = np.nonzero(keep)
        return np.stack(
            [ids[query_idx], self.ids[rows[row_idx]], scores[query_idx, row_idx]]
        )


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute pairwise inner products in the fastest dtype that is exact up to ``score_bound``."""
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    products = left.astype(dtype) @ right.astype(dtype).T
    return products.clip(-_TOP_SCORE, _TOP_SCORE, out=products).astype(np.int64)


def _prune(
    bucket: CandidateBucket, queries: np.ndarray, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with the bucket rows that may reach their minimum scores."""
    norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
    min_norms = np.maximum(min_scores, 0) / norms * (1 - _TOLERANCE)
    min_cosines = min_norms / max(bucket.lengths.max(), 1)
    for query_idx in np.flatnonzero(
        (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
    ):
        rows = bucket.aligned_with(
            queries[query_idx] / norms[query_idx], min_cosines[query_idx]
        )
        yield np.array([query_idx]), rows[bucket.lengths[rows] >= min_norms[query_idx]]
    low_cosine_idx = np.argsort(min_cosines)[
        : np.count_nonzero(min_cosines < _COORDINATE_COSINE)
    ]
    for start in range(0, len(low_cosine_idx), _QUERIES_PER_PRODUCT):
        query_indices = low_cosine_idx[start : start + _QUERIES_PER_PRODUCT]
        yield query_indices, bucket.long_enough(min_norms[query_indices].min())


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for tile in group_batches_by_key(batches, "bucket", "block"):
        is_query = tile["floor"].is_valid().to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            continue
        ids, ragged = tile["vec_id"].to_numpy(), RaggedArray.from_arrow(tile["vector"])
        vectors = np.zeros((len(ids), ragged.sizes.max()), dtype=np.int64)
        vectors[ragged.owners, concat_ranges(0, ragged.sizes)] = ragged.values
        bucket = CandidateBucket(ids[~is_query], vectors[~is_query])
        ids, queries, min_scores = (
            ids[is_query],
            vectors[is_query],
            tile["floor"].drop_null().to_numpy(),
        )
        results = [
            bucket.best(rows, ids[indices], queries[indices], min_scores[indices], k)
            for indices, rows in _prune(bucket, queries, min_scores)
        ]
        if results:
            columns = list(np.concatenate(results, axis=1))
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])
