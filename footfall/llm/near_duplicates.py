"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. Reduce each document's shingle set to a digest, LSH band keys, and a signature of the packed low
   bits of its MinHash values. Documents with identical sets share one representative from here on.
2. Treat documents that share a band key as candidates. Estimate their similarity by comparing
   signature bits, and group those that could reach the threshold into candidate clusters.
3. Verify the edges in each cluster against the full shingle sets and compute connected components.

Shingle sets are shuffled only for documents in a candidate cluster, and not replicated per band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, col, expr, size

from footfall.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from footfall.llm.batches import apply_text_udf
from footfall.llm.linking import BLOCK_MEMBERS, find_spanning_edges
from footfall.llm.rare_shingles import narrow_by_rare_shingles
from footfall.llm.words import shingles, tokenize_whitespace
from footfall.operators.components import with_components
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

# Pairs estimated up to this many standard deviations below the threshold are still verified.
_DEVIATIONS = 5
_MATRIX_COLUMNS = 4096

_LONG_ARRAY_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": _LONG_ARRAY_TYPE,
        "signature": _LONG_ARRAY_TYPE,
    }
)


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash parameters: number of hashes, hashes per band, and bits retained per hash.

    With the defaults, the false negative rate at a similarity of 0.8 is about four in a million.
    Much lower thresholds need fewer hashes per band.
    """

    minima: int = 256
    band_minima: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits per minimum, and a multiple of 64 in all."
            )

    @property
    def longs(self) -> int:
        """The number of 64-bit words in a packed signature."""
        return self.minima * self.bits // 64

    def sketch(self, sets: RaggedArray) -> pa.StructArray:
        """Return the size, 128-bit digest, band keys and packed signature of each set."""
        minhashes = self._minima(sets)
        num_bands = self.minima // self.band_minima
        band_keys = (
            minhashes[:, : num_bands * self.band_minima]
            .reshape(len(sets), num_bands, -1)
            .sum(axis=2)
        )
        low_bits = (minhashes & (2**self.bits - 1)).reshape(len(sets), self.longs, -1)
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        digest_halves = [
            sets.reduce(np.add, sets.values),
            sets.reduce(np.add, mix64(sets.values)),
        ]
        digests = pa.py_buffer(np.column_stack(digest_halves))
        columns = [
            pa.array(sets.sizes),
            pa.Array.from_buffers(pa.binary(16), len(sets), [None, digests]),
            RaggedArray(
                band_keys.ravel(), num_bands * np.arange(len(sets) + 1)
            ).to_arrow(),
            RaggedArray(
                signatures.ravel(), self.longs * np.arange(len(sets) + 1)
            ).to_arrow(),
        ]
        return pa.StructArray.from_arrays(columns, _SKETCH_TYPE.names)

    def _minima(self, sets: RaggedArray) -> np.ndarray:
        """Permute by odd multipliers, and rehash each minimum so that its low bits are random."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        values = sets.values.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        is_nonempty = sets.sizes > 0
        starts = sets.bounds[:-1][is_nonempty]
        permutation_minima = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        minhashes = np.zeros((len(sets), self.minima), dtype=np.uint64)
        minhashes[is_nonempty] = np.array(permutation_minima).T
        return mix64(minhashes + seeds)


@dataclass(frozen=True)
class EstimatedJaccard:
    """Predicate on packed signatures: the Jaccard similarity could be at least ``percent``."""

    scheme: MinHash
    percent: int

    def holds(self, left: str, right: str) -> Column:
        """Evaluate the predicate row by row on two signature columns."""
        mismatch_exprs = []
        for word in range(self.scheme.longs):
            xor_expr = f"{left}[{word}] ^ {right}[{word}]"
            shifted = [
                f"shiftrightunsigned({xor_expr}, {shift})"
                for shift in range(self.scheme.bits)
            ]
            mismatch_exprs.append(
                f"bit_count(({' | '.join(shifted)}) & {self._field_ends}L)"
            )
        return self._corrected(expr(" + ".join(mismatch_exprs))) >= self._cutoff

    def matrix(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Evaluate the predicate for every pair of rows from ``left`` and ``right``."""
        return self.estimates(left, right) >= self._cutoff

    def narrow(
        self, members: DataFrame, payloads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Link all members of a large group to its pivot, as the exact check prunes more cheaply."""
        return members.selectExpr("id AS a", "pivot AS b"), members.limit(0)

    def estimates(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Estimate the similarity of every pair of rows from ``left`` and ``right``."""
        num_words = self.scheme.longs
        mismatches = np.zeros((len(left), len(right)), dtype=np.int32)
        for word in range(num_words):
            folded = xor = (
                left.values[word::num_words, None] ^ right.values[None, word::num_words]
            )
            for shift in range(1, self.scheme.bits):
                folded = folded | xor >> shift
            mismatches += np.bitwise_count((folded & self._field_ends).view(np.uint64))
        return self._corrected(mismatches)

    def _corrected[T: (Column, np.ndarray)](self, mismatches: T) -> T:
        """Convert a mismatch count to a similarity, correcting for random low-bit collisions."""
        return 1 - mismatches / (self.scheme.minima * (1 - 0.5**self.scheme.bits))

    @property
    def _field_ends(self) -> int:
        """A signed 64-bit mask with the lowest bit of each field set."""
        return int(
            np.uint64(sum(1 << bit for bit in range(0, 64, self.scheme.bits))).view(
                np.int64
            )
        )

    @property
    def _cutoff(self) -> float:
        num_hashes = self.scheme.minima
        mismatch_prob = (1 - self.percent / 100) * (1 - 0.5**self.scheme.bits)
        stddev = math.sqrt(num_hashes * mismatch_prob * (1 - mismatch_prob))
        return float(
            self._corrected(np.array(num_hashes * mismatch_prob + _DEVIATIONS * stddev))
        )


@dataclass(frozen=True)
class ExactJaccard:
    """Predicate on full sets: the Jaccard similarity is at least ``percent``."""

    percent: int

    def holds(self, left: str, right: str) -> Column:
        """Evaluate the predicate row by row on two array columns."""
        overlap = size(array_intersect(left, right)).cast("long")
        return self._suffices(overlap, size(left).cast("long") + size(right))

    def matrix(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Evaluate the predicate for all row pairs by multiplying incidence matrices in chunks."""
        common = np.intersect1d(left.values, right.values)
        overlap = np.zeros((len(left), len(right)), dtype=np.int64)
        for start in range(0, len(common), _MATRIX_COLUMNS):
            chunk = common[start : start + _MATRIX_COLUMNS]
            overlap += (
                _build_incidence_matrix(left, chunk)
                @ _build_incidence_matrix(right, chunk).T
            ).astype(np.int64)
        return self._suffices(overlap, left.sizes[:, None] + right.sizes)

    def narrow(
        self, members: DataFrame, payloads: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Link members of a large group by its rare shingles, and prune by rare shingle count."""
        return narrow_by_rare_shingles(members, payloads, self.percent)

    def _suffices[T: (Column, np.ndarray)](self, overlap: T, total_size: T) -> T:
        return (100 + self.percent) * overlap >= self.percent * total_size


def _build_incidence_matrix(sets: RaggedArray, elements: np.ndarray) -> np.ndarray:
    """Return a binary matrix marking which of the sorted ``elements`` each set contains."""
    in_range = np.flatnonzero(
        (sets.values >= elements[0]) & (sets.values <= elements[-1])
    )
    columns = np.searchsorted(elements, sets.values[in_range])
    is_match = elements[columns] == sets.values[in_range]
    matrix = np.zeros((len(sets), len(elements)), dtype=np.float32)
    matrix[
        np.searchsorted(sets.bounds, in_range[is_match], "right") - 1, columns[is_match]
    ] = 1
    return matrix


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingles of each text as 64-bit hashes. Lowercasing is ASCII-only."""
    return shingles(
        tokenize_whitespace(pc.ascii_lower(texts)).hashes(), shingle_words
    ).tally()[0]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    minhash: MinHash = MinHash(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each output row has ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its connected
    component) and ``kept`` (true for that document). Null texts and texts without words match
    nothing. Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are all returned
    and count as one document. Texts are never truncated. Empty input returns no rows, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.selectExpr("bigint(doc_id) AS node", "text").filter(
        "node IS NOT NULL"
    )
    to_shingles = partial(shingle_sets, shingle_words=shingle_words)
    sketch_col = apply_text_udf(
        lambda chunk: minhash.sketch(to_shingles(chunk)), _SKETCH_TYPE, "text"
    )
    sketches = materialize(
        texts.select("node", sketch_col.alias("sketch")).select("node", "sketch.*")
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            expr("min(node) AS node"),
            expr("first(bands) AS bands"),
            expr("first(signature) AS signature"),
        )
    )

    clusters = _cluster_candidates(
        representatives, EstimatedJaccard(minhash, percent), block_members
    )
    shingles_col = apply_text_udf(
        lambda chunk: to_shingles(chunk).to_arrow(), _LONG_ARRAY_TYPE, "text"
    )
    candidates = join_lookup(
        texts, clusters.selectExpr("id AS node"), ["node"], "left_semi"
    )
    sets = materialize(
        candidates.select(col("node").alias("id"), shingles_col.alias("payload"))
    )
    edges = find_spanning_edges(clusters, sets, ExactJaccard(percent), block_members)

    components = materialize(
        with_components(representatives.select("node", "digest"), edges)
    )
    return sketches.join(
        components.select("digest", "component"), "digest", "left"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "coalesce(component, node) = node AS kept",
    )


def _cluster_candidates(
    representatives: DataFrame, predicate: EstimatedJaccard, block_members: int
) -> DataFrame:
    """Cluster candidates by estimated similarity, with each cluster's most central member as pivot."""
    banded = representatives.selectExpr("node AS id", "explode(bands) AS group")
    buckets = materialize(
        banded.groupBy("group")
        .agg(expr("min(id) AS pivot"), expr("count(*) AS members"))
        .filter("members > 1")
    )
    candidates = materialize(banded.join(buckets, "group"))
    signatures = representatives.selectExpr("node AS id", "signature AS payload")
    edges = find_spanning_edges(candidates, signatures, predicate, block_members)

    nodes = candidates.groupBy(col("id").alias("node")).agg(
        expr("sum(members) AS company")
    )
    clustered = materialize(with_components(nodes, edges).filter("component_size > 1"))
    pivots = materialize(
        clustered.groupBy("component").agg(
            expr("max_by(node, struct(company, node)) AS pivot")
        )
    )
    return materialize(
        clustered.join(pivots, "component").selectExpr(
            "component AS group", "node AS id", "pivot"
        )
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    Repeated rows are deduplicated. Rows with a null ``doc_id`` or no words are all kept.
    """
    duplicates = materialize(
        find_near_duplicates(documents, shingle_words, percent)
        .groupBy("doc_id")
        .agg(expr("any(kept) AS kept"), expr("count_if(n_shingles > 0) AS copies"))
        .filter("NOT kept OR copies > 1")
    )
    deduplicated = join_lookup(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = join_lookup(documents, repeated_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(
        *(f"`{column.replace('`', '``')}`" for column in documents.columns)
    )
