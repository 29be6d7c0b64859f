"""Benchmark contamination detection using SimHash fingerprints of sliding windows.

A window with the same word count as an item slides over the text one word at a time. Its SimHash
(Charikar, 2002) is looked up by multi-index hashing (Norouzi, Punjani and Fleet, 2012), which finds
every item within the Hamming radius. Candidates are then verified by the exact weighted Jaccard
similarity of their shingles.

Windows that provably contain too few benchmark shingles are pruned before fingerprinting. The
benchmark is shipped to the executors in chunks of bounded size, so documents are never shuffled.
With multiple chunks, the corpus is still scanned only once: a Bloom filter over all items selects
candidate texts, and each chunk is matched against only those. Chunking does not affect the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    inline,
    lit,
    log1p,
    pmod,
    rint,
    struct,
    xxhash64,
)

from footfall.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from footfall.llm.batches import apply_text_udf, text_digest
from footfall.llm.words import tokenize_alphanumeric, shingles
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

BENCHMARK_CHUNK_BYTES = 8 * 2**20
_MAX_SHINGLE_WEIGHT = 8
_SHINGLES_PER_SLICE = 2**15
_BLOOM_FILTER_LONGS = 2**22

# Unicode scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_ITEM_TYPE = pa.struct(
    {"words": pa.int64(), "shingle_words": pa.int64(), "shingles": pa.list_(pa.int64())}
)
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "hamming": pa.int32(),
        "first_word": pa.int64(),
        "item_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a text window to a benchmark item.

    Matching ignores case and punctuation. At a similarity of 0.6, the window and item fingerprints
    differ in about 15 bits; for an exact copy they are identical. In scripts written without spaces,
    each character is treated as a word. Items shorter than one shingle fall back to unigrams.
    """

    similarity: float = 0.6
    shingle_words: int = 2
    radius: int = 19
    blocks: int = 5

    def describe(self, items: pa.Array) -> pa.StructArray:
        """Return each item's word count (``words``), ``shingle_words`` and ``shingles``."""
        words = _words(items)
        is_short = words.sizes < self.shingle_words
        unigrams, ngrams = (
            shingles(words, n).tally()[0].to_arrow() for n in (1, self.shingle_words)
        )
        sizes = words.sizes, np.where(is_short, 1, self.shingle_words)
        columns = [*map(pa.array, sizes), pc.if_else(is_short, unigrams, ngrams)]
        return pa.StructArray.from_arrays(columns, _ITEM_TYPE.names)


def _words(texts: pa.Array) -> RaggedArray:
    spaced_texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return tokenize_alphanumeric(pc.replace_substring(spaced_texts, "ß", "ss")).hashes()


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a SimHash per window of weighted 64-bit hashes, sharing prefix sums across windows."""
    covered_idx = np.unique(concat_ranges(starts, sizes))
    signs = (
        2
        * np.unpackbits(hashes[covered_idx].view(np.uint8))
        .view(np.int8)
        .reshape(-1, 64)
        - 1
    )
    prefix_sums = np.zeros((len(covered_idx) + 1, 64), dtype=np.int32)
    np.cumsum(signs * weights[covered_idx, None], axis=0, out=prefix_sums[1:])
    offsets = np.searchsorted(covered_idx, starts)
    return (
        np.packbits(prefix_sums[offsets + sizes] > prefix_sums[offsets], axis=1)
        .view(np.uint64)
        .ravel()
    )


def find_hamming_pairs(
    queries: np.ndarray, references: np.ndarray, radius: int, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all query and reference pairs within Hamming distance ``radius``.

    By the pigeonhole principle, such a pair differs by at most ``radius // blocks`` bits in at least
    one block, so it is enough to probe each block's hash table with all keys within that distance.
    """
    pairs = []
    for low, high in pairwise(64 * block // blocks for block in range(blocks + 1)):
        buckets = np.arange(2 ** (high - low))
        flip_masks = buckets[np.bitwise_count(buckets) <= radius // blocks]
        keys = (references >> low).view(np.int64) & buckets[-1]
        table = RaggedArray(
            np.argsort(keys),
            sizes_to_offsets(np.bincount(keys, minlength=len(buckets))),
        )
        probes = (
            ((queries >> low).view(np.int64) & buckets[-1])[:, None] ^ flip_masks
        ).ravel()
        hits = np.flatnonzero((table.sizes > 0)[probes])
        candidates = table.take(probes[hits])
        query_idx = hits[candidates.owners] // len(flip_masks)
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ references[candidates.values])
            <= radius
        )
        pairs.append(
            query_idx[in_radius] * len(references) + candidates.values[in_radius]
        )
    return np.divmod(np.unique(np.concatenate(pairs)), len(references))


def _iter_slices(sizes: np.ndarray) -> Iterator[slice]:
    starts = run_starts(np.cumsum(sizes) // _SHINGLES_PER_SLICE).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def _find_hit_clusters(
    hits: np.ndarray, min_hits: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run of ``min_hits`` hits that fits in a window."""
    last_hits = hits[min_hits - 1 :]
    cluster_idx = np.flatnonzero(last_hits - hits[: len(last_hits)] < window_size)
    return hits[cluster_idx], last_hits[cluster_idx]


def _find_candidate_windows(
    first_hits: np.ndarray,
    last_hits: np.ndarray,
    window_size: int,
    text_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each distinct window that covers a hit cluster.

    A text shorter than ``window_size`` is treated as a single window.
    """
    text_idx = np.searchsorted(text_bounds, first_hits, "right") - 1
    text_start = text_bounds[text_idx]
    text_end = text_bounds[text_idx + 1]
    range_start = np.maximum(last_hits - window_size + 1, text_start)
    range_stop = (
        np.minimum(first_hits, np.maximum(text_end - window_size, text_start)) + 1
    )
    running_max_stop = np.maximum.accumulate(
        np.where(range_start < range_stop, range_stop, 0)
    )
    range_start[1:] = np.maximum(range_start[1:], running_max_stop[:-1])
    counts = np.maximum(range_stop - range_start, 0)
    starts = concat_ranges(range_start, counts)
    return starts, np.minimum(np.repeat(text_end, counts) - starts, window_size)


class BenchmarkIndex:
    """An index of the fingerprints and weighted shingles of a set of benchmark items.

    ``lighter`` holds the ``weight`` of each ``shingle`` in these items that is weighted below the
    maximum. Shared shingles must account for a minimum fraction of an item's weight, which gives a
    lower bound, ``needed``, on the number of shingle hits in a match.
    """

    def __init__(
        self,
        items: pa.Table,
        lighter: pa.Table,
        shingle_words: int,
        matching: MatchConfig,
    ) -> None:
        self.shingle_words = shingle_words
        self.shingles = hashes = shingles(
            _words(items["text"].combine_chunks()), shingle_words
        )
        codes, unique_hashes = pd.factorize(hashes.values)
        self._matching = matching
        self._known = pd.Index(unique_hashes)
        self._ids, self._words = (
            items[name].combine_chunks() for name in ("item_id", "words")
        )
        self._items = RaggedArray(codes, hashes.bounds)

        # The extra last entry is the weight for code -1, a shingle that is not in any item.
        self._weights = np.full(
            len(unique_hashes) + 1, _MAX_SHINGLE_WEIGHT, dtype=np.int8
        )
        downweighted_codes = self._known.get_indexer(
            lighter["shingle"].to_numpy().view(np.uint64)
        )
        self._weights[downweighted_codes] = lighter["weight"].to_numpy()
        weights = self._weights[codes]
        self._sizes = hashes.sizes
        self._totals = hashes.reduce(np.add, weights.astype(np.int64))
        self.needed = np.maximum(
            matching.similarity * self._totals // _MAX_SHINGLE_WEIGHT, 1
        ).astype(int)
        self._fingerprints = np.zeros(len(items), dtype=np.uint64)
        for batch in _iter_slices(self._sizes):
            starts = hashes.bounds[batch]
            self._fingerprints[batch] = compute_simhashes(
                hashes.values, weights, starts, self._sizes[batch]
            )
        code_size_pairs = np.unique(codes << 32 | np.repeat(self._sizes, self._sizes))
        self._sizes_using = RaggedArray(
            code_size_pairs & (2**32 - 1),
            sizes_to_offsets(np.bincount(code_size_pairs >> 32)),
        )

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the items found in each text, with the best-matching window for each item."""
        config = self._matching
        hashes = shingles(_words(texts), self.shingle_words)
        codes = self._known.get_indexer(hashes.values)
        weights = self._weights[codes]
        results = [np.empty((4, 0))]
        for items, starts, sizes in self._windows(RaggedArray(codes, hashes.bounds)):
            window_simhashes = compute_simhashes(hashes.values, weights, starts, sizes)
            item_simhashes = self._fingerprints[items]
            window_idx, neighbor_idx = find_hamming_pairs(
                window_simhashes, item_simhashes, config.radius, config.blocks
            )
            window_codes = RaggedArray(
                codes[concat_ranges(starts[window_idx], sizes[window_idx])],
                sizes_to_offsets(sizes[window_idx]),
            )
            similarity = self._similarities(window_codes, items[neighbor_idx])
            hamming = np.bitwise_count(
                window_simhashes[window_idx] ^ item_simhashes[neighbor_idx]
            )
            candidates = np.stack(
                [items[neighbor_idx], similarity, hamming, starts[window_idx]]
            )
            results.append(candidates[:, similarity >= config.similarity])

        item_idx, similarity, hamming, start = np.concatenate(results, axis=1)
        text_idx = np.searchsorted(hashes.bounds, start, "right") - 1
        order = np.lexsort([start, -similarity, item_idx, text_idx])
        best = order[run_starts((text_idx * len(self._items) + item_idx)[order])]
        columns = [
            self._ids.take(item_idx[best].astype(np.int64)),
            *map(
                pa.array,
                (
                    similarity[best],
                    hamming[best],
                    (start - hashes.bounds[text_idx])[best],
                ),
            ),
            self._words.take(item_idx[best].astype(np.int64)),
        ]
        offsets = np.searchsorted(text_idx[best], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, _MATCH_TYPE.names)
        )

    def _windows(
        self, codes: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices of same-sized items, with their candidate windows' starts and sizes."""
        hit_positions = np.flatnonzero(codes.values >= 0)
        item_sizes = self._sizes_using.take(codes.values[hit_positions])
        size_hit_pairs = np.sort(
            item_sizes.values << 32 | hit_positions[item_sizes.owners]
        )
        for start, stop in pairwise(
            [*run_starts(size_hit_pairs >> 32).tolist(), len(size_hit_pairs)]
        ):
            window_size = int(size_hit_pairs[start] >> 32)
            hits = size_hit_pairs[start:stop] & (2**32 - 1)
            items = np.flatnonzero(self._sizes == window_size)
            first_hits, last_hits = _find_hit_clusters(
                hits, self.needed[items].min(), window_size
            )
            if len(first_hits):
                starts, sizes = _find_candidate_windows(
                    first_hits, last_hits, window_size, codes.bounds
                )
                yield from (
                    (items, starts[batch], sizes[batch])
                    for batch in _iter_slices(sizes)
                )

    def _similarities(self, windows: RaggedArray, items: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity of the shingles in each (window, item) pair."""
        (left, left_counts), (right, right_counts) = (
            np.unique(rows.owners << 32 | rows.values + 1, return_counts=True)
            for rows in (windows, self._items.take(items))
        )
        shared_keys, left_idx, right_idx = np.intersect1d(
            left, right, assume_unique=True, return_indices=True
        )
        counts = np.minimum(left_counts[left_idx], right_counts[right_idx])
        weights = self._weights[(shared_keys & (2**32 - 1)) - 1]
        intersection = np.bincount(shared_keys >> 32, counts * weights, len(items))
        window_totals = windows.reduce(
            np.add, self._weights[windows.values].astype(np.int64)
        )
        return intersection / (window_totals + self._totals[items] - intersection)


def _downweight_common_shingles(items: DataFrame, item_count: int) -> DataFrame:
    """Return reduced IDF weights for shingles shared by many items, such as prompt boilerplate."""
    idf = log1p(item_count / col("count")) / math.log1p(max(item_count, 1))
    return (
        items.selectExpr("explode(shingles) AS shingle")
        .groupBy("shingle")
        .count()
        .select(
            "shingle", greatest(rint(_MAX_SHINGLE_WEIGHT * idf), lit(1)).alias("weight")
        )
        .where(col("weight") < _MAX_SHINGLE_WEIGHT)
    )


class ShingleBloomFilter:
    """A Bloom filter over benchmark shingles that prunes texts which cannot contain any item.

    Items are bucketed by size, and a text passes only if it has enough hits from one bucket close
    together. The filter is capped at 32 MB; beyond that, only the false positive rate increases.
    """

    def __init__(self, benchmark_bytes: int) -> None:
        self._bits = np.zeros(
            min(benchmark_bytes, _BLOOM_FILTER_LONGS), dtype=np.uint64
        )
        self._needed: defaultdict[int, dict[int, int]] = defaultdict(dict)

    def add(self, index: BenchmarkIndex) -> None:
        """Add the shingles of all items in ``index`` to the filter."""
        size_buckets = 2 ** np.frexp(index.shingles.sizes - 1)[1].astype(np.int64)
        min_hits_by_bucket = self._needed[index.shingle_words]
        for size_bucket in np.unique(size_buckets).tolist():
            items = np.flatnonzero(size_buckets == size_bucket)
            np.bitwise_or.at(
                self._bits,
                *self._probes(index.shingles.take(items).values, size_bucket),
            )
            min_hits_by_bucket[size_bucket] = min(
                min_hits_by_bucket.get(size_bucket, size_bucket),
                index.needed[items].min(),
            )

    def passes(self, texts: pa.Array) -> pa.Array:
        """Return a boolean mask of the texts that may contain a benchmark item."""
        words = _words(texts)
        is_candidate = np.zeros(len(texts), dtype=bool)
        for shingle_words, min_hits_by_bucket in self._needed.items():
            hashes = shingles(words, shingle_words)
            for size_bucket, min_hits in min_hits_by_bucket.items():
                slots, masks = self._probes(hashes.values, size_bucket)
                hits = np.flatnonzero(self._bits[slots] & masks == masks)
                first_hits, _ = _find_hit_clusters(hits, min_hits, size_bucket)
                is_candidate[
                    np.searchsorted(hashes.bounds, first_hits, "right") - 1
                ] = True
        return pa.array(is_candidate)

    def _probes(
        self, hashes: np.ndarray, size_bucket: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = mix64(hashes + np.uint64(size_bucket))
        masks = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in (0, 6, 12, 18))
        )
        return ((keys >> 32) * len(self._bits) >> 32).view(np.int64), masks


def _build_indexes(
    items: DataFrame, lighter: DataFrame, matching: MatchConfig
) -> list[BenchmarkIndex]:
    """Collect a benchmark chunk to the driver and build one index per shingle size."""
    chunk_weights = lighter.join(
        items.selectExpr("explode(shingles) AS shingle"), "shingle", "left_semi"
    )
    item_table = items.drop("shingles").toArrow()
    weights = chunk_weights.toArrow()
    return [
        BenchmarkIndex(
            item_table.filter(pc.field("shingle_words") == size),
            weights,
            size,
            matching,
        )
        for size in {
            matching.shingle_words,
            *item_table["shingle_words"].unique().to_pylist(),
        }
    ]


def _find_matches(
    documents: DataFrame,
    key_col: str,
    benchmark: DataFrame,
    matching: MatchConfig,
    portion_bytes: int,
) -> DataFrame:
    """Return matches keyed by ``key_col``, materializing each chunk's before loading the next."""
    items = materialize(
        benchmark.select(col("item_id").cast("long"), "text")
        .distinct()
        .withColumn("item", apply_text_udf(matching.describe, _ITEM_TYPE, "text"))
        .select("item_id", "text", "item.*")
        .where("words > 0")
    )
    item_count, total_bytes = items.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 1)"
    ).first()
    reduced_weights = materialize(_downweight_common_shingles(items, item_count))
    chunk_ids = range(math.ceil(total_bytes / portion_bytes))
    chunk_id = pmod(xxhash64("item_id", "text"), lit(len(chunk_ids)))
    chunk_loaders = [
        partial(_build_indexes, items.where(chunk_id == n), reduced_weights, matching)
        for n in chunk_ids
    ]
    if len(chunk_loaders) > 1:
        bloom_filter = ShingleBloomFilter(total_bytes)
        for index in (index for load in chunk_loaders for index in load()):
            bloom_filter.add(index)
        documents = materialize(
            documents.where(apply_text_udf(bloom_filter.passes, pa.bool_(), "text"))
        )

    def match_chunk(indexes: list[BenchmarkIndex]) -> DataFrame:
        matches = concat(
            *(
                apply_text_udf(index.matches, pa.list_(_MATCH_TYPE), "text")
                for index in indexes
            )
        )
        return materialize(
            documents.withColumn("found", matches).select(key_col, inline("found"))
        )

    return reduce(DataFrame.union, (match_chunk(load()) for load in chunk_loaders))


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` found in its text.

    Each row describes the best-matching window: its ``similarity``, the ``hamming`` distance between
    the fingerprints, and its word offset, ``first_word``. Ties go to the earliest window. Every item
    with at least one word is searched for; filter on ``item_words`` to skip short, common phrases.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    documents produce duplicate rows, while items are deduplicated. Null ids are preserved. If either
    input is empty, no rows are returned. Other columns are ignored.
    """
    return _find_matches(
        documents.select("doc_id", "text"), "doc_id", benchmark, matching, portion_bytes
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item, preserving all columns."""
    texts = documents.select(text_digest(), "text")
    matches = _find_matches(texts, "text_digest", benchmark, matching, portion_bytes)
    contaminated_digests = materialize(matches.select("text_digest").distinct())
    keyed_docs = documents.select(struct("*").alias("row"), text_digest())
    return join_lookup(
        keyed_docs, contaminated_digests, ["text_digest"], "left_anti"
    ).select("row.*")
