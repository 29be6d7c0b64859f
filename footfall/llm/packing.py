"""Pack lexically related documents into training sequences with a sharded BM25 index.

1. Compute term statistics over all documents.
2. Sample one term per document by weighted MinHash, which favours rare terms and tends to pick the
   same term for similar documents. That term is the shard key. Frequent terms are salted.
3. Build an inverted index per shard. Start each window with a seed document and fill it with the
   seed's top unused BM25 neighbours. The document that overflows is split and seeds the next window.

Every sequence is therefore full, except for the last one in each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from footfall.llm.batches import (
    map_batches,
    apply_text_udf,
    iter_chunk_bounds,
    pieces,
    release_memory,
)
from footfall.llm.tokens import Encoder
from footfall.llm.words import tokenize_alphanumeric

SHARD_BYTES = 8 * 2**20
_SHARDS_PER_TASK = 4
_LANES_PER_SHARD = 32
_DOCUMENT_BYTES = 64
_TERM_BITS = 20
_DENSE_THRESHOLD = 1 / 16
_BATCH_TOKENS = 2**18

# Standard BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75

_ROUTE_TYPE = pa.struct({"term": pa.int64(), "volume": pa.float64()})
_TERM_STATS_SCHEMA = "term int, documents bigint, bytes bigint"
_SEGMENTS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, relevance double, ids binary"
)


@dataclass(frozen=True)
class TermStatistics:
    """The BM25 IDF of each hashed term, and the total bytes of the documents containing it."""

    idf: np.ndarray
    volume: np.ndarray
    is_shared: np.ndarray
    mean_words: float
    total_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> TermStatistics:
        """Compute term statistics over all texts. The result has a fixed size."""
        totals = (
            map_batches(documents.select("text"), _count_terms, _TERM_STATS_SCHEMA)
            .repartition("term")
            .groupBy("term")
            .agg(
                expr("float(sum(documents)) AS documents"),
                expr("float(sum(bytes)) AS bytes"),
            )
            .filter(f"documents > 1 OR term >= {2**_TERM_BITS}")
            .toArrow()
        )
        doc_freq, doc_bytes = np.ones((2, 2**_TERM_BITS + 2))
        doc_freq[totals["term"]], doc_bytes[totals["term"]] = (
            totals["documents"],
            totals["bytes"],
        )
        (num_docs, num_words), total_bytes = doc_freq[-2:], doc_bytes[-2]
        doc_freq = doc_freq[:-2]
        doc_bytes = doc_bytes[:-2]
        idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).astype(
            np.float32
        )
        mean_words = max(num_words, 1) / max(num_docs, 1)
        return cls(
            idf,
            doc_bytes.astype(np.float32),
            doc_freq > 1,
            mean_words,
            int(total_bytes),
        )

    def routes(self, texts: pa.Array) -> pa.StructArray:
        """Sample a routing term for each text by weighted MinHash.

        Texts with no shared term may be routed to any shard.
        """
        terms = _terms(texts)
        uniform = (mix64(terms.values.astype(np.uint64)) >> 40).astype(
            np.float32
        ) / 2**24
        weighted_hashes = np.abs(np.log1p(-uniform) / self.idf[terms.values] ** 2)
        sort_keys = weighted_hashes.view(np.int32).astype(np.int64) << 32 | terms.values
        sentinel = np.iinfo(np.int64).max
        sort_keys[~self.is_shared[terms.values]] = sentinel
        min_keys = terms.reduce(np.minimum, sort_keys, empty=sentinel)
        sampled_terms = min_keys & (2**_TERM_BITS - 1)
        doc_bytes = np.where(
            min_keys == sentinel, self.total_bytes, self.volume[sampled_terms]
        )
        return pa.StructArray.from_arrays(
            [pa.array(sampled_terms), pa.array(doc_bytes)], _ROUTE_TYPE.names
        )


def _terms(texts: pa.Array) -> RaggedArray:
    hashes = tokenize_alphanumeric(texts).hashes()
    return RaggedArray(
        (hashes.values >> (64 - _TERM_BITS)).astype(np.int32), hashes.bounds
    )


def _sizes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _DOCUMENT_BYTES
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate document frequency and document bytes per term for one partition.

    Two extra entries hold the partition's document and word totals.
    """
    doc_freq, doc_bytes = np.zeros((2, 2**_TERM_BITS + 2), dtype=np.int64)
    for chunk in pieces(batches):
        (terms, term_freq), sizes = _terms(chunk["text"]).tally(), _sizes(chunk["text"])
        np.add.at(doc_freq, terms.values, 1)
        np.add.at(doc_bytes, terms.values, np.repeat(sizes, terms.sizes))
        doc_freq[-2:] += len(chunk), term_freq.sum()
        doc_bytes[-2] += sizes.sum()
    seen = np.flatnonzero(doc_freq).astype(np.int32)
    yield pa.record_batch(
        {"term": seen, "documents": doc_freq[seen], "bytes": doc_bytes[seen]}
    )


class ShardIndex:
    """An inverted index over the documents of one shard, weighted by corpus-wide statistics.

    Postings for frequent terms are stored as dense rows, which are much faster to sum.
    """

    def __init__(self, texts: pa.Array, statistics: TermStatistics) -> None:
        self._terms, weights = _compute_bm25_weights(texts, statistics)
        terms, num_docs = self._terms.values, len(texts)
        doc_indices = np.repeat(np.arange(num_docs, dtype=np.int32), self._terms.sizes)
        doc_freq = np.bincount(terms)
        is_dense = doc_freq > max(_DENSE_THRESHOLD * num_docs, 1)
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1).astype(
            np.int32
        )
        self._dense = np.zeros((is_dense.sum(), num_docs), dtype=np.float32)
        in_dense = is_dense[terms]
        self._dense[self._dense_rows[terms[in_dense]], doc_indices[in_dense]] = weights[
            in_dense
        ]

        postings = np.flatnonzero(~in_dense)
        postings |= terms[postings].astype(np.int64) << 32
        postings.sort()
        postings &= 2**32 - 1
        self._posted_documents = doc_indices[postings]
        self._posted_weights = weights[postings]
        self._postings = doc_freq * ~is_dense
        self._first_posting = sizes_to_offsets(self._postings)

    def scores(self, seed: int) -> np.ndarray:
        """Score all documents, using the seed document's distinct terms as the query."""
        terms = self._terms[seed]
        rows = self._dense_rows[terms]
        postings = concat_ranges(self._first_posting[terms], self._postings[terms])
        return self._dense.take(rows[rows >= 0], axis=0).sum(axis=0) + np.bincount(
            self._posted_documents[postings],
            self._posted_weights[postings],
            len(self._terms),
        )


def _compute_bm25_weights(
    texts: pa.Array, statistics: TermStatistics
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct terms, reindexed from 0, and their BM25 weights in that text."""
    term_chunks, weights = [], []
    for start, end in iter_chunk_bounds(texts):
        terms, term_freq = _terms(texts[start:end]).tally()
        length_ratios = terms.reduce(np.add, term_freq) / statistics.mean_words
        saturation = (
            term_freq
            * (_K1 + 1)
            / (term_freq + _K1 * (1 - _B + _B * length_ratios)[terms.owners])
        )
        term_chunks.append(terms)
        weights.append((statistics.idf[terms.values] * saturation).astype(np.float32))
    terms = RaggedArray.concatenate(term_chunks)
    is_used = np.zeros(2**_TERM_BITS, dtype=bool)
    is_used[terms.values] = True
    local_ids = np.cumsum(is_used, dtype=np.int32) - 1
    return RaggedArray(local_ids[terms.values], terms.bounds), np.concatenate(weights)


def retrieval_order(
    index: ShardIndex, lengths: list[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices in packing order, and their BM25 scores.

    Ties go to the earlier document, so a seed without neighbours is followed by the first unused one.
    """
    order = [0]
    relevance = [0.0]
    tokens_in_window = lengths[0]
    penalty = np.zeros(len(lengths))
    penalty[0] = np.inf
    while len(order) < len(lengths):
        scores = index.scores(order[-1]) - penalty
        tokens_in_window %= window
        while tokens_in_window < window and len(order) < len(lengths):
            best = int(scores.argmax())
            order.append(best)
            relevance.append(scores[best])
            scores[best], penalty[best] = -np.inf, np.inf
            tokens_in_window += lengths[best]
    return np.array(order), np.array(relevance)


def pack_by_retrieval(
    documents: DataFrame,
    encoder: Encoder,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack related documents into sequences of ``window`` tokens, returning one row per segment.

    A segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    little-endian 32-bit ``ids``. It is placed at ``offset`` in ``sequence_id``. ``relevance`` is the
    document's BM25 score for a query of all its seed's terms, run against a shard of about
    ``shard_bytes`` of text. Duplicates are ordered by ``doc_id``; a fixed hash breaks other ties.

    Every token is in exactly one segment, so a very long text spans many sequences. A null or empty
    text is encoded as just the end token. Every row is packed, including duplicates and rows with
    a null ``doc_id``. Empty input returns no rows, and other columns are ignored.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    statistics = TermStatistics.of(texts)
    num_shards = max(math.ceil(statistics.total_bytes / shard_bytes), 1)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_shards, max(parallelism, math.ceil(num_shards / _SHARDS_PER_TASK))
    )
    salt = f"pmod(xxhash64(doc_id, text), ceil({_LANES_PER_SHARD} * route.volume / {shard_bytes}))"
    pack = partial(
        _pack_shards,
        statistics=statistics,
        encoder=encoder,
        window=window,
        shard_bytes=shard_bytes,
    )
    by_topic = (
        texts.withColumn(
            "route", apply_text_udf(statistics.routes, _ROUTE_TYPE, "text")
        )
        .selectExpr("doc_id", "text", f"xxhash64(route.term, {salt}) AS topic")
        .repartition(num_partitions, "topic")
        .sortWithinPartitions("topic", "doc_id", "text")
    )
    return map_batches(by_topic, pack, _SEGMENTS_SCHEMA)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition, already sorted by topic, into shards of about ``shard_bytes``."""
    buffer, current_shard, bytes_read = [], 0, 0
    for batch in batches:
        byte_offsets = bytes_read + sizes_to_offsets(_sizes(batch["text"]))
        shard_ids = byte_offsets[:-1] // shard_bytes
        bytes_read = byte_offsets[-1]
        for start, end in pairwise([*run_starts(shard_ids).tolist(), len(batch)]):
            if shard_ids[start] != current_shard:
                buffer = [pa.concat_batches(buffer)]
                current_shard = shard_ids[start]
                yield buffer.pop()
            buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    statistics: TermStatistics,
    encoder: Encoder,
    window: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encode = encoder.start()
    next_sequence_id = TaskContext.get().partitionId() << 32
    for shard in _iter_shards(batches, shard_bytes):
        for segments in _pack_shard(
            shard, statistics, encode, window, next_sequence_id
        ):
            next_sequence_id = segments["sequence_id"][-1].as_py() + 1
            yield segments
        release_memory()


def _pack_shard(
    shard: pa.RecordBatch,
    statistics: TermStatistics,
    encode: Callable[[pa.Array], RaggedArray],
    window: int,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    """Order a shard's documents and split their tokens into segments, one batch at a time."""
    tokens = encode(shard["text"])
    release_memory()
    order, relevance = retrieval_order(
        ShardIndex(shard["text"], statistics), tokens.sizes.tolist(), window
    )
    doc_offsets = sizes_to_offsets(tokens.sizes[order])
    all_bounds = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
    for low, high in pairwise(
        [*run_starts(doc_offsets[:-1] // _BATCH_TOKENS).tolist(), len(order)]
    ):
        token_ids = np.concatenate(
            [tokens[i] for i in order[low:high].tolist()], dtype="<u4"
        )
        bounds = all_bounds[
            (all_bounds >= doc_offsets[low]) & (all_bounds <= doc_offsets[high])
        ]
        starts = bounds[:-1]
        doc_positions = np.searchsorted(doc_offsets, starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer(4 * (bounds - bounds[0]).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(order[doc_positions]),
                "start": starts - doc_offsets[doc_positions],
                "length": np.diff(bounds),
                "doc_tokens": np.diff(doc_offsets)[doc_positions],
                "sequence_id": first_sequence_id + starts // window,
                "offset": starts % window,
                "relevance": relevance[doc_positions],
                "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Aggregate segments into one row per sequence, with ``doc_ids``, ``length`` and ``ids``."""
    return (
        segments.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS length"),
            expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
