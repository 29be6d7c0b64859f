"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target model is trained on the documents flagged as target, and the background model on the full
corpus. Both share the same vocabulary, order and smoothing, and background counts are scaled to the
target size. Scoring is leave-one-out: a document's own counts are subtracted from both models.

The n-gram counts grow with the corpus and are never collected in one place. Each block of documents
sends its pre-aggregated n-gram counts to the shards that own them and receives the corpus totals.
Counts are routed through a butterfly network: each hop resolves one digit of the shard id and merges
the partial counts. This limits each node to ``fan_out`` senders regardless of n-gram skew, and the
number of shuffled rows is proportional to the number of blocks times the (small) number of hops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from footfall.llm.arrays import RaggedArray, sizes_to_offsets, run_starts, mix64
from footfall.llm.batches import apply_text_udf, pieces
from footfall.llm.words import tokenize_whitespace
from footfall.runtime import materialize

BLOCK_TOKENS = 500_000
FAN_OUT = 512
# Small enough for the vocabulary to fit in each task's memory, and three word ids in one int64.
VOCABULARY_WORDS = 2_000_000

_MODELS = ("background", "target")
_BOUNDARY, _UNKNOWN = 1, 2
_COUNTING_BYTES = 2**22

# Lists are packed as varints. Sorted n-gram keys are delta-encoded in the gaps column.
_TOTALS_SCHEMA = "sender bigint, receiver bigint, background binary, target binary"
_COUNTS_SCHEMA = f"{_TOTALS_SCHEMA}, gaps binary"
_WORD_COUNTS_SCHEMA = "word bigint, target bigint, total bigint"
_LOSSES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def cross_entropy_difference(
    documents: DataFrame,
    is_target: Column,
    order: int = 2,
    prior: float = 200.0,
    max_vocab_size: int | None = VOCABULARY_WORDS,
    tokens_per_block: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute each row's mean loss in bits per token under both models, and its ``score``.

    The score is ``target_loss`` minus ``background_loss``; lower means more similar to the target.
    ``n_tokens`` counts the unnormalized, whitespace-separated words plus an end-of-text token.
    Unigrams use add-one smoothing, and each higher order is smoothed with ``prior`` pseudo-counts
    from the next lower order.

    The vocabulary contains the words that occur at least twice in the target; all others map to one
    unknown token. It is capped at the ``max_vocab_size`` most frequent words, and a tie that spans
    the cutoff is dropped entirely. With ``None`` there is no cap, and it must fit in memory.

    A null or empty text has only the end-of-text token. Every row is counted and returned, including
    duplicates and rows with a null ``doc_id``. A null ``is_target`` is treated as false; without
    target rows all scores are 0. Long texts are not truncated. Empty input returns no rows, and
    other columns are ignored.
    """
    if order not in (1, 2, 3):
        raise ValueError("The order must be 1, 2 or 3.")
    texts = documents.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_target, lit(False)).alias("is_target"),
    )
    padding = max(order - 1, 1)
    word_counts = materialize(
        texts.mapInArrow(
            lambda batches: _count_words(batches, padding), _WORD_COUNTS_SCHEMA
        )
        .groupBy("word")
        .agg(expr("sum(target) AS target"), expr("sum(total) AS total"))
        .where("word IS NULL OR target > 1")
    )
    _, target_tokens, total_tokens = word_counts.where("word IS NULL").first() or (
        None,
        0,
        0,
    )
    vocabulary = _vocabulary(word_counts.where("word IS NOT NULL"), max_vocab_size)

    def encode(batch: pa.Array) -> pa.ListArray:
        words = tokenize_whitespace(batch).hashes()
        return RaggedArray(
            vocabulary.get_indexer(words.values) + _UNKNOWN + 1, words.bounds
        ).to_arrow()

    network = _ButterflyTopology.of(
        max(math.ceil(total_tokens / tokens_per_block), 1), fan_out
    )
    num_symbols = len(vocabulary) + _UNKNOWN
    if (num_symbols + 1) ** order >= 2**63:
        raise ValueError(f"{len(vocabulary)} words are too many for this order.")
    params = _ModelParams(
        order, padding, prior, num_symbols, target_tokens, total_tokens, network
    )
    blocks = texts.select(
        pmod(xxhash64("doc_id", "text"), lit(network.nodes)).alias("block"),
        "doc_id",
        "is_target",
        apply_text_udf(encode, pa.list_(pa.int32()), "text").alias("ids"),
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: params.count(rows), _COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(network.totals(partial_counts).groupBy("sender"))
        .applyInArrow(
            lambda rows, responses: params.losses(rows, responses), _LOSSES_SCHEMA
        )
        .withColumn("score", expr("target_loss - background_loss"))
    )


def _vocabulary(word_counts: DataFrame, max_size: int | None) -> pd.Index:
    """Collect the most frequent words to the driver.

    The frequency histogram is safe to collect: n tokens have at most sqrt(2n) distinct counts.
    """
    min_count, vocab_size = 0, 0
    for count, num_words in sorted(
        word_counts.groupBy("target").count().collect(), reverse=True
    ):
        vocab_size += num_words
        if max_size is not None and vocab_size > max_size:
            min_count = count + 1
            break
    vocab_table = word_counts.where(col("target") >= min_count).select("word").toArrow()
    return pd.Index(np.sort(vocab_table["word"].to_numpy()).view(np.uint64))


def _count_words(
    batches: Iterator[pa.RecordBatch], padding: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial target word counts. Null-word rows hold the target and overall token counts."""
    for batch in pieces(batches, _COUNTING_BYTES):
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        target_words = tokenize_whitespace(batch["text"].filter(is_target)).hashes()
        other_words = tokenize_whitespace(batch["text"].filter(~is_target))
        hashes, counts = np.unique(
            target_words.values.view(np.int64), return_counts=True
        )
        yield pa.record_batch(
            {"word": hashes, "target": counts, "total": np.zeros_like(counts)}
        )
        yield pa.record_batch(
            {
                "word": pa.nulls(1, pa.int64()),
                "target": [len(target_words.values) + padding * len(target_words)],
                "total": [
                    len(target_words.values)
                    + len(other_words.starts)
                    + padding * len(batch)
                ],
            }
        )


@dataclass(frozen=True)
class _ButterflyTopology:
    """A butterfly network whose node ids have ``hops`` digits in base ``radix``."""

    radix: int
    hops: int

    @classmethod
    def of(cls, min_nodes: int, fan_out: int) -> _ButterflyTopology:
        """Return the network with the fewest hops that has at least ``min_nodes`` nodes."""
        hops = next(hops for hops in range(1, 64) if fan_out**hops >= min_nodes)
        return cls(
            next(radix for radix in range(1, fan_out + 1) if radix**hops >= min_nodes),
            hops,
        )

    @property
    def nodes(self) -> int:
        """The number of nodes."""
        return self.radix**self.hops

    def totals(self, partial_counts: DataFrame, hop: int = 1) -> DataFrame:
        """Return the corpus totals for each list of partial n-gram counts arriving at ``hop``."""
        by_receiver = partial_counts.groupBy("receiver")
        if hop == self.hops:
            return by_receiver.applyInArrow(
                lambda requests: _ButterflyNode(requests, self, hop).answer(),
                _TOTALS_SCHEMA,
            )
        forwarded = by_receiver.applyInArrow(
            lambda requests: _ButterflyNode(requests, self, hop).pass_on(),
            _COUNTS_SCHEMA,
        )
        return by_receiver.cogroup(
            self.totals(forwarded, hop + 1).groupBy("sender")
        ).applyInArrow(
            lambda requests, responses: _ButterflyNode(requests, self, hop).answer(
                responses
            ),
            _TOTALS_SCHEMA,
        )


class _OutgoingNgrams:
    """Deduplicated n-grams, sorted by destination node and then by key.

    ``places`` maps each input n-gram to its index in ``grams``.
    """

    def __init__(
        self, ngrams: np.ndarray, network: _ButterflyTopology, hop: int
    ) -> None:
        self._radix = network.radix
        self._unit = network.radix**hop
        codes, uniques = pd.factorize(ngrams, sort=True)
        digits = (mix64(uniques.view(np.uint64)) // self._unit % self._radix).view(
            np.int64
        )
        sort_order = np.sort(digits << 32 | np.arange(len(uniques))) & (2**32 - 1)
        inverse = np.empty_like(sort_order)
        inverse[sort_order] = np.arange(len(uniques))
        self.grams = uniques[sort_order]
        self.places = inverse[codes]
        self._digits = digits[sort_order]

    def send(self, sender: int, counts: dict[str, np.ndarray]) -> pa.Table:
        """Encode the n-grams and each model's counts as one request row per destination node.

        A destination id can differ from ``sender`` only in the digit that this hop resolves.
        """
        starts = run_starts(self._digits)
        offsets = np.append(starts, len(self.grams))
        deltas = np.diff(self.grams, prepend=0)
        deltas[starts] = self.grams[starts]
        digit_diffs = self._digits[starts] - sender // self._unit % self._radix
        packed = {
            name: RaggedArray(values, offsets).to_varints()
            for name, values in {**counts, "gaps": deltas}.items()
        }
        senders = np.full(len(starts), sender)
        return pa.table(
            {
                "sender": senders,
                "receiver": senders + digit_diffs * self._unit,
                **packed,
            }
        )


class _ButterflyNode:
    """Aggregates the partial n-gram counts that one node receives at a given hop."""

    def __init__(
        self, requests: pa.Table, network: _ButterflyTopology, hop: int
    ) -> None:
        deltas = RaggedArray.from_varints(requests["gaps"])
        prefix_sums = sizes_to_offsets(deltas.values)
        ngrams = prefix_sums[1:] - np.repeat(
            prefix_sums[deltas.bounds[:-1]], deltas.sizes
        )
        self._lists = requests
        self._bounds = deltas.bounds
        self._outbox = (
            _OutgoingNgrams(ngrams, network, hop) if hop < network.hops else None
        )
        self._places = self._outbox.places if self._outbox else pd.factorize(ngrams)[0]

    def pass_on(self) -> pa.Table:
        """Forward the aggregated counts to the next hop."""
        return self._outbox.send(self._lists["receiver"][0].as_py(), self._sums())

    def answer(self, responses: pa.Table | None = None) -> pa.Table:
        """Return each request's totals, from ``responses`` or, at the last hop, the local sums."""
        table = self._lists.select(["sender", "receiver"])
        for model, totals in (
            self._sums() if responses is None else _unpack_totals(responses)
        ).items():
            request_totals = RaggedArray(totals[self._places], self._bounds)
            table = table.append_column(model, request_totals.to_varints())
        return table

    def _sums(self) -> dict[str, np.ndarray]:
        counts = {
            model: RaggedArray.from_varints(self._lists[model]).values
            for model in _MODELS
        }
        return {
            model: np.bincount(self._places, n).astype(np.int64)
            for model, n in counts.items()
        }


def _unpack_totals(responses: pa.Table) -> dict[str, np.ndarray]:
    """Decode each model's totals in the order of the ``_OutgoingNgrams`` that requested them."""
    sorted_responses = responses.sort_by("receiver")
    return {
        model: RaggedArray.from_varints(sorted_responses[model]).values
        for model in _MODELS
    }


class _NgramBlock:
    """The n-grams of every order ending at each token in a block of documents."""

    def __init__(self, rows: pa.Table, params: _ModelParams) -> None:
        words = RaggedArray.from_arrow(rows["ids"])
        token_ids = np.insert(
            words.values, np.repeat(words.bounds[1:], params.padding), _BOUNDARY
        )
        self.tokens = RaggedArray(
            token_ids.astype(np.int64), sizes_to_offsets(words.sizes + params.padding)
        )
        self.marked = np.repeat(rows["is_target"].to_numpy(), self.tokens.sizes)
        # Wrap around: a document's trailing boundary tokens are also the context of its first word.
        self.previous = np.arange(len(token_ids)) - 1
        self.previous[self.tokens.bounds[:-1]] = self.tokens.bounds[1:] - 1

        ngram_keys = [self.tokens.values]
        while len(ngram_keys) < params.order:
            ngram_keys.append(
                ngram_keys[-1][self.previous] * (params.symbols + 1) + token_ids
            )
        self.outbox = _OutgoingNgrams(np.concatenate(ngram_keys), params.network, hop=0)
        self.size, self.codes = len(self.outbox.grams), self.outbox.places.reshape(
            params.order, -1
        )


@dataclass(frozen=True)
class _ModelParams:
    """Parameters shared by the target and background models, and their training token counts."""

    order: int
    padding: int
    prior: float
    symbols: int
    target_tokens: int
    tokens: int
    network: _ButterflyTopology

    def count(self, rows: pa.Table) -> pa.Table:
        """Count a block's n-grams and route the partial counts toward their shards."""
        block = _NgramBlock(rows, self)
        codes = {"background": block.codes, "target": block.codes[:, block.marked]}
        counts = {
            model: np.bincount(c.ravel(), minlength=block.size)
            for model, c in codes.items()
        }
        return block.outbox.send(rows["block"][0].as_py(), counts)

    def losses(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each document's leave-one-out losses from the totals returned by the shards."""
        block = _NgramBlock(rows, self)
        totals = _unpack_totals(responses)
        tokens = block.tokens
        doc_idx = block.tokens.owners
        pair_codes, _ = pd.factorize((doc_idx * block.size + block.codes).ravel())
        in_doc_counts = np.vstack(
            [
                tokens.sizes[doc_idx],
                np.bincount(pair_codes)[pair_codes].reshape(self.order, -1),
            ]
        )

        def get_model_counts(model: str, num_tokens: int) -> np.ndarray:
            return np.vstack(
                [np.full(len(doc_idx), num_tokens), totals[model][block.codes]]
            )

        target = (
            get_model_counts("target", self.target_tokens)
            - in_doc_counts * block.marked
        )
        background = get_model_counts("background", self.tokens) - in_doc_counts
        background = background * (target[0] / np.maximum(background[0], 1))
        num_scored = tokens.sizes - self.padding + 1
        is_scored = np.arange(len(doc_idx)) < (tokens.bounds[:-1] + num_scored)[doc_idx]
        mean_losses = {
            name: tokens.reduce(np.add, self._bits(counts, block.previous) * is_scored)
            / num_scored
            for name, counts in (
                ("target_loss", target),
                ("background_loss", background),
            )
        }
        return pa.table(
            {"doc_id": rows["doc_id"], "n_tokens": num_scored, **mean_losses}
        )

    def _bits(self, counts: np.ndarray, prev_idx: np.ndarray) -> np.ndarray:
        """Return each token's loss in bits. ``counts[n]`` counts the n-gram ending at each token."""
        probs = (counts[1] + 1) / (counts[0] + self.symbols)
        for n in range(2, self.order + 1):
            probs = (counts[n] + self.prior * probs) / (
                counts[n - 1][prev_idx] + self.prior
            )
        return -np.log2(probs)
