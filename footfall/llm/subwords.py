"""A fastText-style classifier with hashed word and subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its words, word bigrams and character n-grams. A
linear layer and a softmax map that mean to class probabilities. The embeddings and the linear layer
are trained jointly with stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from footfall.llm.batches import iter_chunk_bounds
from footfall.llm.words import to_code_points, tokenize_whitespace


class FeatureBag(NamedTuple):
    """The distinct hash buckets of one text's features and their relative frequencies."""

    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes text features into ``2 ** bits`` buckets.

    Case and punctuation are preserved because they are strong quality signals. Character n-grams
    range in length from ``shortest`` to ``longest`` and include spaces to mark word boundaries.
    """

    bits: int = 18
    shortest: int = 2
    longest: int = 4

    def features(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield per-text bucket ids for words, word bigrams and each character n-gram size."""
        words = tokenize_whitespace(texts).hashes()
        yield self._buckets(words.values, words, 1)
        # Bigrams hash the difference of their word hashes, so all repeated-word bigrams share
        # one embedding.
        yield self._buckets(mix64(np.diff(words.values) + GOLDEN_GAMMA), words, 2)
        chars = to_code_points(texts)
        rolling_hashes = np.ones(len(chars.values) + 1, dtype=np.uint64)
        for ngram_size in range(1, self.longest + 1):
            rolling_hashes = (
                rolling_hashes[:-1] + chars.values[ngram_size - 1 :]
            ) * GOLDEN_GAMMA
            if ngram_size >= self.shortest:
                yield self._buckets(rolling_hashes, chars, ngram_size)

    def bags(self, texts: pa.Array) -> Iterator[FeatureBag]:
        """Yield one bag of features per text."""
        for start, end in iter_chunk_bounds(texts):
            feature_groups = list(self.features(texts[start:end]))
            for row in range(end - start):
                features = np.concatenate(
                    [group[row] for group in feature_groups], dtype=np.int32
                )
                buckets, counts = np.unique(features, return_counts=True)
                yield FeatureBag(buckets, (counts / len(features)).astype(np.float32))

    def means(self, texts: pa.Array, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features."""
        sums, counts = np.zeros((2, len(texts)))
        for group in self.features(texts):
            sums += group.reduce(np.add, bucket_values[group.values].astype(np.float64))
            counts += group.sizes
        return sums / np.maximum(counts, 1)

    def _buckets(
        self, hashes: np.ndarray, tokens: RaggedArray, ngram_size: int
    ) -> RaggedArray:
        """Map n-gram hashes to buckets, dropping n-grams that cross a text boundary."""
        counts = np.maximum(tokens.sizes - ngram_size + 1, 0)
        is_valid = np.ones(len(tokens.values), dtype=bool)
        is_valid[concat_ranges(tokens.bounds[:-1] + counts, tokens.sizes - counts)] = (
            False
        )
        buckets = hashes[is_valid[: len(hashes)]] >> (64 - self.bits)
        return RaggedArray(buckets.view(np.int64), sizes_to_offsets(counts))


@dataclass(frozen=True)
class Network:
    """An embedding per bucket and an output layer that maps a mean embedding to class logits."""

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, bits: int, dim: int, num_classes: int = 2) -> Network:
        """Create a network with zero embeddings, so unseen features contribute nothing."""
        output = np.random.default_rng(0).normal(size=(dim, num_classes)) / np.sqrt(dim)
        return cls(
            np.zeros((2**bits, dim), dtype=np.float32), output.astype(np.float32)
        )

    def descend(
        self, steps: Iterable[tuple[FeatureBag, int, float]], output_pace: float
    ) -> None:
        """Run one in-place SGD step on the cross-entropy loss per (bag, label, learning rate).

        Mean pooling gives each embedding only a small fraction of the gradient. The output layer
        receives the full gradient, so its learning rate is scaled by ``output_pace``.
        """
        for (buckets, frequencies), label, learning_rate in steps:
            embeddings = self.vectors.take(buckets, axis=0)
            mean = frequencies @ embeddings
            error = softmax(mean @ self.output)
            error[label] -= 1
            embeddings -= np.outer(frequencies, learning_rate * (self.output @ error))
            self.vectors[buckets] = embeddings
            self.output[:] -= np.outer(mean, learning_rate * output_pace * error)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, with classes along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
