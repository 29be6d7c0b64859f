"""Test cross-entropy difference against brute-force leave-one-out n-gram models."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from footfall.llm.cross_entropy import (
    _ButterflyTopology,
    _OutgoingNgrams,
    cross_entropy_difference,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import collect_sorted_rows


def _brute_force_cross_entropy(
    rows: list[tuple], order: int, prior: float, max_vocab_size: float = math.inf
) -> list:
    doc_words = [(text or "").encode().split() for _, text, _ in rows]
    word_counts = Counter(
        w for words, row in zip(doc_words, rows, strict=True) if row[2] for w in words
    )
    word_counts = Counter(
        {
            w: n
            for w, n in word_counts.items()
            if sum(m >= n for m in word_counts.values()) <= max_vocab_size
        }
    )
    vocab_size = sum(count > 1 for count in word_counts.values()) + 2
    padding = ["end"] * max(order - 1, 1)
    padded = [
        [*padding, *(w if word_counts[w] > 1 else "?" for w in words), *padding]
        for words in doc_words
    ]
    ngram_counts = [
        Counter(
            tuple(tokens[end - n : end])
            for end in range(len(padding) + 1, len(tokens) + 1)
            for n in range(order + 1)
        )
        for tokens in padded
    ]

    def compute_loss(tokens: list, counts: Counter, scale: float) -> float:
        bits = 0.0
        ends = range(len(padding) + 1, len(tokens) - len(padding) + 2)
        for end in ends:
            probability = (scale * counts[(tokens[end - 1],)] + 1) / (
                scale * counts[()] + vocab_size
            )
            for ngram in (tuple(tokens[end - n : end]) for n in range(2, order + 1)):
                context_count = scale * counts[ngram[:-1]]
                probability = (scale * counts[ngram] + prior * probability) / (
                    context_count + prior
                )
            bits -= math.log2(probability)
        return bits / len(ends)

    results = []
    for held_out, (doc_id, _, _) in enumerate(rows):
        target = sum(
            (g for n, g in enumerate(ngram_counts) if n != held_out and rows[n][2]),
            Counter(),
        )
        background = sum(
            (g for n, g in enumerate(ngram_counts) if n != held_out), Counter()
        )
        target_loss = compute_loss(padded[held_out], target, 1)
        background_loss = compute_loss(
            padded[held_out], background, target[()] / background[()]
        )
        results.append(
            pytest.approx(
                (
                    doc_id,
                    len(doc_words[held_out]) + 1,
                    target_loss,
                    background_loss,
                    target_loss - background_loss,
                )
            )
        )
    return results


@pytest.mark.parametrize(
    ("order", "fan_out", "limit"),
    [(1, 512, None), (2, 512, None), (3, 3, None), (2, 2, 12)],
)
def test_losses_match_brute_force(spark, order, fan_out, limit):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randint(1, 60), "a b") for _ in range(30)] + [
        "aa " * 500,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, rng.choice([True, False, None])) for n, text in enumerate(texts)]
    rows = [(None, "aa ab", True), rows[0], *rows]
    corpus = documents(spark, rows, good=pa.bool_())
    scores_df = cross_entropy_difference(
        corpus, col("good"), order, 3.0, limit, 250, fan_out
    )
    assert (actual := collect_sorted_rows(scores_df)) == _brute_force_cross_entropy(
        rows, order, 3.0, limit or math.inf
    )
    assert (actual == _brute_force_cross_entropy(rows, order, 3.0)) == (limit is None)


@pytest.mark.parametrize("blocks", [1, 7, 64, 65, 300])
def test_node_fan_in_does_not_exceed_fan_out(blocks):
    topology = _ButterflyTopology.of(blocks, fan_out=8)
    ngrams = np.arange(1, 200)
    assert blocks <= topology.nodes < 2 * blocks
    for hop in range(topology.hops):
        outgoing = _OutgoingNgrams(ngrams, topology, hop)
        receivers_by_node = [
            outgoing.send(node, {})["receiver"].to_pylist()
            for node in range(topology.nodes)
        ]
        fan_in = Counter(
            receiver for receivers in receivers_by_node for receiver in receivers
        )
        assert fan_in.keys() == set(range(topology.nodes)) and max(fan_in.values()) <= 8


def test_unlabeled_in_domain_documents_score_lowest(spark):
    rng = random.Random(4)
    rows = [(n, generate_text(rng, 200, "a b" if n % 2 else "a c")) for n in range(200)]
    is_target = expr("doc_id % 2 = 1 AND doc_id < 100")
    scores = collect_sorted_rows(
        cross_entropy_difference(documents(spark, rows), is_target), "score", "doc_id"
    )
    assert [doc_id % 2 for _, doc_id in scores] == [1] * 100 + [0] * 100


def test_handles_empty_target_and_empty_corpus(spark):
    corpus = documents(spark, [(1, "a b"), (2, None)])
    assert collect_sorted_rows(
        cross_entropy_difference(corpus, lit(False)), "score"
    ) == [(0.0,), (0.0,)]
    assert cross_entropy_difference(documents(spark, []), lit(True)).isEmpty()
