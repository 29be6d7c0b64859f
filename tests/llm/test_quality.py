"""Tests for the subword network against its definition and the classifier on held-out text.

The low-quality texts are synthetic test data.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.quality import QualityModel, TrainingConfig, fit_quality
from footfall.llm.samples import draw_sample
from footfall.llm.subwords import Network, SubwordHasher, softmax
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.rows import collect_sorted_rows

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(8)),
]
FAST_TRAINING = TrainingConfig(epoch_steps=2000)


def _random_network(bits: int) -> Network:
    rng = np.random.default_rng(1)
    return Network(rng.normal(size=(2**bits, 3)), rng.normal(size=(3, 2)))


def _score_texts(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_bags_contain_words_bigrams_and_char_ngrams_per_text():
    texts = ["so so it is is", "Größe 漢字🙂\nab", *EDGE_CASE_TEXTS]
    for text, bag in zip(
        texts, SubwordHasher(bits=30).bags(pa.array(texts)), strict=True
    ):
        words, padded = (text or "").encode().split(), f" {text or ''} "
        features = Counter(
            [*words, *((a, b) if a != b else "twice" for a, b in pairwise(words))]
        )
        features.update(
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        )
        frequencies = sorted(count / features.total() for count in features.values())
        assert sorted(bag.shares) == pytest.approx(frequencies)


def test_scores_match_softmax_of_mean_embedding():
    hasher = SubwordHasher(bits=8)
    network = _random_network(8)
    bias = np.array([0.3, -0.2])
    texts = pa.array([generate_text(random.Random(1), 50), *EDGE_CASE_TEXTS])
    mean_embeddings = [
        bag.shares @ network.vectors[bag.buckets] for bag in hasher.bags(texts)
    ]
    model = QualityModel(hasher, (network.vectors @ network.output).T, bias)
    expected = [
        softmax(embedding @ network.output + bias)[1] for embedding in mean_embeddings
    ]
    assert model.chances(texts).to_pylist() == pytest.approx(expected)


def test_sgd_step_matches_numerical_gradient():
    (bag,) = SubwordHasher(bits=4).bags(pa.array(["tea for two"]))
    initial = _random_network(4)
    updated = _random_network(4)
    updated.descend([(bag, 1, 1.0)], output_pace=1.0)

    def loss(network: Network) -> float:
        return -np.log(
            softmax(bag.shares @ network.vectors[bag.buckets] @ network.output)[1]
        )

    for name, weights in vars(initial).items():
        for index in np.ndindex(weights.shape):
            perturbed = _random_network(4)
            getattr(perturbed, name)[index] += 1e-6
            step = weights[index] - getattr(updated, name)[index]
            assert step == pytest.approx(
                (loss(perturbed) - loss(initial)) / 1e-6, abs=1e-5
            )


def test_classifies_held_out_texts_regardless_of_partitioning(spark):
    rng = random.Random(2)

    def make_examples(count: int) -> tuple[list[str], list[str]]:
        clean = [generate_text(rng, rng.randint(10, 80)) for _ in range(4 * count)]
        return clean, [
            corrupt(generate_text(rng, rng.randint(10, 80)))
            for corrupt in TEXT_CORRUPTIONS * (count // 2)
        ]

    clean, corrupted = make_examples(50)
    rows = [(n, text, int(text in clean)) for n, text in enumerate(clean + corrupted)]
    rows += [rows[0], (None, None, 0), (1, "", 1), (2, corrupted[0], None)]
    labelled_df = documents(spark, rows, quality=pa.int32())
    model = fit_quality(labelled_df, training=FAST_TRAINING)
    assert np.array_equal(
        fit_quality(labelled_df.repartition(5), training=FAST_TRAINING).logits,
        model.logits,
    )

    clean, corrupted = make_examples(20)
    long_text = generate_text(rng, 30_000)
    assert min(_score_texts(spark, model, [*clean, long_text])) > 0.5
    assert (
        max(
            _score_texts(
                spark, model, [*corrupted, f"{long_text[:20_000]} {long_text.upper()}"]
            )
        )
        < 0.5
    )
    edge_scores = _score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert (
        edge_scores[0] == edge_scores[1]
        and edge_scores[: len(EDGE_CASE_TEXTS)] * 2 == edge_scores
    )
    assert 0 <= min(edge_scores) <= max(edge_scores) <= 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None], 0.5), ([0], 0), ([1, 1], 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    rows = [(1, "tea", label) for label in labels]
    model = fit_quality(documents(spark, rows, quality=pa.int32()))
    assert _score_texts(spark, model, ["tea", None]) == [score, score]


def test_sample_is_capped_and_weighted_per_class(spark):
    rows = [(n, f"text {n}") for n in range(300)] + [
        (0, f"more {n}") for n in range(50)
    ]
    label_rows = [(n, int(n >= 10)) for n in range(400)] + [(None, 0), (20, None)]
    labels_df = table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, label_rows)
    sample = draw_sample(documents(spark, rows), "quality", 29, labels_df)
    assert sample.sizes == {False: 29, True: 29}
    assert sample.weight(True) == 10
