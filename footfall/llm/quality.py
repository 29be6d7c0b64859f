"""Score document quality with supervised subword embeddings.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each epoch, a few tasks
run stochastic gradient descent on their partitions of the sample, and the weights are averaged.
Partitioning and row order depend only on the data, so training is reproducible on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_valid_utf8

from footfall.llm.arrays import RaggedArray
from footfall.llm.batches import map_batches, apply_text_udf
from footfall.llm.samples import Sample, draw_sample
from footfall.llm.subwords import FeatureBag, Network, SubwordHasher, softmax

_WEIGHTS_SCHEMA = "vectors binary, output binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The sample holds up to ``sample_texts`` untruncated texts per label. Each of the ``epochs`` makes
    one pass over it, or as many as needed to reach ``epoch_steps`` steps, across ``shards`` tasks.
    The learning rate decays linearly from ``rate`` to zero.
    """

    sample_texts: int = 4000
    epochs: int = 3
    epoch_steps: int = 6000
    shards: int = 4
    dimensions: int = 8
    rate: float = 100.0
    output_pace: float = 0.001
    subwords: SubwordHasher = SubwordHasher()


@dataclass(frozen=True)
class QualityModel:
    """Logits per hash bucket (embeddings multiplied by the output layer) and a bias per class."""

    subwords: SubwordHasher
    logits: np.ndarray
    bias: np.ndarray

    def chances(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        # Softmax depends only on logit differences, so one mean covers both classes.
        margin = self.subwords.means(texts, self.logits[1] - self.logits[0])
        return pa.array(
            softmax(np.stack([np.zeros_like(margin), margin]) + self.bias[:, None])[1]
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability that a text is high quality, without a shuffle.

        Texts are never truncated, and identical texts get identical scores. A null text is scored
        as an empty string, for which the model has almost no signal.
        """
        return F.round(
            apply_text_udf(self.chances, pa.float64(), make_valid_utf8(text)), 6
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on ``text`` and the ``quality`` label (0 or 1) from ``documents`` or ``labels``.

    Null labels, texts without words and other columns are ignored. Duplicates count once. If only
    one class has examples, every text scores as that class. With no examples, every text scores 0.5.
    """
    sample = draw_sample(documents, "quality", training.sample_texts, labels)
    network = Network.untrained(training.subwords.bits, training.dimensions)
    if len(sample.sizes) == 2:
        for epoch in range(training.epochs):
            network = _train_epoch(network, sample, epoch, training)
    default_bias = -math.inf if sample.sizes else 0.0
    bias = [
        math.log(sample.weight(c)) if c in sample.sizes else default_bias
        for c in (False, True)
    ]
    return QualityModel(
        training.subwords, (network.vectors @ network.output).T, np.array(bias)
    )


def _train_epoch(
    network: Network, sample: Sample, epoch: int, training: TrainingConfig
) -> Network:
    sample_size = sum(sample.sizes.values())
    passes = math.ceil(training.epoch_steps / sample_size)
    lr_factors = 1 - np.array([epoch, epoch + 1]) / training.epochs
    rates = np.linspace(
        *(training.rate * lr_factors), passes * sample_size // training.shards + 1
    )
    shard_weights = map_batches(
        sample.rows.selectExpr("*", f"explode(sequence(1, {passes:d})) AS pass")
        .selectExpr(
            "make_valid_utf8(text) AS text", "label", f"xxhash64({epoch}, *) AS turn"
        )
        .repartitionById(training.shards, expr(f"int(pmod(turn, {training.shards:d}))"))
        .sortWithinPartitions("turn"),
        partial(_run_sgd, start=network, rates=rates, training=training),
        _WEIGHTS_SCHEMA,
    ).toArrow()

    def average_weights(name: str) -> np.ndarray:
        weights = RaggedArray.from_bytes(shard_weights[name]).values.view(np.float32)
        return weights.reshape(-1, *getattr(network, name).shape).mean(axis=0)

    return Network(average_weights("vectors"), average_weights("output"))


def _run_sgd(
    batches: Iterator[pa.RecordBatch],
    start: Network,
    rates: np.ndarray,
    training: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    def iter_steps() -> Iterator[tuple[FeatureBag, int, float]]:
        lr_schedule = iter(rates.tolist())
        for batch in batches:
            bags = training.subwords.bags(batch["text"])
            for bag, label in zip(bags, batch["label"].to_pylist(), strict=True):
                yield bag, int(label), next(lr_schedule, float(rates[-1]))

    network = Network(start.vectors.copy(), start.output.copy())
    network.descend(iter_steps(), training.output_pace)
    yield pa.record_batch(
        {name: [weights.tobytes()] for name, weights in vars(network).items()}
    )
