"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The subsequence kernel matches characters across inserted letters and spaces. It is approximated
with landmarks, which are one-word sentences: candidate insults and the benign words most easily
confused with them. Its vocabulary comes from the training sentences.

Labels apply to texts, which may be single sentences or whole documents, so training uses
multiple-instance learning. All sentences of a clean text are clean. In a toxic text, the sentences
with the most discriminative words are initially labeled toxic, then the SVM relabels them (Andrews,
Tsochantaridis and Hofmann, 2002). The final fit adds an obfuscated copy of each toxic text so that
the model does not rely on features that obfuscation would remove.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    length,
    lit,
    log1p,
    overlay,
    split,
    transform,
    when,
    xxhash64,
)

from footfall.llm.arrays import RaggedArray
from footfall.llm.batches import apply_text_udf
from footfall.llm.samples import draw_sample
from footfall.llm.sentences import split_sentences
from footfall.llm.string_kernel import (
    OCCURRENCES_TYPE,
    Landmarks,
    SubsequenceKernel,
    SubsequenceSearch,
)
from footfall.llm.svm import Features, solve_svm
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

_NEWTON_STEPS = 30
_LANDMARK_CHARACTERS = 24
# The search keeps about twenty states per word, so it uses smaller chunks than most steps.
_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``sample_texts`` distinct, complete texts are sampled per label. Up to ``sample_sentences``
    of their sentences per label are passed to the solver, prioritizing hard negatives.
    """

    sample_texts: int = 3000
    sample_sentences: int = 8000
    suspect_landmarks: int = 192
    harmless_landmarks: int = 448
    penalty: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class SentenceSVM:
    """A fitted SVM whose landmark coefficients are collapsed into one weight per string."""

    search: SubsequenceSearch
    weights: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        occurrences: pa.ListArray,
        labels: np.ndarray,
        penalty: float,
    ) -> SentenceSVM:
        """Fit the SVM on per-sentence subsequence ``occurrences`` and ``labels`` of +1 or -1."""
        vocab_size, (string_ids, weights) = (
            landmarks.search.size,
            occurrences.flatten().flatten(),
        )
        offsets = occurrences.offsets.to_numpy()
        # Append a constant feature to every sentence for the bias term.
        columns = RaggedArray(
            np.insert(string_ids, offsets[1:], vocab_size),
            offsets + np.arange(len(offsets)),
        )
        basis = np.pad(landmarks.basis, (0, 1))
        basis[-1, -1] = 1
        features = Features(columns, np.insert(weights, offsets[1:], 1), basis)
        solution = basis @ solve_svm(features, labels, penalty)
        return cls(landmarks.search, solution[:-1], solution[-1])

    def margins(self, sentences: pa.Array) -> np.ndarray:
        """Return the signed margin of each sentence. Positive values indicate toxicity."""
        row_indices, string_ids, match_weights = self.search(sentences)
        return self.bias + np.bincount(
            row_indices, match_weights * self.weights[string_ids], len(sentences)
        )

    def margin(self, sentence_col: str) -> Column:
        """Return the margin of each sentence in a column, rounded to three decimals."""
        raw_margin = apply_text_udf(
            lambda s: pa.array(self.margins(s)),
            pa.float64(),
            sentence_col,
            _CHUNK_BYTES,
        )
        return F.round(raw_margin, 3)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and the logistic regression weights that pool its margins into a text score."""

    machine: SentenceSVM | None = None
    pooling: np.ndarray | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based on all its sentences.

        The score is 0 if the text is null or has no words, or if the training data lacked either label.
        """
        if self.machine is None:
            return lit(0.0)
        return apply_text_udf(self.chances, pa.float64(), text, _CHUNK_BYTES)

    def chances(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in an Arrow array. See ``score``."""
        sentences = split_sentences(texts)
        margins_by_text = RaggedArray(
            self.machine.margins(sentences.values), sentences.offsets.to_numpy()
        )
        scores = _sigmoid(_pool_margins(margins_by_text) @ self.pooling).round(4)
        return pa.array(np.where(margins_by_text.sizes > 0, scores, 0))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``text`` and the ``toxic`` label (0 or 1) from ``documents`` or ``labels``.

    Rows with a null label or no words are ignored, as are other columns. Duplicates count once.
    """
    sample = draw_sample(documents, "toxic", training.sample_texts, labels)
    if len(sample.sizes) < 2:
        return ToxicityModel()
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    sentences = materialize(
        sample.rows.repartition(num_partitions).select(
            xxhash64("text", "label").alias("bag"),
            col("label").alias("toxic"),
            explode(
                apply_text_udf(split_sentences, pa.list_(pa.string()), "text")
            ).alias("sentence"),
        )
    )
    vocabulary = materialize(
        sentences.selectExpr("bag", "toxic", "explode(split(sentence, ' ')) AS word")
        .filter(length("word").between(1, _LANDMARK_CHARACTERS))
        .distinct()
        .groupBy("word")
        .agg(
            expr("count_if(toxic) AS in_toxic"), expr("count_if(NOT toxic) AS in_clean")
        )
    )
    candidates = materialize(_find_toxic_candidates(sentences, vocabulary))
    if candidates.isEmpty() or sentences.filter("NOT toxic").isEmpty():
        return ToxicityModel()
    doc_frequencies = candidates.groupBy("word").agg(
        count_distinct("bag").alias("texts")
    )
    insults = dict(
        doc_frequencies.orderBy(desc("texts"), "word").take(training.suspect_landmarks)
    )
    landmarks = _choose_landmarks(insults, vocabulary, training)

    initial_examples = sentences.filter("NOT toxic").unionByName(
        candidates.drop("word")
    )
    svm = _fit_sentence_svm(
        initial_examples.withColumn("margin", lit(0.0)), landmarks, training
    )
    max_margin = F.max("margin").over(Window.partitionBy("bag"))
    relabeled = (
        sentences.withColumn("margin", svm.margin("sentence"))
        .withColumn(
            "counts", expr("NOT toxic OR margin > 0") | (col("margin") == max_margin)
        )
        .filter("counts")
    )
    augment = partial(
        _augment_with_obfuscations, insults=list(insults), kernel=training.kernel
    )
    svm = _fit_sentence_svm(augment(materialize(relabeled)), landmarks, training)
    scored = augment(sentences).withColumn("margin", svm.margin("sentence"))
    return ToxicityModel(svm, _fit_pooling(scored, sample.totals))


def _find_toxic_candidates(sentences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the words in each toxic text whose toxic-to-clean odds are at or near its maximum."""
    odds = vocabulary.filter("in_toxic > in_clean").selectExpr(
        "word", "in_toxic / (in_clean + 1) AS odds"
    )
    words = sentences.filter("toxic").withColumn(
        "word", explode(split("sentence", " "))
    )
    return (
        join_lookup(words, odds, ["word"])
        .withColumn("best", F.max("odds").over(Window.partitionBy("bag")))
        .filter("odds = best OR odds > greatest(best / 3, 2)")
        .drop("odds", "best")
    )


def _augment_with_obfuscations(
    rows: DataFrame, insults: list[str], kernel: SubsequenceKernel
) -> DataFrame:
    """Add a copy of each toxic text with as many underscores in its insults as the kernel can skip."""

    def obfuscate(word: Column) -> Column:
        midpoint = (length(word) / 2 + 1).cast("int")
        obfuscated = overlay(word, lit("_" * kernel.letters), midpoint, 0)
        return when(word.isin(insults), obfuscated).otherwise(word)

    sentence = array_join(transform(split("sentence", " "), obfuscate), " ")
    obfuscated_rows = rows.filter("toxic").withColumns(
        {"bag": xxhash64("bag"), "sentence": sentence}
    )
    return rows.union(obfuscated_rows)


def _choose_landmarks(
    insults: dict[str, int], vocabulary: DataFrame, training: TrainingConfig
) -> Landmarks:
    """Build landmarks from the insults and the benign words most similar to them.

    ``insults`` maps each word to its document frequency. Benign words that are subsequences of an
    insult take priority, since they would otherwise be scored as toxic too.
    """

    def find_vocabulary_subsequences(words: list[str]) -> list[str]:
        subsequences = sorted(set().union(*map(training.kernel.subsequences, words)))
        candidates = vocabulary.sparkSession.createDataFrame(
            pa.table({"word": subsequences})
        )
        return sorted(row.word for row in vocabulary.join(candidates, "word").collect())

    words = list(insults)
    search = SubsequenceSearch(find_vocabulary_subsequences(words), training.kernel)
    weights = np.log1p(list(insults.values())) @ search.matrix(pa.array(words))
    confusion_score = SentenceSVM(search, weights).margin("word") * log1p("in_clean")
    benign_rows = (
        vocabulary.filter(~col("word").isin(words) & (col("in_clean") > 0))
        .select("word", confusion_score.alias("confusion"))
        .orderBy(col("word").isin(search.strings).desc(), desc("confusion"), "word")
        .take(training.harmless_landmarks)
    )
    words += [row.word for row in benign_rows]
    return Landmarks(words, find_vocabulary_subsequences(words), training.kernel)


def _fit_sentence_svm(
    sentences: DataFrame, landmarks: Landmarks, training: TrainingConfig
) -> SentenceSVM:
    hard_negatives_first = expr("IF(toxic, 0, margin)").desc()
    toxic_df, clean_df = (
        sentences.filter(col("toxic") == label)
        .orderBy(hard_negatives_first, xxhash64("sentence"))
        .limit(training.sample_sentences)
        for label in (True, False)
    )
    sample = (
        toxic_df.union(clean_df)
        .repartition(sentences.sparkSession.sparkContext.defaultParallelism)
        .select(
            "toxic",
            apply_text_udf(landmarks.search.listed, OCCURRENCES_TYPE, "sentence").alias(
                "found"
            ),
        )
        .toArrow()
    )
    labels = np.where(sample["toxic"], 1.0, -1.0)
    return SentenceSVM.fit(
        landmarks, sample["found"].combine_chunks(), labels, training.penalty
    )


def _pool_margins(margins: RaggedArray) -> np.ndarray:
    """Build per-text features from the maximum margin, total hinge loss and sentence count."""
    max_margin = margins.reduce(np.maximum, margins.values, empty=-1).clip(-1, 1.5)
    hinge_sum = margins.reduce(np.add, np.maximum(margins.values + 0.5, 0))
    return np.column_stack(
        [max_margin, *np.log1p([hinge_sum, margins.sizes]), np.ones(len(max_margin))]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_pooling(scored: DataFrame, class_counts: dict[bool, int]) -> np.ndarray:
    """Fit a logistic regression on the sampled texts, reweighted to the true class proportions."""
    pool_margins_udf = arrow_udf(
        lambda margins: pa.array(list(_pool_margins(RaggedArray.from_arrow(margins)))),
        "array<double>",
    )
    texts = scored.groupBy("bag", "toxic").agg(collect_list("margin").alias("margins"))
    sample = texts.select(
        "toxic", pool_margins_udf("margins").alias("features")
    ).toArrow()
    features = RaggedArray.from_arrow(sample["features"]).values.reshape(
        len(sample), -1
    )
    labels = sample["toxic"].to_numpy()
    toxic_rate = class_counts[True] / sum(class_counts.values())
    sample_weights = np.where(
        labels, toxic_rate / labels.mean(), (1 - toxic_rate) / (1 - labels.mean())
    )
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.5
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + l2_penalty * weights
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights
