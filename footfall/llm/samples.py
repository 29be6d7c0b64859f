"""Bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, when, xxhash64

from footfall.operators.ranking import top_n
from footfall.runtime import materialize


class Sample(NamedTuple):
    """Materialized ``rows`` of ``text`` and a boolean ``label``, with counts by label.

    ``sizes`` counts the sampled rows, and ``totals`` counts the labelled population.
    """

    rows: DataFrame
    sizes: dict[bool, int]
    totals: dict[bool, int]

    def weight(self, label: bool) -> float:
        """Return a label's sampling weight: the number of labelled documents per sampled row."""
        return self.totals[label] / self.sizes[label]


def draw_sample(
    documents: DataFrame,
    label_col: str,
    max_per_label: int,
    labels: DataFrame | None = None,
) -> Sample:
    """Sample up to ``max_per_label`` distinct, untruncated texts per label.

    ``label_col`` is a 0/1 or boolean column of ``documents``, or of a ``labels`` table keyed by
    ``doc_id``. In the latter case the ids are sampled first, so only sampled texts are shuffled.
    Null labels and null or blank texts are skipped.
    """

    def select_labelled(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, col(label_col).cast("boolean").alias("label")).dropna()

    def sample_by_label(df: DataFrame, key: str) -> DataFrame:
        return top_n(df.distinct(), ["label"], [xxhash64(key)], max_per_label)

    if labels is None:
        population = texts = select_labelled(documents, "text")
    else:
        population = select_labelled(labels, "doc_id").join(
            documents, "doc_id", "left_semi"
        )
        sampled_ids = broadcast(sample_by_label(population, "doc_id"))
        texts = (
            documents.select("doc_id", "text")
            .join(sampled_ids, "doc_id")
            .drop("doc_id")
        )
    totals = dict(population.groupBy("label").count().collect())
    if labels is None:
        label_total = when(col("label"), totals.get(True, 1)).otherwise(
            totals.get(False, 1)
        )
        texts = texts.filter(pmod(xxhash64("text"), label_total) < max_per_label)
    sampled = materialize(
        sample_by_label(texts.filter(col("text").rlike(r"\S")), "text")
    )
    return Sample(sampled, dict(sampled.groupBy("label").count().collect()), totals)
