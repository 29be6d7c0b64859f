"""Detect personal data (PII) by bootstrapping from known entities (Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and phone numbers are matched by format and serve as
seeds. The words around each identifier form context patterns, giving a bipartite graph of patterns
and identifiers. A pattern is trusted if its words often occur next to an identifier and most of
the distinct identifiers it extracts are known PII. Its other identifiers are then labelled as PII
and provide support for further patterns in the next iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    struct,
    xxhash64,
)

from footfall.llm.batches import apply_text_udf, text_digest
from footfall.llm.contexts import with_occurrences
from footfall.llm.mentions import MENTIONS_TYPE, OTHER_KIND, find_mentions
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern's confidence is the summed confidence of its distinct identifiers, divided by their
    count plus one. It needs at least ``min_support`` known identifiers. Confidence propagates from
    the seeds for at most ``passes`` iterations, to limit semantic drift. To exclude coincidental
    patterns, at least ``min_share`` of a pattern's corpus occurrences must be next to an identifier.

    A lookalike, such as a card number with an invalid checksum, is rarely PII. It is only accepted
    from a pattern with a confidence of at least ``lookalike_confidence``.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    passes: int = 3
    lookalike_confidence: float = 0.95
    min_share: float = 0.1

    def edges(self, mentions: DataFrame, documents: DataFrame) -> DataFrame:
        """Return the materialized edges from predictive patterns to identifiers, for ``spread``."""
        edge_counts = materialize(
            mentions.selectExpr("explode(patterns) AS pattern", "instance", "lookalike")
            .groupBy("pattern", "instance", "lookalike")
            .count()
        )
        supported_patterns = (
            edge_counts.groupBy("pattern")
            .agg(expr("count(*) AS instances"), expr("sum(count) AS mentions"))
            .filter(f"instances >= {self.min_support:d}")
        )
        predictive_patterns = materialize(
            with_occurrences(supported_patterns, documents)
            .filter(f"mentions >= {self.min_share}D * occurrences")
            .select("pattern")
        )
        return materialize(
            join_lookup(edge_counts.drop("count"), predictive_patterns, ["pattern"])
        )

    def spread(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Propagate confidence from the seeds and return all known identifiers.

        Each row has an ``instance``, its ``confidence`` and the ``pattern`` that discovered it.
        ``edges`` is the materialized table of distinct (``pattern``, ``instance``) pairs, with a
        ``lookalike`` flag for the instance.
        """
        known = materialize(
            seeds.selectExpr("*", "1D AS confidence", "string(NULL) AS pattern")
        )
        for _ in range(self.passes):
            scored_edges = edges.join(known.drop("pattern"), "instance", "left")
            trusted_patterns = materialize(
                scored_edges.groupBy("pattern")
                .agg(
                    expr("round(sum(confidence) / (count(*) + 1), 9) AS trust"),
                    expr("count(confidence) AS support"),
                )
                .filter(
                    f"trust >= {self.min_confidence}D AND support >= {self.min_support}"
                )
            )
            unmatched_edges = scored_edges.filter("confidence IS NULL")
            discovered = materialize(
                join_lookup(
                    unmatched_edges, trusted_patterns, ["pattern"], keys_like=edges
                )
                .filter(f"NOT lookalike OR trust >= {self.lookalike_confidence}D")
                .groupBy("instance")
                .agg(expr("max(struct(trust AS confidence, pattern)) AS best"))
                .select("instance", "best.*")
            )
            if discovered.isEmpty():
                break
            known = known.union(discovered)
        return known


def find_personal_data(
    documents: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``text_digest`` and its PII ``spans``, sorted by start, then kind.

    A span has a ``kind``, a ``start`` and ``end`` in code points, a ``confidence``, and the
    ``pattern`` that discovered it. Spans of the four base kinds are always reported and may
    overlap. A discovered value has the kind ``identifier`` and is reported wherever it occurs.
    ``seeds`` can supply additional known identifiers in its ``value`` column.

    Every row is returned, including duplicates and rows with a null ``doc_id``. Duplicate texts add
    no known identifiers. Null or empty texts have no spans, and long texts are never truncated.
    Confidence ties go to the pattern that sorts last. Empty input returns no rows, and other
    columns are ignored.
    """
    # Only hashes of the values are materialized and shuffled.
    mention_fields = (
        "m.kind, m.start, m.end, xxhash64(m.value) AS instance, m.lookalike, m.patterns"
    )
    doc_mentions = materialize(
        documents.select(
            "doc_id",
            text_digest(),
            apply_text_udf(find_mentions, MENTIONS_TYPE, "text").alias("found"),
        ).selectExpr(
            "doc_id",
            "text_digest",
            f"transform(found, m -> struct({mention_fields})) AS mentions",
            "monotonically_increasing_id() AS row_id",
        )
    )
    mentions = doc_mentions.select("row_id", inline("mentions"))
    seed_instances = mentions.filter(col("kind") != OTHER_KIND).select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(xxhash64("value")))
    known = bootstrap.spread(
        bootstrap.edges(mentions, documents), seed_instances.distinct()
    )

    discovered_spans = (
        mentions.filter(col("kind") == OTHER_KIND)
        .join(known, "instance")
        .groupBy("row_id")
        .agg(
            expr("collect_list(struct(kind, start, end, confidence, pattern)) AS added")
        )
    )
    base_spans = (
        f"transform(filter(mentions, m -> m.kind <> '{OTHER_KIND}'),"
        " m -> struct(m.kind, m.start, m.end, 1D AS confidence, string(NULL) AS pattern))"
    )
    spans = f"array_sort(concat({base_spans}, coalesce(added, array())), (a, b) -> a.start - b.start)"
    joined = doc_mentions.join(discovered_spans, "row_id", "left")
    return joined.selectExpr("doc_id", "text_digest", f"{spans} AS spans")


def redact_personal_data(
    documents: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All other data is unchanged.
    """
    spans_by_digest = materialize(
        find_personal_data(documents, bootstrap, seeds)
        .filter("size(spans) > 0")
        .selectExpr(
            "text_digest",
            "transform(spans, s -> struct(s.kind, s.start, s.end)) AS spans",
        )
        .dropDuplicates(["text_digest"])
    )
    keyed_docs = documents.select(struct("*").alias("row"), text_digest())
    text_to_redact = expr("IF(spans IS NULL, NULL, row.text)")
    redacted = coalesce(
        arrow_udf(_redact_spans, "string")(text_to_redact, "spans"), "row.text"
    )
    return (
        join_lookup(keyed_docs, spans_by_digest, ["text_digest"], "left")
        .select(col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def _redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, position = [], 0
        for span in text_spans or []:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        results.append(text and "".join([*parts, text[position:]]))
    return pa.array(results, pa.string())
