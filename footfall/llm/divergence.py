"""Per-language audit of term distribution divergence between the sources of a corpus.

Texts are scanned once, and only counts are shuffled. All arithmetic is on integers. Pairwise source
distances are summed over tiles, each covering a few sources and one slice of the vocabulary. This
spreads a dominant source or a large vocabulary across tasks and avoids generating pairs per term.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, row_number

from footfall.llm.term_counts import partial_term_counts
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import top_n
from footfall.runtime import materialize

_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class AuditConfig:
    """Settings for vocabulary selection and term shares (smoothed, scaled relative frequencies).

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its
    documents. Given N occurrences of those terms, a term's share is
    ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50

    def share(self, count_expr: str, total_expr: str) -> str:
        """Return the SQL for a term's share, using decimals as the product may exceed 64 bits."""
        numerator = (
            f"CAST({count_expr} + {self.smoothing:d} AS decimal(19)) * {self.scale:d}BD"
        )
        return f"1 + ({numerator}) div greatest({total_expr} + {self.smoothing:d} * vocabulary, 1)"


class TileConfig(NamedTuple):
    """Tile dimensions: two blocks of ``sources`` sources are compared on about ``terms`` terms."""

    sources: int = 64
    terms: int = 1024


def audit_sources(
    documents: DataFrame,
    config: AuditConfig = AuditConfig(),
    tile: TileConfig = TileConfig(),
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its overrepresented terms.

    Where ``part`` is ``pair``, ``item`` is another source in the same language and ``value`` is the
    L1 distance between their shares over the vocabulary. Where ``part`` is ``term``, ``item`` is a
    term that occurs in the source and whose share exceeds the language-wide share by ``value``.
    ``rank`` orders by descending ``value``, with ties broken by ``item`` in UTF-8 order.

    Nulls in ``text``, ``lang`` and ``source`` are treated as empty strings. Texts and terms are not
    truncated, and duplicate rows count as separate documents. A source with no vocabulary terms is
    still compared, with distance 0 if its language's vocabulary is empty. Empty input returns no
    rows, and other columns are ignored.
    """
    term_counts = materialize(_count_vocabulary_terms(documents, config.min_documents))
    group_sizes = materialize(_compute_group_sizes(term_counts, tile))
    shares = join_lookup(
        term_counts.filter("term <> ''"), group_sizes, _GROUP_COLUMNS
    ).selectExpr(
        "*",
        f"{config.share('occurrences', 'total')} AS share",
        f"{config.share('lang_occurrences', 'lang_total')} AS lang_share",
    )
    share_diffs = shares.selectExpr(
        *_GROUP_COLUMNS, "term AS item", "share - lang_share AS value"
    )

    order_by = [desc("value"), "item"]
    top_terms = top_n(
        share_diffs.filter("value > 0"),
        _GROUP_COLUMNS,
        order_by,
        config.top_terms,
        "rank",
    )
    source_pairs = _compute_source_distances(shares, group_sizes, config).withColumn(
        "rank",
        row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order_by)),
    )
    report = source_pairs.withColumn("part", lit("pair")).union(
        top_terms.withColumn("part", lit("term"))
    )
    return report.select(*_GROUP_COLUMNS, "part", "item", "value", "rank")


def _count_vocabulary_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Count vocabulary terms per group and per language in one shuffle, keeping empty-term rows."""
    term_window = Window.partitionBy("lang", "term")
    return (
        partial_term_counts(documents, _GROUP_COLUMNS)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(
            expr("sum(occurrences) AS occurrences"), expr("sum(documents) AS documents")
        )
        .withColumns(
            {
                "lang_occurrences": F.sum("occurrences").over(term_window),
                "lang_documents": F.sum("documents").over(term_window),
                "is_first_use": col("source") == F.min("source").over(term_window),
            }
        )
        .filter(f"term = '' OR lang_documents >= {min_documents:d}")
        .drop("documents", "lang_documents")
    )


def _compute_group_sizes(term_counts: DataFrame, tile: TileConfig) -> DataFrame:
    """Compute group and language totals, and assign each group its position in the tile grid."""
    lang_window = "OVER (PARTITION BY lang)"
    return (
        term_counts.groupBy(*_GROUP_COLUMNS)
        .agg(
            expr("sum(occurrences) AS total"),
            expr("count_if(is_first_use AND term <> '') AS first_uses"),
        )
        .selectExpr(
            *_GROUP_COLUMNS,
            "total",
            f"sum(total) {lang_window} AS lang_total",
            f"sum(first_uses) {lang_window} AS vocabulary",
            f"(count(*) {lang_window} - 1) div {tile.sources:d} AS last_block",
            f"(rank() OVER (PARTITION BY lang ORDER BY source) - 1) div {tile.sources:d} AS block",
        )
        .withColumn("slices", expr(f"vocabulary div {tile.terms:d} + 1"))
    )


def _compute_source_distances(
    shares: DataFrame, group_sizes: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute pairwise L1 distances. Each tile also receives its sources' unseen-term shares."""
    tile_cols = [*_GROUP_COLUMNS, "block", "last_block", "vocabulary"]
    observed_shares = shares.selectExpr(
        *tile_cols, "pmod(xxhash64(term), slices) AS slice", "term", "share"
    )
    unseen_shares = group_sizes.selectExpr(
        *tile_cols, "explode(sequence(0, slices - 1))", "''", config.share("0", "total")
    )
    return (
        observed_shares.union(unseen_shares)
        .withColumn("other", expr("explode(sequence(0, last_block))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "last_block")
        .groupBy("lang", "slice", "low", "high")
        .applyInArrow(
            _compute_tile_distances,
            "lang string, source string, item string, value bigint",
        )
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(expr("sum(value) AS value"))
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Return partial L1 distances between a tile's two source blocks, or within its only block.

    Slice 0 adds a baseline that treats the whole vocabulary as unseen. Each slice then corrects the
    baseline for its own terms, so terms absent from all of the tile's sources need no computation.
    """
    sources = tile.filter(pc.field("term") == "")
    observed = tile.filter(pc.field("term") != "")
    terms = observed["term"].combine_chunks().dictionary_encode()
    unseen_shares = sources["share"].to_numpy()
    blocks = sources["block"].to_numpy()
    shares = np.repeat(unseen_shares[:, None], len(terms.dictionary), axis=1)
    source_idx = pc.index_in(observed["source"], sources["source"]).to_numpy()
    shares[source_idx, terms.indices.to_numpy()] = observed["share"].to_numpy()

    (metadata,) = sources.slice(0, 1).to_pylist()
    baseline_weight = (metadata["vocabulary"] if metadata["slice"] == 0 else 0) - len(
        terms.dictionary
    )
    distances = np.array([np.abs(shares - row).sum(axis=1) for row in shares])
    distances += baseline_weight * np.abs(unseen_shares[:, None] - unseen_shares)
    side_ids = (
        np.arange(len(sources)) if metadata["low"] == metadata["high"] else blocks
    )
    left_idx, right_idx = np.nonzero(side_ids[:, None] != side_ids)
    return pa.table(
        {
            "lang": sources["lang"].take(left_idx),
            "source": sources["source"].take(left_idx),
            "item": sources["source"].take(right_idx),
            "value": distances[left_idx, right_idx],
        }
    )
