"""Frequent page path mining over sessions, for paths of any length."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.functions.clock import window_index
from footfall.functions.parsing import join_with_commas
from footfall.operators.joins import join_lookup
from footfall.operators.sequences import TIME_BIN_SECONDS
from footfall.operators.sessions import has_paid
from footfall.runtime import materialize

# Minimum block size in pages. Clickstreams are split so that no row holds an entire long session.
BLOCK_PAGES = 256


def find_frequent_paths(
    actions: DataFrame,
    min_length: int = 3,
    min_sessions: int = 5,
    min_support: Fraction = Fraction(5, 10_000),
    block_pages: int = BLOCK_PAGES,
) -> DataFrame:
    """Find frequent sequences of consecutive pages, with their total and paying session counts.

    A session's clickstream is its page views with consecutive duplicates removed. Each pass counts
    a range of path lengths, doubling the previous upper bound. Candidates are pruned Apriori-style:
    a path can only be frequent if its prefix and suffix of the previous maximum length are too.

    Clickstreams are stored once, with many pages per row. Path counts are aggregated map-side; only
    paths from clickstreams that span several blocks are shuffled with their session ID.
    """
    segments = materialize(_build_path_segments(actions))
    session_count = segments.select("session_id").distinct().count()
    support_threshold = max(min_sessions, math.ceil(session_count * min_support))

    results, longest_paths, block_size = [], None, 0
    low, high = min_length, min_length + 1
    while True:
        if block_size < high:
            block_size = max(block_pages, high)
            blocks = materialize(
                _split_into_blocks(
                    _with_segment_offsets(segments).filter(f"trail_pages >= {low}"),
                    block_size,
                )
            )
        paths = _extract_paths(blocks, low, high, longest_paths)
        frequent_paths = materialize(
            paths.filter("NOT is_split")
            .union(paths.filter("is_split").distinct())
            .groupBy("path", "path_length")
            .agg(
                expr("count(*) AS sessions"), expr("count_if(paid) AS paying_sessions")
            )
            .filter(f"sessions >= {support_threshold:d}")
        )
        results.append(frequent_paths)
        longest_paths = frequent_paths.filter(f"path_length = {high}").selectExpr(
            "path AS part"
        )
        if longest_paths.isEmpty():
            return reduce(DataFrame.union, results)
        low, high = high + 1, 2 * high


def _build_path_segments(actions: DataFrame) -> DataFrame:
    """Collect the ordered ``pages`` per session and time bin, removing consecutive duplicates."""
    page_view = "IF(page_id IS NULL, NULL, struct(action_time, page_id))"
    deduplicated_pages = (
        "filter(views, (page, place) -> NOT page <=> get(views, place - 1))"
    )
    return (
        actions.groupBy(
            "session_id", window_index("action_time", TIME_BIN_SECONDS).alias("piece")
        )
        .agg(has_paid(), expr(f"sort_array(collect_set({page_view})).page_id AS views"))
        .selectExpr("session_id", "piece", "paid", f"{deduplicated_pages} AS pages")
    )


def _with_segment_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's offset as ``position``, plus its session's page count and paid flag.

    A segment's first page is dropped if it duplicates the last page of the previous segment. The
    session-wide window only processes segment boundaries and sizes, not the page arrays.
    """
    session_window = "PARTITION BY session_id"
    ordered_window = f"{session_window} ORDER BY piece"
    offsets = (
        segments.selectExpr(
            "* EXCEPT (pages)",
            "size(pages) AS turns",
            "get(pages, 0) AS first_page",
            "try_element_at(pages, -1) AS last_page",
        )
        .withColumn("paid", expr(f"max(paid) OVER ({session_window})"))
        .filter("turns > 0")
        .withColumn(
            "repeats",
            expr(f"int(first_page <=> lag(last_page) OVER ({ordered_window}))"),
        )
        .withColumn("turns", expr("turns - repeats"))
        .filter("turns > 0")
        .selectExpr(
            "*",
            f"sum(turns) OVER ({ordered_window} ROWS UNBOUNDED PRECEDING) - turns AS position",
            f"sum(turns) OVER ({session_window}) AS trail_pages",
        )
    )
    with_offsets = segments.drop("paid").join(
        offsets.hint("merge"), ["session_id", "piece"]
    )
    return with_offsets.withColumn("pages", expr("slice(pages, repeats + 1, turns)"))


def _split_into_blocks(segments: DataFrame, block_size: int) -> DataFrame:
    """Split clickstreams into comma-separated blocks with up to ``block_size`` start positions.

    Each block's ``trail`` overlaps the next block, so paths of up to ``block_size`` pages fit.
    """
    last_block = f"(position + turns - 1) div {block_size}"
    block_ids = f"sequence(greatest(position div {block_size} - 1, 0), {last_block})"
    start = f"greatest(block * {block_size}, position)"
    page_slice = f"slice(pages, int({start} - position + 1), int((block + 2) * {block_size} - {start}))"
    return (
        segments.selectExpr("*", f"explode({block_ids}) AS block")
        .selectExpr(
            "session_id",
            "paid",
            "trail_pages",
            "block",
            "position",
            f"{page_slice} AS part",
        )
        .repartition("session_id", "block")
        .groupBy("session_id", "block", "paid", "trail_pages")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(position, part))).part) AS pages"
            )
        )
        .select(
            "session_id",
            "paid",
            expr(f"trail_pages > {block_size} AS is_split"),
            expr(f"least(size(pages), {block_size}) AS starts"),
            expr("size(pages) AS turns"),
            join_with_commas("pages").alias("trail"),
        )
    )


def _extract_paths(
    blocks: DataFrame, min_length: int, max_length: int, subpaths: DataFrame | None
) -> DataFrame:
    """Extract each block's distinct paths within the given length range.

    If ``subpaths`` (of length ``min_length - 1``) are given, paths must start and end with one.
    """

    def filter_by_subpath(df: DataFrame, end_expr: str) -> DataFrame:
        if subpaths is None:
            return df
        subpath = f"substring_index(substring_index(trail, ',', {end_expr}), ',', {1 - min_length})"
        return join_lookup(df.withColumn("part", expr(subpath)), subpaths, ["part"])

    start_positions = blocks.filter(f"turns >= {min_length}").selectExpr(
        "*", f"explode(sequence(0, least(starts - 1, turns - {min_length}))) AS place"
    )
    candidates = filter_by_subpath(
        start_positions, f"place + {min_length - 1}"
    ).selectExpr(
        "*",
        f"explode(sequence({min_length}, least({max_length}, turns - place))) AS path_length",
    )
    return (
        filter_by_subpath(candidates, "place + path_length")
        .withColumn("so_far", expr("substring_index(trail, ',', place + path_length)"))
        .withColumn("path", expr("substring_index(so_far, ',', -path_length)"))
        # Deduplicate within the block: only an earlier occurrence of the path has a trailing comma.
        .filter("NOT contains(',' || so_far, ',' || path || ',')")
        .select("path", "path_length", "session_id", "paid", "is_split")
    )
