"""Tests for frequent page paths: shuffle cost and edge cases at chunk boundaries."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

from footfall.operators.actions import parse_actions
from footfall.operators.paths import find_frequent_paths
from tests.measures import measured
from tests.rows import make_action, at, make_input_df, collect_sorted_rows


def test_short_page_sequences_are_aggregated_before_shuffle(spark):
    actions_df = spark.range(20_000, numPartitions=2).selectExpr(
        "string(id div 20) AS session_id",
        "timestamp_seconds(id % 20) AS action_time",
        "id % 20 div 7 AS page_id",
        "array() AS pay_category_ids",
    )
    with measured(spark) as metrics:
        assert collect_sorted_rows(find_frequent_paths(actions_df)) == [
            ("0,1,2", 3, 1000, 0)
        ]
    assert metrics["shuffled_rows"] < 10_000


def test_handles_repeated_and_null_pages_at_chunk_and_block_boundaries(spark):
    rng = random.Random(5)
    log = []
    session_counts = Counter()
    paying_counts = Counter()
    for i in range(30):
        views = [
            (rng.randrange(40) * 100, rng.choice([1, 11, -1, None])) for _ in range(i)
        ]
        log += [
            make_action(f"s{i}", at(second), page_id=page) for second, page in views * 2
        ]
        valid_views = sorted(view for view in views if view[1] is not None)
        pages = [str(page) for page, _ in groupby(page for _, page in valid_views)]
        slice_bounds = combinations(range(len(pages) + 1), 2)
        paths = {
            ",".join(pages[start:end])
            for start, end in slice_bounds
            if end - start >= 3
        }
        session_counts.update(paths)
        if i % 3 == 0:
            log.append(make_action(f"s{i}", at(9000), pay_category_ids="1"))
            paying_counts.update(paths)
    expected = sorted(
        (path, count, paying_counts[path])
        for path, count in session_counts.items()
        if count >= 5
    )
    assert max(path.count(",") for path, *_ in expected) >= 4

    paths_df = find_frequent_paths(
        parse_actions(make_input_df(spark, "user_visit_action", log)), block_pages=4
    )
    assert (
        collect_sorted_rows(paths_df, "path", "sessions", "paying_sessions") == expected
    )
