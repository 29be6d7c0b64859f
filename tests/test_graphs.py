"""Test pairs, components, random walks and paths against brute force on adversarial graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from footfall.functions.literals import create_literal_df
from footfall.operators import pairs
from footfall.operators.absorption import compute_absorption_probabilities
from footfall.operators.abuse import detect_click_rings
from footfall.operators.actions import parse_actions
from footfall.operators.components import with_components
from footfall.operators.pairs import find_overlapping_pairs
from footfall.operators.paths import find_frequent_paths
from footfall.operators.walks import propagate
from footfall.plans.sessions.queries import page_payment_chance
from footfall.plans.shop.queries import product_browse_rank
from tests.compare import fetch_sql_rows
from tests.rows import make_action, at, make_input_df, collect_sorted_rows


def ids(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "bigint")


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlapping_pairs_match_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    groups = [
        rng.sample(range(-5, 35), rng.choice([1, 2, 3, 8, 30])) for _ in range(25)
    ]
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    memberships_df = create_literal_df(spark, ids("party", "member"), memberships)
    assert collect_sorted_rows(
        find_overlapping_pairs(memberships_df, min_shared, tile_members=4)
    ) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


def test_large_group_members_below_min_shared_are_not_paired(spark):
    large_groups_df = spark.range(400_000).selectExpr(
        "id % 2 AS party", "id div 2 AS member"
    )
    small_group_df = spark.range(2).selectExpr("2 AS party", "id AS member")
    assert collect_sorted_rows(
        find_overlapping_pairs(large_groups_df.union(small_group_df), 3)
    ) == [(0, 1, 3)]


def test_incidental_cooccurrences_are_pruned_from_candidates(spark, monkeypatch):
    rng = random.Random(4)
    candidate_counts = []
    original = pairs._meetings
    groups = [rng.sample(range(3000), rng.randint(20, 60)) for _ in range(600)]
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )

    def record_candidate_count(*args):
        candidate_counts.append((candidates_df := original(*args)).count())
        return candidates_df

    monkeypatch.setattr(pairs, "_meetings", record_candidate_count)
    pairs_df = find_overlapping_pairs(
        create_literal_df(spark, ids("party", "member"), memberships), 3
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 3
    )
    assert candidate_counts[0] < len(pair_counts) / 50


def _make_clicks(events_df):
    constant_columns = "1L AS ad_id", "'P' AS province", "'C' AS city"
    return events_df.selectExpr(
        *constant_columns, "timestamp_seconds(second) AS click_time", "user_id"
    )


def test_rings_with_duplicate_click_patterns_match_brute_force(spark):
    rng = random.Random(5)
    patterns = [
        rng.sample(range(n % 3 * 9, n % 3 * 9 + 9), rng.randint(1, 5))
        for n in range(30)
    ]
    # Each user also has one unique click time. The last three co-occur only with each other.
    click_times = {
        user: {*rng.choice(patterns), 1000 + user} for user in range(-10, 60)
    }
    click_times |= {user: {50, 51, 52, 1000 + user} for user in (60, 61, 62)}
    adjacency = {
        a: {b for b in click_times if len(click_times[a] & click_times[b]) >= 3} - {a}
        for a in click_times
    }
    expected = []
    for user in filter(adjacency.get, adjacency):
        ring = {user}
        while frontier := set().union(*map(adjacency.get, ring)) - ring:
            ring |= frontier
        expected.append((user, min(ring), len(ring), len(adjacency[user])))

    rows = [(second, user) for user in click_times for second in click_times[user]]
    clicks_df = _make_clicks(
        create_literal_df(spark, ids("second", "user_id"), rows + rows[:20])
    )
    assert collect_sorted_rows(detect_click_rings(clicks_df)) == expected


def test_lockstep_botnet_is_counted_without_materializing_edges(spark):
    botnet_df = spark.range(800_000).selectExpr(
        "id % 4 AS second", "id div 4 AS user_id"
    )
    rings_df = (
        detect_click_rings(_make_clicks(botnet_df))
        .groupBy("ring_id", "ring_size", "links")
        .count()
    )
    assert collect_sorted_rows(rings_df) == [(0, 200_000, 199_999, 200_000)]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(-50, 250), 300)
    edges = [
        *pairwise(chain),
        *[(1099, leaf) for leaf in range(1000, 1100)],
        (2000, 2000),
    ]
    nodes_df = create_literal_df(
        spark, ids("node"), [(node,) for node in {3000}.union(*edges)]
    )
    components_df = with_components(
        nodes_df, create_literal_df(spark, ids("a", "b"), edges), 100
    )
    assert Counter(
        collect_sorted_rows(components_df, "component", "component_size")
    ) == {
        (-50, 300): 300,
        (1000, 100): 100,
        (2000, 1): 1,
        (3000, 1): 1,
    }


def test_hub_skew_handling_preserves_propagation_result(spark):
    edges = [(0, leaf, 0.1) for leaf in range(1, 10)] + [
        (leaf, 0, 0.5) for leaf in range(1, 10)
    ]
    values_df = propagate(
        create_literal_df(spark, {**ids("source", "target"), "share": "double"}, edges),
        spark.range(10).selectExpr("id AS node", "1D AS value"),
        tolerance=1e-10,
        hub_steps=5,
    )
    assert dict(collect_sorted_rows(values_df)) == pytest.approx(
        {0: 10, **dict.fromkeys(range(1, 10), 2)}
    )


@pytest.mark.parametrize(("pages", "block_nodes"), [(9, 1000), (9, 2), (1260, 1000)])
def test_absorption_probabilities_are_linear_for_symmetric_walk(
    spark, pages, block_nodes
):
    up_edges = [(n, n + 1 if n < pages else None, 0.5) for n in range(1, pages + 1)]
    down_edges = [(n, n - 1, 0.5) for n in range(1, pages + 1)]
    transitions_df = create_literal_df(
        spark, {**ids("source", "target"), "share": "double"}, up_edges + down_edges
    )
    probabilities = dict(
        collect_sorted_rows(
            compute_absorption_probabilities(transitions_df, block_nodes)
        )
    )
    assert probabilities == pytest.approx(
        {n: n / (pages + 1) for n in range(1, pages + 1)}, abs=1e-9
    )


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_tables, sample_data) -> str:
    return awkward_tables if request.param == "awkward" else str(sample_data / "sf0.01")


def _fetch_paths(sql: str, folder: str) -> dict[str, list[int]]:
    rows = sorted(set(fetch_sql_rows(sql, folder)))
    return {
        key: [row[2] for row in group]
        for key, group in groupby(rows, lambda row: row[0])
    }


def test_finds_paths_of_any_length_across_block_and_hour_boundaries(spark):
    rng = random.Random(2)
    common_path = rng.choices(range(6), k=26)
    sequences = [
        rng.choices(range(6), k=n) + common_path + rng.choices(range(6), k=n)
        for n in range(6)
    ]
    sequences += [rng.choices(range(4), k=40) for _ in range(8)]
    actions = [
        make_action(f"s{i}", at(1000 * position), page_id=page)
        for i, sequence in enumerate(sequences)
        for position, page in enumerate(sequence)
    ]
    path_counts = Counter()
    for sequence in sequences:
        pages = [str(page) for page, _ in groupby(sequence)]
        spans = combinations(range(len(pages) + 1), 2)
        path_counts.update(
            {",".join(pages[start:end]) for start, end in spans if end - start >= 3}
        )
    expected = sorted(
        (path, count) for path, count in path_counts.items() if count >= 5
    )
    assert max(path.count(",") for path, _ in expected) > 16

    actions_df = parse_actions(make_input_df(spark, "user_visit_action", actions))
    assert (
        collect_sorted_rows(
            find_frequent_paths(actions_df, block_pages=5), "path", "sessions"
        )
        == expected
    )
