"""Test estimate error bounds on the sample tables and on inputs exceeding sketch capacity."""

from __future__ import annotations

import pytest
from pytest import approx

from footfall.operators import sketches
from footfall.plans.estimates import queries
from tests.compare import fetch_sql_rows
from tests.rows import collect_sorted_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_tables, sample_data) -> str:
    return awkward_tables if request.param == "awkward" else str(sample_data / "sf0.1")


def assert_last_column_is_close(actual_df, sql: str, folder: str) -> None:
    exact_rows = sorted(fetch_sql_rows(sql, folder))
    assert collect_sorted_rows(actual_df) == [
        (*row, approx(n, rel=0.05, abs=2)) for *row, n in exact_rows
    ]


def test_estimates_reach_and_overlap_beyond_sketch_capacity(spark):
    clicks_df = spark.range(1_200_000).selectExpr(
        "DATE'2024-01-01' AS click_date",
        "id % 2 AS ad_id",
        "id div 2 + id % 2 * 200000 AS user_id",
    )
    reach = collect_sorted_rows(sketches.estimate_daily_reach(clicks_df), "reach")
    assert reach == [(approx(600_000, rel=0.03),)] * 2
    assert (
        collect_sorted_rows(
            sketches.estimate_daily_reach(clicks_df.union(clicks_df).coalesce(1)),
            "reach",
        )
        == reach
    )
    assert collect_sorted_rows(sketches.estimate_audience_overlap(clicks_df)) == [
        (0, 1, approx(800_000, rel=0.03), approx(0.5, abs=0.03))
    ]


def test_finds_heavy_hitters_with_more_keywords_than_counters(spark):
    keyword_expr = "CASE WHEN id % 500 = 0 THEN 'in' WHEN id % 1010 = 1 THEN 'out' ELSE string(id) END"
    searches_df = spark.range(1_000_000).selectExpr(f"{keyword_expr} AS search_keyword")
    expected = [("in", approx(2000, abs=500), 1_000_000)]
    assert (
        collect_sorted_rows(sketches.find_heavy_hitter_keywords(searches_df))
        == expected
    )
