"""Test that every query handles empty input without failing or returning spurious rows."""

from __future__ import annotations

import pytest

from footfall.plans.catalog import discover_queries
from tests.concurrently import submit_selected_tests
from tests.rows import write_tables

QUERIES = discover_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "blacklist_threshold_sweep": 5,
    "purge_deleted_accounts": 4,
    "stream_session_stats": 15,
}


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"))
    yield from submit_selected_tests(
        request, lambda name: len(QUERIES[name](spark, folder).collect())
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(request, row_counts, name):
    assert row_counts[request.node.name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
