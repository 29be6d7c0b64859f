"""Run parametrized test workloads concurrently, since small queries leave most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_tests(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling fixture."""
    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)
