"""Fault injection helpers for testing how jobs recover from failed writes."""

from __future__ import annotations

from collections.abc import Callable

from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Table


class InjectedFailure(Exception):
    """A failure deliberately injected by a test."""


class FailingStore(ParquetStore):
    """Fails the next write to each table in ``fail_on``, once."""

    def __init__(self, spark, root) -> None:
        super().__init__(spark, str(root), compact_after=2)
        self.fail_on: list[Table] = []

    def write(self, table, df, load) -> None:
        self._maybe_fail(table)
        super().write(table, df, load)

    def overwrite(self, table, df, partitions=None) -> None:
        self._maybe_fail(table)
        super().overwrite(table, df, partitions)

    def _maybe_fail(self, table: Table) -> None:
        if table in self.fail_on:
            self.fail_on.remove(table)
            raise InjectedFailure(f"planned failure in {table.name}")


def retry_injected_failures(job: Callable[[], object]) -> int:
    """Retry ``job`` on injected failures until it succeeds, and return the failure count."""
    failures = 0
    while True:
        try:
            job()
        except Exception as error:
            if "planned failure" not in str(error):
                raise
            failures += 1
        else:
            return failures
