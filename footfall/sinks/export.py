"""Export tables as plain Parquet folders that any tool can read by path."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from footfall.files import HadoopFileSystem
from footfall.runtime import run_concurrently
from footfall.sinks.store import Store, Table


def replace_folder(rows: DataFrame, folder: str, name: str) -> list[str]:
    """Replace ``<folder>/<name>`` with ``rows``, leaving it unchanged if the write fails.

    The previous version is kept as a backup under ``<folder>/_replaced``. Return the paths of all
    backups of ``name``.
    """
    fs = HadoopFileSystem(rows.sparkSession, folder)
    run_id = uuid.uuid4().hex
    rows.write.parquet(f"{folder}/_draft-{run_id}")
    if fs.exists(f"{folder}/{name}"):
        fs.make_folder(f"{folder}/_replaced")
        fs.move(f"{folder}/{name}", f"{folder}/_replaced/{name}-{run_id}")
    fs.move(f"{folder}/_draft-{run_id}", f"{folder}/{name}")
    backups = sorted(fs.names(f"{folder}/_replaced"))
    return [
        f"{folder}/_replaced/{backup}"
        for backup in backups
        if backup.rpartition("-")[0] == name
    ]


def export_tables(store: Store, tables: Iterable[Table], folder: str) -> None:
    """Write each table's current rows to ``<folder>/<table>``, replacing any previous export."""
    exports = [
        partial(replace_folder, store.read(table), folder, table.name)
        for table in tables
    ]
    run_concurrently(store.spark, exports)
