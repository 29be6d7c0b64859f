"""Parquet-backed result tables, for clusters without a transactional table format.

Spark writes each load to its own folder, then a small JSON manifest lists the folders that make up
the table. Data files are immutable, so a failed write leaves the table unchanged and readers never
see a partial write. Write cost scales with the size of the load: loads are merged on read with a
``groupBy``, and a partition's newest folders are compacted once it has too many.

    <root>/<table>/load-<id>/part=<value>/*.parquet
    <root>/<table>/_versions/<number>/content
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, rank

from footfall.files import HadoopFileSystem
from footfall.functions.literals import create_literal_df
from footfall.runtime import cached, unique_folder_path
from footfall.sinks.lookups import (
    get_parquet_options,
    is_small_scan,
    filter_matching_rows,
)
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sources.schemas import to_ddl

_UNPARTITIONED = ""

# Maps each folder of a partition, oldest first, to the number of loads compacted into it.
_Folders = dict[str, int]


@dataclass
class _TableVersion:
    """Manifest of each partition's folders and the latest load committed from each source."""

    number: int = 0
    folders: dict[str, _Folders] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def includes(self, load: Load) -> bool:
        return self.loads.get(load.source, -1) >= load.number

    def load_folders(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for group in self.folders.values()
            for folder in group
        }

    def folders_of(self, partitions: Collection[object] | None) -> list[_Folders]:
        selected = (
            self.folders if partitions is None else {str(value) for value in partitions}
        )
        return [folders for name, folders in self.folders.items() if name in selected]


class ParquetStore(Store):
    """Stores result tables as Parquet under one root folder.

    Multiple jobs may overwrite partitions of a table concurrently. If two jobs merge loads into the
    same table concurrently, the slower one fails and can safely be retried.

    The last ``keep_versions`` versions of a table stay readable. Beyond that retention limit, the
    store deletes obsolete files that it wrote itself. It never deletes files from other runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_after: int = 16,
        keep_versions: int = 200,
    ) -> None:
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self._compact_after = compact_after
        self._keep_versions = keep_versions
        self._files = HadoopFileSystem(spark, self.root)
        # Per table, the folders committed by this instance and the last version to reference each.
        self._own: defaultdict[str, dict[str, int]] = defaultdict(dict)

    @classmethod
    def new(cls, spark: SparkSession) -> ParquetStore:
        """Create an empty store in a new folder on shared storage."""
        return cls(spark, unique_folder_path(spark, "results"))

    def read(
        self,
        table: Table,
        partitions: Collection[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        groups = self._current(table).folders_of(partitions)
        df = filter_matching_rows(
            self._scan(table, groups), table, matching if groups else None
        )
        if any(len(folders) > 1 for folders in groups):
            df = _combine_loads(table, df)
        return df.select(*table.fields)

    def partitions(self, table: Table) -> list[str]:
        return sorted(self._current(table).folders)

    def has_load(self, table: Table, load: Load) -> bool:
        return self._current(table).includes(load)

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[object] | None = None
    ) -> None:
        staged = self._save(table, table.conform(df), self._current(table))
        if partitions is not None and not staged.keys() <= set(map(str, partitions)):
            raise ValueError(
                f"Rows for {table.name} lie outside the partitions to replace."
            )
        # The new rows do not depend on existing data, so a conflicting commit is safe to retry.
        while True:
            version = self._current(table)
            for name in (
                list(version.folders) if partitions is None else map(str, partitions)
            ):
                version.folders.pop(name, None)
            version.folders |= {name: {folder: 1} for name, folder in staged.items()}
            with suppress(FileExistsError):
                return self._publish(table, version, staged)

    def unused_folders(self, table: Table) -> list[str]:
        """List the load folders that the current table version does not reference.

        These include orphaned folders from earlier runs. Call this only while no job is writing to
        the table, because an uncommitted load is also unreferenced.
        """
        referenced = self._current(table).load_folders()
        table_path = f"{self.root}/{table.name}"
        load_folders = [
            name for name in self._files.names(table_path) if name.startswith("load-")
        ]
        return sorted(
            f"{table_path}/{name}" for name in load_folders if name not in referenced
        )

    def _merge(self, table: Table, df: DataFrame, load: Load) -> None:
        version = self._current(table)
        # A stopped run that is still shutting down may have just committed this load.
        if version.includes(load):
            return
        if table.mode is not WriteMode.INSERT_MISSING or not version.folders:
            staged = self._save(table, df, version)
        elif table.partition is None and is_small_scan(existing_df := self.read(table)):
            staged = self._save(
                table, df.join(existing_df, [*table.keys], "anti"), version
            )
        else:
            with cached(df):
                staged = self._save(table, self._missing(table, df), version)
        for name, folder in staged.items():
            version.folders.setdefault(name, {})[folder] = 1
        version.loads[load.source] = load.number
        self._publish(table, version, staged)
        self._compact(table, version)

    def _compact(self, table: Table, version: _TableVersion) -> None:
        """Compact the newest folders of each partition with more than ``compact_after`` folders."""
        to_compact = {
            name: _select_folders_to_compact(folders)
            for name, folders in version.folders.items()
            if len(folders) > self._compact_after
        }
        if not to_compact:
            return
        df = _combine_loads(table, self._scan(table, to_compact.values()))
        staged = self._save(
            table, df if table.partition else df.hint("rebalance"), version
        )
        for name, tier in to_compact.items():
            load_count = sum(version.folders[name].pop(folder) for folder in tier)
            version.folders[name][staged[name]] = load_count
        self._publish(table, version, staged)

    def _missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Drop rows whose key already exists, scanning only the affected partitions."""
        partitions = (
            collect_partition_values(df, table.partition) if table.partition else None
        )
        existing_df = self.read(table, partitions, matching=df.select(*table.keys))
        return df.join(existing_df, list(table.keys), "left_anti")

    def _scan(self, table: Table, groups: Iterable[_Folders]) -> DataFrame:
        fields = {**table.fields, "_version": "bigint"}
        paths = [
            f"{self.root}/{table.name}/{folder}"
            for folders in groups
            for folder in folders
        ]
        if not paths:
            return create_literal_df(self.spark, fields, []).limit(0)
        return self.spark.read.schema(to_ddl(fields)).parquet(*paths)

    def _save(
        self, table: Table, df: DataFrame, base_version: _TableVersion
    ) -> dict[str, str]:
        """Stage ``df`` in an uncommitted load folder and return its folders by partition."""
        folder = f"load-{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        df = df.withColumn("_version", lit(base_version.number + 1).cast("bigint"))
        partition_cols = ["part"] if table.partition else []
        if table.partition:
            df = df.withColumn("part", col(table.partition)).hint("rebalance", "part")
        if table.lookup:
            df = df.sortWithinPartitions(*partition_cols, table.lookup)
        df.write.options(**get_parquet_options(table)).parquet(
            path, partitionBy=partition_cols
        )
        if table.partition is None:
            return {_UNPARTITIONED: folder}
        partition_folders = [
            name for name in self._files.names(path) if name.startswith("part=")
        ]
        if not partition_folders:
            self._files.remove_own(path)
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_folders
        }

    def _latest_number(self, table: Table) -> int:
        names = self._files.names(f"{self.root}/{table.name}/_versions")
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _current(self, table: Table) -> _TableVersion:
        if not (number := self._latest_number(table)):
            return _TableVersion()
        manifest = self._files.read_text(f"{self.root}/{table.name}/_versions/{number}")
        return _TableVersion(**json.loads(manifest))

    def _publish(
        self, table: Table, version: _TableVersion, staged: dict[str, str]
    ) -> None:
        """Commit a new version, or raise ``FileExistsError`` if another writer committed first."""
        if self._latest_number(table) != version.number:
            raise FileExistsError(f"Another writer has changed {table.name}.")
        version.number += 1
        table_path = f"{self.root}/{table.name}"
        owned = self._own[table.name]
        manifest = json.dumps(asdict(version))
        self._files.publish_text(
            f"{table_path}/_versions", str(version.number), manifest
        )

        new = {
            f"_versions/{version.number}",
            *(path.partition("/")[0] for path in staged.values()),
        }
        owned.update(
            dict.fromkeys(new | owned.keys() & version.load_folders(), version.number)
        )
        for folder, last_used in list(owned.items()):
            if last_used <= version.number - self._keep_versions:
                self._files.remove_own(f"{table_path}/{folder}")
                del owned[folder]


def _select_folders_to_compact(folders: _Folders) -> _Folders:
    """Select the newest folders, stopping before a much larger one to limit write amplification."""
    tier: _Folders = {}
    for folder, load_count in reversed(folders.items()):
        if len(tier) > 1 and load_count > 2 * sum(tier.values()):
            break
        tier[folder] = load_count
    return tier


def _combine_loads(table: Table, df: DataFrame) -> DataFrame:
    """Merge rows from multiple loads according to the table's write mode."""
    if table.mode is WriteMode.UPSERT_ADD:
        return df.groupBy(*table.keys).agg(
            *[F.sum(name).alias(name) for name in table.values]
        )
    if table.mode is WriteMode.UPSERT_REPLACE:
        latest_values = [max_by(name, "_version").alias(name) for name in table.values]
        return df.groupBy(*table.keys).agg(*latest_values)
    if table.mode is WriteMode.REPLACE_GROUPS:
        version_window = Window.partitionBy(*table.keys).orderBy(desc("_version"))
        return df.withColumn("_age", rank().over(version_window)).filter("_age = 1")
    return df
