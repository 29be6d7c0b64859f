"""Result table definitions and the abstract interface for storing them."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime import run_concurrently

_LOG = logging.getLogger(__name__)


class WriteMode(Enum):
    """How incoming rows are merged with a table's existing rows."""

    APPEND = "add the rows"
    INSERT_MISSING = "add only the rows whose key is not there yet"
    UPSERT_ADD = "insert new keys and add to the counts of known keys"
    UPSERT_REPLACE = "insert new keys and overwrite known keys"
    REPLACE_GROUPS = "replace all rows that share a key with a written row"


@dataclass(frozen=True)
class Table:
    """A result table's schema, write mode and merge key.

    ``partition`` is a date or id column used for partition pruning. Rows with the same key must
    share a partition value. Key columns are never null. ``lookup`` is the key column used for point
    lookups that avoid a full scan. ``labels`` maps columns to their database names, and
    ``short_keys`` lists string keys that always fit in a database index.
    """

    name: str
    fields: dict[str, str]
    mode: WriteMode = WriteMode.APPEND
    keys: tuple[str, ...] = ()
    partition: str | None = None
    lookup: str | None = None
    labels: dict[str, str] = field(default_factory=dict)
    short_keys: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.fields if name not in self.keys]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.fields.items()
            ]
        )


@dataclass(frozen=True)
class Load:
    """The idempotency key for one batch of input, used to detect duplicate writes.

    A batch load has its own ``source`` name. A stream uses a single source and gives its
    micro-batches increasing numbers.
    """

    source: str
    number: int = 0

    @classmethod
    def unique(cls) -> Load:
        """Create a load with a unique source, for writes that are already idempotent."""
        return cls(uuid.uuid4().hex)


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a partition column as sorted strings."""
    values_df = df.select(column).distinct().selectExpr(f"string({column})")
    return sorted(value for (value,) in values_df.collect())


class Store(ABC):
    """A storage backend for result tables. Each write is atomic and applied once per load."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(
        self,
        table: Table,
        partitions: Collection[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's current contents. A table that has never been written is empty.

        ``partitions`` restricts the read to the given partition values. ``matching`` filters the
        result like a semi join on all of that DataFrame's columns, which must be key columns if
        the table has a key.
        """

    @abstractmethod
    def partitions(self, table: Table) -> list[str]:
        """List the table's partition values as strings."""

    @abstractmethod
    def has_load(self, table: Table, load: Load) -> bool:
        """Return whether a load has already been written to a table."""

    @abstractmethod
    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[object] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``, which may be empty."""

    @abstractmethod
    def _merge(self, table: Table, df: DataFrame, load: Load) -> None:
        """Atomically merge ``df`` using the table's write mode and record the load."""

    def write(self, table: Table, df: DataFrame, load: Load) -> None:
        """Write ``df`` using the table's write mode, unless this load was already written.

        For the two upsert modes, ``df`` must not contain duplicate keys.
        """
        if self.has_load(table, load):
            _LOG.warning("Skipped: %s already has %s.", table.name, load)
            return
        df = table.conform(df)
        if table.mode is WriteMode.INSERT_MISSING:
            df = df.dropDuplicates(list(table.keys))
        self._merge(table, df, load)

    def write_all(
        self, table_dfs: Sequence[tuple[Table, DataFrame]], load: Load
    ) -> None:
        """Write to several independent tables concurrently."""
        writes = [partial(self.write, table, df, load) for table, df in table_dfs]
        run_concurrently(self.spark, writes)
