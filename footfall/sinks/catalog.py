"""Result tables in the Spark catalog, which SQL users can query by name without an export.

These are plain partitioned tables containing only business columns. Writes use dynamic partition
overwrite to replace the affected partitions and leave all other partitions' files unchanged.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.runtime import cached, unique_folder_path
from footfall.sinks.lookups import get_parquet_options, filter_matching_rows
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sources.schemas import to_ddl

_PENDING_PROPERTY = "footfall.pending"


def overwrite_partitions(rows: DataFrame, table_name: str) -> None:
    """Overwrite the partitions of a catalog table that are present in ``rows``.

    ``insertInto`` reads the partition overwrite mode only from the session config, so dynamic mode
    is enabled on the session.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows.select(*spark.table(table_name).columns).write.insertInto(
        table_name, overwrite=True
    )


def quote_sql_literal(value: object) -> str:
    """Quote and escape a value as a Spark SQL string literal."""
    return "'{}'".format(str(value).replace("\\", "\\\\").replace("'", "\\'"))


class CatalogStore(Store):
    """Result tables in a ``namespace``, which is created at ``location`` if it does not exist.

    Plain tables are not transactional, so a merge first stages the updated partitions in
    ``<table>_pending``, then records the load in the table properties, and only then overwrites.
    If the merge fails after the load is recorded, the next access to the table completes it.

    A merge rewrites whole partitions, which suits reports and batch loads better than low-latency
    streaming. Each table supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        super().__init__(spark)
        self.namespace = namespace
        location_clause = f"LOCATION {quote_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")

    @classmethod
    def new(cls, spark: SparkSession) -> CatalogStore:
        """Create a store with an empty namespace backed by a new folder on shared storage."""
        return cls(
            spark, f"footfall_{uuid.uuid4().hex}", unique_folder_path(spark, "catalog")
        )

    def read(
        self,
        table: Table,
        partitions: Collection[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        self._open(table)
        self.spark.catalog.refreshTable(self._name(table))
        rows = self.spark.table(self._name(table))
        if table.fields.get(table.partition) == "string":
            # The catalog stores an empty string partition value as null.
            rows = rows.fillna("", table.partition)
        if partitions is not None:
            rows = rows.filter(
                col(table.partition).cast("string").isin([*map(str, partitions)])
            )
        return table.conform(filter_matching_rows(rows, table, matching))

    def partitions(self, table: Table) -> list[str]:
        return collect_partition_values(self.read(table), table.partition)

    def has_load(self, table: Table, load: Load) -> bool:
        return _is_load_applied(self._open(table), load)

    def overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[object] | None = None,
    ) -> None:
        self._open(table)
        if table.partition is None:
            return self._replace_safely(table, table.conform(rows), {})
        with cached(table.conform(rows)) as rows:
            input_partitions = set(collect_partition_values(rows, table.partition))
            if partitions is None:
                partitions = [*self.partitions(table), *input_partitions]
            target_partitions = set(map(str, partitions))
            if not input_partitions <= target_partitions:
                raise ValueError(
                    f"Rows for {table.name} lie outside the partitions to replace."
                )
            self._insert(table, rows)
        if stale_partitions := [
            quote_sql_literal(value) if value else "NULL"
            for value in sorted(target_partitions - input_partitions)
        ]:
            specs = ", ".join(
                f"PARTITION (`{table.partition}` = {value})"
                for value in stale_partitions
            )
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {specs}")

    def _merge(self, table: Table, rows: DataFrame, load: Load) -> None:
        # A stopped run that is still shutting down may have just committed this load.
        if _is_load_applied(self._open(table), load):
            return
        with cached(rows):
            affected_partitions = (
                collect_partition_values(rows, table.partition)
                if table.partition
                else None
            )
            merged = _apply_write_mode(
                table, rows, self.read(table, affected_partitions)
            )
            self._replace_safely(table, merged, {_load_property_key(load): load.number})

    def _replace_safely(
        self, table: Table, rows: DataFrame, properties: Mapping[str, object]
    ) -> None:
        rows.write.saveAsTable(
            f"{self._name(table)}_pending", format="parquet", mode="overwrite"
        )
        self._set_properties(table, {**properties, _PENDING_PROPERTY: "true"})
        self._complete(table)

    def _complete(self, table: Table) -> None:
        staging_table = f"{self._name(table)}_pending"
        self._insert(table, self.spark.table(staging_table))
        self._set_properties(table, {_PENDING_PROPERTY: "false"})
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _insert(self, table: Table, rows: DataFrame) -> None:
        partition_columns = [table.partition] if table.partition else []
        rows = rows.hint("rebalance", *partition_columns)
        if table.lookup:
            rows = rows.sortWithinPartitions(*partition_columns, table.lookup)
        overwrite_partitions(rows, self._name(table))

    def _open(self, table: Table) -> dict[str, str]:
        """Create the table if missing, complete any pending merge, and return its properties."""
        if not self.spark.catalog.tableExists(table_name := self._name(table)):
            partition_clause = (
                f"PARTITIONED BY (`{table.partition}`)" if table.partition else ""
            )
            options_clause = (
                f"OPTIONS ({_format_properties(get_parquet_options(table))})"
                if table.lookup
                else ""
            )
            schema_ddl = to_ddl(table.fields)
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {options_clause} {partition_clause}"
            )
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
        if properties.get(_PENDING_PROPERTY) == "true":
            self._complete(table)
        return properties

    def _set_properties(self, table: Table, properties: Mapping[str, object]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def _name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}"


def _format_properties(properties: Mapping[str, object]) -> str:
    return ", ".join(
        f"{quote_sql_literal(key)} = {quote_sql_literal(value)}"
        for key, value in properties.items()
    )


def _load_property_key(load: Load) -> str:
    return f"footfall.load.{hashlib.sha256(load.source.encode()).hexdigest()}"


def _is_load_applied(properties: Mapping[str, str], load: Load) -> bool:
    return int(properties.get(_load_property_key(load), -1)) >= load.number


def _apply_write_mode(
    table: Table, new_rows: DataFrame, existing_rows: DataFrame
) -> DataFrame:
    """Merge new and existing rows according to the table's write mode."""
    keys = list(table.keys)
    if table.mode is WriteMode.APPEND:
        return new_rows.unionByName(existing_rows)
    if table.mode is WriteMode.UPSERT_ADD:
        sums = [F.sum(column).alias(column) for column in table.values]
        return new_rows.unionByName(existing_rows).groupBy(*keys).agg(*sums)
    if table.mode is WriteMode.INSERT_MISSING:
        return new_rows.join(existing_rows, keys, "left_anti").unionByName(
            existing_rows
        )
    return new_rows.unionByName(existing_rows.join(new_rows, keys, "left_anti"))
