"""Read input tables from a folder of Parquet tables or from a catalog database."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from footfall.files import HadoopFileSystem
from footfall.runtime import configure_session
from footfall.sources.schemas import INPUT_TABLES, SUB_BUCKET_COLUMN, to_ddl

# Input size limit per micro-batch when a stored table is read as a stream.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_parquet(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """Read Parquet with an explicit schema, keeping its column order even for partition columns."""
    return spark.read.schema(to_ddl(fields)).parquet(path).select(*fields)


class Warehouse(ABC):
    """Provides access to the raw input tables by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = configure_session(spark)

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read one of ``INPUT_TABLES`` with its declared schema."""

    def action_log(self) -> DataFrame:
        """Return one row per search, click, order, payment or page view, including invalid rows."""
        return self.table("user_visit_action")

    def session_log(self) -> DataFrame:
        """Return ``action_log``, with the ``lane`` sub-bucket column if bucketed by session."""
        return self.action_log()

    def users(self) -> DataFrame:
        """Return one row per user account."""
        return self.table("user_info")

    def products(self) -> DataFrame:
        """Return one row per product."""
        return self.table("product_info")

    def tasks(self) -> DataFrame:
        """Return one row per analysis task, with its parameters as JSON."""
        return self.table("analysis_task")

    def ad_messages(self) -> DataFrame:
        """Return one row per archived ad-click message, including malformed messages."""
        return self.table("ad_click_log")

    def stored_blacklist(self) -> DataFrame:
        """Return users blacklisted by a previous ad job run; may contain duplicates and nulls."""
        return self.table("stored_ad_blacklist")

    def stored_user_counts(self) -> DataFrame:
        """Return click counts per date, user and ad from a previous ad job run."""
        return self.table("stored_ad_user_count")

    def stored_ad_stat(self) -> DataFrame:
        """Return click counts per date, province, city and ad from a previous ad job run."""
        return self.table("stored_ad_stat")


class FolderWarehouse(Warehouse):
    """Tables stored as ``<folder>/<table>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/{name}.parquet", INPUT_TABLES[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's files in place as a stream, for jobs that tolerate out-of-order rows."""
        path = f"{self.folder}/{name}.parquet"
        if HadoopFileSystem(self.spark, path).is_file(path):
            # The file source treats a plain path as a folder, so use a glob to match a single file.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


class CatalogWarehouse(Warehouse):
    """Tables registered in a database of the Spark session's catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self.database = database

    def table(self, name: str) -> DataFrame:
        return self._declared(name).drop(SUB_BUCKET_COLUMN)

    def session_log(self) -> DataFrame:
        return self._declared("user_visit_action")

    def _declared(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.database}.{name}")
        cast_exprs = [
            f"CAST(`{col}` AS {dtype})" for col, dtype in INPUT_TABLES[name].items()
        ]
        return df.selectExpr(*cast_exprs, *{SUB_BUCKET_COLUMN}.intersection(df.columns))
