"""Storage for the action log as a catalog table bucketed by session.

Actions are shuffled once on write, so later aggregations and joins by session avoid a shuffle.
Bucketing by session alone would send a very large session to a single task, so the bucket key also
includes a salt (the sub-bucket): 0 for normal sessions, and one of many values for hot sessions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, when, xxhash64

from footfall.operators.joins import HOT_KEY_ROWS, find_hot_keys
from footfall.sinks.catalog import overwrite_partitions
from footfall.sources.schemas import ACTION_FIELDS, SUB_BUCKET_COLUMN, to_ddl

ROWS_PER_BUCKET = 1_000_000
_SUB_BUCKETS_PER_BUCKET = 4


@dataclass(frozen=True)
class BucketedLog:
    """A table partitioned by date and delivery, with one file per bucket in each partition.

    A scan runs one task per bucket, so set ``buckets`` to a small multiple of the cluster's core
    count; an existing table keeps its bucket count. A session is treated as a hot key once it has
    roughly ``busy_rows`` rows in one delivery.
    """

    buckets: int = 1024
    busy_rows: int = HOT_KEY_ROWS

    @classmethod
    def sized_for(
        cls, log: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> BucketedLog:
        """Size the bucket count as a multiple of the core count so a bucket fits in task memory."""
        num_cores = log.sparkSession.sparkContext.defaultParallelism
        return cls(
            num_cores * max(math.ceil(log.count() / (num_cores * rows_per_bucket)), 1)
        )

    def store(
        self,
        actions: DataFrame,
        table_name: str,
        delivery: str,
        keys_like: DataFrame | None = None,
    ) -> None:
        """Write valid raw actions to ``table_name``, overwriting earlier attempts at the delivery.

        Pass ``keys_like`` to detect hot sessions from a DataFrame that has the same hot keys as
        ``actions`` but is cheaper to scan.
        """
        spark = actions.sparkSession
        bucket_key = f"(session_id, {SUB_BUCKET_COLUMN})"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(ACTION_FIELDS)}, {SUB_BUCKET_COLUMN} int, delivery string)"
            " USING parquet PARTITIONED BY (date, delivery)"
            f" CLUSTERED BY {bucket_key} SORTED BY {bucket_key} INTO {self.buckets:d} BUCKETS"
        )
        bucket_info = spark.sql(f"DESCRIBE EXTENDED {table_name}").filter(
            "col_name = 'Num Buckets'"
        )
        if not (bucket_row := bucket_info.first()):
            raise ValueError(f"The table {table_name} exists, but is not bucketed.")
        num_buckets = int(bucket_row.data_type)

        key_source = actions if keys_like is None else keys_like
        hot_session_hashes = find_hot_keys(key_source, ["session_id"], self.busy_rows)
        is_hot = xxhash64("session_id").isin(hot_session_hashes)
        # Hashing the input partition ID spreads even exact duplicates and is stable across retries.
        salt_hash = F.hash("action_time", spark_partition_id())
        salt = when(
            is_hot, pmod(salt_hash, lit(_SUB_BUCKETS_PER_BUCKET * num_buckets))
        ).otherwise(0)
        salted = actions.withColumns(
            {SUB_BUCKET_COLUMN: salt, "delivery": lit(delivery)}
        )
        overwrite_partitions(
            salted.repartition(num_buckets, "session_id", SUB_BUCKET_COLUMN), table_name
        )


def list_stored_deliveries(
    spark: SparkSession, table_name: str
) -> list[tuple[str, ...]]:
    """List a bucketed log's (date, delivery) partitions using only catalog metadata."""
    paths = [
        row.partition.split("/")
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    ]
    return [
        tuple(unquote(segment.partition("=")[2]) for segment in path) for path in paths
    ]
