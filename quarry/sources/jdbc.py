"""Relational database reads and bulk loads through Spark's JDBC source.

Reads are split into ``num_partitions`` range queries on a numeric key, so
executors read in parallel; writes batch inserts per task. The JDBC driver jar
must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, key: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table``; with ``key`` and its bounds the read is split into parallel ranges."""
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               num_partitions: int | None = None, properties: dict | None = None) -> None:
    """Bulk-load ``df`` into ``table`` with batched inserts (``num_partitions`` caps concurrent connections)."""
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)
