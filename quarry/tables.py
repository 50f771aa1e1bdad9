"""Access to the raw tables of a warehouse folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "orders_raw", "product_snapshots", "store_snapshots", "order_events", "sensor_envelopes",
    "locations", "forecast_responses", "run_log", "store_hours", "user_loads", "posts", "trips",
)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of the folder ``root``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
