"""Session settings and the shared work folder.

Jobs write intermediate tables (histories, failures, clean rows, marts) into a
run folder below the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at storage every executor can reach; only a
local session may fall back to a fresh private folder.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at runtime
# (broadcasting small sides, splitting skewed partitions, merging tiny ones).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local,
    a private folder is created and registered; on a cluster an unset value is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="quarry-shared-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run below the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


@contextlib.contextmanager
def passing_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder for tables that only the next steps need; it is removed at the end."""
    folder = new_run_dir(spark, label)
    try:
        yield folder
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps start from stored files
    rather than recomputing the plan, and a lost executor only loses tasks.
    An existing path is an error: jobs write into fresh run folders.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(items: list[tuple[DataFrame, str]], parallel: int = 4) -> list[DataFrame]:
    """Write independent tables concurrently and return them read back, in order.

    Each write is its own Spark job; submitting them from separate threads lets
    the scheduler run their stages side by side instead of one after another.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
        futures = [pool.submit(write_table, df, path) for df, path in items]
        return [f.result() for f in futures]
