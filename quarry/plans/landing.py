"""Land raw tables load by load, with an audit of what each load wrote."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions.time import BUSINESS_ZONE, instant_of, utc_date
from quarry.session import new_run_dir
from quarry.streaming.sensors import sent_at

AUDIT = "source_table string, load_date date, rows_written bigint, first_us bigint, last_us bigint"
LOADS_PER_JOB = 16


def sources() -> dict[str, tuple[Column | None, Column | None]]:
    """Per table the arrival time of a row and the time of its event; None where it has none."""
    month = instant_of(F.col("snapshot_month").cast("timestamp_ntz"), "UTC")
    return {
        "orders_raw": (F.col("loaded_at"), F.col("source_updated_at")),
        "product_snapshots": (F.col("loaded_at"), month),
        "store_snapshots": (F.col("loaded_at"), month),
        "user_loads": (F.col("loaded_at"), F.col("registered_at")),
        "posts": (F.col("loaded_at"), None),
        "order_events": (F.col("processed_at"), F.col("event_time")),
        "sensor_envelopes": (F.col("timestamp"), sent_at(F.col("value"))),
        "forecast_responses": (F.col("fetched_at"), F.col("fetched_at")),
        "store_hours": (F.col("generated_at"), instant_of("measured_at", BUSINESS_ZONE)),
        "trips": (None, F.col("pickup_ts")),
    }


def land(rows: DataFrame, name: str, arrival: Column | None, event_time: Column | None, folder: str) -> None:
    """Append ``rows`` as received to the landing table ``name``, one partition per load (a UTC day of arrival).

    The figures of each load are observed while it is written, a few loads to a job, and appended
    to the table's part of the audit beside the landing tables. Without an arrival time all rows are one load.
    """
    spark = rows.sparkSession
    day = utc_date(arrival) if arrival is not None else F.lit(None).cast("date")
    happened = F.unix_micros(event_time) if event_time is not None else F.lit(None).cast("bigint")
    marked = rows.withColumns({"load_date": day, "__us": happened})
    loads = [None] if arrival is None else [r[0] for r in marked.select("load_date").distinct().orderBy("load_date").collect()]
    for start in range(0, len(loads), LOADS_PER_JOB):
        group, seen = loads[start: start + LOADS_PER_JOB], Observation()
        figures = []
        for i, load in enumerate(group):
            own = F.col("load_date").eqNullSafe(F.lit(load).cast("date"))
            figures += [F.count_if(own).alias(f"rows{i}"), F.min(F.when(own, F.col("__us"))).alias(f"first{i}"),
                        F.max(F.when(own, F.col("__us"))).alias(f"last{i}")]
        (marked.where(within(arrival, group)).observe(seen, *figures).drop("__us")
         .write.mode("append").partitionBy("load_date").parquet(f"{folder}/landing/{name}"))
        found = seen.get
        lines = [(name, load, found[f"rows{i}"], found[f"first{i}"], found[f"last{i}"]) for i, load in enumerate(group)]
        spark.createDataFrame(lines, AUDIT).coalesce(1).write.mode("append").parquet(f"{folder}/load_audit/{name}")


def within(arrival: Column | None, days: list[dt.date | None]) -> Column:
    """Whether a row arrived on one of some neighbouring days; written so that file statistics can rule rows out."""
    if arrival is None:
        return F.lit(True)
    known = [d for d in days if d is not None]
    unknown = arrival.isNull() if None in days else F.lit(False)
    if not known:
        return unknown
    first, end = (F.lit(dt.datetime.combine(d, dt.time(), dt.timezone.utc)) for d in (known[0], known[-1] + dt.timedelta(days=1)))
    return unknown | ((arrival >= first) & (arrival < end))


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows of all landing tables below ``folder``; each table appends to a part of its own."""
    lines = spark.read.schema(AUDIT).option("recursiveFileLookup", True).parquet(f"{folder}/load_audit")
    return lines.select("source_table", "load_date", "rows_written", F.timestamp_micros("first_us").alias("first_event_time"),
                        F.timestamp_micros("last_us").alias("last_event_time"))


def load_audit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw table and return the audit: rows and range of event times of each load."""
    folder = new_run_dir(spark, "landing")
    with ThreadPoolExecutor(4) as pool:
        jobs = [pool.submit(land, tables.read(spark, root, name), name, arrival, happened, folder)
                for name, (arrival, happened) in sources().items()]
        for job in jobs:
            job.result()
    return read_audit(spark, folder)


def audit_sql(name: str, arrival: str, happened: str) -> str:
    return (f"SELECT '{name}' AS source_table, {arrival} AS load_date, COUNT(*) AS rows_written, MIN({happened}) AS first_event_time, "
            f"MAX({happened}) AS last_event_time FROM {name} GROUP BY ALL")


# The same result as DuckDB SQL (checked by tests).
LOAD_AUDIT_METRICS_SQL = " UNION ALL ".join(audit_sql(name, f"CAST(timezone('UTC', {at}) AS DATE)" if at else "CAST(NULL AS DATE)", happened)
                                            for name, at, happened in [
    ("orders_raw", "loaded_at", "source_updated_at"),
    ("product_snapshots", "loaded_at", "timezone('UTC', CAST(snapshot_month AS TIMESTAMP))"),
    ("store_snapshots", "loaded_at", "timezone('UTC', CAST(snapshot_month AS TIMESTAMP))"),
    ("user_loads", "loaded_at", "registered_at"), ("posts", "loaded_at", "CAST(NULL AS TIMESTAMPTZ)"),
    ("order_events", "processed_at", "event_time"),
    ("sensor_envelopes", "timestamp", "TRY_CAST(CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), "
                                      "'$.event_time') END AS TIMESTAMPTZ)"),
    ("forecast_responses", "fetched_at", "fetched_at"),
    ("store_hours", "generated_at", "timezone('Europe/Tallinn', measured_at)"), ("trips", "", "pickup_ts")])
