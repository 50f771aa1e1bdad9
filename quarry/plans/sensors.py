"""Sensor jobs over the queue records of the temperature topic.

Streaming jobs read the table's files as a file stream (standing in for the
topic), keep their state and progress in checkpoints below the shared folder,
and run to completion with ``availableNow``; results are read back from the
written tables, never collected.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.streaming.sensors import (decode, distinct_records, gold_from_partials, land_bronze, read_envelopes,
                                      run_gold_merge, scratch, watermarked_windows, window_stream)

TABLE = "sensor_envelopes"
# Watermark delays of the one-minute job and of the sliding-window job, seconds.
TUMBLING_DELAY_S = 300
SLIDING_DELAY_S = 180


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return read_envelopes(spark, root.rstrip("/"), f"{TABLE}.parquet")


def sensor_event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed sensor readings, each record once, without records lacking a usable event time."""
    r = decode(distinct_records(tables.read(spark, root, TABLE)))
    return r.select("partition", "offset", "sensor_id", "temperature", "event_time", "broker_time")


def sensor_tumbling_complete(spark: SparkSession, root: str) -> DataFrame:
    """One-minute average per sensor as a complete-mode stream without watermark.

    Each micro-batch rewrites the complete result table; the final table is
    read back.
    """
    work = scratch(spark, "sensor-tumbling")
    readings = decode(_stream(spark, root).dropDuplicates(["partition", "offset"]))
    agg = window_stream(readings, delay="")
    out = f"{work}/windows"

    def write_complete(df: DataFrame, batch_id: int) -> None:
        # Each micro-batch of a complete-mode query carries the whole result; it replaces the
        # table this same query wrote for the previous batch.
        df.write.mode("overwrite").parquet(out)

    q = (agg.writeStream.outputMode("complete").foreachBatch(write_complete)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def watermark_result(readings: DataFrame, delay_s: int, size: str, slide: str | None, stats: str) -> DataFrame:
    kept = watermarked_windows(readings, delay_s, size, slide)
    g = kept.groupBy("sensor_id", "window_start", "window_end")
    if stats == "avg":
        return g.agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("reading_count"))
    return g.agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
                 F.count(F.lit(1)).alias("reading_count"))


def sensor_stream_windows(spark: SparkSession, root: str) -> DataFrame:
    """Land bronze, merge gold partials, and publish one-minute averages under a five-minute watermark.

    One checkpointed stream writes bronze and gold; the published
    windows are those a watermarked stream keeps when fed one record per
    micro-batch in broker order.
    """
    work = scratch(spark, "sensor-stream")
    run_gold_merge(_stream(spark, root), f"{work}/bronze", f"{work}/gold_partials", f"{work}/checkpoint")
    bronze = spark.read.parquet(f"{work}/bronze").select(
        "topic", "partition", "offset", F.col("value").cast("binary").alias("value"), "timestamp")
    return watermark_result(decode(bronze), TUMBLING_DELAY_S, "1 minute", None, "avg")


def sensor_sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Two-minute windows every thirty seconds with min, max and count under a three-minute watermark."""
    readings = decode(distinct_records(tables.read(spark, root, TABLE)))
    return watermark_result(readings, SLIDING_DELAY_S, "2 minutes", "30 seconds", "minmax")


def sensor_bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Append-only bronze landing, run, stopped and restarted on the same checkpoint."""
    work = scratch(spark, "sensor-bronze")
    for _ in range(2):
        land_bronze(_stream(spark, root), f"{work}/bronze", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/bronze").select("topic", "partition", "offset", "key", "value", "timestamp")


def sensor_gold_merge(spark: SparkSession, root: str) -> DataFrame:
    """Gold per-minute averages merged from micro-batch partial sums; a replayed batch changes nothing."""
    work = scratch(spark, "sensor-gold")
    for _ in range(2):
        run_gold_merge(_stream(spark, root), f"{work}/bronze", f"{work}/partials", f"{work}/checkpoint")
    g = gold_from_partials(spark.read.parquet(f"{work}/partials"))
    return g.select("sensor_id", "window_start", "temperature_sum", "temperature_count", "reading_count",
                    "avg_temperature")




# --------------------------------------------------------------------------- the same results as DuckDB SQL (checked by tests)

READINGS_SQL_CTE = """
WITH d AS (SELECT DISTINCT ON (partition, "offset") * FROM sensor_envelopes),
j AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS doc FROM d),
r AS (SELECT partition, "offset", timestamp AS broker_time, json_extract_string(doc, '$.sensor_id') AS sensor_id,
             TRY_CAST(json_extract(doc, '$.temperature') AS DOUBLE) AS temperature,
             TRY_CAST(json_extract_string(doc, '$.event_time') AS TIMESTAMPTZ) AS event_time
      FROM j WHERE doc IS NOT NULL),
k AS (SELECT * FROM r WHERE event_time IS NOT NULL),
m AS (SELECT *, MAX(event_time) OVER (ORDER BY broker_time, partition, "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
             to_timestamp((epoch_us(event_time) - epoch_us(event_time) % 60000000) / 1e6) AS minute_start,
             to_timestamp((epoch_us(event_time) - epoch_us(event_time) % 30000000) / 1e6) AS slide_start
      FROM k)
"""

SENSOR_EVENT_DECODE_SQL = READINGS_SQL_CTE + """
SELECT partition, "offset", sensor_id, temperature, event_time, broker_time FROM k
"""

SENSOR_TUMBLING_COMPLETE_SQL = READINGS_SQL_CTE + """
SELECT sensor_id, minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end, AVG(temperature) AS avg_temperature,
       COUNT(*) AS reading_count FROM m GROUP BY 1, 2, 3
"""

SENSOR_GOLD_MERGE_SQL = READINGS_SQL_CTE + """
SELECT sensor_id, minute_start AS window_start, SUM(temperature) AS temperature_sum, COUNT(temperature) AS temperature_count,
       COUNT(*) AS reading_count, SUM(temperature) / NULLIF(COUNT(temperature), 0) AS avg_temperature FROM m GROUP BY 1, 2
"""

SENSOR_STREAM_WINDOWS_SQL = READINGS_SQL_CTE + """
SELECT sensor_id, minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end, AVG(temperature) AS avg_temperature,
       COUNT(*) AS reading_count
FROM m WHERE seen IS NULL OR minute_start + INTERVAL 1 MINUTE > seen - INTERVAL 5 MINUTE GROUP BY 1, 2, 3
"""

SENSOR_SLIDING_WINDOWS_SQL = READINGS_SQL_CTE + """
, w AS (SELECT *, slide_start - k * INTERVAL 30 SECOND AS ws FROM m, (SELECT unnest(range(0, 4)) AS k))
SELECT sensor_id, ws AS window_start, ws + INTERVAL 2 MINUTE AS window_end, MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature, COUNT(*) AS reading_count
FROM w WHERE seen IS NULL OR ws + INTERVAL 2 MINUTE > seen - INTERVAL 3 MINUTE GROUP BY 1, 2, 3
"""

SENSOR_BRONZE_LANDING_SQL = """
SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM sensor_envelopes
"""


def sensor_watermark_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Records the five-minute watermark of the one-minute job ignores, for auditing late delivery."""
    from quarry.streaming.sensors import watermark_dropped
    readings = decode(distinct_records(tables.read(spark, root, TABLE)))
    return watermark_dropped(readings, TUMBLING_DELAY_S, "1 minute")


SENSOR_WATERMARK_DROPPED_SQL = READINGS_SQL_CTE + """
SELECT partition, "offset", sensor_id, event_time, broker_time, minute_start AS window_start,
       minute_start + INTERVAL 1 MINUTE AS window_end,
       (epoch_us(seen - INTERVAL 5 MINUTE) - epoch_us(minute_start + INTERVAL 1 MINUTE)) / 1e6 AS seconds_behind_watermark
FROM m WHERE seen IS NOT NULL AND minute_start + INTERVAL 1 MINUTE <= seen - INTERVAL 5 MINUTE
"""
