"""Temperature-sensor stream: decode queue records, land bronze, window and merge gold.

Queue records carry ``key``/``value`` bytes plus topic, partition, offset and
broker time. (partition, offset) identifies a record; redelivered records are
identical copies.

Two equivalent routes are offered:

* streaming: :func:`land_bronze` and :func:`window_stream` run as Structured
  Streaming queries with checkpoints and watermarks;
* batch: :func:`watermarked_windows` states the result a watermarked stream
  gives when fed one record per micro-batch in broker order, computed with a
  distributed prefix maximum, so the same answer is reproducible on a whole
  table without replaying it record by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import first_per_key
from quarry.session import shared_dir

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_ID = ["partition", "offset"]
ZONED_TIME = r"^\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)\s*$"
BROKER_ORDER = ["timestamp", "partition", "offset"]


def read_envelopes(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream queue records from Parquet files in ``folder`` (locally standing in for a topic)."""
    r = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a pattern, which may name files as well as folders of part files.
    return r.parquet(f"{folder}/{{{file_glob}}}")


def sent_at(value: Column) -> Column:
    """The event time inside a record's value; NULL unless it is ISO-8601 with a zone in readable JSON."""
    sent = F.try_variant_get(F.try_parse_json(value.cast("string")), "$.event_time", "string")
    return F.try_to_timestamp(F.when(sent.rlike(ZONED_TIME), sent))


def decode(envelopes: DataFrame) -> DataFrame:
    """Typed readings: sensor id, temperature (NULL kept), event time as an instant, broker time.

    Records whose JSON cannot be read, or whose event time is missing or not
    ISO-8601 with a zone, are dropped.
    """
    v = F.try_parse_json(F.col("value").cast("string"))
    return (envelopes.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        v.alias("__v"), F.try_variant_get(v, "$.sensor_id", "string").alias("sensor_id"),
        F.try_variant_get(v, "$.temperature", "double").alias("temperature"),
        sent_at(F.col("value")).alias("event_time"))
        .where(F.col("__v").isNotNull() & F.col("event_time").isNotNull()).drop("__v"))


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """Each (partition, offset) once."""
    return envelopes.dropDuplicates(RECORD_ID)


def minute_windows(readings: DataFrame, size: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Average (or min/max) temperature and record count per sensor and window."""
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return readings.groupBy("sensor_id", w.alias("w"))


def tumbling_summary(readings: DataFrame) -> DataFrame:
    g = minute_windows(readings).agg(F.avg("temperature").alias("avg_temperature"),
                                     F.count(F.lit(1)).alias("reading_count"))
    return g.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_temperature", "reading_count")


def prefix_max_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = greatest ``value`` over all rows strictly earlier in ``order`` (NULL for the first).

    Rows are range-partitioned on ``order`` (which must be unique) and
    checkpointed; each range gets the maximum of all earlier ranges from a
    one-row-per-range table, then a running maximum within the range.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()).checkpoint())
    per = ranged.groupBy("__pid").agg(F.max(value).alias("__pmax"))
    before = per.select("__pid", F.max("__pmax").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"))
    within = F.max(value).over(Window.partitionBy("__pid").orderBy(*order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(before), "__pid").withColumn("__within", within)
            .withColumn(out, F.greatest("__prior", "__within")).drop("__pid", "__prior", "__within"))


def watermarked_windows(readings: DataFrame, delay_seconds: int, size: str = "1 minute",
                        slide: str | None = None) -> DataFrame:
    """Window assignments that a watermark of ``delay_seconds`` keeps, one record per micro-batch.

    A record is ignored for a window ending at or before (greatest event time
    of earlier records in broker order - delay). Returns one row per kept
    (record, window) with ``window_start``/``window_end``.
    """
    with_wm = prefix_max_before(readings, ["broker_time", "partition", "offset"], "event_time", "__seen_max")
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    exploded = with_wm.withColumn("w", w)
    limit = F.col("__seen_max") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    kept = exploded.where(F.col("__seen_max").isNull() | (F.col("w.end") > limit))
    return kept.select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).drop(
        "w", "__seen_max")


def _earlier_batches(spark: SparkSession, path: str, batch_id: int):
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < F.lit(batch_id))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def land_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch to bronze: each (partition, offset) once across all batches.

    Records already landed by earlier batches are removed with an anti-join on
    (partition, offset); the earlier side is read only from the smallest offset
    of this batch on, so Parquet statistics skip old files. The batch's rows go
    to its own batch_id partition, so a replay after a restart replaces them.
    """
    spark = batch.sparkSession
    recs = distinct_records(batch)
    prior = _earlier_batches(spark, path, batch_id)
    if prior is not None:
        low = recs.agg(F.min("offset")).first()[0]
        if low is not None:
            seen = prior.where(F.col("offset") >= F.lit(low)).select("partition", "offset")
            recs = recs.join(seen, RECORD_ID, "left_anti")
    out = recs.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp",
                      F.lit(batch_id).cast("bigint").alias("batch_id"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(path))


def land_bronze(envelopes: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Land raw records in an append-only bronze Parquet table; a restart resumes at the checkpoint.

    Exactly once per record: redelivered copies are dropped within and across
    micro-batches without a watermark, so a late record is never lost.
    """
    w = (envelopes.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def merge_partials(batch: DataFrame, batch_id: int, bronze: str, path: str) -> None:
    """Land one micro-batch in ``bronze`` and store its per-sensor, per-minute sums and counts.

    Only the records that this batch added to bronze are summed, so a copy delivered in
    a later batch counts once. Rewriting the partition of a batch id replaces, never adds,
    so a replayed batch is harmless; the gold view sums the partials.
    """
    land_batch(batch, batch_id, bronze)
    landed = _earlier_batches(batch.sparkSession, bronze, batch_id + 1)
    if landed is None:
        return
    part = (minute_windows(decode(landed.where(F.col("batch_id") == F.lit(batch_id))))
            .agg(F.sum("temperature").alias("temperature_sum"), F.count("temperature").alias("temperature_count"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select("sensor_id", F.col("w.start").alias("window_start"), "temperature_sum", "temperature_count",
                    "reading_count", F.lit(batch_id).cast("bigint").alias("batch_id")))
    (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(path))


def gold_from_partials(partials: DataFrame) -> DataFrame:
    """Gold averages per sensor and minute from stored partial sums."""
    g = partials.groupBy("sensor_id", "window_start").agg(
        F.sum("temperature_sum").alias("temperature_sum"),
        F.sum("temperature_count").cast("bigint").alias("temperature_count"),
        F.sum("reading_count").cast("bigint").alias("reading_count"))
    return g.withColumn("avg_temperature", F.try_divide(F.col("temperature_sum"), F.col("temperature_count")))


def run_gold_merge(envelopes: DataFrame, bronze_path: str, partials_path: str, checkpoint: str) -> None:
    """Land bronze and merge gold as one stream, run to completion (``availableNow``)."""
    q = (envelopes.writeStream.foreachBatch(lambda df, bid: merge_partials(df, bid, bronze_path, partials_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def window_stream(readings: DataFrame, delay: str, size: str = "1 minute", slide: str | None = None,
                  stats: str = "avg") -> DataFrame:
    """The streaming form: watermark, window and aggregate (update or complete mode)."""
    r = readings.withWatermark("event_time", delay) if delay else readings
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    if stats == "avg":
        aggs = [F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("reading_count")]
    else:
        aggs = [F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
                F.count(F.lit(1)).alias("reading_count")]
    return r.groupBy("sensor_id", w.alias("w")).agg(*aggs).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *[a for a in (["avg_temperature"] if stats == "avg" else ["min_temperature", "max_temperature"])],
        "reading_count")


def run_live_windows(envelopes: DataFrame, path: str, checkpoint: str, delay: str = "5 minutes", size: str = "1 minute") -> None:
    """Keep per-sensor window averages in ``path`` from a stream of queue records, until it has no more.

    Readings older than ``delay`` before the newest one of earlier micro-batches are ignored, and
    the state of windows and records that old is dropped, so state stays bounded on an endless
    stream. Each micro-batch stores the windows that it changed; a replayed batch replaces its own.
    """
    readings = (decode(envelopes).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(RECORD_ID))

    def store(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    query = (window_stream(readings, "", size).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_windows(changes: DataFrame) -> DataFrame:
    """The newest state of every window that :func:`run_live_windows` stored."""
    newest = first_per_key(changes, ["sensor_id", "window_start", "window_end"], ["batch_id"], descending=True)
    return newest.drop("batch_id")


def consumer_lag(envelopes: DataFrame, committed: DataFrame) -> DataFrame:
    """End offset (greatest offset + 1) minus the committed offset, per topic partition."""
    ends = envelopes.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return ends.join(committed, ["topic", "partition"], "left").select(
        "topic", "partition", "end_offset", "committed_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def scratch(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder for a stream's table and checkpoint."""
    from quarry.session import new_run_dir
    shared_dir(spark)
    return new_run_dir(spark, label)



def watermark_dropped(readings: DataFrame, delay_seconds: int, size: str = "1 minute") -> DataFrame:
    """Records a watermark of ``delay_seconds`` ignores (one record per micro-batch in broker order).

    One row per ignored record and window, with how far behind the watermark it arrived.
    """
    with_wm = prefix_max_before(readings, ["broker_time", "partition", "offset"], "event_time", "__seen_max")
    w = with_wm.withColumn("w", F.window("event_time", size))
    limit = F.col("__seen_max") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    late = w.where(F.col("__seen_max").isNotNull() & (F.col("w.end") <= limit))
    return late.select("partition", "offset", "sensor_id", "event_time", "broker_time",
                       F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       ((F.unix_micros(limit) - F.unix_micros(F.col("w.end"))) / F.lit(1_000_000.0))
                       .alias("seconds_behind_watermark"))
