"""Order-event processing: decoding, validation, lateness and the live summary.

The row-wise steps are plain column expressions, so the same functions serve a
batch DataFrame and a streaming one. Only deduplication differs: a batch keeps
the copy with the lowest sequence by aggregation, a stream keeps the first copy
it sees with ``dropDuplicates`` state (copies are identical, so both agree).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import seconds_between
from quarry.operators.relational import first_per_key, spread_null_key

CREATED = "order_created"
CANCELLED = "order_cancelled"
# Event types the log may carry, exact case.
ACCEPTED_EVENT_TYPES = [CREATED, CANCELLED]
# An event processed more than this many seconds after it happened is late (exactly 120 s is on time).
LATE_AFTER_SECONDS = 120

# Dead-letter reasons, in the order the checks run.
REASONS = ["invalid_json", "unsupported_event_type", "missing_order_id", "missing_store_id", "missing_product_id",
           "invalid_quantity", "invalid_price", "duplicate_order_id"]

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def dedupe_events(events: DataFrame, key: str = "event_id", order: str = "event_sequence") -> DataFrame:
    """Each event id once: the copy with the lowest sequence (batch) or the first seen (stream)."""
    if events.isStreaming:
        return events.dropDuplicates([key])
    return first_per_key(events, [key], [order])


def _text(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "string")


def _blank(c: Column) -> Column:
    """True when the text is absent or blank after trimming."""
    return F.coalesce(F.trim(c) == "", F.lit(True))


def parse_order_payload(events: DataFrame) -> DataFrame:
    """Typed fields of the JSON payload and the first failing check of each event.

    Adds ``order_id``, ``store_id``, ``product_id`` (text as sent), ``quantity``
    (a JSON number truncated to an integer; text is not a quantity),
    ``unit_price_eur`` (half-even to two places, after the > 0 check; a price too
    large for its column is invalid),
    ``reason`` (NULL when the event passes) and ``is_valid``. The repeated-order
    check needs other events and is added by :func:`flag_repeated_orders`.
    """
    v = F.try_parse_json("payload")
    qtype = F.schema_of_variant(F.try_variant_get(v, "$.quantity", "variant"))
    qnum = F.when(qtype.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$.quantity", "double"))
    qint = F.when(qnum.isNotNull() & (F.abs(qnum) < F.lit(2.0 ** 31)), qnum.cast("bigint"))
    price = _text(v, "unit_price_eur").try_cast("decimal(38,18)")
    cents = F.bround(F.col("__price"), 2).try_cast("decimal(10,2)")
    out = events.withColumns({
        "__v": v,
        "order_id": _text(v, "order_id"),
        "store_id": _text(v, "store_id"),
        "product_id": _text(v, "product_id"),
        "quantity": qint.cast("int"),
        "__price": price,
    })
    reason = (F.when(F.col("__v").isNull(), F.lit("invalid_json"))
              .when(F.coalesce(F.col("event_type") != F.lit(CREATED), F.lit(True)), F.lit("unsupported_event_type"))
              .when(_blank(F.col("order_id")), F.lit("missing_order_id"))
              .when(_blank(F.col("store_id")), F.lit("missing_store_id"))
              .when(_blank(F.col("product_id")), F.lit("missing_product_id"))
              .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("invalid_quantity"))
              .when(F.coalesce(F.col("__price") <= 0, F.lit(True)) | cents.isNull(), F.lit("invalid_price")))
    return (out.withColumn("reason", reason)
            .withColumn("unit_price_eur", cents)
            .withColumn("is_valid", F.col("reason").isNull())
            .drop("__v", "__price"))


def flag_repeated_orders(parsed: DataFrame, drop: bool = False) -> DataFrame:
    """Mark a valid event whose order id an earlier valid event (by sequence) already created.

    The earliest sequence per order id is a grouped minimum (partial
    aggregation before the shuffle), joined back on the order id.
    With ``drop``, such events are left out instead. That takes one shuffle and no join:
    Spark applies ``rank = 1`` before the shuffle too, so an id with many events stays cheap.
    """
    if drop:
        # An event without a sequence is no repeat, so it gets a key of its own.
        key = spread_null_key(F.when(F.col("is_valid") & F.col("event_sequence").isNotNull(), F.col("order_id")),
                              F.col("event_id"))
        rank = F.rank().over(Window.partitionBy("__key").orderBy("event_sequence"))
        return parsed.withColumn("__key", key).withColumn("__rank", rank).where("__rank = 1").drop("__key", "__rank")
    first = (parsed.where("is_valid").groupBy(F.col("order_id").alias("__oid"))
             .agg(F.min("event_sequence").alias("__first_seq")))
    # Only valid events look up their order; the others (often the bulk of a log, with
    # NULL order ids) get distinct never-matching keys instead of piling into one partition.
    key = spread_null_key(F.when(F.col("is_valid"), F.col("order_id")), F.col("event_id"))
    j = parsed.withColumn("__key", key).join(first, F.col("__key") == first["__oid"], "left")
    repeated = F.col("is_valid") & (F.col("event_sequence") > F.col("__first_seq"))
    return (j.withColumn("reason", F.when(repeated, F.lit("duplicate_order_id")).otherwise(F.col("reason")))
            .withColumn("is_valid", F.col("reason").isNull()).drop("__key", "__oid", "__first_seq"))


def validate_events(events: DataFrame, repeated_orders: bool = True, valid_columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate, parse and check every event; one row per event id with ``is_valid`` and ``reason``.

    With ``valid_columns``, only valid events are returned, with these columns. Other event types are then
    left out in the scan (all copies of an event have one type), and payloads are parsed before the shuffle
    by event id, which carries the few typed fields instead of the JSON text.
    """
    if valid_columns is not None:
        needed = dict.fromkeys(["event_id", "event_sequence", "is_valid", "order_id", *valid_columns])
        created = parse_order_payload(events.where(F.col("event_type") == CREATED)).select(*needed)
        valid = dedupe_events(created).where("is_valid")
        return (flag_repeated_orders(valid, drop=True) if repeated_orders else valid).select(*valid_columns)
    parsed = parse_order_payload(dedupe_events(events))
    return flag_repeated_orders(parsed) if repeated_orders else parsed


def line_amount(qty: str = "quantity", price: str = "unit_price_eur") -> Column:
    """Quantity times the rounded unit price."""
    return (F.col(qty) * F.col(price)).cast("decimal(18,2)")


def late_flag(processed: str = "processed_at", happened: str = "event_time",
              seconds: int = LATE_AFTER_SECONDS) -> Column:
    """True when an event was processed more than ``seconds`` after it happened."""
    return seconds_between(happened, processed) > F.lit(float(seconds))


def live_summary(valid: DataFrame) -> DataFrame:
    """Running count, quantity, amount and latest event time per store and product."""
    return valid.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_amount()).cast("decimal(18,2)").alias("total_amount"),
        F.max("event_time").alias("last_event_time"))


# --------------------------------------------------------------------------- streaming worker

EVENT_SCHEMA = ("event_id string, event_sequence bigint, event_type string, event_key string, "
                "event_time timestamp, payload string, processed_at timestamp")


def read_event_stream(spark, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    """Stream order events from Parquet files in ``folder`` (locally standing in for the queue)."""
    r = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a pattern, which may name files as well as folders of part files.
    return r.parquet(f"{folder}/{{{file_glob}}}")


def arrivals(events: DataFrame) -> DataFrame:
    """What a micro-batch brings for the first time: events, and in rows of their own (``new_order``) order ids.

    Both are recognised by keyed streaming state, so no stored table is read back. The ids of
    orders come from valid events only.
    """
    orders = parse_order_payload(events).where("is_valid").select("order_id").dropDuplicates(["order_id"])
    return events.dropDuplicates(["event_id"]).unionByName(orders.withColumnRenamed("order_id", "new_order"),
                                                           allowMissingColumns=True)


def judge_arrivals(batch: DataFrame) -> DataFrame:
    """Parsed events of one micro-batch, with repeated orders marked.

    An order is new if its id arrived in this batch for the first time; of several valid
    events for it, the one with the lowest sequence creates it.
    """
    parsed = parse_order_payload(batch)
    own = F.when(F.col("is_valid"), F.col("order_id"))
    by_order = Window.partitionBy("__order")
    marked = parsed.withColumn("__order", F.coalesce("new_order", spread_null_key(own, F.col("event_id")))).withColumns({
        "__new": F.max("new_order").over(by_order),
        "__first": F.min(F.when(F.col("is_valid"), F.col("event_sequence"))).over(by_order)})
    repeated = F.col("is_valid") & (F.col("__new").isNull() | (F.col("event_sequence") > F.col("__first")))
    return (marked.where(F.col("new_order").isNull())
            .withColumn("reason", F.when(repeated, F.lit("duplicate_order_id")).otherwise(F.col("reason")))
            .withColumn("is_valid", F.col("reason").isNull()).drop("__order", "__new", "__first", "new_order"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def apply_event_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Apply one micro-batch of :func:`arrivals` to the worker's tables.

    Every output is partitioned by ``batch_id`` and a batch rewrites only its
    own partition, so a batch replayed after a restart replaces what it wrote
    before: each event counts once.
    """
    spark = batch.sparkSession
    parsed = judge_arrivals(batch)
    _write_batch(parsed, f"{out}/processed", batch_id)
    stored = spark.read.parquet(f"{out}/processed").where(F.col("batch_id") == batch_id).drop("batch_id")
    valid = stored.where("is_valid")
    _write_batch(valid.select("event_id", "event_sequence", "order_id", "store_id", "product_id", "quantity",
                              "unit_price_eur", "event_time", "processed_at", late_flag().alias("is_late")),
                 f"{out}/order_fact", batch_id)
    _write_batch(stored.where(~F.col("is_valid")).select("event_id", "event_type", "payload", "reason"),
                 f"{out}/dead_letters", batch_id)
    _write_batch(stored.where(late_flag()).select(
        "event_id", "event_type", "event_key", "event_time", "processed_at",
        seconds_between("event_time", "processed_at").alias("delay_seconds")), f"{out}/late_events", batch_id)
    _write_batch(live_summary(valid), f"{out}/live_partials", batch_id)


def run_event_worker(events: DataFrame, out: str, checkpoint: str) -> None:
    """Run the worker stream to completion (``availableNow``); rerunning resumes at the checkpoint.

    The checkpoint also holds the ids of all events and orders seen so far.
    """
    q = (arrivals(events).writeStream.foreachBatch(lambda df, bid: apply_event_batch(df, bid, out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def live_totals(partials: DataFrame) -> DataFrame:
    """The live per-store, per-product totals: the sum of every micro-batch's partial totals."""
    return partials.groupBy("store_id", "product_id").agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
        F.max("last_event_time").alias("last_event_time"))


def reconcile(live: DataFrame, batch: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Live against batch figures per key; a key on one side only is a mismatch."""
    lv = live.select(*keys, *[F.col(m).alias(f"live_{m}") for m in measures], F.lit(True).alias("__l"))
    bt = batch.select(*keys, *[F.col(m).alias(f"batch_{m}") for m in measures], F.lit(True).alias("__b"))
    j = lv.join(bt, keys, "full")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"live_{m}").eqNullSafe(F.col(f"batch_{m}"))
    status = (F.when(F.col("__l").isNull(), "batch_only").when(F.col("__b").isNull(), "live_only")
              .when(same, "match").otherwise("mismatch"))
    return j.withColumn("status", status).drop("__l", "__b")


def enrich_stream(events: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a (streaming or batch) event frame to a static lookup table on ``key``.

    The lookup is re-read for every micro-batch; when it is small the planner
    broadcasts it, so the stream side is never shuffled.
    """
    return events.join(lookup, key, "left")
