"""Streams agree with batch, across several micro-batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import events
from quarry.streaming import sensors
from quarry.streaming.events import EVENT_SCHEMA, live_summary, live_totals, read_event_stream, run_event_worker


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one file per chunk."""
    ranked = df.withColumn("__chunk", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.parquet(f"{folder}/chunk_{i:03d}")


def _deliver(chunks: str, chunk_no: int, src: str) -> None:
    """Copy one chunk into the source folder; its modification time orders it after earlier chunks."""
    for f in os.listdir(f"{chunks}/chunk_{chunk_no:03d}"):
        if f.endswith(".parquet"):
            target = f"{src}/c{chunk_no}_{f}"
            shutil.copy(f"{chunks}/chunk_{chunk_no:03d}/{f}", target)
            stamp = time.time() - 1000 + chunk_no * 10
            os.utime(target, (stamp, stamp))


def test_event_worker_stream_equals_batch_across_restart(spark, small):
    work = tempfile.mkdtemp(prefix="worker-test-")
    log = spark.read.parquet(f"{small}/order_events.parquet")
    src = f"{work}/src"
    _split(log, "event_sequence", 4, f"{work}/chunks")
    os.makedirs(src)
    for i in (1, 2):
        _deliver(f"{work}/chunks", i, src)
    stream = read_event_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    run_event_worker(stream, f"{work}/out", f"{work}/ckpt")
    for i in (3, 4):
        _deliver(f"{work}/chunks", i, src)
    stream = read_event_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    run_event_worker(stream, f"{work}/out", f"{work}/ckpt")
    fact = spark.read.parquet(f"{work}/out/order_fact")
    assert fact.select("batch_id").distinct().count() == 4
    got = live_summary(fact)
    want = live_summary(events.valid_orders(spark, small))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    live = live_totals(spark.read.parquet(f"{work}/out/live_partials"))
    assert live.exceptAll(want).count() == 0
    assert fact.groupBy("event_id").count().where("count > 1").count() == 0


def test_bronze_restart_adds_no_duplicates(spark, small):
    work = tempfile.mkdtemp(prefix="bronze-test-")
    env = spark.read.parquet(f"{small}/sensor_envelopes.parquet")
    env.union(env.limit(50)).coalesce(1).write.parquet(f"{work}/src/a")
    q = sensors.land_bronze(sensors.read_envelopes(spark, f"{work}/src/a"), f"{work}/bronze", f"{work}/ckpt")
    q.awaitTermination()
    q = sensors.land_bronze(sensors.read_envelopes(spark, f"{work}/src/a"), f"{work}/bronze", f"{work}/ckpt")
    q.awaitTermination()
    landed = spark.read.parquet(f"{work}/bronze")
    assert landed.count() == env.dropDuplicates(["partition", "offset"]).count()
    assert landed.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_watermark_keeps_everything_without_late_records(spark):
    """Made-up readings in order: with no late record the watermark drops nothing."""
    import datetime as dt
    rows = [("s1", 20.0, dt.datetime(2026, 1, 1, 10, m), dt.datetime(2026, 1, 1, 10, m), 0, m) for m in range(10)]
    df = spark.createDataFrame(rows, "sensor_id string, temperature double, event_time timestamp, "
                                     "broker_time timestamp, partition int, offset long")
    kept = sensors.watermarked_windows(df, 300)
    assert kept.count() == 10


def test_watermark_drops_late_record(spark):
    """Made-up readings: one record arrives 20 minutes after later ones and its window has expired."""
    import datetime as dt
    t = dt.datetime(2026, 1, 1, 10, 0)
    rows = [("s1", 20.0, t, t, 0, 0),
            ("s1", 21.0, t + dt.timedelta(minutes=30), t + dt.timedelta(minutes=30), 0, 1),
            ("s1", 22.0, t + dt.timedelta(minutes=10), t + dt.timedelta(minutes=31), 0, 2),
            ("s1", 23.0, t + dt.timedelta(minutes=27), t + dt.timedelta(minutes=32), 0, 3)]
    df = spark.createDataFrame(rows, "sensor_id string, temperature double, event_time timestamp, "
                                     "broker_time timestamp, partition int, offset long")
    kept = {r.offset for r in sensors.watermarked_windows(df, 300).collect()}
    assert kept == {0, 1, 3}


def test_microbatch_loader_rerun_inserts_nothing(spark, small):
    from quarry.plans.events import microbatch_load
    target = tempfile.mkdtemp(prefix="microbatch-test-") + "/tables"
    log = spark.read.parquet(f"{small}/order_events.parquet")
    first = microbatch_load(log, target).count()
    audit_rows = spark.read.parquet(f"{target}/load_audit").count()
    again = microbatch_load(log, target)
    assert again.count() == first
    audit = spark.read.parquet(f"{target}/load_audit")
    assert audit.count() == audit_rows + 1
    last = audit.orderBy(F.desc("batch_no")).first()
    assert (last.status, last.rows, last.min_event_time) == ("skipped", 0, None)
    cursors = [r.cursor for r in spark.read.parquet(f"{target}/cursor").collect()]
    assert len(set(cursors)) == 1 and cursors[0] == log.where("event_type = 'order_created'").agg(
        F.max("event_sequence")).first()[0]
    audit = spark.read.parquet(f"{target}/load_audit")
    assert audit.where("status = 'skipped'").where("rows <> 0").count() == 0


def test_watermark_kept_plus_dropped_is_everything(spark, medium):
    env = spark.read.parquet(f"{medium}/sensor_envelopes.parquet")
    readings = sensors.decode(sensors.distinct_records(env))
    kept = sensors.watermarked_windows(readings, 300).select("partition", "offset")
    dropped = sensors.watermark_dropped(readings, 300).select("partition", "offset")
    assert kept.count() + dropped.count() == readings.count()
    assert kept.intersect(dropped).count() == 0


def test_worker_knows_orders_and_events_of_earlier_batches_without_reading_them(spark, tmp_path):
    """Made-up events: a redelivery and a repeated order in later micro-batches, and two events for one order in one batch."""
    import datetime as dt
    import json

    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def event(number, order, quantity=1):
        body = {"order_id": order, "store_id": "ST-1", "product_id": "P-1", "quantity": quantity, "unit_price_eur": "2.00"}
        return (f"e{number}", number, "order_created", "ST-1", at, json.dumps(body), at)

    batches = [[event(1, "A"), event(4, "B", 5), event(3, "B", 3), event(2, "C", 0)],
               [event(1, "A"), event(5, "A"), event(6, "C"), event(7, None)], [event(8, "C"), event(4, "B", 5), event(9, "D")]]
    src = f"{tmp_path}/src"
    os.makedirs(src)
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/chunks/chunk_{n:03d}")
        _deliver(f"{tmp_path}/chunks", n, src)
        run_event_worker(read_event_stream(spark, src), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        if n == 1:  # what earlier batches wrote is out of reach now
            os.rename(f"{tmp_path}/out", f"{tmp_path}/first")

    def read(name):
        return [r for part in ("first", "out") for r in spark.read.parquet(f"{tmp_path}/{part}/{name}").collect()]

    assert sorted((r.event_id, r.order_id, r.batch_id) for r in read("order_fact")) == [
        ("e1", "A", 0), ("e3", "B", 0), ("e6", "C", 1), ("e9", "D", 2)]
    assert sorted((r.event_id, r.reason) for r in read("dead_letters")) == [
        ("e2", "invalid_quantity"), ("e4", "duplicate_order_id"), ("e5", "duplicate_order_id"), ("e7", "missing_order_id"),
        ("e8", "duplicate_order_id")]


def test_live_windows_ignore_late_readings_and_repeated_records(spark, tmp_path):
    """Made-up readings in four micro-batches; window 10:00 is revised while it is open, then closed."""
    import datetime as dt

    def record(offset, minute, second, temperature):
        value = f'{{"sensor_id": "s", "temperature": {temperature}, "event_time": "2026-01-01T10:{minute:02d}:{second:02d}Z"}}'
        return (bytearray(b"s"), bytearray(value.encode()), "t", 0, offset, dt.datetime(2026, 1, 1, 11), 0)

    batches = [[record(0, 0, 5, 10), record(1, 2, 0, 1)], [record(0, 0, 5, 10), record(2, 0, 30, 20)],
               [record(3, 30, 0, 5)], [record(4, 0, 45, 99), record(5, 31, 0, 7), record(3, 30, 0, 5)]]
    seen = []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, sensors.ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/src/part-{n}")
        stream = sensors.read_envelopes(spark, f"{tmp_path}/src", "part-*")
        sensors.run_live_windows(stream, f"{tmp_path}/windows", f"{tmp_path}/checkpoint")
        now = sensors.current_windows(spark.read.parquet(f"{tmp_path}/windows"))
        seen.append({r.window_start.minute: (r.avg_temperature, r.reading_count) for r in now.collect()})
    assert seen == [{0: (10.0, 1), 2: (1.0, 1)}, {0: (15.0, 2), 2: (1.0, 1)}, {0: (15.0, 2), 2: (1.0, 1), 30: (5.0, 1)},
                    {0: (15.0, 2), 2: (1.0, 1), 30: (5.0, 1), 31: (7.0, 1)}]
