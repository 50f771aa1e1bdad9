"""Inputs at the edge of a rule, with worked answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.operators.privacy import analyze_audit_log
from quarry.plans.warehouse import build_dimension
from quarry.sources.files import compact, read_json, write_partitioned
from quarry.streaming import events, sensors


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_a_table_stored_as_file_or_folder(spark, small, tmp_path, as_folder):
    root = small
    if as_folder:
        root = str(tmp_path)
        spark.read.parquet(f"{small}/order_events.parquet").repartition(3).write.parquet(f"{root}/order_events.parquet")
    stream = events.read_event_stream(spark, root, "order_events.parquet")
    name = f"seen_{as_folder}"
    stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination(60)
    assert spark.table(name).count() == spark.read.parquet(f"{small}/order_events.parquet").count()


def test_large_quantities_and_prices(spark):
    def payload(quantity, price):
        return json.dumps({"order_id": "o", "store_id": "s", "product_id": "p", "quantity": quantity, "unit_price_eur": price})

    rows = [(0, payload(2147483647, "1.00")), (1, payload(2147483648, "1.00")), (2, payload(1, "100000000")),
            (3, payload(1, "99999999.99"))]
    frame = spark.createDataFrame(rows, "event_sequence long, payload string").withColumn("event_type", F.lit(events.CREATED))
    reasons = [r.reason for r in events.parse_order_payload(frame).orderBy("event_sequence").collect()]
    assert reasons == [None, "invalid_quantity", "invalid_price", None]


def test_event_times_need_a_full_date_and_a_zone(spark):
    times = ["2026-01-02T03:04:05Z", "2026-01-02T03:04:05+02:00", "2026-01-02T03:04:05", "2026", "12:30", None]
    rows = [(bytearray(b"k"), bytearray(json.dumps({"sensor_id": "a", "temperature": 1.0, "event_time": t}).encode()), "t", 0,
             i, dt.datetime(2026, 1, 2), 0) for i, t in enumerate(times)]
    found = sensors.decode(spark.createDataFrame(rows, sensors.ENVELOPE_SCHEMA)).select("offset").collect()
    assert sorted(r.offset for r in found) == [0, 1]


def test_json_lines_are_all_read(spark, tmp_path):
    path = tmp_path / "rows.jsonl"
    path.write_text('{"a": 1}\n{"a": 2}\n{"a": 3}\n')
    assert read_json(spark, str(path), "a int", lines=True).count() == 3


def test_audit_statement_with_doubled_quotes(spark):
    line = 'AUDIT: SESSION,1,1,READ,SELECT,TABLE,raw.users,"select ""a"", email from users",<none>'
    parsed, touched = analyze_audit_log(spark.createDataFrame([(line,)], "value string"), ["email"])
    assert parsed.first().statement == 'select "a", email from users' and touched.count() == 1


def test_copies_in_later_batches_count_once(spark, tmp_path):
    """Three files, one per micro-batch; the later ones deliver earlier records again."""
    def record(offset):
        value = json.dumps({"sensor_id": "a", "temperature": 10.0 + offset, "event_time": "2026-01-02T03:04:05Z"})
        return bytearray(b"a"), bytearray(value.encode()), "t", 0, offset, dt.datetime(2026, 1, 2, 3, 5), 0

    files = [[0, 1, 1], [0, 1, 2], [2, 0, 3]]
    for offsets in files:
        spark.createDataFrame([record(o) for o in offsets], sensors.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/queue")
    bronze, partials = f"{tmp_path}/bronze", f"{tmp_path}/partials"
    stream = sensors.read_envelopes(spark, f"{tmp_path}/queue", max_files_per_trigger=1)
    sensors.run_gold_merge(stream, bronze, partials, f"{tmp_path}/checkpoint")

    def gold():
        return [(r.temperature_sum, r.reading_count) for r in sensors.gold_from_partials(spark.read.parquet(partials)).collect()]

    assert sorted(r.offset for r in spark.read.parquet(bronze).collect()) == [0, 1, 2, 3]
    assert gold() == [(46.0, 4)]
    last = spark.createDataFrame([record(o) for o in files[2]], sensors.ENVELOPE_SCHEMA)
    sensors.merge_partials(last, 3, bronze, partials)
    assert gold() == [(46.0, 4)]


def test_large_writes_spread_over_tasks(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 8).select(F.lit("2026-01").alias("month"), F.xxhash64("id").alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256KB")
    try:
        write_partitioned(rows, f"{tmp_path}/months", ["month"])
        compact(spark, f"{tmp_path}/months", f"{tmp_path}/compact", rows_per_file=10_000)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list((tmp_path / "months/month=2026-01").glob("*.parquet"))) > 1
    sizes = [pq.read_metadata(p).num_rows for p in (tmp_path / "compact").glob("*.parquet")]
    assert sum(sizes) == 200_000 and max(sizes) <= 10_000


def test_dimension_members_keep_whole_rows(spark):
    rows = spark.createDataFrame([("k", "a", "z"), ("k", "b", "y")], "code string, name string, town string")
    member = build_dimension(rows, ["code"], ["name", "town"], "code_key").first()
    assert (member.name, member.town) == ("a", "z")
