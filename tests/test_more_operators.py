"""SQL functions, stream enrichment, applying type-2 changes and map helpers, on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quarry.functions import mask_email, mask_text
from quarry.functions.sql import register_functions
from quarry.functions.text import first_entry
from quarry.operators.modeling import OPEN_END, scd2_apply
from quarry.streaming.events import enrich_stream, read_event_stream


def test_sql_functions_equal_column_functions(spark):
    register_functions(spark)
    # Values below are made up for the test.
    df = spark.createDataFrame([("Õie", "a@b.ee"), ("", "@x"), (None, None)], "city string, email string")
    df.createOrReplaceTempView("made_up_people")
    got = spark.sql("SELECT mask_text(city) AS c, mask_email(email) AS e FROM made_up_people").collect()
    want = df.select(mask_text("city").alias("c"), mask_email("email").alias("e")).collect()
    assert got == want
    assert spark.sql("SELECT thousand_block('12345') AS b, thousand_block('12a') AS n").first() == (12000, None)


def test_first_entry_keeps_document_order(spark):
    df = spark.createDataFrame([('{"EUR": {"name": "Euro"}, "USD": {"name": "Dollar"}}',), ("{}",)], "j string")
    m = F.from_json("j", "map<string, struct<name: string>>")
    out = df.select(first_entry(m).alias("e")).collect()
    assert out[0].e.key == "EUR" and out[0].e.value.name == "Euro"
    assert out[1].e is None


def test_enrich_stream_keeps_unknown_keys(spark, small):
    work = tempfile.mkdtemp(prefix="enrich-test-")
    spark.read.parquet(f"{small}/order_events.parquet").limit(40).coalesce(1).write.parquet(f"{work}/src")
    lookup = spark.createDataFrame([("ST-00-0000", "Main")], "event_key string, store_name string")
    stream = enrich_stream(read_event_stream(spark, f"{work}/src"), lookup, "event_key")
    out = f"{work}/out"
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{work}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 40
    assert got.where(F.col("event_key") == "ST-00-0000").where(F.col("store_name").isNull()).count() == 0


def test_scd2_apply_closes_and_opens_versions(spark):
    d = dt.date
    dim = spark.createDataFrame([(1, "S1", "Tartu", d(2026, 1, 1), OPEN_END, True),
                                 (2, "S2", "Pärnu", d(2026, 1, 1), OPEN_END, True)],
                                "store_key long, store_id string, city string, valid_from date, valid_to date, "
                                "is_current boolean")
    changes = spark.createDataFrame([("S1", "Tallinn", d(2026, 3, 1)), ("S2", "Pärnu", d(2026, 3, 1)),
                                     ("S3", None, d(2026, 3, 1))], "store_id string, city string, changed_on date")
    out = scd2_apply(dim, changes, "store_id", ["city"], "changed_on", "store_key")
    rows = sorted((r.store_key, r.store_id, r.city, r.valid_from, r.valid_to, r.is_current) for r in out.collect())
    assert rows == [
        (1, "S1", "Tartu", d(2026, 1, 1), d(2026, 2, 28), False),
        (2, "S2", "Pärnu", d(2026, 1, 1), OPEN_END, True),
        (3, "S1", "Tallinn", d(2026, 3, 1), OPEN_END, True),
        (4, "S3", None, d(2026, 3, 1), OPEN_END, True),
    ]


def test_approx_profile_within_error_of_exact(spark, medium):
    from quarry.plans.trips import approx_trip_profile
    from quarry.operators.quality import profile
    approx = {r.column_name: r for r in approx_trip_profile(spark, medium).collect()}
    exact = {r.column_name: r for r in profile(spark.read.parquet(f"{medium}/trips.parquet")).collect()}
    assert approx.keys() == exact.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.row_count, a.null_count, a.min_value, a.max_value) == (e.row_count, e.null_count, e.min_value,
                                                                        e.max_value)
        assert abs(a.approx_distinct - e.distinct_count) <= 0.15 * e.distinct_count


def test_star_lookup_dedupe_prevents_fan_out(spark):
    from quarry.plans.warehouse import star_from_oltp
    # Order rows below are made up for the test; customer C1 appears twice in its source.
    lines = spark.createDataFrame([(1, "P1", "S1", 2.0, 10.0, 0.0)],
                                  "order_id long, product_id string, store_id string, quantity double, "
                                  "extended_price double, discount double")
    headers = spark.createDataFrame([(1, "C1")], "order_id long, customer_id string")
    customers = spark.createDataFrame([("C1", "Ann"), ("C1", "Ann B")], "customer_id string, customer_name string")
    addresses = spark.createDataFrame([("C1", True, "EE")], "customer_id string, is_primary_billing boolean, country string")
    products = spark.createDataFrame([("P1", "Tea")], "product_id string, product_name string")
    stores = spark.createDataFrame([("S1", "Main")], "store_id string, store_name string")
    assert star_from_oltp(lines, headers, customers, addresses, products, stores).count() == 2
    out = star_from_oltp(lines, headers, customers, addresses, products, stores, dedupe_lookups=True).collect()
    assert len(out) == 1 and out[0].customer_name == "Ann"
