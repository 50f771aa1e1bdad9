"""File sources and sinks: round trips on files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.modeling import time_dimension
from quarry.plans import retail
from quarry.sources.files import (export_json, load_csv, load_mapped, materialize, read_csv, read_json, read_snapshots,
                                  write_csv, write_partitioned)
from quarry.sources.http import fetch_one


def test_snapshots_are_stamped_with_their_month(spark):
    work = tempfile.mkdtemp(prefix="snap-test-")
    # Snapshot files below are made up for the test.
    for month, rows in (("2026-01", ["P1,Tea", "P2,Coffee"]), ("2026-02", ["P1,Green tea"])):
        with open(os.path.join(work, f"products_{month}.csv"), "w", encoding="utf-8") as f:
            f.write("product_id,product_name\n" + "\n".join(rows) + "\n")
    df = read_snapshots(spark, work, schema="product_id string, product_name string")
    got = sorted((r.snapshot_month, r.product_id, r.product_name) for r in df.collect())
    assert got == [(dt.date(2026, 1, 1), "P1", "Tea"), (dt.date(2026, 1, 1), "P2", "Coffee"),
                   (dt.date(2026, 2, 1), "P1", "Green tea")]


def test_json_array_gives_one_row_per_element(spark):
    work = tempfile.mkdtemp(prefix="json-test-")
    path = os.path.join(work, "users.json")
    # Users below are made up for the test.
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "name": {"first": "Õie"}}, {"id": 2, "name": None}], f)
    df = read_json(spark, path, "id int, name struct<first: string>")
    assert sorted((r.id, r.name.first if r.name else None) for r in df.collect()) == [(1, "Õie"), (2, None)]


def test_mapped_columns_and_missing_file(spark):
    work = tempfile.mkdtemp(prefix="mapped-test-")
    path = os.path.join(work, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Store Id,Sold Qty,Ignored\nS1,3,x\nS2,,y\n")
    df = load_mapped(spark, path, {"Store Id": ("store_id", "string"), "Sold Qty": ("quantity", "int")})
    assert df.columns == ["store_id", "quantity"]
    assert sorted(tuple(r) for r in df.collect()) == [("S1", 3), ("S2", None)]
    assert load_mapped(spark, os.path.join(work, "absent.csv"), {"a": ("a", "int")}) is None


def test_csv_round_trip_keeps_text_and_nulls(spark):
    work = tempfile.mkdtemp(prefix="csv-test-")
    df = spark.createDataFrame([(" padded ", None, dt.datetime(2026, 1, 1, 1, 2, 3, 456789)), ("", "x;y", None)],
                               "a string, b string, t timestamp")
    write_csv(df, f"{work}/out", sep=";", encoding="windows-1257", null_value="\\N")
    back = read_csv(spark, f"{work}/out", "a string, b string, t timestamp", sep=";", encoding="windows-1257",
                    null_value="\\N")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_published_view_keeps_column_descriptions(spark):
    df = spark.range(3).withColumnRenamed("id", "n")
    out = materialize(df, "numbers_view", "view", column_comments={"n": "a running number"})
    assert out.schema["n"].metadata["comment"] == "a running number"
    assert spark.sql("SELECT SUM(n) FROM numbers_view").first()[0] == 3


def test_partitioned_write_prunes_and_json_export_orders(spark):
    work = tempfile.mkdtemp(prefix="part-test-")
    df = spark.range(100).select((F.col("id") % 4).alias("m"), "id")
    write_partitioned(df, f"{work}/p", ["m"])
    back = spark.read.parquet(f"{work}/p").where("m = 2")
    assert back.count() == 25
    export_json(df.select("id"), f"{work}/j", ["id"])
    files = sorted(f for f in os.listdir(f"{work}/j") if f.endswith(".json"))
    ids = [json.loads(line)["id"] for f in files for line in open(os.path.join(work, "j", f), encoding="utf-8")]
    assert ids == list(range(100))


def test_time_dimension_bands(spark):
    rows = {r.hour: (r.time_of_day, r.is_business_hour) for r in time_dimension(spark).collect()}
    assert rows[5] == ("night", False) and rows[6] == ("morning", False) and rows[12] == ("noon", True)
    assert rows[17] == ("afternoon", True) and rows[22] == ("evening", False) and rows[23] == ("night", False)


def test_one_bad_value_fails_a_load_that_never_reads_its_column(spark, tmp_path):
    """The price of the second row is no number; the text is made up for the test."""
    path = tmp_path / "orders.csv"
    path.write_text("id;price\n1;2.50\n2;cheap\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        load_csv(spark, str(path), f"{tmp_path}/orders", "id int, price decimal(10,2)", sep=";").count()
    path.write_text("id;price\n1;2.50\n2;3\n")
    assert load_csv(spark, str(path), f"{tmp_path}/sound", "id int, price decimal(10,2)", sep=";").count() == 2


def test_a_missing_answer_is_asked_for_again():
    waits = []

    def transport(request, attempt):
        if attempt <= request["silent"]:
            raise TimeoutError("no answer")
        return 200, "{}"

    assert fetch_one({"silent": 2}, transport, 3, waits.append) == (200, "{}", 3, "ok")
    assert fetch_one({"silent": 9}, transport, 3, waits.append) == (0, None, 3, "gave_up_no_answer")
    assert waits == [1, 2, 1, 2]


def test_exported_records_are_numbered_as_they_stand_in_the_file(spark, tmp_path):
    (tmp_path / "part-0.json").write_text('{"month":"b"}\n{"month":"c"}\n{"month":"a"}\n')
    rows = retail.read_numbered(spark, str(tmp_path), StructType.fromDDL("month string")).collect()
    assert [(r.position, r.month) for r in rows] == [(1, "b"), (2, "c"), (3, "a")]


def test_columns_of_published_tables_say_what_they_mean(spark, small):
    daily = retail.orders_quality_run(spark, small)
    folder = daily.inputFiles()[0].rsplit("/daily_product_sales/", 1)[0]
    for table in retail.TABLE_COMMENTS:
        for field in spark.read.parquet(f"{folder}/{table}").schema:
            assert field.metadata["comment"].rstrip(".").lower() != field.name.replace("_", " ")
            assert field.metadata["table_comment"] == retail.TABLE_COMMENTS[table]
