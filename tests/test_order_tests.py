"""The order warehouse's test suite finds a planted fault of every kind, and passes on sound tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry import tables
from quarry.plans import order_tests, retail


@pytest.fixture(scope="module")
def built(spark, small):
    raw = {n: tables.read(spark, small, n) for n in ("orders_raw", "product_snapshots", "store_snapshots")}
    products, stores = retail.product_history(raw["product_snapshots"]), retail.store_history(raw["store_snapshots"])
    evaluated = retail.evaluate_orders(raw["orders_raw"], products, stores)
    clean = retail.clean_rows(evaluated)
    out = {**raw, "product_history": products, "store_history": stores, "order_rule_failures": retail.rule_failures(evaluated),
           "clean_orders": clean, "orders_quality_run": retail.daily_product_sales(clean)}
    return {name: df.cache() for name, df in out.items()}


def failed(built, **changed):
    return {r.test_name: r.failed_rows for r in order_tests.order_tests({**built, **changed}).where("status = 'fail'").collect()}


def test_planted_faults_are_found(built):
    sound = failed(built)
    assert set(sound) <= {"product_snapshots.category.not_null", "store_snapshots.city.not_null"}
    clean, history, stores = built["clean_orders"], built["product_history"], built["store_snapshots"]
    one = clean.orderBy("staging_row_id").limit(1)
    number = one.first().staging_row_id
    broken = clean.where(F.col("staging_row_id") != number).unionByName(one.withColumn("line_amount_eur", F.lit(None).cast("decimal(12,2)"))) \
        .unionByName(one.withColumn("product_version_key", F.lit("no such version")))
    blamed = built["order_rule_failures"].limit(1).withColumn("staging_row_id", F.lit(number))
    last = history.orderBy("product_id", "valid_from").limit(1)
    found = failed(built, clean_orders=broken, order_rule_failures=blamed, store_snapshots=stores.unionByName(stores.limit(1)),
                   product_history=history.unionByName(last.withColumn("valid_from", F.date_add("valid_from", 1))))
    assert {k: v for k, v in found.items() if k not in sound} == {
        "clean_orders.line_amount_eur.not_null": 1, "clean_orders.staging_row_id.unique": 1, "clean_orders.product_version_key.known": 1,
        "clean_orders.no_failures": 2, "store_snapshots.snapshot_month.store_id.unique": 1, "product_history.no_overlap": found["product_history.no_overlap"]}
    assert found["product_history.no_overlap"] >= 1


def test_suite_reports_every_test(spark, small):
    rows = order_tests.order_test_suite(spark, small).collect()
    assert len({r.test_name for r in rows}) == len(rows) == 32
    assert all((r.status == "pass") == (r.failed_rows == 0) for r in rows)
