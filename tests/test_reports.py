"""Reports with worked answers. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from quarry.plans import governance, trips, warehouse


def test_sales_report_of_every_dimension(spark, tmp_path):
    rows = {
        "lineitem": ([(1, 1, 1, 100.0, 0.1), (1, 2, 1, 10.0, 0.0), (2, 1, 9, 90.0, 0.0), (3, 1, 1, None, 0.0)],
                     "l_orderkey long, l_partkey long, l_suppkey long, l_extendedprice double, l_discount double"),
        "orders": ([(1, 7, "HIGH"), (2, 8, "LOW")], "o_orderkey long, o_custkey long, o_orderpriority string"),
        "customer": ([(7, "TOOLS"), (8, "TOOLS")], "c_custkey long, c_mktsegment string"),
        "part": ([(1, "saw"), (2, "nail")], "p_partkey long, p_name string"),
        "supplier": ([(1, "north")], "s_suppkey long, s_name string"),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.dimension, r.member): tuple(r)[2:] for r in warehouse.sales_dimension_report(spark, str(tmp_path)).collect()}
    d = Decimal
    assert found == {
        ("product", "1"): ("saw", 3, d("180.00"), d("94.7"), d("90.00"), 2, d("90.00"), 1),
        ("product", "2"): ("nail", 1, d("10.00"), d("5.3"), d("10.00"), 1, d("10.00"), 2),
        ("store", "1"): ("north", 3, d("100.00"), d("52.6"), d("50.00"), 1, d("100.00"), 1),
        ("store", None): (None, 1, d("90.00"), d("47.4"), d("90.00"), 1, d("90.00"), 2),
        ("payment", "HIGH"): ("HIGH", 2, d("100.00"), d("52.6"), d("50.00"), 1, d("100.00"), 1),
        ("payment", "LOW"): ("LOW", 1, d("90.00"), d("47.4"), d("90.00"), 1, d("90.00"), 2),
        ("payment", None): (None, 1, d("0.00"), d("0.0"), None, 0, None, 3),
        ("segment", "TOOLS"): ("TOOLS", 3, d("190.00"), d("100.0"), d("63.33"), 2, d("95.00"), 1),
        ("segment", None): (None, 1, d("0.00"), d("0.0"), None, 0, None, 2),
    }


def test_sales_sums_with_as_many_tasks_as_lines_need(spark, capsys):
    rows = [(i, i % 3 if i % 4 else None, i % 2, None, "HIGH", "TOOLS", Decimal(i)) for i in range(40)]
    lines = spark.createDataFrame(rows, "l_orderkey long, o_custkey long, p_partkey long, s_suppkey long, o_orderpriority string, "
                                        "c_mktsegment string, amount decimal(18,2)")
    sums = warehouse.dimension_sums(lines, per_task=4)
    sums.explain()
    assert "hashpartitioning(o_custkey#" in (plan := capsys.readouterr().out) and ", 11), REPARTITION_BY_NUM" in plan
    assert {(r.dimension, r.member): (r.transactions, r.priced, int(r.revenue), r.customers) for r in sums.collect()} == {
        ("product", "0"): (20, 20, 380, 3), ("product", "1"): (20, 20, 400, 3), ("store", None): (40, 40, 780, 3),
        ("payment", "HIGH"): (40, 40, 780, 3), ("segment", "TOOLS"): (40, 40, 780, 3)}


def test_trip_metric_in_kilometres_and_euros(spark, tmp_path):
    spark.createDataFrame([(1, 1.0, 10.0), (1, 2.0, 20.0), (1, 4.0, 40.0), (1, 5.0, 1.0), (None, 1.0, 1.0), (1, 0.0, 1.0)],
                          "pickup_zip int, trip_distance double, fare_amount double").write.parquet(f"{tmp_path}/trips.parquet")
    found = {r.distance_band_km: r for r in trips.trip_bands_metric(spark, str(tmp_path)).collect()}
    assert {k: r.trip_count for k, r in found.items()} == {"0-3.2": 1, "3.2-8.0": 2, "8.0+": 1}
    assert found["3.2-8.0"].avg_trip_distance_km == pytest.approx(4.82802)
    assert found["3.2-8.0"].avg_fare_amount_eur == pytest.approx(27.6)


def test_statements_that_name_personal_columns(spark, tmp_path):
    statements = ['SELECT ""Email"" FROM u', "SELECT 'email, phone' AS note FROM u", "SELECT email_hash FROM u",
                  "SELECT city,\n phone FROM u"]
    lines = [f'AUDIT: SESSION,1,1,READ,SELECT,TABLE,raw.u,"{s}",<none>' for s in statements] + ["AUDIT: SESSION,2,1,READ,SEL", "LOG: email"]
    spark.createDataFrame([(i, None, "a", line) for i, line in enumerate(lines)],
                          "line_id long, logged_at timestamp, user_name string, line string").write.parquet(f"{tmp_path}/audit_log.parquet")
    found = {r.line_id: r.pii_columns for r in governance.audit_log_analysis(spark, str(tmp_path)).collect()}
    assert found == {0: ["email"], 3: ["phone"]}
