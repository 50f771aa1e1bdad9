"""Reports on customers, late sales, retries and access rights: worked answers and SQL. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import split_name
from quarry.plans import events, governance, users
from tests.oracle import duck, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (events.late_sales_restatement, events.LATE_SALES_RESTATEMENT_SQL),
    (users.customer_dimension, users.CUSTOMER_DIMENSION_SQL)])
def test_jobs_equal_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    same, difference = same_rows(job(spark, root), duck(root, sql))
    assert same, difference


def test_business_dates_close_at_local_midnight_when_clocks_change(spark):
    """29 March 2026 has 23 hours in Tallinn, 25 October 25."""
    def order(happened, processed):
        return tuple(dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) for t in (happened, processed)) + (2, 1.5)

    rows = [order("2026-03-28T22:30:00", "2026-03-29T20:59:59"), order("2026-03-29T20:59:00", "2026-03-29T21:00:00"),
            order("2026-10-24T21:00:00", "2026-10-25T21:59:59"), order("2026-10-25T21:59:59", "2026-10-25T22:00:00")]
    orders = spark.createDataFrame(rows, "event_time timestamp, processed_at timestamp, quantity int, unit_price_eur double") \
        .withColumn("unit_price_eur", F.col("unit_price_eur").cast("decimal(10,2)"))
    found = {str(r.business_date): (r.orders_at_close, r.late_orders, r.final_orders, float(r.revenue_at_close), float(r.late_revenue),
                                    float(r.final_revenue)) for r in events.restated_sales(orders).collect()}
    assert found == {"2026-03-29": (1, 1, 2, 3.0, 3.0, 6.0), "2026-10-25": (1, 1, 2, 3.0, 3.0, 6.0)}


def test_names_are_split_at_their_first_space(spark):
    names = ["Mari Kask Tamm", "  Anne-Mari   Õun ", "Cher", "", None]
    first, last = split_name(F.col("n"))
    found = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string").orderBy("i").select(first, last).collect()
    assert [tuple(r) for r in found] == [("Mari", "Kask Tamm"), ("Anne-Mari", "Õun"), ("Cher", ""), ("", ""), (None, None)]


def test_customers_keep_their_keys_in_later_loads(spark):
    schema = "customer_id bigint, full_name string, city string"
    none = spark.createDataFrame([], "customer_id bigint, customer_key bigint")
    _, keys = users.load_customers(spark.createDataFrame([(20, "B b", "x"), (10, "A a", "x")], schema), none)
    again, keys = users.load_customers(spark.createDataFrame([(5, "C c", "y"), (20, "B bb", "y"), (30, "D", "y")], schema), keys)
    assert {r.customer_id: (r.customer_key, r.last_name) for r in again.collect()} == {20: (2, "bb"), 5: (3, "c"), 30: (4, "")}
    assert {r.customer_id: r.customer_key for r in keys.collect()} == {10: 1, 20: 2, 5: 3, 30: 4}


def test_access_matrix_with_one_column_per_role(spark):
    grants = [("analyst", "raw.users_000001", "EMAIL", "SELECT"), ("analyst", "raw.users_000001", "email", "SELECT"),
              ("analyst", "raw.users_000001", "city", "SELECT"), ("auditor", "raw.users_000001", None, "SELECT"),
              ("marketing", "secured.users_000002", None, "SELECT"), ("marketing", "raw.users_000001", "phone", "UPDATE"),
              ("marketing", "marts.posts_000003", None, "SELECT")]
    table = spark.createDataFrame(grants, "role_name string, object_name string, column_name string, privilege string")
    held = spark.createDataFrame(governance.HELD, "object string, column string")
    found = {r.object_name: (r.analyst, r.auditor, r.marketing, r.exposed) for r in governance.grant_matrix(table, held).collect()}
    assert found == {"raw.users_000001": ("city, email", "*", None, ["analyst: email"]), "secured.users_000002": (None, None, "*", []),
                     "marts.posts_000003": (None, None, "*", ["marketing: author_name"])}


def test_grant_audit_covers_every_readable_object(spark, small):
    grants = spark.read.parquet(f"{small}/role_grants.parquet").where("privilege = 'SELECT'")
    assert governance.grant_audit(spark, small).count() == grants.select("object_name").distinct().count()
