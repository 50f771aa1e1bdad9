"""Order quality run and sales marts against DuckDB SQL of the same results, and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import retail
from tests.oracle import duck, same_rows

CASES = [
    (retail.order_rule_failures, retail.ORDER_RULE_FAILURES_SQL),
    (retail.clean_orders, retail.CLEAN_ORDERS_SQL),
    (retail.orders_quality_run, retail.DAILY_PRODUCT_SALES_SQL),
    (retail.quality_overview, retail.QUALITY_OVERVIEW_SQL),
    (retail.rule_issue_summary, retail.RULE_ISSUE_SUMMARY_SQL),
    (retail.monthly_sales, retail.MONTHLY_SALES_SQL),
    (retail.category_revenue_share, retail.CATEGORY_REVENUE_SHARE_SQL),
    (retail.store_revenue_rank, retail.STORE_REVENUE_RANK_SQL),
    (retail.order_id_unique_check, retail.ORDER_ID_UNIQUE_CHECK_SQL),
    (retail.product_history_job, retail.HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    ok, diff = same_rows(job(spark, root), duck(root, sql))
    assert ok, diff


def test_clean_plus_rejected_is_raw(spark, medium):
    evaluated = retail.evaluated_orders(spark, medium)
    raw = spark.read.parquet(f"{medium}/orders_raw.parquet").count()
    clean = retail.clean_rows(evaluated).count()
    rejected = retail.rule_failures(evaluated).select("staging_row_id").distinct().count()
    assert clean + rejected == raw


def test_no_history_overlaps(spark, medium):
    assert retail.history_overlap_check(spark, medium).count() == 0


def test_rule_edges(spark):
    """Hand-made rows at each rule boundary (all values are made up for the test)."""
    import datetime as d
    from decimal import Decimal as D
    orders = spark.createDataFrame([
        (1, " A1 ", d.date(2026, 1, 5), "S1", "P1", 1, D("10.00")),   # clean, padded id
        (2, "A2", d.date(2026, 1, 5), "S1", "P1", 1, D("12.00")),     # exactly 2.00 away: passes
        (3, "A3", d.date(2026, 1, 5), "S1", "P1", 1, D("12.01")),     # 2.01 away: fails
        (4, "  ", d.date(2026, 1, 5), "S1", "P1", 0, None),          # blank id, zero qty, NULL price
        (5, "A5", d.date(2025, 12, 31), "S1", "P1", 1, D("10.00")),   # before any version
        (6, "A6", d.date(2026, 1, 5), None, "P1", 1, D("10.00")),
        (7, "A6", d.date(2026, 1, 5), "S1", "P1", 1, D("10.00")),
    ], "staging_row_id long, order_id string, order_date date, store_id string, product_id string, "
       "quantity int, unit_price_eur decimal(10,2)").withColumn("source_updated_at", F.current_timestamp()) \
        .withColumn("loaded_at", F.current_timestamp())
    psnap = spark.createDataFrame([(d.date(2026, 1, 1), "P1", "Tea", "Food", D("10.00"))],
                                  "snapshot_month date, product_id string, product_name string, category string, "
                                  "base_price_eur decimal(10,2)")
    ssnap = spark.createDataFrame([(d.date(2026, 1, 1), "S1", "Shop", "Tartu", "South")],
                                  "snapshot_month date, store_id string, store_name string, city string, region string")
    ev = retail.evaluate_orders(orders, retail.product_history(psnap), retail.store_history(ssnap))
    got = {(r.staging_row_id, r.rule_name) for r in retail.rule_failures(ev).collect()}
    assert got == {
        (3, "unit_price_close_to_snapshot"),
        (4, "order_id_missing"), (4, "quantity_must_be_positive"), (4, "unit_price_close_to_snapshot"),
        (5, "store_must_exist_for_order_date"), (5, "product_must_exist_for_order_date"),
        (6, "store_id_missing"), (6, "order_id_duplicate"), (7, "order_id_duplicate"),
    }
    assert {r.staging_row_id for r in retail.clean_rows(ev).collect()} == {1, 2}
