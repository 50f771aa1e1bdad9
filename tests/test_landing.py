"""Audit figures of landed loads against SQL and against the landing tables themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import landing
from quarry.session import new_run_dir
from tests.oracle import duck, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    same, why = same_rows(landing.load_audit_metrics(spark, root), duck(root, landing.LOAD_AUDIT_METRICS_SQL))
    assert same, why


def test_every_row_is_landed_once_also_without_arrival_time(spark):
    """Made-up rows over forty days, so that several jobs write them."""
    folder = new_run_dir(spark, "landing-test")
    rows = spark.range(200).select("id", F.when(F.col("id") > 0, F.timestamp_seconds(F.col("id") * 17_280)).alias("at"))
    landing.land(rows, "made_up", F.col("at"), F.col("at"), folder)
    landed, audit = spark.read.parquet(f"{folder}/landing/made_up"), landing.read_audit(spark, folder)
    assert landed.select("id").exceptAll(rows.select("id")).count() == 0 and landed.count() == 200
    assert audit.agg(F.sum("rows_written"), F.count("*")).first()[:] == (200, 41)
    per_day = landed.groupBy("load_date").agg(F.count("*").alias("rows_written"))
    assert per_day.exceptAll(audit.select("load_date", "rows_written")).count() == 0
