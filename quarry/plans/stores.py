"""Store efficiency: hourly revenue per visitor from footfall counters and tills,
then daily and best-hour marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions import exact_mean, money
from quarry.operators.relational import first_per_key

# Revenue per visitor (EUR) of one hour: high from 30, medium from 20, on the unrounded ratio.
HOURLY_LEVELS = [(30, "high"), (20, "medium")]
# Daily mean of rounded hourly ratios: high from 28, medium from 22.
DAILY_LEVELS = [(28, "high"), (22, "medium")]
# Dayparts by opening hour: (label, first hour, last hour).
DAYPARTS = [("morning", 8, 11), ("midday", 12, 15), ("afternoon", 16, 19), ("evening", 20, 21)]


def _level(x: Column, levels) -> Column:
    out = F.lit("low")
    for lo, label in reversed(levels):
        out = F.when(x >= lo, F.lit(label)).otherwise(out)
    return out


def _daypart(hour: Column) -> Column:
    out = F.lit("other")
    for label, lo, hi in reversed(DAYPARTS):
        out = F.when(hour.between(lo, hi), F.lit(label)).otherwise(out)
    return out


def hourly_efficiency(store_hours: DataFrame, store_snaps: DataFrame) -> DataFrame:
    """Positive hours, repeated rows once, with revenue per visitor, level, daypart and store attributes."""
    h = (store_hours.where((F.col("visitors") > 0) & (F.col("revenue_eur") > 0)).distinct())
    ratio = F.col("revenue_eur") / F.col("visitors")
    dow = F.dayofweek("measured_at") - 1
    latest = first_per_key(store_snaps.select("store_id", "snapshot_month", "store_name", "region"),
                           ["store_id"], ["snapshot_month"], descending=True).drop("snapshot_month")
    j = h.join(latest, "store_id", "left")
    return j.select(
        "store_id", "measured_at", "store_name", "region", "visitors", "revenue_eur",
        money(ratio, 12, 2).alias("revenue_per_visitor"), _level(ratio, HOURLY_LEVELS).alias("level"),
        F.hour("measured_at").alias("hour"), dow.cast("int").alias("weekday"), dow.isin(0, 6).alias("is_weekend"),
        _daypart(F.hour("measured_at")).alias("daypart"))


def store_efficiency_run_of(spark: SparkSession, root: str) -> DataFrame:
    return hourly_efficiency(tables.read(spark, root, "store_hours"), tables.read(spark, root, "store_snapshots"))


def daily_efficiency(hourly: DataFrame) -> DataFrame:
    g = hourly.groupBy("store_id", F.to_date("measured_at").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("visitors").cast("bigint").alias("visitors"),
        F.sum("revenue_eur").cast("decimal(14,2)").alias("revenue_eur"),
        money(exact_mean("revenue_per_visitor"), 12, 2).alias("avg_revenue_per_visitor"))
    return g.withColumn("level", _level(F.col("avg_revenue_per_visitor"), DAILY_LEVELS))


def best_hours(hourly: DataFrame) -> DataFrame:
    wk, we = ~F.col("is_weekend"), F.col("is_weekend")
    return hourly.groupBy("store_id", "hour").agg(
        money(exact_mean(F.when(wk, F.col("visitors"))), 12, 2).alias("weekday_avg_visitors"),
        money(exact_mean(F.when(we, F.col("visitors"))), 12, 2).alias("weekend_avg_visitors"),
        money(exact_mean(F.when(wk, F.col("revenue_eur"))), 14, 2).alias("weekday_avg_revenue"),
        money(exact_mean(F.when(we, F.col("revenue_eur"))), 14, 2).alias("weekend_avg_revenue"),
        money(exact_mean("revenue_per_visitor"), 12, 2).alias("avg_revenue_per_visitor"))


def store_efficiency_run(spark: SparkSession, root: str) -> DataFrame:
    """Hourly efficiency rows; the daily and best-hour marts are written from the stored rows."""
    from quarry.session import new_run_dir, write_table
    run_dir = new_run_dir(spark, "store-efficiency")
    hourly = write_table(store_efficiency_run_of(spark, root), f"{run_dir}/hourly")
    write_table(daily_efficiency(hourly), f"{run_dir}/daily")
    write_table(best_hours(hourly), f"{run_dir}/best_hours")
    return hourly


def store_daily_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return daily_efficiency(store_efficiency_run_of(spark, root))


def store_best_hours(spark: SparkSession, root: str) -> DataFrame:
    return best_hours(store_efficiency_run_of(spark, root))


# --------------------------------------------------------------------------- the same results as DuckDB SQL (checked by tests)

STORE_HOURLY_SQL_CTE = """
WITH h AS (SELECT DISTINCT * FROM store_hours WHERE visitors > 0 AND revenue_eur > 0),
s AS (SELECT DISTINCT ON (store_id) store_id, store_name, region FROM store_snapshots ORDER BY store_id, snapshot_month DESC),
r AS (
  SELECT h.store_id, h.measured_at, s.store_name, s.region, h.visitors, h.revenue_eur,
         CAST(((2 * CAST(h.revenue_eur * 100 AS BIGINT) + h.visitors) // (2 * h.visitors)) / 100.0 AS DECIMAL(12,2))
           AS revenue_per_visitor,
         CASE WHEN CAST(h.revenue_eur * 100 AS BIGINT) >= 3000 * h.visitors THEN 'high'
              WHEN CAST(h.revenue_eur * 100 AS BIGINT) >= 2000 * h.visitors THEN 'medium' ELSE 'low' END AS level,
         CAST(hour(h.measured_at) AS INTEGER) AS hour, CAST(dayofweek(h.measured_at) AS INTEGER) AS weekday,
         dayofweek(h.measured_at) IN (0, 6) AS is_weekend,
         CASE WHEN hour(h.measured_at) BETWEEN 8 AND 11 THEN 'morning' WHEN hour(h.measured_at) BETWEEN 12 AND 15 THEN 'midday'
              WHEN hour(h.measured_at) BETWEEN 16 AND 19 THEN 'afternoon' WHEN hour(h.measured_at) BETWEEN 20 AND 21 THEN 'evening'
              ELSE 'other' END AS daypart
  FROM h LEFT JOIN s USING (store_id))
"""

STORE_EFFICIENCY_RUN_SQL = STORE_HOURLY_SQL_CTE + "SELECT * FROM r"

STORE_DAILY_EFFICIENCY_SQL = STORE_HOURLY_SQL_CTE + """
SELECT store_id, CAST(measured_at AS DATE) AS sales_date, COUNT(*) AS hours, CAST(SUM(visitors) AS BIGINT) AS visitors,
       CAST(SUM(revenue_eur) AS DECIMAL(14,2)) AS revenue_eur,
       CAST(ROUND(AVG(revenue_per_visitor), 2) AS DECIMAL(12,2)) AS avg_revenue_per_visitor,
       CASE WHEN ROUND(AVG(revenue_per_visitor), 2) >= 28 THEN 'high' WHEN ROUND(AVG(revenue_per_visitor), 2) >= 22 THEN 'medium'
            ELSE 'low' END AS level
FROM r GROUP BY 1, 2
"""

STORE_BEST_HOURS_SQL = STORE_HOURLY_SQL_CTE + """
SELECT store_id, hour,
       CAST(ROUND(AVG(visitors::DECIMAL(28,12)) FILTER (WHERE NOT is_weekend), 2) AS DECIMAL(12,2)) AS weekday_avg_visitors,
       CAST(ROUND(AVG(visitors::DECIMAL(28,12)) FILTER (WHERE is_weekend), 2) AS DECIMAL(12,2)) AS weekend_avg_visitors,
       CAST(ROUND(AVG(revenue_eur) FILTER (WHERE NOT is_weekend), 2) AS DECIMAL(14,2)) AS weekday_avg_revenue,
       CAST(ROUND(AVG(revenue_eur) FILTER (WHERE is_weekend), 2) AS DECIMAL(14,2)) AS weekend_avg_revenue,
       CAST(ROUND(AVG(revenue_per_visitor), 2) AS DECIMAL(12,2)) AS avg_revenue_per_visitor
FROM r GROUP BY 1, 2
"""
