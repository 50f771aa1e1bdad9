"""Taxi-trip jobs: distance bands, holiday effect, per-zip rankings, the medallion
lakehouse, partitioned writes and compaction.

Trips are the largest table and one pickup zip holds a large share of them;
per-zip figures are hash aggregates (partial aggregation first) and per-zip
rankings are salted two-stage top-k, so that zip never sorts in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions import utc_date, wall_clock
from quarry.operators.relational import top_n_per_group
from quarry.session import new_run_dir, write_table
from quarry.sources.files import write_partitioned
from quarry.sources.versioned import VersionedTable

KM_PER_MILE = 1.60934
# Distance bands in miles: (upper bound, label); the rest is long.
DISTANCE_BANDS = [(2, "short"), (5, "medium")]
# Public holidays of the first half of 2026 (Estonia).
HOLIDAYS = ["2026-01-01", "2026-02-24", "2026-04-03", "2026-04-05", "2026-05-01", "2026-05-24", "2026-06-23",
            "2026-06-24"]
TRIP_COLUMNS = ["vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "fare_amount",
                "total_amount", "payment_type", "pickup_zip", "dropoff_zip"]
ROWS_PER_FILE = 1_000_000


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "trips")


def trip_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    t = _trips(spark, root).where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                                  & F.col("pickup_zip").isNotNull())
    band = F.lit("long")
    for hi, label in reversed(DISTANCE_BANDS):
        band = F.when(F.col("trip_distance") < hi, F.lit(label)).otherwise(band)
    return t.groupBy("pickup_zip", band.alias("distance_band")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
        (F.avg("trip_distance") * F.lit(KM_PER_MILE)).alias("avg_distance_km"))


def trip_bands_metric(spark: SparkSession, root: str, eur_per_usd: float = 0.92) -> DataFrame:
    """Valid trips per pickup zip and distance band, with kilometres and fares in euros at a stated rate."""
    miles = F.col("trip_distance")
    t = _trips(spark, root).where(F.col("pickup_zip").isNotNull() & (miles > 0) & (F.col("fare_amount") > 0))
    band = F.when(miles < 2, "0-3.2").when(miles < 5, "3.2-8.0").otherwise("8.0+")
    return t.groupBy("pickup_zip", band.alias("distance_band_km")).agg(
        F.count(F.lit(1)).alias("trip_count"), (F.avg(miles) * F.lit(KM_PER_MILE)).alias("avg_trip_distance_km"),
        (F.avg("fare_amount") * F.lit(eur_per_usd)).alias("avg_fare_amount_eur"))


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    days = [dt.date.fromisoformat(d) for d in HOLIDAYS]
    t = _trips(spark, root).withColumn("is_holiday", utc_date("pickup_ts").isin(days))
    return t.groupBy("is_holiday").agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
                                       F.avg("total_amount").alias("avg_total"))


def top_fares_per_zip(spark: SparkSession, root: str) -> DataFrame:
    t = _trips(spark, root).where(F.col("pickup_zip").isNotNull())
    order = [F.col("fare_amount").desc(), F.col("pickup_ts").asc(), F.col("dropoff_ts").asc(),
             F.col("trip_distance").asc(), F.col("total_amount").asc()]
    top = top_n_per_group(t, ["pickup_zip"], order, 3)
    return top.select("pickup_zip", "position", "fare_amount", "pickup_ts", "trip_distance")


def daily_trip_change(spark: SparkSession, root: str) -> DataFrame:
    """Trips per zip and day with the previous active day's count (a window over the daily aggregate)."""
    g = _trips(spark, root).where(F.col("pickup_zip").isNotNull()).groupBy(
        "pickup_zip", utc_date("pickup_ts").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    prev = F.lag("trips").over(Window.partitionBy("pickup_zip").orderBy("day"))
    return g.select("pickup_zip", "day", "trips", prev.alias("previous_trips"),
                    (F.col("trips") - prev).alias("change"))


def first_last_trip_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest pickup of each UTC day with its fare (the largest fare among equal times)."""
    t = _trips(spark, root).withColumn("day", utc_date("pickup_ts"))
    g = t.groupBy("day").agg(F.min(F.struct("pickup_ts", (-F.col("fare_amount")).alias("neg_fare"))).alias("f"),
                             F.max(F.struct("pickup_ts", "fare_amount")).alias("l"))
    return g.select("day", F.col("f.pickup_ts").alias("first_pickup_ts"), (-F.col("f.neg_fare")).alias("first_fare"),
                    F.col("l.pickup_ts").alias("last_pickup_ts"), F.col("l.fare_amount").alias("last_fare"))


def describe(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per measure, in one aggregate."""
    aggs = []
    for m in measures:
        c = F.col(m).cast("double")
        aggs += [F.count(c).alias(f"{m}__n"), F.avg(c).alias(f"{m}__mean"), F.stddev_samp(c).alias(f"{m}__sd"),
                 F.min(c).alias(f"{m}__min"), F.max(c).alias(f"{m}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("count"), F.col(f"{m}__mean").alias("mean"),
                     F.col(f"{m}__sd").alias("stddev"), F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max"))
            for m in measures]
    return one.select(F.inline(F.array(*rows)))


def trip_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe(_trips(spark, root), ["trip_distance", "fare_amount", "total_amount", "passenger_count"])


def trips_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write trips by UTC year and month and read March 2026 back (other months are pruned)."""
    path = f"{new_run_dir(spark, 'trips-partitioned')}/trips"
    wall = wall_clock("pickup_ts", "UTC")
    t = _trips(spark, root).withColumn("year", F.year(wall)).withColumn("month", F.month(wall))
    write_partitioned(t, path, ["year", "month"])
    back = spark.read.parquet(path)
    return back.where((F.col("year") == 2026) & (F.col("month") == 3)).select(*TRIP_COLUMNS, "year", "month")


def medallion(raw: DataFrame, run_dir: str) -> DataFrame:
    """Bronze (all rows), silver (valid trips), rejected rows and daily gold; returns gold."""
    bronze = write_table(raw, f"{run_dir}/bronze")
    valid = (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("dropoff_ts") > F.col("pickup_ts"))
    silver = write_table(bronze.where(valid), f"{run_dir}/silver")
    write_table(bronze.where(~F.coalesce(valid, F.lit(False))), f"{run_dir}/rejected")
    minutes = (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / F.lit(60_000_000.0)
    gold = silver.groupBy(utc_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"), F.avg(minutes).alias("avg_duration_min"))
    return write_table(gold, f"{run_dir}/gold")


def taxi_medallion(spark: SparkSession, root: str) -> DataFrame:
    return medallion(_trips(spark, root), new_run_dir(spark, "taxi-medallion"))


def correct_and_purge(table: VersionedTable, least_fare: float = 2.5, longest_trip: float = 50.0) -> DataFrame:
    """Raise fares below the minimum fare, then delete implausibly long trips; each change is a version of its own.

    Trips whose fare or distance is NULL are left alone. Doing it again changes nothing.
    """
    table.update(F.col("fare_amount") < least_fare, {"fare_amount": F.lit(least_fare)})
    table.delete(F.col("trip_distance") > longest_trip)
    return table.read()


def trips_update_delete(spark: SparkSession, root: str) -> DataFrame:
    """Store the trips, correct their fares, purge implausible ones and return what is left."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'trips-versions')}/trips")
    table.create(_trips(spark, root).select(*TRIP_COLUMNS))
    return correct_and_purge(table)


def approx_trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile with exact rows, nulls, min and max and HyperLogLog++ distinct counts (5 % error)."""
    from quarry.operators.quality import profile
    p = profile(_trips(spark, root), exact_distinct=False, rsd=0.05)
    return p.withColumnRenamed("distinct_count", "approx_distinct")


# --------------------------------------------------------------------------- the same results as DuckDB SQL (checked by tests)

TRIP_DISTANCE_BANDS_SQL = """
SELECT pickup_zip, CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 5 THEN 'medium' ELSE 'long' END AS distance_band,
       COUNT(*) AS trips, AVG(fare_amount) AS avg_fare, AVG(trip_distance) * 1.60934 AS avg_distance_km
FROM trips WHERE fare_amount > 0 AND trip_distance > 0 AND pickup_zip IS NOT NULL GROUP BY ALL
"""

HOLIDAY_EFFECT_SQL = """
SELECT CAST(timezone('UTC', pickup_ts) AS DATE) IN ('2026-01-01','2026-02-24','2026-04-03','2026-04-05','2026-05-01',
       '2026-05-24','2026-06-23','2026-06-24') AS is_holiday, COUNT(*) AS trips, AVG(fare_amount) AS avg_fare,
       AVG(total_amount) AS avg_total
FROM trips GROUP BY ALL
"""

TOP_FARES_PER_ZIP_SQL = """
SELECT pickup_zip, position, fare_amount, pickup_ts, trip_distance FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY pickup_zip ORDER BY fare_amount DESC, pickup_ts, dropoff_ts, trip_distance,
         total_amount) AS INTEGER) AS position FROM trips WHERE pickup_zip IS NOT NULL) WHERE position <= 3
"""

DAILY_TRIP_CHANGE_SQL = """
WITH d AS (SELECT pickup_zip, CAST(timezone('UTC', pickup_ts) AS DATE) AS day, COUNT(*) AS trips
           FROM trips WHERE pickup_zip IS NOT NULL GROUP BY ALL)
SELECT pickup_zip, day, trips, LAG(trips) OVER (PARTITION BY pickup_zip ORDER BY day) AS previous_trips,
       trips - LAG(trips) OVER (PARTITION BY pickup_zip ORDER BY day) AS change FROM d
"""

FIRST_LAST_TRIP_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', pickup_ts) AS DATE) AS day,
       MIN(pickup_ts) AS first_pickup_ts, arg_min(fare_amount, (epoch_us(pickup_ts), -fare_amount)) AS first_fare,
       MAX(pickup_ts) AS last_pickup_ts, arg_max(fare_amount, (epoch_us(pickup_ts), fare_amount)) AS last_fare
FROM trips GROUP BY 1
"""

TAXI_MEDALLION_SQL = """
SELECT CAST(timezone('UTC', pickup_ts) AS DATE) AS pickup_date, COUNT(*) AS trips, SUM(total_amount) AS revenue,
       AVG(fare_amount) AS avg_fare, AVG(trip_distance) AS avg_distance,
       AVG((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0) AS avg_duration_min
FROM trips WHERE fare_amount > 0 AND trip_distance > 0 AND dropoff_ts > pickup_ts GROUP BY 1
"""

TRIPS_PARTITIONED_WRITE_SQL = """
SELECT *, 2026 AS year, 3 AS month FROM trips
WHERE year(timezone('UTC', pickup_ts)) = 2026 AND month(timezone('UTC', pickup_ts)) = 3
"""

TRIP_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, COUNT({m}) AS count, AVG({m}::DOUBLE) AS mean, STDDEV_SAMP({m}::DOUBLE) AS stddev, "
    f"MIN({m})::DOUBLE AS min, MAX({m})::DOUBLE AS max FROM trips"
    for m in ["trip_distance", "fare_amount", "total_amount", "passenger_count"])

TRIPS_UPDATE_DELETE_SQL = """
SELECT * REPLACE (CASE WHEN fare_amount < 2.5 THEN 2.5 ELSE fare_amount END AS fare_amount)
FROM trips WHERE (trip_distance > 50) IS NOT TRUE
"""
