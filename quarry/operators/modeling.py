"""Dimensional modelling: type-2 histories, change-driven versions, calendar dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)


def scd2_from_snapshots(df: DataFrame, key: str, snapshot: str, version_key: str) -> DataFrame:
    """Every snapshot row becomes a version, changed or not.

    ``valid_from`` is the snapshot date, ``valid_to`` the day before the key's
    next snapshot or the open end 9999-12-31; a key missing from later snapshots
    stays current. Repeated (key, snapshot) rows are one version: of a run of
    equal snapshot dates only the last row (whose next date differs) is kept,
    within the same window, so no separate deduplication shuffle is needed.
    """
    w = Window.partitionBy(key).orderBy(snapshot)
    out = (df.withColumn("__next", F.lead(snapshot).over(w))
           .where(F.col("__next").isNull() | (F.col("__next") != F.col(snapshot)))
           .withColumn(version_key, F.concat(F.col(key), F.lit(":"), F.date_format(snapshot, "yyyy-MM-dd")))
           .withColumn("valid_from", F.col(snapshot))
           .withColumn("valid_to", F.coalesce(F.date_sub("__next", 1), F.lit(OPEN_END)))
           .drop("__next"))
    return out.withColumn("is_current", F.col("valid_to") == F.lit(OPEN_END))


def scd2_on_change(df: DataFrame, key: str, at: str, tracked: Sequence[str], open_end=OPEN_END,
                   close_day_before: bool = True) -> DataFrame:
    """Versions that open only when a tracked value changes (compared NULL-safe).

    Rows are the successive states of each key in ``at`` order; absences change
    nothing. A version ends the day before the next version starts
    (``close_day_before``) or at the next start itself (half-open timestamps);
    the open version ends at ``open_end``. Adds ``version_no`` from 1.
    """
    w = Window.partitionBy(key).orderBy(at)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(at).over(w).isNull()
    changes = df.withColumn("__keep", first | ~same).where("__keep").drop("__keep")
    nxt = F.lead(at).over(w)
    end = F.date_sub(nxt, 1) if close_day_before else nxt
    out = (changes.withColumn("valid_from", F.col(at))
           .withColumn("valid_to", F.coalesce(end, F.lit(open_end)) if open_end is not None else end)
           .withColumn("version_no", F.row_number().over(w).cast("int")))
    return out


def overlapping_versions(history: DataFrame, key: str, valid_from: str = "valid_from",
                         valid_to: str = "valid_to") -> DataFrame:
    """Versions whose end reaches the start of the key's next version; empty means valid."""
    w = Window.partitionBy(key).orderBy(valid_from)
    return (history.withColumn("next_valid_from", F.lead(valid_from).over(w))
            .where(F.col(valid_to) >= F.col("next_valid_from")))


def date_dimension(spark: SparkSession, start: Column | str, end: Column | str, bounds: DataFrame | None = None) -> DataFrame:
    """One row per day between two bounds, inclusive, with calendar parts and English names.

    ``bounds`` may be a one-row frame holding the ``start`` and ``end`` columns
    (for bounds taken from data); otherwise they are literal dates.
    """
    if bounds is None:
        bounds = spark.range(1).select(F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end"))
        start, end = "start", "end"
    days = bounds.select(F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    iso_weekday = (F.weekday(d) + 1)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"), iso_weekday.cast("int").alias("iso_weekday"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "MMMM").alias("month_name"),
        (iso_weekday >= 6).alias("is_weekend"), (iso_weekday < 6).alias("is_workday"),
    )


# Dayparts of the time dimension: first matching band wins, the rest is night.
TIME_OF_DAY = [("morning", 6, 11), ("noon", 12, 13), ("afternoon", 14, 17), ("evening", 18, 22)]
BUSINESS_HOURS = (8, 17)


def hour_band(hour: Column) -> Column:
    """Time-of-day label of an hour: morning 6-11, noon 12-13, afternoon 14-17, evening 18-22, else night."""
    out = F.lit("night")
    for label, lo, hi in reversed(TIME_OF_DAY):
        out = F.when(hour.between(lo, hi), F.lit(label)).otherwise(out)
    return out


def time_dimension(spark: SparkSession) -> DataFrame:
    """The 24 hours with daypart and business-hour flag."""
    h = F.col("id").cast("int")
    return spark.range(24).select(h.alias("hour"), hour_band(h).alias("time_of_day"),
                                  h.between(*BUSINESS_HOURS).alias("is_business_hour"))


def extend_keys(known: DataFrame, members: DataFrame, natural: str, key: str) -> DataFrame:
    """The registry ``known`` (``natural``, ``key``) with numbers for members that it lacks.

    Members keep their number for good; new ones follow the greatest in order of ``natural``.
    Members without a natural key get none. Store the result and hand it to the next load.
    """
    from quarry.operators.relational import dense_keys
    new = members.select(natural).where(F.col(natural).isNotNull()).distinct().join(known.select(natural), natural, "left_anti")
    top = known.agg(F.max(key)).first()[0] or 0
    return known.select(natural, key).unionByName(dense_keys(new, [natural], key).withColumn(key, F.col(key) + F.lit(top)))


def scd2_apply(dim: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str], effective: str,
               surrogate: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
               is_current: str = "is_current") -> DataFrame:
    """Apply a change set to a type-2 dimension.

    For a key whose tracked values differ (NULL-safe) from its open version, the
    open version closes the day before ``effective`` and a new version opens
    with the next surrogate key. Keys not in the dimension get a first version.
    Old facts keep pointing at the old surrogate keys. ``changes`` holds one row
    per key (the last change of a day when several came in).
    """
    cur = dim.where(F.col(is_current))
    j = changes.alias("c").join(cur.alias("d"), F.col(f"c.{key}") == F.col(f"d.{key}"), "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"d.{c}"))
    changed = j.where(F.col(f"d.{key}").isNull() | ~same).select(
        F.col(f"c.{key}").alias(key), *[F.col(f"c.{c}").alias(c) for c in tracked],
        F.col(f"c.{effective}").alias(valid_from))
    from quarry.operators.relational import dense_keys
    top = dim.agg(F.max(surrogate)).first()[0] or 0
    numbered = dense_keys(changed, [key], "__n")
    new_rows = numbered.select((F.lit(top) + F.col("__n")).cast("bigint").alias(surrogate), key, *tracked, valid_from,
                               F.lit(OPEN_END).alias(valid_to), F.lit(True).alias(is_current))
    closing = changed.select(F.col(key).alias("__k"), F.col(valid_from).alias("__eff"))
    d = dim.join(closing, (dim[key] == closing["__k"]) & dim[is_current], "left")
    closed = d.select(*[F.col(c) for c in dim.columns if c not in (valid_to, is_current)],
                      F.when(F.col("__eff").isNotNull(), F.date_sub("__eff", 1)).otherwise(F.col(valid_to)).alias(valid_to),
                      F.when(F.col("__eff").isNotNull(), F.lit(False)).otherwise(F.col(is_current)).alias(is_current))
    return closed.select(*dim.columns).unionByName(new_rows.select(*dim.columns))
