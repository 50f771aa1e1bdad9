"""Relational building blocks: keyed picks, as-of joins, checked broadcasts, dense keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple.

    Written as a hash aggregate of ``min``/``max`` over a struct, so partial
    aggregation runs before the shuffle and a hot key never gathers all of its
    rows in one task (a ``row_number`` window would sort them together).
    ``order`` must break ties for the pick to be deterministic.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                      F.struct(*others).alias("__row"))
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("__pick"))
    return out.select(*keys, *[F.col(f"__pick.__row.{c}").alias(c) for c in others]).select(*df.columns)


def join_as_of(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str, at: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to", how: str = "left") -> DataFrame:
    """Join each fact to the version of its key whose validity covers ``at`` (both ends inclusive).

    An equi-join on the key with a residual range condition: a hash join when
    the version side is broadcast, a sort-merge join with skew splitting when not.
    """
    cond = ((facts[fact_key] == versions[version_key])
            & (facts[at] >= versions[valid_from]) & (facts[at] <= versions[valid_to]))
    return facts.join(versions, cond, how)


def spread_null_key(key: Column, unique: Column) -> Column:
    """A join key in which NULL keys become distinct never-matching values.

    Hash partitioning sends every NULL key to one partition; when NULL keys are
    common that partition becomes the straggler of the whole join. The
    replacement values start with a control character no real key carries.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), unique.cast("string")))


def dense_keys(df: DataFrame, order: Sequence[str], name: str = "key", partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` without sending them through one task.

    Rows are range-partitioned on ``order`` and checkpointed, each partition is
    numbered locally, and a prefix sum over the per-partition counts (one row
    per partition) gives each partition its offset. ``order`` must be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order))
              .withColumn("__pid", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*_cols(order))))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + F.col("__local")).cast("bigint"))
            .drop("__pid", "__local", "__off"))


def share_of_total(df: DataFrame, measure: str, name: str, scale: int = 1) -> DataFrame:
    """Add ``100 * measure / grand total`` rounded half away from zero.

    Meant for grouped results whose row count is bounded by the group domain,
    so the grand total is a window over the whole (small) aggregate.
    """
    total = F.sum(measure).over(Window.partitionBy())
    pct = F.round(F.try_divide(F.col(measure) * F.lit(100), total), scale)
    return df.withColumn(name, pct.cast(f"decimal({4 + scale},{scale})"))


def aggregate_with_zeros(members: DataFrame, facts: DataFrame, key: str, measures: dict[str, Column]) -> DataFrame:
    """Aggregate facts per key, then keep every member, with 0 where it has no facts."""
    agg = facts.groupBy(key).agg(*[c.alias(n) for n, c in measures.items()])
    joined = members.join(agg, key, "left")
    return joined.select(key, *[F.coalesce(F.col(n), F.lit(0)).cast(agg.schema[n].dataType).alias(n)
                                for n in measures])


def key_coverage(left: DataFrame, right: DataFrame, key_expr_left: Column, key_expr_right: Column,
                 key_name: str, labels: tuple[str, str], count_names: tuple[str, str]) -> DataFrame:
    """Distinct normalized keys of two sides with per-side row counts and a side label."""
    lc, rc = count_names
    lk = (left.select(key_expr_left.alias(key_name)).where(F.col(key_name).isNotNull())
          .groupBy(key_name).agg(F.count(F.lit(1)).alias(lc)))
    rk = (right.select(key_expr_right.alias(key_name)).where(F.col(key_name).isNotNull())
          .groupBy(key_name).agg(F.count(F.lit(1)).alias(rc)))
    j = lk.join(rk, key_name, "full")
    side = (F.when(F.col(lc).isNotNull() & F.col(rc).isNotNull(), F.lit("both"))
            .when(F.col(lc).isNotNull(), F.lit(labels[0])).otherwise(F.lit(labels[1])))
    return j.select(key_name, side.alias("side"), F.coalesce(lc, F.lit(0)).alias(lc),
                    F.coalesce(rc, F.lit(0)).alias(rc))


def exact_quantile_lower(df: DataFrame, col: str, q: float):
    """Exact ``q``-quantile of ``col``, taking the lower neighbour (0-based position floor((n-1)q)).

    Rows are numbered through range partitions (see :func:`dense_keys`), so no
    task or buffer ever holds all values; only the scalar reaches the driver.
    """
    values = df.select(col).where(F.col(col).isNotNull())
    n = values.count()
    if n == 0:
        return None
    k = int((n - 1) * q) + 1
    numbered = dense_keys(values, [col], "__pos")
    return numbered.where(F.col("__pos") == k).select(col).first()[0]


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "position",
                    salt_buckets: int = 32) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n (ties take separate positions).

    Two stages keep a hot group from landing in one sorting task: rows are
    first cut to their top ``n`` within (group, salt) buckets, then the at most
    ``n * salt_buckets`` survivors per group are ranked. ``order`` should be
    total for the positions to be deterministic.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    staged = df.withColumn("__salt", salt)
    first = staged.withColumn("__r", F.row_number().over(Window.partitionBy(*keys, "__salt").orderBy(*order)))
    survivors = first.where(F.col("__r") <= n).drop("__r", "__salt")
    ranked = survivors.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) <= n)
