"""Data-quality operators: one-pass rule evaluation, declarative checks and profiles.

Every check returns the violating rows; an empty result is a pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "<NULL>"


@dataclass(frozen=True)
class Rule:
    """A named row rule: ``fails`` is a boolean column, ``value`` the offending value as text."""

    name: str
    fails: Column
    value: Column


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of ``struct(rule_name, failed_value)`` for the rules a row fails, in rule order.

    All rules are evaluated in one projection, so a table is scanned once
    however many rules there are (a union of one query per rule scans it once
    per rule).
    """
    items = [F.when(F.coalesce(r.fails, F.lit(False)),
                    F.struct(F.lit(r.name).alias("rule_name"),
                             F.coalesce(r.value.cast("string"), F.lit(NULL_TEXT)).alias("failed_value")))
             for r in rules]
    return F.array_compact(F.array(*items))


def explode_failures(df: DataFrame, failures_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per row and failed rule."""
    return df.select(*keep, F.inline(F.col(failures_col)))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row, with their counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_accepted(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values``; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                     report_null: bool = False) -> DataFrame:
    """Child rows whose key has no parent row (NULL keys reported only when asked)."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias("__pk")).distinct()
    orphans = child.join(parents, child[child_key] == parents["__pk"], "left_anti")
    return orphans if report_null else orphans.where(F.col(child_key).isNotNull())


def check_values(df: DataFrame, predicate: Column, null_passes: bool) -> DataFrame:
    """Rows failing ``predicate``; a NULL verdict passes or fails by ``null_passes``."""
    ok = F.coalesce(predicate, F.lit(null_passes))
    return df.where(~ok)


def row_counts(tables: dict[str, DataFrame], min_rows: dict[str, int] | int = 1) -> DataFrame:
    """Row count per table with a lower bound and a pass/fail status."""
    parts = []
    for name, df in tables.items():
        lo = min_rows if isinstance(min_rows, int) else min_rows.get(name, 1)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", F.lit(lo).cast("bigint").alias("min_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("row_count") >= F.col("min_rows"), "pass").otherwise("fail"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        wall = F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))
        return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))


def profile(df: DataFrame, exact_distinct: bool = True, rsd: float = 0.05) -> DataFrame:
    """Rows, nulls, distinct non-null values, minimum and maximum per column, in one aggregate.

    Minimum and maximum use the column's own ordering and are rendered as text.
    With ``exact_distinct=False`` distinct counts come from HyperLogLog++ with
    relative standard deviation ``rsd``, which needs no shuffle of the values.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = [f for f in df.schema.fields]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"__nn{i}"))
        if _orderable(f.dataType):
            aggs.append((F.count_distinct(c) if exact_distinct else F.approx_count_distinct(c, rsd)).alias(f"__d{i}"))
            aggs.append(F.min(c).alias(f"__mn{i}"))
            aggs.append(F.max(c).alias(f"__mx{i}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"__d{i}"))
            aggs.append(F.lit(None).alias(f"__mn{i}"))
            aggs.append(F.lit(None).alias(f"__mx{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        mn = _as_text(F.col(f"__mn{i}"), f.dataType) if _orderable(f.dataType) else F.lit(None).cast("string")
        mx = _as_text(F.col(f"__mx{i}"), f.dataType) if _orderable(f.dataType) else F.lit(None).cast("string")
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.col("__rows").alias("row_count"),
                             (F.col("__rows") - F.col(f"__nn{i}")).alias("null_count"),
                             F.col(f"__d{i}").cast("bigint").alias("distinct_count"),
                             mn.alias("min_value"), mx.alias("max_value")))
    return one.select(F.inline(F.array(*rows)))
