"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str, **more) -> list[tuple]:
    """Rows of ``sql`` over the tables of ``root`` and the Arrow tables in ``more``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, table in more.items():
        con.register(name, table)
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def same_rows(spark_df, duck_rows) -> tuple[bool, str]:
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"extra={extra} missing={missing}"
