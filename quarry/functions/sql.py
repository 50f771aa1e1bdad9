"""Reusable expressions registered as SQL functions, so SQL users call the same rules."""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, SQL body)
SQL_FUNCTIONS = {
    "mask_text": ("x STRING", "STRING",
                  "CASE WHEN x IS NULL THEN NULL ELSE concat(substr(x, 1, 1), repeat('*', greatest(char_length(x) - 1, 0))) END"),
    "mask_email": ("x STRING", "STRING",
                   "CASE WHEN x IS NULL OR instr(x, '@') <= 1 THEN '***' "
                   "ELSE concat(substr(x, 1, 1), '***@', substr(x, instr(x, '@') + 1)) END"),
    "mask_phone": ("x STRING", "STRING", "concat(substr(x, 1, 4), ' *** ', right(x, 2))"),
    "month_start": ("d DATE", "DATE", "trunc(d, 'MM')"),
    "thousand_block": ("code STRING", "INT",
                       "CASE WHEN code RLIKE '^[0-9]+$' THEN CAST(floor(CAST(code AS BIGINT) / 1000) * 1000 AS INT) END"),
    "short_code": ("a STRING, b STRING", "STRING", "upper(substr(md5(concat(a, b)), 1, 8))"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create the functions as temporary SQL functions of the session; returns their names."""
    for name, (params, ret, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {ret} RETURN {body}")
    return list(SQL_FUNCTIONS)
