"""Privacy operators: restricted copies of person-level tables.

They produce datasets for a role or a release; they do not enforce access
(anyone who can read the source files bypasses them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import mask_email, mask_text

RAW, MASK, NULL, MONTH, REDACT = "raw", "mask", "null", "month", "redacted"
# Text shown in place of a suppressed e-mail for the marketing role.
REDACTED_TEXT = "REDACTED"


def generalize_month(c: Column) -> Column:
    """A date or instant generalized to the first day of its (UTC) month."""
    from quarry.functions import utc_date
    return F.trunc(utc_date(c), "month")


def generalize_thousands(text: Column) -> Column:
    """An all-digit code as an integer rounded down to a multiple of 1000; NULL otherwise."""
    digits = text.rlike(r"^[0-9]+$")
    return F.when(digits, (F.floor(text.cast("bigint") / 1000) * 1000).cast("int"))


def apply_action(c: Column, action: str, kind: str = "text") -> Column:
    """One cell of a role matrix: keep, mask, suppress, generalize or redact a column."""
    if action == RAW:
        return c
    if action == MASK:
        return mask_email(c) if kind == "email" else mask_text(c)
    if action == NULL:
        return F.lit(None).cast("string")
    if action == MONTH:
        return generalize_month(c)
    if action == REDACT:
        return F.lit(REDACTED_TEXT)
    raise ValueError(f"unknown masking action {action!r}")


def role_view(df: DataFrame, policy: dict[str, dict[str, str]], role: str, kinds: dict[str, str] | None = None,
              casts: dict[str, str] | None = None) -> DataFrame:
    """Project ``df`` for ``role`` through ``policy`` (column -> role -> action); unknown roles get no rows."""
    kinds, casts = kinds or {}, casts or {}
    if not any(role in actions for actions in policy.values()):
        return df.where(F.lit(False)).select(*[F.lit(None).cast(casts.get(c, "string")).alias(c) for c in policy])
    cols = []
    for c, actions in policy.items():
        e = apply_action(F.col(c), actions.get(role, NULL), kinds.get(c, "text"))
        cols.append((e.cast(casts[c]) if c in casts else e).alias(c))
    return df.select(*cols)


def row_policy(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; a NULL or empty setting returns no rows (deny by default)."""
    if value is None or value.strip() == "":
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def column_policy(df: DataFrame, granted: Sequence[str], requested: Sequence[str] | None = None) -> DataFrame:
    """Only granted columns; asking for any other column is an error."""
    requested = list(requested) if requested is not None else list(granted)
    denied = [c for c in requested if c not in granted]
    if denied:
        raise PermissionError(f"columns not granted: {', '.join(denied)}")
    return df.select(*requested)


def small_groups(df: DataFrame, quasi_ids: Sequence[str], person: str, k: int = 3) -> DataFrame:
    """Quasi-identifier combinations held by fewer than ``k`` distinct people (NULL is its own value)."""
    return (df.groupBy(*quasi_ids).agg(F.count_distinct(person).alias("people"))
            .where(F.col("people") < k))


def audit_grants(grants: DataFrame, register: DataFrame, roles_col: str = "role") -> tuple[DataFrame, DataFrame]:
    """Access matrix (role x object) and grants that expose a forbidden personal column.

    ``grants``: role, object, column (NULL column = whole object). ``register``:
    object, column, forbidden_roles (array of roles that may not read it; NULL: none may).
    Returns (matrix with one row per role and object and its granted columns,
    violations with one row per offending grant).
    """
    matrix = grants.groupBy(roles_col, "object").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("column"), F.lit("*")))).alias("granted_columns"))
    whole = grants.where(F.col("column").isNull()).select(roles_col, "object").join(
        register, "object").select(roles_col, "object", "column", "forbidden_roles")
    single = grants.where(F.col("column").isNotNull()).join(register, ["object", "column"]).select(
        roles_col, "object", "column", "forbidden_roles")
    hits = whole.unionByName(single).where(
        F.coalesce(F.array_contains("forbidden_roles", F.col(roles_col)), F.lit(True)))
    return matrix, hits.select(roles_col, "object", "column").distinct()


# The nine fields after "AUDIT:" in a session audit line, in order.
AUDIT_FIELDS = ["audit_type", "statement_id", "substatement_id", "audit_class", "command", "object_type",
                "object_name", "statement", "parameter"]


# A star that stands for all columns: in a select list or after RETURNING, alone or behind a table's name.
ALL_COLUMNS = r'(?is)(?:\b(?:select|returning)(?:\s+(?:all|distinct))?|,)\s*(?:(?:\w+|"[^"]+")\s*\.\s*)*\*'


def analyze_audit_log(lines: DataFrame, pii_columns: list[str], text_col: str = "value",
                      object_columns: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse ``AUDIT:`` log lines into fields and find statements that touched a personal-data column.

    The part after ``AUDIT:`` is CSV (quoted statements may hold commas and line breaks). Text
    literals name no column. ``object_columns`` (object, column) lists what tables and views hold:
    a star in a select list reads the personal columns of the statement's object. An object stands
    for all whose name, without schema and trailing number, is the same. Returns (parsed lines with
    the columns of ``lines``, statements that name or read one of ``pii_columns``, with these columns).
    """
    body = F.regexp_extract(F.col(text_col), r"(?s)AUDIT:\s*(.*)$", 1)
    schema = ", ".join(f"{f} STRING" for f in AUDIT_FIELDS)
    parsed = (lines.where(F.col(text_col).contains("AUDIT:"))
              .select("*", F.from_csv(body, schema, {"escape": '"'}).alias("__audit")).select(*lines.columns, "__audit.*"))
    pattern = r"(?i)\b(" + "|".join(pii_columns) + r")\b"
    code = F.regexp_replace("statement", "'[^']*'", "''")
    touched = parsed.withColumn("pii_columns", F.array_distinct(F.regexp_extract_all(F.lower(code), F.lit(pattern), 1)))
    if object_columns is not None:
        held = (object_columns.where(F.lower("column").isin([c.lower() for c in pii_columns]))
                .groupBy(F.lower("object").alias("__object")).agg(F.array_sort(F.collect_set(F.lower("column"))).alias("__held")))
        name = F.lower(F.regexp_extract("object_name", r'([^."]+?)(?:_\d+)?"?$', 1))
        read = F.when(code.rlike(ALL_COLUMNS), F.col("__held"))
        touched = (touched.join(held, name == F.col("__object"), "left")
                   .withColumn("pii_columns", F.array_union("pii_columns", F.coalesce(read, F.array().cast("array<string>"))))
                   .drop("__object", "__held"))
    return parsed, touched.where(F.size("pii_columns") > 0)
