"""Who read personal data: jobs over the database log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators.privacy import analyze_audit_log, audit_grants

PERSONAL_COLUMNS = ["email", "phone", "first_name", "last_name", "author_name", "street", "postcode"]
# Personal columns of the tables and views of each kind, in every schema.
HELD = [("users", c) for c in ("email", "phone", "first_name", "last_name", "postcode")] + [("posts", "author_name")]


def audit_log_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Logged statements that name a personal column or read all columns of an object that holds one.

    Each comes with who ran it, when and on which object.
    """
    held = spark.createDataFrame(HELD, "object string, column string")
    _, touched = analyze_audit_log(tables.read(spark, root, "audit_log"), PERSONAL_COLUMNS, "line", held)
    return touched.select("line_id", "logged_at", "user_name", "command", "object_name", "statement", "pii_columns")


# Roles that may read personal columns as they are, and the schema whose views already mask them.
TRUSTED_ROLES, MASKED_SCHEMA = ["auditor"], "secured"


def grant_matrix(grants: DataFrame, held: DataFrame) -> DataFrame:
    """What each role may read, one row per object and one column per role, and what exposes personal data.

    ``grants`` is the table of access rights, ``held`` (object, column) the personal columns of each
    kind of object. A role's cell lists its columns in lower case, ``*`` stands for the whole object,
    NULL for no access. ``exposed`` lists ``role: column`` for personal columns that a role reads
    unmasked without being trusted. Rights given twice count once; only reading counts.
    """
    read = grants.where(F.upper("privilege") == "SELECT").select(
        "role_name", "object_name", F.lower("column_name").alias("column")).distinct()
    kind = F.regexp_extract("object_name", r"([^.]+?)(?:_\d+)?$", 1)
    judged = read.where(~F.col("role_name").isin(TRUSTED_ROLES) & ~F.startswith("object_name", F.lit(f"{MASKED_SCHEMA}.")))
    register = judged.select("object_name").distinct().join(held, kind == held["object"]).select(
        F.col("object_name").alias("object"), "column", F.lit(None).cast("array<string>").alias("forbidden_roles"))
    _, hits = audit_grants(judged.withColumnRenamed("object_name", "object"), register, "role_name")
    exposed = hits.groupBy(F.col("object").alias("object_name")).agg(
        F.array_sort(F.collect_set(F.concat("role_name", F.lit(": "), "column"))).alias("exposed"))
    columns = F.array_join(F.array_sort(F.collect_set(F.coalesce("column", F.lit("*")))), ", ").alias("columns")
    matrix = read.groupBy("object_name", "role_name").agg(columns).groupBy("object_name").pivot("role_name").agg(F.max("columns"))
    return matrix.join(exposed, "object_name", "left").withColumn("exposed", F.coalesce("exposed", F.array().cast("array<string>")))


def grant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Access matrix of the database roles, with the rights that expose a personal column."""
    return grant_matrix(tables.read(spark, root, "role_grants"), spark.createDataFrame(HELD, "object string, column string"))
