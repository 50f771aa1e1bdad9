"""File readers and writers with declared schemas.

Schemas are declared at every boundary; only :func:`scan_csv` infers types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import write_table

# Timestamps keep microseconds and their zone offset in CSV text.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Charsets outside Java's standard set (such as windows-1257) need this setting on read and write.
LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower().replace("_", "-") not in ("utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16"):
        spark.conf.set(LEGACY_CHARSETS, "true")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
             encoding: str = "UTF-8", null_value: str = "") -> DataFrame:
    """Typed scan of a CSV with a header line; a malformed row is an error where its columns are read.

    Spark reads only the columns that a query needs, so use :func:`load_csv` where a bad row
    must fail the load whatever is done with it later.

    Fields equal to ``null_value`` are NULL (with a marker such as ``\\N`` an
    empty field stays an empty string).
    """
    _allow_charset(spark, encoding)
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding)
            .option("nullValue", null_value)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST").csv(path))


def load_csv(spark: SparkSession, path: str, target: str, schema: T.StructType | str, sep: str = ",",
             encoding: str = "UTF-8", null_value: str = "") -> DataFrame:
    """Store a CSV as a typed table at ``target`` and return it. One malformed row fails the whole load."""
    return write_table(read_csv(spark, path, schema, sep, encoding, null_value), target)


def scan_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Query a CSV in place with inferred column types (exploration only; it reads the file twice)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8", null_value: str = "",
              mode: str = "errorifexists") -> None:
    """CSV with a header, spaces and microseconds kept; NULL written as ``null_value``."""
    _allow_charset(df.sparkSession, encoding)
    (df.write.mode(mode).option("header", True).option("sep", sep).option("encoding", encoding)
     .option("nullValue", null_value)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def load_mapped(spark: SparkSession, path: str, columns: dict[str, tuple[str, str]], sep: str = ",") -> DataFrame | None:
    """Keep the listed headers, cast them and rename them to snake_case; a missing file gives None.

    ``columns`` maps a source header to (new name, Spark type).
    """
    try:
        raw = spark.read.option("header", True).option("sep", sep).csv(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return raw.select(*[F.col(f"`{src}`").cast(t).alias(dst) for src, (dst, t) in columns.items()])


def read_snapshots(spark: SparkSession, folder: str, pattern: str = r"(\d{4})-(\d{2})",
                   file_glob: str = "*.csv", schema: T.StructType | str | None = None) -> DataFrame:
    """Stack monthly snapshot files in one scan, stamping each row with ``snapshot_month``.

    The month comes from the file name (``pattern`` captures year and month).
    """
    r = spark.read.option("header", True).option("pathGlobFilter", file_glob)
    if schema is not None:
        r = r.schema(schema)
    df = r.csv(folder)
    name = F.col("_metadata.file_name")
    month = F.make_date(F.regexp_extract(name, pattern, 1).cast("int"), F.regexp_extract(name, pattern, 2).cast("int"),
                        F.lit(1))
    return df.withColumn("snapshot_month", month)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str, lines: bool = False) -> DataFrame:
    """One row per element of a top-level JSON array, or with ``lines`` per line of a JSON-lines file."""
    return spark.read.schema(schema).option("multiLine", not lines).json(path)


def read_parquet(spark: SparkSession, path: str, columns: dict[str, str] | Sequence[str] | None = None) -> DataFrame:
    """Scan Parquet in place; ``columns`` lists the columns to keep or maps them to casts."""
    df = spark.read.parquet(path)
    if columns is None:
        return df
    if isinstance(columns, dict):
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
    return df.select(*columns)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``path`` as Parquet or as CSV with a header (an existing path is an error unless ``mode`` says
    otherwise)."""
    w = df.write.mode(mode)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """One directory per value of ``by``; rows are clustered by those columns first so each task
    writes few files, and a large value is split over several tasks. A filter on the columns then
    skips other directories."""
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", table_comment: str | None = None,
                column_comments: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view or a Parquet table with descriptions; read it back by name.

    Column descriptions travel as field metadata (``comment``), which Parquet and the
    catalog keep.
    """
    out = df
    for c, text in (column_comments or {}).items():
        out = out.withMetadata(c, {"comment": text})
    spark = df.sparkSession
    if kind == "view":
        out.createOrReplaceTempView(name)
    else:
        if path is None:
            raise ValueError("a table needs a path")
        out.write.mode("errorifexists").option("path", path).saveAsTable(name)
        if table_comment:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = '{table_comment.replace(chr(39), '')}')")
    return spark.table(name)


def export_json(df: DataFrame, path: str, order_by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ordered JSON lines with NULL fields written out.

    Range partitioning on ``order_by`` keeps the order across part files
    (part-00000 holds the first range), so no single task sorts everything.
    """
    (df.orderBy(*order_by).write.mode(mode).option("ignoreNullFields", "false").json(path))


def compact(spark: SparkSession, src: str, dst: str, rows_per_file: int = 1_000_000,
            target_files: int | None = None) -> DataFrame:
    """Rewrite the table at ``src`` as few files of at most ``rows_per_file`` rows; rows unchanged.

    The number of files follows from the data size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    df = spark.read.parquet(src)
    spread = df.repartition(target_files) if target_files else df.hint("rebalance")
    spread.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(dst)
    return spark.read.parquet(dst)
