"""Batch quality run of the shop's order extract and the sales marts built on it.

The raw order extract is checked against monthly product and store history;
rows that fail a rule are quarantined with their reasons, and the daily,
monthly and analytical marts are built from clean rows only.

Scale notes: the histories are dimension-sized (members x snapshots). The
planner broadcasts them only when their size estimate (exact file sizes once a
run has written them) is under ``spark.sql.autoBroadcastJoinThreshold``;
otherwise the as-of joins stay sort-merge joins that adaptive execution still
turns into broadcasts when the measured side is small, or splits when a store
is hot. Duplicate-id detection is a grouped
count (partial aggregation first) joined back on a key whose NULLs are spread,
so missing ids never pile into one task. All eight rules are evaluated in one
projection, and clean rows, failures, the overview and the issue summary are
all derived from that one evaluated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import tables
from quarry.functions import blank_to_null, money
from quarry.operators.modeling import hour_band, overlapping_versions, scd2_from_snapshots
from quarry.operators.quality import Rule, explode_failures, failed_rules
from quarry.operators.relational import (aggregate_with_zeros, first_per_key, join_as_of, key_coverage,
                                         share_of_total, spread_null_key)
from quarry.session import new_run_dir, write_table, write_tables

# Allowed distance between an order's unit price and the catalog base price, EUR (inclusive).
PRICE_TOLERANCE_EUR = 2.00

# The eight order rules, in evaluation order.
RULE_NAMES = [
    "order_id_missing", "order_id_duplicate", "store_id_missing", "product_id_missing",
    "quantity_must_be_positive", "store_must_exist_for_order_date", "product_must_exist_for_order_date",
    "unit_price_close_to_snapshot",
]

TABLE_COMMENTS = {
    "product_history": "Type-2 product versions from monthly catalog snapshots.",
    "store_history": "Type-2 store versions from the monthly store register.",
    "order_rule_failures": "One row per raw order row and failed quality rule.",
    "clean_orders": "Raw order rows that pass every rule, with covering versions and line amount.",
    "quality_overview": "Raw, clean and rejected row counts of the run.",
    "daily_product_sales": "Daily sales per store and product from clean orders.",
}
# What the columns of these tables mean.
COLUMN_COMMENTS = {
    "product_version_key": "Version of the product that was valid on the date: product id and first day.",
    "store_version_key": "Version of the store that was valid on the date: store id and first day.",
    "product_id": "Product number of the shop catalog.",
    "product_name": "Product name in that version.",
    "category": "Product category in that version; empty if the catalog names none.",
    "base_price_eur": "List price in euros in that version.",
    "store_id": "Store number of the store register.",
    "store_name": "Store name in that version.",
    "city": "City of the store; empty if the register names none.",
    "region": "Sales region of the store.",
    "valid_from": "First day on which the version holds.",
    "valid_to": "Last day on which the version holds; 9999-12-31 while it is the newest.",
    "is_current": "Whether the version is the newest of its member.",
    "staging_row_id": "Row of the raw order extract.",
    "order_id": "Order number given by the shop.",
    "order_date": "Day on which the order was placed.",
    "rule_name": "Quality rule that the row fails.",
    "failed_value": "Value that broke the rule, as received.",
    "quantity": "Pieces ordered.",
    "unit_price_eur": "Price charged per piece in euros.",
    "line_amount_eur": "Quantity times unit price, rounded to cents.",
    "source_updated_at": "Last change of the order in the shop system.",
    "loaded_at": "Arrival of the row in the warehouse.",
    "raw_order_rows": "Rows received.",
    "clean_order_rows": "Rows that pass every rule.",
    "rejected_row_count": "Rows that fail at least one rule.",
    "total_rule_failures": "Failed rules over all rows.",
    "rejected_row_percent": "Rejected rows in per cent of those received.",
    "sales_date": "Day of the sales.",
    "order_count": "Clean order lines of the day.",
    "total_quantity": "Pieces sold.",
    "gross_sales_eur": "Sum of line amounts in euros.",
    "first_source_updated_at": "Earliest last change among the day's orders.",
    "last_source_updated_at": "Latest last change among the day's orders.",
}


# --------------------------------------------------------------------------- histories

def product_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 product history: every snapshot row is a version."""
    h = scd2_from_snapshots(snapshots, "product_id", "snapshot_month", "product_version_key")
    return h.select("product_version_key", "product_id", "product_name", "category", "base_price_eur",
                    "valid_from", "valid_to", "is_current")


def store_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 store history: every register row is a version."""
    h = scd2_from_snapshots(snapshots, "store_id", "snapshot_month", "store_version_key")
    return h.select("store_version_key", "store_id", "store_name", "city", "region",
                    "valid_from", "valid_to", "is_current")


# --------------------------------------------------------------------------- rule evaluation

def order_base(orders_raw: DataFrame) -> DataFrame:
    """Raw orders with trimmed ids; blank ids count as missing."""
    return (orders_raw
            .withColumn("order_id_clean", blank_to_null("order_id"))
            .withColumn("store_id_clean", blank_to_null("store_id"))
            .withColumn("product_id_clean", blank_to_null("product_id")))


def evaluate_orders(orders_raw: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw orders with their covering versions and the array of failed rules (``failures``).

    ``products`` and ``stores`` are histories as built by :func:`product_history`
    and :func:`store_history`.
    """
    base = order_base(orders_raw)
    dup_ids = (base.where(F.col("order_id_clean").isNotNull())
               .groupBy(F.col("order_id_clean").alias("dup_id")).agg(F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("dup_id", F.lit(True).alias("is_duplicate")))
    base = base.withColumn("__dup_key", spread_null_key(F.col("order_id_clean"), F.col("staging_row_id")))
    base = base.join(dup_ids, base["__dup_key"] == dup_ids["dup_id"], "left").drop("dup_id", "n", "__dup_key")

    p = products.select(F.col("product_id").alias("p_id"), "product_version_key", "product_name", "category",
                        "base_price_eur", F.col("valid_from").alias("p_from"), F.col("valid_to").alias("p_to"))
    s = stores.select(F.col("store_id").alias("s_id"), "store_version_key", "store_name", "city", "region",
                      F.col("valid_from").alias("s_from"), F.col("valid_to").alias("s_to"))
    m = join_as_of(base, p, "product_id_clean", "p_id", "order_date", "p_from", "p_to")
    m = join_as_of(m, s, "store_id_clean", "s_id", "order_date", "s_from", "s_to")

    price = F.col("unit_price_eur")
    tol = F.lit(PRICE_TOLERANCE_EUR).cast("decimal(10,2)")
    rules = [
        Rule("order_id_missing", F.col("order_id_clean").isNull(), F.col("order_id")),
        Rule("order_id_duplicate", F.coalesce(F.col("is_duplicate"), F.lit(False)), F.col("order_id")),
        Rule("store_id_missing", F.col("store_id_clean").isNull(), F.col("store_id")),
        Rule("product_id_missing", F.col("product_id_clean").isNull(), F.col("product_id")),
        Rule("quantity_must_be_positive", F.col("quantity").isNull() | (F.col("quantity") <= 0), F.col("quantity")),
        Rule("store_must_exist_for_order_date",
             F.col("store_id_clean").isNotNull() & F.col("store_version_key").isNull(), F.col("store_id")),
        Rule("product_must_exist_for_order_date",
             F.col("product_id_clean").isNotNull() & F.col("product_version_key").isNull(), F.col("product_id")),
        Rule("unit_price_close_to_snapshot",
             F.col("product_version_key").isNotNull()
             & (price.isNull() | (F.abs(price - F.col("base_price_eur")) > tol)), price),
    ]
    return m.withColumn("failures", failed_rules(rules)).drop("p_id", "p_from", "p_to", "s_id", "s_from", "s_to")


def rule_failures(evaluated: DataFrame) -> DataFrame:
    """One row per raw row and failed rule."""
    return (explode_failures(evaluated, "failures", ["staging_row_id", "order_id", "order_date"])
            .select("staging_row_id", "rule_name", "failed_value", "order_id", "order_date"))


def clean_rows(evaluated: DataFrame) -> DataFrame:
    """Rows that fail no rule, with covering versions and the rounded line amount."""
    amount = money(F.col("quantity") * F.col("unit_price_eur"), 12, 2)
    return (evaluated.where(F.size("failures") == 0)
            .select("staging_row_id", F.col("order_id_clean").alias("order_id"), "order_date",
                    F.col("store_id_clean").alias("store_id"), "store_version_key", "store_name", "city", "region",
                    F.col("product_id_clean").alias("product_id"), "product_version_key", "product_name", "category",
                    "quantity", "unit_price_eur", amount.alias("line_amount_eur"), "source_updated_at", "loaded_at"))


def quality_overview_of(evaluated: DataFrame) -> DataFrame:
    """Exactly one row of run counts, computed in one pass; the percentage is NULL on empty input."""
    n = F.size("failures")
    agg = evaluated.agg(F.count(F.lit(1)).alias("raw_order_rows"),
                        F.count_if(n == 0).alias("clean_order_rows"),
                        F.count_if(n > 0).alias("rejected_row_count"),
                        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_rule_failures"))
    pct = F.round(F.try_divide(F.col("rejected_row_count") * F.lit(100.0).cast("decimal(5,1)"),
                               F.col("raw_order_rows")), 2).cast("decimal(7,2)")
    return agg.withColumn("rejected_row_percent", pct)


def issue_summary_of(evaluated: DataFrame) -> DataFrame:
    """Per rejected row: how many rules failed and their names sorted and joined with ', '."""
    names = F.array_sort(F.array_distinct(F.transform("failures", lambda f: f["rule_name"])))
    return (evaluated.where(F.size("failures") > 0)
            .select("staging_row_id", F.size(names).cast("bigint").alias("failed_rule_count"),
                    F.array_join(names, ", ").alias("failed_rules")))


def failures_per_rule(failures: DataFrame) -> DataFrame:
    """Failed rows per rule (side output of the issue summary)."""
    return failures.groupBy("rule_name").agg(F.count_distinct("staging_row_id").alias("failed_rows"))


def daily_product_sales(clean: DataFrame) -> DataFrame:
    """Daily sales per store and product with the names of the covering versions."""
    return (clean.groupBy(F.col("order_date").alias("sales_date"), "store_id", "store_name", "region",
                          "product_id", "product_name", "category")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("line_amount_eur").cast("decimal(14,2)").alias("gross_sales_eur"),
                 F.min("source_updated_at").alias("first_source_updated_at"),
                 F.max("source_updated_at").alias("last_source_updated_at")))


# --------------------------------------------------------------------------- loaders used by the jobs

def _inputs(spark: SparkSession, root: str):
    return (tables.read(spark, root, "orders_raw"), tables.read(spark, root, "product_snapshots"),
            tables.read(spark, root, "store_snapshots"))


def _histories(spark: SparkSession, root: str, run_dir: str | None):
    orders, psnap, ssnap = _inputs(spark, root)
    run_dir = run_dir or new_run_dir(spark, "orders-quality")
    products, stores = write_tables([(described(product_history(psnap), "product_history"), f"{run_dir}/product_history"),
                                     (described(store_history(ssnap), "store_history"), f"{run_dir}/store_history")])
    return orders, products, stores, run_dir


def evaluated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Evaluated orders as one lazy plan (histories computed inline, nothing written)."""
    orders, psnap, ssnap = _inputs(spark, root)
    return evaluate_orders(orders, product_history(psnap), store_history(ssnap))


def clean_orders_of(spark: SparkSession, root: str) -> DataFrame:
    return clean_rows(evaluated_orders(spark, root))


def described(df: DataFrame, table: str) -> DataFrame:
    """Attach the descriptions of a table and its columns as field metadata, which Parquet and the catalog keep."""
    for c in df.columns:
        df = df.withMetadata(c, {"comment": COLUMN_COMMENTS[c], "table_comment": TABLE_COMMENTS[table]})
    return df


# --------------------------------------------------------------------------- registered jobs

def orders_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole batch quality run; returns the daily product sales mart built from clean rows.

    Writes product and store history, the rule failures, the clean rows, the
    overview and the mart (each with table and column descriptions) into a run
    folder below the shared folder.
    """
    orders, products, stores, run_dir = _histories(spark, root, None)
    evaluated = write_table(evaluate_orders(orders, products, stores), f"{run_dir}/evaluated_orders")
    _, _, mart = write_tables([
        (described(rule_failures(evaluated), "order_rule_failures"), f"{run_dir}/order_rule_failures"),
        (described(quality_overview_of(evaluated), "quality_overview"), f"{run_dir}/quality_overview"),
        (described(daily_product_sales(clean_rows(evaluated)), "daily_product_sales"),
         f"{run_dir}/daily_product_sales"),
    ])
    write_table(described(clean_rows(evaluated), "clean_orders"), f"{run_dir}/clean_orders")
    return mart


def product_history_job(spark: SparkSession, root: str) -> DataFrame:
    return product_history(tables.read(spark, root, "product_snapshots"))


def store_history_job(spark: SparkSession, root: str) -> DataFrame:
    return store_history(tables.read(spark, root, "store_snapshots"))


def order_rule_failures(spark: SparkSession, root: str) -> DataFrame:
    return rule_failures(evaluated_orders(spark, root))


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows; the rejected rows with their reasons are written beside them."""
    orders, products, stores, run_dir = _histories(spark, root, None)
    evaluated = write_table(evaluate_orders(orders, products, stores), f"{run_dir}/evaluated_orders")
    write_table(evaluated.where(F.size("failures") > 0)
                .select("staging_row_id", "order_id", "order_date", "store_id", "product_id", "quantity",
                        "unit_price_eur", F.transform("failures", lambda f: f["rule_name"]).alias("reasons")),
                f"{run_dir}/rejected_orders")
    return clean_rows(evaluated)


def quality_overview(spark: SparkSession, root: str) -> DataFrame:
    return quality_overview_of(evaluated_orders(spark, root))


def rule_issue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per rejected row the sorted list of failed rules; per-rule counts are written beside it."""
    orders, products, stores, run_dir = _histories(spark, root, None)
    evaluated = write_table(evaluate_orders(orders, products, stores), f"{run_dir}/evaluated_orders")
    write_table(failures_per_rule(rule_failures(evaluated)), f"{run_dir}/failures_per_rule")
    return issue_summary_of(evaluated)


def history_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Versions that overlap the next version of the same member; empty is a pass."""
    p = overlapping_versions(product_history_job(spark, root), "product_id").select(
        F.lit("product").alias("dimension"), F.col("product_id").alias("member_id"), "valid_from", "valid_to",
        "next_valid_from")
    s = overlapping_versions(store_history_job(spark, root), "store_id").select(
        F.lit("store").alias("dimension"), F.col("store_id").alias("member_id"), "valid_from", "valid_to",
        "next_valid_from")
    return p.unionByName(s)


def monthly_sales_of(clean: DataFrame) -> DataFrame:
    """Monthly figures overall, by category and by region in one aggregation.

    Each clean row is expanded into its three grains before the shuffle, so the
    three marts cost one exchange rather than three scans and three exchanges.
    """
    grains = F.array(
        F.struct(F.lit("total").alias("grain"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("category").alias("grain"), F.col("category").alias("group_value")),
        F.struct(F.lit("region").alias("grain"), F.col("region").alias("group_value")),
    )
    g = (clean.select(F.trunc("order_date", "month").alias("month"), "quantity", "line_amount_eur",
                      F.explode(grains).alias("g"))
         .groupBy(F.col("g.grain").alias("grain"), "month", F.col("g.group_value").alias("group_value"))
         .agg(F.count(F.lit(1)).alias("transactions"),
              F.sum("quantity").cast("bigint").alias("total_quantity"),
              F.sum("line_amount_eur").cast("decimal(18,2)").alias("revenue")))
    return g.withColumn("avg_sale", money(F.try_divide(F.col("revenue"), F.col("transactions")), 18, 2))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_of(clean_orders_of(spark, root))


def mart_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly total mart as ordered JSON lines (nulls written out) and read it back.

    The mart has one row per month, so a single ordered file is bounded by the
    calendar, not by the data volume.
    """
    mart = (monthly_sales_of(clean_orders_of(spark, root)).where(F.col("grain") == "total")
            .select("month", "transactions", "total_quantity", "revenue", "avg_sale"))
    from quarry.sources.files import export_json
    path = f"{new_run_dir(spark, 'mart-export')}/monthly_sales_json"
    export_json(mart.coalesce(1), path, ["month"])
    return read_numbered(spark, path, mart.schema)


def read_numbered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of a small ordered JSON-lines export with their line numbers, as they stand in the file."""
    lines = spark.read.schema(schema).json(path).coalesce(1)
    return lines.select((F.monotonically_increasing_id() + 1).cast("int").alias("position"), *schema.names)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    g = clean_orders_of(spark, root).groupBy("category").agg(
        F.sum("line_amount_eur").cast("decimal(18,2)").alias("revenue"))
    return share_of_total(g, "revenue", "share_pct", 1)


def sales_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales by ISO weekday and UTC time-of-day band with each group's share of revenue."""
    from quarry.functions import utc_hour
    c = clean_orders_of(spark, root)
    g = (c.groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday"),
                   hour_band(utc_hour("source_updated_at")).alias("hour_band"))
         .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("total_quantity"),
              F.sum("line_amount_eur").cast("decimal(18,2)").alias("revenue")))
    return share_of_total(g, "revenue", "revenue_share_pct", 1)


def products_with_zero_sales(spark: SparkSession, root: str) -> DataFrame:
    members = tables.read(spark, root, "product_snapshots").select("product_id").distinct()
    facts = clean_orders_of(spark, root)
    return aggregate_with_zeros(members, facts, "product_id", {
        "orders": F.count(F.lit(1)),
        "total_quantity": F.sum("quantity").cast("bigint"),
        "revenue": F.sum("line_amount_eur").cast("decimal(18,2)"),
    })


def store_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    g = clean_orders_of(spark, root).groupBy("region", "store_id").agg(
        F.sum("line_amount_eur").cast("decimal(18,2)").alias("revenue"))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return g.select("region", "store_id", "revenue", F.rank().over(w).cast("int").alias("revenue_rank"),
                    F.dense_rank().over(w).cast("int").alias("dense_rank"))


def regional_running_total(spark: SparkSession, root: str) -> DataFrame:
    g = clean_orders_of(spark, root).groupBy("region", "order_date").agg(
        F.sum("line_amount_eur").cast("decimal(18,2)").alias("daily_revenue"))
    w = Window.partitionBy("region").orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("running_revenue", F.sum("daily_revenue").over(w).cast("decimal(22,2)"))


def order_id_unique_check(spark: SparkSession, root: str) -> DataFrame:
    o = tables.read(spark, root, "orders_raw").withColumn("oid", blank_to_null("order_id")).where(
        F.col("oid").isNotNull())
    return (o.groupBy(F.col("oid").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("loaded_at").alias("distinct_loads"))
            .where("occurrences > 1"))


def order_last_known_price(spark: SparkSession, root: str) -> DataFrame:
    """Catalog price of the newest snapshot on or before each order's date.

    The newest snapshot on or before a date is exactly the history version that
    covers it, so this is an as-of join against the product history.
    """
    o = tables.read(spark, root, "orders_raw").withColumn("pid", F.trim("product_id"))
    h = product_history_job(spark, root).select(F.col("product_id").alias("h_id"), "valid_from", "valid_to",
                                                  "base_price_eur")
    j = join_as_of(o, h, "pid", "h_id", "order_date")
    return j.select("staging_row_id", F.col("pid").alias("product_id"), "order_date", "unit_price_eur",
                    F.col("valid_from").alias("snapshot_month"), "base_price_eur",
                    (F.col("unit_price_eur") - F.col("base_price_eur")).cast("decimal(11,2)").alias("price_gap"))


def _norm_key(c: str) -> Column:
    return F.nullif(F.lower(F.trim(F.col(c))), F.lit(""))


def store_dimension_coverage(spark: SparkSession, root: str) -> DataFrame:
    return key_coverage(tables.read(spark, root, "orders_raw"), tables.read(spark, root, "store_snapshots"),
                        _norm_key("store_id"), _norm_key("store_id"), "store_key",
                        ("orders_only", "register_only"), ("order_rows", "register_rows"))


def product_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    return key_coverage(tables.read(spark, root, "orders_raw"), tables.read(spark, root, "product_snapshots"),
                        _norm_key("product_id"), _norm_key("product_id"), "product_key",
                        ("orders_only", "catalog_only"), ("order_rows", "catalog_rows"))


def product_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog members with dense surrogate keys in product-id order."""
    from quarry.operators.relational import dense_keys
    snaps = tables.read(spark, root, "product_snapshots").select("product_id", "snapshot_month", "product_name",
                                                                 "category")
    latest = first_per_key(snaps, ["product_id"], ["snapshot_month"], descending=True)
    members = latest.select("product_id", F.trim("product_name").alias("product_name"), "category")
    keyed = dense_keys(members, ["product_id"], "product_key")
    return keyed.select("product_key", "product_id", "product_name", "category")


def date_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    from quarry.operators.modeling import date_dimension
    bounds = tables.read(spark, root, "orders_raw").agg(F.min("order_date").alias("start"),
                                                       F.max("order_date").alias("end"))
    return date_dimension(spark, "start", "end", bounds)


def store_changes_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Store versions that open only when name, city or region changes."""
    from quarry.operators.modeling import scd2_on_change
    s = tables.read(spark, root, "store_snapshots").dropDuplicates(["store_id", "snapshot_month"])
    v = scd2_on_change(s, "store_id", "snapshot_month", ["store_name", "city", "region"])
    return v.select("store_id", "version_no", "store_name", "city", "region", "valid_from", "valid_to",
                    (F.col("valid_to") == F.lit("9999-12-31").cast("date")).alias("is_current"))


def snapshot_schema_evolve_of(df: DataFrame) -> DataFrame:
    """Add ``is_active`` (true) and ``store_label`` when absent; a second run changes nothing."""
    out = df
    if "is_active" not in out.columns:
        out = out.withColumn("is_active", F.lit(True))
    if "store_label" not in out.columns:
        out = out.withColumn("store_label", F.concat(F.col("store_id"), F.lit(" "), F.col("store_name")))
    return out


def snapshot_schema_evolve(spark: SparkSession, root: str) -> DataFrame:
    s = tables.read(spark, root, "store_snapshots")
    return snapshot_schema_evolve_of(snapshot_schema_evolve_of(s)).select(
        "snapshot_month", "store_id", "store_name", "city", "region", "loaded_at", "is_active", "store_label")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    from quarry.operators.quality import profile
    return profile(tables.read(spark, root, "orders_raw"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    from quarry.operators.quality import row_counts
    return row_counts({name: tables.read(spark, root, name) for name in tables.RAW_TABLES}, 1)


# --------------------------------------------------------------------------- the same results as DuckDB SQL (checked by tests)

HISTORY_SQL = """
WITH p AS (
  SELECT DISTINCT ON (product_id, snapshot_month) * FROM product_snapshots ORDER BY product_id, snapshot_month
)
SELECT product_id || ':' || strftime(snapshot_month, '%Y-%m-%d') AS product_version_key, product_id, product_name,
       category, base_price_eur, snapshot_month AS valid_from,
       COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                DATE '9999-12-31') AS valid_to,
       LEAD(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month) IS NULL AS is_current
FROM p
"""

EVALUATED_SQL_CTE = """
WITH b AS (
  SELECT *, NULLIF(TRIM(order_id), '') AS oid, NULLIF(TRIM(store_id), '') AS sid, NULLIF(TRIM(product_id), '') AS pid
  FROM orders_raw
), ph AS (
  SELECT product_id, product_id || ':' || strftime(snapshot_month, '%Y-%m-%d') AS product_version_key, product_name,
         category, base_price_eur, snapshot_month AS valid_from,
         COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                  DATE '9999-12-31') AS valid_to
  FROM (SELECT DISTINCT ON (product_id, snapshot_month) * FROM product_snapshots)
), sh AS (
  SELECT store_id, store_id || ':' || strftime(snapshot_month, '%Y-%m-%d') AS store_version_key, store_name, city,
         region, snapshot_month AS valid_from,
         COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                  DATE '9999-12-31') AS valid_to
  FROM (SELECT DISTINCT ON (store_id, snapshot_month) * FROM store_snapshots)
), dup AS (
  SELECT oid FROM b WHERE oid IS NOT NULL GROUP BY oid HAVING COUNT(*) > 1
), m AS (
  SELECT b.*, ph.product_version_key, ph.product_name, ph.category, ph.base_price_eur,
         sh.store_version_key, sh.store_name, sh.city, sh.region, dup.oid IS NOT NULL AS is_dup
  FROM b
  LEFT JOIN ph ON b.pid = ph.product_id AND b.order_date BETWEEN ph.valid_from AND ph.valid_to
  LEFT JOIN sh ON b.sid = sh.store_id AND b.order_date BETWEEN sh.valid_from AND sh.valid_to
  LEFT JOIN dup ON b.oid = dup.oid
), f AS (
  SELECT staging_row_id, 'order_id_missing' AS rule_name, COALESCE(order_id, '<NULL>') AS failed_value, order_id, order_date FROM m WHERE oid IS NULL
  UNION ALL SELECT staging_row_id, 'order_id_duplicate', order_id, order_id, order_date FROM m WHERE is_dup
  UNION ALL SELECT staging_row_id, 'store_id_missing', COALESCE(store_id, '<NULL>'), order_id, order_date FROM m WHERE sid IS NULL
  UNION ALL SELECT staging_row_id, 'product_id_missing', COALESCE(product_id, '<NULL>'), order_id, order_date FROM m WHERE pid IS NULL
  UNION ALL SELECT staging_row_id, 'quantity_must_be_positive', COALESCE(CAST(quantity AS VARCHAR), '<NULL>'), order_id, order_date FROM m WHERE quantity IS NULL OR quantity <= 0
  UNION ALL SELECT staging_row_id, 'store_must_exist_for_order_date', store_id, order_id, order_date FROM m WHERE sid IS NOT NULL AND store_version_key IS NULL
  UNION ALL SELECT staging_row_id, 'product_must_exist_for_order_date', product_id, order_id, order_date FROM m WHERE pid IS NOT NULL AND product_version_key IS NULL
  UNION ALL SELECT staging_row_id, 'unit_price_close_to_snapshot', COALESCE(CAST(unit_price_eur AS VARCHAR), '<NULL>'), order_id, order_date FROM m
     WHERE product_version_key IS NOT NULL AND (unit_price_eur IS NULL OR ABS(unit_price_eur - base_price_eur) > 2.00)
), c AS (
  SELECT staging_row_id, oid AS order_id, order_date, sid AS store_id, store_version_key, store_name, city, region,
         pid AS product_id, product_version_key, product_name, category, quantity, unit_price_eur,
         CAST(ROUND(quantity * unit_price_eur, 2) AS DECIMAL(12,2)) AS line_amount_eur, source_updated_at, loaded_at
  FROM m WHERE staging_row_id NOT IN (SELECT staging_row_id FROM f)
)
"""

ORDER_RULE_FAILURES_SQL = EVALUATED_SQL_CTE + "SELECT * FROM f"

CLEAN_ORDERS_SQL = EVALUATED_SQL_CTE + "SELECT * FROM c"

DAILY_PRODUCT_SALES_SQL = EVALUATED_SQL_CTE + """
SELECT order_date AS sales_date, store_id, store_name, region, product_id, product_name, category,
       COUNT(*) AS order_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(line_amount_eur) AS DECIMAL(14,2)) AS gross_sales_eur,
       MIN(source_updated_at) AS first_source_updated_at, MAX(source_updated_at) AS last_source_updated_at
FROM c GROUP BY ALL
"""

QUALITY_OVERVIEW_SQL = EVALUATED_SQL_CTE + """
SELECT (SELECT COUNT(*) FROM orders_raw) AS raw_order_rows, (SELECT COUNT(*) FROM c) AS clean_order_rows,
       (SELECT COUNT(DISTINCT staging_row_id) FROM f) AS rejected_row_count, (SELECT COUNT(*) FROM f) AS total_rule_failures,
       CAST(ROUND(100.0 * (SELECT COUNT(DISTINCT staging_row_id) FROM f) / NULLIF((SELECT COUNT(*) FROM orders_raw), 0), 2) AS DECIMAL(7,2))
         AS rejected_row_percent
"""

RULE_ISSUE_SUMMARY_SQL = EVALUATED_SQL_CTE + """
SELECT staging_row_id, COUNT(DISTINCT rule_name) AS failed_rule_count,
       string_agg(DISTINCT rule_name, ', ' ORDER BY rule_name) AS failed_rules
FROM f GROUP BY staging_row_id
"""

MONTHLY_SALES_SQL = EVALUATED_SQL_CTE + """
, g AS (
  SELECT 'total' AS grain, date_trunc('month', order_date)::DATE AS month, NULL::VARCHAR AS group_value, quantity, line_amount_eur FROM c
  UNION ALL SELECT 'category', date_trunc('month', order_date)::DATE, category, quantity, line_amount_eur FROM c
  UNION ALL SELECT 'region', date_trunc('month', order_date)::DATE, region, quantity, line_amount_eur FROM c
)
SELECT grain, month, group_value, COUNT(*) AS transactions, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue,
       CAST(((2 * CAST(SUM(line_amount_eur) * 100 AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(18,2)) AS avg_sale
FROM g GROUP BY ALL
"""

CATEGORY_REVENUE_SHARE_SQL = EVALUATED_SQL_CTE + """
SELECT category, CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(100 * SUM(line_amount_eur) / SUM(SUM(line_amount_eur)) OVER (), 1) AS DECIMAL(5,1)) AS share_pct
FROM c GROUP BY category
"""

STORE_REVENUE_RANK_SQL = EVALUATED_SQL_CTE + """
SELECT region, store_id, CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue,
       CAST(RANK() OVER (PARTITION BY region ORDER BY SUM(line_amount_eur) DESC) AS INTEGER) AS revenue_rank,
       CAST(DENSE_RANK() OVER (PARTITION BY region ORDER BY SUM(line_amount_eur) DESC) AS INTEGER) AS dense_rank
FROM c GROUP BY region, store_id
"""

ORDER_ID_UNIQUE_CHECK_SQL = """
SELECT TRIM(order_id) AS order_id, COUNT(*) AS occurrences, COUNT(DISTINCT loaded_at) AS distinct_loads
FROM orders_raw WHERE NULLIF(TRIM(order_id), '') IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

ORDER_LAST_KNOWN_PRICE_SQL = """
SELECT o.staging_row_id, TRIM(o.product_id) AS product_id, o.order_date, o.unit_price_eur, s.snapshot_month, s.base_price_eur,
       CAST(o.unit_price_eur - s.base_price_eur AS DECIMAL(11,2)) AS price_gap
FROM orders_raw o LEFT JOIN LATERAL (
  SELECT snapshot_month, base_price_eur FROM product_snapshots p
  WHERE p.product_id = TRIM(o.product_id) AND p.snapshot_month <= o.order_date ORDER BY snapshot_month DESC LIMIT 1) s ON TRUE
"""

STORE_DIMENSION_COVERAGE_SQL = """
WITH o AS (SELECT LOWER(TRIM(store_id)) AS k, COUNT(*) AS n FROM orders_raw WHERE NULLIF(TRIM(store_id), '') IS NOT NULL GROUP BY 1),
r AS (SELECT LOWER(TRIM(store_id)) AS k, COUNT(*) AS n FROM store_snapshots WHERE NULLIF(TRIM(store_id), '') IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.k, r.k) AS store_key,
       CASE WHEN o.k IS NOT NULL AND r.k IS NOT NULL THEN 'both' WHEN o.k IS NOT NULL THEN 'orders_only' ELSE 'register_only' END AS side,
       COALESCE(o.n, 0) AS order_rows, COALESCE(r.n, 0) AS register_rows
FROM o FULL JOIN r ON o.k = r.k
"""

PRODUCT_DIMENSION_KEYS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY product_id COLLATE "C") AS product_key, product_id, TRIM(product_name) AS product_name, category
FROM (SELECT DISTINCT ON (product_id) * FROM product_snapshots ORDER BY product_id, snapshot_month DESC)
"""

DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, day(d) AS day, dayofyear(d) AS day_of_year, weekofyear(d) AS iso_week, isodow(d) AS iso_weekday,
       strftime(d, '%A') AS day_name, strftime(d, '%B') AS month_name, isodow(d) >= 6 AS is_weekend, isodow(d) < 6 AS is_workday
FROM range((SELECT MIN(order_date) FROM orders_raw), (SELECT MAX(order_date) FROM orders_raw) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""

STORE_CHANGES_SCD2_SQL = """
WITH s AS (SELECT DISTINCT ON (store_id, snapshot_month) * FROM store_snapshots),
c AS (SELECT *, LAG(store_name) OVER w AS pn, LAG(city) OVER w AS pc, LAG(region) OVER w AS pr,
             ROW_NUMBER() OVER w AS rn FROM s WINDOW w AS (PARTITION BY store_id ORDER BY snapshot_month)),
k AS (SELECT * FROM c WHERE rn = 1 OR store_name IS DISTINCT FROM pn OR city IS DISTINCT FROM pc OR region IS DISTINCT FROM pr)
SELECT store_id, CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY snapshot_month) AS INTEGER) AS version_no, store_name,
       city, region, snapshot_month AS valid_from,
       COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                DATE '9999-12-31') AS valid_to,
       LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month) IS NULL AS is_current
FROM k
"""

PRODUCTS_WITH_ZERO_SALES_SQL = EVALUATED_SQL_CTE + """
SELECT m.product_id, COUNT(c.staging_row_id) AS orders, CAST(COALESCE(SUM(c.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(c.line_amount_eur), 0) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT product_id FROM product_snapshots) m LEFT JOIN c ON c.product_id = m.product_id GROUP BY m.product_id
"""

REGIONAL_RUNNING_TOTAL_SQL = EVALUATED_SQL_CTE + """
SELECT region, order_date, CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS daily_revenue,
       CAST(SUM(SUM(line_amount_eur)) OVER (PARTITION BY region ORDER BY order_date) AS DECIMAL(22,2)) AS running_revenue
FROM c GROUP BY region, order_date
"""

SALES_BREAKDOWN_SQL = EVALUATED_SQL_CTE + """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday,
       CASE WHEN hour(timezone('UTC', source_updated_at)) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(timezone('UTC', source_updated_at)) BETWEEN 12 AND 13 THEN 'noon'
            WHEN hour(timezone('UTC', source_updated_at)) BETWEEN 14 AND 17 THEN 'afternoon'
            WHEN hour(timezone('UTC', source_updated_at)) BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS hour_band,
       COUNT(*) AS transactions, CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(100 * SUM(line_amount_eur) / SUM(SUM(line_amount_eur)) OVER (), 1) AS DECIMAL(5,1)) AS revenue_share_pct
FROM c GROUP BY 1, 2
"""

STORE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (store_id, snapshot_month) * FROM store_snapshots ORDER BY store_id, snapshot_month)
SELECT store_id || ':' || strftime(snapshot_month, '%Y-%m-%d') AS store_version_key, store_id, store_name, city, region,
       snapshot_month AS valid_from,
       COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                DATE '9999-12-31') AS valid_to,
       LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month) IS NULL AS is_current
FROM s
"""

PRODUCT_KEY_COVERAGE_SQL = """
WITH o AS (SELECT LOWER(TRIM(product_id)) AS k, COUNT(*) AS n FROM orders_raw WHERE NULLIF(TRIM(product_id), '') IS NOT NULL GROUP BY 1),
c AS (SELECT LOWER(TRIM(product_id)) AS k, COUNT(*) AS n FROM product_snapshots WHERE NULLIF(TRIM(product_id), '') IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.k, c.k) AS product_key,
       CASE WHEN o.k IS NOT NULL AND c.k IS NOT NULL THEN 'both' WHEN o.k IS NOT NULL THEN 'orders_only' ELSE 'catalog_only' END AS side,
       COALESCE(o.n, 0) AS order_rows, COALESCE(c.n, 0) AS catalog_rows
FROM o FULL JOIN c ON o.k = c.k
"""

SNAPSHOT_SCHEMA_EVOLVE_SQL = """
SELECT snapshot_month, store_id, store_name, city, region, loaded_at, TRUE AS is_active, store_id || ' ' || store_name AS store_label
FROM store_snapshots
"""

MART_JSON_EXPORT_SQL = EVALUATED_SQL_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month) AS INTEGER) AS position, * FROM (
  SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*) AS transactions, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
         CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue,
         CAST(((2 * CAST(SUM(line_amount_eur) * 100 AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(18,2)) AS avg_sale
  FROM c GROUP BY 1)
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, CAST(1 AS BIGINT) AS min_rows, "
    f"CASE WHEN COUNT(*) >= 1 THEN 'pass' ELSE 'fail' END AS status FROM {t}"
    for t in tables.RAW_TABLES)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, {fmt.format(f'MIN({c})')} AS min_value, {fmt.format(f'MAX({c})')} AS max_value "
    f"FROM orders_raw"
    for c, fmt in [
        ("staging_row_id", "CAST({} AS VARCHAR)"), ("order_id", "{}"), ("order_date", "strftime({}, '%Y-%m-%d')"),
        ("store_id", "{}"), ("product_id", "{}"), ("quantity", "CAST({} AS VARCHAR)"),
        ("unit_price_eur", "CAST({} AS VARCHAR)"),
        ("source_updated_at", "strftime(timezone('UTC', {}), '%Y-%m-%dT%H:%M:%S.%fZ')"),
        ("loaded_at", "strftime(timezone('UTC', {}), '%Y-%m-%dT%H:%M:%S.%fZ')"),
    ])

HISTORY_OVERLAP_CHECK_SQL = """
WITH p AS (SELECT 'product' AS dimension, product_id AS member_id, snapshot_month AS valid_from,
                  COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                           DATE '9999-12-31') AS valid_to,
                  LEAD(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month) AS next_valid_from
           FROM (SELECT DISTINCT product_id, snapshot_month FROM product_snapshots)),
s AS (SELECT 'store', store_id, snapshot_month,
             COALESCE(CAST(LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month) - INTERVAL 1 DAY AS DATE),
                      DATE '9999-12-31'),
             LEAD(snapshot_month) OVER (PARTITION BY store_id ORDER BY snapshot_month)
      FROM (SELECT DISTINCT store_id, snapshot_month FROM store_snapshots))
SELECT * FROM (SELECT * FROM p UNION ALL SELECT * FROM s) WHERE valid_to >= next_valid_from
"""


def monthly_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transactions, quantity and revenue per region and store from clean orders."""
    c = clean_orders_of(spark, root)
    g = c.groupBy(F.trunc("order_date", "month").alias("month"), "region", "store_id", "store_name").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_amount_eur").cast("decimal(18,2)").alias("revenue"))
    return g


MONTHLY_SALES_BY_STORE_SQL = EVALUATED_SQL_CTE + """
SELECT date_trunc('month', order_date)::DATE AS month, region, store_id, store_name, COUNT(*) AS transactions,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue
FROM c GROUP BY ALL
"""


def daily_store_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily clean sales per store and product category (the category of each row's covering version)."""
    c = clean_orders_of(spark, root)
    return c.groupBy(F.col("order_date").alias("sales_date"), "store_id", "store_name", "region", "category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_amount_eur").cast("decimal(18,2)").alias("revenue"))


DAILY_STORE_CATEGORY_SALES_SQL = EVALUATED_SQL_CTE + """
SELECT order_date AS sales_date, store_id, store_name, region, category, COUNT(*) AS transactions,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(line_amount_eur) AS DECIMAL(18,2)) AS revenue
FROM c GROUP BY ALL
"""
