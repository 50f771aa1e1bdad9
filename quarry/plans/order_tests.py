"""The test suite of the order warehouse, from raw tables to the daily sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators.modeling import overlapping_versions
from quarry.plans import retail
from quarry.session import new_run_dir, write_table, write_tables

def column_tests(df: DataFrame, table: str, not_null: Sequence[str], unique: Sequence[str] = ()) -> DataFrame:
    """Rows with NULL per column of ``not_null``, and values of ``unique`` that several rows have.

    One scan and at most one shuffle answer all tests of the table: NULLs are counted per key first.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    tests = [F.struct(F.lit(f"{table}.{c}.not_null").alias("test_name"), F.coalesce(f"null_{c}", F.lit(0)).cast("bigint").alias("failed_rows"))
             for c in not_null]
    if not unique:
        return df.agg(*nulls).select(F.inline(F.array(*tests)))
    known = F.lit(True)
    for c in unique:
        known = known & F.col(c).isNotNull()
    per_key = df.groupBy(*[F.col(c) for c in unique]).agg(F.count(F.lit(1)).alias("rows_of_key"), *nulls)
    repeated = F.count_if(known & (F.col("rows_of_key") > 1)).alias("repeated")
    tests.append(F.struct(F.lit(".".join([table, *unique, "unique"])).alias("test_name"), F.col("repeated").alias("failed_rows")))
    return per_key.agg(repeated, *[F.sum(f"null_{c}").alias(f"null_{c}") for c in not_null]).select(F.inline(F.array(*tests)))


def clean_order_links(clean: DataFrame, products: DataFrame, stores: DataFrame, failures: DataFrame) -> DataFrame:
    """Clean orders whose version keys no history has, and those that also failed a rule."""
    def marks(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.lit(True).alias(f"has_{key}")).distinct()

    joined = clean.select("staging_row_id", "store_version_key", "product_version_key")
    for side, key in ((stores, "store_version_key"), (products, "product_version_key"), (failures, "staging_row_id")):
        joined = joined.join(marks(side, key), key, "left")
    unknown = [F.count_if(F.col(key).isNotNull() & F.col(f"has_{key}").isNull()).alias(key) for key in ("store_version_key", "product_version_key")]
    names = {"store_version_key": "store_version_key.known", "product_version_key": "product_version_key.known", "failed": "no_failures"}
    return joined.agg(*unknown, F.count("has_staging_row_id").alias("failed")).select(F.inline(F.array(*[
        F.struct(F.lit(f"clean_orders.{name}").alias("test_name"), F.col(c).alias("failed_rows")) for c, name in names.items()])))


def overlaps(history: DataFrame, table: str, key: str) -> DataFrame:
    return overlapping_versions(history, key).agg(F.count(F.lit(1)).alias("failed_rows")).select(
        F.lit(f"{table}.no_overlap").alias("test_name"), "failed_rows")


def order_tests(built: dict[str, DataFrame]) -> DataFrame:
    """Every test with its failed rows and status; ``built`` holds the raw tables, both histories and all results by name."""
    clean, products, stores = (built[n] for n in ("clean_orders", "product_history", "store_history"))
    results = [
        column_tests(built["product_snapshots"], "product_snapshots", ["snapshot_month", "product_id", "product_name", "category", "base_price_eur"],
                     ["snapshot_month", "product_id"]),
        column_tests(built["store_snapshots"], "store_snapshots", ["snapshot_month", "store_id", "store_name", "city", "region"],
                     ["snapshot_month", "store_id"]),
        column_tests(built["orders_raw"], "orders_raw", ["staging_row_id", "order_date", "source_updated_at"],
                     ["staging_row_id"]),
        column_tests(built["order_rule_failures"], "order_rule_failures", ["rule_name"]),
        column_tests(clean, "clean_orders", ["order_id", "store_version_key", "product_version_key", "line_amount_eur"], ["staging_row_id"]),
        column_tests(built["orders_quality_run"], "orders_quality_run", ["sales_date", "store_id", "product_id", "gross_sales_eur"],
                     ["sales_date", "store_id", "product_id"]),
        overlaps(products, "product_history", "product_id"), overlaps(stores, "store_history", "store_id"),
        clean_order_links(clean, products, stores, built["order_rule_failures"]),
    ]
    out = results[0]
    for result in results[1:]:
        out = out.unionByName(result)
    return out.withColumn("status", F.when(F.col("failed_rows") == 0, "pass").otherwise("fail"))


def order_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build the order warehouse from its raw tables, store each step, and test all of them."""
    orders, product_snaps, store_snaps = (tables.read(spark, root, n) for n in ("orders_raw", "product_snapshots", "store_snapshots"))
    run_dir = new_run_dir(spark, "order-tests")
    products, stores = write_tables([(retail.product_history(product_snaps), f"{run_dir}/product_history"),
                                     (retail.store_history(store_snaps), f"{run_dir}/store_history")])
    evaluated = write_table(retail.evaluate_orders(orders, products, stores), f"{run_dir}/evaluated_orders")
    failures, clean = write_tables([(retail.rule_failures(evaluated), f"{run_dir}/order_rule_failures"),
                                    (retail.clean_rows(evaluated), f"{run_dir}/clean_orders")])
    daily = write_table(retail.daily_product_sales(clean), f"{run_dir}/daily_product_sales")
    return order_tests({"orders_raw": orders, "product_snapshots": product_snaps, "store_snapshots": store_snaps,
                        "product_history": products, "store_history": stores, "order_rule_failures": failures,
                        "clean_orders": clean, "orders_quality_run": daily})
