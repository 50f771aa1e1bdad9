"""Dimensional modelling jobs: star and snowflake schemas, normalizing a flat sales
extract, rebuilding a star from normalized order tables, and ranked country figures.

These take DataFrames (the callers bind them to concrete tables). Surrogate
keys come from range partitions plus per-partition offsets, never from a
global single-task ``row_number``; dimensions are broadcast only when the
planner's size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (or
adaptive execution measures them under it at runtime), and the fact-to-header
join, the one big-to-big join, stays a shuffle join on the order key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions.numeric import money
from quarry.operators.relational import dense_keys, first_per_key
from quarry.session import new_run_dir, write_table



def build_dimension(df: DataFrame, natural_key: Sequence[str], attrs: Sequence[str], key_name: str) -> DataFrame:
    """Distinct members with surrogate keys 1..n in natural-key order (composite keys allowed).

    When a member appears with several sets of attributes, the row with the smallest
    ones wins whole, so each natural key gets exactly one key. A row with a NULL natural
    key is not a member.
    """
    nk = list(natural_key)
    present = F.lit(True)
    for k in nk:
        present = present & F.col(k).isNotNull()
    df = df.where(present)
    members = first_per_key(df.select(*nk, *attrs), nk, attrs) if attrs else df.select(*nk).distinct()
    return dense_keys(members, nk, key_name).select(key_name, *nk, *attrs)


def build_fact(facts: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Swap natural keys for surrogate keys; rows without a matching member drop out (inner joins).

    ``dims`` holds (dimension, natural key columns, surrogate key column).
    """
    out = facts
    for dim, nk, key in dims:
        lookup = dim.select(key, *nk)
        out = out.join(lookup, list(nk), "inner").drop(*nk)
    return out


def line_revenue(price: str, discount: str) -> Column:
    """price * (1 - discount) in decimals, rounded half away from zero to cents."""
    p = F.col(price).cast("decimal(18,2)")
    d = F.col(discount).cast("decimal(6,4)")
    return F.round(p * (F.lit(1).cast("decimal(6,4)") - d), 2).cast("decimal(18,2)")


def category_totals(lines: DataFrame, products: DataFrame, product_key: str, category: str) -> DataFrame:
    """Revenue by category through the star (lines joined to products) and the snowflake.

    The snowflake splits the category into its own keyed table (keys 1..n in
    ascending category, a missing category being a member too) and reaches it
    from the product; both routes must give the same totals.
    """
    rev = lines.select(product_key, F.col("__revenue"))
    prod = products.select(product_key, category)
    star = rev.join(prod, product_key).groupBy(category).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("__revenue").cast("decimal(24,2)").alias("revenue_star"))
    cats = dense_keys(products.select(F.col(category).alias("__cat")).distinct(), ["__cat"], "category_key")
    snow_prod = (products.select(product_key, category)
                 .join(cats, F.col(category).eqNullSafe(F.col("__cat"))).select(product_key, "category_key"))
    snow = (rev.join(snow_prod, product_key).groupBy("category_key")
            .agg(F.sum("__revenue").cast("decimal(24,2)").alias("revenue_snowflake"))
            .join(cats, "category_key").drop("category_key"))
    return star.join(snow, F.col(category).eqNullSafe(F.col("__cat")), "full").select(
        F.coalesce(F.col(category), F.col("__cat")).alias(category), "lines", "revenue_star", "revenue_snowflake")


def density_ranking(countries: DataFrame, top: int = 20) -> DataFrame:
    """Population over truncated area (half-even, two places; 0 for zero area), top ``top`` with positions."""
    area = F.floor(F.col("area_km2")).cast("decimal(20,0)")
    density = F.when(area == 0, F.lit(0).cast("decimal(14,2)")).otherwise(
        F.bround(F.col("population").cast("decimal(20,0)") / area, 2).cast("decimal(14,2)"))
    d = countries.withColumn("density", density)
    order = [F.col("density").desc(), F.col("name").asc()]
    top_rows = d.orderBy(*order).limit(top)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "name",
                           "continent", F.col("population").cast("bigint").alias("population"),
                           F.col("area_km2").cast("bigint").alias("area_km2"), "density")


def normalize_sales(flat: DataFrame) -> dict[str, DataFrame]:
    """Split a flat sales extract (one row per order line) into normalized tables.

    Expected columns: order_id, line_no, order_date, customer_id, customer_name, customer_segment, store_id,
    store_name, product_id, product_name, category, unit_price, quantity, extended_price, discount.
    Products carry their minimum unit price; payments are the sum of each order's lines.
    """
    categories = build_dimension(flat, ["category"], [], "category_id")
    products = (flat.groupBy("product_id").agg(F.min("product_name").alias("product_name"),
                                              F.min("category").alias("category"),
                                              F.min("unit_price").alias("list_price"))
                .join(categories, "category", "left").drop("category"))
    customers = flat.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"),
                                                F.min("customer_segment").alias("segment"))
    stores = flat.groupBy("store_id").agg(F.min("store_name").alias("store_name"))
    headers = flat.groupBy("order_id").agg(F.min("order_date").alias("order_date"),
                                           F.min("customer_id").alias("customer_id"), F.min("store_id").alias("store_id"))
    lines = flat.select("order_id", "line_no", "product_id", "quantity", "extended_price", "discount",
                        line_revenue("extended_price", "discount").alias("line_amount"))
    payments = lines.groupBy("order_id").agg(F.sum("line_amount").cast("decimal(24,2)").alias("amount"))
    return {"categories": categories, "products": products, "customers": customers, "stores": stores,
            "order_headers": headers, "order_lines": lines, "payments": payments}


def star_from_oltp(lines: DataFrame, headers: DataFrame, customers: DataFrame, addresses: DataFrame,
                   products: DataFrame, stores: DataFrame, dedupe_lookups: bool = False) -> DataFrame:
    """One wide sales star from normalized tables, using each customer's primary billing address.

    ``lines`` (order_id, product_id, store_id, quantity, extended_price, discount), ``headers``
    (order_id, customer_id, order_date, status), ``customers`` (customer_id, customer_name, segment),
    ``addresses`` (customer_id, is_primary_billing, country, region), ``products`` (product_id,
    product_name, category, brand), ``stores`` (store_id, store_name, store_country).
    Lines meet headers in a shuffle join on the order id (both sides are large); for the
    other tables the planner's size check decides between broadcast and shuffle.
    ``headers`` must hold one row per order id and each lookup one row per key;
    a repeated key would multiply fact lines. For sources without that guarantee,
    ``dedupe_lookups`` keeps one row per key (its smallest row) first, at the cost
    of one aggregation per lookup.
    """

    def one_per_key(df: DataFrame, key: str) -> DataFrame:
        rest = [c for c in df.columns if c != key]
        return first_per_key(df, [key], rest) if rest else df.distinct()

    billing = addresses.where(F.col("is_primary_billing")).drop("is_primary_billing")
    fact = lines.join(headers, "order_id")
    for dim, key in [(customers, "customer_id"), (billing, "customer_id"), (products, "product_id"),
                     (stores, "store_id")]:
        fact = fact.join(one_per_key(dim, key) if dedupe_lookups else dim, key, "left")
    return fact.withColumn("revenue", line_revenue("extended_price", "discount"))


def dimension_sums(lines: DataFrame, per_task: int = 250_000) -> DataFrame:
    """Transactions, priced lines, revenue and distinct customers of every member of the four dimensions.

    A customer's lines meet in one task, so customers are told apart there and only counts go
    on. The number of tasks follows the number of lines, at about ``per_task`` lines each;
    lines without a customer are dealt by their order.
    """
    lines = lines.withColumn("__lone", F.when(F.col("o_custkey").isNull(), F.col("l_orderkey")))
    members = [("product", "p_partkey"), ("store", "s_suppkey"), ("payment", "o_orderpriority"), ("segment", "c_mktsegment")]
    each = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(k).cast("string").alias("member")) for d, k in members]))
    by_customer = (lines.repartition(lines.count() // per_task + 1, "o_custkey", "__lone")
                   .select("amount", "o_custkey", "__lone", each).groupBy("dimension", "member", "o_custkey", "__lone")
                   .agg(F.count(F.lit(1)).alias("transactions"), F.count("amount").alias("priced"), F.sum("amount").alias("revenue")))
    return by_customer.groupBy("dimension", "member").agg(
        F.sum("transactions").alias("transactions"), F.sum("priced").alias("priced"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"), F.count("o_custkey").alias("customers"))


def sales_dimension_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, revenue, share, customers and rank of every product, store, payment and segment.

    The order priority stands for the payment method and the customer's market segment
    for the segment. Lines without a known member form one group with a NULL member.
    """
    folder = new_run_dir(spark, "sales-report")

    def lookup(table: str, key: str, *columns: str) -> DataFrame:
        return first_per_key(tables.read(spark, root, table).select(key, *columns), [key], columns)

    def names(dimension: str, table: str, key: str, name: str) -> DataFrame:
        return lookup(table, key, name).select(F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("member"),
                                               F.col(name).alias("name"))

    price, discount = F.col("l_extendedprice").cast("decimal(18,2)"), F.col("l_discount").cast("decimal(6,2)")
    parts, suppliers = (tables.read(spark, root, t).select(k).distinct() for t, k in (("part", "p_partkey"), ("supplier", "s_suppkey")))
    lines = (tables.read(spark, root, "lineitem")
             .select("l_orderkey", "l_partkey", "l_suppkey", F.round(price * (1 - discount), 2).alias("amount"))
             .join(lookup("orders", "o_orderkey", "o_custkey", "o_orderpriority"), F.expr("l_orderkey = o_orderkey"), "left")
             .join(lookup("customer", "c_custkey", "c_mktsegment"), F.expr("o_custkey = c_custkey"), "left")
             .join(parts, F.expr("l_partkey = p_partkey"), "left").join(suppliers, F.expr("l_suppkey = s_suppkey"), "left"))
    lines = write_table(lines.select("l_orderkey", "o_custkey", "p_partkey", "s_suppkey", "o_orderpriority", "c_mktsegment", "amount"),
                        f"{folder}/lines")
    named = names("product", "part", "p_partkey", "p_name").union(names("store", "supplier", "s_suppkey", "s_name"))
    name = F.when(F.col("dimension").isin("product", "store"), F.col("name")).otherwise(F.col("member"))
    sums = dimension_sums(lines).join(named, ["dimension", "member"], "left").withColumn("member_name", name).drop("name")
    sums = write_table(sums.withColumn("below", -F.col("revenue")), f"{folder}/members")
    # Equal revenues share the first of their positions, counted from the start of the dimension.
    placed = dense_keys(sums.select("dimension", "below", "member"), ["dimension", "below", "member"], "place")
    firsts = placed.groupBy("dimension", "below").agg(F.min("place").alias("first"))
    # Four rows; each dimension holds every line, so each has the whole revenue.
    starts = placed.groupBy("dimension").agg(F.min("place").alias("start"), (-F.sum("below")).alias("total"))
    revenue = F.col("revenue")
    return (sums.join(firsts, ["dimension", "below"]).join(F.broadcast(starts), "dimension")
            .select("dimension", "member", "member_name", "transactions", "revenue",
                    money(F.try_divide(revenue * 100, F.col("total")), 9, 1).alias("revenue_share_pct"),
                    money(F.try_divide(revenue, F.col("priced")), 24, 2).alias("avg_sale"), "customers",
                    money(F.try_divide(revenue, F.col("customers")), 24, 2).alias("revenue_per_customer"),
                    (F.col("first") - F.col("start") + 1).cast("int").alias("revenue_rank")))
