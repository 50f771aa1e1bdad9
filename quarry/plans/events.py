"""Webshop order-event jobs: validation, dead letters, the live summary and event-log reports.

Events arrive at least once, so every job starts from one row per event id.
Per-order checks are grouped aggregates joined back, or ranks of which each
partition passes on only the first, so a hot order id never gathers its rows in
one task; per-store figures are hash aggregates with partial
aggregation, which absorb the store that holds a large share of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions.time import BUSINESS_ZONE, instant_of
from quarry.functions import epoch_bin, local_date, money, seconds_between
from quarry.operators.relational import exact_quantile_lower, first_per_key
from quarry.session import new_run_dir, write_table
from quarry.streaming.events import (ACCEPTED_EVENT_TYPES, CANCELLED, CREATED, dedupe_events, late_flag, line_amount,
                                     live_summary, live_totals, parse_order_payload, read_event_stream, reconcile,
                                     run_event_worker, validate_events)

# Orders above this amount (EUR) raise an alert; an equal amount does not.
ALERT_LIMIT_EUR = 100.00
# Size of the time bins of the dual-time report, seconds.
BIN_SECONDS = 300
# Events per micro-batch of the sequence loader, and page size of the backfill reader.
MICROBATCH_SIZE = 12
BACKFILL_PAGE = 500


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "order_events")


def validated(spark: SparkSession, root: str, valid_columns: Sequence[str] | None = None) -> DataFrame:
    return validate_events(_events(spark, root), valid_columns=valid_columns)


def valid_orders(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Valid events with all columns, or with the named ones only, which shuffles far less."""
    return validated(spark, root, columns) if columns else validated(spark, root).where("is_valid")


def order_event_dedupe(spark: SparkSession, root: str) -> DataFrame:
    e = _events(spark, root)
    return dedupe_events(e).select(*e.columns)


def order_event_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id: valid typed orders and dead letters with the first failing reason.

    Both outputs are also written: the dead letters keep the raw payload.
    """
    v = validated(spark, root)
    out = v.select("event_id", "event_sequence", "is_valid", "reason", "order_id", "store_id", "product_id",
                   "quantity", "unit_price_eur", "payload")
    run_dir = new_run_dir(spark, "event-validation")
    stored = write_table(out, f"{run_dir}/validated_events")
    write_table(stored.where(~F.col("is_valid")).select("event_id", "event_sequence", "reason", "payload"),
                f"{run_dir}/dead_letters")
    write_table(stored.where("is_valid").drop("reason", "payload"), f"{run_dir}/valid_orders")
    return stored


def run_worker(spark: SparkSession, root: str) -> str:
    """Run the streaming event worker over the event log twice (a stop and a restart); returns its folder."""
    run_dir = new_run_dir(spark, "event-worker")
    for _ in range(2):
        run_event_worker(read_event_stream(spark, root.rstrip("/"), "order_events.parquet"), f"{run_dir}/tables",
                         f"{run_dir}/checkpoint")
    return f"{run_dir}/tables"


def order_event_worker(spark: SparkSession, root: str) -> DataFrame:
    """The worker's live per-store, per-product summary after the stream has consumed the log.

    The worker also keeps dead letters, the order fact and late-event records,
    each partitioned by micro-batch so a restart never double counts.
    """
    tables_dir = run_worker(spark, root)
    return live_summary(spark.read.parquet(f"{tables_dir}/order_fact"))


def live_vs_batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The worker's live totals (sum of per-batch partials) against a batch rebuild from its fact."""
    tables_dir = run_worker(spark, root)
    live = live_totals(spark.read.parquet(f"{tables_dir}/live_partials"))
    rebuilt = live_summary(spark.read.parquet(f"{tables_dir}/order_fact"))
    return reconcile(live, rebuilt, ["store_id", "product_id"],
                     ["event_count", "total_quantity", "total_amount", "last_event_time"])


def late_events_of(deduped: DataFrame) -> DataFrame:
    return deduped.where(late_flag()).select("event_id", "event_type", "event_key", "event_time", "processed_at",
                                             seconds_between("event_time", "processed_at").alias("delay_seconds"))


def late_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Events processed more than 120 s after they happened, with the delay in seconds."""
    return late_events_of(dedupe_events(_events(spark, root)))


def dual_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute order bins per store by event time and by processing time, in one aggregation."""
    v = valid_orders(spark, root, "store_id", "quantity", "unit_price_eur", "event_time", "processed_at")
    bases = F.array(
        F.struct(F.lit("event_time").alias("time_basis"), epoch_bin("event_time", BIN_SECONDS).alias("window_start")),
        F.struct(F.lit("processing_time").alias("time_basis"),
                 epoch_bin("processed_at", BIN_SECONDS).alias("window_start")),
    )
    return (v.select("store_id", "quantity", line_amount().alias("amount"), F.explode(bases).alias("b"))
            .groupBy(F.col("b.time_basis").alias("time_basis"), "store_id", F.col("b.window_start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("amount").cast("decimal(18,2)").alias("total_amount")))


def event_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct events and redelivered events per event type and outcome.

    One aggregation per event id gives both its first copy (for validation) and
    its number of copies, so the log is shuffled by event id once.
    """
    from quarry.streaming.events import flag_repeated_orders
    e = _events(spark, root)
    others = [c for c in e.columns if c != "event_id"]
    per_event = e.groupBy("event_id").agg(F.min(F.struct("event_sequence", F.struct(*others).alias("row"))).alias("first"),
                                          F.count(F.lit(1)).alias("copies"))
    first = per_event.select("event_id", *[F.col(f"first.row.{c}").alias(c) for c in others], "copies")
    checked = flag_repeated_orders(parse_order_payload(first))
    outcome = checked.select("event_type", F.coalesce("reason", F.lit("valid")).alias("outcome"), "copies")
    return outcome.groupBy("event_type", "outcome").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.count_if(F.col("copies") > 1).alias("redelivered_events"))


def order_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per valid order whose amount is above the limit, however often it was delivered."""
    v = valid_orders(spark, root).withColumn("amount", line_amount())
    return v.where(F.col("amount") > F.lit(ALERT_LIMIT_EUR).cast("decimal(18,2)")).select(
        "order_id", "event_id", "store_id", "amount", "event_time")


def sales_net_of_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Per-store sales net of cancellations, whichever arrives first; orphan cancellations in a NULL-store row.

    Valid orders always name a store, so the group without one holds exactly the orphans.
    """
    orders = valid_orders(spark, root, "order_id", "store_id", "quantity", "unit_price_eur").select(
        F.trim("order_id").alias("oid"), "store_id", line_amount().alias("amount"))
    # All copies of an event have one type, so the others are left out before the shuffle by event id.
    cancelled = _events(spark, root).where(F.col("event_type") == CANCELLED)
    parsed = parse_order_payload(dedupe_events(cancelled.select("event_id", "event_sequence", "event_type", "payload")))
    cancels = (parsed.where(F.try_parse_json("payload").isNotNull() & F.col("order_id").isNotNull()
                            & (F.trim("order_id") != ""))
               .select(F.trim("order_id").alias("oid")).distinct().withColumn("cancelled", F.lit(True)))
    zero = F.lit(0).cast("decimal(18,2)")
    kept = F.col("cancelled").isNull()
    amount = F.when(F.col("store_id").isNull(), zero).otherwise(F.col("amount"))
    return (orders.join(cancels, "oid", "full").groupBy("store_id")
            .agg(F.count("store_id").alias("gross_orders"), F.count("cancelled").alias("cancelled_orders"),
                 F.count_if(kept).alias("net_orders"), F.sum(amount).cast("decimal(18,2)").alias("gross_amount"),
                 F.sum(F.when(kept, F.col("amount")).otherwise(zero)).cast("decimal(18,2)").alias("net_amount")))


def latest_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each store's row from its latest register snapshot."""
    s = tables.read(spark, root, "store_snapshots").select("store_id", "snapshot_month", "store_name", "region")
    return first_per_key(s, ["store_id"], ["snapshot_month"], descending=True)


def order_event_store_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Valid order events with store name and region from the latest register row (kept when unknown)."""
    stores = latest_store_rows(spark, root).select("store_id", "store_name", "region")
    v = valid_orders(spark, root, "event_id", "store_id", "order_id", "product_id", "quantity", "unit_price_eur", "event_time")
    return v.join(stores, "store_id", "left").select("event_id", "store_id", "store_name", "region", "order_id",
                                                     "product_id", "quantity", "unit_price_eur", "event_time")


def sales_views_local_date(spark: SparkSession, root: str) -> DataFrame:
    """Sales by Tallinn business date and store from valid events."""
    v = valid_orders(spark, root).withColumn("business_date", local_date("event_time"))
    g = v.groupBy("business_date", "store_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_amount()).cast("decimal(18,2)").alias("gross_eur"))
    stores = latest_store_rows(spark, root).select("store_id", "region")
    return g.join(stores, "store_id", "left").select(
        "business_date", "store_id", "region", "orders", "total_quantity", "gross_eur",
        money(F.try_divide(F.col("gross_eur"), F.col("orders")), 18, 2).alias("avg_order_eur"))


def late_sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each Tallinn business date as known at its close, at the next local midnight, and as they ended up."""
    return restated_sales(valid_orders(spark, root))


def restated_sales(orders: DataFrame) -> DataFrame:
    """Per business date the orders and revenue in time, late, and in all; an order processed at the close is late."""
    date = local_date("event_time")
    close = instant_of(F.date_add(date, 1).cast("timestamp_ntz"), BUSINESS_ZONE)
    late, amount = F.col("processed_at") >= close, line_amount()

    def revenue(which: Column, name: str) -> Column:
        return F.sum(F.when(which, amount).otherwise(F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias(name)

    return orders.groupBy(date.alias("business_date")).agg(
        F.count_if(~late).alias("orders_at_close"), revenue(~late, "revenue_at_close"),
        F.count_if(late).alias("late_orders"), revenue(late, "late_revenue"),
        F.count(F.lit(1)).alias("final_orders"), revenue(F.lit(True), "final_revenue"), F.max("processed_at").alias("settled_at"))


def period_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs by business date, then one period row with basket size as a ratio of sums."""
    v = valid_orders(spark, root).withColumn("business_date", local_date("event_time"))
    daily = v.groupBy("business_date").agg(F.count_distinct("order_id").alias("orders"),
                                           F.sum(line_amount()).alias("revenue"))
    return daily.agg(
        F.count(F.lit(1)).alias("days"), F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
    ).withColumn("basket_size", money(F.try_divide(F.col("total_revenue"), F.col("total_orders")), 18, 2))


def event_sequence_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Re-read events between the 25th and 75th percentile sequence positions, paged and tagged."""
    e = _events(spark, root)
    after = exact_quantile_lower(e, "event_sequence", 0.25)
    through = exact_quantile_lower(e, "event_sequence", 0.75)
    return read_sequence_range(e, after, through, BACKFILL_PAGE)


def read_sequence_range(events: DataFrame, after: int, through: int, page: int) -> DataFrame:
    """Events with ``after < event_sequence <= through``, one per event id, with their page number."""
    rng = events.where((F.col("event_sequence") > F.lit(after)) & (F.col("event_sequence") <= F.lit(through)))
    one = dedupe_events(rng)
    page_no = F.floor((F.col("event_sequence") - F.lit(after) - F.lit(1)) / F.lit(page)) + F.lit(1)
    return one.select("event_id", "event_sequence", "event_type", "event_time", "payload",
                      F.lit(True).alias("is_backfill"), page_no.cast("bigint").alias("page_no"))


def event_type_accepted_check(spark: SparkSession, root: str) -> DataFrame:
    """Event types outside the accepted list (exact case); NULL passes."""
    e = _events(spark, root)
    return (e.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(ACCEPTED_EVENT_TYPES))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events")))


def _stored(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def microbatch_load(events: DataFrame, target: str, batch_size: int = MICROBATCH_SIZE) -> DataFrame:
    """Move created events after the stored cursor into the sales fact, ``batch_size`` sequence positions per batch.

    The cursor only moves forward: a run takes the distinct sequence values
    above it, numbers them densely (range partitions and offsets, no single
    task), cuts them into batches, inserts valid events whose id is not yet in
    the fact (first write wins) and appends one audit row per batch (``skipped``
    when a batch inserts nothing or no event is new) and the new cursor. All tables under
    ``target`` are append-only, so a rerun over the same log inserts nothing.
    """
    from quarry.operators.relational import dense_keys
    spark = events.sparkSession
    cursors = _stored(spark, f"{target}/cursor")
    cursor = (cursors.agg(F.max("cursor")).first()[0] if cursors is not None else None) or 0
    last_batch = (cursors.agg(F.max("last_batch")).first()[0] if cursors is not None else None) or 0
    created = events.where((F.col("event_type") == CREATED) & (F.col("event_sequence") > F.lit(cursor)))
    seqs = dense_keys(created.select("event_sequence").distinct(), ["event_sequence"], "__pos") \
        .withColumn("batch_no", (F.floor((F.col("__pos") - 1) / batch_size) + 1 + F.lit(last_batch)).cast("bigint"))
    batched = created.join(seqs.select("event_sequence", "batch_no"), "event_sequence")
    parsed = parse_order_payload(dedupe_events(batched)).where("is_valid")
    fact_cols = ["event_id", "event_sequence", "order_id", "store_id", "product_id", "quantity", "unit_price_eur",
                 "event_time", "processed_at", "business_date", "batch_no"]
    fresh = parsed.withColumn("business_date", local_date("event_time")).select(*fact_cols)
    existing = _stored(spark, f"{target}/sales_fact")
    if existing is not None:
        # A copy repeats its event's sequence, so only rows beyond the cursor can match: those of a run that broke off.
        beyond = existing.where(F.col("event_sequence") > F.lit(cursor))
        fresh = fresh.join(beyond.select("event_id"), "event_id", "left_anti")
    run = new_run_dir(spark, "microbatch-run")
    fresh = write_table(fresh, f"{run}/inserted")
    fresh.write.mode("append").parquet(f"{target}/sales_fact")
    per_batch = seqs.groupBy("batch_no").agg(F.max("event_sequence").alias("cursor"))
    inserted = fresh.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("min_event_time"),
                                             F.max("event_time").alias("max_event_time"))
    audit = per_batch.join(inserted, "batch_no", "left").select(
        "batch_no", "cursor", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("rows").isNull(), "skipped").otherwise("loaded").alias("status"),
        "min_event_time", "max_event_time")
    audit = write_table(audit, f"{run}/audit")
    if audit.isEmpty():  # nothing after the cursor: the run still leaves a line
        audit = spark.range(1).select(
            F.lit(last_batch + 1).cast("bigint").alias("batch_no"), F.lit(cursor).cast("bigint").alias("cursor"),
            F.lit(0).cast("bigint").alias("rows"), F.lit("skipped").alias("status"),
            F.lit(None).cast("timestamp").alias("min_event_time"), F.lit(None).cast("timestamp").alias("max_event_time"))
    audit.write.mode("append").parquet(f"{target}/load_audit")
    (audit.agg(F.coalesce(F.max("cursor"), F.lit(cursor)).cast("bigint").alias("cursor"),
               F.coalesce(F.max("batch_no"), F.lit(last_batch)).cast("bigint").alias("last_batch"))
     .write.mode("append").parquet(f"{target}/cursor"))
    return spark.read.parquet(f"{target}/sales_fact")


def event_microbatch_load(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact after the micro-batch loader has consumed the whole event log."""
    target = f"{new_run_dir(spark, 'microbatch')}/tables"
    return microbatch_load(_events(spark, root), target).drop("batch_no")


# --------------------------------------------------------------------------- the same results as DuckDB SQL (checked by tests)

VALIDATED_SQL_CTE = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY event_sequence) AS rn
                                       FROM order_events) WHERE rn = 1),
p AS (SELECT *, COALESCE(json_valid(payload), FALSE) AS ok_json,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.order_id') END AS order_id,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.store_id') END AS store_id,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.product_id') END AS product_id,
             CASE WHEN json_valid(payload) AND json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  AND abs(CAST(json_extract(payload, '$.quantity') AS DOUBLE)) < 2e9
                  THEN CAST(trunc(CAST(json_extract(payload, '$.quantity') AS DOUBLE)) AS INTEGER) END AS quantity,
             CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.unit_price_eur') AS DECIMAL(38,18))
                  END AS price
      FROM d),
r AS (SELECT *, CASE WHEN NOT ok_json THEN 'invalid_json'
                     WHEN event_type IS DISTINCT FROM 'order_created' THEN 'unsupported_event_type'
                     WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_order_id'
                     WHEN store_id IS NULL OR trim(store_id) = '' THEN 'missing_store_id'
                     WHEN product_id IS NULL OR trim(product_id) = '' THEN 'missing_product_id'
                     WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
                     WHEN price IS NULL OR price <= 0 THEN 'invalid_price' END AS reason0
      FROM p),
f AS (SELECT order_id AS foid, MIN(event_sequence) AS first_seq FROM r WHERE reason0 IS NULL GROUP BY order_id),
v AS (SELECT r.*, CASE WHEN reason0 IS NULL AND event_sequence > first_seq THEN 'duplicate_order_id' ELSE reason0 END AS reason,
             TRY_CAST(round_even(price, 2) AS DECIMAL(10,2)) AS unit_price_eur
      FROM r LEFT JOIN f ON r.order_id = f.foid AND r.reason0 IS NULL),
ok AS (SELECT * FROM v WHERE reason IS NULL)
"""

ORDER_EVENT_VALIDATION_SQL = VALIDATED_SQL_CTE + """
SELECT event_id, event_sequence, reason IS NULL AS is_valid, reason, order_id, store_id, product_id, quantity, unit_price_eur,
       payload FROM v
"""

ORDER_EVENT_WORKER_SQL = VALIDATED_SQL_CTE + """
SELECT store_id, product_id, COUNT(*) AS event_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(quantity * unit_price_eur) AS DECIMAL(18,2)) AS total_amount, MAX(event_time) AS last_event_time
FROM ok GROUP BY 1, 2
"""

ORDER_EVENT_DEDUPE_SQL = VALIDATED_SQL_CTE + "SELECT * FROM d"

LATE_EVENT_LOG_SQL = VALIDATED_SQL_CTE + """
SELECT event_id, event_type, event_key, event_time, processed_at, (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM d WHERE epoch_us(processed_at) - epoch_us(event_time) > 120000000
"""

EVENT_TYPE_ACCEPTED_CHECK_SQL = """
SELECT event_type, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS events FROM order_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('order_created', 'order_cancelled') GROUP BY 1
"""

EVENT_DELIVERY_REPORT_SQL = VALIDATED_SQL_CTE + """
, c AS (SELECT event_id, COUNT(*) AS copies FROM order_events GROUP BY 1)
SELECT v.event_type, COALESCE(v.reason, 'valid') AS outcome, CAST(SUM(c.copies) AS BIGINT) AS deliveries,
       COUNT(*) AS distinct_events, COUNT(*) FILTER (WHERE c.copies > 1) AS redelivered_events
FROM v JOIN c USING (event_id) GROUP BY 1, 2
"""

DUAL_TIME_WINDOWS_SQL = VALIDATED_SQL_CTE + """
, b AS (SELECT 'event_time' AS time_basis, store_id, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 300000000) AS ws,
               quantity, quantity * unit_price_eur AS amount FROM ok
        UNION ALL
        SELECT 'processing_time', store_id, make_timestamp(epoch_us(processed_at) - epoch_us(processed_at) % 300000000),
               quantity, quantity * unit_price_eur FROM ok)
SELECT time_basis, store_id, ws AS window_start, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount FROM b GROUP BY 1, 2, 3
"""

ORDER_THRESHOLD_ALERTS_SQL = VALIDATED_SQL_CTE + """
SELECT order_id, event_id, store_id, CAST(quantity * unit_price_eur AS DECIMAL(18,2)) AS amount, event_time
FROM ok WHERE quantity * unit_price_eur > 100.00
"""

ORDER_EVENT_STORE_ENRICH_SQL = VALIDATED_SQL_CTE + """
, s AS (SELECT DISTINCT ON (store_id) store_id AS sid, store_name, region FROM store_snapshots ORDER BY store_id, snapshot_month DESC)
SELECT event_id, store_id, store_name, region, order_id, product_id, quantity, unit_price_eur, event_time
FROM ok LEFT JOIN s ON ok.store_id = s.sid
"""

SALES_VIEWS_LOCAL_DATE_SQL = VALIDATED_SQL_CTE + """
, s AS (SELECT DISTINCT ON (store_id) store_id AS sid, region FROM store_snapshots ORDER BY store_id, snapshot_month DESC),
g AS (SELECT CAST(timezone('Europe/Tallinn', event_time) AS DATE) AS business_date, store_id, COUNT(DISTINCT order_id) AS orders,
             CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(quantity * unit_price_eur) AS DECIMAL(18,2)) AS gross_eur
      FROM ok GROUP BY 1, 2)
SELECT business_date, store_id, region, orders, total_quantity, gross_eur,
       CAST(((2 * CAST(gross_eur * 100 AS BIGINT) + orders) // (2 * orders)) / 100.0 AS DECIMAL(18,2)) AS avg_order_eur
FROM g LEFT JOIN s ON g.store_id = s.sid
"""

PERIOD_KPIS_SQL = VALIDATED_SQL_CTE + """
, g AS (SELECT CAST(timezone('Europe/Tallinn', event_time) AS DATE) AS business_date, COUNT(DISTINCT order_id) AS orders,
               SUM(quantity * unit_price_eur) AS revenue FROM ok GROUP BY 1)
SELECT COUNT(*) AS days, MIN(business_date) AS first_date, MAX(business_date) AS last_date,
       CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS total_orders, CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(((2 * CAST(SUM(revenue) * 100 AS BIGINT) + SUM(orders)) // (2 * SUM(orders))) / 100.0 AS DECIMAL(18,2)) AS basket_size
FROM g
"""

SALES_NET_OF_CANCELLATIONS_SQL = VALIDATED_SQL_CTE + """
, cx AS (SELECT DISTINCT trim(json_extract_string(payload, '$.order_id')) AS oid FROM d
         WHERE event_type = 'order_cancelled' AND json_valid(payload)
           AND NULLIF(trim(json_extract_string(payload, '$.order_id')), '') IS NOT NULL),
o AS (SELECT trim(order_id) AS oid, store_id, CAST(quantity * unit_price_eur AS DECIMAL(18,2)) AS amount FROM ok)
SELECT store_id, COUNT(*) AS gross_orders, COUNT(cx.oid) AS cancelled_orders, COUNT(*) - COUNT(cx.oid) AS net_orders,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS gross_amount,
       CAST(SUM(CASE WHEN cx.oid IS NULL THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS net_amount
FROM o LEFT JOIN cx ON o.oid = cx.oid GROUP BY store_id
UNION ALL
SELECT NULL, 0, COUNT(*), 0, 0, 0 FROM cx WHERE oid NOT IN (SELECT oid FROM o) HAVING COUNT(*) > 0
"""

EVENT_MICROBATCH_LOAD_SQL = VALIDATED_SQL_CTE + """
SELECT event_id, event_sequence, order_id, store_id, product_id, quantity, TRY_CAST(round_even(price, 2) AS DECIMAL(10,2)),
       event_time, processed_at, CAST(timezone('Europe/Tallinn', event_time) AS DATE) AS business_date
FROM r WHERE reason0 IS NULL
"""

EVENT_SEQUENCE_BACKFILL_SQL = """
WITH s AS (SELECT event_sequence, ROW_NUMBER() OVER (ORDER BY event_sequence) AS rn, COUNT(*) OVER () AS n FROM order_events),
lo AS (SELECT event_sequence AS a FROM s WHERE rn = CAST(floor((n - 1) * 0.25) AS BIGINT) + 1),
hi AS (SELECT event_sequence AS b FROM s WHERE rn = CAST(floor((n - 1) * 0.75) AS BIGINT) + 1),
d AS (SELECT DISTINCT ON (event_id) * FROM order_events ORDER BY event_id, event_sequence)
SELECT event_id, event_sequence, event_type, event_time, payload, TRUE AS is_backfill,
       CAST(floor((event_sequence - (SELECT a FROM lo) - 1) / 500) + 1 AS BIGINT) AS page_no
FROM d WHERE event_sequence > (SELECT a FROM lo) AND event_sequence <= (SELECT b FROM hi)
"""

LIVE_VS_BATCH_RECONCILE_SQL = VALIDATED_SQL_CTE + """
, s AS (SELECT store_id, product_id, COUNT(*) AS event_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
               CAST(SUM(quantity * unit_price_eur) AS DECIMAL(18,2)) AS total_amount, MAX(event_time) AS last_event_time
        FROM ok GROUP BY 1, 2)
SELECT store_id, product_id, event_count AS live_event_count, total_quantity AS live_total_quantity,
       total_amount AS live_total_amount, last_event_time AS live_last_event_time, event_count AS batch_event_count,
       total_quantity AS batch_total_quantity, total_amount AS batch_total_amount, last_event_time AS batch_last_event_time,
       'match' AS status
FROM s
"""


def latest_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each product's row from its latest catalog snapshot."""
    p = tables.read(spark, root, "product_snapshots").select("product_id", "snapshot_month", "category")
    return first_per_key(p, ["product_id"], ["snapshot_month"], descending=True)


def _business_view(v: DataFrame, by: str) -> DataFrame:
    g = v.groupBy(local_date("event_time").alias("business_date"), by).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_amount()).cast("decimal(18,2)").alias("gross_eur"))
    return g.withColumn("avg_order_eur", money(F.try_divide(F.col("gross_eur"), F.col("orders")), 18, 2))


def sales_views_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales by Tallinn business date and store region (latest register row; NULL when the store is unknown)."""
    v = valid_orders(spark, root).join(latest_store_rows(spark, root).select("store_id", "region"), "store_id", "left")
    return _business_view(v, "region")


def sales_views_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales by Tallinn business date and product category (latest catalog row; NULL when unknown)."""
    v = valid_orders(spark, root).join(latest_product_rows(spark, root).select("product_id", "category"),
                                       "product_id", "left")
    return _business_view(v, "category")


SALES_VIEWS_BY_REGION_SQL = VALIDATED_SQL_CTE + """
, s AS (SELECT DISTINCT ON (store_id) store_id AS sid, region FROM store_snapshots ORDER BY store_id, snapshot_month DESC),
g AS (SELECT CAST(timezone('Europe/Tallinn', event_time) AS DATE) AS business_date, s.region, COUNT(DISTINCT order_id) AS orders,
             CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(quantity * unit_price_eur) AS DECIMAL(18,2)) AS gross_eur
      FROM ok LEFT JOIN s ON ok.store_id = s.sid GROUP BY 1, 2)
SELECT *, CAST(((2 * CAST(gross_eur * 100 AS BIGINT) + orders) // (2 * orders)) / 100.0 AS DECIMAL(18,2)) AS avg_order_eur FROM g
"""

SALES_VIEWS_BY_CATEGORY_SQL = VALIDATED_SQL_CTE + """
, cat AS (SELECT DISTINCT ON (product_id) product_id AS pid, category FROM product_snapshots
              ORDER BY product_id, snapshot_month DESC),
g AS (SELECT CAST(timezone('Europe/Tallinn', event_time) AS DATE) AS business_date, cat.category, COUNT(DISTINCT order_id) AS orders,
             CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(quantity * unit_price_eur) AS DECIMAL(18,2)) AS gross_eur
      FROM ok LEFT JOIN cat ON ok.product_id = cat.pid GROUP BY 1, 2)
SELECT *, CAST(((2 * CAST(gross_eur * 100 AS BIGINT) + orders) // (2 * orders)) / 100.0 AS DECIMAL(18,2)) AS avg_order_eur FROM g
"""

LATE_SALES_RESTATEMENT_SQL = VALIDATED_SQL_CTE + """
, o AS (SELECT CAST(timezone('Europe/Tallinn', event_time) AS DATE) AS business_date, quantity * unit_price_eur AS amount, processed_at FROM ok),
c AS (SELECT *, processed_at >= timezone('Europe/Tallinn', CAST(business_date + 1 AS TIMESTAMP)) AS late FROM o)
SELECT business_date, COUNT(*) FILTER (WHERE NOT late) AS orders_at_close, COALESCE(SUM(amount) FILTER (WHERE NOT late), 0) AS revenue_at_close,
       COUNT(*) FILTER (WHERE late) AS late_orders, COALESCE(SUM(amount) FILTER (WHERE late), 0) AS late_revenue,
       COUNT(*) AS final_orders, SUM(amount) AS final_revenue, MAX(processed_at) AS settled_at
FROM c GROUP BY 1
"""
