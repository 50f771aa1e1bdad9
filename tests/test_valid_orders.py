"""Valid orders with chosen columns: the same events as full validation, over fewer and narrower shuffles."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quarry.plans import events as jobs
from quarry.streaming import events

COLUMNS = ["event_id", "order_id", "store_id", "quantity", "unit_price_eur", "event_time"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log(spark, rows):
    """Events made up for the test from (event id, sequence, type, payload)."""
    at = dt.datetime(2026, 1, 2, 3, 4)
    return spark.createDataFrame([(i, n, kind, "k", at, text, at) for i, n, kind, text in rows], events.EVENT_SCHEMA)


def _order(order_id, quantity=1, store_id="s"):
    return json.dumps({"order_id": order_id, "store_id": store_id, "product_id": "p", "quantity": quantity,
                       "unit_price_eur": "2.50"})


@pytest.mark.parametrize("repeated_orders", [True, False])
def test_chosen_columns_keep_the_valid_events(spark, repeated_orders):
    new, gone = events.CREATED, events.CANCELLED
    log = _log(spark, [
        ("a", 3, new, _order("o1")), ("a", 3, new, _order("o1")),  # delivered twice
        ("b", 1, new, _order("o1", quantity=0)), ("c", 2, gone, _order("o1")),  # neither creates the order
        ("d", 5, new, _order("o1")), ("e", 3, new, _order("o1")),  # a repeat, and one at the same position
        ("f", 8, new, "{"), ("f", 9, new, _order("o2")),  # the first copy counts
        ("g", None, new, _order("o3")), ("h", None, new, _order("o3")), ("i", 7, new, _order("o3")),
        ("j", 10, new, _order(" o3")), ("k", 11, new, _order(None)), ("l", 12, new, _order("o4", store_id=" ")),
        ("m", 13, None, _order("o5")), ("n", 14, new, None), (None, 15, new, _order("o6")), (None, 16, new, _order("o7")),
    ])
    full = events.validate_events(log, repeated_orders).where("is_valid").select(*COLUMNS)
    chosen = events.validate_events(log, repeated_orders, COLUMNS)
    assert chosen.columns == COLUMNS
    found = sorted(chosen.collect(), key=str)
    assert found == sorted(full.collect(), key=str)
    assert {r.event_id for r in found} == {"a", "e", "g", "h", "i", "j", None} | (set() if repeated_orders else {"d"})


def test_no_events_give_no_orders(spark):
    assert events.validate_events(_log(spark, []), valid_columns=COLUMNS).collect() == []


def test_dual_time_windows_shuffles_each_order_once_per_key(spark, small):
    plan = _plan(jobs.dual_time_windows(spark, small))
    assert plan.count("Exchange hashpartitioning") == 3  # event id, order id, bin
    assert "Join" not in plan
    assert plan.count("WindowGroupLimit") == 2  # also before the shuffle, for an order id with many events


def test_cancellations_count_once_and_orphans_stand_apart(spark, tmp_path):
    new, gone = events.CREATED, events.CANCELLED
    log = _log(spark, [
        ("a", 1, gone, _order("o1")), ("b", 2, new, _order("o1")), ("b", 2, new, _order("o1")),  # cancelled before it came
        ("c", 3, new, _order(" o2", quantity=2)), ("d", 4, gone, _order("o2 ")), ("e", 5, gone, _order("o2")),
        ("f", 6, new, _order("o3", quantity=3)), ("g", 7, gone, "{"), ("h", 8, gone, _order(" ")), ("i", 9, gone, _order(None)),
        ("j", 10, gone, _order("o8")), ("k", 11, gone, _order("o8")), ("l", 12, gone, _order("o9")),  # two orders that never came
        ("m", 13, new, _order("o4", store_id="t")), ("n", 14, new, _order("o9", quantity=0)),
    ])
    log.write.parquet(f"{tmp_path}/order_events.parquet")
    found = jobs.sales_net_of_cancellations(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *map(float, r[1:])) for r in found) == [
        ("None", 0, 2, 0, 0, 0), ("s", 3, 2, 1, 15, 7.5), ("t", 1, 0, 1, 2.5, 2.5)]


def test_no_events_give_no_net_sales(spark, tmp_path):
    _log(spark, []).write.parquet(f"{tmp_path}/order_events.parquet")
    assert jobs.sales_net_of_cancellations(spark, str(tmp_path)).collect() == []


def test_net_sales_join_orders_and_cancellations_once(spark, small):
    plan = _plan(jobs.sales_net_of_cancellations(spark, small))
    assert plan.count("Join") == 1
    assert plan.count("FileScan") == 2  # orders and cancellations, each with its filter
    assert plan.count("Exchange hashpartitioning") == 6


def test_orders_get_the_latest_store_row_or_none(spark, tmp_path):
    log = _log(spark, [("a", 1, events.CREATED, _order("o1")), ("a", 1, events.CREATED, _order("o1")),
                       ("b", 2, events.CREATED, _order("o1", store_id="t")), ("c", 3, events.CREATED, _order("o2", store_id="S")),
                       ("d", 4, events.CREATED, _order("o3", store_id="s ")), ("e", 5, events.CANCELLED, _order("o2"))])
    log.write.parquet(f"{tmp_path}/order_events.parquet")
    months = [("s", dt.date(2026, 1, 1), "old", "north"), ("s", dt.date(2026, 2, 1), "new", "south")]
    (spark.createDataFrame(months, "store_id string, snapshot_month date, store_name string, region string")
     .write.parquet(f"{tmp_path}/store_snapshots.parquet"))
    found = jobs.order_event_store_enrich(spark, str(tmp_path)).collect()
    assert sorted((r.event_id, r.store_id, r.store_name, r.region) for r in found) == [
        ("a", "s", "new", "south"), ("c", "S", None, None), ("d", "s ", None, None)]


def test_store_names_join_orders_shuffled_twice(spark, small):
    plan = _plan(jobs.order_event_store_enrich(spark, small))
    assert plan.count("Exchange hashpartitioning") == 3  # event id, order id; store id of the register
    assert plan.count("Join") == 1
