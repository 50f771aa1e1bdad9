"""Operators against brute-force versions, round trips and laws, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions import mask_email, mask_phone, mask_text, title_case
from quarry.operators.relational import dense_keys, exact_quantile_lower, first_per_key, top_n_per_group
from quarry.sources.http import fetch_json
from quarry.streaming.sensors import prefix_max_before


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_dense_keys_match_row_number(spark):
    rng = random.Random(7)
    ids = [f"K{rng.randrange(10**6):07d}" for _ in range(500)]
    ids += ["", "Ä-1", "a", "Z"]  # odd keys: empty, non-ASCII, case
    df = spark.createDataFrame([(k,) for k in set(ids)], "k string")
    got = dense_keys(df, ["k"], "key", partitions=7).select("key", "k")
    want = df.select(F.row_number().over(Window.orderBy("k")).cast("bigint").alias("key"), "k")
    assert _rows(got) == _rows(want)


def test_top_n_per_group_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, None]), float(rng.randrange(50)), i) for i in range(400)]
    rows += [(1, 49.0, 1000)] * 3  # repeated rows take separate positions
    df = spark.createDataFrame(rows, "g int, v double, t int")
    order = [F.col("v").desc(), F.col("t").asc()]
    got = top_n_per_group(df, ["g"], order, 3, salt_buckets=5)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int")) \
        .where("position <= 3")
    assert _rows(got.select("g", "position", "v", "t")) == _rows(want.select("g", "position", "v", "t"))


def test_exact_quantile_lower_matches_sorted_list(spark):
    rng = random.Random(11)
    values = [rng.randrange(1000) for _ in range(999)] + [5, 5, 5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x long")
    s = sorted(values)
    for q in (0.0, 0.25, 0.5, 0.75, 1.0):
        assert exact_quantile_lower(df, "x", q) == s[int((len(s) - 1) * q)]


def test_prefix_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(10_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.m for r in prefix_max_before(df, ["o"], "v", "m").collect()}
    best = None
    for o, v in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_first_per_key_picks_extreme(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), (None, 5, "n"), (None, 4, "m")],
                               "k string, o int, v string")
    assert _rows(first_per_key(df, ["k"], ["o"])) == sorted([("a", 1, "x"), ("b", 2, "z"), (None, 4, "m")], key=_key)
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["o"], descending=True).collect()}
    assert got == {"a": "y", "b": "z", None: "n"}


def test_text_functions_on_made_up_names(spark):
    # Names and contacts below are made up for the test.
    df = spark.createDataFrame([("anne-mari  o'neil", "Õie", "mari@example.com", "+372 5551 2345"),
                                ("ÜLLE   ÕUN", "", "@bad", "12"), (None, None, None, None)],
                               "name string, city string, email string, phone string")
    out = df.select(title_case(F.regexp_replace(F.trim("name"), r"\s+", " ")).alias("t"), mask_text("city").alias("c"),
                    mask_email("email").alias("e"), mask_phone("phone").alias("p")).collect()
    assert [tuple(r) for r in out] == [("Anne-Mari O'Neil", "Õ**", "m***@example.com", "+372 *** 45"),
                                       ("Ülle Õun", "", "***", "12 *** 12"), (None, None, "***", None)]


def test_fetch_retries_by_status(spark):
    # Replies below are made up for the test: each request lists its successive answers.
    script = {
        "ok": [(200, '{"a": 1}')],
        "retry_then_ok": [(500, None), (429, None), (200, '{"a": 2}')],
        "bad_json_then_ok": [(200, '{"a":'), (200, '{"a": 3}')],
        "client_error": [(404, None), (200, '{"a": 4}')],
        "always_down": [(503, None)] * 5,
    }
    waits = []
    reqs = spark.createDataFrame([(k,) for k in script], "name string")

    def transport(req, n):
        answers = script[req["name"]]
        return answers[min(n, len(answers)) - 1]

    out = {r.name: (r.http_status, r.attempts, r.outcome) for r in
           fetch_json(reqs, transport, attempts=3, sleep=waits.append).collect()}
    assert out == {"ok": (200, 1, "ok"), "retry_then_ok": (200, 3, "ok"), "bad_json_then_ok": (200, 2, "ok"),
                   "client_error": (404, 1, "failed"), "always_down": (503, 3, "gave_up_retryable_status")}


def test_money_rounding_half_away_and_even(spark):
    from quarry.functions import money
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),), (Decimal("0.004"),)], "x decimal(10,3)")
    out = df.select(money("x", 10, 2).alias("a"), money("x", 10, 2, half_even=True).alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [(Decimal("2.35"), Decimal("2.34")), (Decimal("-2.35"), Decimal("-2.34")),
                                         (Decimal("0.00"), Decimal("0.00"))]
