"""Fetch JSON for a table of requests with retries, inside Spark tasks.

Each request row is fetched by the task that holds it (``mapInPandas``), so the
fan-out over places and dates is spread across executors. The transport is
injected: production passes an HTTP client, tests and replays pass recorded
replies. Retry policy: 5xx, 429, unreadable JSON and a missing answer (the transport
raises an ``OSError``, such as a timeout) are retried after
``2 ** (attempt - 1)`` seconds; any other 4xx fails at once.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[dict, int], tuple[int, str | None]]

RESULT_FIELDS = [
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("outcome", T.StringType()),
]


def retryable(status: int) -> bool:
    return status == 429 or status >= 500


def fetch_one(request: dict, transport: Transport, attempts: int, sleep: Callable[[float], None]):
    """Fetch one request; returns (status, body, attempts used, outcome). Status 0 stands for no answer."""
    status, body = 0, None
    for n in range(1, attempts + 1):
        try:
            status, body = transport(request, n)
        except OSError:
            status, body = 0, None
        if status == 0:
            outcome = "no_answer"
        elif status == 200:
            try:
                json.loads(body or "")
                return status, body, n, "ok"
            except ValueError:
                outcome = "bad_json"
        elif retryable(status):
            outcome = "retryable_status"
        else:
            return status, body, n, "failed"
        if n < attempts:
            sleep(2 ** (n - 1))
    return status, body, attempts, f"gave_up_{outcome}"


def fetch_json(requests: DataFrame, transport: Transport, attempts: int = 3,
               sleep: Callable[[float], None] = time.sleep, keep: list[str] | None = None) -> DataFrame:
    """One result row per request row: the ``keep`` columns plus status, body, attempts and outcome."""
    keep = keep or requests.columns
    schema = T.StructType([requests.schema[c] for c in keep] + RESULT_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                status, body, n, outcome = fetch_one(rec, transport, attempts, sleep)
                out.append({**{c: rec[c] for c in keep}, "http_status": status, "body": body, "attempts": n,
                            "outcome": outcome})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return requests.mapInPandas(run, schema)
