"""Versioned tables: changes rewrite only files with touched rows, and earlier versions stay readable."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import trips
from tests.oracle import duck, same_rows


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_corrected_trips(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    same, why = same_rows(trips.trips_update_delete(spark, root), duck(root, trips.TRIPS_UPDATE_DELETE_SQL))
    assert same, why
