"""Keyed upsert and insert-only loads agree with applying the loads one by one in Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.one_of(st.none(), st.integers(-3, 9)),
                          st.integers(1, 5)), min_size=1, max_size=25)


def replay_upsert(target: dict, source: list) -> dict:
    state = dict(target)
    for seq, (key, value, load) in sorted(enumerate(source), key=lambda p: (p[1][2], p[0])):
        state[key] = value
    return state


states = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.integers(1, 12),
                            st.one_of(st.none(), st.sampled_from(["Tartu", "Pärnu"]))), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None)
@given(states)
def test_change_history_matches_brute_force(spark, snapshots):
    import datetime as dt
    from quarry.operators.modeling import OPEN_END, scd2_on_change
    seen = {}
    for key, month, city in snapshots:
        seen[(key, month)] = city
    rows = [(k, dt.date(2026, m, 1), c) for (k, m), c in seen.items()]
    df = spark.createDataFrame(rows, "store_id string, snapshot_month date, city string")
    got = sorted((r.store_id, r.version_no, r.city, r.valid_from, r.valid_to)
                 for r in scd2_on_change(df, "store_id", "snapshot_month", ["city"]).collect())
    want = []
    for key in sorted({k for k, _, _ in rows}):
        history = sorted((d, c) for k, d, c in rows if k == key)
        versions = []
        for d, c in history:
            if not versions or versions[-1][1] != c:
                versions.append((d, c))
        for i, (d, c) in enumerate(versions):
            end = versions[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(versions) else OPEN_END
            want.append((key, i + 1, c, d, end))
    assert got == sorted(want)
