"""Shards of a weighted tree: gapless slots, fair shares and movement only where weights change."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import sharding


def test_places_are_gapless_and_a_new_region_takes_rows_only_into_itself(spark):
    texts = [None, "", "é", "same", "same"] + [f"text {i}" for i in range(3995)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(7)
    rows = sharding.place_documents(docs, sharding.even_tree(40), sharding.even_tree(41)).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 150 and 50 < sum(r.grown_shard == 40 for r in rows) < 150


def test_movement_stays_in_the_subtree_whose_weights_change(spark):
    """Two shards of one rack swap weight: their rack and region weigh as before, so no other document moves."""
    ids = spark.range(8000).withColumn("key", F.col("id").cast("string"))
    before, after = [[[1, 1], [2, 2]], [[3, 3]]], [[[1, 1], [3, 1]], [[3, 3]]]
    pairs = [tuple(r) for r in ids.select(sharding.shard_of(F.col("key"), before), sharding.shard_of(F.col("key"), after)).collect()]
    share = Counter(a for a, _ in pairs)
    assert all(abs(share[s] / 8000 - w / 12) < 0.02 for s, w in enumerate([1, 1, 2, 2, 3, 3]))
    assert {p for p in pairs if p[0] != p[1]} == {(3, 2)}


def test_odd_rows_and_trees(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None)], "doc_id long, text string")
    rows = sharding.place_documents(docs, [[[1.0, 0.0]]]).collect()
    assert [r.shard for r in rows] == [0] * 4 and sorted(r.slot for r in rows) == [0, 1, 2, 3]
    assert sharding.place_documents(docs.limit(0), sharding.even_tree(3)).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit("a"), [[[0.0]]])
