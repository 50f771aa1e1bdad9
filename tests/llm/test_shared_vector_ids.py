"""Vector search over rows that share an id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import vector_search


def test_every_vector_of_an_id_is_searched(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 3.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(table, F.col("vec_id") == 1, k=3, scale=1).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [
        (1, 1, 2, 2), (1, 1, 2, 3), (1, 2, 1, 0), (1, 2, 1, 0), (1, 3, 2, 0), (1, 3, 2, 0)]


def test_many_queries_meet_a_shard_at_once():
    """Against all scores, over several blocks, with equal vectors and with numbers beyond 64-bit scores."""
    rng = np.random.default_rng(3)
    for scale in (1, 1 << 12, 1 << 40):
        vectors = np.repeat(rng.integers(-9, 10, (500, 3)), 5, axis=0) * scale
        keys, ids = rng.permutation(2500), np.arange(2500) * 2
        asking = np.arange(0, 2500, 100)
        at, rows, scores = vector_search.top_scores(vectors[asking], keys[asking], keys, ids, vectors, 7)
        exact = vectors.astype(object)
        for n, a in enumerate(asking):
            every = sorted((-int(s), i) for i, s in enumerate(exact @ exact[a]) if i != a)[:7]
            assert [(-int(s), int(r)) for s, r in zip(scores[at == n], rows[at == n], strict=True)] == every
