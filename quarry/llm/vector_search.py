"""Exact top-k inner products by block-at-a-time pruning.

Vectors lie in shards of an id range, and shards in blocks. The largest (or, for a negative
query component, the smallest) value of every dimension in a block bounds all its scores, and
only queries whose k-th best score so far lies below a block's bound are multiplied with it,
all at once. Components are integers, so scores are exact.

Every query meets every shard. Shards grow with the table up to SHARD components and queries
travel in groups of ASKED, so little is copied: a byte of queries for each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir, write_table

SHARD, ASKED = 1 << 22, 1 << 20  # most components of a shard and of a group of queries
SHARDS, LEAST = 64, 1024  # shards of a table that is not large, and the vectors that one is worth
BLOCK, TOGETHER = 1024, 1024  # vectors of a block, and queries that are multiplied with it at once
LARGEST, LARGEST_SHORT = 1 << 53, 1 << 23  # below these, sums of integers are exact in 64 and 32 bit floats


def top_scores(queries: np.ndarray, own: np.ndarray, keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one shard for each query, ties to the smaller id, as places of queries, places of rows and scores.

    Rows lie in id order; the row with a query's ``own`` key is left out.
    """
    q, v = queries.astype(float), vectors.astype(float)
    kind = float if q.shape[1] * np.abs(q).max() * np.abs(v).max() < LARGEST else object
    lengths = np.sqrt((q * q).sum(1).max() * (v * v).sum(1).max())  # no part of a score is larger
    q, v = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(v), BLOCK)
    bounds = np.maximum(q, 0) @ np.maximum.reduceat(v, starts).T + np.minimum(q, 0) @ np.minimum.reduceat(v, starts).T
    if kind is float and lengths < LARGEST_SHORT:
        q, v = q.astype("f4"), v.astype("f4")
    self_row = np.full(len(q), -1)
    _, asking, row = np.intersect1d(own, keys, assume_unique=True, return_indices=True)
    self_row[asking] = row
    least = np.full(len(q), -np.inf, kind)  # the k-th best score so far
    at, rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
    for b, start in enumerate(starts):
        near = np.flatnonzero(bounds[:, b] > least)  # an equal score of a later row has the larger id
        if not len(near):
            continue
        found = q[near] @ v[start: start + BLOCK].T
        mine = np.flatnonzero((self_row[near] >= start) & (self_row[near] < start + BLOCK))
        found[mine, self_row[near[mine]] - start] = -np.inf
        better = found > least[near][:, None]
        if found.shape[1] > k and (new := np.flatnonzero(least[near] == -np.inf)).size:
            better[new] &= found[new] >= np.partition(found[new], -k, axis=1)[:, -k:][:, :1]
        i, j = np.nonzero(better)
        at, rows, scores = np.append(at, near[i]), np.append(rows, start + j), np.append(scores, found[i, j].astype(kind))
        order = np.lexsort((ids[rows], -np.unique(scores, return_inverse=True)[1], at))
        at, rows, scores = at[order], rows[order], scores[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        least[at[place == k - 1]] = scores[place == k - 1]
        at, rows, scores = (x[place < k] for x in (at, rows, scores))
    return at, rows, scores


def shards(vectors: DataFrame, parts: int, most: int) -> DataFrame:
    """Groups of vectors (key, id, vector) in id order as binary matrices: about ``parts``, of ``most`` components at most."""
    def packed(number, keys, ids, lists):
        width = max(map(len, lists))
        matrix = np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in lists], "<i8")
        size = next(n for n in (2, 4, 8) if n == 8 or (matrix.min() >= -(1 << 8 * n - 1) and matrix.max() < 1 << 8 * n - 1))
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([number], pa.int64()), "width": pa.array([width], pa.int64()), "size": pa.array([size], pa.int64()),
            "keys": [np.array(keys, "<i8").tobytes()], "ids": [np.array(ids, "<i8").tobytes()],
            "matrix": [matrix.astype(f"<i{size}").tobytes()]})

    def run(batches):
        number, keys, ids, lists, width = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            column = batch.column("vector")
            values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            for key, own, vector in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(),
                                        np.split(values, ends[:-1]), strict=True):
                if lists and max(width, len(vector)) * (len(lists) + 1) > most:
                    yield packed(number, keys, ids, lists)
                    number, keys, ids, lists, width = number + 1, [], [], [], 0
                keys.append(key), ids.append(own), lists.append(vector)
                width = max(width, len(vector))
        if lists:
            yield packed(number, keys, ids, lists)

    return (vectors.repartitionByRange(parts, "id").sortWithinPartitions("id")
            .mapInArrow(run, "shard bigint, width bigint, size bigint, keys binary, ids binary, matrix binary"))


def top_k(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows of highest inner product.

    Components x become floor(scale * x). Columns: ``query_id``, ``rank`` (from 1),
    ``id_col``, ``score``. Rows without an id, and vectors that are NULL, empty or hold
    NULL or non-finite components, take no part. Different vectors with one id are rows of
    their own, each searched and found; whole rows that repeat count once. Missing components of shorter vectors count as 0. Scores beyond 64 bits
    are cut to the largest number.
    """
    folder = new_run_dir(table.sparkSession, "vectors")
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    vector = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("bigint"))
    rows = usable.select(F.col(id_col).cast("bigint").alias("id"), is_query.alias("asks"), vector.alias("vector")).distinct()
    rows = write_table(rows.withColumn("key", F.monotonically_increasing_id()), f"{folder}/rows")
    total = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"), F.max(F.size("vector")).alias("width")).first()
    width = total.width or 1
    parts = max(min(SHARDS, total.rows // LEAST), total.rows * width // SHARD) + 1
    index = write_table(shards(rows.select("key", "id", "vector"), parts, SHARD), f"{folder}/index")
    asked = shards(rows.where("asks").select("key", "id", "vector"), total.asking * width // ASKED + 1, ASKED)
    asked = asked.drop("shard").toDF("q_width", "q_size", "q_keys", "q_ids", "q_matrix")
    asked = asked.crossJoin(F.broadcast(index.select("shard")))  # one number per shard

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                keys, ids, own, asking = (np.frombuffer(row[n], "<i8") for n in ("keys", "ids", "q_keys", "q_ids"))
                v = np.frombuffer(row["matrix"], f"<i{row['size']}").reshape(-1, row["width"])
                q = np.frombuffer(row["q_matrix"], f"<i{row['q_size']}").reshape(-1, row["q_width"])
                width = min(v.shape[1], q.shape[1])
                for start in range(0, len(q), TOGETHER):
                    some = slice(start, start + TOGETHER)
                    at, found, scores = top_scores(q[some, :width], own[some], keys, ids, v[:, :width], k)
                    scores = [max(-(1 << 63), min(int(s), (1 << 63) - 1)) for s in scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (own[some][at], asking[some][at], ids[found], scores)],
                                                     ["query_key", "query_id", "id", "score"])

    # More partitions than shards, so that few shards share a task.
    found = (asked.repartition(3 * parts, "shard").join(index.repartition(3 * parts, "shard"), "shard")
             .mapInArrow(search, "query_key bigint, query_id bigint, id bigint, score bigint"))
    place = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
