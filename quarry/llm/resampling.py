"""Draw documents that resemble a target collection, by importance weights over hashed n-grams.

Features are runs of one to three words, hashed into buckets. A bucket's gain is the log
ratio of its share among the target's features and among the corpus's; a document's weight
is the sum of gains over its features. A random number that only depends on the id is added
(the Gumbel trick), so taking the highest scores draws without replacement in proportion to
the weights.

Within a batch, n-grams are interned in an open-addressed table: all occurrences look for
their slot at once, by the xxhash64 of their bytes, and share a slot only if the bytes are
equal. Buckets are then computed once per slot, and gains are gathered by slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.digests import crc32, longs, xxhash64
from quarry.llm.words import Words, find_words, text_parts
from quarry.operators.relational import dense_keys
from quarry.session import new_run_dir, write_table

BATCH = 1 << 15  # words whose n-grams one table interns: its arrays fit a core's cache
LAST_BYTES = np.array([0] + [(1 << 8 * k) - 1 for k in range(1, 8)] + [(1 << 64) - 1], np.uint64)


class NgramTable:
    """Distinct byte strings of a buffer: ``slots`` names the string of each occurrence, ``counts`` how often each occurs."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.longs, self.starts, self.lengths = data, longs(data), starts, ends - starts
        keys = xxhash64(data, starts, self.lengths)
        size = 1 << (2 * len(starts)).bit_length()
        owner = np.full(size, -1, np.int64)
        places = (keys & np.uint64(size - 1)).astype(np.int64)
        seeking = np.arange(len(starts))
        while len(seeking):
            at = places[seeking]
            free = owner[at] < 0
            owner[at[free]] = seeking[free]  # of several newcomers, one takes the place
            holder = owner[at]
            there = keys[holder] == keys[seeking]
            there[there] = self._equal(holder[there], seeking[there])
            seeking = seeking[~there]
            places[seeking] = (places[seeking] + 1) & (size - 1)
        used = owner >= 0
        self.slots = (np.cumsum(used) - 1)[places]
        self.first = owner[used]
        self.counts = np.bincount(self.slots, minlength=len(self.first))

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether occurrences ``a`` and ``b`` have the same bytes, compared eight at a time."""
        out = self.lengths[a] == self.lengths[b]
        left = np.flatnonzero(out & (a != b))
        done = 0
        while len(left):
            x, y = a[left], b[left]
            rest = self.lengths[x] - done
            differs = (self.longs[self.starts[x] + done] ^ self.longs[self.starts[y] + done]) & LAST_BYTES[np.minimum(rest, 8)]
            out[left[differs != 0]] = False
            left = left[(differs == 0) & (rest > 8)]
            done += 8
        return out

    def buckets(self, buckets: int) -> np.ndarray:
        """The bucket of each distinct string."""
        return crc32(self.data, self.starts[self.first], self.lengths[self.first]).astype(np.int64) % buckets


def ngram_tables(words: Words, longest: int) -> Iterator[tuple[np.ndarray, NgramTable]]:
    """Tables over the n-grams of a batch of texts, with the text that each occurrence belongs to."""
    total = len(words.row)
    for start in range(0, total, BATCH):
        first = np.arange(start, min(start + BATCH, total))
        found = []
        for n in range(1, longest + 1):
            first = first[first + n <= total]
            first = first[words.row[first] == words.row[first + n - 1]]
            found.append((first, first + n - 1))
        first, last = (np.concatenate(side) for side in zip(*found, strict=True))
        yield words.row[first], NgramTable(words.data, words.starts[first], words.ends[last])


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """Features of a whole table per bucket. At most ``buckets`` numbers reach the driver."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for part in text_parts(batches, "text"):
            for _, table in ngram_tables(find_words(part.column("text")), longest):
                total += np.bincount(table.buckets(buckets), table.counts, buckets).astype(np.int64)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    found = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares per bucket, rounded down."""
    size = len(target)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """Words, features and weight of every document."""
    def run(batches):
        for part in text_parts(batches, "text"):
            words = find_words(part.column("text"))
            features, weight = np.zeros(words.rows, np.int64), np.zeros(words.rows, np.int64)
            for row, table in ngram_tables(words, longest):
                gained = gains[table.buckets(len(gains))][table.slots]
                features += np.bincount(row, minlength=words.rows)
                weight += np.bincount(row, gained, words.rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, (words.counts(), features, weight))], ["id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("id", id_col)


def chance(key: Column, seed: int) -> Column:
    """A Gumbel number in thousandths, rounded down, that only depends on ``key`` and ``seed``."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, longest: int = 3,
             buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rank the ``percent`` % of documents that a draw towards ``target`` takes.

    Returns every document once: ``id_col``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1 in order of the draw, NULL if not drawn). Only documents
    of at least ``least_words`` words can be drawn. NULL and empty texts have no features and
    weight 0; repeated rows are documents of their own; a NULL id counts as an empty one.
    Equal scores go to the smaller id. Empty tables, of either side, are allowed.
    """
    folder = new_run_dir(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(target, text_col, longest, buckets), bucket_counts(docs, text_col, longest, buckets))
    scored = weigh(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + chance(F.col(id_col), seed))
    scored = write_table(scored, f"{folder}/scored")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last(id_col), "row"]
    ranked = dense_keys(scored.where(able).withColumn("row", F.monotonically_increasing_id()), order, "place").drop("row")
    place = F.when(F.col("place") <= drawn, F.col("place"))
    return ranked.withColumn("rank", place).drop("place").unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("bigint")))
