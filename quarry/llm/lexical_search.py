"""Exact ranked search of words without random access.

Documents lie in parts; each part keeps one list of postings per term, sorted by impact (the
share of the score that the term gives the document). A query reads its lists from the top,
all to the same depth. What was read gives a document its lower bound; the last impact of
each list in which it has not turned up yet bounds what may still come. Reading goes on until
no other document can reach the k-th best, ties included, and the bounds of those that can
have met, so that their scores are final.

Parts are searched in two turns. The k-th best score of the first turn is a lower bound for
every later part, which then mostly returns nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import Words, find_words, text_parts
from quarry.session import new_run_dir, write_table

FIRST_DEPTH = 64         # postings read from each list before bounds are compared
PART = 1 << 16           # documents whose lists are searched together
QUERY_BYTES = 8 << 20    # text of the queries that one run over the documents answers


def word_strings(words: Words) -> np.ndarray:
    """Each word as a byte string."""
    raw = words.data.tobytes()
    return np.array([raw[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True)], object)


def query_terms(items: list[tuple]) -> tuple[dict[bytes, int], list[np.ndarray]]:
    """Numbered terms of all queries, and the numbers of each query's terms, once each."""
    known: dict[bytes, int] = {}
    words = find_words(pa.array([" ".join(t or "" for t in texts) for _, texts in items], pa.string()))
    numbers = np.array([known.setdefault(w, len(known)) for w in word_strings(words)], np.int64)
    return known, [np.unique(numbers[words.row == i]) for i in range(len(items))]


def count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document its number of words ``n`` and how often it holds each known term (``terms``, ``times``)."""
    def run(batches):
        for part in text_parts(batches, "text"):
            words = find_words(part.column("text"))
            numbers = np.fromiter((known.get(w, -1) for w in word_strings(words)), np.int64, len(words.row))
            there = numbers >= 0
            pairs, times = np.unique(words.row[there] * len(known) + numbers[there], return_counts=True)
            row, term = np.divmod(pairs, max(1, len(known)))
            ends = pa.array(np.searchsorted(row, np.arange(words.rows + 1)).astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words.counts()), *(pa.ListArray.from_arrays(ends, pa.array(v.astype("i4"))) for v in (term, times))],
                ["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, times array<int>")


def impacts(n: np.ndarray, times: np.ndarray, weight: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What a term that occurs ``times`` times adds to the score of a document of ``n`` words, in whole numbers."""
    m = 50 + (50 * n * documents) // words
    return weight * ((1_000_000_000 * times) // (1000 * times + 20 * m))


class Lists:
    """Postings of some documents, per term and sorted by impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, documents: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.documents = doc[order], impact[order], documents
        self.begin = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """The k best (document, score) of at least ``least``, ties to the smaller document."""
        starts, stops = self.begin[terms], self.begin[terms + 1]
        starts, stops = starts[stops > starts], stops[stops > starts]
        low = np.zeros(self.documents, np.int64)
        depth, at = FIRST_DEPTH, starts.copy()
        while True:
            to = np.minimum(starts + depth, stops)
            for a, b in zip(at, to, strict=True):
                low[self.doc[a:b]] += self.impact[a:b]
            at = to
            last = np.where(at < stops, self.impact[at - 1], 0)
            rest = np.full(self.documents, last.sum())  # what may still come, less what has turned up
            for a, b, value in zip(starts, at, last, strict=True):
                if value:
                    rest[self.doc[a:b]] -= value
            needed = max(least, int(np.partition(low, -k)[-k]) if self.documents >= k else 0, 1)
            able = np.flatnonzero(low + rest >= needed)
            if not rest[able].any():
                order = able[np.lexsort((able, -low[able]))][:k]
                return [(int(d), int(low[d])) for d in order]
            depth *= 4


def search(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int, least: np.ndarray) -> DataFrame:
    """The k best documents of each part for each query: ``query``, ``id`` and ``score``."""
    def parts(batches) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, PART):
                piece = batch.slice(start, PART)
                if rows + piece.num_rows > PART:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
                held.append(piece)
                rows += piece.num_rows
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        for part in parts(batches):
            part = part.sort_by("id").combine_chunks()
            ids, n = part.column("id"), part.column("n").to_numpy()
            doc = pc.list_parent_indices(part.column("terms")).to_numpy()
            term, times = (pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("terms", "times"))
            lists = Lists(term, doc, impacts(n[doc], times, weights[term], documents, words), len(weights), len(ids))
            found = [(q, d, s) for q, terms in enumerate(queries) for d, s in lists.best(terms, k, int(least[q]))]
            query, at, score = (pa.array([f[c] for f in found], pa.int64()) for c in range(3))
            yield pa.RecordBatch.from_arrays([query, ids.combine_chunks().take(at), score], ["query", "id", "score"])

    return counted.select("id", "n", "terms", "times").mapInArrow(run, "query bigint, id bigint, score bigint")


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query over all parts, with their ``rank``."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def answer(docs: DataFrame, items: list[tuple], k: int, folder: str) -> DataFrame:
    """The k best documents for each of ``items``, pairs of an id and the item's texts."""
    spark = docs.sparkSession
    known, queries = query_terms(items)
    turn = F.pmod(F.spark_partition_id(), F.lit(max(1, math.isqrt(docs.rdd.getNumPartitions())))) == 0
    counted = write_table(count_terms(docs, known).where("n > 0").withColumn("first", turn), f"{folder}/terms")
    documents, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(known), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        held[term] = n
    weights = np.floor(1000 * np.log((2.0 * documents + 2) / (2.0 * held + 1))).astype(np.int64)

    def turn_of(first: bool, least: np.ndarray) -> DataFrame:
        return search(counted.where(F.col("first") == first), queries, weights, documents, words, k, least)

    start = write_table(best_of(turn_of(True, np.zeros(len(items), np.int64)), k), f"{folder}/first")
    least = np.zeros(len(items), np.int64)
    for query, score in start.where(F.col("rank") == k).select("query", "score").collect():  # one row per query
        least[query] = score
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query bigint, item_id bigint")
    found = best_of(start.drop("rank").unionByName(turn_of(False, least)), k)
    return found.join(names, "query").select("item_id", "rank", "id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """For each item, the ``k`` documents that match its words best: ``item_col``, ``rank``, ``id_col``, ``score``.

    Every document with a word counts in the statistics, repeated rows each. Only scores
    above 0 appear, so items without a known word have no rows; equal scores go by ascending
    id, NULL ids last. Rows that share an item id are one item with the terms of all. NULL
    texts have no terms. Empty tables give an empty result. Items are answered in blocks of
    bounded text, so any number of them fits the driver.
    """
    folder = new_run_dir(docs.sparkSession, "lexical-search")
    text = F.col(text_col).cast("string")
    grouped = write_table(items.groupBy(F.col(item_col).cast("bigint").alias("item")).agg(F.collect_set(text).alias("texts")), f"{folder}/items")
    size = grouped.agg(F.sum(F.octet_length(F.array_join("texts", " ")))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"))
    out = None
    for block in range(blocks):
        rows = grouped.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found = answer(source, [(r.item, r.texts) for r in rows], k, f"{folder}/{block}")
        out = found if out is None else out.unionByName(found)
    return out.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
