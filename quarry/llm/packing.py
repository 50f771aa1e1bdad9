"""Pack tokenized documents into fixed windows with little padding.

Documents are cut at window length; what is left of each is a piece of 1 to
``window`` tokens. The histogram of piece lengths (at most ``window`` numbers) decides
everything: shallow combinations of lengths that fill a window exactly are weighted by
non-negative least squares against the histogram, rounded down, and the residual is
packed greedily. The resulting plan says, for the n-th piece of each length, which
sequence and offset it gets, so the pieces themselves are placed by a join and never
gathered anywhere.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.bpe import PRE_TOKEN, ByteBpe, text_slices
from quarry.session import new_run_dir, write_table

MAX_COMBINATIONS = 60_000
# White space as the pre-token pattern knows it, in runs too long for the compiled encoder's pattern search.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PLAN_SCHEMA = "length bigint, first bigint, last bigint, sequence_base bigint, offset bigint"


class FastIds:
    """Ids of whole texts from a byte-level vocabulary file, through a compiled encoder."""

    def __init__(self, path: str):
        spec = ByteBpe(path)
        self.special, self.special_split = spec.special, spec.special_split
        order = [int(i) for i in spec.first] + spec.merged.tolist()
        self.ids = np.array(order, "<u4")
        self.width = "<u2" if spec.size <= 1 << 16 else "<u4"  # how ids are stored
        ranks = {spec.token_bytes[i]: r for r, i in enumerate(order)}
        self.encoding = tiktoken.Encoding("pieces", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks,
                                          special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        pieces = self.special_split.split(text) if self.special_split else [text]
        out = [np.array([self.special[p]], "<u4") if p in self.special else
               self.ids[np.array(self._plain(p), np.int64)] for p in pieces]
        return out[0] if len(out) == 1 else np.concatenate(out)

    def _plain(self, text: str) -> list[int]:
        """Ranks of a text without special tokens.

        A run of white space is one pre-token, but for its last character if a word follows: that
        one begins the next pre-token. Long runs are cut out by this rule.
        """
        out, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            out += self.encoding.encode_ordinary(text[done: run.start()])
            out += self.encoding._encode_single_piece(text[run.start(): end])
            done = end
        return out + self.encoding.encode_ordinary(text[done:]) if done else self.encoding.encode_ordinary(text)


@lru_cache(maxsize=2)
def load(path: str) -> FastIds:
    return FastIds(path)


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of occurring lengths that fill ``window`` exactly, one row each (0: no third)."""
    there = np.flatnonzero(histogram[:window])
    there = there[there > 0]
    pairs = np.array([(a, window - a, 0) for a in there if 2 * a <= window and histogram[window - a]],
                     np.int64).reshape(-1, 3)
    stride = max(1, len(there) ** 2 // (6 * MAX_COMBINATIONS))
    found = [pairs]
    for a in there[::stride]:
        b = there[there >= a]
        c = window - a - b
        good = c >= b
        b, c = b[good], c[good]
        good = histogram[c] > 0
        found.append(np.stack([np.full(good.sum(), a), b[good], c[good]], 1))
    return np.concatenate(found)


def solve_counts(combos: np.ndarray, histogram: np.ndarray, turns: int = 200) -> np.ndarray:
    """Repeat counts x >= 0 that bring sum(x * combination) close to the histogram in the least-squares sense.

    Multiplicative updates keep every count non-negative without a projection.
    """
    if not len(combos):
        return np.zeros(0)
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0.0
    pull = target[combos].sum(1)
    x = target[combos[:, :2]].min(1) / 2 + 1e-9
    for _ in range(turns):
        made = np.bincount(combos.ravel(), np.repeat(x, 3), size)
        made[0] = 0.0
        x *= pull / np.maximum(made[combos].sum(1), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first, last, sequence_base, offset) that place every piece of the histogram.

    Piece number i of a length, first <= i < last, lies in sequence
    ``sequence_base + i - first`` at ``offset``.
    """
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    rows, sequences = [], 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            rows.append((length, int(used[length]), int(used[length]) + times, sequences, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequences += times

    combos = combinations(left, window)
    counts = np.floor(solve_counts(combos, left)).astype(np.int64)
    for k in np.argsort(-counts, kind="stable"):
        if counts[k] < 1:
            break
        lengths = [int(v) for v in combos[k] if v]
        need = Counter(lengths)
        times = min(int(counts[k]), *(int(left[v]) // n for v, n in need.items()))
        if times > 0:
            place(lengths, times)
    while len(there := np.flatnonzero(left)):
        room, need = window, Counter()
        while room and len(there := there[there <= room]):
            length = int(there[-1])
            need[length] = min(int(left[length]), room // length)
            room -= need[length] * length
            there = there[:-1]
        place(list(need.elements()), min(int(left[v]) // n for v, n in need.items()))
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, window: int, end_id: int, keep_ids: bool,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``window`` tokens, numbered per length within their partition."""
    def run(batches):
        part, seen, encoder = TaskContext.get().partitionId(), Counter(), load(tokenizer)
        for rows, texts in text_slices(batches, "text"):
            at, cols = [], {k: [] for k in ("start", "length", "ids_crc32", "doc_tokens", "nth")}
            bodies = []
            for i, text in enumerate(texts):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start: start + window]
                    at.append(i)
                    for name, v in zip(cols, (start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                              seen[len(piece)]), strict=True):
                        cols[name].append(v)
                    seen[len(piece)] += 1
                    if keep_ids:
                        bodies.append(piece)
            out = {"id": rows.column("id").take(pa.array(at, pa.int64()))}
            out |= {k: pa.array(v, pa.int64()) for k, v in cols.items()}
            out["part"] = pa.array([part] * len(at), pa.int64())
            if keep_ids:
                out["ids"] = pa.array([b.astype(encoder.width).tobytes() for b in bodies], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, nth bigint, part bigint"
              + ", ids binary" * keep_ids)
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def as_lists(df: DataFrame, tokenizer: str) -> DataFrame:
    """The table with its stored ``ids`` as lists of numbers."""
    def run(batches):
        width = np.dtype(load(tokenizer).width)
        for batch in batches:
            packed = batch.column("ids").cast(pa.large_binary())
            ends = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset: packed.offset + len(packed) + 1]
            data = packed.buffers()[2]
            ids = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]].view(width).astype("i4") if data else np.zeros(0, "i4")
            lists = pa.ListArray.from_arrays(pa.array(((ends - ends[0]) // width.itemsize).astype("i4")), pa.array(ids))
            yield pa.RecordBatch.from_arrays([lists if n == "ids" else batch.column(n) for n in batch.schema.names], batch.schema.names)

    schema = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())) if f.name == "ids" else f for f in df.schema])
    return df.mapInArrow(run, schema)


def place_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, keep_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """The result of :func:`pack_documents`, with ``ids`` as they are stored.

    Places follow from two tables of counts. Both are stored first, so the planner knows
    their sizes and, while they are small, brings them to the pieces instead of moving ids.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "packing")
    pieces = write_table(cut_documents(docs, tokenizer, window, end_id, keep_ids, id_col, text_col),
                         f"{run_dir}/pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = write_table(counts.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                         f"{run_dir}/starts")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in starts.groupBy("length").agg(F.sum("n")).collect():  # at most ``window`` rows
        histogram[length] = n
    plan = spark.createDataFrame(plan_sequences(histogram, window), PLAN_SCHEMA)
    number = F.col("before") + F.col("nth")
    numbered = pieces.join(starts.drop("n"), ["part", "length"]).withColumn("number", number)
    placed = numbered.join(F.broadcast(plan), "length").where(
        (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
    return placed.select(id_col, "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("sequence_base") + F.col("number") - F.col("first")).alias("sequence_id"),
                         "offset", *["ids"] * keep_ids)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, keep_ids: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document, one row per piece.

    Columns: ``id_col``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` (dense from 0), ``offset`` in the
    sequence and, with ``keep_ids``, the piece's ``ids``. Each document ends with
    ``end_id``, so an empty or NULL text is one piece of one token. Repeated rows are
    packed each. An empty table gives an empty result.
    """
    placed = place_pieces(docs, tokenizer, window, end_id, keep_ids, id_col, text_col)
    return as_lists(placed, tokenizer) if keep_ids else placed


def pack_sequences(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Whole sequences that hold every document: ``sequence_id``, ``n_tokens``, ``ids`` and ``doc_ids`` in order.

    Rows are treated as by :func:`pack_documents`. A sequence holds at most one window of
    tokens, so no group outgrows a task, and ids are moved once.
    """
    placed = place_pieces(docs, tokenizer, window, end_id, True, id_col, text_col)
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids", F.col(id_col).alias("doc"))))
    whole = placed.groupBy("sequence_id").agg(in_order.alias("p"), F.sum("length").alias("n_tokens"))
    joined = F.aggregate("p.ids", F.lit(b"").cast("binary"), lambda done, piece: F.concat(done, piece))
    return as_lists(whole.select("sequence_id", "n_tokens", joined.alias("ids"), F.col("p.doc").alias("doc_ids")), tokenizer)
