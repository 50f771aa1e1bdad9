"""Document fingerprints that keep edit distance: a randomised embedding into Hamming space.

A walk shared by all documents reads the text and writes a longer string: at each output
position the current character is written, and a random bit that depends only on position
and character decides whether to move on. After an insertion or deletion two walks soon
meet again, so few edits change few output positions. The fingerprint samples the output
at shared positions, equally many in each doubling of length, and the likeness of two
fingerprints weighs each sample by the stretch of text that it stands for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.near_dedup import BASE, mix, powers
from quarry.session import new_run_dir

PERIOD, CLASSES, PER_OCTAVE, OCTAVES = 4096, 64, 32, 36
KEY_BYTES = 16  # of a SHA-256; enough to tell any number of texts apart
BANDS, BANDED, STRIDE, DIGITS = 8, 6, 2, 10  # bands in each of the last octaves, those octaves, and the samples of a band
PAIR_BINS = 256  # counts of character pairs that each text carries
SLICES = 4  # steps that shuffle whole texts or all buckets do so for one slice at a time, to need less disk
PIECE = 1 << 24  # bytes of the texts that are walked together, unless a single text has more
LENGTHS = 1.25  # texts of a bucket differ in length by this factor at most


def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps of the walk by class and position, sampled positions and their weights."""
    rng = np.random.default_rng(11)
    moves = rng.random((CLASSES, 2 * PERIOD)) < 0.5
    moves[:, PERIOD:] = moves[:, :PERIOD]
    moves[:, -1] = True
    step = np.ones((CLASSES, 2 * PERIOD), np.int64)
    for j in range(2 * PERIOD - 2, -1, -1):
        step[:, j] = np.where(moves[:, j], 1, step[:, j + 1] + 1)
    low = 1 << np.arange(OCTAVES)
    samples = np.concatenate([np.arange(PER_OCTAVE)] + [
        np.sort(rng.integers(a, 2 * a, PER_OCTAVE)) for a in low if a >= PER_OCTAVE])
    weights = np.concatenate([np.ones(PER_OCTAVE)] + [np.full(PER_OCTAVE, a / PER_OCTAVE) for a in low if a >= PER_OCTAVE])
    return step[:, :PERIOD].ravel().astype(np.int32), samples, weights


STEP, SAMPLES, WEIGHTS = tables()
SHIFTS = np.random.default_rng(5).random((OCTAVES, BANDS))
STARTS = ((1 + np.random.default_rng(17).random((OCTAVES, BANDS))) * (1 << np.arange(OCTAVES))[:, None]).astype(np.int64)


def walks(texts: list[str], begins: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, a number for each character and the output position where the walk leaves it. All walks move together.

    ``begins`` are the output positions where the walks start, 0 by default.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(texts) else lengths
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    mixed = (codes * np.uint32(2654435761)) >> np.uint32(16)
    kinds = (mixed % CLASSES).astype(np.int32) * PERIOD
    ends = np.zeros(len(codes), np.int32)
    at, place = starts[order], np.array(begins or [0] * len(texts), np.int32)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for n in active:
        place = place[:n]
        place = place + STEP[kinds[at[:n]] + place % PERIOD]
        ends[at[:n]] = place
        at = at[:n] + 1
    for start, length in zip(starts, lengths, strict=True):
        yield mixed[start: start + length], ends[start: start + length]


def sampled(codes: np.ndarray, walk: np.ndarray) -> str:
    """One hexadecimal digit per sampled position of a walk; an empty text has none."""
    if not len(walk):
        return ""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)
    read = codes[np.searchsorted(walk, SAMPLES[: np.searchsorted(SAMPLES, walk[-1])], side="right")]
    return digits[(read >> np.uint32(6)) & np.uint32(15)].tobytes().decode()


def fingerprints(texts: list[str]) -> list[str]:
    return [sampled(*w) for w in walks(texts)]


def bands(codes: np.ndarray, walk: np.ndarray) -> np.ndarray:
    """Buckets of a text: one per band of neighbouring samples in the last octaves of its walk.

    Edits disturb a walk for a stretch, so the samples of a band lie close together. Texts of
    one bucket are of similar length, with other limits in each band.
    """
    if not len(walk):
        return np.zeros(0, np.int64)
    last = int(walk[-1]).bit_length() - 1
    octaves = np.arange(max(0, last + 1 - BANDED), last + 1)
    starts, shifts = STARTS[octaves].ravel(), SHIFTS[octaves].ravel()
    names = (octaves[:, None] * BANDS + np.arange(BANDS)).ravel()
    inside = starts + STRIDE * DIGITS <= walk[-1]
    if not inside.any():  # a very short text: its beginning
        starts, shifts, names, inside = np.zeros(1, np.int64), shifts[:1], names[:1], np.ones(1, bool)
    starts, shifts, names = starts[inside], shifts[inside], names[inside]
    at = np.minimum(starts[:, None] + STRIDE * np.arange(DIGITS), walk[-1] - 1).astype(np.int32)
    read = codes[np.searchsorted(walk, at, side="right")]
    sizes = np.floor(np.log(len(walk)) / np.log(LENGTHS) + shifts).astype(np.uint64)
    key = mix(mix(names.astype(np.uint64) * BASE + sizes) + (mix(read + BASE) * powers(BASE, DIGITS)[1:]).sum(1))
    return key.view(np.int64)


def likeness(a: str, b: str) -> float:
    """Weighted share of equal samples, 0 to 1; 1 for equal fingerprints, also for two empty ones."""
    if a == b:
        return 1.0
    short, long = sorted((a, b), key=len)
    x, y = np.frombuffer(short.encode(), np.uint8), np.frombuffer(long.encode(), np.uint8)
    return float((WEIGHTS[: len(x)] * (x == y[: len(x)])).sum() / WEIGHTS[: len(y)].sum())


def grams(text: str, size: int, bins: int) -> np.ndarray:
    """How many runs of ``size`` characters of a text fall in each of ``bins`` bins; one edit changes 2 * size counts at most."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    count = max(len(codes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * BASE + codes[k: k + count] + np.uint64(1)
    return np.bincount((mix(total) % np.uint64(bins)).astype(np.int64), minlength=bins)


def edited_prints(texts: list[str], donors: list[str], known: list[tuple[np.ndarray, np.ndarray]]) -> list[str]:
    """Fingerprints of the edited texts. Each walk goes on where the ``known`` one leaves the kept part of the text."""
    kept = [(codes[: len(t) - len(t) // 3], ends[: len(t) - len(t) // 3]) for t, (codes, ends) in zip(texts, known, strict=False)]
    heads = walks([d[: len(t) // 3] for t, d in zip(texts, donors, strict=True)], [int(e[-1]) if len(e) else 0 for _, e in kept])
    return [sampled(*map(np.concatenate, zip(k, h, strict=True))) for k, h in zip(kept, heads, strict=True)]


def edited(text: str, donor: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``donor``."""
    third = len(text) // 3
    return text[: len(text) - third] + donor[:third]


COLUMNS = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
           "near_edited": pa.float64(), "near_next": pa.float64(), "text_key": pa.binary(), "bands": pa.list_(pa.int64()),
           "pairs": pa.binary()}
SCHEMA = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
          "near_next double, text_key binary, bands array<bigint>, pairs binary")


def compared(chain: list[str]) -> list[list]:
    """The result columns for all texts of a chain but the last, each compared with the one after it."""
    texts = chain[:-1]
    changed = [edited(t, d) for t, d in zip(texts, chain[1:], strict=True)]
    known = list(walks(chain))
    own, buckets = zip(*((sampled(*w), bands(*w)) for w in known), strict=True)
    new = edited_prints(texts, chain[1:], known)
    return [[len(t) for t in texts], [hashlib.sha256(t.encode()).hexdigest() for t in changed], own[:-1], new,
            [likeness(a, b) for a, b in zip(own, new, strict=False)], [likeness(a, b) for a, b in pairwise(own)],
            [hashlib.sha256(t.encode()).digest()[:KEY_BYTES] for t in texts], buckets[:-1],
            [np.minimum(grams(t, 2, PAIR_BINS), 65535).astype("<u2").tobytes() for t in texts]]


def write_compact(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` and return the table read back, with as little disk as possible.

    Shuffle files go as soon as the table that they were made for is stored.
    """
    setting, spark = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", df.sparkSession
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.parquet(path)


def write_slices(parts: Iterable[DataFrame], path: str) -> DataFrame:
    """Write ``parts`` one after the other below ``path`` and return all their rows; only one has shuffle files at a time."""
    paths = []
    for k, part in enumerate(parts):
        paths.append(f"{path}/{k}")
        write_compact(part, paths[-1])
    return part.sparkSession.read.parquet(*paths)


def slices(df: DataFrame, column: str, number: int = SLICES) -> list[DataFrame]:
    """The rows in ``number`` parts; equal values of ``column`` stay together."""
    return [df.where(F.pmod(F.xxhash64(column), F.lit(number)) == k) for k in range(number)]


def id_slices(df: DataFrame) -> list[DataFrame]:
    """The rows in up to SLICES parts of descending ``id``, with NULL ids in the last one. Equal ids stay together."""
    ranges = df.select("id").where("id is not null").repartitionByRange(SLICES, F.desc("id")).withColumn("part", F.spark_partition_id())
    lows = [r.low for r in ranges.groupBy("part").agg(F.min("id").alias("low")).orderBy(F.desc("low")).collect()]
    step = max(1, -(-len(lows) // SLICES))
    parts, rest = [], df
    for low in lows[step - 1:-1:step]:
        parts.append(rest.where(F.col("id") >= F.lit(low)))
        rest = df.where(F.col("id").isNull() | (F.col("id") < F.lit(low)))
    return [*parts, rest]


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about PIECE bytes, so that long texts take no more memory than short ones."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // PIECE, prepend=0)) + 1
    for start, stop in pairwise(np.unique([0, *cuts, batch.num_rows]).tolist()):
        yield batch.slice(start, stop - start)


def edit_probe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, its edited text and its successor in descending id order.

    ``text_key`` holds the first KEY_BYTES bytes of the text's SHA-256, ``bands`` its buckets,
    ``pairs`` its counts of character pairs.

    The successor of the last document is the first. NULL texts count as empty; NULL ids
    come last, repeated ids follow each other by text. Documents are sorted by ranges, one
    slice of the ids after the other; only the first and last text of each range meet in a
    second, small step.
    """
    folder = new_run_dir(docs.sparkSession, "edit-fingerprints")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    names = ["id", *COLUMNS, "first_text", "last_text"]

    def rows(ids, found, first=None, last=None):
        n = len(ids)
        columns = [pa.array(v, t) if found else pa.nulls(n, t)
                   for v, t in zip(found or COLUMNS, COLUMNS.values(), strict=True)]
        return pa.RecordBatch.from_arrays([ids, *columns, pa.array([first] * n, pa.string()), pa.array([last] * n, pa.string())], names)

    def run(batches):
        first, held = None, None
        for batch in batches:
            for piece in pieces(batch):
                ids, texts = piece.column("id"), piece.column("text").to_pylist()
                first = texts[0] if first is None else first
                if held:
                    ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
                if len(texts) > 1:
                    yield rows(ids[:-1], compared(texts))
                held = ids[-1:], texts[-1]
        if held:
            yield rows(held[0], None, first, held[1])

    descending = F.desc_nulls_last("id")
    done = write_slices((part.repartitionByRange(descending).sortWithinPartitions(descending, "text")
                         .mapInArrow(run, f"id {kind}, {SCHEMA}, first_text string, last_text string")
                         for part in id_slices(source)), f"{folder}/ranges")
    # One row per range of documents: its last text meets the first text of the next range. No id is in two ranges.
    seams = done.where("last_text is not null").select("id", "first_text", "last_text")
    by_range = Window.orderBy(descending)
    whole = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seams = seams.select("id", "last_text", F.coalesce(F.lead("first_text").over(by_range),
                                                       F.first("first_text").over(whole)).alias("donor"))

    def join(batches):
        for batch in batches:
            for i, (last, donor) in enumerate(zip(batch.column("last_text").to_pylist(), batch.column("donor").to_pylist(), strict=True)):
                yield rows(batch.column("id").slice(i, 1), compared([last, donor])).select(names[:-2])

    out = done.where("last_text is null").select(names[:-2]).union(seams.mapInArrow(join, f"id {kind}, {SCHEMA}"))
    return out.withColumnRenamed("id", id_col)
