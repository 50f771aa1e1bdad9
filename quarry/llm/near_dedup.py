"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents of equal word-shingle sets form one class. Classes whose signatures agree on a
band are candidates; their signatures are compared in batches, and a pair is dropped as
soon as the posterior probability of reaching the similarity limit falls below a chosen
miss probability. Survivors are confirmed on their full sets. Only components matter, so
a bucket first compares all members with its smallest one. Where members are then still in
different components, their signatures are compared block by block, and only pairs that
pass the sequential test leave a block. These members carry one more batch, a long sketch
of single bits, which rules out most pairs just below the limit.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import text_slices
from quarry.session import new_run_dir, write_table

BANDS, ROWS = 24, 5
HASHES = BANDS * ROWS
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, HASHES), np.uint64) | np.uint64(1)
SKETCH = 2048  # one-bit hashes in the last batch for members of open buckets
SKETCH_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, SKETCH), np.uint64) | np.uint64(1)
BLOCK = 256  # members of a bucket that one row holds


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_set(text: str, size: int, known: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a text.

    Words are split at ASCII white space and lower-cased in A-Z. A shorter text is one
    shingle; a text without words has none. ``known`` keeps powers between calls.
    """
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(known.get("up", ())) < len(data):
        known["up"], known["down"] = powers(BASE, 2 * len(data)), powers(UNBASE, 2 * len(data))
    sums = np.cumsum((data + np.uint64(1)) * known["up"][: len(data)])
    words = mix((sums[ends - 1] - sums[starts - 1]) * known["down"][starts] + (ends - starts).astype(np.uint64))
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = mix(total * BASE + words[k: k + count])
    return np.unique(total)


def signature(shingles: np.ndarray, seeds: np.ndarray = SEEDS) -> np.ndarray:
    """Minimum of each hash function over a set."""
    low, step = np.full(seeds.shape[1], np.iinfo(np.uint64).max, np.uint64), (1 << 16) // seeds.shape[1]
    for start in range(0, len(shingles), step):
        low = np.minimum(low, (shingles[start: start + step, None] * seeds[0] + seeds[1]).min(0))
    return mix(low)


def least_equal(n: int, threshold: float, miss: float, chance: float = 0.0) -> int:
    """The fewest equal hashes of ``n`` that keep P(similarity >= threshold) at ``miss`` or above.

    The prior of the similarity is uniform. Hashes of different minima agree with
    probability ``chance``: a half for single bits, next to none for long ones.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    equal, other = np.log(chance + (1 - chance) * s), np.log((1 - chance) * (1 - s))

    def likely(m: int) -> bool:
        log = m * equal + (n - m) * other
        density = np.exp(log - log.max())
        return density[s >= threshold].sum() / density.sum() >= miss

    return next(m for m in range(n + 1) if likely(m))


def least_matches(threshold: float, miss: float, batch: int = BANDS) -> list[int]:
    """The fewest equal hashes after each batch of a signature."""
    return [least_equal(n, threshold, miss) for n in range(batch, HASHES + 1, batch)]


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Per row of (id, text): number of shingles, key of the shingle set, band buckets and signature."""
    def run(batches):
        known = {}
        bands = np.arange(BANDS, dtype=np.uint64)
        for part, texts in text_slices(batches, "text"):
            rows = {"n_shingles": [], "set_key": [], "buckets": [], "signature": []}
            for text in texts:
                found = shingle_set(text, size, known)
                sig = signature(found)
                key = bands
                for column in sig.reshape(BANDS, ROWS).T:
                    key = mix(key * BASE + column)
                rows["n_shingles"].append(len(found))
                rows["set_key"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows["buckets"].append(key.view(np.int64))
                rows["signature"].append(sig.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, rows.values())], ["id", *rows])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"id {kind}, n_shingles bigint, set_key binary, buckets array<bigint>, signature binary")


def full_sets(texts: DataFrame, size: int) -> DataFrame:
    """Per row of (set_key, text): the whole shingle set as bytes."""
    def run(batches):
        known = {}
        for _, rows in text_slices(batches, "text"):
            sets = [shingle_set(t, size, known).tobytes() for t in rows]
            yield pa.RecordBatch.from_pydict(
                {"set_key": [hashlib.blake2b(s, digest_size=16).digest() for s in sets], "shingles": sets})

    return texts.mapInArrow(run, "set_key binary, shingles binary")


def sketches(sets: DataFrame) -> DataFrame:
    """Per shingle set, one bit of each of SKETCH minimum hashes."""
    def run(batches):
        for part in batches:
            bits = [np.packbits((signature(np.frombuffer(s.as_py(), np.uint64), SKETCH_SEEDS) & np.uint64(1)).astype(bool))
                    .tobytes() for s in part.column("shingles")]
            yield pa.RecordBatch.from_arrays([part.column("set_key"), pa.array(bits, pa.binary())], ["set_key", "sketch"])

    return sets.select("set_key", "shingles").mapInArrow(run, "set_key binary, sketch binary")


def passing(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, needed: list[int]) -> np.ndarray:
    """Positions of the pairs (a[left], b[right]) of signatures that pass every batch of the sequential test."""
    alive, same = np.arange(len(left)), np.zeros(len(left), np.int64)
    for turn, least in enumerate(needed):
        cut = slice(turn * BANDS, (turn + 1) * BANDS)
        same[alive] += (a[left[alive], cut] == b[right[alive], cut]).sum(1)
        alive = alive[same[alive] >= least]
    return alive


def signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


def star_pairs(members: DataFrame, classes: DataFrame, needed: list[int]) -> DataFrame:
    """Likely pairs of each bucket's smallest member with the others."""
    def run(batches):
        for part in batches:
            a, b, at = signatures(part.column("sa")), signatures(part.column("sb")), np.arange(part.num_rows)
            yield part.select(["a", "b"]).take(pa.array(passing(a, b, at, at, needed)))

    pairs = members.where("set_key <> center").select(F.col("center").alias("a"), F.col("set_key").alias("b")).distinct()
    return with_both(pairs, classes, "signature", ("sa", "sb")).mapInArrow(run, "a binary, b binary")


def open_pairs(members: DataFrame, classes: DataFrame, bits: DataFrame, needed: list[int], equal_bits: int) -> DataFrame:
    """Likely pairs of members of one bucket whose components (``root``) differ.

    A likely pair passes the sequential test and agrees on ``equal_bits`` of its sketches
    (``bits``). A row holds two blocks of at most about BLOCK members. A pair is tested in the first
    band on which it agrees, so no pair appears twice.
    """
    def run(batches):
        for part in batches:
            out = []
            for band, same_block, left, right in zip(*(part.column(c).to_pylist() for c in (
                    "band", "same", "left", "right")), strict=True):
                a, b = (np.frombuffer(b"".join(m["signature"] for m in side), "<u2").reshape(-1, HASHES)
                        for side in (left, right))
                ra, rb = (np.frombuffer(b"".join(m["root"] for m in side), "<u8").reshape(-1, 2) for side in (left, right))
                apart = (ra[:, None] != rb[None]).any(2)
                i, j = np.nonzero(np.triu(apart, 1) if same_block else apart)
                keep = passing(a, b, i, j, needed)
                i, j = i[keep], j[keep]
                agree = (a[i] == b[j]).reshape(-1, BANDS, ROWS).all(2)
                first = agree.argmax(1) == band
                i, j = i[first], j[first]
                x, y = (np.frombuffer(b"".join(m["sketch"] for m in side), "<u8").reshape(-1, SKETCH // 64)
                        for side in (left, right))
                near = np.bitwise_count(x[i] ^ y[j]).sum(1, dtype=np.int64) <= SKETCH - equal_bits
                out += [(left[x]["set_key"], right[y]["set_key"]) for x, y in zip(i[near], j[near], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.binary()) for k in (0, 1)], ["a", "b"])

    block = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("n") / BLOCK))
    blocks = (members.join(classes.select("set_key", "signature"), "set_key").join(bits, "set_key")
              .withColumn("block", block).groupBy("bucket", "band", "block")
              .agg(F.collect_list(F.struct("set_key", "root", "signature", "sketch")).alias("side")))
    others = blocks.select("bucket", "band", F.col("block").alias("other"), F.col("side").alias("right"))
    return (blocks.join(others, ["bucket", "band"]).where("block <= other")
            .select("band", (F.col("block") == F.col("other")).alias("same"), F.col("side").alias("left"), "right")
            .mapInArrow(run, "a binary, b binary"))


def with_both(frame: DataFrame, table: DataFrame, column: str, names: tuple[str, str]) -> DataFrame:
    """Pairs (a, b) with a column of both members."""
    for side, name in zip("ab", names, strict=True):
        frame = frame.join(table.select(F.col("set_key").alias(side), F.col(column).alias(name)), side)
    return frame.select("a", "b", *names)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys that reach the limit on their full sets."""
    def exact(batches):
        for part in batches:
            keep = []
            for i, (x, y) in enumerate(zip(part.column("xa"), part.column("xb"), strict=True)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    keep.append(i)
            yield part.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return with_both(pairs, sets, "shingles", ("xa", "xb")).mapInArrow(exact, "a binary, b binary")


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest key of the component of every linked key: rows (``set_key``, ``root``).

    Each turn hangs the neighbours of every key on the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing moves. Every turn is a written table.
    """
    edges, before, turn = links.select("a", "b"), None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = (down.join(low, "a").select("b", "low").union(low)).where("b <> low").distinct().toDF("a", "b")
        edges = write_table(edges, f"{folder}/turn-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("set_key", "root")
        before, turn = state, turn + 1


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5, miss: float = 1e-4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when at least ``percent`` % of their joint shingles are common;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    document that has it. A NULL or empty text is linked with nothing. Repeated rows
    belong together; a NULL id never names a component that has another id.
    """
    folder = new_run_dir(docs.sparkSession, "near-dedup")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = write_table(fingerprints(source, shingle), f"{folder}/fingerprints")
    classes = write_table(
        prints.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("id").alias("id"), F.any_value("buckets").alias("buckets"),
            F.any_value("signature").alias("signature")), f"{folder}/classes")
    listed = classes.select("set_key", F.posexplode("buckets").alias("band", "bucket"))
    shared = listed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_key").alias("center")).where("n > 1")
    members = write_table(listed.join(shared, "bucket"), f"{folder}/members")
    wanted = members.select("set_key").distinct().join(classes.select("set_key", "id"), "set_key").select("id").distinct()
    sets = write_table(full_sets(source.join(wanted, source.id.eqNullSafe(wanted.id), "left_semi"), shingle)
                       .dropDuplicates(["set_key"]), f"{folder}/sets")

    needed = least_matches(percent / 100, miss)
    stars = write_table(confirmed(star_pairs(members, classes, needed), sets, percent), f"{folder}/stars")
    roots = components(stars, f"{folder}/star-components")
    placed = members.where("n > 2").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    still = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    placed = write_table(placed.join(still.select("bucket"), "bucket", "left_semi"), f"{folder}/open")
    bits = write_table(sketches(sets.join(placed.select("set_key").distinct(), "set_key")), f"{folder}/sketches")
    likely = open_pairs(placed, classes, bits, needed, least_equal(SKETCH, percent / 100, miss, chance=0.5))
    rest = write_table(confirmed(likely, sets, percent), f"{folder}/rest")
    roots = components(stars.union(rest), f"{folder}/components")

    placed = classes.select("set_key", "id").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    named = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    owner = placed.join(named, "root").select("set_key", "component_id")
    out = prints.select("id", "n_shingles", "set_key").join(owner, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
