"""Classes of texts that are few edits apart, found by bands of sampled fingerprint positions.

Texts whose walks agree on all samples of a band share a bucket. Each member is first
compared with the smallest of its bucket. Where members are then still in different classes,
the bucket is split into blocks that meet pairwise. Only pairs that are alike by length,
counts of character pairs and fingerprint leave the blocks, and every link is confirmed by counting edits between the full texts.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.edit_fingerprint import KEY_BYTES, SLICES, WEIGHTS, likeness, slices, write_compact, write_slices
from quarry.llm.near_dedup import BASE, components, mix, with_both
from quarry.session import new_run_dir, passing_dir

RUN = 8  # characters that line two texts up
BLOCK = 256  # members of a bucket that one row holds
ALIKE = 0.15  # least likeness of fingerprints; of copies with 5 % of edits, 1 in 100 lies below


def matrix(prints: list[str], width: int, blank: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(p.encode().ljust(width, blank) for p in prints), np.uint8).reshape(-1, width)


def similar_lengths(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs whose lengths allow an edit distance of ``percent`` %, with the distance ``most`` that is allowed."""
    sized = with_both(pairs, prints, "n_chars", ("x", "y")).withColumn("most", F.floor(F.greatest("x", "y") * percent / 100))
    return sized.where(F.abs(F.col("x") - F.col("y")) <= F.col("most")).select("a", "b", "most")


def similar_counts(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs (a, b, most) whose counts of character pairs allow ``most`` edits: four changed counts each."""
    def run(batches):
        for part in batches:
            x, y = (np.frombuffer(b"".join(part.column(c).to_pylist()), "<u2").reshape(part.num_rows, -1).astype(np.int64) for c in "xy")
            near = np.abs(x - y).sum(1) <= 4 * part.column("most").to_numpy()
            yield part.select(["a", "b", "most"]).filter(pa.array(near))

    counts = prints.select("set_key", "pairs")
    both = pairs.join(counts.toDF("a", "x"), "a").join(counts.toDF("b", "y"), "b")
    return both.mapInArrow(run, "a bigint, b bigint, most bigint")


def runs(text: str, size: int) -> np.ndarray:
    """A 40-bit hash of the ``size`` characters from each position on."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    count = max(len(codes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * BASE + codes[k: k + count] + np.uint64(1)
    return (mix(total) >> np.uint64(24)).astype(np.int64)


def distance(x: str, y: str) -> int:
    """Edit distance of two short texts, a column of the table at once as the bits of a number."""
    if not x or not y:
        return len(x) + len(y)
    places, full, top = {}, (1 << len(x)) - 1, 1 << len(x) - 1
    for k, c in enumerate(x):
        places[c] = places.get(c, 0) | 1 << k
    up, down, found = full, 0, len(x)
    for c in y:
        same = places.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        plus, minus = down | full & ~(flat | up), up & flat
        found += bool(plus & top) - bool(minus & top)
        plus = plus << 1 | 1
        up, down = (minus << 1 | ~(flat | plus)) & full, plus & flat
    return found


@functools.lru_cache(maxsize=128)
def listed_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of a text, where each is first, and how often it is there."""
    return np.unique(runs(text, RUN), return_index=True, return_counts=True)


def near(x: str, y: str, most: int) -> bool:
    """Whether ``most`` edits turn one text into the other, with both lined up by common runs.

    Runs of characters that occur once in each text, in the same order in both, line the texts
    up, and edit distances are taken between them. Their sum is never below the edit distance
    of the texts, and much cheaper for long ones. An edit changes RUN runs at most, so texts
    with too few common runs are told apart before that.
    """
    (fx, ix, nx), (fy, iy, ny) = listed_runs(x), listed_runs(y)
    _, p, q = np.intersect1d(fx, fy, assume_unique=True, return_indices=True)
    if np.minimum(nx[p], ny[q]).sum() < max(len(x), len(y)) - RUN + 1 - RUN * most:
        return False
    once = (nx[p] == 1) & (ny[q] == 1)
    i, j = ix[p[once]], iy[q[once]]
    order = np.argsort(i)
    i, j = i[order], j[order]
    if (np.diff(j) < 0).any():
        # Neighbours of equal shift form a piece; the chain of pieces with most runs, in order in both texts, stays.
        piece = np.cumsum(np.diff(i - j, prepend=i[0] - j[0]) != 0)
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        last = np.append(first[1:], len(i)) - 1
        weight, before = (last - first + 1).astype(np.int64), np.full(len(first), -1)
        for t in range(1, len(first)):
            fits = np.where(j[last[:t]] < j[first[t]], weight[:t], 0)
            if fits.max() > 0:
                before[t] = fits.argmax()
                weight[t] += fits.max()
        chain, t = np.zeros(len(first), bool), int(weight.argmax())
        while t >= 0:
            chain[t], t = True, before[t]
        i, j = i[chain[piece]], j[chain[piece]]
    i, j = (np.concatenate([[-RUN], v, [len(t)]]) for v, t in ((i, x), (j, y)))
    gx, gy = np.diff(i) - RUN, np.diff(j) - RUN
    least = int(np.abs(gx - gy).sum())
    if least > most:
        return False
    if int((np.maximum(gx, gy) - np.minimum(np.minimum(gx, gy), 0)).sum()) <= most:
        return True
    for k in np.flatnonzero(np.minimum(gx, gy) > 0):
        p, q = i[k] + RUN, j[k] + RUN
        least += distance(x[p: p + gx[k]], y[q: q + gy[k]]) - abs(int(gx[k] - gy[k]))
        if least > most:
            return False
    return True


def near_texts(both: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts (x, y) that are ``percent`` % of the longer one apart at most."""
    def run(batches):
        for part in batches:
            found = [near(x, y, max(len(x), len(y)) * percent // 100)
                     for x, y in ((a.as_py(), b.as_py()) for a, b in zip(part.column("x"), part.column("y"), strict=True))]
            yield part.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return both.mapInArrow(run, "a bigint, b bigint")


def star_pairs(members: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs of each bucket's smallest member with the others whose fingerprints are alike."""
    def run(batches):
        for part in batches:
            near = [likeness(x, y) >= ALIKE for x, y in zip(*(part.column(c).to_pylist() for c in "xy"), strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = members.where("set_key <> center").select(F.col("center").alias("a"), F.col("set_key").alias("b")).distinct()
    return with_both(pairs, prints, "fingerprint", ("x", "y")).mapInArrow(run, "a bigint, b bigint")


def block_pairs(members: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one bucket in different classes (``root``) that are alike; a pair may repeat.

    Lengths and counts of character pairs must allow ``percent`` % of edits, and fingerprints must be alike.
    """
    names = ["set_key", "root", "n_chars", "pairs", "fingerprint"]

    def side(block, blank, width):
        keys, roots, sizes = (block.field(c).to_numpy() for c in names[:3])
        counts = np.frombuffer(b"".join(block.field("pairs").to_pylist()), "<u2").reshape(len(keys), -1).astype(np.int32)
        found = block.field("fingerprint").to_pylist()
        return keys, roots, sizes, counts, matrix(found, width, blank), np.cumsum(WEIGHTS)[np.array([len(f) for f in found]) - 1]

    def alike(left, right, same):
        """Places of the pairs of two blocks; in one and the same block, each pair once."""
        width = max(len(f) for block in (left, right) for f in block.field("fingerprint").to_pylist())
        keys, roots, sizes, counts, digits, whole = side(right, b"+", width)
        for key, root, size, count, digit, own in zip(*side(left, b"-", width), strict=True):
            most = np.maximum(sizes, size) * percent // 100
            j = np.flatnonzero((np.abs(sizes - size) <= most) & (roots != root) & ((keys > key) | (not same)))
            j = j[np.abs(counts[j] - count).sum(1) <= 4 * most[j]]
            j = j[(digits[j] == digit) @ WEIGHTS[:width] >= ALIKE * np.maximum(whole[j], own)]
            yield np.minimum(keys[j], key), np.maximum(keys[j], key)

    def run(batches):
        for part in batches:
            for left, right, same in zip(*(part.column(c) for c in ("left", "right", "same")), strict=True):
                a, b = map(np.concatenate, zip(*alike(left.values, right.values, same.as_py()), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    block = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("n") / BLOCK))
    blocks = (members.join(prints.select("set_key", *names[2:]), "set_key").withColumn("block", block)
              .groupBy("bucket", "block").agg(F.collect_list(F.struct(*names)).alias("left")))
    others = blocks.select("bucket", F.col("block").alias("other"), F.col("left").alias("right"))
    both = blocks.join(others, "bucket").where("block <= other").select("left", "right", F.expr("block = other").alias("same"))
    return both.mapInArrow(run, "a bigint, b bigint")


def sharing(listed: DataFrame) -> DataFrame:
    """Members of buckets that hold several, with the bucket's size ``n`` and smallest member ``center``."""
    shared = listed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_key").alias("center")).where("n > 1")
    return listed.join(shared, "bucket")


def confirmed(pairs: DataFrame, docs: DataFrame, prints: DataFrame, percent: int, folder: str) -> DataFrame:
    """Stored pairs (a, b) whose full texts are at most ``percent`` % of the longer one apart.

    Lengths and counts of character pairs rule out most pairs, so few texts are fetched.
    """
    with passing_dir(docs.sparkSession, "edit-pairs") as passing:
        pairs = write_compact(similar_lengths(pairs, prints, percent), f"{passing}/likely")
        pairs = write_compact(similar_counts(pairs, prints), f"{passing}/likelier")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        wanted = write_compact(wanted.join(prints.select("set_key", "text_key"), "set_key"), f"{passing}/wanted")
        key = F.substring(F.unhex(F.sha2("text", 256)), 1, KEY_BYTES)
        texts = write_slices((part.withColumn("text_key", key).join(wanted, "text_key").select("set_key", "text")
                              .dropDuplicates(["set_key"]) for part in slices(docs, "text")), f"{passing}/texts")
        return write_slices((near_texts(with_both(part, texts, "text", ("x", "y")), percent) for part in slices(pairs, "a")),
                            f"{folder}/links")


def with_classes(probe: DataFrame, docs: DataFrame, percent: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``edit_probe(docs)`` with ``class_id`` and ``class_size`` instead of ``text_key``, ``bands`` and ``pairs``.

    Texts are linked when at most ``percent`` % of the longer one is edited, see ``near``.
    ``class_id`` is the smallest id reachable over links, ``class_size`` the number of rows.
    An empty text is linked with nothing.
    """
    folder = new_run_dir(docs.sparkSession, "edit-classes")
    prints = probe.where("n_chars > 0").groupBy("text_key").agg(
        F.any_value(F.struct("fingerprint", "bands", "pairs", "n_chars")).alias("found"), F.min(id_col).alias("id"), F.count("*").alias("rows"))
    with passing_dir(docs.sparkSession, "edit-bands") as passing:
        banded = write_compact(prints.select(F.monotonically_increasing_id().alias("set_key"), "text_key", "found.*", "id", "rows"),
                               f"{passing}/prints")
        members = write_slices(map(sharing, slices(banded.select("set_key", F.explode("bands").alias("bucket")), "bucket")),
                               f"{folder}/members")
        prints = write_compact(banded.drop("bands"), f"{folder}/prints")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))

    stars = confirmed(star_pairs(members, prints), texts, prints, percent, f"{folder}/stars")
    roots = components(stars, f"{folder}/star-components")
    placed = members.where("n > 2").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    still = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    placed = write_compact(placed.join(still.select("bucket"), "bucket", "left_semi"), f"{folder}/open")
    with passing_dir(docs.sparkSession, "edit-blocks") as passing:
        pairs = write_slices((block_pairs(part, prints, percent) for part in slices(placed, "bucket", 2 * SLICES)), f"{passing}/pairs")
        rest = confirmed(pairs.distinct(), texts, prints, percent, f"{folder}/rest")
    roots = components(stars.union(rest), f"{folder}/components")

    placed = prints.select("text_key", "set_key", "id", "rows").join(roots, "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    named = placed.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("rows").alias("class_size"))
    owner = placed.join(named, "root").select("text_key", "class_id", "class_size")
    empty = F.col("n_chars") == 0
    return (probe.join(owner, "text_key", "left").drop("text_key", "bands", "pairs")
            .withColumn("class_id", F.when(empty, F.col(id_col)).otherwise(F.col("class_id")))
            .withColumn("class_size", F.when(empty, F.lit(1)).otherwise(F.col("class_size"))))
