"""Place documents in shards by a tree of weighted hash draws.

Shards lie in racks, racks in regions. A document descends the tree: at each level every
child draws an exponential number from the hash of the document's id and the child's path,
divided by the child's weight, and the smallest draw wins. Draws of a child depend on nothing
else, so after a change of weights documents only move into or out of subtrees whose weight
changed, and no more of them than the change asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir, write_table

Tree = Sequence[Sequence[Sequence[float]]]  # weights of shards by region, rack and place


def even_tree(shards: int, rack: int = 4, racks: int = 2) -> list[list[list[float]]]:
    """A tree of equal shards, filled rack by rack and region by region."""
    sizes = [min(rack, shards - start) for start in range(0, shards, rack)]
    full = [[1.0] * size for size in sizes]
    return [full[start: start + racks] for start in range(0, len(full), racks)]


def draw(key: Column, path: Column, weight: Column) -> Column:
    """An exponential number of rate ``weight`` that only depends on ``key`` and ``path``; infinite for no weight."""
    share = (F.shiftrightunsigned(F.xxhash64(key, path), 11).cast("double") + 0.5) / float(1 << 53)
    return F.when(weight > 0, -F.log(share) / weight).otherwise(F.lit(float("inf")))


def choose(key: Column, above: Column, weights: Column) -> Column:
    """The place, from 0, of the child that wins the draw; ``above`` names the path of its parent."""
    draws = F.transform(weights, lambda w, i: F.struct(
        draw(key, F.concat(above, F.lit("/"), i.cast("string")), w).alias("drawn"), i.alias("place")))
    return F.array_min(draws).place


def array_of(values: Sequence) -> Column:
    return F.array(*[array_of(v) if isinstance(v, (list, tuple)) else F.lit(float(v)) for v in values])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key: its number from 0 in the order of the tree."""
    if not any(w > 0 for region in tree for rack in region for w in rack):
        raise ValueError("the tree needs a shard of positive weight")
    sizes = [[len(rack) for rack in region] for region in tree]
    before = [[sum(map(sum, sizes[:r])) + sum(sizes[r][:k]) for k in range(len(sizes[r]))] for r in range(len(sizes))]
    racks = [[sum(rack) for rack in region] for region in tree]
    # Each level is the argument of a function of one step, so no expression is repeated in the plan.
    region = choose(key, F.lit(""), array_of([sum(weights) for weights in racks]))
    picked = F.transform(F.array(region), lambda r: F.struct(
        r.alias("region"), choose(key, F.concat(F.lit("/"), r.cast("string")), F.get(array_of(racks), r)).alias("rack")))
    placed = F.transform(picked, lambda p: F.get(F.get(array_of(before), p.region), p.rack) + choose(
        key, F.concat_ws("/", F.lit(""), p.region, p.rack), F.get(F.get(array_of(tree), p.region), p.rack)))
    return F.get(placed, F.lit(0)).cast("int")


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    ``rows`` is a stored table with ``row``, a number that grows within each of its parts.
    Rows are counted within group and part, so no task holds a whole group; an offset per
    part follows from the counts.
    """
    parted = rows.withColumn("part", F.shiftright("row", 33))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy("row"))
    counts = parted.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (parted.withColumn("inside", inside).join(offsets, [group, "part"])
            .withColumn(name, (F.col("before") + F.col("inside") - 1).cast("bigint")).drop("part", "inside", "before"))


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document and its slot there.

    Returns ``id_col``, ``size`` (bytes of the text and 16 more), ``text_crc32``, ``shard``,
    ``slot`` (from 0 without gaps) and ``grown_shard``, the shard in the tree ``grown`` (NULL
    without one). A NULL text counts as empty. Documents without an id share one draw, as do
    rows that repeat an id; each row has its own slot. An empty table gives an empty result.
    """
    data = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(data) + F.lit(16)).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
                       shard_of(key, tree).alias("shard"), (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
                       F.monotonically_increasing_id().alias("row"))
    stored = write_table(rows, f"{new_run_dir(docs.sparkSession, 'sharding')}/rows")
    return numbered(stored, "shard", "slot").select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard")
