"""Shards of equal bytes from a k-d tree over document metadata.

The tree is split at weighted medians: the part of the corpus in a node is cut along the metadata
dimension in which it is widest, so that each side gets its share of the bytes, until every leaf holds
the target. The medians of all nodes of a level come from a few passes over the metadata alone: a pass
sums the bytes in steps of each node's range, and the next looks into the step that holds the median.
Only these sums reach the driver, which sends the tree back as three lists of numbers.

All copies of a text are one point of the tree, so they share a shard:

* a text that fills over a hundredth of a shard, copies included, is placed first, in the shard with
  the most room; the tree then fills the room that is left. There are at most a hundred such texts a shard;
* only a text whose copies exceed a whole shard is cut, by document id, into many small points side by side.

Nulls: a null text has no bytes and is a copy of an empty one; a null dimension counts as the least
value. Rows repeated in all columns share a shard. An empty table gives no shards.
"""

from __future__ import annotations

import dataclasses
import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesift.operators.ranking import global_rank

#: Sums that one pass brings to the driver, over all nodes of a level.
SUMS = 1 << 16
_VALUE_BITS, _TEXT_BITS, _PART_BITS = 20, 22, 20
#: Texts over this part of a shard are placed one by one; larger ones than a shard are cut into such parts.
_LARGE = 0.01


@dataclasses.dataclass
class Node:
    """A part of the corpus: ``leaves`` shards from ``first`` on, and the bytes to deal to them."""

    place: int  # 1 for the root; the sides of node n are 2n and 2n + 1
    first: int
    leaves: int
    weight: int
    dimension: int = 0
    low: int = 0
    width: int = 0
    below: int = 0


class Tree:
    """Dimension and cut of every node by its place, and the first shard below it."""

    def __init__(self, shards: int):
        self.depth = (shards - 1).bit_length()
        size = 2 << self.depth
        self.dimension, self.cut, self.first = [-1] * size, [0] * size, [0] * size

    def node(self) -> Column:
        """The place of the node that a row's ``keys`` lead to, as far as the tree is cut."""
        if not self.depth:
            return F.lit(1).cast("long")

        def descend(node: Column, _) -> Column:
            along = _item(self.dimension, node)
            right = (F.get("keys", along) >= _item(self.cut, node)).cast("long")
            return F.when(along < 0, node).otherwise(node * 2 + right)

        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(1).cast("long"), descend)


def _item(values: list[int], index: Column) -> Column:
    """One of a list of numbers; the list is a single constant of the plan, however long."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")[index]


def _keys(points: DataFrame, dimensions: int) -> Column:
    """Each dimension as an integer: its value in the range of all points, then text, then part."""
    ends = points.agg(F.lit(0), *[f(f"_d{i}").alias(f"{n}{i}") for i in range(dimensions)
                                  for n, f in (("low", F.min), ("high", F.max))]).first()
    text = F.pmod("same", F.lit(1 << _TEXT_BITS))
    own = F.pmod(F.xxhash64("same", "part"), F.lit(1 << _PART_BITS))
    keys = []
    for i in range(dimensions):
        low, high = ends[f"low{i}"], ends[f"high{i}"]
        share = (F.col(f"_d{i}") - F.lit(low)) / F.lit(high - low) if low is not None and high > low else F.lit(0.0)
        value = F.coalesce(F.floor(share * ((1 << _VALUE_BITS) - 1)), F.lit(0)).cast("long")
        keys.append((value * (1 << _TEXT_BITS) + text) * (1 << _PART_BITS) + own)
    return F.array(*keys)


def _cut_level(points: DataFrame, tree: Tree, nodes: list[Node], room: list[int], dimensions: int,
               tolerance: float) -> list[Node]:
    """Cut every node at its weighted median; returns the sides. ``room`` sums the shards' free bytes."""
    placed = points.select("keys", "size", tree.node().alias("node"))
    ends = {r["node"]: r for r in placed.groupBy("node").agg(
        *[f(F.col("keys")[i]).alias(f"{n}{i}") for i in range(dimensions) for n, f in (("low", F.min), ("high", F.max))]
    ).collect()}
    steps = max(32, SUMS // len(nodes))
    for node in nodes:
        own = ends[node.place]
        spread = [own[f"high{i}"] - own[f"low{i}"] for i in range(dimensions)]
        node.dimension = spread.index(max(spread))
        node.low, node.width = own[f"low{node.dimension}"], -(-(max(spread) + 1) // steps)
    sides, active = [], nodes
    while active:
        along, low, width = ([-1] * len(tree.cut), [0] * len(tree.cut), [1] * len(tree.cut))
        for node in active:
            along[node.place], low[node.place], width[node.place] = node.dimension, node.low, node.width
        sums: dict[int, list[tuple[int, int]]] = {}
        for r in (placed.where(_item(along, F.col("node")) >= 0)
                  .select("node", "size", (F.get("keys", _item(along, F.col("node")))
                                           - _item(low, F.col("node"))).alias("past"),
                          _item(width, F.col("node")).alias("width"))
                  .where((F.col("past") >= 0) & (F.expr("past div width") < steps))
                  .groupBy("node", F.expr("past div width").alias("step")).agg(F.sum("size").alias("size")).collect()):
            sums.setdefault(r["node"], []).append((r["step"], r["size"]))
        again = []
        for node in active:
            half, end = node.first + node.leaves // 2, node.first + node.leaves
            free = room[end] - room[node.first]
            share = (room[half] - room[node.first]) / free if free else node.leaves // 2 / node.leaves
            target = node.weight * share
            for step, size in sorted(sums[node.place]):
                if node.below + size >= target:
                    break
                node.below += size
            node.low += step * node.width
            if node.width > 1 and size > tolerance:
                node.width = -(-node.width // steps)
                again.append(node)
                continue
            if node.below + size - target < target - node.below:  # the nearer end of the last step
                node.low, node.below = node.low + node.width, node.below + size
            tree.dimension[node.place], tree.cut[node.place] = node.dimension, node.low
            for side in (Node(2 * node.place, node.first, half - node.first, node.below),
                         Node(2 * node.place + 1, half, end - half, node.weight - node.below)):
                tree.first[side.place] = side.first
                sides.append(side)
        active = again
    return sides


def _place_large(table: DataFrame, dimensions: int, total: int, shards: int) -> tuple[DataFrame, list[int]]:
    """(same, shard, parts, point) of texts that fill much of a shard, and the free bytes of every shard.

    A text that exceeds a shard has no shard here but the number of parts to cut it into, all at one point.
    """
    target = total / shards
    point = F.array(*[F.min(f"_d{i}") for i in range(dimensions)]).alias("point")
    large = (table.groupBy("same").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"), point)
             .where(F.col("size") > target * _LARGE).collect())
    loads, rows = [(0, shard) for shard in range(shards)], []
    for r in sorted(large, key=lambda r: (-r["size"], r["same"])):
        if r["size"] > target and r["rows"] > 1:
            rows.append((r["same"], None, int(r["size"] / target / _LARGE), r["point"]))
            continue
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + r["size"], shard))
        rows.append((r["same"], shard, 1, None))
    free = [0] * shards
    for load, shard in loads:
        free[shard] = max(0, round(target - load))
    return table.sparkSession.createDataFrame(rows, "same long, shard long, parts int, point array<double>"), free


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) with shards of nearly equal size.

    ``dimensions`` are numbers computed from the columns of ``docs``. ``size`` is the text's UTF-8
    bytes and 16 more. Give the number of shards or the bytes that one should hold.
    """
    known = [column.cast("double").alias(f"_d{i}") for i, column in enumerate(dimensions.values())]
    text = F.coalesce("text", F.lit(""))
    table = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"), *known).checkpoint()
    total = table.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    large, free = _place_large(table, len(known), total, shards)
    table = (table.join(F.broadcast(large), "same", "left")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    small = table.where("shard is null").drop("shard")

    points = small.groupBy("same", "part").agg(F.sum("size").alias("size"), *[
        F.min(F.when(F.col("point").isNull(), F.col(f"_d{i}")).otherwise(F.col("point")[i])).alias(f"_d{i}")
        for i in range(len(known))]).checkpoint()
    points = points.select("same", "part", "size", _keys(points, len(known)).alias("keys")).checkpoint()
    weight = points.agg(F.sum("size")).first()[0] or 0
    tree, room = Tree(shards), [0, *accumulate(free)]
    nodes = [Node(1, 0, shards, weight)]
    while nodes := [node for node in nodes if node.leaves > 1 and node.weight]:
        nodes = _cut_level(points, tree, nodes, room, len(known), total / shards / 1000)
    found = points.select("same", "part", _item(tree.first, tree.node()).alias("shard"))
    placed = (small.join(found, ["same", "part"]).select(columns)
              .unionByName(table.where("shard is not null").select(columns)))

    ranked = global_rank(placed, [F.col("shard"), F.col("text_crc32"), F.col("doc_id")], "_place")
    starts = ranked.groupBy("shard").agg(F.min("_place").alias("_start"))  # one row a shard
    return ranked.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("_place") - F.col("_start")).cast("long").alias("slot"))
