"""Sharding by a hierarchical weighted hash tree.

A row descends from the root to a region, a rack and a shard. At each node every child draws a
cost from the row's key, ``-ln(u) / weight``, and the lowest cost wins, so a child gets rows in
proportion to its weight. A child's draw depends only on the key and the child itself: when the
weight of a subtree changes, rows move only into or out of that subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import number_in_groups, read_table

SHARDS = 24
REGIONS = 3
RACKS_PER_REGION = 2
ROW_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class Node:
    """A subtree: a shard with its own weight, or children whose weights add up."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int = SHARDS, regions: int = REGIONS,
                  racks: int = RACKS_PER_REGION) -> Node:
    """A tree whose shards, all of weight 1, are dealt evenly over regions and racks."""
    places: dict[tuple[int, int], list[Node]] = {}
    for shard in range(shards):
        region = shard * regions // shards
        rack = shard % racks
        places.setdefault((region, rack), []).append(Node(f"shard{shard}", shard=shard))
    tops = []
    for region in range(regions):
        inner = tuple(Node(f"region{region}/rack{rack}", tuple(places[region, rack]))
                      for rack in range(racks) if (region, rack) in places)
        if inner:
            tops.append(Node(f"region{region}", inner))
    return Node("root", tuple(tops))


def grown(tree: Node, shard: int) -> Node:
    """The tree with one more shard in a region of its own; rows move only into that shard."""
    leaf = Node(f"shard{shard}", shard=shard)
    region = Node(f"region+{shard}", (Node(f"region+{shard}/rack0", (leaf,)),))
    return Node(tree.name, (*tree.children, region))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that a key falls to; a null key draws like any other value."""
    if not tree.children:
        return F.lit(tree.shard)
    costs = []
    for child in tree.children:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        costs.append(F.struct((-F.ln(uniform) / F.lit(child.weight)).alias("cost"),
                              shard_of(key, child).alias("shard")))
    return F.array_min(F.array(*costs))["shard"]


def assign_shards(df: DataFrame, key: str, tree: Node) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard counted from 0 without a gap.

    ``key`` must be unique and not null. Rows with equal contents and different keys may fall to
    different shards. An empty table stays empty.
    """
    placed = df.withColumn("shard", shard_of(F.col(key), tree).cast("int"))
    return number_in_groups(placed, ["shard"], key, seed=0, name="slot")


def write_shards(assigned: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each with the given number of files, split by slot."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    assigned.repartition("shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document by its id in 24 shards, and say where it goes when one is added.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has none), text_crc32 (of a
    null text as of an empty one), law, shard, slot and grown_shard.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tree = balanced_tree()
    text = F.coalesce("text", F.lit(""))
    digests = docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (assign_shards(digests, "doc_id", tree)
            .withColumn("law", F.lit("key"))
            .withColumn("grown_shard", shard_of(F.col("doc_id"), grown(tree, SHARDS)).cast("int"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
