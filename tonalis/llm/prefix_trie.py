"""A trie of conversations: which beginnings they share, and what a prompt cache would save.

A conversation is a path of turns, and a turn is known by a digest of its role and text. Paths are
dealt in order to shards. The paths at which shards begin form the trie's skeleton, which every task
gets: a node off the skeleton has all of its conversations in one shard, so one sorted pass over that
shard finishes it. A node on the skeleton may span shards; its partial results are added up. There
are at most as many of these as shards times the turns of a path.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace

TURN_BYTES = 16
CONVERSATIONS_PER_SHARD = 1_000
MAX_SHARDS = 4_096
DRAWS_PER_SHARD = 16
WRITTEN_ROWS = 10_000
JOINED_IDS = 10_000

NODE_SCHEMA = ("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long")
FINISHED_SCHEMA = ("shard long, place long, node binary, depth long, size long, skeleton boolean, "
                   "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
NAMED_SCHEMA = ("node binary, depth long, size long, skeleton boolean, conv_id long, n_convs long, "
                "n_children long, n_leaves long, saved_tokens long, parent binary, "
                "parent_conv_id long")

Splitter = tuple[bytes, int]


def conversation_turns(messages: DataFrame, size: Column | None = None) -> DataFrame:
    """Each conversation's turns in order: conv_id, and turns as an array of (key, size).

    ``messages`` has conv_id, turn, role and text. They are put in the order of their turn, null
    first; equal turns by role and then by digest, and all are kept, repeated rows too. A null role or
    text counts as empty. Messages without a conv_id belong to no conversation. ``size`` is a turn's
    worth to a cache, by default its text's bytes. Texts are not shuffled, only their digests.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text) if size is None else size
    key = F.unhex(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text)
                        .cast("binary")))
    turns = messages.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        "turn", role.alias("role"), key.alias("key"), size.cast("long").alias("size")).alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform(
        "t", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


@dataclass
class Node:
    """What one shard knows of a node while its conversations are read."""

    hasher: object
    size: int
    skeleton: bool
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def settle(self) -> None:
        """Count the node itself, once all of its conversations and children are known."""
        self.n_leaves += not self.n_children
        self.saved_tokens += (self.n_convs - 1) * self.size

    def add_child(self, child: Node) -> None:
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def skeleton_turns(path: bytes, shard: int, splitters: list[Splitter]) -> int:
    """How far a path of this shard runs along the skeleton.

    In the sorted list of splitters no path shares more turns with it than its two neighbours.
    """
    return max((shared_turns(path, s) for s, _ in splitters[max(shard - 1, 0):shard + 1]),
               default=0)


def finish_nodes(rows: Iterable[tuple[int, int, bytes, list[int]]],
                 splitters: list[Splitter]) -> Iterator[tuple]:
    """The nodes of sorted shards, each after all nodes below it, as rows of FINISHED_SCHEMA.

    ``rows`` are (shard, conv_id, path, sizes) in order of shard, path and conv_id. Only the nodes of
    the current path are held. A node on the skeleton holds what this shard adds to it, without its
    children on the skeleton.
    """
    branch: list[Node] = []
    place, shard, last = 0, -1, b""

    def close(keep: int) -> Iterator[tuple]:
        nonlocal place
        while len(branch) > keep:
            node = branch.pop()
            if branch:
                branch[-1].n_convs += node.n_convs
                branch[-1].conv_id = min(branch[-1].conv_id, node.conv_id)
            if not node.skeleton:
                node.settle()
                branch[-1].add_child(node)
            place += 1
            yield (shard, place, node.hasher.digest(), len(branch), node.size, node.skeleton,
                   node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens)

    for row_shard, conv_id, path, sizes in rows:
        yield from close(shared_turns(path, last) + 1 if row_shard == shard else 0)
        shard, last = row_shard, path
        if not branch:
            branch.append(Node(hashlib.md5(), 0, True, conv_id))
        if len(branch) <= len(sizes):
            on_skeleton = skeleton_turns(path, shard, splitters)
            for turn in range(len(branch) - 1, len(sizes)):
                hasher = branch[-1].hasher.copy()
                hasher.update(path[turn * TURN_BYTES:(turn + 1) * TURN_BYTES])
                branch.append(Node(hasher, sizes[turn], turn < on_skeleton, conv_id))
        branch[-1].n_convs += 1
        branch[-1].conv_id = min(branch[-1].conv_id, conv_id)
    yield from close(0)


def name_parents(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Add each node's parent to rows of FINISHED_SCHEMA that come in reverse, parents first.

    A parent on the skeleton is named by its id, since other shards may hold a smaller member.
    """
    branch: list[tuple[bytes, int | None]] = []
    for _, _, node, depth, size, skeleton, conv_id, *counts in rows:
        parent, parent_conv_id = branch[depth - 1] if depth else (None, None)
        del branch[depth:]
        branch.append((node, None if skeleton else conv_id))
        yield (node, depth, size, skeleton, conv_id, *counts,
               parent if parent_conv_id is None else None, parent_conv_id)


def join_ids(rows: Iterable[tuple[int, int, bytes, list[int]]]) -> Iterator[tuple]:
    """The conversations that end at each node, in order: (node, first id, ids with commas)."""
    for path, group in groupby(rows, key=lambda row: row[2]):
        while ids := [row[1] for row in islice(group, JOINED_IDS)]:
            yield hashlib.md5(path).digest(), ids[0], ",".join(map(str, ids))


def hash_ids(rows: Iterable[tuple[bytes, int, str]]) -> Iterator[tuple]:
    """Hash the joined ids of each node piece by piece: (node, hexadecimal digest)."""
    for node, pieces in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256(next(pieces)[2].encode())
        for _, _, ids in pieces:
            digest.update(b"," + ids.encode())
        yield node, digest.hexdigest()


def map_rows(df: DataFrame, function: Callable[[Iterable[tuple]], Iterable[tuple]],
             schema: str) -> DataFrame:
    """Apply a function to the rows of each partition, which it reads and yields one by one."""
    fields = [field.split() for field in schema.split(", ")]
    arrow = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    target = pa.schema([(name, arrow[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter(function(row for batch in batches
                             for row in zip(*(c.to_pylist() for c in batch.columns))))
        while held := list(islice(rows, WRITTEN_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, f.type) for column, f in zip(zip(*held), target)], schema=target)

    return df.mapInArrow(run, schema)


def choose_splitters(paths: DataFrame, shards: int) -> list[Splitter]:
    """Where shards begin, from evenly spaced members of a bounded random draw.

    The draw only decides how even the shards are. A group of equal paths is cut by conv_id.
    """
    drawn = sorted((bytes(r.path), r.conv_id) for r in paths.select("path", "conv_id")
                   .orderBy(F.xxhash64("conv_id")).limit(shards * DRAWS_PER_SHARD).collect())
    return drawn[DRAWS_PER_SHARD::DRAWS_PER_SHARD]


def sorted_shards(paths: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """Deal paths to the shards between splitters, each sorted by path and conv_id."""
    shared = paths.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value, key) for key in zip(path, conv_id)],
                         dtype="int32")

    return (paths.select(shard_of("path", "conv_id").alias("shard"), "conv_id", "path", "sizes")
            .repartitionById(len(splitters) + 1, "shard")
            .sortWithinPartitions("shard", "path", "conv_id"))


def reduce_skeleton(partials: DataFrame) -> list[tuple]:
    """Add up the shards' parts of each skeleton node, then fold them from the leaves to the root."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    total = partials.groupBy("node", "depth", "size", "parent").agg(
        F.min("conv_id").alias("conv_id"), *sums).collect()
    nodes = {bytes(r.node): (r, Node(None, r.size, True, r.conv_id, r.n_convs, r.n_children,
                                     r.n_leaves, r.saved_tokens)) for r in total}
    for row, node in sorted(nodes.values(), key=lambda pair: -pair[0].depth):
        node.settle()
        if row.parent is not None:
            nodes[bytes(row.parent)][1].add_child(node)
    return [(key, row.depth, node.conv_id,
             None if row.parent is None else nodes[bytes(row.parent)][1].conv_id, node.n_convs,
             node.n_children, node.n_leaves, node.saved_tokens) for key, (row, node) in nodes.items()]


def conversation_trie(conversations: DataFrame, workspace: Workspace,
                      conversations_per_shard: int = CONVERSATIONS_PER_SHARD
                      ) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the digests of the conversations that end at them.

    ``conversations`` has conv_id, without repeats, and turns as ``conversation_turns`` gives them; a
    conversation without turns ends at the root. A node is known by its ``node`` id, and named by its
    smallest member and its depth. ``n_leaves`` and ``saved_tokens`` cover all nodes below it too: a
    turn that n conversations share is sent once instead of n times. The digests have node and
    ends_sha256, over the members' ids in ascending order with commas between. An empty table
    gives no node.

    A task holds one path at a time, so memory follows the longest conversation.
    """
    spark = workspace.spark
    joined = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    paths = workspace.stage(conversations.select(
        "conv_id", joined.alias("path"), F.col("turns.size").alias("sizes")), "paths")
    shards = min(MAX_SHARDS, 1 + paths.count() // conversations_per_shard)
    splitters = choose_splitters(paths, shards)
    dealt = sorted_shards(paths, splitters)
    shared = spark.sparkContext.broadcast(splitters)

    finished = map_rows(dealt, lambda rows: finish_nodes(rows, shared.value), FINISHED_SCHEMA)
    upside_down = finished.sortWithinPartitions(F.desc("shard"), F.desc("place"))
    nodes = workspace.stage(map_rows(upside_down, name_parents, NAMED_SCHEMA), "nodes")

    skeleton = spark.createDataFrame(reduce_skeleton(nodes.where("skeleton")), NODE_SCHEMA)
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    local = nodes.where("NOT skeleton").join(F.broadcast(above), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))

    pieces = map_rows(dealt, join_ids, "node binary, first long, ids string")
    digests = map_rows(pieces.repartition("node").sortWithinPartitions("node", "first"), hash_ids,
                       "node binary, ends_sha256 string")
    return local.select(*skeleton.columns).unionByName(skeleton), digests


def shared_prefixes(conversations: DataFrame, workspace: Workspace) -> DataFrame:
    """One row per node of the trie, with the digest of the conversations that end there."""
    nodes, digests = conversation_trie(conversations, workspace)
    ends = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        ends)
