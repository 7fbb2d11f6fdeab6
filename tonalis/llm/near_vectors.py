"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes: it is fitted, in turns,
to the signs it produces. Codes are cut into short keys, one hash table for each, and vectors that
share a key are compared by their original values, in double precision. More rotations are learned
until the tables find almost every pair right at the threshold, measured on made pairs of the
sample. Keys get longer as rows grow, so lists stay short; lists of crowded regions are cut into
blocks and compared whole.

Equal vectors are collapsed first and count in the number of links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace, block_pairs, map_groups, read_table
from tonalis.llm.components import connected_components

MIN_COSINE = 0.95
SAMPLE_ROWS = 5000
MAX_CODE_BITS = 64
MISSED_AT_THRESHOLD = 0.005
MAX_TABLES = 200
LIST_BLOCK = 1024


def learn_rotation(sample: np.ndarray, rng: np.random.Generator, turns: int = 30) -> np.ndarray:
    """Directions whose signs are balanced codes: principal axes, rotated towards their signs."""
    bits = min(MAX_CODE_BITS, sample.shape[1])
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    projected = sample @ axes
    rotation = np.linalg.qr(rng.standard_normal((bits, bits)))[0]
    for _ in range(turns):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ signs)
        rotation = left @ right
    return axes @ rotation


@dataclass
class HammingTables:
    """Directions in groups of ``bits``; each group's signs are the key of one table."""

    mean: np.ndarray
    directions: np.ndarray
    bits: int

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """A key for each vector and table; the table's number is part of the key."""
        signs = ((unit - self.mean) @ self.directions >= 0).reshape(len(unit), -1, self.bits)
        keys = signs @ (1 << np.arange(self.bits, dtype=np.int64))
        return keys + (np.arange(keys.shape[1], dtype=np.int64) << self.bits)


def to_unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_tables(sample: np.ndarray, rows: int, min_cosine: float = MIN_COSINE,
                 seed: int = 2) -> HammingTables:
    """Learn as many tables as finding pairs at exactly ``min_cosine`` takes.

    The pairs are made from the sample: a vector is moved in the direction in which two others differ,
    since neighbours vary as the data do, not in any direction.
    If ``MAX_TABLES`` don't find enough of them, keys get shorter, which costs longer lists.
    If no length will do, one table gives all vectors the same key, so every pair is compared.
    """
    rng = np.random.default_rng(seed)
    unit = to_unit(sample)
    other = unit[rng.permutation(len(unit))] - unit[rng.permutation(len(unit))]
    alike = np.linalg.norm(other, axis=1) < 1e-6
    other[alike] = rng.standard_normal((int(alike.sum()), unit.shape[1]))
    other -= (other * unit).sum(axis=1, keepdims=True) * unit
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    pairs = min_cosine * unit + np.sqrt(1 - min_cosine ** 2) * other
    mean = unit.mean(axis=0)
    bits = max(1, min(unit.shape[1], 30, int(np.log2(rows + 1)) - 4))
    while bits:
        tables = HammingTables(mean, np.zeros((unit.shape[1], 0)), bits)
        while tables.directions.shape[1] < MAX_TABLES * bits:
            learned = learn_rotation(unit - mean, rng)
            whole = learned.shape[1] // bits * bits
            tables.directions = np.hstack([tables.directions, learned[:, :whole]])
            met = (tables.keys(unit) == tables.keys(pairs)).any(axis=1)
            if met.mean() >= 1 - MISSED_AT_THRESHOLD:
                return tables
        bits = bits * 3 // 4
    return HammingTables(mean, np.zeros((unit.shape[1], 1)), 1)


def _compare(table: pa.Table, starts: np.ndarray, min_cosine: float) -> pa.Table:
    """Links within each list: per vector, the linked copies and the smallest id of its group.

    A pair that meets in several tables counts in the first of them.
    """
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    blocks, number = table.column("block").to_numpy(), table.column("number").to_numpy()
    crossing = table.column("block_a").to_numpy() != table.column("block_b").to_numpy()
    unit = to_unit(_matrix(table.column("vector")))
    keys = _matrix(table.column("keys"))
    rows: list[tuple] = []
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start < 2:
            continue
        part = slice(start, end)
        near = unit[part] @ unit[part].T >= min_cosine
        np.fill_diagonal(near, False)
        if crossing[start]:
            near &= blocks[part][:, None] != blocks[part]
        left, right = np.nonzero(near)
        if not len(left):
            continue
        earlier = np.zeros(len(left), dtype=bool)
        for column in range(number[start]):
            values = keys[part, column]
            earlier |= values[left] == values[right]
        counted = np.bincount(left, copies[part][right] * ~earlier, end - start)
        lowest = ids[part].copy()
        while True:
            reached = lowest.copy()
            np.minimum.at(reached, left, lowest[right])
            if (reached == lowest).all():
                break
            lowest = reached
        linked = np.unique(left)
        rows.extend(zip(ids[part][linked], lowest[linked], counted[linked].astype(np.int64)))
    found = np.array(rows, dtype=np.int64).reshape(-1, 3)
    return pa.table({"a": found[:, 0], "b": found[:, 1], "links": found[:, 2]})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def near_vectors(vectors: DataFrame, workspace: Workspace, key: str = "vec_id",
                 vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors by cosine and group what is linked.

    Returns the key, n_links (other vectors with a cosine of at least ``min_cosine``) and
    component_id, the smallest key that links reach. Vectors that are null, empty or zero, or hold a
    null or a number that isn't finite, are alone, and so are rows with a null key, whose component is
    null. Shorter vectors count as filled up with zeros. Rows that repeat a key count as links of each
    other if their vectors are alike, and all get the most links and the smallest component among them.
    """
    fit = (F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists(vector, lambda x: x != 0))
    usable = vectors.where(fit).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0).cast("float"),
                                               F.lit(size) - F.size("vector")))
    same = workspace.stage(usable.select("id", filled.alias("vector")), "usable")
    distinct = workspace.stage(
        same.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct")
    links = workspace.stage(_links(distinct, min_cosine), "found")
    components = connected_components(links.select("a", "b"), workspace)
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    groups = (distinct.join(counts, distinct["id"] == counts["a"], "left")
              .join(components, distinct["id"] == components["node"], "left")
              .select("vector", F.coalesce("component", "id").alias("_component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    named = same.join(groups, "vector").groupBy(F.col("id").alias(key)).agg(
        F.min("_component").alias("_component"), F.max("_links").alias("_links"))
    return vectors.select(key).join(named, key, "left").select(
        key, F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", key).alias("component_id"))


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Post every distinct vector in each table and compare the vectors of each list."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()
    if not sample:
        return distinct.select(F.col("id").alias("a"), F.col("id").alias("b"),
                               F.lit(0).cast("long").alias("links"))
    tables = learn_tables(np.array([r["vector"] for r in sample]), distinct.count(), min_cosine)

    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(list(tables.keys(to_unit(np.stack(values.to_list())))))

    posted = distinct.withColumn("keys", keys("vector")).select(
        "*", F.posexplode("keys").alias("number", "list"))
    used = posted.groupBy("list").agg(F.count("*").alias("uses")).where("uses > 1")
    dealt = block_pairs(posted.join(used, "list"), F.ceil(F.col("uses") / LIST_BLOCK), "id")
    return map_groups(dealt.drop("uses"), ["list", "block_a", "block_b"],
                      lambda table, starts: _compare(table, starts, min_cosine),
                      "a long, b long, links long")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings whatever their labels; the smallest id of each group is kept."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return near_vectors(vectors, Workspace(spark, "near-vectors")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
