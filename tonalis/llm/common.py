"""Helpers shared by the training-data operators: staged tables, group streaming, row numbering."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis import paths
from tonalis.session import ensure_checkpoint_dir

# Task functions travel with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules["tonalis.llm"])

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the tables ``<name>.parquet`` in a folder that Spark can read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """Intermediate tables of one run, written to the cluster's shared checkpoint folder.

    A written table cuts the lineage: a lost executor costs the tasks it ran, not the whole job.
    ``drop`` deletes a table that this run wrote and no longer reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{len(self._written)}"
        df.write.option("compression", "zstd").parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((staged, path))
        return staged

    def drop(self, *tables: DataFrame) -> None:
        for staged, path in self._written:
            if any(staged is table for table in tables):
                paths.remove_own(self.spark, path)


def with_row_ids(df: DataFrame, workspace: Workspace) -> tuple[DataFrame, str]:
    """The table with a number that tells its rows apart, and that column's name.

    Ids of rows may be null or repeated; these numbers aren't. The table is written first, so a
    repeated task can't number its rows differently. The name is one that the table doesn't use.
    """
    name = "_row"
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return workspace.stage(df.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def crc_fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def number_in_groups(df: DataFrame, groups: list[str], key: str, seed: int, name: str,
                     *ties: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in a seeded random order.

    A group is split into as many hash buckets as the square root of the row count, numbered
    within each bucket and shifted by the sizes of the buckets before it, so a group with a third
    of all rows is sorted by many tasks. ``groups`` must not be null; ``key`` must be unique, or else
    with ``ties``.
    """
    buckets = max(1, math.isqrt(df.count()))
    draw = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.withColumn("_bucket", F.pmod(draw, F.lit(buckets))).withColumn("_draw", draw)
    within = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = (keyed.groupBy(*within).count()
              .select(*within, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    place = F.row_number().over(Window.partitionBy(*within).orderBy("_draw", key, *ties))
    return (keyed.withColumn("_place", place).join(shifts, within)
            .withColumn(name, F.col("_shift") + F.col("_place") - 1)
            .drop("_bucket", "_draw", "_place", "_shift"))


def map_groups(df: DataFrame, keys: list[str],
               function: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply a function to whole groups, many small groups at a time.

    The function gets a table of complete groups and the row numbers where each group starts, and
    a last entry for the end. Only the rows of one Arrow batch and one group are held at once, so
    callers bound the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def emit(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows:
                yield from function(table, group_starts(table, keys)).to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            starts = group_starts(pa.Table.from_batches([batch]), keys)
            last = int(starts[-2])
            if held and len(starts) == 2 and _same_key(held[-1], batch, keys):
                held.append(batch)
                continue
            yield from emit(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = [batch.slice(last)]
            if last == 0:
                held = [batch]
        if held:
            yield from emit(pa.Table.from_batches(held))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _same_key(left: pa.RecordBatch, right: pa.RecordBatch, keys: list[str]) -> bool:
    return all(left.column(k)[left.num_rows - 1].as_py() == right.column(k)[0].as_py()
               for k in keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which the key changes, and the number of rows as a last entry."""
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), table.num_rows)


def block_pairs(df: DataFrame, blocks: Column, key: str) -> DataFrame:
    """Deal the rows of a group into blocks so that every two rows meet in some pair of blocks.

    ``blocks`` says into how many blocks a row's group is cut; one block is one pair. Adds the
    row's own ``block`` and the pair, ``block_a`` and ``block_b``. Memory follows the size of a
    block, not of a group.
    """
    own = F.pmod(F.xxhash64(F.col(key)), F.col("_blocks"))
    return (df.withColumn("_blocks", blocks.cast("long")).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.col("_blocks") - 1)))
            .withColumn("block_a", F.least("block", "_other"))
            .withColumn("block_b", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))
