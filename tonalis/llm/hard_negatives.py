"""Hard negatives: for an anchor and a row of its label, rows of other labels that score a bit lower.

Vectors are stored by dimension, in blocks of rows. For each anchor a block's dimensions are read in
descending order of the anchor's magnitudes. After every few dimensions, the least and most that the
remaining ones can add bound each row's score, and rows that can no longer enter a result are
dropped. The rows that are left at the end have exact scores.

Anchors are handled some thousands at a time, which every task gets, so no vector of the table is
shuffled for them. A task keeps the best rows of each anchor, and these few are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace, with_row_ids

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score lies between these percentages of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 80, 100
BLOCK_ROWS = 4_096
BLOCK_ANCHORS = 8_192
DIMENSIONS_A_STEP = 16
BLOCK_SCHEMA = "block long, ids binary, labels binary, dimensions array<binary>"
BEST_SCHEMA = "anchor int, positive int, score long, vec_id long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that take part, with vectors as whole numbers, so that scores are exact and ties real.

    ``vectors`` has vec_id, embedding and label. Rows with a null id, label or vector, or with a null
    or non-finite component, take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), scaled.alias("vector"))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per dimension, one column per vector; short vectors are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix.T)


def store_by_dimension(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the vectors in blocks, with one value per dimension that holds it for all rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, labels, vectors = batch.slice(start, BLOCK_ROWS).columns
                yield pa.RecordBatch.from_pylist([{
                    "block": ids[0].as_py(), "ids": ids.to_numpy().tobytes(),
                    "labels": labels.to_numpy().tobytes(),
                    "dimensions": [d.tobytes() for d in as_matrix(vectors)]}], schema=BLOCK_ARROW)

    return workspace.stage(rows.mapInArrow(cut, BLOCK_SCHEMA).repartition("block"), "blocks")


BLOCK_ARROW = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()),
                         ("dimensions", pa.list_(pa.binary()))])


@dataclass
class Anchors:
    """Anchors and, for each, the ranges of scores to search; an anchor's ranges may be empty."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray  # one row per anchor
    lowest: np.ndarray  # anchors x ranges
    highest: np.ndarray
    same_label: bool
    wanted: int


class Search:
    """The best rows of each anchor and range among the blocks read so far."""

    def __init__(self, anchors: Anchors):
        self.anchors = anchors
        shape = (*anchors.lowest.shape, anchors.wanted)
        self.scores = np.full(shape, -np.inf)
        self.ids = np.zeros(shape, dtype=np.int64)

    def read(self, ids: np.ndarray, labels: np.ndarray, dimensions: np.ndarray) -> None:
        """Search one block for all anchors."""
        anchors = self.anchors
        shared = min(len(dimensions), anchors.vectors.shape[1])
        dimensions, vectors = dimensions[:shared], anchors.vectors[:, :shared]
        ends = (vectors * dimensions.min(axis=1), vectors * dimensions.max(axis=1))
        order = np.argsort(-np.abs(vectors), axis=1, kind="stable")
        least, most = (self._still_to_come(f(*ends), order) for f in (np.minimum, np.maximum))
        exact_in_32_bits = np.abs(np.stack(ends)).max(axis=0).sum(axis=1).max(initial=0) < 1 << 24
        number = np.float32 if exact_in_32_bits else np.float64
        dimensions, vectors = dimensions.astype(number), vectors.astype(number)
        partners = {label: np.flatnonzero((labels == label) == anchors.same_label)
                    for label in np.unique(anchors.labels)}
        for i, label in enumerate(anchors.labels):
            rows = partners[label]
            rows = rows[ids[rows] != anchors.ids[i]]
            self._scan(i, ids, rows, dimensions, vectors[i], order[i], least[i], most[i])

    @staticmethod
    def _still_to_come(ends: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The sum of the bounds of all dimensions from each place of the order on."""
        ordered = np.take_along_axis(ends, order, axis=1)
        sums = np.cumsum(ordered[:, ::-1], axis=1)[:, ::-1]
        return np.pad(sums, ((0, 0), (0, 1))).astype(np.float64)

    def _scan(self, i: int, ids: np.ndarray, rows: np.ndarray, dimensions: np.ndarray,
              vector: np.ndarray, order: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
        highest = self.anchors.highest[i]
        # A row must reach the last of the rows held, or the range's end while there are too few.
        needed = np.maximum(self.anchors.lowest[i], self.scores[i, :, -1])
        open_ranges = needed <= highest
        if not open_ranges.any():
            return
        floor, ceiling = needed[open_ranges].min(), highest[open_ranges].max()
        scores = np.zeros(len(rows), dtype=dimensions.dtype)
        for start in range(0, len(order), DIMENSIONS_A_STEP):
            step = order[start:start + DIMENSIONS_A_STEP]
            scores += vector[step] @ dimensions[step[:, None], rows]
            left = start + len(step)
            alive = (scores >= floor - most[left]) & (scores <= ceiling - least[left])
            if not alive.all():
                rows, scores = rows[alive], scores[alive]
            if not len(rows):
                return
        for j in np.flatnonzero(open_ranges):
            inside = (scores >= needed[j]) & (scores <= highest[j])
            if inside.any():
                self._keep(i, j, scores[inside], ids[rows[inside]])

    def _keep(self, i: int, j: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[i, j], scores])
        ids = np.concatenate([self.ids[i, j], ids])
        best = np.lexsort((ids, -scores))[:self.anchors.wanted]
        self.scores[i, j], self.ids[i, j] = scores[best], ids[best]

    def found(self) -> pa.RecordBatch:
        anchor, place, rank = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int32()), pa.array(place, pa.int32()),
             pa.array(self.scores[anchor, place, rank].astype(np.int64)),
             pa.array(self.ids[anchor, place, rank])], names=["anchor", "positive", "score", "vec_id"])


def best_rows(blocks: DataFrame, anchors: Anchors) -> DataFrame:
    """The first rows of each anchor and range: highest scores first, ties by the smaller id."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value)
        for batch in batches:
            for block in batch.to_pylist():
                search.read(np.frombuffer(block["ids"], dtype=np.int64),
                            np.frombuffer(block["labels"], dtype=np.int64),
                            np.stack([np.frombuffer(d, dtype=np.int64) for d in block["dimensions"]]))
        yield search.found()

    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    return (blocks.select("ids", "labels", "dimensions").mapInArrow(run, BEST_SCHEMA)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.wanted))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, workspace: Workspace,
                        positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The first negatives of each anchor and each of its first positives.

    ``vectors`` is a table as ``whole_vectors`` gives it, and ``is_anchor`` a condition on it. An
    anchor's positives are the rows of its label with the highest inner products. Its negatives for a
    positive are the rows of other labels whose score is 80% to 100% of the positive's. Ties go to the
    smaller id. Scores are exact below 2 ** 53. Rows that repeat an id count each, but never as
    partners of that id. Vectors of different lengths are compared as if the shorter one went on with
    zeros. Returns anchor_id, positive_id, rank from 1, negative_id and both scores.
    """
    spark = workspace.spark
    blocks = store_by_dimension(vectors, workspace)
    queries, row = with_row_ids(vectors.where(is_anchor), workspace)
    parts = 1 + queries.count() // BLOCK_ANCHORS
    results = []
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64(row), F.lit(parts)) == part).drop(row).toArrow()
        ids, labels = (own.column(c).to_numpy() for c in ("vec_id", "label"))
        matrix = as_matrix(own.column("vector").combine_chunks()).T
        anywhere = np.full((len(ids), 1), np.inf)
        near = best_rows(blocks, Anchors(ids, labels, matrix, -anywhere, anywhere, True,
                                         positives)).toArrow().to_pandas()
        # A place without a positive has an empty range.
        lowest, highest = (np.full((len(ids), positives), v) for v in (np.inf, -np.inf))
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        lowest[at] = -(-LOWEST_PERCENT * score // 100)
        highest[at] = HIGHEST_PERCENT * score // 100
        found = best_rows(blocks, Anchors(ids, labels, matrix, lowest, highest, False, negatives))
        near["anchor_id"], near["positive"] = ids[near["anchor"]], near["rank"] - 1
        pairs = spark.createDataFrame(
            pa.Table.from_pandas(near[["anchor", "positive", "anchor_id", "vec_id", "score"]],
                                 preserve_index=False)).toDF(
            "anchor", "positive", "anchor_id", "positive_id", "positive_score")
        results.append(workspace.stage(found.join(F.broadcast(pairs), ["anchor", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionByName, results)
