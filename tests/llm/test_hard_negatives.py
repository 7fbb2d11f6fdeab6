"""Hard negatives against all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonalis.llm import hard_negatives
from tonalis.llm.common import Workspace

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT, score LONG"


def brute_negatives(rows, anchors, scale=256, wanted=5):
    kept = [(i, np.floor(np.array(v) * scale).astype(int), label) for i, v, label, _ in rows]
    found = []
    for a, vector, label in kept:
        if not anchors(a):
            continue
        scored = [(-int(vector @ other), b, other_label == label)
                  for b, other, other_label in kept if b != a]
        for positive, p, _ in sorted(s for s in scored if s[2])[:wanted]:
            inside = sorted(s for s in scored if not s[2]
                            and -80 * positive <= -100 * s[0] <= -100 * positive)[:wanted]
            found += [(a, p, rank, n, -positive, -negative)
                      for rank, (negative, n, _) in enumerate(inside, 1)]
    return sorted(found)


def mine(spark, rows, anchors):
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    return hard_negatives.mine_hard_negatives(vectors, anchors, Workspace(spark, "negatives"))


@pytest.mark.parametrize("dimensions, size", [(40, 1.0), (3, 1.0), (8, 1e5)])
def test_negatives_equal_all_scores(spark, monkeypatch, dimensions, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "DIMENSIONS_A_STEP", 4)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, dimensions)), 1) * size
    vectors[::3] = vectors[0]  # a third of all rows are copies
    rows = [(i * 3, v.tolist(), int(rng.integers(4)), 0) for i, v in enumerate(vectors)]
    found = sorted(map(tuple, mine(spark, rows, F.col("vec_id") % 10 == 0).collect()))
    expected = brute_negatives(rows, lambda i: i % 10 == 0)
    assert expected and found == expected


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1, 9), (1, [1.0, 0.1], 1, 9), (2, [0.9, 0.0], 2, 9)]
    bad = [(3, None, 2, 9), (4, [0.9, None], 2, 9), (5, [0.9, nan], 2, 9), (6, [inf, 0.0], 2, 9),
           (7, [0.9, 0.0], None, 9), (None, [0.9, 0.0], 2, 9)]
    found = mine(spark, good + bad, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256, 230 * 256)]


def test_repeated_ids_short_vectors_and_empty_tables(spark):
    rows = [(0, [1.0], 1, 9), (0, [1.0], 1, 9), (1, [1.0, 5.0], 1, 9), (2, [1.0, 0.0], 2, 9),
            (2, [1.0, 0.0], 2, 9), (3, [], 2, 9)]
    found = mine(spark, rows, F.col("vec_id") == 0).collect()
    # Both rows of the anchor find both rows of the negative.
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in found) == [
        (1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]
    assert mine(spark, [], F.lit(True)).count() == 0
    assert mine(spark, rows, F.lit(False)).count() == 0
    assert mine(spark, rows[:3], F.lit(True)).count() == 0
