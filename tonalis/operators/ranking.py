"""Top-k, first-n and fixed-size samples.

Per-group limits are written as ``rank <= k`` filters over a window, which Spark plans as a
``WindowGroupLimit``: every task keeps only its own top k per group before the shuffle, so a
group holding a third of all rows still moves at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_by_count(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k largest counts; ties at the k-th place are broken by key for repeatability."""
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(k)


def first_seen_counts(occurrences: DataFrame, tag: str, keys=(),
                      order=("received_at", "msg_id", "pos")) -> DataFrame:
    """Occurrence count and earliest occurrence per (keys, tag)."""
    first = F.min(F.struct(*[F.col(c) for c in order]))
    return occurrences.groupBy(*keys, tag).agg(F.count(F.lit(1)).alias("count"),
                                               first.alias("first_seen"))


def rank_by_count_then_first_seen(counts: DataFrame, tag: str, keys=(), k: int = 10,
                                  extra=()) -> DataFrame:
    """Ranks 1..k by count descending, then first occurrence ascending, per group of keys."""
    order = [F.desc("count"), F.asc("first_seen")]
    if not keys:
        top = counts.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy(*order)))
    else:
        w = Window.partitionBy(*keys).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), tag, "count", *extra)


def first_n_per_label(rows: DataFrame, order: list[Column], n: int = 5,
                      labels=("POSITIVE", "NEGATIVE"), key: str = "msg_id",
                      label: str = "sentiment", partition=()) -> DataFrame:
    """The first n distinct keys per label in ``order``, with a 1-based rank.

    ``rows`` may still hold identical copies of a key. ``order`` must end with the key, so that
    copies tie and distinct keys do not: a dense rank then counts distinct keys, the window
    keeps at most n of them per task and group, and copies are collapsed only among those.
    """
    by = [*partition, label]
    w = Window.partitionBy(*by).orderBy(*order)
    candidates = (rows.filter(F.col(label).isin(*labels))
                  .withColumn("rank", F.dense_rank().over(w))
                  .filter(F.col("rank") <= n))
    return candidates.distinct().withColumn(
        "rank", F.col("rank").cast("int"))


def sample_key(seed: int, *cols: str) -> Column:
    """A seeded pseudo-random sort key; equal inputs give equal keys."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_per_label(rows: DataFrame, n: int = 10, seed: int = 42, key: str = "msg_id",
                     labels=("POSITIVE", "NEGATIVE"), partition=()) -> DataFrame:
    """Up to n distinct keys per label, uniformly at random without replacement.

    Ordering by a seeded hash of the key and keeping the n smallest is a uniform sample of
    fixed size; the same seed and input give the same rows.
    """
    rows = rows.withColumn("_sample_key", sample_key(seed, key))
    picked = first_n_per_label(rows, [F.col("_sample_key"), F.col(key)], n=n, labels=labels,
                               key=key, partition=partition)
    return picked.drop("_sample_key")
