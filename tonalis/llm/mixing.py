"""Mixing sources to target weights by fitting a subset of documents to each source's budget.

Documents are counted by source and exact length. A source's budget is filled by whole repeats of
the source, then by an even share of every length, rounded by a seeded draw, and the last words by
a knapsack with a bounded table. The histogram says how many documents of each length to take; a
seeded draw says which.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace, number_in_groups, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
KNAPSACK_CELLS = 1 << 17


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to the budget.

    An even share of each length comes first, so the lengths keep their mix. A knapsack over the
    documents left then closes the gap. Where it can't, documents are given back, one at first and
    then twice as many each time up to all, and the knapsack fills their place too.
    ``lengths`` must be in ascending order.
    """
    total = int((lengths * counts).sum())
    usable = np.where(lengths > 0, counts, 0)
    if total == 0 or budget <= 0:
        return np.zeros(len(lengths), dtype=np.int64)
    budget = min(budget, total)
    rng = np.random.default_rng(seed)
    take = _even_part(usable, budget, total, rng)
    gap, back = budget - int((take * lengths).sum()), 0
    while gap:
        number = int(take.sum())
        back = min(back, number)
        kept = take - _even_part(take, back, max(1, number), rng)
        missing = budget - int((kept * lengths).sum())
        if missing > 0:
            filled = kept + _knapsack(lengths, usable - kept, missing)
            left = budget - int((filled * lengths).sum())
            if abs(left) < abs(gap):
                take, gap = filled, left
        if back == number:
            break
        back = max(1, 2 * back)
    return take


def _even_part(counts: np.ndarray, part: int, whole: int, rng: np.random.Generator) -> np.ndarray:
    """The share ``part / whole`` of each count, rounded up or down.

    One draw rounds the running sum of all shares, so neighbours make up for each other: with
    lengths in order, the words taken are off by no more than about the longest document.
    """
    draw = int(rng.integers(whole))
    return np.diff([(int(c) * part + draw) // whole for c in np.cumsum(counts)],
                   prepend=0).astype(np.int64)


def _knapsack(lengths: np.ndarray, free: np.ndarray, budget: int,
              cells: int = KNAPSACK_CELLS) -> np.ndarray:
    """Bounded knapsack: numbers per length whose words come nearest to the budget.

    Sums up to twice the budget are looked at, as no larger one is nearer than 0. Each cell of the
    table holds one exact sum. Up to ``cells`` words a cell is one word wide and the result is the
    best there is; above, cells are wider and of the sums that fall into one the first is kept.
    """
    width = -(-2 * budget // cells) or 1
    sums = np.full(2 * budget // width + 1, -1, dtype=np.int64)
    sums[0] = 0
    by = np.full(len(sums), -1, dtype=np.int64)
    items: list[tuple[int, int]] = []
    goal = budget // width
    for i in np.lexsort((-lengths, -free)):
        rest, chunk = int(min(free[i], 2 * budget // max(1, int(lengths[i])))), 1
        while rest > 0 and sums[goal] < 0:
            number = min(chunk, rest)
            grown = sums[sums >= 0] + number * int(lengths[i])
            grown = grown[grown <= 2 * budget]
            places = grown // width
            fresh = sums[places] < 0
            places, first = np.unique(places[fresh], return_index=True)
            sums[places] = grown[fresh][first]
            by[places] = len(items)
            items.append((int(i), number))
            rest, chunk = rest - number, chunk * 2
        if sums[goal] >= 0:
            break
    take = np.zeros(len(lengths), dtype=np.int64)
    reached = sums[sums >= 0]
    at = int(reached[np.argmin(np.abs(reached - budget))])
    while at:
        i, number = items[by[at // width]]
        take[i] += number
        at -= number * int(lengths[i])
    return take


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's share of all words by weight, at most ``max_repeats`` times its own words.

    Weights repeat over the sources in code-point order, null last. What a full source can't take
    goes to the others by weight. Works on one row per source: sources fill up in the order of
    limit to weight, so running sums over that order give the common level of the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.select(
        "source", "source_size",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).alias("source_no"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (ordered
               .withColumn("weight", cycle[(F.col("source_no") - 1) % len(weights)])
               .withColumn("cap", F.col("source_size") * max_repeats)
               .withColumn("fill", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    earlier = Window.orderBy("fill", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    levelled = limited.withColumn("level", level)
    shared = F.min(F.when(F.col("fill") > F.col("level"),
                          F.struct("fill", "source_no", "level"))).over(everything)["level"]
    return levelled.withColumn("common", shared).select(
        "source", "source_no", "source_size",
        F.when(F.col("fill") > F.col("level"), F.col("weight") * F.col("common"))
        .otherwise(F.col("cap").cast("double")).alias("target"))


def mix_sources(docs: DataFrame, workspace: Workspace, seed: int = 17,
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                row: str = "doc_id") -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``row``, size (its words), source_size, target and copies, from 0 to ``max_repeats``.
    A null text and a text without words have size 0 and are taken as often as their source as a
    whole. A null source is a source of its own. ``row`` must be unique; it is another column than
    doc_id where ids may be null or repeated. Equal texts count as separate documents. The same input and seed give the same mix.
    """
    sizes = workspace.stage(docs.select(
        F.col(row).alias("row"), F.coalesce("doc_id", row).alias("id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size")), "sizes")
    targets = workspace.stage(
        source_targets(sizes, weights, max_repeats)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.least(
            F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats))).otherwise(1))
        .withColumn("budget", F.when(F.col("repeats") < max_repeats, F.round(
            F.col("target") - F.col("repeats") * F.col("source_size"))).otherwise(0)
            .cast("long")), "targets")
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "row", "id", "size", "source_no", "source_size", "target", "repeats", "budget")
    lengths = numbered.groupBy("source_no", "budget", "size").count()

    def fit(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("size")
        take = fit_budget(histogram["size"].to_numpy(), histogram["count"].to_numpy(),
                          int(histogram["budget"].iloc[0]),
                          seed + int(histogram["source_no"].iloc[0]))
        return histogram[["source_no", "size"]].assign(take=take)

    takes = workspace.stage(lengths.groupBy("source_no").applyInPandas(
        fit, "source_no int, size long, take long"), "takes")
    drawn = number_in_groups(numbered, ["source_no", "size"], "id", seed, "place", "row")
    return drawn.join(takes, ["source_no", "size"]).select(
        F.col("row").alias(row), "size", "source_size", "target",
        (F.col("repeats") + (F.col("place") < F.col("take")).cast("int")).cast("int")
        .alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to source weights 5, 2, 1 and say how many words of each are taken."""
    docs = read_table(spark, tables_dir, "documents")
    mix = mix_sources(docs, Workspace(spark, "mixing"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).cast("long").alias("taken"))
