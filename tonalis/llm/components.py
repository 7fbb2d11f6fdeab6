"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Each linked node and the smallest node it can reach, as (node, component).

    ``links`` has the columns a and b, in any order and with repeats. Every step points nodes at
    smaller ones until each component is a star around its smallest node; the number of steps
    grows with the logarithm of the longest path. No step gathers a node's links in one row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = workspace.stage(links.where("a <> b").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"))
        last, edges = edges, workspace.stage(small.distinct(), "links")
        workspace.drop(last)
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                roots.withColumn("component", F.col("node")))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of a table of links: equal tables give equal values."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
