"""Operators on who mentions whom: a ranking of accounts and the circles they form.

They work on two tables: ``links`` (author, account), one row for each account that an author
mentions, and ``accounts`` (account), every author and mentioned account, both without repeats.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonalis import paths
from tonalis.functions import text
from tonalis.session import stage

DAMPING = 0.85
#: The ranking ends when no account's influence changes by more than this share in one step.
LARGEST_CHANGE = 2e-5


def with_mentions(posts: DataFrame, *columns: str) -> DataFrame:
    """(author, mentioned, columns) of posts with an author: handles in lower case, repeats kept."""
    cleaned = text.clean_text(F.col("text"))
    return posts.where("user_name IS NOT NULL").select(
        F.lower("user_name").alias("author"), text.mentions(cleaned).alias("mentioned"), *columns)


def link_tables(mentions: DataFrame, authors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links and accounts of (author, account) rows and of all authors; own mentions are no links."""
    links = mentions.select("author", "account").where("author <> account").distinct()
    accounts = authors.select(F.col("author").alias("account")).unionByName(
        mentions.select("account")).distinct()
    return links, accounts


def rank_by_influence(links: DataFrame, accounts: DataFrame, folder: str,
                      damping: float = DAMPING) -> DataFrame:
    """Each account's influence, mentioned_by and mentions.

    An account passes ``damping`` of its influence on to those it mentions, in equal parts; one that
    mentions nobody passes it to all. The rest is shared by all accounts. Influence sums to 1.

    The links keep their partitions over all steps, so a step shuffles only the accounts' influence,
    added up per account before the shuffle. Each step's result is written to ``folder``, so a lost
    executor costs one step; the folder must not hold another ranking.
    """
    spark = links.sparkSession
    sent = links.groupBy(F.col("author").alias("account")).agg(F.count(F.lit(1)).alias("mentions"))
    got = links.groupBy("account").agg(F.count(F.lit(1)).alias("mentioned_by"))
    known = accounts.join(sent, "account", "left").join(got, "account", "left").na.fill(0)
    state = stage(known.withColumn("influence", F.lit(None).cast("double")),
                  os.path.join(folder, "accounts"))
    total = state.count()
    if not total:
        return state.select("account", "influence", "mentioned_by", "mentions")
    state = state.withColumn("influence", F.lit(1.0 / total))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = links.repartition(parts, "author").persist(StorageLevel.DISK_ONLY)
    silent = F.sum(F.when(F.col("mentions") == 0, F.col("influence")).otherwise(0.0))
    unspent, step, previous = state.agg(silent).first()[0], 0, None
    while True:
        passed = fixed.join(
            state.where("mentions > 0").select(F.col("account").alias("author"),
                                               (F.col("influence") / F.col("mentions")).alias("part")),
            "author").select("account", "part")
        own = state.select("account", F.col("influence").alias("before"), "mentioned_by", "mentions")
        shared = (1 - damping + damping * unspent) / total
        summed = passed.unionByName(own, allowMissingColumns=True).groupBy("account").agg(
            (F.coalesce(F.sum("part"), F.lit(0.0)) * damping + shared).alias("influence"),
            *[F.max(c).alias(c) for c in ("before", "mentioned_by", "mentions")])
        path = os.path.join(folder, f"step_{step}")
        state = stage(summed, path)
        change, unspent = state.agg(
            F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence")), silent).first()
        if previous:
            paths.remove_own(spark, previous)
        if change <= LARGEST_CHANGE:
            fixed.unpersist()
            return state.select("account", "influence", "mentioned_by", "mentions")
        previous, step = path, step + 1


def count_circles(links: DataFrame, folder: str) -> DataFrame:
    """Per account its ties, the pairs of them that are tied too (triangles), and their share.

    A tie joins two accounts of which one mentions the other. Each tie is directed from the account
    with fewer ties to the one with more. An account then points to at most the square root of twice
    the number of ties, however many point to it, so a hub costs no more than others. ``folder`` gets
    the directed ties and the triangles.
    """
    ties = stage(links.select(F.least("author", "account").alias("a"),
                              F.greatest("author", "account").alias("b")).distinct(),
                 os.path.join(folder, "ties"))
    counts = ties.select(F.explode(F.array("a", "b")).alias("account")).groupBy("account").agg(
        F.count(F.lit(1)).alias("ties"))
    ranked = ties
    for end in ("a", "b"):
        ranked = ranked.join(counts.select(F.col("account").alias(end), F.struct(
            "ties", "account").alias(f"rank_{end}")), end)
    directed = stage(ranked.select(F.least("rank_a", "rank_b").alias("low"),
                                   F.greatest("rank_a", "rank_b").alias("high")),
                     os.path.join(folder, "directed"))
    first = directed.select("low", F.col("high").alias("middle"))
    second = directed.select("low", F.col("high").alias("top"))
    corners = first.join(second, "low").where("middle < top")
    closed = corners.join(directed.select(F.col("low").alias("middle"), F.col("high").alias("top")),
                          ["middle", "top"], "left_semi")
    triangles = closed.select(F.explode(F.array("low", "middle", "top")).alias("corner")).groupBy(
        F.col("corner.account").alias("account")).agg(F.count(F.lit(1)).alias("triangles"))
    pairs = F.col("ties") * (F.col("ties") - 1) / 2
    return (counts.join(triangles, "account", "left").na.fill(0, ["triangles"])
            .select("account", "ties", "triangles",
                    F.when(F.col("ties") > 1, F.col("triangles") / pairs).alias("closeness")))
