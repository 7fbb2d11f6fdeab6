"""Jobs on accounts of the feed: whom they mention, who counts among them, and who answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.operators import accounts as ops
from tonalis.operators.validation import collapse_copies
from tonalis.plans.feed import Feed
from tonalis.session import new_job_dir, stage


def _links(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Links and accounts of the feed. Copies and retries of a post add none, so none are removed."""
    rows = stage(ops.with_mentions(Feed(spark, tables_dir).accepted("user_name")).distinct(),
                 f"{folder}/mentions")
    return ops.link_tables(rows.select("author", F.explode("mentioned").alias("account")), rows)


def mention_influence(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Rank accounts by who mentions them: a mention by an influential account weighs more."""
    folder = new_job_dir(spark, "mention_influence", output_dir)
    return ops.rank_by_influence(*_links(spark, tables_dir, folder), folder)


def mention_circles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per account, how many of the accounts it is tied to are tied to each other."""
    folder = new_job_dir(spark, "mention_circles", output_dir)
    return ops.count_circles(_links(spark, tables_dir, folder)[0], folder)


def mention_responses(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Per mentioned account, how many mentions it answers and the median time to the answer.

    An answer is the account's first later message that mentions the author. Both directions of a
    pair of accounts lie together, so the next answer is found by looking ahead, without a join.
    """
    feed = Feed(spark, tables_dir)
    posts = collapse_copies(ops.with_mentions(feed.accepted("user_name", "received_at"), "msg_id",
                                              "received_at"))
    sent = posts.select("msg_id", "received_at", "author",
                        F.explode(F.array_distinct("mentioned")).alias("account")).where(
        "author <> account")
    forth = F.col("author") < F.col("account")
    pairs = sent.select("account", "received_at", forth.alias("forth"),
                        F.least("author", "account").alias("a"),
                        F.greatest("author", "account").alias("b"))
    # Read from the last message back, so the nearest later answer is the least time so far. Messages
    # received at the same instant don't answer each other.
    later = Window.partitionBy("a", "b").orderBy(-F.unix_micros("received_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    back, ahead = (F.min(F.when(way, F.col("received_at"))).over(later)
                   for way in (~F.col("forth"), F.col("forth")))
    answer = F.when(F.col("forth"), back).otherwise(ahead)
    waited = (F.unix_micros("answered_at") - F.unix_micros("received_at")) / 1e6
    return pairs.withColumn("answered_at", answer).groupBy("account").agg(
        F.count(F.lit(1)).alias("requests"), F.count("answered_at").alias("answered"),
        F.percentile(waited, 0.5).alias("median_seconds"))
