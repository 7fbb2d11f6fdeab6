"""Jobs that span all three ways posts arrive: feed messages, batch requests and uploads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.functions import scoring
from tonalis.functions.stats import batch_statistics
from tonalis.operators import posts as ops
from tonalis.operators.timeline import totals_at
from tonalis.operators.validation import (
    batch_reject_reason, collapse_copies, posts_from_batches, text_reject_reason)
from tonalis.plans.feed import Feed
from tonalis.session import new_job_dir, spread, stage
from tonalis.sources import uploads as src
from tonalis.plans.uploads import spread_uploads
from tonalis.sources.tables import read_batches


def source_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch statistics per origin: 'single' feed messages, 'batch' items, 'file' posts."""
    feed = Feed(spark, tables_dir)
    single = feed.labels().select(F.lit("single").alias("origin"), "sentiment", "confidence")
    items = posts_from_batches(read_batches(spark, tables_dir))
    items = spread(items, "batch_id", "pos").select("text")
    files = src.ingest_uploads(spread_uploads(spark, tables_dir)).select("text")
    scored = [ops.score_posts(df, feed.lexicon, keep_cleaned=False)
              .select(F.lit(origin).alias("origin"), "sentiment", "confidence")
              for origin, df in (("batch", items), ("file", files))]
    return batch_statistics(single.unionByName(scored[0]).unionByName(scored[1]), "origin")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected inputs per source and reason, each message, request or upload once."""
    tweets = Feed(spark, tables_dir).tweets
    feed_rejects = collapse_copies(
        tweets.select("msg_id", text_reject_reason(F.col("text")).alias("reason"))
        .filter(F.col("reason").isNotNull())).select(F.lit("tweets").alias("source"), "reason")
    batch_rejects = (read_batches(spark, tables_dir)
                     .select(batch_reject_reason(F.col("tweets")).alias("reason"))
                     .filter(F.col("reason").isNotNull())
                     .select(F.lit("batches").alias("source"), "reason"))
    upload_rejects = src.upload_rejects(spread_uploads(spark, tables_dir)).select(
        F.lit("uploads").alias("source"), "reason")
    rejects = feed_rejects.unionByName(batch_rejects).unionByName(upload_rejects)
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def upload_versus_feed(spark: SparkSession, tables_dir: str,
                       span: dt.timedelta = dt.timedelta(hours=24),
                       output_dir: str | None = None) -> DataFrame:
    """Set each acceptable upload's mood beside the feed's mood in the ``span`` before it.

    Mood is the mean of 1 for a positive, 0 for a neutral and -1 for a negative post. All posts of a
    file count. The feed's part is the difference of two running totals.
    """
    feed = Feed(spark, tables_dir)
    mood = scoring.mood(F.col("sentiment"))
    posts = src.parse_uploads(spread_uploads(spark, tables_dir)).where("reason IS NULL").select(
        "upload_id", "uploaded_at", F.posexplode("posts").alias("pos", "text"))
    scored = ops.score_posts(spread(posts, "upload_id", "pos"), feed.lexicon, keep_cleaned=False)
    files = stage(scored.groupBy("upload_id", "uploaded_at").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(mood).alias("mood")),
        os.path.join(new_job_dir(spark, "upload_versus_feed", output_dir), "files"))
    events = feed.labels("received_at").select(
        F.col("received_at").alias("moment"), F.lit(1).alias("feed_posts"), mood.alias("feed_mood"))
    start = F.timestamp_micros(F.unix_micros("uploaded_at") - span // dt.timedelta(microseconds=1))
    spans = files.withColumn("start", start)
    totals = totals_at(events, spans.select(F.explode(F.array("start", "uploaded_at")).alias("moment")),
                       "moment", "feed_posts", "feed_mood")
    for end, name in (("start", "before"), ("uploaded_at", "after")):
        spans = spans.join(totals.select(F.col("moment").alias(end), F.struct(
            "feed_posts", "feed_mood").alias(name)), end)
    feed_posts = F.col("after.feed_posts") - F.col("before.feed_posts")
    feed_mood = F.try_divide(F.col("after.feed_mood") - F.col("before.feed_mood"), feed_posts)
    return spans.select("upload_id", "uploaded_at", "posts", "mood", feed_posts.alias("feed_posts"),
                        feed_mood.alias("feed_mood"))
