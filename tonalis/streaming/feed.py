"""The feed as a stream: scoring, running counts, rankings and event-time windows.

Redelivered copies are dropped by a stateful de-duplication on msg_id (see ``drop_copies``)
whose state lives in the checkpoint, so a copy arriving in a later micro-batch or after a
restart is still recognised. Rows are hash-partitioned on msg_id before scoring: that spreads
the scoring of a micro-batch over all shuffle partitions and is already the partitioning the
de-duplication state needs, so each stream has one exchange in front of its state.
Aggregates without an event-time bound count every accepted message, however late. Those with few
groups run in complete mode; those per hashtag or author store what each micro-batch adds. The
event-time job uses a watermark and emits each hour once it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.functions import scoring, text
from tonalis.functions.clock import client_timestamp, utc_hour
from tonalis.functions.stats import label_breakdown
from tonalis.operators import posts as ops
from tonalis.operators.validation import accepted_text, text_reject_reason
from tonalis.plans.history import default_history, overview, write_history
from tonalis.sources.tables import read_lexicon, stream_source
from tonalis.streaming.common import (
    StreamJob, read_epochs, read_snapshot, run_available, snapshot_writer, write_epoch)
from tonalis.streaming.merged import MergedTable

COUNTS_SCHEMA = "sentiment STRING, count BIGINT"
TAG_COUNTS_SCHEMA = "hashtag STRING, count BIGINT"
RANKED_SCHEMA = "rank INT, hashtag STRING, count BIGINT"
HOURLY_SCHEMA = ("hour_start TIMESTAMP, total BIGINT, positive BIGINT, negative BIGINT, "
                 "neutral BIGINT, average_confidence DOUBLE")
AUTHOR_SUMS_SCHEMA = ("user_name STRING, posts BIGINT, positive BIGINT, negative BIGINT, "
                      "neutral BIGINT, confidence_milli BIGINT")
SCORED_SCHEMA = ("msg_id BIGINT, tweet STRING, sentiment STRING, confidence DOUBLE, "
                 "positive_score BIGINT, negative_score BIGINT, emoji_score BIGINT, "
                 "analysis_timestamp TIMESTAMP")
OVERVIEW_SCHEMA = ("total_analyzed BIGINT, sentiment_distribution MAP<STRING,BIGINT>, "
                   "last_analysis TIMESTAMP")
CLOCK_TOLERANCE = "INTERVAL 5 MINUTES"
EVENT_SCHEMA = ("hour_start TIMESTAMP, hour_end TIMESTAMP, total BIGINT, positive BIGINT, "
                "negative BIGINT, neutral BIGINT")


def feed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None):
    return stream_source(spark, tables_dir, "tweets", max_files)


def drop_copies(rows: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies of a msg_id from a stream of feed rows.

    Without a horizon every msg_id seen stays in the state store, so a copy is recognised
    however late it comes, at the cost of state that grows with the feed. With a horizon (such
    as "72 hours") an id is kept until the arrival-time watermark passes its received_at plus
    the horizon. A copy carries its original's received_at, so one that comes after that is
    older than the watermark and is dropped as late: copies still count once, and the state
    stays bounded. Only a first delivery arriving more than the horizon behind the newest
    arrival would be lost, which a feed in arrival order never produces.
    """
    if horizon is None:
        return rows.dropDuplicates(["msg_id"])
    return rows.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["msg_id"])


def label_stream(spark: SparkSession, tables_dir: str, *columns: str,
                 horizon: str | None = None) -> DataFrame:
    """(msg_id, sentiment, confidence, columns) per accepted message, copies dropped."""
    lexicon = read_lexicon(spark, tables_dir)
    rows = feed_stream(spark, tables_dir).filter(accepted_text(F.col("text")))
    # Hash-partitioning on msg_id before scoring spreads the work of a micro-batch over all
    # shuffle partitions, and is the partitioning the de-duplication state needs anyway, so
    # the stream has a single exchange.
    extra = [c for c in columns if c != "received_at"]
    rows = rows.select("msg_id", "received_at", "text", *extra).repartition("msg_id")
    scored = ops.score_posts(rows, lexicon, keep_cleaned=False)
    unique = drop_copies(scored.select("msg_id", "received_at", "sentiment", "confidence", *extra),
                         horizon)
    return unique.select("msg_id", "sentiment", "confidence", *columns)


def tag_stream(spark: SparkSession, tables_dir: str, kind: str = "hashtag",
               horizon: str | None = None) -> DataFrame:
    """One row per tag occurrence of each accepted message, copies dropped per message."""
    rows = (feed_stream(spark, tables_dir).filter(accepted_text(F.col("text")))
            .select("msg_id", "received_at", "text").repartition("msg_id"))
    cleaned = text.clean_text(F.col("text"))
    found = text.hashtags(cleaned) if kind == "hashtag" else text.mentions(cleaned)
    per_message = drop_copies(rows.select("msg_id", "received_at", found.alias("_tags")), horizon)
    return per_message.select("msg_id", "received_at", F.posexplode("_tags").alias("pos", kind))


def _complete(job: StreamJob, stream: DataFrame, name: str, schema: str) -> DataFrame:
    out = job.path(name)
    run_available(stream, job.checkpoint(name), "complete", snapshot_writer(out))
    return read_snapshot(job.spark, out, schema)


def _summed(job: StreamJob, stream: DataFrame, name: str, schema: str) -> DataFrame:
    """Keep sums per value of the schema's first column; a micro-batch writes only its own groups."""
    key, *sums = (column.split()[0] for column in schema.split(", "))
    table = MergedTable(job.spark, job.path(name), schema, lambda rows: rows.groupBy(key).agg(
        *(F.sum(column).alias(column) for column in sums)))
    run_available(stream, job.checkpoint(name), "append", table.add)
    return table.read()


def sentiment_counts_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            dedupe_horizon: str | None = None):
    """Running message counts per label, republished after every micro-batch."""
    job = StreamJob(spark, "sentiment_counts_stream", output_dir)
    counts = label_stream(spark, tables_dir, horizon=dedupe_horizon).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("count"))
    return _complete(job, counts, "sentiment_counts", COUNTS_SCHEMA)


def hashtag_counts_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          dedupe_horizon: str | None = None):
    job = StreamJob(spark, "hashtag_counts_stream", output_dir)
    uses = tag_stream(spark, tables_dir, horizon=dedupe_horizon).select(
        "hashtag", F.lit(1).cast("bigint").alias("count"))
    return _summed(job, uses, "hashtag_sums", TAG_COUNTS_SCHEMA)


def top_hashtags_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        k: int = 10, dedupe_horizon: str | None = None) -> DataFrame:
    """Running per-tag counts and first occurrence; the top k is republished per batch."""
    job = StreamJob(spark, "top_hashtags_stream", output_dir)
    counts = tag_stream(spark, tables_dir, horizon=dedupe_horizon).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("received_at", "msg_id", "pos")).alias("first_seen"))
    out = job.path("top_hashtags")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        order = [F.desc("count"), F.asc("first_seen")]
        top = batch.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))
        ranked.select("rank", "hashtag", "count").write.mode("overwrite").parquet(out)

    run_available(counts, job.checkpoint("top_hashtags"), "complete", publish)
    return read_snapshot(spark, out, RANKED_SCHEMA)


def hourly_sentiment_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            dedupe_horizon: str | None = None):
    """Per arrival hour label counts; no watermark, so no accepted message is ever dropped."""
    job = StreamJob(spark, "hourly_sentiment_stream", output_dir)
    labels = label_stream(spark, tables_dir, "received_at", horizon=dedupe_horizon).withColumn(
        "hour_start", utc_hour(F.col("received_at")))
    return _complete(job, label_breakdown(labels, "hour_start", count_name="total"), "hourly",
                     HOURLY_SCHEMA)


def author_sentiment_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            dedupe_horizon: str | None = None):
    job = StreamJob(spark, "author_sentiment_stream", output_dir)
    labels = label_stream(spark, tables_dir, "user_name", horizon=dedupe_horizon)
    posts = labels.select(
        "user_name", F.lit(1).cast("bigint").alias("posts"),
        *((F.col("sentiment") == label).cast("bigint").alias(label.lower())
          for label in (scoring.POSITIVE, scoring.NEGATIVE, scoring.NEUTRAL)),
        scoring.confidence_milli(F.col("confidence")).alias("confidence_milli"))
    mean = F.col("confidence_milli") / (F.col("posts") * F.lit(1000.0))
    return _summed(job, posts, "author_sums", AUTHOR_SUMS_SCHEMA).select(
        "user_name", "posts", "positive", "negative", "neutral", mean.alias("average_confidence"))


def score_tweet_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       dedupe_horizon: str | None = None, history_path: str | None = None):
    """Validate, score and stamp each message as it arrives.

    Each micro-batch writes accepted scores to the output table, accepted records to the
    history table and rejected messages with their reason to quarantine.
    """
    job = StreamJob(spark, "score_tweet_stream", output_dir)
    lexicon = read_lexicon(spark, tables_dir)
    unique = drop_copies(feed_stream(spark, tables_dir).select("msg_id", "received_at", "text"),
                         dedupe_horizon)
    scores, quarantine = job.path("scores"), job.path("quarantine")
    history = history_path or default_history(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Scored once for both outputs; a rejected text is hidden from the scorer.
        reason = text_reject_reason(F.col("text"))
        batch = scoring.score(
            batch.withColumn("reason", reason)
            .withColumn("_accepted", F.when(F.col("reason").isNull(), F.col("text"))),
            lexicon, text="_accepted", keep_cleaned=False).persist()
        accepted = batch.filter(F.col("reason").isNull())
        scored = accepted.select(
            "msg_id", F.col("text").alias("tweet"), "sentiment", "confidence", "positive_score",
            "negative_score", "emoji_score", F.col("received_at").alias("analysis_timestamp"))
        write_epoch(scored, scores, epoch_id)
        write_history(accepted.select(
            F.lit("single").alias("origin"), F.col("msg_id").alias("origin_id"),
            F.lit(0).alias("pos"), "text", "sentiment",
            F.col("received_at").alias("analysis_timestamp")), history,
            job.history_run(epoch_id), replace=True)
        write_epoch(batch.filter(F.col("reason").isNotNull()).select(
            "msg_id", "received_at", "text", "reason"), quarantine, epoch_id)
        batch.unpersist()

    run_available(unique, job.checkpoint("score"), "append", handle)
    return read_epochs(spark, scores, SCORED_SCHEMA)


def event_time_sentiment_stream(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None, lateness: str = "2 hours"):
    """Label counts per client-stamped hour, emitted once the watermark closes the hour.

    Posts whose client time is older than the watermark (latest client time seen minus
    ``lateness``) are dropped as too late, as are posts without a readable client time. So are
    posts stamped after their arrival by more than a clock's error: one such stamp would close
    every hour before it.
    """
    job = StreamJob(spark, "event_time_sentiment_stream", output_dir)
    lexicon = read_lexicon(spark, tables_dir)
    rows = (feed_stream(spark, tables_dir).filter(accepted_text(F.col("text")))
            .withColumn("event_time", client_timestamp(F.col("client_time")))
            .filter(F.col("event_time") <= F.col("received_at") + F.expr(CLOCK_TOLERANCE))
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["msg_id"]))
    scored = ops.score_posts(rows.select("msg_id", "event_time", "text"), lexicon,
                             keep_cleaned=False)
    hourly = scored.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == scoring.POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment") == scoring.NEGATIVE).alias("negative"),
        F.count_if(F.col("sentiment") == scoring.NEUTRAL).alias("neutral"))
    closed = hourly.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                           "total", "positive", "negative", "neutral")
    out = job.path("hours")
    run_available(closed, job.checkpoint("hours"), "append",
                  lambda batch, epoch_id: write_epoch(batch, out, epoch_id))
    return read_epochs(spark, out, EVENT_SCHEMA)


def history_overview_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            dedupe_horizon: str | None = None):
    """The history overview kept current from the feed and the batch requests as streams."""
    from tonalis.streaming.requests import batch_item_stream

    job = StreamJob(spark, "history_overview_stream", output_dir)
    single = label_stream(spark, tables_dir, "received_at", horizon=dedupe_horizon).select(
        "sentiment", F.col("received_at").alias("analysis_timestamp"))
    items = batch_item_stream(spark, tables_dir).select("sentiment", "analysis_timestamp")
    return _complete(job, overview(single.unionByName(items)), "overview", OVERVIEW_SCHEMA)
