"""Streams on the feed's accounts: who mentions whom, sittings of an author, and reposted items."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.functions import scoring
from tonalis.functions.clock import utc_hour
from tonalis.operators import accounts as ops
from tonalis.operators.validation import accepted_text, posts_from_batches
from tonalis.sources.tables import stream_source
from tonalis.streaming.common import StreamJob, read_epochs, run_available, write_epoch
from tonalis.streaming.feed import drop_copies, feed_stream, label_stream
from tonalis.streaming.merged import MergedTable

MENTIONS_SCHEMA = "author STRING, account STRING, mentions BIGINT"
AUTHORS_SCHEMA = "author STRING"
POST_SCHEMA = "STRUCT<received_at: TIMESTAMP, msg_id: BIGINT, sentiment: STRING>"
SESSIONS_SCHEMA = ("user_name STRING, session_start TIMESTAMP, session_end TIMESTAMP, posts BIGINT, "
                   f"negative BIGINT, first {POST_SCHEMA}, last {POST_SCHEMA}")
REPOSTS_SCHEMA = ("batch_id BIGINT, pos INT, msg_id BIGINT, submitted_at TIMESTAMP, "
                  "received_at TIMESTAMP")


# ---------------------------------------------------------------- who mentions whom

def mention_tables(spark: SparkSession, folder: str) -> tuple[MergedTable, MergedTable]:
    """The stored counts of who mentions whom, and all authors seen."""
    counts = MergedTable(spark, f"{folder}/mentions", MENTIONS_SCHEMA, lambda rows: rows.groupBy(
        "author", "account").agg(F.sum("mentions").alias("mentions")))
    return counts, MergedTable(spark, f"{folder}/authors", AUTHORS_SCHEMA, DataFrame.distinct)


def rank_stored_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank accounts by influence from the stored tables of ``folder`` alone."""
    counts, authors = (table.read() for table in mention_tables(spark, folder))
    return ops.rank_by_influence(*ops.link_tables(counts, authors),
                                 f"{folder}/rankings/{uuid.uuid4().hex}")


def mention_influence_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             dedupe_horizon: str | None = None) -> DataFrame:
    """Keep counts of who mentions whom as the feed arrives, and write a new ranking at the end.

    Returns the counts; ``influence`` beside them holds the ranking.
    """
    job = StreamJob(spark, "mention_influence_stream", output_dir)
    rows = (feed_stream(spark, tables_dir).where(accepted_text(F.col("text")))
            .repartition("msg_id"))
    posts = drop_copies(ops.with_mentions(rows, "msg_id", "received_at"), dedupe_horizon)
    counts, authors = mention_tables(spark, job.root)

    def store(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        counts.add(batch.select("author", F.explode("mentioned").alias("account"),
                                F.lit(1).cast("bigint").alias("mentions")), epoch_id)
        authors.add(batch.select("author"), epoch_id)
        batch.unpersist()

    run_available(posts, job.checkpoint("mentions"), "append", store)
    rank_stored_accounts(spark, job.root).write.mode("overwrite").parquet(job.path("influence"))
    return counts.read()


# ---------------------------------------------------------------- sittings of an author

def merge_sessions(sessions: DataFrame, gap: dt.timedelta, *within: str) -> DataFrame:
    """Join an author's sessions that lie less than ``gap`` apart or overlap.

    With more columns ``within``, only sessions that agree in them are joined.
    """
    keys = ("user_name", *within)
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    start, end = (F.unix_micros(c) for c in ("session_start", "session_end"))
    pause = start - F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(pause < gap // dt.timedelta(microseconds=1), 0).otherwise(1)
    numbered = sessions.withColumn("_starts", starts).withColumn(
        "_number", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("posts").alias("posts"), F.sum("negative").alias("negative"),
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_number", *within)


def author_sessions(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    gap: dt.timedelta = dt.timedelta(minutes=30),
                    dedupe_horizon: str | None = None) -> DataFrame:
    """Split each author's messages into sittings as the feed arrives, with their mood.

    A message that comes late may join two sessions, so none is ever closed: each micro-batch stores
    its own pieces of sessions, and those of one author are joined when the table is read. Pieces are
    made within an hour first, so a busy author's messages don't all meet in one task.
    """
    job = StreamJob(spark, "author_sessions", output_dir)
    posts = label_stream(spark, tables_dir, "user_name", "received_at",
                         horizon=dedupe_horizon).where("user_name IS NOT NULL")
    stored = MergedTable(spark, job.path("sessions"), SESSIONS_SCHEMA,
                         lambda rows: merge_sessions(rows, gap))
    post = F.struct("received_at", "msg_id", "sentiment")

    def store(batch: DataFrame, epoch_id: int) -> None:
        single = batch.select(
            "user_name", F.col("received_at").alias("session_start"),
            F.col("received_at").alias("session_end"), F.lit(1).cast("bigint").alias("posts"),
            (F.col("sentiment") == scoring.NEGATIVE).cast("bigint").alias("negative"),
            post.alias("first"), post.alias("last"), utc_hour(F.col("received_at")).alias("hour"))
        stored.add(merge_sessions(single, gap, "hour"), epoch_id)

    run_available(posts, job.checkpoint("sessions"), "append", store)
    return stored.read().select(
        "user_name", "session_start", "session_end", "posts", "negative",
        F.col("first.sentiment").alias("first_sentiment"),
        F.col("last.sentiment").alias("last_sentiment"))


# ---------------------------------------------------------------- items that come again as posts

def batch_reposts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  span: dt.timedelta = dt.timedelta(hours=1),
                  horizon: str | None = None) -> DataFrame:
    """Batch items that also arrive as single posts within ``span``, joined as both streams arrive.

    The join is on the text's digest and a stretch of time as long as ``span``: an item waits in its
    own stretch and the next. A text that comes all the time is thus spread over many keys. Without a
    horizon both sides are kept, so no match is lost, whichever stream is read first. With one (such
    as "72 hours"), rows that lie further behind the newest are forgotten, and the state is bounded.
    """
    job = StreamJob(spark, "batch_reposts", output_dir)
    micros = span // dt.timedelta(microseconds=1)
    stretch = lambda at: F.floor(F.unix_micros(at) / micros)
    digest = F.sha2("text", 256).alias("digest")
    items = posts_from_batches(stream_source(spark, tables_dir, "batches")).where("route = 'batch'")
    messages = drop_copies(feed_stream(spark, tables_dir).where(accepted_text(F.col("text"))).select(
        "msg_id", "received_at", digest), horizon)
    if horizon:
        items = items.withWatermark("submitted_at", horizon)
    own = stretch("submitted_at")
    waiting = items.select("batch_id", "pos", "submitted_at", digest,
                           F.explode(F.array(own, own + 1)).alias("stretch"))
    arrived = messages.withColumn("stretch", stretch("received_at"))
    in_time = F.expr(f"received_at >= submitted_at AND "
                     f"received_at <= submitted_at + INTERVAL '{micros / 1e6:.6f}' SECOND")
    same = [waiting[c] == arrived[c] for c in ("digest", "stretch")]
    found = waiting.join(arrived, [*same, in_time]).select(
        "batch_id", "pos", "msg_id", "submitted_at", "received_at")
    out = job.path("reposts")
    run_available(found, job.checkpoint("reposts"), "append",
                  lambda batch, epoch_id: write_epoch(batch, out, epoch_id))
    return read_epochs(spark, out, REPOSTS_SCHEMA)
