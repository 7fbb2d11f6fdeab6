"""Streams over a growing folder equal the batch jobs over the same rows, across restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from conftest import DATA_DIR, lexicon_of, tables
from pyspark.sql import functions as F

import brute
from test_feed_jobs import python_client_time
from tonalis.plans import batches as batch_jobs
from tonalis.plans import feed
from tonalis.streaming import feed as feed_streams
from tonalis.streaming import requests as request_streams


@pytest.fixture(scope="module")
def growing(spark, tmp_path_factory):
    """A table folder whose feed and batch tables arrive in two parts, and a function adding
    the second part. Copies of one message may fall in different parts."""
    root = str(tmp_path_factory.mktemp("growing"))
    source = os.path.join(DATA_DIR, "odd")
    tweets = spark.read.parquet(os.path.join(source, "tweets.parquet"))
    batches = spark.read.parquet(os.path.join(source, "batches.parquet"))
    spark.read.parquet(os.path.join(source, "lexicon.parquet")).write.parquet(
        os.path.join(root, "lexicon.parquet"))
    first = F.abs(F.xxhash64("received_at")) % 2 == 0
    tweets.filter(first).write.parquet(os.path.join(root, "tweets.parquet"))
    batches.filter(F.col("batch_id") % 2 == 0).write.parquet(os.path.join(root, "batches.parquet"))

    def add_rest():
        tweets.filter(~first).write.mode("append").parquet(os.path.join(root, "tweets.parquet"))
        batches.filter(F.col("batch_id") % 2 == 1).write.mode("append").parquet(
            os.path.join(root, "batches.parquet"))

    return root, source, add_rest


def as_set(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_streams_across_restart(spark, growing, tmp_path):
    root, source, add_rest = growing
    out = {name: str(tmp_path / name) for name in
           ("counts", "tags", "top", "authors", "scores", "batches")}

    def run_all():
        return dict(
            counts=feed_streams.sentiment_counts_stream(spark, root, out["counts"]),
            tags=feed_streams.hashtag_counts_stream(spark, root, out["tags"]),
            top=feed_streams.top_hashtags_stream(spark, root, out["top"]),
            authors=feed_streams.author_sentiment_stream(spark, root, out["authors"]),
            scores=feed_streams.score_tweet_stream(spark, root, out["scores"]),
            batches=request_streams.analyze_batches_stream(spark, root, out["batches"]))

    partial = run_all()
    partial_total = sum(r["count"] for r in partial["counts"].collect())
    add_rest()
    final = run_all()

    assert as_set(final["counts"], "sentiment", "count") == as_set(
        feed.sentiment_counts(spark, source), "sentiment", "count")
    assert sum(r["count"] for r in final["counts"].collect()) > partial_total
    assert as_set(final["tags"], "hashtag", "count") == as_set(
        feed.hashtag_counts(spark, source), "hashtag", "count")
    assert as_set(final["top"], "rank", "hashtag", "count") == as_set(
        feed.top_hashtags_first_seen(spark, source), "rank", "hashtag", "count")
    cols = ("user_name", "posts", "positive", "negative", "neutral")
    assert as_set(final["authors"], *cols) == as_set(feed.sentiment_by_author(spark, source), *cols)
    assert as_set(final["scores"], "msg_id", "sentiment", "confidence") == as_set(
        feed.score_posts(spark, source), "msg_id", "sentiment", "confidence")
    batch_cols = ("batch_id", "accepted", "reason", "total_analyzed", "average_confidence")
    assert as_set(final["batches"], *batch_cols) == as_set(
        batch_jobs.analyze_batches(spark, source).filter(F.lit(True)), *batch_cols)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_event_time_stream_counts_closed_hours(spark, tmp_path, name):
    folder = tables(name)
    lexicon = brute.lexicon_dict(lexicon_of(folder))
    hours, newest = collections.defaultdict(collections.Counter), dt.datetime.min
    raw = pd.read_parquet(os.path.join(folder, "tweets.parquet")).drop_duplicates("msg_id")
    for r in raw[raw.text.map(brute.accepted)].itertuples():
        at = python_client_time(r.client_time)
        if at is None or at > r.received_at + dt.timedelta(minutes=5):
            continue
        at = at.replace(tzinfo=None)
        newest = max(newest, at)
        hours[at.replace(minute=0, second=0, microsecond=0)][
            brute.score(r.text, lexicon)["sentiment"]] += 1
    hour = dt.timedelta(hours=1)
    want = sorted((start, start + hour, n.total(), n["POSITIVE"], n["NEGATIVE"], n["NEUTRAL"])
                  for start, n in hours.items() if start + hour <= newest - 2 * hour)
    found = feed_streams.event_time_sentiment_stream(spark, folder, str(tmp_path / "ev"))
    assert want and sorted(map(tuple, found.collect())) == want


def test_more_streams_equal_batch(spark, tmp_path):
    from tonalis.plans import history
    from tonalis.plans import uploads as upload_jobs

    folder = tables("sf0.001")
    cols = ("hour_start", "total", "positive", "negative", "neutral")
    assert as_set(feed_streams.hourly_sentiment_stream(spark, folder, str(tmp_path / "h")),
                  *cols) == as_set(feed.hourly_sentiment(spark, folder), *cols)
    streamed = feed_streams.history_overview_stream(spark, folder, str(tmp_path / "o")).collect()
    batch = history.history_overview(spark, folder).collect()
    assert [(r.total_analyzed, dict(r.sentiment_distribution), r.last_analysis)
            for r in streamed] == [(r.total_analyzed, dict(r.sentiment_distribution),
                                    r.last_analysis) for r in batch]
    cols = ("upload_id", "reason", "total_tweets", "total_analyzed", "average_confidence")
    assert as_set(request_streams.analyze_files_stream(spark, folder, str(tmp_path / "f")),
                  *cols) == as_set(upload_jobs.analyze_files(spark, folder), *cols)
    cols = ("hashtag", "count")
    assert as_set(feed_streams.hashtag_counts_stream(spark, folder, str(tmp_path / "t")),
                  *cols) == as_set(feed.hashtag_counts(spark, folder), *cols)


def test_bounded_copy_state_in_an_arrival_ordered_feed(spark, tmp_path):
    """With a de-duplication horizon, copies arriving in a later part still count once."""
    from pyspark.sql import Window

    source = os.path.join(DATA_DIR, "odd")
    root = str(tmp_path / "tables")
    tweets = spark.read.parquet(os.path.join(source, "tweets.parquet"))
    spark.read.parquet(os.path.join(source, "lexicon.parquet")).write.parquet(
        os.path.join(root, "lexicon.parquet"))
    cut = tweets.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    first_copy = F.row_number().over(Window.partitionBy("msg_id").orderBy(F.lit(1))) == 1
    marked = tweets.withColumn("_early", first_copy & (F.unix_micros("received_at") < cut))
    marked.filter("_early").drop("_early").write.parquet(os.path.join(root, "tweets.parquet"))
    out = {name: str(tmp_path / name) for name in ("counts", "scores")}

    def run():
        return (feed_streams.sentiment_counts_stream(spark, root, out["counts"],
                                                     dedupe_horizon="72 hours"),
                feed_streams.score_tweet_stream(spark, root, out["scores"],
                                                dedupe_horizon="72 hours"))

    run()
    marked.filter("not _early").drop("_early").write.mode("append").parquet(
        os.path.join(root, "tweets.parquet"))
    counts, scores = run()
    assert as_set(counts, "sentiment", "count") == as_set(
        feed.sentiment_counts(spark, source), "sentiment", "count")
    assert as_set(scores, "msg_id", "sentiment", "confidence") == as_set(
        feed.score_posts(spark, source), "msg_id", "sentiment", "confidence")
