"""One scored table of every acceptable post, by UTC arrival day."""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis import paths
from tonalis.functions.clock import utc_day
from tonalis.operators import posts as ops
from tonalis.operators.validation import (posts_from_batches, validate_batches, validate_tweets)
from tonalis.plans.feed import Feed
from tonalis.plans.history import logged_posts, write_history
from tonalis.plans.stored import replace_partitions, without_erased
from tonalis.plans.uploads import spread_uploads
from tonalis.session import new_job_dir, spread, stage
from tonalis.sources import uploads as src
from tonalis.sources.tables import read_batches

SCHEMA = ("origin STRING, origin_id BIGINT, pos INT, arrived_at TIMESTAMP, day DATE, text STRING, "
          "positive_score BIGINT, negative_score BIGINT, emoji_score BIGINT, sentiment STRING, "
          "confidence DOUBLE")
QUARANTINE_SCHEMA = ("origin STRING, origin_id BIGINT, arrived_at TIMESTAMP, day DATE, "
                     "reason STRING")


def _source(rows: DataFrame, origin: str, key: str, arrived: str, *rest) -> DataFrame:
    return rows.select(F.lit(origin).alias("origin"), F.col(key).alias("origin_id"),
                       F.col(arrived).alias("arrived_at"), utc_day(F.col(arrived)).alias("day"),
                       *rest)


def load_archive(spark: SparkSession, tables_dir: str, folder: str,
                 days: Sequence[_dt.date] | None = None, log_as: str | None = None) -> None:
    """Load the posts of the given UTC days, or of all, into the tables of ``folder``.

    ``archive`` holds scored posts, ``quarantine`` rejected messages, requests and files with their
    reason. Both are partitioned by day; a load replaces the given days and no others, so posts that
    the sources no longer hold leave the archive. Posts erased on request stay out. With ``log_as``,
    the same scored posts also go to the table ``history`` there, in place of what that run id logged.
    """
    feed = Feed(spark, tables_dir)
    batches = read_batches(spark, tables_dir)
    parsed = os.path.join(folder, f"_parsed_{uuid.uuid4().hex}")
    files = stage(src.parse_uploads(spread_uploads(spark, tables_dir)), parsed)
    at, text, reason = F.col("pos"), F.col("text"), F.col("reason")
    no_route = F.lit(None).cast("string").alias("route")
    accepted_files = files.filter(reason.isNull()).select(
        "upload_id", "uploaded_at", F.posexplode("posts").alias("pos", "text"))
    posts = (_source(feed.messages("received_at"), "single", "msg_id", "received_at",
                     F.lit(0).alias("pos"), text, no_route)
             .unionByName(_source(spread(posts_from_batches(batches), "batch_id", "pos"), "batch",
                                  "batch_id", "submitted_at", at, text, F.col("route")))
             .unionByName(_source(spread(accepted_files, "upload_id", "pos"), "file", "upload_id",
                                  "uploaded_at", at, text, no_route)))
    rejected = (_source(validate_tweets(feed.tweets), "single", "msg_id", "received_at", reason)
                .unionByName(_source(validate_batches(batches), "batch", "batch_id",
                                     "submitted_at", reason))
                .unionByName(_source(files, "file", "upload_id", "uploaded_at", reason))
                .filter(reason.isNotNull()))
    if days is not None:
        posts, rejected = (df.filter(F.col("day").isin(*days)) for df in (posts, rejected))
    posts, rejected = (without_erased(df, folder) for df in (posts, rejected))
    scored = ops.score_posts(posts, feed.lexicon, keep_cleaned=False)
    kept = os.path.join(folder, f"_scored_{uuid.uuid4().hex}")
    if log_as is not None:
        scored = stage(scored, kept)
        write_history(logged_posts(scored), os.path.join(folder, "history"), log_as, replace=True)
    for df, name in ((scored.drop("route"), "archive"), (rejected, "quarantine")):
        replace_partitions(df, os.path.join(folder, name), "day", days)
    paths.remove_own(spark, parsed)
    if log_as is not None:
        paths.remove_own(spark, kept)


def scored_archive(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   days: Sequence[_dt.date] | None = None) -> DataFrame:
    """Load the archive and return all of it; with ``days``, only those are loaded anew."""
    folder = new_job_dir(spark, "scored_archive", output_dir)
    load_archive(spark, tables_dir, folder, days)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.read.schema(SCHEMA).parquet(os.path.join(folder, "archive")).select(*columns)
