"""The analysis history: one record per post scored through the single or the batch route.

The history is an append-only Parquet table, partitioned by the id of the run that logged the
records, so later runs extend it and a run can read back exactly what it wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.functions.stats import distribution
from tonalis.operators import posts as ops
from tonalis.operators.validation import posts_from_batches
from tonalis.plans.feed import Feed
from tonalis.plans.stored import without_erased
from tonalis.session import output_root, spread
from tonalis.sources.tables import read_batches

HISTORY_COLUMNS = ("origin", "origin_id", "pos", "text", "sentiment", "analysis_timestamp")
SCHEMA = ("origin STRING, origin_id BIGINT, pos INT, text STRING, sentiment STRING, "
          "analysis_timestamp TIMESTAMP, run_id STRING")


def history_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows for accepted feed messages and items of accepted statistics requests."""
    feed = Feed(spark, tables_dir)
    single = feed.scored_messages("received_at", keep_cleaned=False).select(
        F.lit("single").alias("origin"), F.col("msg_id").alias("origin_id"),
        F.lit(0).alias("pos"), "text", "sentiment",
        F.col("received_at").alias("analysis_timestamp"))
    batch = _scored_items(feed).select(F.lit("batch").alias("origin"), F.col("batch_id").alias("origin_id"),
                         "pos", "text", "sentiment",
                         F.col("submitted_at").alias("analysis_timestamp"))
    return single.unionByName(batch)


def logged_posts(scored: DataFrame) -> DataFrame:
    """History rows of posts of all sources that are scored already: messages and statistics requests."""
    return scored.where((F.col("origin") == "single") | (
        (F.col("origin") == "batch") & (F.col("route") == "batch"))).select(
        *HISTORY_COLUMNS[:-1], F.col("arrived_at").alias("analysis_timestamp"))


def _scored_items(feed: Feed) -> DataFrame:
    batches = read_batches(feed.spark, feed.tables_dir).filter(F.col("route") == "batch")
    return ops.score_posts(spread(posts_from_batches(batches), "batch_id", "pos"), feed.lexicon,
                           keep_cleaned=False)


def default_history(spark: SparkSession) -> str:
    """The history table that all runs of a session's output folder extend."""
    return os.path.join(output_root(spark), "history")


def write_history(records: DataFrame, history_path: str, run_id: str,
                  replace: bool = False) -> None:
    """Append records to the history table under ``run_id``.

    With ``replace``, records already logged under the same run id are replaced instead, so a
    retried micro-batch logs its records once. Posts erased on request aren't logged again.
    """
    records = without_erased(records, os.path.dirname(history_path))
    writer = records.withColumn("run_id", F.lit(run_id)).write.partitionBy("run_id")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(history_path)


def append_history(records: DataFrame, history_path: str, run_id: str) -> DataFrame:
    """Append records under ``run_id`` and return what this run appended."""
    write_history(records, history_path, run_id)
    return (records.sparkSession.read.parquet(history_path).filter(F.col("run_id") == run_id)
            .select(*HISTORY_COLUMNS))


def history_log(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                run_id: str | None = None) -> DataFrame:
    """Log this run's records to the history table (appending) and return them."""
    path = history_path or default_history(spark)
    return append_history(history_records(spark, tables_dir), path,
                          run_id or f"log_{uuid.uuid4().hex[:12]}")


def overview(history: DataFrame) -> DataFrame:
    """Total, label distribution and the latest analysis time; one row, also when empty."""
    agg = history.agg(
        F.count(F.lit(1)).alias("total_analyzed"),
        F.count_if(F.col("sentiment") == "POSITIVE").alias("_pos"),
        F.count_if(F.col("sentiment") == "NEGATIVE").alias("_neg"),
        F.count_if(F.col("sentiment") == "NEUTRAL").alias("_neu"),
        F.max("analysis_timestamp").alias("last_analysis"))
    return agg.select("total_analyzed",
                      distribution(F.col("_pos"), F.col("_neg"), F.col("_neu"))
                      .alias("sentiment_distribution"), "last_analysis")


def history_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview of everything the history would log, computed without moving texts."""
    feed = Feed(spark, tables_dir)
    single = feed.labels("received_at").select(
        "sentiment", F.col("received_at").alias("analysis_timestamp"))
    batch = _scored_items(feed).select(
        "sentiment", F.col("submitted_at").alias("analysis_timestamp"))
    return overview(single.unionByName(batch))
