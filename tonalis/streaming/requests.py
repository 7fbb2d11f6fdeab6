"""Batch requests and uploads served from streams.

Requests are independent of each other, so each micro-batch is handled by the same batch job
that serves a table, and its outputs are written to a folder per micro-batch id. The file
source's checkpoint makes every request arrive once; a replayed micro-batch rewrites its own
folders, so no request is handled twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.functions.stats import STATISTICS_COLUMNS
from tonalis.operators import posts as ops
from tonalis.operators.validation import posts_from_batches
from tonalis.paths import remove_own
from tonalis.plans import batches as batch_jobs
from tonalis.plans import uploads as upload_jobs
from tonalis.plans.history import default_history
from tonalis.sources.tables import read_lexicon, stream_source
from tonalis.streaming.common import StreamJob, epoch_path, read_epochs, run_available

BATCH_RESULT_SCHEMA = ("batch_id BIGINT, accepted BOOLEAN, reason STRING, total_analyzed BIGINT, "
                       "sentiment_distribution MAP<STRING,BIGINT>, average_confidence DOUBLE, "
                       "positive_percentage DOUBLE, negative_percentage DOUBLE, "
                       "neutral_percentage DOUBLE")
FILE_RESULT_SCHEMA = ("upload_id BIGINT, filename STRING, reason STRING, total_tweets BIGINT, "
                      "total_analyzed BIGINT, sentiment_distribution MAP<STRING,BIGINT>, "
                      "average_confidence DOUBLE, positive_percentage DOUBLE, "
                      "negative_percentage DOUBLE, neutral_percentage DOUBLE, "
                      "top_hashtags ARRAY<STRUCT<hashtag:STRING,count:BIGINT>>")


def batch_item_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored items of accepted statistics-route requests, as history records."""
    lexicon = read_lexicon(spark, tables_dir)
    requests = stream_source(spark, tables_dir, "batches").filter(
        F.col("route") == batch_jobs.STATISTICS_ROUTE)
    # A request holds up to a thousand items; spreading them by (batch, position) lets all
    # shuffle partitions score them.
    items = posts_from_batches(requests).repartition("batch_id", "pos")
    items = ops.score_posts(items, lexicon, keep_cleaned=False)
    return items.select(F.lit("batch").alias("origin"), F.col("batch_id").alias("origin_id"),
                        "pos", "text", "sentiment",
                        F.col("submitted_at").alias("analysis_timestamp"))


def analyze_batches_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           history_path: str | None = None):
    """Serve the statistics route per micro-batch: scores, history, quarantine, results."""
    job = StreamJob(spark, "analyze_batches_stream", output_dir)
    lexicon = read_lexicon(spark, tables_dir)
    requests = stream_source(spark, tables_dir, "batches")
    results, history = job.path("results"), history_path or default_history(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        work = epoch_path(job.path("work"), epoch_id)
        out = batch_jobs.serve_statistics_route(batch, lexicon, work, history,
                                                run_id=job.history_run(epoch_id), replace=True)
        out.write.mode("overwrite").parquet(epoch_path(results, epoch_id))

    run_available(requests, job.checkpoint("batches"), "append", handle)
    return read_epochs(spark, results, BATCH_RESULT_SCHEMA)


def analyze_files_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None):
    """Serve the file summary route per micro-batch of uploads."""
    job = StreamJob(spark, "analyze_files_stream", output_dir)
    lexicon = read_lexicon(spark, tables_dir)
    uploads = stream_source(spark, tables_dir, "uploads").filter(
        F.col("route") == upload_jobs.SUMMARY_ROUTE)
    results = job.path("results")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        work = job.path("work", uuid.uuid4().hex)
        summaries = upload_jobs.file_summaries(batch, lexicon, work, examples=False)
        summaries.select("upload_id", "filename", "reason", "total_tweets", "total_analyzed",
                         *STATISTICS_COLUMNS, "top_hashtags").write.mode("overwrite").parquet(
            epoch_path(results, epoch_id))
        remove_own(spark, work)

    run_available(uploads, job.checkpoint("uploads"), "append", handle)
    return read_epochs(spark, results, FILE_RESULT_SCHEMA)
