"""Jobs over batch scoring requests (the ``batches`` table).

A request holds up to a thousand texts in order. Requests are validated as a whole; the items
of accepted ones are exploded into rows keyed by (batch_id, pos), scored, and aggregated back
per batch. A batch is at most a thousand rows, so per-batch groups never skew.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.functions.stats import STATISTICS_COLUMNS, batch_statistics
from tonalis.operators import posts as ops
from tonalis.operators.validation import posts_from_batches as _posts_from_batches
from tonalis.operators.validation import validate_batches as _validate_batches
from tonalis.plans import reports
from tonalis.plans.history import default_history, write_history
from tonalis.session import new_job_dir, spread
from tonalis.sources.tables import read_batches, read_lexicon

STATISTICS_ROUTE = "batch"
REPORT_ROUTE = "batch_with_files"

ITEM_COLUMNS = ("batch_id", "pos", "route", "text", "positive_score", "negative_score",
                "emoji_score", "sentiment", "confidence", "analysis_timestamp")


def validate_batches(spark: SparkSession, tables_dir: str, output_dir: str | None = None):
    """One row per request with its size and reason; rejected requests go to quarantine."""
    job = new_job_dir(spark, "validate_batches", output_dir)
    validated = reports.stage(_validate_batches(read_batches(spark, tables_dir)),
                              os.path.join(job, "validated"))
    validated.filter(~F.col("accepted")).write.mode("errorifexists").parquet(
        os.path.join(job, "quarantine"))
    return validated


def posts_from_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts_from_batches(read_batches(spark, tables_dir))


def score_items(items: DataFrame, lexicon) -> DataFrame:
    """Scores of batch items; the request's arrival time stamps the analysis.

    Items are spread over the cluster first: a table of requests may be a few row groups,
    while its items are many times as many rows.
    """
    scored = ops.score_posts(spread(items, "batch_id", "pos"), lexicon)
    return scored.withColumn("analysis_timestamp", F.col("submitted_at"))


def score_batch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _posts_from_batches(read_batches(spark, tables_dir))
    return score_items(items, read_lexicon(spark, tables_dir)).select(*ITEM_COLUMNS)


def batch_results(batches: DataFrame, scored_items: DataFrame) -> DataFrame:
    """Validation joined to per-batch statistics (null for rejected requests)."""
    stats = batch_statistics(scored_items, "batch_id", total_name="total_analyzed")
    validated = _validate_batches(batches).select("batch_id", "accepted", "reason")
    return validated.join(stats, "batch_id", "left").select(
        "batch_id", "accepted", "reason", "total_analyzed", *STATISTICS_COLUMNS)


def serve_statistics_route(batches: DataFrame, lexicon, job: str, history: str,
                           run_id: str | None = None, replace: bool = False) -> DataFrame:
    """Handle requests of the statistics route: scores, history, quarantine, results.

    ``replace`` lets a retried run (a replayed micro-batch) rewrite its own outputs.
    """
    mode = "overwrite" if replace else "errorifexists"
    requests = batches.filter(F.col("route") == STATISTICS_ROUTE)
    items = score_items(_posts_from_batches(requests), lexicon).select(*ITEM_COLUMNS)
    scored = reports.stage(items, os.path.join(job, "scores"), mode)
    write_history(history_rows(scored), history, run_id or f"batch_{uuid.uuid4().hex[:12]}",
                  replace=replace)
    (_validate_batches(requests).filter(~F.col("accepted"))
     .write.mode(mode).parquet(os.path.join(job, "quarantine")))
    results = batch_results(requests, scored)
    return reports.stage(results, os.path.join(job, "results"), mode)


def history_rows(scored_items: DataFrame) -> DataFrame:
    return scored_items.select(F.lit("batch").alias("origin"),
                               F.col("batch_id").alias("origin_id"), "pos", "text", "sentiment",
                               "analysis_timestamp")


def analyze_batches(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    history_path: str | None = None) -> DataFrame:
    """Serve the statistics route: validate, score, log to history, and return statistics."""
    job = new_job_dir(spark, "analyze_batches", output_dir)
    history = history_path or default_history(spark)
    return serve_statistics_route(read_batches(spark, tables_dir),
                                  read_lexicon(spark, tables_dir), job, history)


def batch_report_runs(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      k: int = 10, n: int = 10, seed: int = 42) -> DataFrame:
    """One report run per accepted request of the reporting route, and a receipt row each."""
    out = new_job_dir(spark, "batch_reports", output_dir)
    token = uuid.uuid4().hex[:8]
    batches = read_batches(spark, tables_dir).filter(F.col("route") == REPORT_ROUTE)
    (_validate_batches(batches).filter(~F.col("accepted"))
     .write.mode("errorifexists").parquet(os.path.join(out, f"_quarantine_{token}")))
    items = score_items(_posts_from_batches(batches), read_lexicon(spark, tables_dir))
    run_id = F.concat(F.lit("batch_"), F.col("batch_id").cast("string"), F.lit(f"_{token}"))
    with reports.stored_posts(items.withColumn("run_id", run_id), out) as scored:
        reports.write_report_runs(scored, out, key="pos", k=k, n=n, seed=seed, small_runs=True)
        receipts = reports.run_receipts(scored, keys=("batch_id",))
        return reports.store_receipts(receipts.select(
            "batch_id", "run_id", "total_analyzed", *STATISTICS_COLUMNS, "files_created"), out)
