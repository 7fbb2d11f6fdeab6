"""Report jobs over the feed: single reports, one corpus run, and one run per arrival day."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.operators import ranking
from tonalis.operators.validation import accepted_rows, collapse_copies
from tonalis.plans import reports
from tonalis.plans.feed import Feed
from tonalis.functions.clock import utc_day
from tonalis.functions.stats import batch_statistics
from tonalis.session import reports_dir

SCORED_FOR_REPORTS = ("msg_id", "text", "cleaned", "positive_score", "negative_score",
                      "emoji_score", "sentiment", "confidence")


def new_run_id(prefix: str = "run") -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{prefix}_{stamp}_{uuid.uuid4().hex[:6]}"


def _scored_feed(feed: Feed, *columns: str) -> DataFrame:
    return feed.scored_messages(*columns).select(*SCORED_FOR_REPORTS, *columns)


def _single_run(feed: Feed, run_id: str) -> DataFrame:
    return _scored_feed(feed).withColumn("run_id", F.lit(run_id))


# ---------------------------------------------------------------- single reports

def report_sentiment_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Write ``sentiment_counts_<run_id>`` and return its lines."""
    run_id = run_id or new_run_id()
    folder = os.path.join(reports_dir(spark, tables_dir, output_dir), f"sentiment_counts_{run_id}")
    labels = Feed(spark, tables_dir).labels().withColumn("run_id", F.lit(run_id))
    lines = reports.sentiment_count_lines(labels)
    lines.select("line").coalesce(1).write.mode("errorifexists").text(folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def report_top_hashtags(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        run_id: str | None = None, k: int = 10) -> DataFrame:
    """Write ``top_hashtags_<run_id>``, largest count first, and return its lines."""
    run_id = run_id or new_run_id()
    folder = os.path.join(reports_dir(spark, tables_dir, output_dir), f"top_hashtags_{run_id}")
    occurrences = Feed(spark, tables_dir).tags("hashtag").withColumn("run_id", F.lit(run_id))
    lines = reports.top_hashtag_lines(occurrences, k=k)
    lines.orderBy("rank").select("line").coalesce(1).write.mode("errorifexists").text(folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def report_samples(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   run_id: str | None = None, n: int = 10, seed: int = 42) -> DataFrame:
    """Write ``positive_samples_<run_id>`` and ``negative_samples_<run_id>``; return the lines."""
    run_id = run_id or new_run_id()
    job = reports_dir(spark, tables_dir, output_dir)
    feed = Feed(spark, tables_dir)
    picked = ranking.sample_per_label(feed.scored_rows().select("msg_id", "sentiment", "confidence"),
                                      n=n, seed=seed)
    lines = reports.with_sample_lines(feed.with_texts(picked))
    staged = reports.stage(lines.select("report", "line"), os.path.join(job, f"_samples_{run_id}"))
    for report in ("positive_samples", "negative_samples"):
        (staged.filter(F.col("report") == report).select("line").coalesce(1)
         .write.mode("errorifexists").text(os.path.join(job, f"{report}_{run_id}")))
    return staged


def report_detail(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Write ``detailed_analysis_<run_id>`` as JSON lines and return the parsed records."""
    run_id = run_id or new_run_id()
    folder = os.path.join(reports_dir(spark, tables_dir, output_dir), f"detailed_analysis_{run_id}")
    records = reports.detail_records(_scored_feed(Feed(spark, tables_dir)))
    records.write.mode("errorifexists").json(folder)
    schema = ("tweet STRING, sentiment STRING, confidence DOUBLE, "
              "scores STRUCT<positive: BIGINT, negative: BIGINT, emoji: BIGINT>")
    return spark.read.schema(schema).json(folder)


def snapshot_input(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Save the raw texts of accepted messages beside the reports, one per line."""
    run_id = run_id or new_run_id()
    job = reports_dir(spark, tables_dir, output_dir)
    feed = Feed(spark, tables_dir)
    texts = collapse_copies(accepted_rows(feed.tweets).select("msg_id", "text"))
    staged = reports.stage(texts, os.path.join(job, f"_input_{run_id}"))
    staged.select("text").write.mode("errorifexists").text(os.path.join(job, f"input_tweets_{run_id}"))
    return staged.select("text")


# ---------------------------------------------------------------- full runs

def corpus_report_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      run_id: str | None = None, k: int = 10, n: int = 10, seed: int = 42):
    """One report run over all accepted messages; returns the receipt row."""
    run_id = run_id or new_run_id()
    out = reports_dir(spark, tables_dir, output_dir)
    if any(reports.path_exists(spark, os.path.join(out, f"{r}_{run_id}"))
           for r in reports.REPORTS):
        raise reports.RunExists(f"report run already exists: {run_id}")
    feed = Feed(spark, tables_dir)
    with reports.stored_posts(_single_run(feed, run_id), out) as scored:
        reports.write_report_runs(scored, out, key="msg_id", run_ids=[run_id], k=k, n=n, seed=seed)
        # Ungrouped statistics give one row even when no message is accepted.
        stats = batch_statistics(scored, total_name="total_analyzed")
        return reports.store_receipts(stats.select(
            F.lit(run_id).alias("run_id"), *stats.columns,
            reports.report_names(F.lit(run_id)).alias("files_created")), out)


def daily_report_runs(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      k: int = 10, n: int = 10, seed: int = 42) -> DataFrame:
    """One report run per UTC arrival day, named ``day_YYYYMMDD``; a receipt row per day."""
    out = reports_dir(spark, tables_dir, output_dir)
    feed = Feed(spark, tables_dir)
    day = utc_day(F.col("received_at"))
    scored = _scored_feed(feed, "received_at").withColumn(
        "run_id", F.concat(F.lit("day_"), F.date_format(day, "yyyyMMdd"))).withColumn("day", day)
    with reports.stored_posts(scored, out) as staged:
        reports.write_report_runs(staged, out, key="msg_id", k=k, n=n, seed=seed)
        receipts = reports.run_receipts(staged, keys=("day",), total_name="total")
        return reports.store_receipts(receipts.select(
            "day", "run_id", "total", "sentiment_distribution", "average_confidence",
            "positive_percentage", "negative_percentage", "neutral_percentage", "files_created"), out)
