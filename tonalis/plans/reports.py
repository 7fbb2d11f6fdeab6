"""Report runs: five report folders per run, written by Spark's own writers.

A run scores its posts once and writes

* ``sentiment_counts_<run_id>``: one line ``LABEL: n tweets`` per label present,
* ``top_hashtags_<run_id>``: ``#tag: n times`` for the ten largest counts, largest first,
* ``positive_samples_<run_id>`` and ``negative_samples_<run_id>``: ``[0.75] text`` for up to
  ten random posts of that label,
* ``detailed_analysis_<run_id>``: one JSON record per post.

Many runs (one per batch, file or day) are written together: each report is one partitioned
write over all runs, so the number of Spark jobs does not grow with the number of runs. The
partition folders are then moved to their run names, and a run whose folder already exists
fails instead of being overwritten.

Runs of single requests and files are small but many. Where the output lies on a mounted file system,
their tasks write and publish the folders themselves, so that no step visits the runs one by one.
"""

from __future__ import annotations

import errno
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tonalis.functions import scoring, text
from tonalis.functions.stats import batch_statistics
from tonalis.operators import ranking
from tonalis.paths import exists as path_exists
from tonalis.paths import list_names, make_dirs, mounted_path, move, remove_own
from tonalis.session import stage

REPORTS = ("sentiment_counts", "top_hashtags", "positive_samples", "negative_samples",
           "detailed_analysis")
PUBLISH_THREADS = 32


class RunExists(FileExistsError):
    """A report folder for this run id is already there."""


def report_names(run_id: Column) -> Column:
    return F.array(*[F.concat(F.lit(f"{r}_"), run_id) for r in REPORTS])


# ---------------------------------------------------------------- report contents

def sentiment_count_lines(scored: DataFrame, run: str = "run_id") -> DataFrame:
    counts = scored.groupBy(run, "sentiment").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(run, F.concat("sentiment", F.lit(": "), F.col("count").cast("string"),
                                       F.lit(" tweets")).alias("line"))


def hashtag_occurrences(scored: DataFrame, run: str = "run_id") -> DataFrame:
    return scored.select(run, F.explode(text.hashtags(F.col("cleaned"))).alias("hashtag"))


def top_hashtag_lines(occurrences: DataFrame, run: str = "run_id", k: int = 10) -> DataFrame:
    """Ranked lines per run; the rank column keeps the largest count first."""
    counts = occurrences.groupBy(run, "hashtag").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(run).orderBy(F.desc("count"), F.asc("hashtag"))
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select(run, "rank", F.concat(F.lit("#"), "hashtag", F.lit(": "),
                                            F.col("count").cast("string"), F.lit(" times"))
                      .alias("line"))


def with_sample_lines(picked: DataFrame) -> DataFrame:
    """Add the report that a sampled post belongs to, and its line there."""
    report = F.when(F.col("sentiment") == scoring.POSITIVE, F.lit("positive_samples")).otherwise(
        F.lit("negative_samples"))
    line = F.concat(F.lit("["), scoring.format_two_places(F.col("confidence")), F.lit("] "),
                    F.col("text"))
    return picked.withColumn("report", report).withColumn("line", line)


def sample_lines(scored: DataFrame, key: str, run: str = "run_id", n: int = 10,
                 seed: int = 42) -> DataFrame:
    """Lines of the sample reports. Posts are drawn without their texts, which only those drawn get."""
    picked = ranking.sample_per_label(scored.select(run, key, "sentiment", "confidence"), n=n,
                                      seed=seed, key=key, partition=(run,))
    return with_sample_lines(picked.join(scored.select(run, key, "text"), [run, key])).select(
        run, "report", "line")


def detail_records(scored: DataFrame, *keys: str) -> DataFrame:
    scores = F.struct(F.col("positive_score").alias("positive"),
                      F.col("negative_score").alias("negative"),
                      F.col("emoji_score").alias("emoji"))
    return scored.select(*keys, F.col("text").alias("tweet"), "sentiment", "confidence",
                         scores.alias("scores"))


# ---------------------------------------------------------------- writing runs

def _write_partitioned(df: DataFrame, folder: str, run: str, fmt: str = "text") -> None:
    writer = df.write.mode("errorifexists").partitionBy(run)
    writer.json(folder) if fmt == "json" else writer.text(folder)


def _small_run_lines(scored: DataFrame, key: str, run: str, k: int, n: int, seed: int) -> DataFrame:
    """The lines of all five reports: run, report, rank and line."""
    detail = detail_records(scored.withColumn("rank", F.col(key)), run, "rank")
    record = F.to_json(F.struct(*[c for c in detail.columns if c not in (run, "rank")]))
    parts = {"sentiment_counts": sentiment_count_lines(scored, run),
             "top_hashtags": top_hashtag_lines(hashtag_occurrences(scored, run), run, k),
             "detailed_analysis": detail.select(run, "rank", record.alias("line"))}
    lines = sample_lines(scored, key, run, n, seed).select(
        F.col(run).alias("run"), "report", F.lit(0).alias("rank"), "line")
    for report, part in parts.items():
        rank = F.col("rank") if "rank" in part.columns else F.lit(0)
        lines = lines.unionByName(part.select(F.col(run).alias("run"), F.lit(report).alias("report"),
                                              rank.alias("rank"), "line"))
    return lines


def _write_small_runs(lines: DataFrame, staging: str, out_dir: str) -> None:
    """Write each run's lines to its five folders under ``out_dir``, a mounted folder.

    A task completes a run's folders in a folder of its own and then renames them. A repeated task
    finds the folders that its earlier attempt published, and leaves them.
    """
    def write(rows: Iterator[Row]) -> None:
        own = os.path.join(staging, uuid.uuid4().hex)
        for run_id, of_run in groupby(rows, lambda row: row.run):
            folders = {report: f"{report}_{run_id}" for report in REPORTS}
            for folder in folders.values():
                os.makedirs(os.path.join(own, folder))
            for report, of_report in groupby(of_run, lambda row: row.report):
                name = "part-00000.json" if report == "detailed_analysis" else "part-00000.txt"
                with open(os.path.join(own, folders[report], name), "w", encoding="utf-8",
                          newline="") as file:
                    file.writelines(f"{row.line}\n" for row in of_report)
            for folder in folders.values():
                try:
                    os.rename(os.path.join(own, folder), os.path.join(out_dir, folder))
                except OSError as error:
                    if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                        raise

    lines.repartition("run").sortWithinPartitions("run", "report", "rank", "line").foreachPartition(write)


def _refuse_existing(scored: DataFrame, run: str, existing: set[str]) -> None:
    """Raise if a run of ``scored`` already has a report among the names ``existing``."""
    taken = {(name[len(report) + 1:],) for name in existing for report in REPORTS
             if name.startswith(f"{report}_")}
    if taken:
        known = scored.sparkSession.createDataFrame(sorted(taken), f"`{run}` STRING")
        clash = scored.select(run).join(known, run, "left_semi").distinct().limit(5).collect()
        if clash:
            raise RunExists(f"report run already exists: {sorted(row[0] for row in clash)}")


def write_report_runs(scored: DataFrame, out_dir: str, key: str, run: str = "run_id",
                      run_ids: list[str] | None = None, k: int = 10, n: int = 10,
                      seed: int = 42, small_runs: bool = False) -> None:
    """Write the five reports of every run in ``scored`` under ``out_dir``.

    ``scored`` holds one row per post with ``run``, ``key`` (unique within a run), text,
    cleaned, the three scores, sentiment and confidence. It should be a stored table: each
    report reads it once. ``run_ids`` names runs that must get (possibly empty) reports even
    without posts. With ``small_runs``, such as single requests, each report is one file, and every run
    has posts.
    """
    spark = scored.sparkSession
    staging = os.path.join(out_dir, f"_staging_{os.urandom(4).hex()}")
    existing = set(list_names(spark, out_dir))
    mounted = mounted_path(spark, out_dir) if small_runs else None
    if mounted:
        _refuse_existing(scored, run, existing)
        _write_small_runs(_small_run_lines(scored, key, run, k, n, seed),
                          os.path.join(mounted, os.path.basename(staging)), mounted)
        remove_own(spark, staging)
        return

    detail = detail_records(scored, run)
    if small_runs:
        detail = detail.repartition(run)
    _write_partitioned(detail, os.path.join(staging, "detailed_analysis"), run, "json")
    runs = sorted({name.split("=", 1)[1] for name in
                   list_names(spark, os.path.join(staging, "detailed_analysis"))
                   if name.startswith(f"{run}=")} | set(run_ids or ()))
    clash = [r for r in runs for rep in REPORTS if f"{rep}_{r}" in existing]
    if clash:
        remove_own(spark, staging)
        raise RunExists(f"report run already exists: {sorted(set(clash))[:5]}")

    _write_partitioned(sentiment_count_lines(scored, run),
                       os.path.join(staging, "sentiment_counts"), run)
    # One task per run keeps each run's ten lines in one file, largest count first.
    top = (top_hashtag_lines(hashtag_occurrences(scored, run), run, k).repartition(run)
           .sortWithinPartitions(run, "rank").select(run, "line"))
    _write_partitioned(top, os.path.join(staging, "top_hashtags"), run)
    samples = sample_lines(scored, key, run, n, seed)
    for report in ("positive_samples", "negative_samples"):
        _write_partitioned(samples.filter(F.col("report") == report).select(run, "line"),
                           os.path.join(staging, report), run)

    def publish(report: str, run_id: str) -> None:
        source = os.path.join(staging, report, f"{run}={run_id}")
        target = os.path.join(out_dir, f"{report}_{run_id}")
        if path_exists(spark, source):
            move(spark, source, target)
        else:
            make_dirs(spark, target)

    # Renames wait on the file system, so many go on side by side.
    with ThreadPool(PUBLISH_THREADS) as pool:
        pool.starmap(publish, [(report, r) for r in runs for report in REPORTS])
    remove_own(spark, staging)


def run_receipts(scored: DataFrame, run: str = "run_id", total_name: str = "total_analyzed",
                 keys=()) -> DataFrame:
    """Statistics and written report names per run."""
    stats = batch_statistics(scored, run, *keys, total_name=total_name)
    return stats.withColumn("files_created", report_names(F.col(run)))


@contextmanager
def stored_posts(posts: DataFrame, out_dir: str) -> Iterator[DataFrame]:
    """Store the posts of report runs while their reports are written, and delete them then."""
    path = os.path.join(out_dir, f"_posts_{os.urandom(4).hex()}")
    try:
        yield stage(posts, path)
    finally:
        remove_own(posts.sparkSession, path)


def store_receipts(receipts: DataFrame, out_dir: str) -> DataFrame:
    """Store the runs' receipts, which then no longer depend on the posts."""
    return stage(receipts, os.path.join(out_dir, f"_receipts_{os.urandom(4).hex()}"))
