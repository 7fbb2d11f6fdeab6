"""Jobs over uploaded files (the ``uploads`` table).

Each upload is parsed into its posts inside one row, then exploded to (upload_id, seq) rows
for scoring and aggregated back per file: statistics, the file's ten leading hashtags (ties by
first occurrence) and its first five posts of each label.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.functions.stats import STATISTICS_COLUMNS, batch_statistics
from tonalis.operators import posts as ops
from tonalis.operators import ranking
from tonalis.plans import reports
from tonalis.session import new_job_dir, spread
from tonalis.sources import uploads as src
from tonalis.sources.tables import read_lexicon, read_uploads

SUMMARY_ROUTE = "file"
REPORT_ROUTE = "file_with_output"

UPLOAD_SCORE_COLUMNS = ("upload_id", "seq", "route", "text", "cleaned", "positive_score",
                        "negative_score", "emoji_score", "sentiment", "confidence")
SAMPLE_FIELDS = ("seq", "tweet", "cleaned", "sentiment", "confidence", "positive_score",
                 "negative_score", "emoji_score")


def spread_uploads(spark: SparkSession, tables_dir: str, route: str | None = None) -> DataFrame:
    """The uploads table, spread over the cluster before parsing.

    One row holds a whole file, so a small table of uploads may be a single split while parsing
    its rows is most of the work.
    """
    uploads = read_uploads(spark, tables_dir)
    if route is not None:
        uploads = uploads.filter(F.col("route") == route)
    return spread(uploads, "upload_id")


def read_text_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_text_uploads(spread_uploads(spark, tables_dir))


def read_json_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_json_uploads(spread_uploads(spark, tables_dir))


def ingest_uploads(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   cap: int = src.MAX_FILE_POSTS) -> DataFrame:
    """Posts of every acceptable upload (first ``cap`` per file); rejects are written aside."""
    job = new_job_dir(spark, "ingest_uploads", output_dir)
    parsed = reports.stage(src.parse_uploads(spread_uploads(spark, tables_dir)).drop("uploaded_at"),
                           os.path.join(job, "_parsed"))
    src.upload_rejects(None, parsed).write.mode("errorifexists").parquet(
        os.path.join(job, "upload_rejects"))
    return src.ingest_uploads(None, cap, parsed)


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.upload_rejects(spread_uploads(spark, tables_dir))


def score_upload_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = src.ingest_uploads(spread_uploads(spark, tables_dir))
    return ops.score_posts(posts, read_lexicon(spark, tables_dir)).select(
        *UPLOAD_SCORE_COLUMNS)


def file_summaries(uploads: DataFrame, lexicon, work: str, cap: int = src.MAX_FILE_POSTS,
                   k: int = 10, n: int = 5, examples: bool = True) -> DataFrame:
    """Per upload: reason, kept posts, statistics, top hashtags and first posts per label.

    Parsed files and scored posts are written once to the new folder ``work``; the statistics, the
    tag ranking and the first posts per label read them there, also when the result is computed.
    """
    parsed = reports.stage(src.parse_uploads(uploads).drop("uploaded_at"),
                           os.path.join(work, "parsed"))
    posts = src.ingest_uploads(None, cap, parsed)
    scored = reports.stage(ops.score_posts(posts, lexicon), os.path.join(work, "scored"))
    stats = batch_statistics(scored, "upload_id", total_name="total_analyzed")

    occ = ops.explode_tags(scored, "hashtag", keys=("upload_id", "seq"), extra=())
    counts = ranking.first_seen_counts(occ, "hashtag", keys=("upload_id",), order=("seq", "pos"))
    top = ranking.rank_by_count_then_first_seen(counts, "hashtag", keys=("upload_id",), k=k)
    tags = top.groupBy("upload_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "hashtag", "count"))).alias("_t")).select(
        "upload_id", F.transform("_t", lambda t: F.struct(
            t["hashtag"].alias("hashtag"), t["count"].alias("count"))).alias("top_hashtags"))

    out = (parsed.select("upload_id", "filename", "reason")
           .join(stats, "upload_id", "left")
           .join(tags, "upload_id", "left"))
    ok = F.col("reason").isNull()
    empty_tags = F.array().cast("array<struct<hashtag:string,count:bigint>>")
    columns = [
        "upload_id", "filename", "reason",
        F.when(ok, F.col("total_analyzed")).alias("total_tweets"), "total_analyzed",
        *STATISTICS_COLUMNS,
        F.when(ok, F.coalesce("top_hashtags", empty_tags)).alias("top_hashtags")]

    if examples:
        first = ranking.first_n_per_label(
            scored.withColumnRenamed("text", "tweet"), [F.col("seq")], n=n, key="seq",
            partition=("upload_id",))
        sample = first.groupBy("upload_id").agg(*[
            F.sort_array(F.collect_list(F.when(F.col("sentiment") == label, F.struct(
                *SAMPLE_FIELDS)))).alias(f"sample_{label.lower()}")
            for label in ("POSITIVE", "NEGATIVE")])
        out = out.join(sample, "upload_id", "left")
        empty = F.array().cast("array<struct<seq:int,tweet:string,cleaned:string,"
                               "sentiment:string,confidence:double,positive_score:bigint,"
                               "negative_score:bigint,emoji_score:bigint>>")
        columns += [F.when(ok, F.coalesce(f"sample_{c}", empty)).alias(f"sample_{c}")
                    for c in ("positive", "negative")]
    return out.select(*columns)


def analyze_files(spark: SparkSession, tables_dir: str, cap: int = src.MAX_FILE_POSTS,
                  k: int = 10, n: int = 5) -> DataFrame:
    """Serve the summary route: one summary row per upload of that route."""
    uploads = spread_uploads(spark, tables_dir, SUMMARY_ROUTE)
    return file_summaries(uploads, read_lexicon(spark, tables_dir),
                          new_job_dir(spark, "analyze_files"), cap, k, n)


def file_report_runs(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     cap: int = src.MAX_FILE_POSTS, k: int = 10, n: int = 10,
                     seed: int = 42) -> DataFrame:
    """One report run per accepted upload of the reporting route; a row per upload."""
    out = new_job_dir(spark, "file_reports", output_dir)
    token = uuid.uuid4().hex[:8]
    uploads = spread_uploads(spark, tables_dir, REPORT_ROUTE)
    run_id = F.concat(F.lit("file_"), F.col("upload_id").cast("string"), F.lit(f"_{token}"))
    ok = F.col("reason").isNull()
    with reports.stored_posts(src.parse_uploads(uploads).drop("uploaded_at"), out) as parsed:
        posts = ops.score_posts(src.ingest_uploads(None, cap, parsed), read_lexicon(spark, tables_dir))
        with reports.stored_posts(posts.withColumn("run_id", run_id), out) as scored:
            reports.write_report_runs(scored, out, key="seq", k=k, n=n, seed=seed, small_runs=True)
            receipts = reports.run_receipts(scored, keys=("upload_id",))
            joined = parsed.select("upload_id", "filename", "reason").join(receipts, "upload_id",
                                                                           "left")
            return reports.store_receipts(joined.select(
                "upload_id", "filename", "reason", F.when(ok, F.col("run_id")).alias("run_id"),
                F.when(ok, F.col("total_analyzed")).alias("total_tweets"), "total_analyzed",
                *STATISTICS_COLUMNS, F.when(ok, F.col("files_created")).otherwise(
                    F.array().cast("array<string>")).alias("files_created")), out)
