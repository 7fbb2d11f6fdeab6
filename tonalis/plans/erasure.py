"""Deletion of an author's posts from all stored tables, on request."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.plans import archive, history
from tonalis.plans.stored import delete_erased, list_erased
from tonalis.plans.uploads import spread_uploads
from tonalis.session import new_job_dir
from tonalis.sources.tables import read_tweets
from tonalis.sources.uploads import json_authors

TABLES = (("archive", archive.SCHEMA, "day"), ("history", history.SCHEMA, "run_id"),
          ("quarantine", archive.QUARANTINE_SCHEMA, "day"))


def posts_by(spark: SparkSession, tables_dir: str, handles: Sequence[str]) -> DataFrame:
    """Keys of all posts that the sources ascribe to the handles: origin, origin_id and pos.

    Handles are compared exactly. Requests name no author.
    """
    messages = read_tweets(spark, tables_dir).where(F.col("user_name").isin(*handles)).select(
        F.lit("single").alias("origin"), F.col("msg_id").alias("origin_id"), F.lit(0).alias("pos"))
    elements = json_authors(spread_uploads(spark, tables_dir)).where(
        F.col("author").isin(*handles)).select(
        F.lit("file").alias("origin"), F.col("upload_id").alias("origin_id"), "pos")
    return messages.unionByName(elements).distinct()


def erase_posts(keys: DataFrame, folder: str) -> DataFrame:
    """Delete the posts with these keys from the tables in ``folder``, and count what was removed.

    The keys are listed first, so a run that stops midway can be repeated, and later loads leave the
    posts out.
    """
    spark = keys.sparkSession
    list_erased(keys, folder)
    counts = [(name, *delete_erased(spark, os.path.join(folder, name), schema, column))
              for name, schema, column in TABLES]
    return spark.createDataFrame(counts, "stored_table STRING, removed BIGINT, kept BIGINT")


def erase_authors(spark: SparkSession, tables_dir: str,
                  handles: Sequence[str] = ("relay_bot_07", "kaka_ka"),
                  output_dir: str | None = None) -> DataFrame:
    """Load the archive, its quarantine and the history, then erase the authors' posts from them.

    One row per table with the rows removed and left. Others' posts stay, even if they mention an
    author or repeat their words.
    """
    folder = new_job_dir(spark, "erase_authors", output_dir)
    archive.load_archive(spark, tables_dir, folder, log_as="loaded")
    return erase_posts(posts_by(spark, tables_dir, handles), folder)
