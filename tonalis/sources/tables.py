"""Table sources with declared schemas.

Every input is read with the schema stated here rather than an inferred one, so a job fails
early on a changed layout and the Parquet scan reads only the columns a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tonalis import paths
from tonalis.lexicon import Lexicon

TWEETS_SCHEMA = ("msg_id BIGINT, received_at TIMESTAMP, tweet_id STRING, user_name STRING, "
                 "client_time STRING, text STRING")
BATCHES_SCHEMA = "batch_id BIGINT, submitted_at TIMESTAMP, route STRING, tweets ARRAY<STRING>"
UPLOADS_SCHEMA = ("upload_id BIGINT, uploaded_at TIMESTAMP, route STRING, filename STRING, "
                  "content BINARY")
LEXICON_SCHEMA = "term STRING, kind STRING, polarity STRING"

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "batches": BATCHES_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def read_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batches")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def read_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.from_dataframe(read_table(spark, tables_dir, "lexicon"))


def stream_source(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None):
    """Read a table as a file stream with its declared schema.

    A table stored as one file is streamed from its folder with a name filter, since the file
    source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if paths.is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)
