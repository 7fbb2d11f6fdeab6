"""Shared pieces of the streaming jobs: state store choice, sinks and running to completion.

Sinks are idempotent per micro-batch so a batch replayed after a failure rewrites the same
output: running aggregates overwrite one snapshot table, appends go to a folder per batch id.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tonalis import paths
from tonalis.session import new_job_dir

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state (one key per message id) off the JVM heap, unless chosen otherwise.

    A restarted query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


class StreamJob:
    """Folders of one streaming job: checkpoints and outputs under one root."""

    def __init__(self, spark: SparkSession, name: str, output_dir: str | None = None):
        self.spark = spark
        self.name = name
        self.root = new_job_dir(spark, name, output_dir)

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)

    def history_run(self, epoch_id: int) -> str:
        """A micro-batch's run id in the shared history: the same on a replay, and no other job's."""
        owner = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        return f"{self.name}_{owner}_{epoch_id}"


def epoch_path(folder: str, epoch_id: int) -> str:
    return os.path.join(folder, f"epoch={epoch_id}")


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to their own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(epoch_path(folder, epoch_id))


def read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All micro-batch folders of an append table, without the epoch column."""
    empty = spark.createDataFrame([], schema)
    if not paths.exists(spark, folder):
        return empty
    return spark.read.schema(schema).parquet(folder).select(*empty.columns)


def snapshot_writer(folder: str):
    """foreachBatch function that replaces a table with the current complete result."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)
    return write


def run_available(stream: DataFrame, checkpoint: str, output_mode: str, sink) -> None:
    """Process everything available now, then stop; state and progress go to the checkpoint."""
    prefer_rocksdb_state(stream.sparkSession)
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .foreachBatch(sink)
             .start())
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def read_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not paths.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
