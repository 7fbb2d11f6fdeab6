"""Session helpers: output locations and input parallelism."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tonalis.outputDir"
SCAN_PARTITIONS_CONF = "spark.tonalis.scanPartitions"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """The shared folder that jobs write reports, quarantine and history tables under.

    Taken from ``spark.tonalis.outputDir``, else from the cluster's ``spark.checkpoint.dir``.
    Only a local session without either gets a fresh temporary folder of its own.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ckpt = _checkpoint_dir(spark)
        if ckpt:
            base = ckpt.rstrip("/") + "/tonalis"
        elif spark.sparkContext.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="tonalis-")
        else:
            raise ValueError(
                f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        spark.conf.set(OUTPUT_DIR_CONF, base)
    return base


def new_job_dir(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A folder for one job run; unique unless the caller names it."""
    if output_dir:
        return output_dir
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return os.path.join(output_root(spark), f"{name}_{stamp}_{uuid.uuid4().hex[:8]}")


def reports_dir(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> str:
    """The folder that all report runs over one folder of tables share, so their ids can't repeat."""
    if output_dir:
        return output_dir
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "reports", source)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only where it is unset."""
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        ckpt = os.path.join(output_root(spark), "checkpoints")
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over the cluster before costly work on them.

    Rows that hold many posts, such as uploads and requests, are dealt by ``keys`` at every size.
    ``spark.tonalis.scanPartitions`` sets the number of partitions and also deals plain scans,
    which otherwise keep the splits of their files.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    if partitions:
        return df.repartition(int(partitions), *keys)
    return df.repartition(*keys) if keys else df


def stage(df: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage."""
    df.write.mode(mode).parquet(folder)
    return df.sparkSession.read.parquet(folder)
