"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR, such as 'sf0.001'."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.tonalis.outputDir", str(scratch / "out"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def lexicon_of(folder: str) -> list[tuple]:
    """The (term, kind, polarity) rows of a folder's own lexicon."""
    return [tuple(None if pd.isna(v) else v for v in row) for row in pd.read_parquet(
        os.path.join(folder, "lexicon.parquet"))[["term", "kind", "polarity"]].itertuples(index=False)]


@pytest.fixture(scope="session")
def lexicon_rows(spark):
    df = spark.read.parquet(os.path.join(tables("sf0.001"), "lexicon.parquet"))
    return [(r.term, r.kind, r.polarity) for r in df.collect()]
