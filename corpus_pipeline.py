"""From raw documents to packed training sequences, in five stages.

Each stage gets what the stage before it kept, written as Parquet and read again, so a lost
executor or a failed stage costs that stage alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm import mixing, near_text, packing, quality, toxicity
from tonalis.llm.common import Workspace, read_table, with_row_ids

MIN_SIMILARITY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not; the labels of the tables teach the model."""
    model = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    rated = F.struct(*docs.columns).alias("doc")
    scored = toxicity.score_texts(docs.select(rated), "doc.text", "toxicity", model)
    return scored.where(F.col("toxicity.score") < 0.5).select("doc.*")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = quality.order_rules(docs, "text")
    rated = F.struct(*docs.columns).alias("doc")
    judged = quality.judge_texts(docs.select(rated), "doc.text", "quality", rules)
    return judged.where("quality.kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows with a null id are kept only where their group has no other. Repeated rows are copies.
    """
    workspace = Workspace(spark, "pipeline-near-text")
    rows, row = with_row_ids(docs, workspace)
    groups = near_text.near_duplicates(rows, workspace, key=row,
                                       min_percent=MIN_SIMILARITY_PERCENT)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = (rows.select(row, "doc_id").join(groups, row).groupBy("component_id")
            .agg(first.alias("first")).select(f"first.{row}"))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their weights: a document comes as often as the mix takes it.

    Rows with null or repeated ids are documents of their own.
    """
    workspace = Workspace(spark, "pipeline-mixing")
    rows, row = with_row_ids(docs, workspace)
    taken = mixing.mix_sources(rows, workspace, row=row)
    copies = taken.where("copies > 0").select(
        row, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.join(copies, row).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; one row per piece, with its token ids."""
    return packing.pack_documents(docs, packing.default_vocabulary(),
                                  Workspace(spark, "pipeline-packing"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    workspace = Workspace(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
