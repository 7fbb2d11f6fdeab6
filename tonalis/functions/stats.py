"""Batch statistics: total, label distribution, mean confidence and label percentages.

Grouping keys are optional, so the corpus-wide form and the per-day, per-batch and per-file
forms share one aggregate. Confidence is summed as integer thousandths and divided once, so the
result does not depend on the order in which a distributed sum adds rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonalis.functions.scoring import (
    NEGATIVE, NEUTRAL, POSITIVE, confidence_milli, div_round_half_even, round_decimal)

STATISTICS_COLUMNS = ("sentiment_distribution", "average_confidence", "positive_percentage",
                      "negative_percentage", "neutral_percentage")


def label_count_aggregates(sentiment: Column | None = None,
                           conf: Column | None = None) -> list[Column]:
    """Partial aggregates that the statistics are computed from."""
    sentiment = F.col("sentiment") if sentiment is None else sentiment
    conf = F.col("confidence") if conf is None else conf
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(sentiment == POSITIVE).alias("_pos"),
        F.count_if(sentiment == NEGATIVE).alias("_neg"),
        F.count_if(sentiment == NEUTRAL).alias("_neu"),
        F.coalesce(F.sum(confidence_milli(conf)), F.lit(0).cast("bigint")).alias("_milli"),
    ]


def distribution(pos: Column, neg: Column, neu: Column) -> Column:
    """Map from each label present to its count; absent labels have no entry."""
    full = F.create_map(F.lit(POSITIVE), pos, F.lit(NEGATIVE), neg, F.lit(NEUTRAL), neu)
    return F.map_filter(full, lambda k, v: v > 0)


def percentage(k: Column, n: Column) -> Column:
    """100 * (k / n) in doubles, rounded half-even to two places; null when n is 0."""
    return F.when(n > 0, round_decimal((k / n) * 100, 2))


def statistics_from_aggregates(total_name: str = "total") -> list[Column]:
    n = F.col("_n")
    return [
        n.alias(total_name),
        distribution(F.col("_pos"), F.col("_neg"), F.col("_neu")).alias("sentiment_distribution"),
        F.when(n > 0, div_round_half_even(F.col("_milli"), n) / F.lit(1000.0))
         .otherwise(F.lit(0.0)).alias("average_confidence"),
        percentage(F.col("_pos"), n).alias("positive_percentage"),
        percentage(F.col("_neg"), n).alias("negative_percentage"),
        percentage(F.col("_neu"), n).alias("neutral_percentage"),
    ]


def batch_statistics(scored: DataFrame, *keys: str, total_name: str = "total") -> DataFrame:
    """Statistics of scored rows, per group of ``keys`` or over everything.

    Without keys the result is exactly one row, also for empty input.
    """
    agg = scored.groupBy(*keys).agg(*label_count_aggregates())
    return agg.select(*keys, *statistics_from_aggregates(total_name))


def label_breakdown(scored: DataFrame, *keys: str, count_name: str = "posts") -> DataFrame:
    """Per group: count, positive, negative, neutral and the unrounded mean confidence."""
    agg = scored.groupBy(*keys).agg(*label_count_aggregates())
    return agg.select(
        *keys, F.col("_n").alias(count_name), F.col("_pos").alias("positive"),
        F.col("_neg").alias("negative"), F.col("_neu").alias("neutral"),
        (F.col("_milli") / (F.col("_n") * F.lit(1000.0))).alias("average_confidence"))


def mean_confidence(conf: Column | None = None) -> Column:
    """Unrounded mean of rounded confidences, as an aggregate."""
    conf = F.col("confidence") if conf is None else conf
    return F.sum(confidence_milli(conf)) / (F.count(F.lit(1)) * F.lit(1000.0))
