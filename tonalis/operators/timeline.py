"""Running totals of events at given moments, without a join on ranges of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000


def totals_at(events: DataFrame, moments: DataFrame, at: str, *values: str) -> DataFrame:
    """For each distinct moment, the sum of each value over all events up to and at that moment.

    Events and moments are sorted together within each minute; the totals of the minutes before are
    added. Only these, one row per minute, are summed in one task.
    """
    minute = F.floor(F.unix_micros(at) / MINUTE).alias("_minute")
    no_values = [F.lit(None).cast(events.schema[v].dataType).alias(v) for v in values]
    both = events.select(at, *values, minute, F.lit(False).alias("_asked")).unionByName(
        moments.select(at, *no_values, minute, F.lit(True).alias("_asked")).distinct())
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy("_minute").agg(*[F.sum(v).alias(v) for v in values]).select(
        "_minute", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy("_minute").orderBy(at).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = both.select(at, "_minute", "_asked", *[
        F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(v) for v in values]).where("_asked")
    return summed.join(before, "_minute").select(
        at, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
