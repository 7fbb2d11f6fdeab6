"""Jobs on hashtags over time: bursts, reach, spelling variants and the order of their uptake."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.functions.clock import utc_day, utc_hour
from tonalis.operators import posts as ops
from tonalis.operators.validation import collapse_copies
from tonalis.plans import feed as feed_jobs
from tonalis.plans.feed import Feed
from tonalis.session import new_job_dir, stage

#: log2 of a sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14
ANY_LENGTH = 2 ** 31 - 1


# ---------------------------------------------------------------- bursts

def best_bursts(hours: Column, rise: float) -> Column:
    """The runs of bursting hours of the cheapest labelling of one hashtag's hours.

    ``hours`` holds the hours in which the hashtag occurs, in order: hour (its number), posts, gain
    (what bursting saves in that hour) and silence (the loss of bursting since the hour before it in
    the array; 0 or less). Starting a run costs ``rise``. Silent hours never gain, so a run begins and
    ends in the array, and the array is all that must be read.

    ``calm`` is the best labelling that ends calm, ``burst`` the best one that ends in a run.
    """
    run = "struct<first: bigint, last: bigint, posts: bigint, strength: double>"
    runs = f"array<{run}>"
    none = F.lit(None).cast(run)
    start = F.struct(F.lit(0.0).alias("calm"), F.array().cast(runs).alias("calm_runs"),
                     F.lit(float("-inf")).alias("burst"), F.array().cast(runs).alias("burst_runs"),
                     none.alias("open"))

    def read(state: Column, hour: Column) -> Column:
        # A run that is not worth its hours ends before this one. Equal gains end it, too: that
        # labelling has fewer bursting hours.
        ends = state["burst"] > state["calm"]
        calm = F.greatest(state["burst"], state["calm"])
        closed = F.when(ends, F.concat(state["burst_runs"], F.array(state["open"]))).otherwise(
            state["calm_runs"])
        onward = state["burst"] + hour["silence"]
        goes_on = onward > calm - rise
        opened = F.when(goes_on, F.struct(
            state["open"]["first"].alias("first"), hour["hour"].alias("last"),
            (state["open"]["posts"] + hour["posts"]).alias("posts"),
            (state["open"]["strength"] + hour["silence"] + hour["gain"]).alias("strength"))).otherwise(
            F.struct(hour["hour"].alias("first"), hour["hour"].alias("last"),
                     hour["posts"].alias("posts"), hour["gain"].alias("strength")))
        return F.struct(
            calm.alias("calm"), closed.alias("calm_runs"),
            (F.greatest(onward, calm - rise) + hour["gain"]).alias("burst"),
            F.when(goes_on, state["burst_runs"]).otherwise(closed).alias("burst_runs"),
            opened.cast(run).alias("open"))

    def finish(state: Column) -> Column:
        return F.when(state["burst"] > state["calm"], F.concat(
            state["burst_runs"], F.array(state["open"]))).otherwise(state["calm_runs"])

    return F.aggregate(hours, start, read, finish)


def hashtag_bursts(spark: SparkSession, tables_dir: str, rise: float = 1.0,
                   output_dir: str | None = None) -> DataFrame:
    """Runs of hours in which a hashtag takes far more than its usual share of posts.

    An hour is calm, with the hashtag's usual share p of posts, or bursting, with share 2p / (1 + p).
    The likeliest labelling holds, where each start of a burst costs ``rise``. Only hours with the
    hashtag become rows; what a burst loses over silent hours follows from the feed's running total.
    A hashtag's hours are one row, so memory follows the number of hours, not of posts.
    """
    folder = new_job_dir(spark, "hashtag_bursts", output_dir)
    rows = Feed(spark, tables_dir).cleaned_rows("received_at").select(
        "msg_id", utc_hour(F.col("received_at")).alias("hour_start"),
        F.array_distinct(ops.tag_array("hashtag")).alias("tags"))
    posts = stage(collapse_copies(rows), os.path.join(folder, "posts"))
    hour = (F.unix_seconds("hour_start") / 3600).cast("bigint").alias("hour")
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    totals = posts.groupBy(hour).agg(F.count(F.lit(1)).alias("all_posts")).withColumn(
        "running", F.sum("all_posts").over(so_far))
    total = posts.agg(F.count(F.lit(1))).scalar()
    used = posts.select(hour, F.explode("tags").alias("hashtag")).groupBy("hashtag", "hour").agg(
        F.count(F.lit(1)).alias("posts")).join(F.broadcast(totals), "hour")

    gathered = used.groupBy("hashtag").agg(
        (F.sum("posts") / total).alias("p"),
        F.sort_array(F.collect_list(F.struct("hour", "posts", "all_posts", "running"))).alias("hours"))
    # 2p / (1 + p) against p, and what remains of each: (1 - p) / (1 + p) against 1 - p.
    more, less = F.log(2 / (1 + F.col("p"))), -F.log(1 + F.col("p"))

    def gains(h: Column, i: Column) -> Column:
        silent = h["running"] - h["all_posts"] - F.when(
            i > 0, F.get("hours", i - 1)["running"]).otherwise(h["running"] - h["all_posts"])
        return F.struct(h["hour"].alias("hour"), h["posts"].alias("posts"),
                        (h["posts"] * more + (h["all_posts"] - h["posts"]) * less).alias("gain"),
                        (silent * less).alias("silence"))

    found = gathered.select("hashtag", F.inline(best_bursts(F.transform("hours", gains), rise)))
    return found.select("hashtag", F.timestamp_seconds(F.col("first") * 3600).alias("burst_start"),
                        (F.col("last") - F.col("first") + 1).alias("hours"), "posts", "strength")


# ---------------------------------------------------------------- reach

def add_reach_sketches(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write a sketch of the authors of each day and hashtag to ``folder``, replacing days it has."""
    tags = Feed(spark, tables_dir).cleaned_rows("user_name", "received_at").select(
        utc_day(F.col("received_at")).alias("day"), "user_name",
        F.explode(F.array_distinct(ops.tag_array("hashtag"))).alias("hashtag"))
    sketches = tags.groupBy("day", "hashtag").agg(
        F.hll_sketch_agg("user_name", SKETCH_SIZE).alias("authors"))
    (sketches.repartition("day", F.pmod(F.xxhash64("hashtag"), F.lit(64))).write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(folder))


def read_reach_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("hashtag STRING, authors BINARY, day DATE").parquet(folder)


def reach_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each hashtag's distinct authors over a range of days, from the stored sketches alone."""
    return sketches.where(F.col("day").between(first, last)).groupBy("hashtag").agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors_estimate"))


def hashtag_reach(spark: SparkSession, tables_dir: str, days: int = 7,
                  output_dir: str | None = None) -> DataFrame:
    """Per day and hashtag, about how many distinct authors used it in the ``days`` up to that day.

    Posts are read once, to store a sketch per day and hashtag. Sketches of any days can be joined.
    """
    folder = os.path.join(new_job_dir(spark, "hashtag_reach", output_dir), "sketches")
    add_reach_sketches(spark, tables_dir, folder)
    sketches = read_reach_sketches(spark, folder)
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    counted = sketches.select("hashtag", reached.alias("day"), "authors").groupBy(
        "day", "hashtag").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double")
                              .alias("authors_estimate"))
    return counted.join(sketches.select("day", "hashtag"), ["day", "hashtag"], "left_semi")


# ---------------------------------------------------------------- spelling variants

def one_edit_apart(words: DataFrame, word: str) -> DataFrame:
    """Unordered pairs (a, b) of distinct words that differ by one inserted, deleted or replaced character.

    Such words are equal once one character is left out of either or both. So each word is posted
    under itself and under what each such omission leaves, and only words that meet are compared.
    """
    text = F.col("a")
    left_out = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    posted = words.select(F.col(word).alias("a")).select("a", F.explode(F.array_distinct(F.transform(
        F.concat(F.array(text), left_out), lambda t: F.xxhash64(t)))).alias("key"))
    return (posted.join(posted.withColumnRenamed("a", "b"), "key").where("a < b")
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct())


def hashtag_variants(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pairs of hashtags that are one typing slip apart, the more common one first."""
    counts = stage(feed_jobs.hashtag_counts(spark, tables_dir),
                   os.path.join(new_job_dir(spark, "hashtag_variants", output_dir), "counts"))
    pairs = one_edit_apart(counts, "hashtag")
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("hashtag").alias(side),
                                         F.col("count").alias(f"count_{side}")), side)
    swapped = F.col("count_b") > F.col("count_a")
    pick = lambda x, y: F.when(swapped, F.col(y)).otherwise(F.col(x))
    return pairs.select(pick("a", "b").alias("common"), pick("b", "a").alias("rare"),
                        pick("count_a", "count_b").alias("common_count"),
                        pick("count_b", "count_a").alias("rare_count"))


# ---------------------------------------------------------------- order of uptake

def hashtag_paths(spark: SparkSession, tables_dir: str, share: tuple[int, int] = (5, 100),
                  output_dir: str | None = None) -> DataFrame:
    """Sequences of hashtags that at least a ``share`` of authors take up in that order.

    ``share`` is a fraction as (numerator, denominator), so that its bound is exact.
    """
    uses = Feed(spark, tables_dir).cleaned_rows("user_name", "received_at").where(
        "user_name IS NOT NULL").select("user_name", "received_at", "msg_id", F.posexplode(
            ops.tag_array("hashtag")).alias("pos", "hashtag"))
    first = uses.groupBy("user_name", "hashtag").agg(
        F.min(F.struct("received_at", "msg_id", "pos")).alias("at"))
    lists = stage(first.groupBy("user_name").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "hashtag"))),
        lambda use: F.array(use["hashtag"])).alias("sequence")),
        os.path.join(new_job_dir(spark, "hashtag_paths", output_dir), "lists"))
    authors = lists.count()
    needed = max(1, -(-share[0] * authors // share[1]))
    # Half an author less than needed, so that rounding can't ask for one more.
    search = PrefixSpan(minSupport=(needed - 0.5) / max(authors, 1), maxPatternLength=ANY_LENGTH)
    found = search.findFrequentSequentialPatterns(lists)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " ").alias("path"),
        F.size("sequence").alias("length"), F.col("freq").alias("authors"))
