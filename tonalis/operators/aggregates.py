"""Aggregations over scored posts and tag occurrences.

All are built-in grouped aggregates, so Spark combines partial results in every task before
the shuffle: a hot key (one author or hashtag with a tenth of all rows) costs one row per task,
not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonalis.functions import scoring
from tonalis.functions.clock import utc_day, utc_hour
from tonalis.functions.stats import label_breakdown, mean_confidence
from tonalis.lexicon import Lexicon


def sentiment_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def confidence_by_sentiment(scored: DataFrame) -> DataFrame:
    return scored.groupBy("sentiment").agg(mean_confidence().alias("average_confidence"))


def tag_counts(occurrences: DataFrame, tag: str) -> DataFrame:
    return occurrences.groupBy(tag).agg(F.count(F.lit(1)).alias("count"))


def tag_sentiment(occurrences: DataFrame, tag: str, key: str = "msg_id") -> DataFrame:
    """Per tag: occurrences by label, distinct posts and mean confidence over occurrences."""
    return occurrences.groupBy(tag).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("sentiment") == scoring.POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment") == scoring.NEGATIVE).alias("negative"),
        F.count_if(F.col("sentiment") == scoring.NEUTRAL).alias("neutral"),
        F.count_distinct(key).alias("posts"),
        mean_confidence().alias("average_confidence"))


def sentiment_by(scored: DataFrame, key: str, count_name: str = "posts") -> DataFrame:
    return label_breakdown(scored, key, count_name=count_name)


def hourly_sentiment(scored: DataFrame, ts: str = "received_at") -> DataFrame:
    hourly = scored.withColumn("hour_start", utc_hour(F.col(ts)))
    return label_breakdown(hourly, "hour_start", count_name="total")


def confidence_distribution(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("sentiment", "confidence").agg(F.count(F.lit(1)).alias("posts"))
    return agg.withColumn("confidence_percent", scoring.confidence_percent(F.col("confidence")))


def feature_summary(features: DataFrame) -> DataFrame:
    return features.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("word_count").alias("average_word_count"),
        F.avg(F.col("has_hashtag").cast("double")).alias("hashtag_share"),
        F.avg(F.col("has_mention").cast("double")).alias("mention_share"),
        F.avg(F.col("has_emoji").cast("double")).alias("emoji_share"))


def approx_distinct_daily(rows: DataFrame, value: str, name: str, ts: str = "received_at",
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per UTC day (relative standard deviation ``rsd``)."""
    return (rows.groupBy(utc_day(F.col(ts)).alias("day"))
            .agg(F.approx_count_distinct(value, rsd).alias(name))
            .filter(F.col(name).isNotNull()))


def approx_confidence_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per label from a Greenwald-Khanna style sketch."""
    q = F.percentile_approx("confidence", [0.5, 0.9, 0.99], accuracy)
    agg = scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
    return agg.select("sentiment", "posts", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_tags(occurrences: DataFrame, tag: str, share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of all occurrences, with their counts.

    The per-tag counts are exact partial aggregates. The total is a scalar subquery over the
    same counts, whose shuffle Spark reuses.
    """
    counts = tag_counts(occurrences, tag)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.filter(F.col("count") >= total * F.lit(share))
            .select(tag, F.col("count").alias("count_estimate")))


def term_table(spark, terms) -> DataFrame:
    """(term, polarity) rows of the lexicon as a literal relation, planned in the JVM.

    A lexicon is a few dozen rows, so the table is folded into the plan instead of being
    shipped from Python, which would start a Python worker in every task that reads it.
    """
    rows = [F.struct(F.lit(t).alias("term"), F.lit(p).cast("string").alias("polarity"))
            for t, p in terms]
    if not rows:
        return spark.range(0).select(F.lit(None).cast("string").alias("term"),
                                     F.lit(None).cast("string").alias("polarity"))
    return spark.range(1).select(F.inline(F.array(*rows)))


def lexicon_term_usage(tokenized: DataFrame, lexicon: Lexicon, key: str = "msg_id",
                       collapse: bool = True) -> DataFrame:
    """Plain and negated occurrences and posts per lexicon word, zeros included.

    With ``collapse``, rows may hold identical copies of a key; only the lexicon hits are
    de-duplicated, by (key, token position), never the texts.
    """
    spark = tokenized.sparkSession
    toks = F.col("tokens")
    prev = F.concat(F.array(F.lit(None).cast("string")),
                    F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))))
    pairs = tokenized.select(key, F.posexplode(F.arrays_zip(toks.alias("t"), prev.alias("p")))
                             .alias("pos", "z"))
    words = list(lexicon.positive_words + lexicon.negative_words + lexicon.unrated_words)
    hits = (pairs.filter(F.col("z.t").isin(*words))
            .select(key, "pos", F.col("z.t").alias("term"),
                    F.coalesce(F.col("z.p").isin(*lexicon.negators), F.lit(False))
                    .alias("negated")))
    if collapse:
        # Hits of one message stay in one partition, so collapsing copies and the per-message
        # counts below share a single exchange. A message holds at most a few hundred hits.
        hits = hits.repartition(key).distinct()
    per_post = hits.groupBy(key, "term").agg(
        F.count_if(~F.col("negated")).alias("plain"),
        F.count_if(F.col("negated")).alias("negated"))
    usage = per_post.groupBy("term").agg(
        F.sum("plain").alias("plain"), F.sum("negated").alias("negated"),
        F.count(F.lit(1)).alias("posts"))
    terms = term_table(spark, [(t, scoring.POSITIVE) for t in lexicon.positive_words]
                       + [(t, scoring.NEGATIVE) for t in lexicon.negative_words]
                       + [(t, None) for t in lexicon.unrated_words])
    return (terms.join(usage, "term", "left")
            .select("term", "polarity",
                    *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                      for c in ("plain", "negated", "posts")]))


def emoji_usage(posts: DataFrame, lexicon: Lexicon, key: str = "msg_id",
                collapse: bool = True) -> DataFrame:
    """Occurrences and posts per listed emoji in raw texts, zeros included.

    With ``collapse``, identical copies of a key are de-duplicated on (key, term) hits only.
    """
    spark = posts.sparkSession
    terms = ([(t, scoring.POSITIVE) for t in lexicon.positive_emoji]
             + [(t, scoring.NEGATIVE) for t in lexicon.negative_emoji]
             + [(t, None) for t in lexicon.unrated_emoji])
    counts = F.array(*[F.struct(F.lit(t).alias("term"),
                                scoring.term_occurrences(F.col("text"), t).alias("n"))
                       for t, _ in terms])
    per_post = (posts.select(key, F.explode(counts).alias("c"))
                .filter(F.col("c.n") > 0)
                .select(key, F.col("c.term").alias("term"), F.col("c.n").alias("n")))
    if collapse:
        per_post = per_post.distinct()
    usage = per_post.groupBy("term").agg(F.sum("n").alias("occurrences"),
                                         F.count(F.lit(1)).alias("posts"))
    dim = term_table(spark, terms)
    return (dim.join(usage, "term", "left")
            .select("term", "polarity",
                    F.coalesce("occurrences", F.lit(0).cast("bigint")).alias("occurrences"),
                    F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts")))
