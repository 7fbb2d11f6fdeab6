"""Jobs over the single-post feed (the ``tweets`` table).

Every function takes the session and the folder that holds the tables, and returns a DataFrame.
Jobs that the service runs with side effects (quarantine tables, reports) write them when
called and return the result.

Redelivered copies of a message are collapsed as late and as narrow as possible: aggregates
score every row first and then de-duplicate only (msg_id, label, confidence) or tag hits, so
the de-duplication shuffle never carries whole texts unless the result itself holds them. Jobs on
tags alone clean the texts and don't score them.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.functions import scoring
from tonalis.functions.clock import client_timestamp, utc_day
from tonalis.functions.stats import batch_statistics as _statistics
from tonalis.lexicon import Lexicon
from tonalis.operators import aggregates as agg
from tonalis.operators import posts as ops
from tonalis.operators import ranking
from tonalis.operators.validation import accepted_rows, collapse_copies
from tonalis.operators.validation import validate_tweets as _validate_tweets
from tonalis.session import new_job_dir, spread, stage
from tonalis.sources.tables import read_lexicon, read_tweets

SCORED_COLUMNS = ("msg_id", "text", "cleaned", "positive_score", "negative_score",
                  "emoji_score", "sentiment", "confidence")


class Feed:
    """The feed table and lexicon of one job, with the shared plan fragments."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tweets = read_tweets(spark, tables_dir)

    @cached_property
    def lexicon(self) -> Lexicon:
        """Read when a job first scores a post."""
        return read_lexicon(self.spark, self.tables_dir)

    def accepted(self, *columns: str) -> DataFrame:
        """Accepted rows, copies included, spread over the cluster for scoring."""
        return spread(accepted_rows(self.tweets).select("msg_id", "text", *columns))

    def messages(self, *columns: str) -> DataFrame:
        """Accepted messages, one row per msg_id, with their text."""
        return collapse_copies(accepted_rows(self.tweets).select("msg_id", "text", *columns))

    def scored_messages(self, *columns: str, keep_cleaned: bool = True) -> DataFrame:
        """Scored accepted messages, one row per msg_id, texts included."""
        return ops.score_posts(self.messages(*columns), self.lexicon, keep_cleaned=keep_cleaned)

    def labels(self, *columns: str) -> DataFrame:
        """(msg_id, sentiment, confidence, columns) per accepted message.

        Rows are scored before copies are collapsed, so the shuffle carries no text.
        """
        scored = ops.score_posts(self.accepted(*columns), self.lexicon, keep_cleaned=False)
        return collapse_copies(scored.select("msg_id", "sentiment", "confidence", *columns))

    def scored_rows(self, *columns: str) -> DataFrame:
        """Scored accepted rows with copies still present (for hit-level de-duplication)."""
        return ops.score_posts(self.accepted(*columns), self.lexicon)

    def labelled_tags(self, kind: str, *columns: str, with_confidence: bool = False) -> DataFrame:
        """One row per tag occurrence of each accepted message, with its label; copies collapsed."""
        extra = (*columns, "sentiment", *(("confidence",) if with_confidence else ()))
        # Copies of a message give identical occurrence rows.
        return ops.explode_tags(self.scored_rows(*columns), kind, extra=extra).distinct()

    def cleaned_rows(self, *columns: str) -> DataFrame:
        """Accepted rows with their cleaned text, copies still present; nothing is scored."""
        return ops.clean_text(self.accepted(*columns))

    def tags(self, kind: str, *columns: str) -> DataFrame:
        """One row per tag occurrence of each accepted message; copies collapsed."""
        return ops.explode_tags(self.cleaned_rows(*columns), kind, extra=columns).distinct()

    def with_texts(self, picked: DataFrame) -> DataFrame:
        """Add the texts of a few messages that a ranking or sample has picked by id."""
        return collapse_copies(self.accepted().join(F.broadcast(picked), "msg_id"))


# ---------------------------------------------------------------- validation and scoring

def validate_tweets(spark: SparkSession, tables_dir: str, output_dir: str | None = None):
    """One row per distinct message with accepted and reason; rejects go to quarantine."""
    job = new_job_dir(spark, "validate_tweets", output_dir)
    validated = _validate_tweets(read_tweets(spark, tables_dir))
    validated.write.mode("errorifexists").parquet(os.path.join(job, "validated"))
    result = spark.read.parquet(os.path.join(job, "validated"))
    (result.filter(~F.col("accepted")).select("msg_id", "received_at", "text", "reason")
     .write.mode("errorifexists").parquet(os.path.join(job, "quarantine")))
    return result


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Feed(spark, tables_dir).scored_messages().select(*SCORED_COLUMNS)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    return ops.clean_text(feed.messages()).select("msg_id", "cleaned")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    return ops.tokenize(feed.messages(), feed.lexicon).select("msg_id", "tokens")


def word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    return ops.word_scores(feed.messages(), feed.lexicon).select(
        "msg_id", "word_positive", "word_negative")


def emoji_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    return ops.emoji_score(feed.messages(), feed.lexicon).select(
        "msg_id", "positive_emoji", "negative_emoji", "emoji_score")


def filter_sentiment(spark: SparkSession, tables_dir: str, label: str = scoring.POSITIVE):
    scored = Feed(spark, tables_dir).scored_messages().select(*SCORED_COLUMNS)
    return ops.filter_sentiment(scored, label)


def high_confidence(spark: SparkSession, tables_dir: str, threshold: float = 0.7):
    scored = Feed(spark, tables_dir).scored_messages().select(*SCORED_COLUMNS)
    return ops.high_confidence(scored, threshold)


def confidence_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = Feed(spark, tables_dir).labels()
    return ops.with_confidence_percent(labels).select(
        "msg_id", "sentiment", "confidence", "confidence_percent")


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Feed(spark, tables_dir).labelled_tags("hashtag").select(
        "msg_id", "pos", "hashtag", "sentiment")


def explode_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Feed(spark, tables_dir).labelled_tags("mention").select(
        "msg_id", "pos", "mention", "sentiment")


def post_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    features = ops.post_features(feed.scored_rows(), feed.lexicon)
    return collapse_copies(features)


# ---------------------------------------------------------------- aggregates

def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sentiment_counts(Feed(spark, tables_dir).labels())


def confidence_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.confidence_by_sentiment(Feed(spark, tables_dir).labels())


def batch_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statistics(Feed(spark, tables_dir).labels())


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.tag_counts(Feed(spark, tables_dir).tags("hashtag"), "hashtag")


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.tag_counts(Feed(spark, tables_dir).tags("mention"), "mention")


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = Feed(spark, tables_dir).labelled_tags("hashtag", with_confidence=True)
    return agg.tag_sentiment(occ, "hashtag")


def mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = Feed(spark, tables_dir).labelled_tags("mention", with_confidence=True)
    return agg.tag_sentiment(occ, "mention")


def sentiment_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sentiment_by(Feed(spark, tables_dir).labels("user_name"), "user_name")


def hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.hourly_sentiment(Feed(spark, tables_dir).labels("received_at"))


def daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = Feed(spark, tables_dir).labels("received_at")
    return _statistics(labels.withColumn("day", utc_day(F.col("received_at"))), "day")


def confidence_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.confidence_distribution(Feed(spark, tables_dir).labels())


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.feature_summary(post_features(spark, tables_dir))


def daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = Feed(spark, tables_dir).tags("hashtag", "received_at")
    return (occ.groupBy(utc_day(F.col("received_at")).alias("day"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count")))


def lexicon_term_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    return agg.lexicon_term_usage(ops.tokenize(feed.accepted(), feed.lexicon), feed.lexicon)


def emoji_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, tables_dir)
    return agg.emoji_usage(feed.accepted(), feed.lexicon)


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01):
    # HyperLogLog ignores repeats, so copies need no collapsing here.
    rows = accepted_rows(read_tweets(spark, tables_dir)).select("received_at", "user_name")
    return agg.approx_distinct_daily(rows, "user_name", "authors_estimate", rsd=rsd).select(
        "day", F.col("authors_estimate").cast("bigint").alias("authors_estimate"))


def approx_distinct_hashtags_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01):
    feed = Feed(spark, tables_dir)
    occ = ops.explode_tags(feed.cleaned_rows("received_at"), "hashtag", extra=("received_at",))
    return agg.approx_distinct_daily(occ, "hashtag", "hashtags_estimate", rsd=rsd)


def approx_confidence_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000):
    return agg.approx_confidence_quantiles(Feed(spark, tables_dir).labels(), accuracy)


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str, share: float = 0.01):
    return agg.heavy_tags(Feed(spark, tables_dir).tags("hashtag"), "hashtag", share)


def late_client_posts(spark: SparkSession, tables_dir: str, threshold_hours: float = 1.0,
                      accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival day, how many accepted messages were posted long before they arrived.

    A client stamps its own post time (``client_time``, free text). Messages whose stamp reads
    as a time and lies more than ``threshold_hours`` before arrival are late; late posts move
    event-time results after their hour has been reported. Columns: day, messages, unreadable
    (no readable client time), late, median_late_hours (approximate, over late messages) and
    max_late_hours. Copies are collapsed on the narrowed rows, never on texts.
    """
    rows = accepted_rows(read_tweets(spark, tables_dir)).select(
        "msg_id", "received_at", client_timestamp(F.col("client_time")).alias("client_at"))
    unique = collapse_copies(rows)
    lag_hours = (F.unix_micros("received_at") - F.unix_micros("client_at")) / F.lit(3.6e9)
    late = F.col("client_at").isNotNull() & (lag_hours > threshold_hours)
    return (unique.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("client_at").isNull()).alias("unreadable"),
                 F.count_if(late).alias("late"),
                 F.percentile_approx(F.when(late, lag_hours), 0.5, accuracy)
                 .alias("median_late_hours"),
                 F.max(F.when(late, lag_hours)).alias("max_late_hours")))


# ---------------------------------------------------------------- rankings and samples

def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_by_count(hashtag_counts(spark, tables_dir), "hashtag", k)


def top_mentions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_by_count(mention_counts(spark, tables_dir), "mention", k)


def top_hashtags_first_seen(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    occ = Feed(spark, tables_dir).tags("hashtag", "received_at")
    counts = ranking.first_seen_counts(occ, "hashtag")
    return ranking.rank_by_count_then_first_seen(counts, "hashtag", k=k)


def top_hashtags_by_sentiment(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    occ = Feed(spark, tables_dir).labelled_tags("hashtag", "received_at")
    counts = ranking.first_seen_counts(occ, "hashtag", keys=("sentiment",))
    return ranking.rank_by_count_then_first_seen(counts, "hashtag", keys=("sentiment",), k=k)


def daily_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    occ = Feed(spark, tables_dir).tags("hashtag", "received_at")
    occ = occ.withColumn("day", utc_day(F.col("received_at")))
    counts = ranking.first_seen_counts(occ, "hashtag", keys=("day",))
    return ranking.rank_by_count_then_first_seen(counts, "hashtag", keys=("day",), k=k)


def first_by_sentiment(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` messages per label; rows are ranked without their texts."""
    feed = Feed(spark, tables_dir)
    rows = feed.scored_rows("received_at").drop("text", "cleaned")
    first = ranking.first_n_per_label(rows, [F.col("received_at"), F.col("msg_id")], n=n)
    return ops.clean_text(feed.with_texts(first)).select("sentiment", "rank", "msg_id", "text", "cleaned", "positive_score",
                        "negative_score", "emoji_score", "confidence")


def sample_by_sentiment(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42):
    """A seeded sample of ``n`` messages per label, drawn without their texts."""
    feed = Feed(spark, tables_dir)
    rows = feed.scored_rows().select("msg_id", "sentiment", "confidence")
    picked = ranking.sample_per_label(rows, n=n, seed=seed)
    return feed.with_texts(picked).select("sentiment", "msg_id", "text", "confidence")


# ---------------------------------------------------------------- one-row bundle

def _one_row(spark: SparkSession, **scalars) -> DataFrame:
    return spark.range(1).select(*[v.alias(k) for k, v in scalars.items()])


def corpus_summary(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 5,
                   seed: int = 42, threshold: float = 0.7) -> DataFrame:
    """Distribution, mean confidence per label, top tags, high-confidence count, samples.

    Messages are scored once and written without their texts. Each part is a small aggregate over
    that table, used as a scalar subquery, so nothing is joined.
    """
    scored = Feed(spark, tables_dir).scored_rows().select(
        "msg_id", "sentiment", "confidence", *[ops.tag_array(k).alias(k) for k in ("hashtag", "mention")])
    labels = stage(collapse_copies(scored),
                   os.path.join(new_job_dir(spark, "corpus_summary"), "scored"))
    stats = _statistics(labels)
    means = agg.confidence_by_sentiment(labels).agg(F.map_from_entries(F.collect_list(
        F.struct("sentiment", "average_confidence"))))

    def top(kind):
        counts = ranking.top_by_count(
            agg.tag_counts(labels.select(F.explode(kind).alias(kind)), kind), kind, k)
        pairs = F.sort_array(F.collect_list(F.struct(
            (-F.col("count")).alias("o"), F.col(kind).alias("tag"), F.col("count"))))
        return counts.agg(F.transform(pairs, lambda p: F.struct(
            p["tag"].alias("tag"), p["count"].alias("count"))))

    sampled = ranking.sample_per_label(labels.select("msg_id", "sentiment"), n=n, seed=seed)

    def samples(label):
        return sampled.filter(F.col("sentiment") == label).agg(
            F.coalesce(F.sort_array(F.collect_list("msg_id")),
                       F.array().cast("array<bigint>")))

    return _one_row(
        spark,
        total=stats.select("total").scalar(),
        sentiment_distribution=stats.select("sentiment_distribution").scalar(),
        confidence_by_sentiment=F.coalesce(means.scalar(),
                                           F.create_map().cast("map<string,double>")),
        top_hashtags=F.coalesce(top("hashtag").scalar(), F.array().cast(
            "array<struct<tag:string,count:bigint>>")),
        top_mentions=F.coalesce(top("mention").scalar(), F.array().cast(
            "array<struct<tag:string,count:bigint>>")),
        high_confidence=labels.filter(F.col("confidence") > threshold).agg(
            F.count(F.lit(1))).scalar(),
        positive_samples=samples(scoring.POSITIVE).scalar(),
        negative_samples=samples(scoring.NEGATIVE).scalar(),
    )
