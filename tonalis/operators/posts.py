"""Per-post operators: scoring, its intermediate stages, tag extraction and post features.

Each takes a DataFrame with a ``text`` column and returns one row (or one row per tag
occurrence) per input row. None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonalis.functions import scoring, text
from tonalis.lexicon import Lexicon

SCORE_COLUMNS = ("positive_score", "negative_score", "emoji_score", "sentiment", "confidence")


def score_posts(posts: DataFrame, lexicon: Lexicon, keep_cleaned: bool = True) -> DataFrame:
    """Word and emoji scores, a label and a rounded confidence for every post."""
    return scoring.score(posts, lexicon, keep_cleaned=keep_cleaned)


def clean_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("cleaned", text.clean_text(F.col("text")))


def tokenize(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    cleaned = text.clean_text(F.col("text"))
    return posts.withColumn("tokens", text.tokenize(cleaned, lexicon.emoji_code_points))


def word_scores(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    tokens = tokenize(posts, lexicon)
    scores = scoring.word_scores(scoring.token_kinds(F.col("tokens"), lexicon))
    return (tokens.withColumn("_w", scores)
            .select(*posts.columns, F.col("_w.wp").alias("word_positive"),
                    F.col("_w.wn").alias("word_negative")))


def emoji_score(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    pos = scoring.count_terms(F.col("text"), lexicon.positive_emoji)
    neg = scoring.count_terms(F.col("text"), lexicon.negative_emoji)
    staged = posts.withColumn("positive_emoji", pos).withColumn("negative_emoji", neg)
    return staged.withColumn(
        "emoji_score", (F.col("positive_emoji") - F.col("negative_emoji")) * 2)


def tag_array(kind: str) -> Column:
    """All '#word' (kind 'hashtag') or '@word' (kind 'mention') matches in cleaned, in order."""
    find = text.hashtags if kind == "hashtag" else text.mentions
    return find(F.col("cleaned"))


def explode_tags(posts: DataFrame, kind: str, keys=("msg_id",), extra=("sentiment",)) -> DataFrame:
    """One row per tag of each post, with its position."""
    return posts.select(*keys, *extra, F.posexplode(tag_array(kind)).alias("pos", kind))


def post_features(scored: DataFrame, lexicon: Lexicon, keys=("msg_id",)) -> DataFrame:
    """Raw word count and hashtag, mention and emoji flags, with label and confidence."""
    raw = F.col("text")
    if lexicon.emoji:
        has_emoji = F.regexp_count(
            raw, F.lit("|".join(text.literal_pattern(t) for t in lexicon.emoji))) > 0
    else:
        has_emoji = F.lit(False)
    return scored.select(
        *keys, "sentiment", "confidence", text.word_count(raw).alias("word_count"),
        raw.contains("#").alias("has_hashtag"), raw.contains("@").alias("has_mention"),
        has_emoji.alias("has_emoji"))


def with_confidence_percent(scored: DataFrame) -> DataFrame:
    return scored.withColumn("confidence_percent", scoring.confidence_percent(F.col("confidence")))


def filter_sentiment(scored: DataFrame, label: str = scoring.POSITIVE) -> DataFrame:
    return scored.filter(F.col("sentiment") == F.lit(label))


def high_confidence(scored: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Rows whose rounded confidence is strictly above the threshold."""
    return scored.filter(F.col("confidence") > F.lit(threshold))
