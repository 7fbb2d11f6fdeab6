"""Jobs that look for patterns in the feed: topics, authors, retries and gaps in the lexicon.

Each reduces the feed to narrow rows (ids, labels, tags) before the first shuffle and aggregates
them partially, so a busy author or hashtag costs one row per task.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.functions import scoring, text
from tonalis.functions.clock import utc_day
from tonalis.lexicon import Lexicon
from tonalis.operators import posts as ops
from tonalis.operators import ranking
from tonalis.operators.validation import collapse_copies
from tonalis.plans.feed import Feed
from tonalis.session import new_job_dir, stage
from tonalis.sources.tables import read_tweets


def author_hashtag_affinity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per author, the ``k`` hashtags they use most and the mean sentiment of those posts.

    Ties go to the hashtag used first. A post counts once in ``posts`` and ``mean_sentiment``
    (1 positive, 0 neutral, -1 negative). Posts without an author form one group.
    """
    tags = Feed(spark, tables_dir).labelled_tags("hashtag", "user_name", "received_at")
    per_post = tags.groupBy("user_name", "hashtag", "msg_id").agg(
        F.count(F.lit(1)).alias("uses"), F.max(scoring.mood(F.col("sentiment"))).alias("sign"),
        F.min(F.struct("received_at", "msg_id", "pos")).alias("first_seen"))
    used = per_post.groupBy("user_name", "hashtag").agg(
        F.sum("uses").alias("count"), F.count(F.lit(1)).alias("posts"),
        F.avg("sign").alias("mean_sentiment"), F.min("first_seen").alias("first_seen"))
    return ranking.rank_by_count_then_first_seen(
        used, "hashtag", keys=("user_name",), k=k, extra=("posts", "mean_sentiment"))


def hashtag_mood_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and hashtag, how far its share of negative posts departs from earlier days.

    ``z`` is the two-proportion statistic of the day against all earlier days together, null when
    all or none of the posts are negative. A hashtag's first day has no row.
    """
    rows = Feed(spark, tables_dir).scored_rows("received_at")
    once = rows.select("msg_id", utc_day(F.col("received_at")).alias("day"),
                       (F.col("sentiment") == scoring.NEGATIVE).alias("is_negative"),
                       F.explode(F.array_distinct(ops.tag_array("hashtag"))).alias("hashtag"))
    daily = collapse_copies(once).groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("is_negative").alias("negative"))
    earlier = (Window.partitionBy("hashtag").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    compared = (daily.withColumn("earlier_posts", F.sum("posts").over(earlier))
                .withColumn("earlier_negative", F.sum("negative").over(earlier))
                .filter(F.col("earlier_posts").isNotNull()))
    posts, negative = F.col("posts"), F.col("negative")
    before, negative_before = F.col("earlier_posts"), F.col("earlier_negative")
    share = (negative + negative_before) / (posts + before)
    spread = F.sqrt(share * (1 - share) * (1 / posts + 1 / before))
    z = F.when((share > 0) & (share < 1), (negative / posts - negative_before / before) / spread)
    return compared.select("day", "hashtag", "posts", "negative", "earlier_posts",
                           "earlier_negative", z.alias("z"))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of hashtags used in the same post, with the Jaccard similarity of their posts.

    Pairs are made within one post, whose length bounds them.
    """
    rows = Feed(spark, tables_dir).cleaned_rows()
    posts = collapse_copies(rows.select(
        "msg_id", F.array_sort(F.array_distinct(ops.tag_array("hashtag"))).alias("tags")))
    totals = posts.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    later = F.transform("tags", lambda a, i: F.transform(
        F.slice("tags", i + 2, F.size("tags")),
        lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b"))))
    pairs = (posts.filter(F.size("tags") > 1).select(F.inline(F.flatten(later)))
             .groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts")))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("tag").alias(f"hashtag_{side}"),
                                         F.col("count").alias(f"posts_{side}")), f"hashtag_{side}")
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    return pairs.select("hashtag_a", "hashtag_b", "posts",
                        (F.col("posts") / either).alias("jaccard"))


def retry_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pair each client retry with the first message of the same post.

    Messages are one post when tweet_id, user_name, client_time and text are equal (nulls too) and
    tweet_id or client_time is known. Also writes ``retry_counts``: per author and UTC day, the
    retries, and the posts, each on its first day. Texts are compared by their SHA-256 digest, so
    the shuffle doesn't carry them.
    """
    job = new_job_dir(spark, "retry_pairs", output_dir)
    messages = collapse_copies(read_tweets(spark, tables_dir).select(
        "msg_id", "received_at", "tweet_id", "user_name", "client_time",
        F.sha2("text", 256).alias("digest")))
    unknown = F.col("tweet_id").isNull() & F.col("client_time").isNull()
    same = Window.partitionBy("tweet_id", "user_name", "client_time", "digest",
                              F.when(unknown, F.col("msg_id"))).orderBy("received_at", "msg_id")
    numbered = stage(messages.select(
        F.col("msg_id").alias("retry_msg_id"), F.first("msg_id").over(same).alias("original_msg_id"),
        "user_name", utc_day(F.col("received_at")).alias("day"),
        (F.row_number().over(same) - 1).alias("attempt")), os.path.join(job, "numbered"))
    (numbered.groupBy("user_name", "day")
     .agg(F.count_if(F.col("attempt") > 0).alias("retries"),
          F.count_if(F.col("attempt") == 0).alias("posts"))
     .write.mode("errorifexists").parquet(os.path.join(job, "retry_counts")))
    return numbered.filter(F.col("attempt") > 0)


def lexicon_candidates(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Words the lexicon lacks, with the labels of the posts that hold them.

    ``lean`` is the smoothed log-ratio of a word's positive to its negative posts, against that of
    all posts; above 0, the word keeps positive company.
    """
    feed = Feed(spark, tables_dir)
    known = feed.lexicon
    terms = known.positive_words + known.negative_words + known.unrated_words + known.negators
    words = F.filter(
        F.array_distinct(text.tokenize(F.col("cleaned"), known.emoji_code_points)),
        lambda t: t.rlike(r"^\p{L}+$") & ~t.isin(*terms))
    posts = stage(collapse_copies(feed.scored_rows().select(
        "msg_id", "sentiment", words.alias("words"))),
        os.path.join(new_job_dir(spark, "lexicon_candidates", output_dir), "words"))
    positive = F.count_if(F.col("sentiment") == scoring.POSITIVE)
    negative = F.count_if(F.col("sentiment") == scoring.NEGATIVE)
    used = posts.select("sentiment", F.explode("words").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"), positive.alias("positive"), negative.alias("negative"))
    lean = F.log((F.col("positive") + 1) * (posts.agg(negative).scalar() + 1)
                 / ((F.col("negative") + 1) * (posts.agg(positive).scalar() + 1)))
    return used.withColumn("lean", lean)


def with_plain_contractions(lexicon: Lexicon) -> Lexicon:
    """The lexicon with each contraction also as tokens show it, without its apostrophe."""
    known = {*lexicon.positive_words, *lexicon.negative_words, *lexicon.unrated_words,
             *lexicon.negators, *lexicon.emoji}
    plain = {n.replace("'", "") for n in lexicon.negators if "'" in n} - known
    return replace(lexicon, negators=tuple(sorted({*lexicon.negators, *plain})))


def lexicon_change_impact(spark: SparkSession, tables_dir: str, revised: Lexicon | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Messages whose scores a revised lexicon changes, with both sets of scores.

    By default contractions such as "don't" begin to negate. Also writes ``label_changes``: the
    number of changed messages per old and new label.
    """
    feed = Feed(spark, tables_dir)
    revised = revised or with_plain_contractions(feed.lexicon)
    names = {"positive": "positive_score", "negative": "negative_score", "emoji": "emoji_score",
             "sentiment": "sentiment", "confidence": "confidence"}
    # Posts are split into tokens and their emoji counted once, for all lexicons with the same emoji.
    counts = ("tokens", "positive_emoji", "negative_emoji")
    both = ops.emoji_score(ops.tokenize(feed.accepted(), feed.lexicon), feed.lexicon).drop("emoji_score")
    for version, lexicon in (("old", feed.lexicon), ("new", revised)):
        counted = all(getattr(lexicon, kind) == getattr(feed.lexicon, kind)
                      for kind in ("positive_emoji", "negative_emoji", "unrated_emoji"))
        both = scoring.score(both if counted else both.drop(*counts), lexicon, keep_cleaned=False,
                             counted=counted).withColumnsRenamed(
            {column: f"{version}_{name}" for name, column in names.items()})
    # The scores leave through a generator, which keeps the filter from scoring again below it.
    both = both.drop(*counts)
    both = both.select(F.inline(F.array(F.struct(*both.columns))))
    differs = (~F.col("old_positive").eqNullSafe(F.col("new_positive"))
               | ~F.col("old_negative").eqNullSafe(F.col("new_negative"))
               | ~F.col("old_emoji").eqNullSafe(F.col("new_emoji")))
    job = new_job_dir(spark, "lexicon_change_impact", output_dir)
    changed = stage(collapse_copies(both.filter(differs).drop("old_emoji", "new_emoji")),
                    os.path.join(job, "changed"))
    (changed.groupBy("old_sentiment", "new_sentiment").count()
     .write.mode("errorifexists").parquet(os.path.join(job, "label_changes")))
    return changed.select("msg_id", "text", *[
        f"{version}_{name}" for name in ("positive", "negative", "sentiment", "confidence")
        for version in ("old", "new")])
