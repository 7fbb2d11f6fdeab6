"""Input validation: which feed messages and batch requests are accepted, and why not.

Feed delivery is at least once, so a message may arrive several times as whole copies under
one msg_id. Validation itself is a per-row expression; collapsing copies is a separate,
explicit step so that callers can place it after narrowing a row to the few columns they need
(the shuffle then carries ids and labels rather than whole texts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 500
MAX_BATCH_ITEMS = 1000


def text_reject_reason(text: Column, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """Why a single post is refused, or null: length in code points must be 1 to max."""
    n = F.length(text)
    return (F.when(text.isNull(), F.lit("missing_text"))
            .when(n == 0, F.lit("empty_text"))
            .when(n > max_length, F.lit("too_long")))


def accepted_text(text: Column, max_length: int = MAX_TEXT_LENGTH) -> Column:
    return text.isNotNull() & F.length(text).between(1, max_length)


def collapse_copies(df: DataFrame, key: str = "msg_id") -> DataFrame:
    """Keep one row per key; rows that share a key are identical redelivered copies.

    Every column of ``df`` must follow from the key, as for columns of the feed row and values
    computed from them. Copies are then equal rows, and a plain ``distinct`` keeps one: a hash
    aggregate on the row, where keeping any one row per key would need a sort-based aggregate
    over its string columns.
    """
    return df.distinct()


def validate_tweets(tweets: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """One row per distinct msg_id with accepted and reason."""
    unique = collapse_copies(tweets.select("msg_id", "received_at", "text"))
    reason = text_reject_reason(F.col("text"), max_length)
    return unique.select("msg_id", "received_at", "text", reason.isNull().alias("accepted"),
                         reason.alias("reason"))


def accepted_rows(tweets: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Rows of accepted messages, copies not yet collapsed (a narrow filter)."""
    return tweets.filter(accepted_text(F.col("text"), max_length))


def batch_reject_reason(items: Column, max_items: int = MAX_BATCH_ITEMS) -> Column:
    n = F.size(items)
    has_null = F.exists(items, lambda x: x.isNull())
    return (F.when(items.isNull(), F.lit("missing_tweets"))
            .when(n == 0, F.lit("empty_batch"))
            .when(n > max_items, F.lit("too_many_tweets"))
            .when(has_null, F.lit("null_item")))


def validate_batches(batches: DataFrame, max_items: int = MAX_BATCH_ITEMS) -> DataFrame:
    """One row per batch request with its size, accepted and reason."""
    reason = batch_reject_reason(F.col("tweets"), max_items)
    items = F.when(F.col("tweets").isNotNull(), F.size("tweets")).cast("int")
    return batches.select("batch_id", "route", "submitted_at", items.alias("items"),
                          reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_batches(batches: DataFrame, max_items: int = MAX_BATCH_ITEMS) -> DataFrame:
    return batches.filter(batch_reject_reason(F.col("tweets"), max_items).isNull())


def posts_from_batches(batches: DataFrame, max_items: int = MAX_BATCH_ITEMS) -> DataFrame:
    """One row per item of each accepted batch, with its 0-based position."""
    return (accepted_batches(batches, max_items)
            .select("batch_id", "route", "submitted_at",
                    F.posexplode("tweets").alias("pos", "text")))
