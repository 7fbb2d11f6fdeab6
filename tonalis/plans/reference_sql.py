"""Reference SQL for DuckDB: the same results as the Spark jobs, written independently.

Each constant is one query over views named after the tables (``tweets``, ``batches``,
``lexicon``). It restates the rules plainly, with joins and a previous-token lookup in place of
the Spark job's column expressions, so the two can check each other. Only queries whose result
does not hold lower-cased text are stated here: DuckDB lower-cases a few letters (a dotted
capital I, a final capital sigma) differently from the JVM, which would change cleaned texts
and tags but never a label or a score.
"""

from __future__ import annotations

# Whitespace code points, as in tonalis.functions.text, in DuckDB's regex syntax.
_WS = (r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
       r"\x{205F}\x{3000}")


def _scoring(posts_sql: str) -> str:
    """CTEs ending in ``scored``: every row of ``posts`` (k1, k2, text, ...) with its scores."""
    return f"""
WITH posts AS ({posts_sql}),
emoji_chars AS (
  SELECT string_agg(DISTINCT ch, '') AS chars
  FROM (SELECT unnest(string_split(term, '')) AS ch FROM lexicon WHERE kind = 'emoji')),
cleaned AS (
  SELECT k1, k2, regexp_replace(regexp_replace(lower(text), '(http|www)[^{_WS}]+', '', 'g'),
                                '^[{_WS}]+|[{_WS}]+$', '', 'g') AS cleaned
  FROM posts),
tokenized AS (
  SELECT c.k1, c.k2,
         regexp_extract_all(
           regexp_replace(c.cleaned, '[^\\p{{L}}\\p{{N}}_{_WS}#@' || e.chars || ']', '', 'g'),
           '[^{_WS}]+') AS tokens
  FROM cleaned c CROSS JOIN emoji_chars e),
token_rows AS (
  SELECT k1, k2, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM tokenized),
token_pairs AS (
  SELECT k1, k2, token, lag(token) OVER (PARTITION BY k1, k2 ORDER BY i) AS prev
  FROM token_rows),
word_hits AS (
  SELECT t.k1, t.k2, w.polarity, n.term IS NOT NULL AS negated
  FROM token_pairs t
  JOIN lexicon w ON w.kind = 'word' AND w.term = t.token
  LEFT JOIN (SELECT DISTINCT term FROM lexicon WHERE kind = 'negator') n ON n.term = t.prev),
word_counts AS (
  SELECT k1, k2,
         count(*) FILTER (WHERE (polarity = 'POSITIVE') <> negated) AS wp,
         count(*) FILTER (WHERE (polarity = 'NEGATIVE') <> negated) AS wn
  FROM word_hits GROUP BY k1, k2),
emoji_counts AS (
  SELECT p.k1, p.k2,
         coalesce(sum((length(p.text) - length(replace(p.text, l.term, ''))) // length(l.term))
                  FILTER (WHERE l.polarity = 'POSITIVE'), 0) AS pe,
         coalesce(sum((length(p.text) - length(replace(p.text, l.term, ''))) // length(l.term))
                  FILTER (WHERE l.polarity = 'NEGATIVE'), 0) AS ne
  FROM posts p CROSS JOIN (SELECT term, polarity FROM lexicon WHERE kind = 'emoji') l
  GROUP BY p.k1, p.k2),
totals AS (
  SELECT p.*, coalesce(w.wp, 0) AS wp, coalesce(w.wn, 0) AS wn, e.pe, e.ne,
         2 * (e.pe - e.ne) AS e
  FROM posts p
  JOIN emoji_counts e ON e.k1 = p.k1 AND e.k2 = p.k2
  LEFT JOIN word_counts w ON w.k1 = p.k1 AND w.k2 = p.k2),
scored_raw AS (
  SELECT *, CAST(wp + greatest(e, 0) AS BIGINT) AS positive_score,
         CAST(wn + greatest(-e, 0) AS BIGINT) AS negative_score,
         CAST(e AS BIGINT) AS emoji_score
  FROM totals),
scored AS (
  SELECT *,
         CASE WHEN positive_score > negative_score THEN 'POSITIVE'
              WHEN negative_score > positive_score THEN 'NEGATIVE' ELSE 'NEUTRAL' END
           AS sentiment,
         CASE WHEN positive_score = negative_score THEN 0.5
              ELSE CAST(printf('%.3f', greatest(positive_score, negative_score)
                                       / (positive_score + negative_score + 1)) AS DOUBLE)
         END AS confidence
  FROM scored_raw)
"""


# Accepted feed messages, one row per msg_id (copies share every column).
_ACCEPTED_MESSAGES = """
  SELECT msg_id AS k1, 0 AS k2, msg_id, any_value(received_at) AS received_at,
         any_value(user_name) AS user_name, any_value(text) AS text
  FROM tweets GROUP BY msg_id
  HAVING any_value(text) IS NOT NULL AND length(any_value(text)) BETWEEN 1 AND 500
"""

# Items of batch requests that hold 1 to 1000 items, none of them null.
_BATCH_ITEMS = """
  SELECT b.batch_id AS k1, CAST(u.i - 1 AS INTEGER) AS k2, b.batch_id, b.route, b.submitted_at,
         CAST(u.i - 1 AS INTEGER) AS pos, u.text
  FROM batches b,
       LATERAL (SELECT unnest(b.tweets) AS text, generate_subscripts(b.tweets, 1) AS i) u
  WHERE b.tweets IS NOT NULL AND len(b.tweets) BETWEEN 1 AND 1000
    AND list_count(b.tweets) = len(b.tweets)
"""

SCORED_FEED = _scoring(_ACCEPTED_MESSAGES)
SCORED_BATCH_ITEMS = _scoring(_BATCH_ITEMS)


def _statistics(total_name: str = "total") -> str:
    """The batch statistics of the rows of ``scored`` in one group, as select items."""
    pos = "count(*) FILTER (WHERE sentiment = 'POSITIVE')"
    neg = "count(*) FILTER (WHERE sentiment = 'NEGATIVE')"
    neu = "count(*) FILTER (WHERE sentiment = 'NEUTRAL')"
    milli = "CAST(coalesce(sum(round(confidence * 1000)), 0) AS BIGINT)"
    n = "count(*)"
    average = (f"CASE WHEN {n} = 0 THEN 0.0 ELSE ({milli} // {n} + CASE WHEN 2 * ({milli} % {n})"
               f" > {n} OR (2 * ({milli} % {n}) = {n} AND ({milli} // {n}) % 2 = 1) THEN 1 "
               f"ELSE 0 END) / 1000.0 END")

    def pct(k):
        return (f"CASE WHEN {n} > 0 THEN CAST(printf('%.2f', (CAST({k} AS DOUBLE) / {n}) * 100) "
                f"AS DOUBLE) END")

    return f"""count(*) AS {total_name},
       map_from_entries(list_filter([{{'k': 'POSITIVE', 'v': {pos}}},
                                     {{'k': 'NEGATIVE', 'v': {neg}}},
                                     {{'k': 'NEUTRAL', 'v': {neu}}}], lambda x: x.v > 0))
         AS sentiment_distribution,
       CAST({average} AS DOUBLE) AS average_confidence,
       {pct(pos)} AS positive_percentage,
       {pct(neg)} AS negative_percentage,
       {pct(neu)} AS neutral_percentage"""


def _label_breakdown(count_name: str) -> str:
    return f"""count(*) AS {count_name},
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral,
       sum(round(confidence * 1000)) / (count(*) * 1000.0) AS average_confidence"""


VALIDATED_TWEETS = """
SELECT msg_id, any_value(received_at) AS received_at, any_value(text) AS text,
       reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN text IS NULL THEN 'missing_text'
                     WHEN length(text) = 0 THEN 'empty_text'
                     WHEN length(text) > 500 THEN 'too_long' END AS reason
      FROM tweets)
GROUP BY msg_id, reason
"""

SENTIMENT_COUNTS = SCORED_FEED + """
SELECT sentiment, count(*) AS count FROM scored GROUP BY sentiment
"""

CONFIDENCE_BY_SENTIMENT = SCORED_FEED + """
SELECT sentiment, sum(round(confidence * 1000)) / (count(*) * 1000.0) AS average_confidence
FROM scored GROUP BY sentiment
"""

FEED_STATISTICS = SCORED_FEED + f"""
SELECT {_statistics()} FROM scored
"""

DAILY_STATISTICS = SCORED_FEED + f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, {_statistics()}
FROM scored GROUP BY 1
"""

HOURLY_SENTIMENT = SCORED_FEED + f"""
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start, {_label_breakdown('total')}
FROM scored GROUP BY 1
"""

SENTIMENT_BY_AUTHOR = SCORED_FEED + f"""
SELECT user_name, {_label_breakdown('posts')} FROM scored GROUP BY user_name
"""

CONFIDENCE_DISTRIBUTION = SCORED_FEED + """
SELECT sentiment, confidence, count(*) AS posts,
       CAST(floor(confidence * 100 + 0.5) AS INTEGER) AS confidence_percent
FROM scored GROUP BY sentiment, confidence
"""

CONFIDENCE_PERCENTS = SCORED_FEED + """
SELECT msg_id, sentiment, confidence,
       CAST(floor(confidence * 100 + 0.5) AS INTEGER) AS confidence_percent
FROM scored
"""

WORD_SCORES = SCORED_FEED + """
SELECT msg_id, CAST(wp AS BIGINT) AS word_positive, CAST(wn AS BIGINT) AS word_negative
FROM scored
"""

EMOJI_SCORES = SCORED_FEED + """
SELECT msg_id, CAST(pe AS BIGINT) AS positive_emoji, CAST(ne AS BIGINT) AS negative_emoji,
       emoji_score
FROM scored
"""

_FEATURES = SCORED_FEED + f""",
features AS (
  SELECT s.msg_id, s.sentiment, s.confidence,
         CAST(len(regexp_extract_all(s.text, '[^{_WS}]+')) AS BIGINT) AS word_count,
         contains(s.text, '#') AS has_hashtag, contains(s.text, '@') AS has_mention,
         EXISTS (SELECT 1 FROM lexicon l WHERE l.kind = 'emoji' AND contains(s.text, l.term))
           AS has_emoji
  FROM scored s)
"""

POST_FEATURES = _FEATURES + """
SELECT * FROM features
"""

FEATURE_SUMMARY = _FEATURES + """
SELECT sentiment, count(*) AS posts, avg(word_count) AS average_word_count,
       avg(CAST(has_hashtag AS DOUBLE)) AS hashtag_share,
       avg(CAST(has_mention AS DOUBLE)) AS mention_share,
       avg(CAST(has_emoji AS DOUBLE)) AS emoji_share
FROM features GROUP BY sentiment
"""

LEXICON_TERM_USAGE = SCORED_FEED + """
SELECT w.term, w.polarity,
       count(t.token) FILTER (WHERE n.term IS NULL) AS plain,
       count(t.token) FILTER (WHERE n.term IS NOT NULL) AS negated,
       count(DISTINCT t.k1) AS posts
FROM (SELECT term, polarity FROM lexicon WHERE kind = 'word') w
LEFT JOIN token_pairs t ON t.token = w.term
LEFT JOIN (SELECT DISTINCT term FROM lexicon WHERE kind = 'negator') n ON n.term = t.prev
GROUP BY w.term, w.polarity
"""

EMOJI_USAGE = SCORED_FEED + """,
hits AS (
  SELECT l.term, l.polarity, p.k1,
         (length(p.text) - length(replace(p.text, l.term, ''))) // length(l.term) AS n
  FROM (SELECT term, polarity FROM lexicon WHERE kind = 'emoji') l
  LEFT JOIN posts p ON contains(p.text, l.term))
SELECT term, polarity, CAST(coalesce(sum(n), 0) AS BIGINT) AS occurrences,
       count(k1) AS posts
FROM hits GROUP BY term, polarity
"""

VALIDATED_BATCHES = """
SELECT batch_id, route, submitted_at,
       CAST(CASE WHEN tweets IS NOT NULL THEN len(tweets) END AS INTEGER) AS items,
       reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN tweets IS NULL THEN 'missing_tweets'
                     WHEN len(tweets) = 0 THEN 'empty_batch'
                     WHEN len(tweets) > 1000 THEN 'too_many_tweets'
                     WHEN list_count(tweets) < len(tweets) THEN 'null_item' END AS reason
      FROM batches)
"""

BATCH_POSTS = f"""
SELECT batch_id, route, submitted_at, pos, text FROM ({_BATCH_ITEMS})
"""

SCORED_BATCH_ITEM_ROWS = SCORED_BATCH_ITEMS + """
SELECT batch_id, pos, route, text, positive_score, negative_score, emoji_score, sentiment,
       confidence, submitted_at AS analysis_timestamp
FROM scored
"""

BATCH_ROUTE_STATISTICS = SCORED_BATCH_ITEMS + f""",
per_batch AS (
  SELECT batch_id, {_statistics('total_analyzed')}
  FROM scored WHERE route = 'batch' GROUP BY batch_id),
validated AS ({VALIDATED_BATCHES})
SELECT v.batch_id, v.accepted, v.reason, p.total_analyzed, p.sentiment_distribution,
       p.average_confidence, p.positive_percentage, p.negative_percentage,
       p.neutral_percentage
FROM validated v LEFT JOIN per_batch p ON p.batch_id = v.batch_id
WHERE v.route = 'batch'
"""

# Query name to its reference SQL.
BY_QUERY = {
    "validate_tweets": VALIDATED_TWEETS,
    "sentiment_counts": SENTIMENT_COUNTS,
    "confidence_by_sentiment": CONFIDENCE_BY_SENTIMENT,
    "batch_statistics": FEED_STATISTICS,
    "daily_statistics": DAILY_STATISTICS,
    "hourly_sentiment": HOURLY_SENTIMENT,
    "sentiment_by_author": SENTIMENT_BY_AUTHOR,
    "confidence_distribution": CONFIDENCE_DISTRIBUTION,
    "confidence_percent": CONFIDENCE_PERCENTS,
    "word_scores": WORD_SCORES,
    "emoji_score": EMOJI_SCORES,
    "post_features": POST_FEATURES,
    "feature_summary": FEATURE_SUMMARY,
    "lexicon_term_usage": LEXICON_TERM_USAGE,
    "emoji_usage": EMOJI_USAGE,
    "validate_batches": VALIDATED_BATCHES,
    "posts_from_batches": BATCH_POSTS,
    "score_batch_items": SCORED_BATCH_ITEM_ROWS,
    "analyze_batches": BATCH_ROUTE_STATISTICS,
}
