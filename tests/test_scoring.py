"""Per-post scoring: worked cases, a brute-force scorer over whole tables, and the plan shape."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from conftest import tables
from pyspark.sql import functions as F

import brute
from tonalis.functions import scoring
from tonalis.lexicon import Lexicon
from tonalis.operators import aggregates as agg
from tonalis.operators import posts as ops

# (text, sentiment, confidence, positive_score, negative_score, emoji_score), worked out by hand
# from the scoring rules.
CASES = [
    ("I love this tool! 🎉", "POSITIVE", 0.75, 3, 0, 2),
    ("This is terrible 😡", "NEGATIVE", 0.75, 0, 3, -2),
    ("Great documentation!", "POSITIVE", 0.5, 1, 0, 0),
    ("Horrible experience", "NEGATIVE", 0.5, 0, 1, 0),
    ("Amazing performance! ✨", "POSITIVE", 0.75, 3, 0, 2),
    ("Not bad, could be better", "POSITIVE", 0.5, 1, 0, 0),
    ("Best tool ever! #bigdata", "POSITIVE", 0.5, 1, 0, 0),
    ("Worst API design 👎", "NEGATIVE", 0.75, 0, 3, -2),
    ("Really enjoying this #coding", "POSITIVE", 0.5, 1, 0, 0),
    ("So frustrated with this bug", "NEGATIVE", 0.5, 0, 1, 0),
    ("", "NEUTRAL", 0.5, 0, 0, 0),
    ("not good", "NEGATIVE", 0.5, 0, 1, 0),
    ("not very good", "POSITIVE", 0.5, 1, 0, 0),
    ("not not good", "NEGATIVE", 0.5, 0, 1, 0),
    ("I don't love it", "POSITIVE", 0.5, 1, 0, 0),
    ("No. Good!", "NEGATIVE", 0.5, 0, 1, 0),
    ("not - good", "NEGATIVE", 0.5, 0, 1, 0),
    ("not http://x.co good", "NEGATIVE", 0.5, 0, 1, 0),
    ("not 🎉 good", "POSITIVE", 0.75, 3, 0, 2),
    ("not 🚀 good", "NEGATIVE", 0.5, 0, 1, 0),
    ("good🎉", "POSITIVE", 0.667, 2, 0, 2),
    ("good,bad", "NEUTRAL", 0.5, 0, 0, 0),
    ("#happy @great", "NEUTRAL", 0.5, 0, 0, 0),
    ("not good great", "NEUTRAL", 0.5, 1, 1, 0),
    ("🎉😡", "NEUTRAL", 0.5, 0, 0, 0),
    ("❤️", "POSITIVE", 0.667, 2, 0, 2),
    ("❤", "NEUTRAL", 0.5, 0, 0, 0),
    ("http://x.co/🎉", "POSITIVE", 0.667, 2, 0, 2),
    ("goodwww.x", "POSITIVE", 0.5, 1, 0, 0),
    ("bad 🎉", "POSITIVE", 0.5, 2, 1, 2),
    ("good great", "POSITIVE", 0.667, 2, 0, 0),
    ("goodé", "NEUTRAL", 0.5, 0, 0, 0),
    ("good́", "POSITIVE", 0.5, 1, 0, 0),
    ("good☺️", "NEUTRAL", 0.5, 0, 0, 0),
    ("👍🏽", "POSITIVE", 0.667, 2, 0, 2),
    ("good 🎉🎉🎉 bad bad", "POSITIVE", 0.7, 7, 2, 6),
    ("good 🎉🎉🎉🎉 bad bad bad bad bad bad", "POSITIVE", 0.562, 9, 6, 8),
    ("I love this tool! It's amazing! 🎉 #tooling", "POSITIVE", 0.8, 4, 0, 2),
]


@pytest.fixture(scope="module")
def lexicon(lexicon_rows):
    return Lexicon.from_rows(lexicon_rows)


def test_lexicon_groups(lexicon):
    assert len(lexicon.positive_words) == 33
    assert len(lexicon.negative_words) == 34
    assert len(lexicon.negators) == 12
    assert len(lexicon.positive_emoji) == 12
    assert len(lexicon.negative_emoji) == 11


def test_worked_cases(spark, lexicon):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id INT, text STRING")
    got = {r.id: r for r in ops.score_posts(df, lexicon).collect()}
    for i, (text, label, conf, pos, neg, emoji) in enumerate(CASES):
        r = got[i]
        assert (r.sentiment, r.confidence, r.positive_score, r.negative_score,
                r.emoji_score) == (label, conf, pos, neg, emoji), text


def test_rounding_is_half_even_on_exact_quotient(spark):
    # Every pair of small scores: compare with Python's round of the same quotient.
    pairs = [(p, n) for p in range(0, 120) for n in range(0, 120)]
    df = spark.createDataFrame(pairs, "p BIGINT, n BIGINT")
    got = df.select("p", "n", scoring.confidence(F.col("p"), F.col("n")).alias("c")).collect()
    for r in got:
        expected = 0.5 if r.p == r.n else round(max(r.p, r.n) / (r.p + r.n + 1), 3)
        assert r.c == expected, (r.p, r.n)


def _compare_with_brute(spark, lexicon_rows, folder):
    lex = brute.lexicon_dict(lexicon_rows)
    lexicon = Lexicon.from_rows(lexicon_rows)
    tweets = spark.read.parquet(os.path.join(folder, "tweets.parquet")).select("msg_id", "text")
    accepted = tweets.filter(F.col("text").isNotNull() & F.length("text").between(1, 500))
    scored = ops.score_posts(accepted, lexicon)
    tokens = ops.tokenize(accepted, lexicon).select("msg_id", "tokens")
    rows = scored.join(tokens, "msg_id").toPandas()
    assert len(rows) > 0
    for r in rows.itertuples():
        want = brute.score(r.text, lex)
        assert r.cleaned == want["cleaned"], r.text
        assert list(r.tokens) == want["tokens"], r.text
        got = (r.positive_score, r.negative_score, r.emoji_score, r.sentiment, r.confidence)
        assert got == (want["positive_score"], want["negative_score"], want["emoji_score"],
                       want["sentiment"], want["confidence"]), r.text
    return rows


def test_matches_brute_force_on_feed(spark, lexicon_rows):
    rows = _compare_with_brute(spark, lexicon_rows, tables("sf0.01"))
    assert set(rows.sentiment) == {"POSITIVE", "NEGATIVE", "NEUTRAL"}


def test_matches_brute_force_on_odd_rows(spark, lexicon_rows):
    _compare_with_brute(spark, lexicon_rows, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_confidence_laws(spark, lexicon):
    tweets = spark.read.parquet(os.path.join(tables("sf0.01"), "tweets.parquet"))
    scored = ops.score_posts(tweets.filter(F.length("text").between(1, 500)), lexicon)
    bad = scored.filter((F.col("confidence") < 0.5) | (F.col("confidence") > 1)
                        | ((F.col("sentiment") == "NEUTRAL") & (F.col("confidence") != 0.5)))
    assert bad.count() == 0


def test_scoring_plan_is_narrow_and_jvm_only(spark, lexicon):
    df = spark.read.parquet(os.path.join(tables("sf0.001"), "tweets.parquet"))
    plan = ops.score_posts(df, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_on_label_does_not_copy_the_scorer(spark, lexicon):
    df = spark.read.parquet(os.path.join(tables("sf0.001"), "tweets.parquet"))
    scored = ops.score_posts(df, lexicon)
    filtered = scored.filter(F.col("sentiment") == "POSITIVE").filter(F.col("confidence") > 0.7)
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    # One URL deletion and one token filter: the scorer appears once.
    assert plan.count("regexp_replace") == 2


def test_tokens_and_tags(spark, lexicon):
    df = spark.createDataFrame([(1, "#A #a x#b ##c #d-e #día"), (2, "http://x.co/#frag #https"),
                                (3, "@Bob me@mail.com"), (4, "C# @ 🎉😡")], "msg_id INT, text STRING")
    scored = ops.score_posts(df, lexicon)
    tags = ops.explode_tags(scored, "hashtag").orderBy("msg_id", "pos").collect()
    assert [(t.msg_id, t.hashtag) for t in tags] == [
        (1, "a"), (1, "a"), (1, "b"), (1, "c"), (1, "d"), (1, "día")]
    mentions = ops.explode_tags(scored, "mention").orderBy("msg_id", "pos").collect()
    assert [(t.msg_id, t.mention) for t in mentions] == [(3, "bob"), (3, "mail")]
    features = {r.msg_id: r for r in ops.post_features(scored, lexicon).collect()}
    f = features[4]
    assert (f.word_count, f.has_hashtag, f.has_mention, f.has_emoji) == (3, True, True, True)
    assert features[3].has_emoji is False


def test_repartitioning_changes_nothing(spark, lexicon):
    df = spark.read.parquet(os.path.join(tables("sf0.001"), "tweets.parquet")).select(
        "msg_id", "text").filter(F.length("text").between(1, 500))
    a = ops.score_posts(df, lexicon).select("msg_id", "sentiment", "confidence")
    b = ops.score_posts(df.repartition(7), lexicon).select("msg_id", "sentiment", "confidence")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_terms_without_polarity_are_listed_but_score_for_neither_side(spark):
    lexicon = Lexicon.from_rows([("good", "word", "POSITIVE"), ("odd", "word", None),
                                 ("👎", "emoji", None)])
    assert lexicon.unrated_words == ("odd",) and lexicon.emoji == ("👎",)
    posts = spark.createDataFrame([(1, "odd 👎 odd")], "msg_id BIGINT, text STRING")
    row = ops.score_posts(posts, lexicon).first()
    assert (row.positive_score, row.negative_score, row.sentiment) == (0, 0, "NEUTRAL")
    usage = agg.lexicon_term_usage(ops.tokenize(posts, lexicon), lexicon)
    assert {(r.term, r.polarity, r.plain) for r in usage.collect()} == {
        ("good", "POSITIVE", 0), ("odd", None, 2)}
