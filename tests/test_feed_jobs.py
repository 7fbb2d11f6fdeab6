"""Feed jobs against a plain-Python computation over whole tables, odd rows included."""

from __future__ import annotations

import collections
import os
from fractions import Fraction

import pandas as pd
import pytest
from conftest import DATA_DIR, lexicon_of, tables

import brute
from tonalis.plans import feed

FOLDERS = [os.path.join(DATA_DIR, "odd"), tables("sf0.001")]


@pytest.fixture(scope="module", params=FOLDERS, ids=["odd", "sf0.001"])
def case(request):
    """(folder, accepted messages as a pandas frame with brute-force scores)."""
    folder = request.param
    lex = brute.lexicon_dict(lexicon_of(folder))
    raw = pd.read_parquet(os.path.join(folder, "tweets.parquet"))
    unique = raw.drop_duplicates("msg_id")
    acc = unique[unique.text.map(brute.accepted)].copy()
    scores = acc.text.map(lambda t: brute.score(t, lex))
    for field in ("cleaned", "tokens", "word_positive", "word_negative", "positive_emoji",
                  "negative_emoji", "positive_score", "negative_score", "emoji_score",
                  "sentiment", "confidence"):
        acc[field] = scores.map(lambda s, f=field: s[f])
    acc["hashtags"] = acc.cleaned.map(lambda c: brute.tags(c, "#"))
    acc["mentions"] = acc.cleaned.map(lambda c: brute.tags(c, "@"))
    acc = acc.sort_values(["received_at", "msg_id"]).reset_index(drop=True)
    return folder, raw, acc, lex


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_validate_tweets(spark, case, tmp_path):
    folder, raw, acc, _ = case
    got = feed.validate_tweets(spark, folder, str(tmp_path / "v"))
    unique = raw.drop_duplicates("msg_id")

    def reason(t):
        if t is None:
            return "missing_text"
        if len(t) == 0:
            return "empty_text"
        return "too_long" if len(t) > 500 else None

    want = sorted((int(m), reason(t) is None, reason(t)) for m, t in zip(unique.msg_id, unique.text))
    assert rows(got, "msg_id", "accepted", "reason") == want
    quarantine = spark.read.parquet(str(tmp_path / "v" / "quarantine"))
    assert quarantine.count() == sum(1 for w in want if not w[1])


def test_score_posts(spark, case):
    folder, _, acc, _ = case
    got = feed.score_posts(spark, folder)
    assert got.columns == ["msg_id", "text", "cleaned", "positive_score", "negative_score",
                           "emoji_score", "sentiment", "confidence"]
    want = sorted(zip(acc.msg_id, acc.sentiment, acc.confidence, acc.positive_score,
                      acc.negative_score, acc.emoji_score))
    assert rows(got, "msg_id", "sentiment", "confidence", "positive_score", "negative_score",
                "emoji_score") == want


def test_clean_texts_and_tokens(spark, case):
    folder, _, acc, _ = case
    assert rows(feed.clean_text(spark, folder), "msg_id", "cleaned") == sorted(
        zip(acc.msg_id, acc.cleaned))
    assert rows(feed.score_posts(spark, folder), "msg_id", "text", "cleaned") == sorted(
        zip(acc.msg_id, acc.text, acc.cleaned))
    assert rows(feed.tokenize(spark, folder), "msg_id", "tokens") == sorted(
        zip(acc.msg_id, acc.tokens))


def test_sentiment_counts_and_means(spark, case):
    folder, _, acc, _ = case
    counts = dict(rows(feed.sentiment_counts(spark, folder), "sentiment", "count"))
    assert counts == dict(collections.Counter(acc.sentiment))
    means = dict(rows(feed.confidence_by_sentiment(spark, folder), "sentiment",
                      "average_confidence"))
    for label, group in acc.groupby("sentiment"):
        assert means[label] == pytest.approx(group.confidence.mean(), abs=1e-12)


def expected_statistics(frame):
    n = len(frame)
    counts = collections.Counter(frame.sentiment)
    milli = sum(round(c * 1000) for c in frame.confidence)
    pct = {k: (round((counts.get(k, 0) / n) * 100, 2) if n else None)
           for k in ("POSITIVE", "NEGATIVE", "NEUTRAL")}
    return (n, dict(counts), float(round(Fraction(milli, n * 1000), 3)) if n else 0.0,
            pct["POSITIVE"], pct["NEGATIVE"], pct["NEUTRAL"])


def test_batch_statistics(spark, case):
    folder, _, acc, _ = case
    got = feed.batch_statistics(spark, folder).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.total, dict(r.sentiment_distribution), r.average_confidence, r.positive_percentage,
            r.negative_percentage, r.neutral_percentage) == expected_statistics(acc)


def test_daily_statistics(spark, case):
    folder, _, acc, _ = case
    got = {r.day: r for r in feed.daily_statistics(spark, folder).collect()}
    days = acc.received_at.dt.date
    assert set(got) == set(days)
    for day, group in acc.groupby(days):
        r = got[day]
        assert (r.total, dict(r.sentiment_distribution), r.average_confidence,
                r.positive_percentage, r.negative_percentage,
                r.neutral_percentage) == expected_statistics(group)


def test_sentiment_by_author(spark, case):
    folder, _, acc, _ = case
    got = {r.user_name: r for r in feed.sentiment_by_author(spark, folder).collect()}
    groups = acc.assign(user=acc.user_name.where(acc.user_name.notna(), None)).groupby(
        "user", dropna=False)
    assert len(got) == groups.ngroups
    for user, group in groups:
        user = None if pd.isna(user) else user
        r = got[user]
        c = collections.Counter(group.sentiment)
        assert (r.posts, r.positive, r.negative, r.neutral) == (
            len(group), c["POSITIVE"], c["NEGATIVE"], c["NEUTRAL"])
        assert r.average_confidence == pytest.approx(group.confidence.mean(), abs=1e-12)


def occurrences(acc, column):
    out = []
    for r in acc.itertuples():
        for pos, tag in enumerate(getattr(r, column)):
            out.append((r.received_at, r.msg_id, pos, tag, r.sentiment, r.confidence))
    return out


def test_tag_counts(spark, case):
    folder, _, acc, _ = case
    for column, job, key in (("hashtags", feed.hashtag_counts, "hashtag"),
                             ("mentions", feed.mention_counts, "mention")):
        want = collections.Counter(o[3] for o in occurrences(acc, column))
        assert dict(rows(job(spark, folder), key, "count")) == dict(want)


def test_explode_hashtags(spark, case):
    folder, _, acc, _ = case
    want = sorted((int(o[1]), o[2], o[3], o[4]) for o in occurrences(acc, "hashtags"))
    got = rows(feed.explode_hashtags(spark, folder), "msg_id", "pos", "hashtag", "sentiment")
    assert got == want


def test_explode_mentions(spark, case):
    folder, _, acc, _ = case
    want = sorted((r.msg_id, pos, mention, r.sentiment) for r in acc.itertuples()
                  for pos, mention in enumerate(r.mentions))
    assert want and rows(feed.explode_mentions(spark, folder), "msg_id", "pos", "mention",
                         "sentiment") == want


def test_hashtag_sentiment(spark, case):
    folder, _, acc, _ = case
    occ = occurrences(acc, "hashtags")
    got = {r.hashtag: r for r in feed.hashtag_sentiment(spark, folder).collect()}
    by_tag = collections.defaultdict(list)
    for o in occ:
        by_tag[o[3]].append(o)
    assert set(got) == set(by_tag)
    for tag, items in by_tag.items():
        r = got[tag]
        c = collections.Counter(o[4] for o in items)
        assert (r.occurrences, r.positive, r.negative, r.neutral, r.posts) == (
            len(items), c["POSITIVE"], c["NEGATIVE"], c["NEUTRAL"], len({o[1] for o in items}))
        assert r.average_confidence == pytest.approx(
            sum(o[5] for o in items) / len(items), abs=1e-12)


def test_top_hashtags_first_seen(spark, case):
    folder, _, acc, _ = case
    occ = sorted(occurrences(acc, "hashtags"), key=lambda o: (o[0], o[1], o[2]))
    counts = collections.Counter(o[3] for o in occ)
    first = {}
    for i, o in enumerate(occ):
        first.setdefault(o[3], i)
    ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))[:10]
    want = [(i + 1, t, counts[t]) for i, t in enumerate(ranked)]
    assert rows(feed.top_hashtags_first_seen(spark, folder), "rank", "hashtag", "count") == want
    top = feed.top_hashtags(spark, folder).collect()
    assert [r["count"] for r in top] == sorted(counts.values(), reverse=True)[:10]


def test_first_by_sentiment(spark, case):
    folder, _, acc, _ = case
    want = []
    for label in ("POSITIVE", "NEGATIVE"):
        picked = acc[acc.sentiment == label].head(5)
        want += [(label, i + 1, int(m)) for i, m in enumerate(picked.msg_id)]
    got = rows(feed.first_by_sentiment(spark, folder), "sentiment", "rank", "msg_id")
    assert got == sorted(want)


def test_sample_by_sentiment(spark, case):
    folder, _, acc, _ = case
    a = feed.sample_by_sentiment(spark, folder).collect()
    b = feed.sample_by_sentiment(spark, folder).collect()
    assert sorted(r.msg_id for r in a) == sorted(r.msg_id for r in b)
    by_id = dict(zip(acc.msg_id, acc.sentiment))
    for label in ("POSITIVE", "NEGATIVE"):
        ids = [r.msg_id for r in a if r.sentiment == label]
        assert len(ids) == len(set(ids)) == min(10, int((acc.sentiment == label).sum()))
        assert all(by_id[i] == label for i in ids)
    assert not any(r.sentiment == "NEUTRAL" for r in a)


def test_lexicon_term_usage(spark, case):
    folder, _, acc, lex = case
    plain, negated, posts = (collections.Counter() for _ in range(3))
    words = set(lex["pos_words"] + lex["neg_words"] + lex["unrated_words"])
    for toks in acc.tokens:
        for i, t in enumerate(toks):
            if t in words:
                if i > 0 and toks[i - 1] in set(lex["negators"]):
                    negated[t] += 1
                else:
                    plain[t] += 1
        for t in set(toks) & words:
            posts[t] += 1
    got = rows(feed.lexicon_term_usage(spark, folder), "term", "plain", "negated", "posts")
    assert got == sorted((t, plain[t], negated[t], posts[t]) for t in words)


def test_emoji_usage(spark, case):
    folder, _, acc, lex = case
    want = []
    for term in lex["pos_emoji"] + lex["neg_emoji"] + lex["unrated_emoji"]:
        counts = [t.count(term) for t in acc.text]
        want.append((term, sum(counts), sum(1 for c in counts if c)))
    assert rows(feed.emoji_usage(spark, folder), "term", "occurrences", "posts") == sorted(want)


def test_post_features_and_summary(spark, case):
    folder, _, acc, lex = case
    emoji = lex["pos_emoji"] + lex["neg_emoji"] + lex["unrated_emoji"]
    want = sorted((int(m), len(brute.split_ws(t)), "#" in t, "@" in t, any(e in t for e in emoji))
                  for m, t in zip(acc.msg_id, acc.text))
    got = rows(feed.post_features(spark, folder), "msg_id", "word_count", "has_hashtag",
               "has_mention", "has_emoji")
    assert got == want


def test_corpus_summary(spark, case):
    folder, _, acc, _ = case
    r = feed.corpus_summary(spark, folder).collect()[0]
    assert r.total == len(acc)
    assert dict(r.sentiment_distribution) == dict(collections.Counter(acc.sentiment))
    assert r.high_confidence == int((acc.confidence > 0.7).sum())
    assert len(r.positive_samples) == min(5, int((acc.sentiment == "POSITIVE").sum()))


def test_approx_distinct_authors_daily(spark, case):
    folder, _, acc, _ = case
    exact = acc.groupby(acc.received_at.dt.date).user_name.nunique()
    got = {r.day: r.authors_estimate for r in
           feed.approx_distinct_authors_daily(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_approx_distinct_hashtags_daily(spark, case):
    folder, _, acc, _ = case
    per_day = collections.defaultdict(set)
    for o in occurrences(acc, "hashtags"):
        per_day[o[0].date()].add(o[3])
    got = {r.day: r.hashtags_estimate for r in
           feed.approx_distinct_hashtags_daily(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, tags in per_day.items():
        assert abs(got[day] - len(tags)) <= 0.05 * len(tags), day


def test_approx_confidence_quantiles(spark, case):
    folder, _, acc, _ = case
    got = {r.sentiment: r for r in feed.approx_confidence_quantiles(spark, folder).collect()}
    assert set(got) == set(acc.sentiment)
    for label, group in acc.groupby("sentiment"):
        values = sorted(group.confidence)
        n = len(values)
        r = got[label]
        assert r.posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            at_least = sum(1 for x in values if x >= v)
            assert at_most >= q * n - 0.01 * n and at_least >= (1 - q) * n - 0.01 * n
        if label == "NEUTRAL":
            assert (r.p50, r.p90, r.p99) == (0.5, 0.5, 0.5)


def test_approx_heavy_hashtags(spark, case):
    folder, _, acc, _ = case
    counts = collections.Counter(o[3] for o in occurrences(acc, "hashtags"))
    total = sum(counts.values())
    got = dict(rows(feed.approx_heavy_hashtags(spark, folder), "hashtag", "count_estimate"))
    for tag, c in counts.items():
        if c >= 0.01 * total:
            assert tag in got
        if c < 0.009 * total:
            assert tag not in got
    for tag, estimate in got.items():
        assert abs(estimate - counts[tag]) <= 0.001 * total


def ranked_tags(occ, k=10):
    occ = sorted(occ, key=lambda o: (o[0], o[1], o[2]))
    counts = collections.Counter(o[3] for o in occ)
    first = {}
    for i, o in enumerate(occ):
        first.setdefault(o[3], i)
    top = sorted(counts, key=lambda t: (-counts[t], first[t]))[:k]
    return [(i + 1, t, counts[t]) for i, t in enumerate(top)]


def test_top_hashtags_by_sentiment_and_day(spark, case):
    folder, _, acc, _ = case
    occ = occurrences(acc, "hashtags")
    want = sorted((label, *r) for label in {o[4] for o in occ}
                  for r in ranked_tags([o for o in occ if o[4] == label]))
    got = rows(feed.top_hashtags_by_sentiment(spark, folder), "sentiment", "rank", "hashtag",
               "count")
    assert got == want
    days = {o[0].date() for o in occ}
    want = sorted((d, *r) for d in days for r in ranked_tags([o for o in occ
                                                              if o[0].date() == d]))
    assert rows(feed.daily_top_hashtags(spark, folder), "day", "rank", "hashtag", "count") == want
    daily = collections.Counter((o[0].date(), o[3]) for o in occ)
    assert rows(feed.daily_hashtag_counts(spark, folder), "day", "hashtag", "count") == sorted(
        (d, t, c) for (d, t), c in daily.items())


def test_mention_rankings(spark, case):
    folder, _, acc, _ = case
    counts = collections.Counter(o[3] for o in occurrences(acc, "mentions"))
    top = feed.top_mentions(spark, folder).collect()
    assert [r["count"] for r in top] == sorted(counts.values(), reverse=True)[:10]
    assert all(counts[r.mention] == r["count"] for r in top)
    got = {r.mention: r for r in feed.mention_sentiment(spark, folder).collect()}
    assert {m: r.occurrences for m, r in got.items()} == dict(counts)


def test_filters(spark, case):
    folder, _, acc, _ = case
    positives = feed.filter_sentiment(spark, folder, "POSITIVE")
    assert sorted(r.msg_id for r in positives.collect()) == sorted(
        acc.msg_id[acc.sentiment == "POSITIVE"])
    high = feed.high_confidence(spark, folder)
    assert sorted(r.msg_id for r in high.collect()) == sorted(acc.msg_id[acc.confidence > 0.7])


def python_client_time(raw):
    """A client time string read by the same rules: epoch millis or ISO 8601, else None."""
    import datetime as dt
    import re

    if raw is None:
        return None
    s = raw.strip(" ")
    if re.fullmatch(r"[0-9]{11,14}", s):
        return dt.datetime.fromtimestamp(int(s) / 1000, dt.timezone.utc)
    if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}", s):
        try:
            return dt.datetime.fromisoformat(s.removesuffix("Z")).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None
    return None


def test_late_client_posts(spark, case):
    folder, _, acc, _ = case
    got = {r.day: r for r in feed.late_client_posts(spark, folder).collect()}
    frame = acc.assign(client_at=acc.client_time.map(python_client_time))
    frame["lag"] = [(r.received_at - pd.Timestamp(r.client_at)).total_seconds() / 3600
                    if r.client_at is not None else None for r in frame.itertuples()]
    assert set(got) == set(frame.received_at.dt.date)
    for day, group in frame.groupby(frame.received_at.dt.date):
        r = got[day]
        late = sorted(x for x in group.lag if x is not None and x > 1.0)
        assert (r.messages, r.unreadable, r.late) == (
            len(group), int(group.client_at.isna().sum()), len(late)), day
        if late:
            assert r.max_late_hours == pytest.approx(late[-1], abs=1e-9)
            rank = sum(1 for x in late if x <= r.median_late_hours)
            assert abs(rank - 0.5 * len(late)) <= 0.01 * len(late) + 1
        else:
            assert r.median_late_hours is None and r.max_late_hours is None
