"""Pattern-finding jobs and the scored archive against plain-Python results, odd rows included."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pandas as pd
import pytest

import brute
from conftest import lexicon_of
from conftest import tables as tables_of
from pyspark.sql import functions as F
from test_feed_jobs import case, occurrences, rows
from tonalis.functions import scoring
from tonalis.plans import archive, insights

SIGN = {"POSITIVE": 1, "NEUTRAL": 0, "NEGATIVE": -1}


def plain(value):
    return None if pd.isna(value) else value


def test_author_hashtag_affinity(spark, case):
    folder, _, acc, _ = case
    used = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in acc.itertuples():
        for pos, tag in enumerate(r.hashtags):
            used[plain(r.user_name)][tag].append(((r.received_at, r.msg_id, pos), SIGN[r.sentiment]))
    want = {}
    for user, tags in used.items():
        ranked = sorted(tags.items(), key=lambda kv: (-len(kv[1]), min(kv[1])[0]))[:10]
        for rank, (tag, hits) in enumerate(ranked, 1):
            posts = {seen[1]: sign for seen, sign in hits}
            want[user, rank] = (tag, len(hits), len(posts), sum(posts.values()) / len(posts))
    got = {(r.user_name, r.rank): (r.hashtag, r["count"], r.posts, r.mean_sentiment)
           for r in insights.author_hashtag_affinity(spark, folder).collect()}
    assert got == want


def test_hashtag_mood_shifts(spark, case):
    folder, _, acc, _ = case
    days = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, 0]))
    for r in acc.itertuples():
        for tag in set(r.hashtags):
            day = days[tag][r.received_at.date()]
            day[0] += 1
            day[1] += r.sentiment == "NEGATIVE"
    want = {}
    for tag, by_day in days.items():
        m = k = 0
        for day, (posts, negative) in sorted(by_day.items()):
            if m:
                share = (negative + k) / (posts + m)
                z = None if share in (0, 1) else (negative / posts - k / m) / math.sqrt(
                    share * (1 - share) * (1 / posts + 1 / m))
                want[day, tag] = (posts, negative, m, k, z)
            m, k = m + posts, k + negative
    got = {(r.day, r.hashtag): r for r in insights.hashtag_mood_shifts(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (*counts, z) in want.items():
        assert list(got[key])[2:6] == counts
        assert got[key].z == (None if z is None else pytest.approx(z, abs=1e-9))


def test_related_hashtags(spark, case):
    folder, _, acc, _ = case
    alone, together = collections.Counter(), collections.Counter()
    for tags in acc.hashtags:
        tags = sorted(set(tags))
        alone.update(tags)
        together.update((a, b) for i, a in enumerate(tags) for b in tags[i + 1:])
    want = sorted((a, b, n, n / (alone[a] + alone[b] - n)) for (a, b), n in together.items())
    got = rows(insights.related_hashtags(spark, folder), "hashtag_a", "hashtag_b", "posts", "jaccard")
    assert got == want


def test_retry_pairs(spark, case, tmp_path):
    folder, raw, _, _ = case
    posts = collections.defaultdict(list)
    for r in raw.drop_duplicates("msg_id").sort_values(["received_at", "msg_id"]).itertuples():
        ids = plain(r.tweet_id), plain(r.client_time)
        key = (*ids, plain(r.user_name), r.text) if any(i is not None for i in ids) else r.msg_id
        posts[key].append((r.msg_id, plain(r.user_name), r.received_at.date()))
    want = sorted((msg, group[0][0], day, attempt) for group in posts.values()
                  for attempt, (msg, _, day) in enumerate(group) if attempt)
    got = insights.retry_pairs(spark, folder, str(tmp_path / "r"))
    assert rows(got, "retry_msg_id", "original_msg_id", "day", "attempt") == want
    counts = spark.read.parquet(str(tmp_path / "r" / "retry_counts")).collect()
    assert {(r.user_name, r.day): r.posts for r in counts if r.posts} == collections.Counter(
        group[0][1:] for group in posts.values())
    assert sum(r.retries for r in counts) == len(want)


def test_lexicon_candidates(spark, case):
    folder, _, acc, _ = case
    known = {term for term, _, _ in lexicon_of(folder)}
    used = collections.defaultdict(collections.Counter)
    for tokens, label in zip(acc.tokens, acc.sentiment):
        for token in set(tokens) - known:
            if token.isalpha():
                used[token][label] += 1
    p, n = (int((acc.sentiment == label).sum()) for label in ("POSITIVE", "NEGATIVE"))
    got = {r.term: r for r in insights.lexicon_candidates(spark, folder).collect()}
    assert set(got) == set(used)
    for term, c in used.items():
        r = got[term]
        assert (r.posts, r.positive, r.negative) == (c.total(), c["POSITIVE"], c["NEGATIVE"])
        assert r.lean == pytest.approx(math.log(
            (c["POSITIVE"] + 1) * (n + 1) / ((c["NEGATIVE"] + 1) * (p + 1))), abs=1e-9)


def test_lexicon_change_impact(spark, case, tmp_path):
    folder, _, acc, _ = case
    listed = lexicon_of(folder)
    terms = {term for term, _, _ in listed}
    extra = {t.replace("'", "") for t, kind, _ in listed if kind == "negator" and "'" in t} - terms
    revised = brute.lexicon_dict(listed + [(t, "negator", None) for t in extra])
    want = []
    for r in acc.itertuples():
        new = brute.score(r.text, revised)
        if (new["positive_score"], new["negative_score"]) != (r.positive_score, r.negative_score):
            want.append((r.msg_id, r.positive_score, new["positive_score"], r.negative_score,
                         new["negative_score"], r.sentiment, new["sentiment"], r.confidence,
                         new["confidence"]))
    got = insights.lexicon_change_impact(spark, folder, output_dir=str(tmp_path / "c"))
    assert rows(got.drop("text"), *got.drop("text").columns) == sorted(want)
    changes = spark.read.parquet(str(tmp_path / "c" / "label_changes"))
    assert sum(r["count"] for r in changes.collect()) == len(want)


def test_archive_loads_day_by_day(spark, case, tmp_path):
    folder, _, acc, _ = case
    key = ("origin", "origin_id", "pos", "day", "sentiment", "confidence")
    whole = archive.scored_archive(spark, folder, str(tmp_path / "whole"))
    want = rows(whole, *key)
    assert len({w[:3] for w in want}) == len(want)
    assert [(w[1], w[4], w[5]) for w in want if w[0] == "single"] == sorted(
        zip(acc.msg_id, acc.sentiment, acc.confidence))
    days = sorted({w[3] for w in want})
    halves = str(tmp_path / "halves")
    for part in (days[1::2], days[::2], days[:1]):
        loaded = archive.scored_archive(spark, folder, halves, part)
    assert rows(loaded, *key) == want
    rejected = [spark.read.parquet(os.path.join(str(tmp_path / p), "quarantine"))
                for p in ("whole", "halves")]
    only = rows(rejected[0], "origin", "origin_id", "reason")
    assert only and all(isinstance(d, dt.date) for d in days)
    loaded_days = {d for (d,) in rows(rejected[0], "day")} & set(days)
    assert rows(rejected[1], "origin", "origin_id", "reason") == rows(
        rejected[0].where(F.col("day").isin(loaded_days)), "origin", "origin_id", "reason")


def test_archive_forgets_posts_that_were_withdrawn(spark, tmp_path):
    source, tables, out = tables_of("odd"), str(tmp_path / "tables"), str(tmp_path / "archive")
    days = [dt.date(2026, 3, d) for d in range(1, 32)]

    def write(gone):
        for name, at in (("tweets", "received_at"), ("batches", "submitted_at"),
                         ("uploads", "uploaded_at"), ("lexicon", None)):
            df = spark.read.parquet(f"{source}/{name}.parquet")
            if at:
                df = df.where(~F.to_date(at).isin(gone))
            df.write.mode("overwrite").parquet(f"{tables}/{name}.parquet")

    def stored():
        return [collections.Counter(r.day for r in spark.read.parquet(f"{out}/{t}").select("day")
                                    .collect()) for t in ("archive", "quarantine")]

    write(gone=[days[0]])
    archive.scored_archive(spark, tables, out)
    before = stored()
    write(gone=[days[0], days[4], days[5]])
    archive.scored_archive(spark, tables, out, [days[4]])
    after = stored()
    for old, new in zip(before, after):
        assert old[days[4]] and new == collections.Counter(
            {day: n for day, n in old.items() if day != days[4]})
    archive.scored_archive(spark, tables, out)
    assert not any(new[days[5]] for new in stored())


def test_a_change_of_words_splits_posts_into_tokens_once(spark, tmp_path, monkeypatch):
    def again(*_):
        raise AssertionError("posts are split again")

    # Made-up posts and terms.
    folder = str(tmp_path / "tables")
    spark.createDataFrame([(1, "I don't love it"), (2, "I love it")], "msg_id BIGINT, text STRING"
                          ).write.parquet(f"{folder}/tweets.parquet")
    spark.createDataFrame([("love", "word", "POSITIVE"), ("don't", "negator", None)],
                          "term STRING, kind STRING, polarity STRING").write.parquet(f"{folder}/lexicon.parquet")
    monkeypatch.setattr(scoring, "_scorer_columns", again)
    changed = insights.lexicon_change_impact(spark, folder, output_dir=str(tmp_path / "job"))
    assert rows(changed, "msg_id", "old_positive", "new_positive", "old_negative", "new_negative") == [
        (1, 1, 0, 0, 1)]
