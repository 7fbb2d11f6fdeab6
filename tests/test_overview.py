"""Uploads beside the feed, against sorted lists in Python."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import os

import pandas as pd
import pytest

import brute
from test_feed_jobs import case
from tonalis.operators.timeline import totals_at
from tonalis.plans import overview
from tonalis.plans import uploads as upload_jobs

MOOD = {"POSITIVE": 1, "NEUTRAL": 0, "NEGATIVE": -1}


@pytest.mark.parametrize("hours", [24, 1])
def test_upload_versus_feed(spark, case, hours):
    folder, _, acc, lexicon = case
    times = list(acc.received_at)
    moods = list(itertools.accumulate((MOOD[s] for s in acc.sentiment), initial=0))
    uploads = pd.read_parquet(os.path.join(folder, "uploads.parquet"))
    texts = {}
    for read in (upload_jobs.read_text_uploads, upload_jobs.read_json_uploads):
        for r in read(spark, folder).collect():
            texts.setdefault(r.upload_id, []).append(r.text)
    for r in upload_jobs.upload_rejects(spark, folder).collect():
        texts.pop(r.upload_id, None)
    span = dt.timedelta(hours=hours)
    found = {r.upload_id: r for r in overview.upload_versus_feed(spark, folder, span).collect()}
    assert set(found) == set(texts)
    for u in uploads.itertuples():
        if u.upload_id not in texts:
            continue
        r, own = found[u.upload_id], texts[u.upload_id]
        first, last = (bisect.bisect_right(times, t) for t in (u.uploaded_at - span, u.uploaded_at))
        assert (r.posts, r.feed_posts) == (len(own), last - first)
        assert r.mood == pytest.approx(
            sum(MOOD[brute.score(t, lexicon)["sentiment"]] for t in own) / len(own))
        assert r.feed_mood == (None if first == last else pytest.approx(
            (moods[last] - moods[first]) / (last - first)))


def test_totals_at_ties_gaps_and_minute_ends(spark):
    at = lambda s: dt.datetime(2026, 1, 1) + dt.timedelta(seconds=s)
    events = spark.createDataFrame([(at(s), 1) for s in (0, 59.999999, 60, 60, 600)], "t TIMESTAMP, n INT")
    asked = spark.createDataFrame([(at(s),) for s in (-1, 0, 59.999999, 60, 60, 300, 9999)], "t TIMESTAMP")
    found = totals_at(events, asked, "t", "n").collect()
    assert sorted((r.t, r.n) for r in found) == [
        (at(-1), 0), (at(0), 1), (at(59.999999), 2), (at(60), 4), (at(300), 4), (at(9999), 5)]
