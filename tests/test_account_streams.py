"""Streams that store mergeable tables or join two sources, across a restart."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import lexicon_of
from test_accounts import check_influence, links_of
from test_streaming import growing
from tonalis.streaming import accounts, merged
from tonalis.streaming.merged import MergedTable


@pytest.fixture(scope="module")
def runs(spark, growing, tmp_path_factory):
    """(source folder, results over the first part, over all rows, over all rows again, folders)."""
    root, source, add_rest = growing
    out = {name: str(tmp_path_factory.mktemp(name)) for name in ("mentions", "sessions", "reposts")}

    def run():
        found = dict(mentions=accounts.mention_influence_stream(spark, root, out["mentions"]),
                     sessions=accounts.author_sessions(spark, root, out["sessions"]),
                     reposts=accounts.batch_reposts(spark, root, out["reposts"]))
        return {name: sorted(map(tuple, df.collect())) for name, df in found.items()}

    first = run()
    add_rest()
    return source, first, run(), run(), out


@pytest.fixture(scope="module")
def messages(runs):
    """Accepted messages in order of arrival, with their label and mentions."""
    source = runs[0]
    lexicon = brute.lexicon_dict(lexicon_of(source))
    raw = pd.read_parquet(os.path.join(source, "tweets.parquet")).drop_duplicates("msg_id")
    kept = raw[raw.text.map(brute.accepted)].sort_values(["received_at", "msg_id"])
    return [(r.msg_id, r.received_at.tz_localize(None).to_pydatetime(), None if pd.isna(r.user_name) else r.user_name,
             r.text, brute.score(r.text, lexicon)) for r in kept.itertuples()]


def test_a_rerun_without_new_rows_changes_nothing(runs):
    _, first, second, third, _ = runs
    assert second == third and len(first["mentions"]) < len(second["mentions"])


def test_mention_counts_and_ranking(spark, runs, messages):
    sent = [(user.lower(), brute.tags(scores["cleaned"], "@"), at)
            for _, at, user, _, scores in messages if user is not None]
    counts = collections.Counter((author, a) for author, found, _ in sent for a in found)
    assert runs[2]["mentions"] == sorted((*pair, n) for pair, n in counts.items())
    ranking = spark.read.parquet(os.path.join(runs[4]["mentions"], "influence"))
    check_influence(ranking.collect(), *links_of(sent))


def test_sessions(runs, messages):
    sessions = collections.defaultdict(list)
    for msg_id, at, user, _, scores in messages:
        if user is None:
            continue
        mine = sessions[user]
        if not mine or at - mine[-1][-1][0] >= dt.timedelta(minutes=30):
            mine.append([])
        mine[-1].append((at, scores["sentiment"]))
    want = [(user, s[0][0], s[-1][0], len(s), sum(label == "NEGATIVE" for _, label in s),
             s[0][1], s[-1][1]) for user, mine in sessions.items() for s in mine]
    assert runs[2]["sessions"] == sorted(want)
    assert max(w[3] for w in want) > 2


def test_reposts(runs, messages):
    batches = pd.read_parquet(os.path.join(runs[0], "batches.parquet"))
    arrived = collections.defaultdict(list)
    for msg_id, at, _, text, _ in messages:
        arrived[text].append((msg_id, at))
    want = []
    for b in batches.itertuples():
        items = b.tweets
        if b.route != "batch" or items is None or not 1 <= len(items) <= 1000 or any(
                i is None for i in items):
            continue
        sent = b.submitted_at.tz_localize(None).to_pydatetime()
        want += [(b.batch_id, pos, msg_id, sent, at) for pos, item in enumerate(items)
                 for msg_id, at in arrived.get(item, ()) if sent <= at <= sent + dt.timedelta(hours=1)]
    assert want and runs[2]["reposts"] == sorted(want)


def test_merged_table_keeps_its_rows_through_merges_and_replays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "MERGE_EVERY", 2)
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    folder = str(tmp_path / "t")
    added = collections.Counter()
    for epoch in range(9):
        if epoch % 4 == 0:  # a restart
            table = MergedTable(spark, folder, "k BIGINT, n BIGINT", total)
        rows = spark.range(epoch + 3).selectExpr("id % 4 AS k", "1L AS n")
        table.add(rows, epoch)
        if epoch in (3, 5):  # the micro-batch comes again after a failure
            table.add(rows, epoch)
        added.update(i % 4 for i in range(epoch + 3))
        assert {r.k: r.n for r in table.read().collect()} == dict(added)
    assert os.path.exists(os.path.join(folder, "merged"))
    assert not os.path.exists(os.path.join(folder, "added", "4"))


def test_state_of_the_join_can_be_bounded(spark, growing, runs, tmp_path):
    root = growing[0]
    found = accounts.batch_reposts(spark, root, str(tmp_path / "r"), horizon="900 hours")
    assert sorted(map(tuple, found.collect())) == runs[2]["reposts"]
