"""Jobs on who mentions whom, against dense and plain-Python results over whole tables."""

from __future__ import annotations

import collections
import itertools
import statistics

import numpy as np
import pandas as pd
import pytest

from test_feed_jobs import case
from tonalis.operators import accounts as ops
from tonalis.plans import accounts


def mentions_of(acc):
    """(author, mentioned accounts, received_at) of accepted messages with an author."""
    return [(r.user_name.lower(), r.mentions, r.received_at)
            for r in acc.itertuples() if not pd.isna(r.user_name)]


def links_of(sent):
    links = {(author, account) for author, found, _ in sent for account in found}
    everyone = {a for link in links for a in link} | {author for author, *_ in sent}
    return {(a, b) for a, b in links if a != b}, sorted(everyone)


def dense_influence(links, everyone):
    """The exact solution of the system of linear equations."""
    n, place = len(everyone), {a: i for i, a in enumerate(everyone)}
    passed = np.zeros((n, n))
    for author, account in links:
        passed[place[account], place[author]] = 1
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.maximum(sent, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))


def check_influence(rows, links, everyone):
    found = {r.account: r for r in rows}
    assert len(found) == len(rows) and sorted(found) == everyone
    for account, exact in zip(everyone, dense_influence(links, everyone)):
        assert found[account].influence == pytest.approx(exact, rel=1e-3)
    assert {a: r.mentions for a, r in found.items() if r.mentions} == dict(
        collections.Counter(a for a, _ in links))
    assert {a: r.mentioned_by for a, r in found.items() if r.mentioned_by} == dict(
        collections.Counter(b for _, b in links))


def test_mention_influence(spark, case):
    folder, _, acc, _ = case
    links, everyone = links_of(mentions_of(acc))
    rows = accounts.mention_influence(spark, folder).collect()
    check_influence(rows, links, everyone)
    assert sum(r.influence for r in rows) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("links, everyone", [
    # a long chain into a pair of accounts that mention each other, and an account apart
    ([(f"a{i:02}", f"a{i + 1:02}") for i in range(30)] + [("a30", "a29")], ["z"]),
    ([], ["a", "b"]),
    ([("a", "b"), ("b", "a")], []),
    ([], []),
])
def test_influence_of_chains_loops_and_silent_accounts(spark, tmp_path, links, everyone):
    everyone = sorted({a for link in links for a in link} | set(everyone))
    rows = ops.rank_by_influence(
        spark.createDataFrame(links, "author STRING, account STRING"),
        spark.createDataFrame([(a,) for a in everyone], "account STRING"), str(tmp_path / "r"))
    if everyone:
        check_influence(rows.collect(), set(links), everyone)
    else:
        assert rows.count() == 0


def brute_circles(links):
    tied = collections.defaultdict(set)
    for a, b in links:
        tied[a].add(b)
        tied[b].add(a)
    found = []
    for account, others in tied.items():
        triangles = sum(b in tied[a] for a, b in itertools.combinations(others, 2))
        pairs = len(others) * (len(others) - 1) / 2
        found.append((account, len(others), triangles, triangles / pairs if pairs else None))
    return sorted(found)


def test_mention_circles(spark, case):
    folder, _, acc, _ = case
    links, _ = links_of(mentions_of(acc))
    assert sorted(map(tuple, accounts.mention_circles(spark, folder).collect())) == brute_circles(links)


def test_circles_around_a_hub(spark, tmp_path):
    # Everyone mentions the hub, and some mention the next account or the one after it.
    links = [(f"u{i}", "hub") for i in range(60)] + [(f"u{i}", f"u{i + 1}") for i in range(40)] + [
        (f"u{i + 2}", f"u{i}") for i in range(20)] + [("hub", "u3")]
    df = spark.createDataFrame(links, "author STRING, account STRING")
    found = ops.count_circles(df, str(tmp_path / "c"))
    assert sorted(map(tuple, found.collect())) == brute_circles(links)
    directed = spark.read.parquet(str(tmp_path / "c" / "directed"))
    assert directed.groupBy("low").count().agg({"count": "max"}).first()[0] <= (2 * len(links)) ** 0.5
    assert ops.count_circles(df.limit(0), str(tmp_path / "e")).count() == 0


def test_mention_responses(spark, case):
    folder, _, acc, _ = case
    sent = collections.defaultdict(list)
    for author, found, at in mentions_of(acc):
        for account in set(found) - {author}:
            sent[author, account].append(at)
    want = collections.defaultdict(list)
    for (author, account), times in sent.items():
        for at in times:
            later = [t for t in sent.get((account, author), []) if t > at]
            want[account].append((min(later) - at).total_seconds() if later else None)
    rows = accounts.mention_responses(spark, folder).collect()
    assert {r.account for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        waits = [w for w in want[r.account] if w is not None]
        assert (r.requests, r.answered) == (len(want[r.account]), len(waits))
        assert r.median_seconds == (pytest.approx(statistics.median(waits)) if waits else None)
