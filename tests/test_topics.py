"""Jobs on hashtags over time, against plain-Python results over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from test_feed_jobs import case, rows
from tonalis.plans import topics


def brute_bursts(used, totals, rise):
    """Runs (first, last, posts, strength) of the cheapest labelling, by a table of all hours."""
    p = sum(used) / sum(totals)
    q = 2 * p / (1 + p)

    def cost(r, d, rate):
        return -(r * math.log(rate) if r else 0) - ((d - r) * math.log(1 - rate) if d > r else 0)

    gain = [cost(r, d, p) - cost(r, d, q) for r, d in zip(used, totals)]
    # (cost saved, fewer bursting hours) of the best labelling that ends calm or bursting
    calm, burst = (0.0, 0, ()), (-math.inf, 0, ())
    for i, g in enumerate(gain):
        best = max(calm, burst, key=lambda s: (round(s[0], 7), s[1]))
        new = (best[0] - rise + g, best[1] - 1, best[2] + ((i, i),))
        if burst[2]:
            run = burst[2][-1]
            new = max((burst[0] + g, burst[1] - 1, burst[2][:-1] + ((run[0], i),)), new,
                      key=lambda s: (round(s[0], 7), s[1]))
        calm, burst = best, new
    best = max(calm, burst, key=lambda s: (round(s[0], 7), s[1]))
    return [(a, b, sum(used[a:b + 1]), sum(gain[a:b + 1])) for a, b in best[2]]


def test_brute_labelling_equals_all_labellings():
    rng = random.Random(2)
    for _ in range(40):
        totals = [rng.randint(1, 9) for _ in range(9)]
        used = [rng.choice([0, 0, rng.randint(0, d)]) for d in totals]
        if not 0 < sum(used) < sum(totals):
            continue
        p = sum(used) / sum(totals)
        q = 2 * p / (1 + p)
        costs = []
        for labels in itertools.product((0, 1), repeat=9):
            total = sum(-r * math.log((p, q)[s]) - (d - r) * math.log(1 - (p, q)[s])
                        for r, d, s in zip(used, totals, labels))
            starts = sum(s and not before for before, s in zip((0, *labels), labels))
            costs.append((total + 0.4 * starts, sum(labels)))
        calm = sum(-r * math.log(p) - (d - r) * math.log(1 - p) for r, d in zip(used, totals))
        found = brute_bursts(used, totals, 0.4)
        saved = sum(run[3] - 0.4 for run in found)
        assert calm - saved == pytest.approx(min(costs)[0])


def check_bursts(found, tags_by_hour, totals, start, rise):
    found = collections.defaultdict(list, found)
    for tag, used in tags_by_hour.items():
        if sum(used) == sum(totals):
            assert not found[tag]
            continue
        want = brute_bursts(used, totals, rise)
        got = sorted(found[tag])
        assert [(start + dt.timedelta(hours=a), b - a + 1, posts) for a, b, posts, _ in want] == [
            g[:3] for g in got], tag
        assert [g[3] for g in got] == pytest.approx([w[3] for w in want])


@pytest.mark.parametrize("rise", [1.0, 0.2])
def test_hashtag_bursts(spark, case, rise):
    folder, _, acc, _ = case
    hours = acc.received_at.dt.tz_localize(None).dt.floor("h")
    start = hours.min()
    place = ((hours - start).dt.total_seconds() // 3600).astype(int)
    length = place.max() + 1
    totals = place.value_counts().reindex(range(length), fill_value=0).tolist()
    used = collections.defaultdict(lambda: [0] * length)
    for at, tags in zip(place, acc.hashtags):
        for tag in set(tags):
            used[tag][at] += 1
    found = collections.defaultdict(list)
    for r in topics.hashtag_bursts(spark, folder, rise).collect():
        assert r.strength > rise
        found[r.hashtag].append((r.burst_start, r.hours, r.posts, r.strength))
    assert any(r[1] > 1 for runs in found.values() for r in runs)
    check_bursts(found, used, totals, start.to_pydatetime(), rise)


def test_hashtag_reach(spark, case, tmp_path):
    folder, _, acc, _ = case
    users = collections.defaultdict(set)
    for r in acc.itertuples():
        for tag in r.hashtags:
            users[r.received_at.date(), tag] |= set() if pd.isna(r.user_name) else {r.user_name}

    def reach(tag, first, last):
        return len(set().union(*[who for (day, t), who in users.items()
                                 if t == tag and first <= day <= last]))

    found = topics.hashtag_reach(spark, folder, output_dir=str(tmp_path / "r")).collect()
    assert {(r.day, r.hashtag) for r in found} == set(users) and len(found) == len(users)
    for r in found:
        exact = reach(r.hashtag, r.day - dt.timedelta(days=6), r.day)
        assert r.authors_estimate == pytest.approx(exact, rel=0.05)
    sketches = topics.read_reach_sketches(spark, str(tmp_path / "r" / "sketches"))
    first, last = dt.date(2026, 3, 4), dt.date(2026, 3, 21)
    for r in topics.reach_between(sketches, first, last).collect():
        assert r.authors_estimate == pytest.approx(reach(r.hashtag, first, last), rel=0.05)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_hashtag_variants(spark, case):
    folder, _, acc, _ = case
    counts = collections.Counter(t for tags in acc.hashtags for t in tags)
    want = []
    for a, b in itertools.combinations(sorted(counts, key=lambda t: (-counts[t], t)), 2):
        if one_edit(a, b):
            want.append((a, b, counts[a], counts[b]))
    found = topics.hashtag_variants(spark, folder)
    assert rows(found, "common", "rare", "common_count", "rare_count") == sorted(want)


def test_variants_of_made_up_words(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("ab𝒳é", k=rng.randint(1, 5))) for _ in range(300)}
                   | {"launch", "lunch", "launchs", "lanuch", "x" * 400, "x" * 401})
    found = topics.one_edit_apart(spark.createDataFrame([(w,) for w in words], "word STRING"), "word")
    want = {frozenset(p) for p in itertools.combinations(words, 2) if one_edit(*p)}
    pairs = [frozenset(r) for r in found.collect()]
    assert set(pairs) == want and len(pairs) == len(want)


def test_hashtag_paths(spark, case):
    folder, _, acc, _ = case
    lists = collections.defaultdict(dict)
    for r in acc.itertuples():
        if not pd.isna(r.user_name):
            for tag in r.hashtags:
                lists[r.user_name].setdefault(tag, len(lists[r.user_name]))
    places = [mine for mine in lists.values() if mine]
    # Paths grow by one hashtag at a time; a path that too few follow can't grow into one they do.
    want, last = {}, [()]
    tags = {t for mine in places for t in mine}
    while last:
        grown = {}
        for path, tag in itertools.product(last, tags):
            longer = (*path, tag)
            n = sum(all(t in mine for t in longer) and all(
                mine[a] < mine[b] for a, b in zip(longer, longer[1:])) for mine in places)
            if tag not in path and 100 * n >= 5 * len(places):
                grown[longer] = n
        want |= {" ".join(p): (len(p), n) for p, n in grown.items() if len(p) > 1}
        last = list(grown)
    found = {r.path: (r.length, r.authors) for r in topics.hashtag_paths(spark, folder).collect()}
    assert want and found == want
