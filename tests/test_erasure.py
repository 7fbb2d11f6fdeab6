"""Erasing authors: counts, untouched rows, repeated runs and later loads."""

from __future__ import annotations

import json
import os

import pandas as pd
from conftest import tables
from test_feed_jobs import rows

from pyspark.sql import functions as F
from tonalis.operators import posts as ops
from tonalis.plans import archive, erasure, history

KEYS = {"archive": ("origin", "origin_id", "pos", "text"),
        "history": ("origin", "origin_id", "pos", "text"),
        "quarantine": ("origin", "origin_id", "reason")}


def stored(spark, folder):
    return {name: rows(spark.read.parquet(os.path.join(folder, name)), *keys)
            for name, keys in KEYS.items()}


def test_erased_posts_leave_all_tables_and_stay_out(spark, tmp_path):
    source, whole, out = tables("odd"), str(tmp_path / "whole"), str(tmp_path / "out")
    tweets = pd.read_parquet(os.path.join(source, "tweets.parquet"))
    rejected = tweets[tweets.text.isna() & tweets.user_name.notna()].user_name
    handles = [*tweets.user_name.value_counts().index[:2], *rejected[:1]]
    erasure.erase_authors(spark, source, ["nobody at all"], whole)
    before = stored(spark, whole)

    theirs = {("single", m) for m in tweets[tweets.user_name.isin(handles)].msg_id}
    elements = set()
    for upload in pd.read_parquet(os.path.join(source, "uploads.parquet")).itertuples():
        if upload.filename.endswith(".json"):
            try:
                found = json.loads(upload.content.decode())
            except ValueError:
                continue
            elements |= {("file", upload.upload_id, i) for i, e in enumerate(
                found if isinstance(found, list) else [])
                if isinstance(e, dict) and e.get("user") in handles}
    want = {name: [r for r in held if r[:2] not in theirs and r[:3] not in elements]
            for name, held in before.items()}
    counts = {name: (len(before[name]) - len(left), len(left)) for name, left in want.items()}
    assert counts["archive"][0] and counts["history"][0] and counts["quarantine"][0]

    got = erasure.erase_authors(spark, source, handles, out)
    assert {r.stored_table: (r.removed, r.kept) for r in got.collect()} == counts
    assert stored(spark, out) == want
    again = erasure.erase_posts(erasure.posts_by(spark, source, handles), out)
    assert {r.stored_table: (r.removed, r.kept) for r in again.collect()} == {
        name: (0, kept) for name, (_, kept) in counts.items()}

    archive.load_archive(spark, source, out)
    history.write_history(history.history_records(spark, source), f"{out}/history", "later run")
    after = stored(spark, out)
    assert after["archive"] == want["archive"] and after["quarantine"] == want["quarantine"]
    assert after["history"] == sorted(want["history"] * 2)


def test_an_author_whose_day_holds_nothing_else(spark, tmp_path):
    source, mini = tables("odd"), str(tmp_path / "tables")
    for name in ("tweets", "batches", "uploads", "lexicon"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "tweets":
            df = df.where("user_name is not null").withColumn("user_name", F.lit("only one"))
        elif name != "lexicon":
            df = df.limit(0)
        df.write.parquet(f"{mini}/{name}.parquet")
    got = erasure.erase_authors(spark, mini, ["only one"], str(tmp_path / "out")).collect()
    assert all(r.kept == 0 for r in got) and sum(r.removed for r in got) > 0


def test_posts_are_scored_once_for_archive_and_history(spark, tmp_path, monkeypatch):
    source, out, calls, score = tables("odd"), str(tmp_path), [], ops.score_posts
    monkeypatch.setattr(ops, "score_posts", lambda *a, **k: calls.append(1) or score(*a, **k))
    erasure.erase_authors(spark, source, ["nobody at all"], out)
    assert len(calls) == 1
    logged = spark.read.parquet(f"{out}/history").select(*history.HISTORY_COLUMNS)
    records = history.history_records(spark, source).select(*history.HISTORY_COLUMNS)
    assert logged.count() and logged.exceptAll(records).isEmpty() and records.exceptAll(logged).isEmpty()
