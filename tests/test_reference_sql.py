"""The Spark jobs against independent reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from conftest import tables

from tonalis.plans import batches, feed, reference_sql

JOBS = {
    "validate_tweets": feed.validate_tweets,
    "sentiment_counts": feed.sentiment_counts,
    "confidence_by_sentiment": feed.confidence_by_sentiment,
    "batch_statistics": feed.batch_statistics,
    "daily_statistics": feed.daily_statistics,
    "hourly_sentiment": feed.hourly_sentiment,
    "sentiment_by_author": feed.sentiment_by_author,
    "confidence_distribution": feed.confidence_distribution,
    "confidence_percent": feed.confidence_percent,
    "word_scores": feed.word_scores,
    "emoji_score": feed.emoji_score,
    "post_features": feed.post_features,
    "feature_summary": feed.feature_summary,
    "lexicon_term_usage": feed.lexicon_term_usage,
    "emoji_usage": feed.emoji_usage,
    "validate_batches": batches.validate_batches,
    "posts_from_batches": batches.posts_from_batches,
    "score_batch_items": batches.score_batch_items,
    "analyze_batches": batches.analyze_batches,
}


def normalise(value):
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def canonical(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in ("tweets", "batches", "uploads", "lexicon"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def test_every_reference_query_has_a_job():
    assert set(reference_sql.BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, duck, name):
    result = duck.sql(reference_sql.BY_QUERY[name])
    expected_columns = result.columns
    expected = canonical(result.fetchall())
    job = JOBS[name](spark, folder)
    assert job.columns == expected_columns
    got = canonical(tuple(r) for r in job.collect())
    assert len(got) == len(expected)
    assert got == expected
