"""Plan shapes that keep the jobs fast on large inputs."""

from __future__ import annotations

import re

from conftest import tables

from tonalis.plans import feed, history


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_n_limits_each_task_before_the_shuffle(spark):
    plan = physical(feed.first_by_sentiment(spark, tables("sf0.001")))
    # A partial group limit sits below the exchange on the label, so a label that holds most
    # rows moves at most n rows per task.
    below = plan[plan.index("Exchange hashpartitioning(sentiment"):]
    assert "WindowGroupLimit" in below


def test_grouped_counts_aggregate_before_the_shuffle(spark):
    for job in (feed.sentiment_by_author, feed.hashtag_counts, feed.daily_statistics):
        plan = physical(job(spark, tables("sf0.001")))
        exchange = plan.index("Exchange hashpartitioning")
        assert "HashAggregate" in plan[:exchange] and "HashAggregate" in plan[exchange:]


def test_tag_jobs_do_not_score(spark):
    for job in (feed.hashtag_counts, feed.top_mentions, feed.daily_top_hashtags):
        assert "aggregate(" not in physical(job(spark, tables("sf0.001")))
    assert "aggregate(" in physical(feed.hashtag_sentiment(spark, tables("sf0.001")))


def test_results_without_texts_shuffle_none(spark):
    for job in (history.history_overview, feed.sentiment_counts, feed.hashtag_counts):
        plan = job(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan()
        keys = re.findall(r"Exchange hashpartitioning\((.*?)\), \w+", plan.toString())
        assert not any(re.search(r"\btext#", k) for k in keys)


def test_scans_read_only_the_columns_they_need(spark):
    plan = physical(feed.sentiment_counts(spark, tables("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("client_time" not in s and "tweet_id" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_copies_collapse_without_sorting_texts(spark):
    plan = physical(feed.score_posts(spark, tables("sf0.001")))
    assert "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
