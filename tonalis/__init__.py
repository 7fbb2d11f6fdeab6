"""Sentiment analytics for short social posts on Spark.

Posts arrive from a feed table, batch requests and uploaded files. They are scored against a
word and emoji lexicon with one-token negation, and summarised as distributions, rankings,
samples and written reports, in batch jobs or as Structured Streaming queries.
"""
