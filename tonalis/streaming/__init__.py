"""Structured Streaming forms of the feed, batch and upload jobs."""
