"""Readers for the feed, batch requests, uploads and lexicon."""
