"""Upload readers: made-up files with every odd case, and a plain-Python reader over the tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from conftest import DATA_DIR, lexicon_of, tables

import brute
from tonalis.plans import uploads as upload_jobs


def python_read(filename: str, content: bytes):
    """(reason or None, posts) by the reading rules, one file at a time."""
    if filename.endswith(".txt"):
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            return "invalid_utf8", None
        posts = [p for p in (brute.strip(x) for x in brute.strip(text).split("\n")) if p]
    elif filename.endswith(".json"):
        try:
            value = json.loads(content.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            return "invalid_json", None
        if not isinstance(value, list):
            return "not_array", None
        posts = []
        for e in value:
            if isinstance(e, str):
                posts.append(e)
            elif isinstance(e, dict):
                t = e.get("text", "")
                posts.append(t if isinstance(t, str) else None)
            else:
                posts.append(None)
        if any(p is None for p in posts):
            return "invalid_element", posts
    else:
        return "unsupported_format", None
    return ("no_posts" if not posts else None), posts


# Made-up uploads: (filename, content, expected reason, expected posts).
MADE_UP = [
    ("a.txt", b"a\rb\r\n\n c \n", None, ["a\rb", "c"]),
    ("bom.txt", b"\xef\xbb\xbfhello\nworld", None, ["﻿hello", "world"]),
    ("crlf.txt", b"one\r\ntwo\r\n\r\n   \r\nthree", None, ["one", "two", "three"]),
    ("nbsp.txt", " x \n\ty".encode(), None, ["x", "y"]),
    ("blank.txt", b" \n\t\n", "no_posts", []),
    ("empty.txt", b"", "no_posts", []),
    ("bad.txt", b"ok\n\xff\xfe", "invalid_utf8", None),
    ("UPPER.TXT", b"a", "unsupported_format", None),
    ("notes.csv", b"a,b", "unsupported_format", None),
    ("noext", b"a", "unsupported_format", None),
    ("mix.json", b'["a", {"text": "b"}, {"x": 1}, ""]', None, ["a", "b", "", ""]),
    ("dup.json", b'[{"text": "first", "text": "last"}]', None, ["last"]),
    ("esc.json", b'["caf\\u00e9 \\ud83c\\udf89"]', None, ["café \U0001F389"]),
    ("raw.json", '["café 🎉"]'.encode(), None, ["café 🎉"]),
    ("obj.json", b'{"text": "a"}', "not_array", None),
    ("trunc.json", b'["a", ', "invalid_json", None),
    ("none.json", b"[]", "no_posts", []),
    ("num.json", b'["a", 3]', "invalid_element", None),
    ("null.json", b'["a", null]', "invalid_element", None),
    ("nulltext.json", b'[{"text": null}]', "invalid_element", None),
    ("numtext.json", b'[{"text": 5}]', "invalid_element", None),
    ("nested.json", b'[["a"]]', "invalid_element", None),
    ("spaces.json", b'  [" padded "]  ', None, [" padded "]),
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, "file", name, bytearray(content)) for i, (name, content, _, _)
            in enumerate(MADE_UP)]
    return spark.createDataFrame(
        rows, "upload_id BIGINT, route STRING, filename STRING, content BINARY").withColumn(
        "uploaded_at", F.current_timestamp())


def test_python_reader_agrees_with_the_made_up_expectations():
    for name, content, reason, posts in MADE_UP:
        got_reason, got_posts = python_read(name, content)
        assert got_reason == reason, name
        if reason is None:
            assert got_posts == posts, name


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def upload_table(request):
    folder = os.path.join(DATA_DIR, request.param) if request.param == "odd" else tables(
        request.param)
    pdf = pd.read_parquet(os.path.join(folder, "uploads.parquet"))
    expected = {int(r.upload_id): python_read(r.filename, bytes(r.content))
                for r in pdf.itertuples()}
    return folder, pdf, expected


def test_readers_match_python_on_tables(spark, upload_table):
    folder, pdf, expected = upload_table
    text_rows = sorted((r.upload_id, r.line_no, r.text)
                       for r in upload_jobs.read_text_uploads(spark, folder).collect())
    want_text = sorted((u, i, p) for u, (reason, posts) in expected.items()
                       for i, p in enumerate(posts or []) if reason != "invalid_utf8"
                       and pdf.set_index("upload_id").loc[u, "filename"].endswith(".txt"))
    assert text_rows == want_text
    json_rows = sorted((r.upload_id, r.pos, r.text)
                       for r in upload_jobs.read_json_uploads(spark, folder).collect())
    want_json = sorted((u, i, p) for u, (reason, posts) in expected.items()
                       for i, p in enumerate(posts or [])
                       if pdf.set_index("upload_id").loc[u, "filename"].endswith(".json"))
    assert [r[:2] for r in json_rows] == [r[:2] for r in want_json]
    assert json_rows == want_json


def test_rejects_and_ingest_partition_uploads(spark, upload_table, tmp_path):
    folder, pdf, expected = upload_table
    rejects = {r.upload_id: r.reason for r in upload_jobs.upload_rejects(spark, folder).collect()}
    assert rejects == {u: reason for u, (reason, _) in expected.items() if reason}
    posts = upload_jobs.ingest_uploads(spark, folder, str(tmp_path / "ingest")).collect()
    want = sorted((u, i, p) for u, (reason, ps) in expected.items() if reason is None
                  for i, p in enumerate(ps[:1000]))
    assert sorted((r.upload_id, r.seq, r.text) for r in posts) == want
    assert {r.upload_id for r in posts}.isdisjoint(rejects)
    assert {r.upload_id for r in posts} | set(rejects) == set(expected)


def test_score_upload_posts(spark, upload_table):
    folder, pdf, expected = upload_table
    lexicon = brute.lexicon_dict(lexicon_of(folder))
    fields = ("cleaned", "positive_score", "negative_score", "emoji_score", "sentiment", "confidence")
    routes = dict(zip(pdf.upload_id, pdf.route))
    want = []
    for upload, (reason, posts) in expected.items():
        for seq, text in enumerate(() if reason else posts[:1000]):
            scores = brute.score(text, lexicon)
            want.append((upload, seq, routes[upload], text, *[scores[f] for f in fields]))
    found = upload_jobs.score_upload_posts(spark, folder).select(
        "upload_id", "seq", "route", "text", *fields).collect()
    assert sorted(map(tuple, found)) == sorted(want)
