"""Token counts against whole-text encoding."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from conftest import tables
from tonalis.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary(token_counts.default_vocabulary())


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


def test_words_add_up_to_the_whole_text(vocabulary, encoder, monkeypatch):
    rng = random.Random(3)
    parts = [" ", " ", "  ", "   ", "a", "the", "Wort", "é", "é", "\n", "\t", "　", "▁", "中",
             "🎉", "\x00", "<s>", "</s>", "<unk>", "<0x0A>", "1234", "...", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)]
    lengths = token_counts.FrequentLengths(vocabulary, {"the": 1})
    for chunk in (1 << 20, 5):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
        for text in texts:
            assert token_counts.count_tokens(text, lengths) == len(encoder.encode(text)), repr(text)


def test_a_full_cache_is_emptied(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 3)
    lengths = token_counts.FrequentLengths(vocabulary, {})
    assert token_counts.count_tokens("one two three four five one", lengths) == 6
    assert len(lengths.cache) <= 3


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_have_the_counts_of_the_encoder(spark, encoder, folder):
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(tables(folder) + "/documents.parquet").collect()}
    found = token_counts.document_token_counts(spark, tables(folder)).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        expected = len(encoder.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()), expected, expected > 4096)


def test_odd_rows_and_clashing_columns(spark, vocabulary, encoder):
    long_text = "word " * 300_000
    rows = spark.createDataFrame(
        [(None, None, 1), (1, "", 2), (1, "a b", 3), (1, "a b", 3), (2, long_text, 4),
         (3, "x" * 50_000, 5)], "doc_id LONG, text STRING, word LONG")
    found = token_counts.with_token_counts(rows, "text", vocabulary, "tokens").collect()
    assert [r.tokens for r in found] == [
        0, 0, 2, 2, len(encoder.encode(long_text)), len(encoder.encode("x" * 50_000))]
    assert [r.word for r in found] == [1, 2, 3, 3, 4, 5]
    assert token_counts.with_token_counts(rows.limit(0), "text", vocabulary, "tokens").count() == 0
