"""Token counts of whole texts, by looking up the lengths of words where the texts lie.

The vocabulary never joins a character with a blank after it, so a text's count is the sum over its
words, each taken with the blanks before it. Two tiers hold such lengths: a broadcast table of
frequent words, and a cache in each Python worker for the words that it had to encode itself. No
word leaves its task, and neither tier changes a count.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import read_table

TOKEN_LIMIT = 4096
#: Rows whose words fill the broadcast table; more rows make it no better, fewer no count wrong.
SURVEYED_ROWS = 5_000
FREQUENT_WORDS = 1 << 15
CACHED_WORDS = 1 << 18
#: Longer words are rare, and are encoded anew each time.
CACHED_WORD_CHARS = 64
CHUNK_CHARS = 1 << 20
BLANK_IN_PIECES = "▁"
IRREGULAR_BLANKS = re.compile(r"^ |  | $")
BLANKS_AND_WORD = re.compile(r" +[^ ]+| +$")
SINGLE_BLANK = re.compile(r"[^ ] [^ ]")


class FrequentLengths(dict):
    """Token counts of frequent words; other words are encoded and remembered for a while."""

    def __init__(self, vocabulary: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        self.cache: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        length = self.cache.get(word)
        if length is None:
            # The encoder puts a blank before a text, but not before an empty one.
            length = len(self.encoder.encode(word)) if word else 1
            if len(word) <= CACHED_WORD_CHARS:
                if len(self.cache) >= CACHED_WORDS:
                    self.cache.clear()
                self.cache[word] = length
        return length


def split_words(text: str) -> Iterator[list[str]]:
    """A text's words in lists, each word without the one blank that the encoder puts before it.

    Long texts are cut between two words, so the lists stay short.
    """
    text = text.replace(BLANK_IN_PIECES, " ")
    start = 0
    while start < len(text):
        cut = SINGLE_BLANK.search(text, start + CHUNK_CHARS)
        end = cut.start() + 1 if cut else len(text)
        chunk = text[start:end]
        if IRREGULAR_BLANKS.search(chunk):
            yield [word[1:] for word in BLANKS_AND_WORD.findall(" " + chunk)]
        else:
            yield chunk.split(" ")
        start = end + 1


def count_tokens(text: str | None, lengths: FrequentLengths) -> int:
    return sum(sum(map(lengths.__getitem__, words)) for words in split_words(text or ""))


def frequent_lengths(docs: DataFrame, text: str, vocabulary: bytes,
                     rows: int = SURVEYED_ROWS, words: int = FREQUENT_WORDS) -> dict[str, int]:
    """The token counts of the words that come most often in the first rows of one partition."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        texts = (text for batch in batches for text in batch.column(0).to_pylist())
        for value in islice(texts, rows):
            for found in split_words(value or ""):
                seen.update(w for w in found if len(w) <= CACHED_WORD_CHARS)
            if len(seen) > CACHED_WORDS:
                seen = Counter(dict(seen.most_common(words)))
        if seen:
            lengths = FrequentLengths(vocabulary, {})
            top = [word for word, _ in seen.most_common(words)]
            yield pa.RecordBatch.from_pylist([{"words": top, "lengths": [lengths[w] for w in top]}])

    # Taking one row runs one partition, and more only while they hold no word.
    found = docs.select(text).mapInArrow(survey, "words array<string>, lengths array<long>").first()
    return dict(zip(found.words, found.lengths)) if found else {}


def token_counter(spark: SparkSession, vocabulary: bytes, frequent: dict[str, int]):
    """A function of a text column that gives its number of tokens; null and empty texts have none."""
    # A broadcast list stays in a Python worker over its tasks, and with it the words seen.
    shared = spark.sparkContext.broadcast([vocabulary, frequent])

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if len(shared.value) == 2:
            shared.value.append(FrequentLengths(*shared.value))
        lengths = shared.value[2]
        return pd.Series([count_tokens(text, lengths) for text in texts], dtype="int64")

    return count


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_vocabulary() -> str:
    """The vocabulary of word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_token_counts(docs: DataFrame, text: str, vocabulary: bytes, name: str) -> DataFrame:
    """The table with one more column ``name``: each whole text's number of tokens.

    Rows keep their order, columns and partitions, whatever they hold. A null text counts as empty.
    """
    frequent = frequent_lengths(docs, text, vocabulary)
    count = token_counter(docs.sparkSession, vocabulary, frequent)
    return docs.select("*", count(F.col(text)).alias(name))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, "text", read_vocabulary(default_vocabulary()), "n_tokens")
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
