"""Packing documents into training sequences along a space-filling curve.

Token counts of a document are projected by fixed random signs to three dimensions, and the point
becomes a key on a Hilbert curve. Documents in key order form one stream of tokens that is cut
every 1024 tokens: neighbours in a sequence resemble each other, and only the last sequence has
padding. Key ties, such as copies of one text, are ordered by a hash, so they spread over tasks.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace, read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
END_OF_TEXT = "<|endoftext|>"
DIMENSIONS = 3
GRID_BITS = 10
CACHED_WORDS = 1 << 20
JOINED_SPACE = re.compile(r"  |[^\S \n]")
#: How the vocabulary splits a text before it merges bytes.
WORD_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class WordIds(dict):
    """The ids of the words seen so far, each with the blank before it, as 32-bit numbers."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()


def encode_text(text: str, words: WordIds) -> np.ndarray:
    """A text's ids. Words repeat a lot, so a text is put together from the ids of its words.

    The vocabulary never joins a character with a blank after it. Texts with runs of blanks or
    other white space than line feeds are encoded whole, since such runs are joined.
    """
    if JOINED_SPACE.search(text):
        return np.frombuffer(words.encode(text), dtype="<u4")
    first, *rest = text.split(" ")
    return np.frombuffer(words.encode(first) + b"".join([words[w] for w in rest]), dtype="<u4")


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from a file of ranks; the end-of-text string is one more token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def hilbert_keys(points: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Positions along the Hilbert curve of points on a grid with ``2 ** bits`` steps a side."""
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    high = 1 << (bits - 1)
    q = high
    while q > 1:
        for i in range(dimensions):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = high
    while q > 1:
        flip ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def tokenize(docs: DataFrame, vocabulary_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids (little-endian 32-bit, the end id last), count and curve key."""
    encoding = load_vocabulary(vocabulary_path)
    signs = np.random.default_rng(7).choice(
        [-1.0, 1.0], (encoding.n_vocab, DIMENSIONS)).astype(np.float32)
    # A broadcast list stays in a Python worker over its tasks, and with it the words seen.
    shared = docs.sparkSession.sparkContext.broadcast([encoding, signs])

    @F.pandas_udf("ids binary, n_tokens long, curve long")
    def encode(texts: pd.Series) -> pd.DataFrame:
        if len(shared.value) == 2:
            shared.value.append(WordIds(shared.value[0]))
        _, directions, words = shared.value
        ids = [np.append(encode_text(t or "", words), np.uint32(end_id)) for t in texts]
        spread = np.array([directions[i].mean(axis=0) for i in ids]).reshape(-1, DIMENSIONS)
        steps = 1 << GRID_BITS
        grid = np.clip((spread + 0.5) * steps, 0, steps - 1)
        return pd.DataFrame({"ids": [i.astype("<u4").tobytes() for i in ids],
                             "n_tokens": [len(i) for i in ids], "curve": hilbert_keys(grid)})

    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        encode("text").alias("t")).select("doc_id", "row", "t.*"))


def stream_positions(tokens: DataFrame, workspace: Workspace) -> DataFrame:
    """Where each document starts in the stream of all tokens in curve order.

    Rows are sorted over many tasks; each range is then shifted by the tokens of the ranges before
    it. The ranges are written first, so a repeated task can't draw them differently.
    """
    ranges = workspace.stage(
        tokens.select("row", "n_tokens", "curve", F.xxhash64("row").alias("tie"))
        .repartitionByRange("curve", "tie").withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranges.groupBy("range").agg(F.sum("n_tokens").alias("total"))
              .select("range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift")))
    before = (Window.partitionBy("range").orderBy("curve", "tie", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .join(F.broadcast(shifts), "range")
            .select("row", (F.col("inside") + F.col("shift")).alias("position")))


def pack_documents(docs: DataFrame, vocabulary_path: str, workspace: Workspace,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the token stream of all documents into sequences; one row per piece of a document.

    Returns doc_id, start (the document's tokens before the piece), length, ids (the piece's token
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset. Repeated rows are
    packed as often as they come. A null or empty text is a document of the end id alone.
    """
    tokens = workspace.stage(tokenize(docs, vocabulary_path), "tokens")
    placed = (tokens.select("row", "doc_id", "ids").join(stream_positions(tokens, workspace), "row")
              .drop("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids, position in zip(*(c.to_pylist() for c in batch.columns)):
                total, start = len(ids) // 4, 0
                while start < total:
                    sequence, offset = divmod(position + start, sequence_tokens)
                    length = min(sequence_tokens - offset, total - start)
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                 total, sequence, offset))
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 3 else pa.int64())
                     for i, c in enumerate(zip(*rows))], names=PIECES)

    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


PIECES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents; each piece carries the CRC-32 of its ids instead of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(docs, default_vocabulary(), Workspace(spark, "packing"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
