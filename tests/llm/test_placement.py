"""Sharding, mixing and packing: laws checked on the given documents and on made-up rows."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import tables
from tonalis.llm import mixing, packing, sharding
from tonalis.llm.common import DOCUMENTS_SCHEMA, Workspace

# Made-up texts: null, empty, blank, repeated, with runs of blanks and a tokenizer's control string.
ROWS = [(1, None, None, None, 0), (2, "", "en", "a", 0), (3, "one two", "en", "a", 7),
        (4, "one two", "en", "a", 7), (5, " \t\n", "en", "b", 3), (6, "x  y z <|endoftext|>", "en", "b", 9),
        (7, "word " * 3000, "en", None, 15000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


def test_slots_have_no_gap_and_a_new_shard_takes_rows_only_into_itself(spark):
    found = sharding.document_shards(spark, tables("odd")).toPandas()
    slots = found.groupby("shard")["slot"]
    assert (slots.min() == 0).all() and (slots.max() + 1 == slots.nunique()).all()
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {24} and 0 < len(moved) < 0.1 * len(found)


def test_changed_weight_moves_rows_only_between_its_subtree_and_others(spark):
    leaf = lambda i, w: sharding.Node(f"s{i}", shard=i, own_weight=w)
    tree = lambda w: sharding.Node("root", (sharding.Node("r0", (leaf(0, 1.0), leaf(1, 1.0))),
                                            sharding.Node("r1", (leaf(2, 1.0), leaf(3, w)))))
    rows = spark.range(4000).select(sharding.shard_of(F.col("id"), tree(1.0)).alias("a"),
                                    sharding.shard_of(F.col("id"), tree(3.0)).alias("b")).toPandas()
    moved = rows[rows["a"] != rows["b"]]
    assert len(moved) and moved["b"].isin([2, 3]).all()


def test_sharding_accepts_no_rows(no_docs):
    assert sharding.assign_shards(no_docs, "doc_id", sharding.balanced_tree()).count() == 0


def test_budget_fits_like_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = np.unique(rng.integers(1, 30, 4))
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        take = mixing._knapsack(lengths, counts, budget)
        sums = [int(np.dot(t, lengths)) for t in itertools.product(*[range(c + 1) for c in counts])]
        assert (take <= counts).all()
        assert abs((take * lengths).sum() - budget) == min(abs(s - budget) for s in sums)


@pytest.mark.parametrize("scale", [1, 10, 1000])
def test_budgets_are_met_with_documents_longer_than_the_gap(scale):
    one = mixing.fit_budget(np.array([20_000 * scale]), np.array([1]), 18_000 * scale)
    assert list(one) == [1]
    lengths = np.array([40, 100_000]) * scale
    take = mixing.fit_budget(lengths, np.array([500, 1]), 90_000 * scale)
    assert (take * lengths).sum() == 100_000 * scale


def test_large_gaps_are_closed_from_long_documents():
    lengths = np.unique(np.random.default_rng(4).integers(100_000, 900_000, 60))
    budget = int(lengths.sum()) * 2 // 5
    take = mixing.fit_budget(lengths, np.ones(len(lengths), dtype=int), budget)
    assert take.max() == 1 and abs((take * lengths).sum() - budget) < 100


def test_lengths_that_occur_once_keep_their_mix():
    lengths = np.arange(1, 20_001)
    take = mixing.fit_budget(lengths, np.ones(len(lengths), dtype=int), int(lengths.sum()) * 2 // 5)
    assert (take * lengths).sum() == lengths.sum() * 2 // 5
    shares = take.reshape(10, -1).mean(axis=1)
    assert take.max() == 1 and (abs(shares - 0.4) < 0.02).all()


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    found = mixing.document_mix(spark, tables("odd")).toPandas()
    assert (found["taken"] <= 3 * found["size"]).all()
    assert abs(found["taken"].sum() - found["size"].sum()) < 50
    mixed = {r.doc_id: r for r in mixing.mix_sources(odd_docs, Workspace(spark, "t")).collect()}
    assert mixed[1].size == mixed[5].size == 0 and mixed[7].size == 3000
    assert mixing.mix_sources(no_docs, Workspace(spark, "t")).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source STRING, size LONG")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 300.0, "c": 670.0}


def test_pieces_hold_each_token_once(spark, odd_docs, no_docs):
    twice = odd_docs.unionByName(odd_docs.where("doc_id = 3"))
    pieces = packing.pack_documents(twice, packing.default_vocabulary(),
                                    Workspace(spark, "t")).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, *_ in ROWS:
        if doc_id != 3:
            rows = pieces[pieces["doc_id"] == doc_id].sort_values("start")
            ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
            assert zlib.crc32(b"".join(rows["ids"])) == zlib.crc32(ids.tobytes())
    assert pieces.loc[pieces["doc_id"] == 3, "length"].sum() == 6
    ordered = pieces.sort_values(["sequence_id", "offset"])
    sums = ordered.groupby("sequence_id")["length"]
    assert (sums.cumsum() - ordered["length"] == ordered["offset"]).all()
    assert (sums.sum().iloc[:-1] == 1024).all()
    assert packing.pack_documents(no_docs, packing.default_vocabulary(),
                                  Workspace(spark, "t")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ids_of_whole_tables_equal_the_tokenizer(spark, folder):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(tables(folder) + "/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in packing.tokenize(docs, packing.default_vocabulary()).collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == [*ids, 0]


def test_the_end_of_text_string_is_one_token(spark):
    # Made-up texts with a tokenizer's control string beside words, blanks and line ends.
    texts = ["<|endoftext|>", "a<|endoftext|> b", "a <|endoftext|>b <|endoftext|>", "<|endoftext|",
             "a  <|endoftext|>  b\n<|endoftext|>"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = packing.WordIds(packing.load_vocabulary(packing.default_vocabulary()))
    for text in texts:
        assert packing.encode_text(text, words).tolist() == plain.encode(
            text, add_special_tokens=False).ids


def test_neighbours_on_the_curve_are_neighbours_on_the_grid():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
