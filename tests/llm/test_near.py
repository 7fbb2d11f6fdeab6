"""Near-duplicates against brute force, on given tables and made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from conftest import tables
from tonalis.llm import near_text, near_vectors
from tonalis.llm.common import Workspace
from tonalis.llm.components import connected_components


def groups(nodes, linked):
    """Smallest reachable node of each node."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 90)] + [(95, 95), (52, 51)]
    df = spark.createDataFrame(links, "a LONG, b LONG")
    found = {r.node: r.component for r in connected_components(df, Workspace(spark, "t")).collect()}
    want = groups({n for pair in links for n in pair} - {95}, links[:-2])
    assert found == want
    assert connected_components(df.limit(0), Workspace(spark, "t")).count() == 0


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_texts_equal_brute_force(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id", "text").toPandas()
    sets = dict(zip(docs["doc_id"], map(shingle_set, docs["text"])))
    linked = [(a, b) for (a, s), (b, t) in itertools.combinations(sets.items(), 2)
              if s and t and 100 * len(s & t) >= 85 * len(s | t)]
    found = near_text.document_near_duplicates(spark, tables("odd")).toPandas()
    assert dict(zip(found["doc_id"], found["n_shingles"])) == {k: len(s) for k, s in sets.items()}
    assert dict(zip(found["doc_id"], found["component_id"])) == groups(sets, linked)


def test_crowded_lists_and_clusters_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_text, "LIST_BLOCK", 7)
    monkeypatch.setattr(near_text, "CLUSTER_BLOCK_SHINGLES", 900)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(200)]
    rows = [(9, None), (10, ""), (11, " \t")]
    for i in range(60):
        words = list(base)
        for place in rng.integers(0, 200, 2):
            words[place] = f"new{i}"
        rows.append((100 + i, " ".join(words)))
    docs = spark.createDataFrame(rows + [(12, "A b"), (13, "a  B")], "doc_id LONG, text STRING")
    found = {r.doc_id: r.component_id for r in
             near_text.near_duplicates(docs, Workspace(spark, "t")).collect()}
    sets = {k: shingle_set(t) for k, t in docs.collect()}
    linked = [(a, b) for (a, s), (b, t) in itertools.combinations(sets.items(), 2)
              if s and t and 100 * len(s & t) >= 85 * len(s | t)]
    assert found == groups(sets, linked)
    assert near_text.near_duplicates(docs.limit(0), Workspace(spark, "t")).count() == 0


def test_keys_get_shorter_until_pairs_are_found():
    rng = np.random.default_rng(6)
    sample, other = (near_vectors.to_unit(rng.standard_normal((300, 16))) for _ in range(2))
    found = near_vectors.learn_tables(sample, 1 << 24, min_cosine=0.6)
    other -= (other * sample).sum(axis=1, keepdims=True) * sample
    pairs = 0.6 * sample + 0.8 * near_vectors.to_unit(other)
    assert (found.keys(sample) == found.keys(pairs)).any(axis=1).mean() > 0.97


@pytest.mark.parametrize("dimensions, rank", [(64, 64), (384, 32), (768, 48)])
def test_tables_find_neighbours_that_vary_as_the_data_do(dimensions, rank):
    rng = np.random.default_rng(8)
    directions = rng.standard_normal((rank, dimensions))
    # A few directions hold most of the variance, as in learned embeddings.
    draw = lambda n: (rng.standard_normal((n, rank)) / np.sqrt(1 + np.arange(rank))) @ directions
    tables = near_vectors.learn_tables(draw(1500), 100_000)
    unit, other = near_vectors.to_unit(draw(3000)), draw(3000)
    other -= (other * unit).sum(axis=1, keepdims=True) * unit
    pairs = 0.95 * unit + np.sqrt(1 - 0.95 ** 2) * near_vectors.to_unit(other)
    assert (tables.keys(unit) == tables.keys(pairs)).any(axis=1).mean() >= 0.98


def test_repeated_and_null_keys_keep_their_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (3, [-1.0, 0.1]),
            (None, [1.0, 0.0]), (None, None)]
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = near_vectors.near_vectors(df, Workspace(spark, "t")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3), (None, 0, None), (None, 0, None)],
        key=str)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_BLOCK", 10)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    made = np.repeat(centres, 8, axis=0) + 0.12 * rng.standard_normal((320, 16))
    made = np.concatenate([made, made[:30], 2 * made[30:40]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(df, Workspace(spark, "t")).collect()}
    unit = near_vectors.to_unit(made)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    links = sum(found[i].n_links for i in range(len(made)))
    assert all(found[i].n_links <= n for i, n in enumerate(near.sum(axis=1)))
    assert links >= 0.99 * near.sum() > 0
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].component_id == 1000 + i
               for i in range(len(odd)))
    assert near_vectors.near_vectors(df.limit(0), Workspace(spark, "t")).count() == 0
