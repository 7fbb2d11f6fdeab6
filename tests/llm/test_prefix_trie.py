"""The conversation trie against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tonalis.llm import prefix_trie
from tonalis.llm.common import Workspace


def brute_trie(conversations):
    """Nodes as (conv_id, depth) -> values, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in ids if len(conversations[c]) == len(prefix))
        found[min(ids), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves),
            saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


def found_trie(spark, conversations, per_shard):
    rows = [(c, i, role, text) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    messages = spark.createDataFrame(rows, "conv_id LONG, turn INT, role STRING, text STRING")
    turns = prefix_trie.conversation_turns(messages)
    empty = [(c, []) for c, t in conversations.items() if not t]
    if empty:
        turns = turns.unionByName(spark.createDataFrame(empty, turns.schema))
    nodes, digests = prefix_trie.conversation_trie(turns, Workspace(spark, "trie"), per_shard)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(digests, "node", "left").collect(), none


@pytest.mark.parametrize("per_shard", [1000, 7])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, per_shard):
    monkeypatch.setattr(prefix_trie, "DRAWS_PER_SHARD", 2)
    monkeypatch.setattr(prefix_trie, "JOINED_IDS", 3)
    rng = random.Random(5)
    # Made-up turns: few different ones, so conversations share beginnings; a third are copies.
    choices = [("user", "hi"), ("user", "é"), ("assistant", "hello there"), ("", "")]
    conversations = {rng.randrange(10 ** 12): [rng.choice(choices) for _ in range(rng.randint(0, 4))]
                     for _ in range(80)}
    conversations |= {i * 7: [choices[0], choices[2]] for i in range(40)}
    rows, none = found_trie(spark, conversations, per_shard)
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                                    r.saved_tokens, r.ends_sha256 or none) for r in rows}
    assert len(found) == len(rows)
    assert found == brute_trie(conversations)


def test_turns_with_nulls_ties_repeats_and_other_columns(spark):
    long_text = "word " * 200_000
    messages = spark.createDataFrame(
        [(1, None, None, None, 9), (1, 0, "user", "b", 9), (1, 0, "assistant", "z", 9),
         (1, 0, "user", "b", 9), (2, 0, "", "", 9), (2, 1, "assistant", "z", 9),
         (None, 0, "user", "x", 9), (3, 0, "user", long_text, 9)],
        "conv_id LONG, turn INT, role STRING, text STRING, size LONG")
    turns = {r.conv_id: r.turns for r in prefix_trie.conversation_turns(messages).collect()}
    assert set(turns) == {1, 2, 3}
    assert turns[1][:2] == turns[2] and turns[1][2] == turns[1][3]
    assert [t.size for t in turns[1]] == [0, 1, 1, 1] and turns[3][0].size == len(long_text)


def test_a_turn_is_its_role_and_its_text(spark):
    messages = spark.createDataFrame(
        [(1, 0, "a\nb", "c"), (2, 0, "a", "b\nc"), (3, 0, "ab", "c")],
        "conv_id LONG, turn INT, role STRING, text STRING")
    rows = prefix_trie.conversation_turns(messages).collect()
    assert len({bytes(r.turns[0].key) for r in rows}) == 3


def test_an_empty_table_has_no_nodes(spark):
    messages = spark.createDataFrame([], "conv_id LONG, turn INT, role STRING, text STRING")
    turns = prefix_trie.conversation_turns(messages)
    assert prefix_trie.shared_prefixes(turns, Workspace(spark, "trie")).count() == 0
