"""Near-duplicate texts by a join on the coordinates of MinHash signatures.

A text is the set of its distinct five-word shingles, and its signature has 64 coordinates; two
texts agree on a coordinate with the probability of their Jaccard similarity. Texts are posted
under each coordinate-value pair, pairs used once are dropped, and the rest of a text's postings
are ordered by use, rarest first. Two texts that agree on a required number of coordinates must
meet within a prefix of that order, so only prefixes are joined, and the whole signatures are then
counted. Texts joined this way form candidate clusters, in which full shingle sets are
compared exactly. Within a cluster, a text that is already linked is skipped, so a large group of
copies costs about one comparison for each of its texts.

Texts with equal sets are collapsed before the join and get their component afterwards. Lists and
clusters that are too large for one task are cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import Workspace, block_pairs, map_groups, read_table
from tonalis.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 85
COORDINATES = 64
MISSED_AT_THRESHOLD = 1e-5
LIST_BLOCK = 4096
CLUSTER_BLOCK_SHINGLES = 1 << 21

_random = np.random.default_rng(11)
BYTE_VALUES = _random.integers(1, 2 ** 63, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES[IS_SPACE] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACES = _random.integers(1, 2 ** 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
DRAWS = _random.integers(1, 2 ** 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's five-word windows.

    Words are runs of characters other than ASCII space characters, with A-Z lower-cased. Fewer
    than five words count as one window; a text without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.full(int(lengths.max()), BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    words = _mix(np.add.reduceat(BYTE_VALUES[data[starts[0]:]] * powers[place],
                                 starts - starts[0]))
    if len(words) < SHINGLE_WORDS:
        return _mix((words * PLACES[:len(words)]).sum(keepdims=True, dtype=np.uint64)
                    + np.uint64(len(words)))
    windows = len(words) - SHINGLE_WORDS + 1
    joined = np.zeros(windows, dtype=np.uint64)
    for i, factor in enumerate(PLACES):
        joined += words[i:i + windows] * factor
    return np.unique(_mix(joined))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The lowest draw of each coordinate, as 32-bit numbers."""
    return np.array([(hashes * draw).min() >> np.uint64(32) for draw in DRAWS], dtype=np.int64)


def sketch(docs: DataFrame, text: str) -> DataFrame:
    """Add ``n_shingles``, ``digest`` (of the whole set, null for an empty one) and ``posts``.

    A post is a coordinate and its value in one number.
    """

    @F.pandas_udf("n_shingles long, digest binary, posts array<long>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        offsets = np.arange(COORDINATES, dtype=np.int64) << 32
        for value in texts:
            found = shingles(value)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                         signature(found) + offsets) if len(found) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "posts"])

    return docs.withColumn("_s", run(text)).select(*docs.columns, "_s.*").drop(text)


def required_matches(min_percent: int) -> int:
    """The most coordinates to ask for so that a pair right at the threshold is hardly missed."""
    share, missed = min_percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        missed += (math.comb(COORDINATES, matches) * share ** matches
                   * (1 - share) ** (COORDINATES - matches))
        if missed > MISSED_AT_THRESHOLD:
            return max(1, matches)
    return COORDINATES


def candidate_links(texts: DataFrame, workspace: Workspace, min_matches: int) -> DataFrame:
    """Links that join all texts (id, posts) which agree on enough coordinates.

    Every such pair ends in one component of the links; not every pair is a link itself.
    """
    posts = texts.select("id", F.explode("posts").alias("post"))
    used = posts.groupBy("post").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = (posts.join(used, "post").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "post"))).alias("shared"))
              .where(F.size("shared") >= min_matches))
    prefix = F.slice("shared", F.lit(1), F.size("shared") - min_matches + 1)
    joined = workspace.stage(shared.select("id", F.col("shared.post").alias("posts"),
                                           prefix.alias("prefix")), "prefixes")
    listed = joined.select("id", "posts", F.explode("prefix").alias("p")).select(
        "id", "posts", F.col("p.post").alias("post"), F.col("p.uses").alias("uses"))
    dealt = block_pairs(listed, F.ceil(F.col("uses") / LIST_BLOCK), "id").drop("uses", "block")

    def count(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = table.column("posts").combine_chunks()
        flat = lists.flatten().to_numpy()
        sizes = np.diff(lists.offsets.to_numpy())
        rows = np.repeat(np.arange(len(ids)), sizes)
        values = np.repeat(-1 - np.arange(len(ids))[:, None], COORDINATES, axis=1)
        values[rows, flat >> 32] = flat & 0xFFFFFFFF
        links = _match_lists(values, starts, min_matches)
        pairs = np.unique(np.sort(ids[links], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return map_groups(dealt, ["post", "block_a", "block_b"], count, "a long, b long")


def _match_lists(values: np.ndarray, starts: np.ndarray, min_matches: int,
                 small: int = 16) -> np.ndarray:
    """Row pairs that connect the matching rows of each list.

    Short lists are compared pair by pair, all at once. In a long list, a row is compared only
    with those that nothing has reached yet.
    """
    sizes = np.diff(starts)
    groups = np.repeat(np.arange(len(sizes)), sizes)
    groups[np.repeat(sizes > small, sizes)] = -1
    found = [np.zeros((0, 2), dtype=np.int64)]
    for step in range(1, small):
        left = np.flatnonzero((groups[:-step] == groups[step:]) & (groups[step:] >= 0))
        if not len(left):
            break
        hits = left[(values[left] == values[left + step]).sum(axis=1) >= min_matches]
        found.append(np.stack([hits, hits + step], axis=1))
    for i in np.flatnonzero(sizes > small):
        rest, queue = np.arange(starts[i], starts[i + 1]), []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            row = queue.pop()
            same = (values[rest] == values[row]).sum(axis=1) >= min_matches
            reached, rest = rest[same], rest[~same]
            queue.extend(reached)
            found.append(np.stack([np.full(len(reached), row), reached], axis=1))
    return np.concatenate(found)


def exact_links(ids: np.ndarray, sets: list[np.ndarray], min_percent: int) -> list[tuple]:
    """Links from the smallest id of each component to its other ids, by full shingle sets."""
    links = []
    rest = np.arange(len(ids))
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    sizes = np.array([len(s) for s in sets])
    marked = np.zeros(len(numbers), dtype=np.int64)
    held, flat, starts = rest, numbers, np.cumsum(sizes) - sizes
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        members = list(queue)
        while queue and len(rest):
            if 2 * len(rest) <= len(held):
                held, flat = rest, np.concatenate([parts[i] for i in rest])
                starts = np.cumsum(sizes[held]) - sizes[held]
            row = queue.pop()
            marked[parts[row]] = 1
            common = np.zeros(len(ids), dtype=np.int64)
            common[held] = np.add.reduceat(marked[flat], starts)
            marked[parts[row]] = 0
            common = common[rest]
            near = 100 * common >= min_percent * (sizes[row] + sizes[rest] - common)
            queue.extend(rest[near])
            members.extend(rest[near])
            rest = rest[~near]
        if len(members) > 1:
            lowest = ids[members].min()
            links.extend((int(ids[i]), int(lowest)) for i in members if ids[i] != lowest)
    return links


def verified_links(docs: DataFrame, clusters: DataFrame, key: str, text: str,
                   min_percent: int) -> DataFrame:
    """Compare the full texts of each cluster (id, cluster, shingles in it) and link the similar."""

    @F.pandas_udf("binary")
    def whole(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("_text")).join(clusters, "id")
    sets = texts.select("id", "cluster", "weight", whole("_text").alias("shingles"))
    dealt = block_pairs(sets, F.ceil(F.col("weight") / CLUSTER_BLOCK_SHINGLES), "id")

    def compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
        ids = table.column("id").to_numpy()
        stored = table.column("shingles")
        links = []
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                found = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in stored[start:end]]
                links += exact_links(ids[start:end], found, min_percent)
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return map_groups(dealt.drop("weight", "block"), ["cluster", "block_a", "block_b"], compare,
                      "a long, b long")


def near_duplicates(docs: DataFrame, workspace: Workspace, key: str = "doc_id",
                    text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns the key, n_shingles and component_id, the smallest key that links reach. ``key`` must
    be unique. Null texts and texts without words are alone. Every link is confirmed on full sets;
    a pair right at the threshold is missed with a chance below one in 100,000.
    """
    sketches = workspace.stage(sketch(docs.select(key, text), text), "sketches")
    classes = workspace.stage(
        sketches.where(F.col("digest").isNotNull()).groupBy("digest")
        .agg(F.min(key).alias("id")), "classes")
    distinct = sketches.select(F.col(key).alias("id"), "n_shingles", "posts").join(
        classes.select("id"), "id", "left_semi")
    clusters = connected_components(
        candidate_links(distinct, workspace, required_matches(min_percent)), workspace)
    sized = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")).join(
        sketches.select(F.col(key).alias("id"), "n_shingles"), "id")
    weights = sized.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    members = workspace.stage(sized.join(weights, "cluster").select("id", "cluster", "weight"),
                              "members")
    links = verified_links(docs, members, key, text, min_percent)
    components = connected_components(links, workspace)
    named = (classes.join(components, classes["id"] == components["node"], "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return sketches.drop("posts").join(named, "digest", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents; one document of each group, the one with the smallest id, is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, Workspace(spark, "near-text")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
