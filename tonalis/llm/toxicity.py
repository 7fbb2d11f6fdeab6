"""Toxicity by a linear-chain conditional random field over the words of a text.

Two states, clean and toxic, are tagged on each word. Words are described by their own form and
by the letters they start and end with, so inflected and unseen forms of a toxic stem are found.
Forward-backward marginals give each word's probability of being toxic; they add up to a document
score, and words above one half are the offending spans.

Documents carry labels, words don't. Word labels for training come from the documents: a form or
stem marks toxic words if toxic documents use it in many different contexts and clean documents
hardly at all. Counting contexts instead of documents keeps copies of one text from voting often.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import crc_fold, read_table

HELD_OUT_FOLDS = 5
TRAINING_ROWS = 1200
TRAINING_STRETCHES = 250
STRETCH_WORDS = 40
LONGEST_WORD = 100
BUCKETS = 1 << 18
MIN_EVIDENCE = 14.0
MIN_SHARE = 0.8
WORD = re.compile(r"\w+")
CACHED_WORDS = 1 << 20
SPANS = "array<struct<start: int, end: int, probability: double>>"


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: a constant, its form, and its outer letters."""
    parts = ("", "w" + word, *(f"p{word[:n]}" for n in (3, 4, 5) if len(word) >= n),
             *(f"s{word[-n:]}" for n in (3, 4) if len(word) >= n))
    return [zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def words_of(text: str) -> list[str]:
    """The lower-case words of a text, one for each match of ``WORD`` in it."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return WORD.findall(lowered)
    # Some capitals become two characters, of which one ends a word.
    return [word.lower() for word in WORD.findall(text)]


def marginals(scores: list[np.ndarray], transition: np.ndarray) -> list[np.ndarray]:
    """Each word's probability of the toxic state, for many texts side by side."""
    return forward_backward(scores, transition)[0]


def forward_backward(scores: list[np.ndarray], transition: np.ndarray,
                     count_pairs: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """Each word's probability of the toxic state, and how often a state is expected to follow another.

    The expected numbers are for all neighbouring words together, and for the clean state before each
    text and its first word; they are zeros unless asked for. ``scores`` are log-odds of the toxic state by the word alone, ``transition`` the weights from
    state to state. Texts are laid out by position, longest first, so one step handles the same
    position of all texts and memory follows the number of words.
    """
    lengths = np.array([len(s) for s in scores], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return [np.zeros(0) for _ in scores], np.zeros((2, 2))
    longest = int(lengths[order[0]])
    active = len(order) - np.searchsorted(np.sort(lengths[order]), np.arange(longest), "right")
    offsets = np.concatenate(([0], np.cumsum(active)))
    odds = np.empty(int(offsets[-1]))
    places = {}
    for rank, i in enumerate(order):
        places[i] = offsets[:lengths[i]] + rank
        odds[places[i]] = np.exp(np.clip(scores[i], -30, 30))
    (stay, enter), (leave, keep) = np.exp(transition)
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[:active[0]] = odds[:active[0]] * enter / stay
    for t in range(1, longest):
        before = forward[offsets[t - 1]:offsets[t - 1] + active[t]]
        here = slice(offsets[t], offsets[t + 1])
        forward[here] = odds[here] * (enter + before * keep) / (stay + before * leave)
    for t in range(longest - 1, 0, -1):
        here = slice(offsets[t], offsets[t + 1])
        after = backward[here] * odds[here]
        backward[offsets[t - 1]:offsets[t - 1] + active[t]] = (
            (leave + after * keep) / (stay + after * enter))
    toxic = forward * backward
    toxic /= 1 + toxic
    pairs = np.zeros((2, 2))
    if count_pairs:
        later = np.arange(active[0], len(odds))
        before = forward[later - np.repeat(active[:-1], active[1:])]
        after = odds[later] * backward[later]
        joint = np.array([[np.full(len(later), stay), enter * after],
                          [leave * before, keep * before * after]])
        pairs = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        pairs[0] += active[0] - toxic[:active[0]].sum(), toxic[:active[0]].sum()
    return [toxic[places[i]] if i in places else np.zeros(0) for i in range(len(scores))], pairs


@dataclass
class ToxicityModel:
    """Feature weights, transition weights, and the logistic curve over a text's marginals."""

    weights: np.ndarray
    transition: np.ndarray
    curve: np.ndarray

    def word_scores(self, words: list[str], cache: dict[str, float]) -> np.ndarray:
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = float(self.weights[word_features(word)].sum())
        return np.fromiter(map(cache.__getitem__, words), dtype=float, count=len(words))

    def document_scores(self, toxic: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log1p(toxic_words(toxic)))))


def toxic_words(toxic: list[np.ndarray]) -> np.ndarray:
    """The marginals of each text's offending words, added up.

    Words that are likelier clean stay out, or the many clean words of a long text would add up.
    """
    return np.array([m[m > 0.5].sum() for m in toxic])


def toxic_features(texts: list[list[str]], labels: np.ndarray) -> set[str]:
    """Word forms and stems that mark toxic words; stems are four or five first letters.

    A mark's uses must be far likelier in toxic documents than chance allows (a log-likelihood
    ratio), and mostly there.
    """
    lefts, rights, clean = defaultdict(set), defaultdict(set), defaultdict(set)
    sizes = [1, 1]
    for words, toxic in sorted(zip(texts, labels), key=lambda pair: -pair[1]):
        sizes[int(toxic)] += len(words)
        for left, word, right in zip(["", *words], words, [*words[1:], ""]):
            for form in {"w" + word, word[:4], word[:5]}:
                if toxic:
                    lefts[form].add(left)
                    rights[form].add(right)
                elif form in lefts:
                    clean[form].add(left)
    chance = sizes[1] / sum(sizes)
    marks = set()
    for form in lefts:
        hits, misses = min(len(lefts[form]), len(rights[form])), len(clean.get(form, ()))
        share = hits / (hits + misses)
        evidence = hits * np.log(share / chance)
        if misses:
            evidence += misses * np.log((1 - share) / (1 - chance))
        if len(form) >= 4 and share >= MIN_SHARE and evidence >= MIN_EVIDENCE:
            marks.add(form)
    return marks


def train(texts: Iterable[str], labels: Iterable[int], epochs: int = 8,
          window: int = STRETCH_WORDS, seed: int = 5) -> ToxicityModel:
    """Fit the field to labelled documents by gradient ascent on the tags' log-likelihood.

    Texts are cut into windows of words; all windows with a toxic word are used and twice as many
    without. Without any toxic document, the model scores every text near 0.
    """
    labels = np.array(list(labels), dtype=int)
    words = [words_of(t) for t in texts]
    marks = toxic_features(words, labels)
    numbers = {w: i for i, w in enumerate(sorted({w for text in words for w in text}))}
    features = np.full((len(numbers) + 1, 8), BUCKETS)
    marked = np.zeros(len(numbers) + 1)
    for word, i in numbers.items():
        found = word_features(word)
        features[i, :len(found)] = found
        marked[i] = not marks.isdisjoint(("w" + word, word[:4], word[:5]))
    rng = np.random.default_rng(seed)
    hits, rest = [], []
    for text, toxic in zip(words, labels):
        ids = np.array([numbers[w] for w in text], dtype=int)
        for start in range(0, len(ids), window):
            piece = ids[start:start + window]
            tags = marked[piece] * toxic
            (hits if tags.any() else rest).append((piece, tags))
    keep = rng.permutation(len(rest))[:2 * len(hits) + 1000]
    windows = hits + [rest[i] for i in keep]
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    transition, moved = np.zeros((2, 2)), np.ones((2, 2))
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 512):
            batch = [windows[i] for i in order[start:start + 512]]
            ids = np.concatenate([piece for piece, _ in batch])
            ends = np.cumsum([len(piece) for piece, _ in batch])
            scores = np.split(weights[features[ids]].sum(axis=1), ends[:-1])
            tags = np.concatenate([t for _, t in batch])
            found, expected = forward_backward(scores, transition, count_pairs=True)
            toxic = np.concatenate(found)
            gradient = np.bincount(features[ids].ravel(), np.repeat(tags - toxic, 8),
                                   BUCKETS + 1) - 1e-3 * weights
            gradient[BUCKETS] = 0
            squares += gradient ** 2
            weights += 0.5 * gradient / np.sqrt(squares)
            step = count_pairs(tags, ends) - expected
            moved += step ** 2
            transition += 0.1 * step / np.sqrt(moved)
    model = ToxicityModel(weights[:-1].astype(np.float32), transition, np.array([-4.0, 4.0]))
    cache: dict[str, float] = {}
    found = marginals([model.word_scores(w, cache) for w in words], transition)
    model.curve = _fit_curve(np.log1p(toxic_words(found)), labels)
    return model


def count_pairs(tags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often each state follows another in tagged texts that end at ``ends``, from a clean start."""
    before = np.concatenate(([0], tags[:-1])).astype(int)
    before[ends[:-1]] = 0
    return np.bincount(2 * before + tags.astype(int), minlength=4).reshape(2, 2).astype(float)


def _fit_curve(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on one input by Newton steps with a small ridge."""
    design, curve = np.column_stack([np.ones_like(x), x]), np.array([-2.0, 2.0])
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge
        curve = curve + np.clip(np.linalg.solve(
            hessian, design.T @ (labels - p) - ridge @ curve), -2, 2)
    return curve


def score_texts(df: DataFrame, text: str, name: str, model: ToxicityModel) -> DataFrame:
    """Add a struct column: the text's toxicity ``score`` and the offending ``spans``.

    Spans are character offsets into the text. Null and empty texts and texts without words get
    the score of a text without toxic words and no spans.
    """
    cache: dict[str, float] = {}

    @F.pandas_udf(f"score double, spans {SPANS}")
    def score(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        toxic = marginals([model.word_scores(words_of(t), cache) for t in texts],
                          model.transition)
        spans = [_spans(t, m) if (m > 0.5).any() else [] for t, m in zip(texts, toxic)]
        return pd.DataFrame({"score": model.document_scores(toxic), "spans": spans})

    return df.withColumn(name, score(text))


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    places = [m.span() for m in WORD.finditer(text)]
    return [{"start": places[i][0], "end": places[i][1], "probability": float(toxic[i])}
            for i in np.flatnonzero(toxic > 0.5)]


def training_text(text: str) -> str:
    """A text's words for training; of a long text, stretches drawn evenly over all of it."""
    words = [m.group() for m in WORD.finditer(text) if m.end() - m.start() <= LONGEST_WORD]
    starts = range(0, len(words), STRETCH_WORDS)
    if len(starts) > TRAINING_STRETCHES:
        starts = [starts[i * len(starts) // TRAINING_STRETCHES] for i in range(TRAINING_STRETCHES)]
    return " ".join(word for start in starts for word in words[start:start + STRETCH_WORDS])


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` toxic and ``rows`` clean documents outside the held-out fold.

    The rows are drawn by a hash of their id. Rows with a null label or text are left out. Of each
    document at most ``TRAINING_STRETCHES`` stretches of words come to the driver.
    """
    usable = labels.where((crc_fold("doc_id", HELD_OUT_FOLDS) != 0) & F.col("toxic").isNotNull())
    drawn = [usable.where(F.col("toxic") == value).select("doc_id", F.col("toxic").alias("_toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(training_text)

    sample = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
              .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
              .select("doc_id", cut("text").alias("text"), "_toxic").collect())
    sample.sort(key=lambda r: r["doc_id"])
    return train([r["text"] for r in sample], [r["_toxic"] for r in sample])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; returns doc_id, held_out, score, predicted and the toxic spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, "text", "toxicity", model).select(
        "doc_id", (crc_fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"))
