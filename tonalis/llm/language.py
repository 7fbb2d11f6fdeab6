"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character sequences. The regression is
trained with follow-the-regularised-leader steps and an elastic-net penalty, which leaves most
weights at exactly zero; a temperature fitted on held-back rows turns its outputs into
probabilities that match the share of right answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import crc_fold, read_table

HELD_OUT_FOLDS = 4
HELD_OUT_FOLD = 2
#: Documents of each language that the model learns from, at most.
TRAINING_ROWS = 1000
BUCKETS = 1 << 14
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed one-, two- and three-character sequences of the whole lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    counts = np.zeros(BUCKETS)
    for salt, grams in enumerate((codes, pairs, triples)):
        mixed = (grams + np.uint32(salt)) * np.uint32(0xC2B2AE3D)
        counts += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF vector with damped counts."""
    vector = np.sqrt(counts) * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-12)


def inverse_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """Smoothed inverse document frequency of every hashed sequence over all rows of a table.

    Each task adds up its own documents, so the shuffle carries counts and no texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for value in batch[text]:
                totals += ngram_counts(value) > 0
                rows += 1
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"gram": np.append(used, -1), "n": np.append(totals[used], rows)})

    sums = (df.where(F.col(text).isNotNull()).select(text)
            .mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
            .toPandas())
    found = dict(zip(sums["gram"], sums["n"]))
    rows = found.pop(-1, 0)
    frequencies = np.zeros(BUCKETS)
    frequencies[list(found)] = list(found.values())
    return np.log((1 + rows) / (1 + frequencies)) + 1


@dataclass
class LanguageModel:
    """Weights per sequence and language, biases, inverse frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with 0 for texts without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        outputs = weigh(ngram_counts(text), self.idf) @ self.weights + self.bias
        shares = softmax(outputs / self.temperature)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def softmax(outputs: np.ndarray) -> np.ndarray:
    shares = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], languages: list[str], idf: np.ndarray,
          epochs: int = 4, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02,
          seed: int = 3) -> LanguageModel:
    """Fit the regression; ``rows`` are (sequence numbers, their counts), one per language entry.

    Every fifth row of each language is held back to fit the temperature.
    """
    names = sorted(set(languages))
    targets = np.array([names.index(x) for x in languages], dtype=int)
    vectors = []
    for used, counts in rows:
        values = np.sqrt(counts) * idf[used]
        vectors.append((np.append(used, BUCKETS),
                        np.append(values / max(np.linalg.norm(values), 1e-12), 1.0)))
    size = (BUCKETS + 1, len(names))
    weights, sums, squares = np.zeros(size), np.zeros(size), np.zeros(size)
    rng = np.random.default_rng(seed)
    held = np.flatnonzero(pd.Series(targets).groupby(targets).cumcount() % 5 == 4)
    fitted = np.arange(len(rows)) if len(rows) < 50 else np.delete(np.arange(len(rows)), held)
    for _ in range(epochs if names else 0):
        for i in rng.permutation(fitted):
            used, values = vectors[i]
            error = softmax(values @ weights[used])
            error[targets[i]] -= 1
            gradient = values[:, None] * error
            grown = squares[used] + gradient ** 2
            sums[used] += gradient - (np.sqrt(grown) - np.sqrt(squares[used])) / rate * weights[used]
            squares[used] = grown
            pull = np.sign(sums[used]) * np.maximum(np.abs(sums[used]) - l1, 0)
            weights[used] = -pull / ((1 + np.sqrt(grown)) / rate + l2)
    model = LanguageModel(names, weights[:-1].astype(np.float32), weights[-1], idf)
    if len(held):
        outputs = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in held])
        losses = {t: -np.log(softmax(outputs / t)[np.arange(len(held)), targets[held]] + 1e-12)
                  .mean() for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train_on_documents(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on at most ``rows`` documents of each language outside the held-out fold.

    They are drawn by a hash of their id, so a rare language has all of its documents in the sample.
    Document frequencies come from every document outside that fold. Only sequence counts reach
    the driver, so long texts don't. Without labelled rows the model answers ``und``.
    """
    usable = docs.select("doc_id", "text", "lang").where(
        (crc_fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD)
        & F.col("text").isNotNull() & F.col("lang").isNotNull())
    idf = inverse_frequencies(usable, "text")
    # A fifth more than wanted and 50, as hashes don't hit the share exactly; the rest is cut below.
    share = (1.2 * rows + 50) / F.col("count")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    drawn = (usable.join(F.broadcast(usable.groupBy("lang").count()), "lang")
             .withColumn("draw", draw).where(F.col("draw") < share * (1 << 40)))

    @F.pandas_udf("used array<int>, counts array<float>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counts = [ngram_counts(t) for t in texts]
        used = [np.flatnonzero(c) for c in counts]
        return pd.DataFrame({"used": [u.astype(np.int32) for u in used],
                             "counts": [c[u].astype(np.float32) for c, u in zip(counts, used)]})

    sample = (drawn.select("doc_id", "lang", "draw", counted("text").alias("grams"))
              .select("doc_id", "lang", "draw", "grams.*").toPandas()
              .sort_values(["draw", "doc_id"]).groupby("lang").head(rows).sort_values("doc_id"))
    return train(list(zip(sample["used"], sample["counts"])), list(sample["lang"]), idf)


def identify(df: DataFrame, text: str, name: str, model: LanguageModel) -> DataFrame:
    """Add a struct column with the predicted ``lang`` and its probability ``score``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return df.withColumn(name, predict(text))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; returns doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_on_documents(docs)
    return identify(docs.select("doc_id", "text"), "text", "language", model).select(
        "doc_id", (crc_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
