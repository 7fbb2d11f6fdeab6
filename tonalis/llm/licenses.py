"""Licence scans: exact phrases, and passages that contain most of a notice's words.

The second part is a set-similarity join between the passages of all texts and a small table of
notices. A passage is a run of words, over line ends too, that is a quarter longer than the notice,
so a few words may stand between the notice's own. Words are ordered by how many texts use them,
rarest first. A passage that contains the required share of a notice must hold one of the notice's
first words in that order (its prefix), so only the surroundings of such words are compared. Texts
with too few words around one are left out (length filter). A passage is judged from the rarest word
that it shares, so at each word only it and the notice's later words count; where too few of them are
near, nothing is compared (positional filter). All work is done by SQL functions and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_CONTAINMENT = 0.8
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences by which texts state their licence.
NOTICES = {
    "gpl": "this work is licensed under the gnu general public license version",
    "apache": "licensed under the apache license version 2 0",
    "cc-by": "this work is licensed under a creative commons attribution international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of "
                "this software",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}


def plain_words(text: Column) -> Column:
    """A text's words, lower-cased, with one blank between them and none around them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def phrase_starts(plain: Column, phrase: str) -> Column:
    """Positions, from 0, at which the words of a phrase stand one after the other.

    The text is split once: its words are bound to a variable before the search looks at them.
    """
    parts = phrase.split(" ")

    def search(words: Column) -> Column:
        def starts(i: Column) -> Column:
            same = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], start=1):
                same = same & (F.get(words, i + k) == part)
            return same

        last = F.greatest(F.size(words) - len(parts), F.lit(0))
        return F.filter(F.sequence(F.lit(0), last), starts)

    return F.flatten(F.transform(F.array(F.split(plain, " ")), search))


def find_phrases(df: DataFrame, plain: str, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words`` and ``places``, an array of (start, label) for every phrase found.

    Only texts that hold a phrase as a string are split into words.
    """
    padded = F.concat(F.lit(" "), F.col(plain), F.lit(" "))
    places = []
    for phrase, label in phrases.items():
        name = F.lit(label).alias("label")
        found = F.transform(phrase_starts(F.col(plain), phrase),
                            lambda i: F.struct(i.cast("long").alias("start"), name))
        places.append(F.when(F.contains(padded, F.lit(f" {phrase} ")), found)
                      .otherwise(F.array().cast("array<struct<start:bigint,label:string>>")))
    n_words = F.when(F.col(plain) == "", 0).otherwise(
        F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)
    return df.withColumn("n_words", n_words.cast("long")).withColumn("places", F.concat(*places))


def word_frequencies(df: DataFrame, plain: str, words: set[str]) -> dict[str, int]:
    """How many texts of the whole table use each of the given words."""
    wanted = F.array(*[F.lit(w) for w in sorted(words)])
    counts = (df.select(F.explode(F.array_intersect(wanted, F.split(plain, " "))).alias("word"))
              .groupBy("word").count().collect())
    return {r["word"]: r["count"] for r in counts}


def passage_words(notice: str, min_containment: float = MIN_CONTAINMENT) -> int:
    """How many words long a passage is that may hold the notice."""
    return math.floor(len(notice.split(" ")) / min_containment + 1e-9)


def match_notices(df: DataFrame, key: str, text: str, notices: dict[str, str] = NOTICES,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Every text with a passage that contains at least the given share of a notice's words.

    Returns the key, the notice's label and the containment of the best passage; repeated words
    count once. The result is exact: the filters drop only passages that can't reach the share.
    """
    sets = {label: set(notice.split(" ")) for label, notice in notices.items()}
    plain = df.select(F.col(key), plain_words(F.col(text)).alias("_p"))
    uses = word_frequencies(plain, "_p", set().union(*sets.values()))
    rank = {w: i for i, w in enumerate(sorted(set().union(*sets.values()),
                                              key=lambda w: (uses.get(w, 0), w)))}
    posts = []
    for label, words in sets.items():
        ordered = sorted(words, key=rank.get)
        required = math.ceil(min_containment * len(ordered) - 1e-9)
        length = passage_words(notices[label], min_containment)
        for place, word in enumerate(ordered[:len(ordered) - required + 1]):
            posts.append((word, label, ordered[place:], len(ordered), required, length))
    templates = _literal_table(df.sparkSession, posts)
    prefix = sorted({p[0] for p in posts})
    around = (plain.where(F.arrays_overlap(F.split("_p", " "), F.array(*map(F.lit, prefix))))
              .select(key, F.inline(_surroundings(F.split("_p", " "), prefix,
                                                  max(p[5] for p in posts)))))
    near = F.concat(F.slice("before", F.greatest(F.size("before") - F.col("length") + 2, F.lit(1)),
                            F.col("length") - 1),
                    F.slice("after", F.lit(1), F.col("length")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_near") - F.col("length") + 1, F.lit(1)))
    best = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(
        "words", F.slice("_near", i, F.col("length"))))))
    long_enough = F.size("before") + F.size("after") >= F.col("required")
    return (around.join(F.broadcast(templates), "word").where(long_enough).withColumn("_near", near)
            .where(F.size(F.array_intersect("words", "_near")) >= F.col("required"))
            .withColumn("_shared", best).where(F.col("_shared") >= F.col("required"))
            .groupBy(key, "label")
            .agg(F.max(F.col("_shared") / F.col("n_words")).alias("containment")))


def _surroundings(words: Column, wanted: list[str], length: int) -> Column:
    """Each place of a wanted word: the word, up to ``length`` - 1 words before it, and as many
    as ``length`` from it on.

    The text is split once: its words are bound to a variable before the search looks at them.
    """
    def search(words: Column) -> Column:
        places = F.array_compact(F.transform(
            words, lambda word, i: F.when(word.isin(wanted), i)))
        return F.transform(places, lambda i: F.struct(
            F.get(words, i).alias("word"),
            F.slice(words, F.greatest(i - length + 2, F.lit(1)),
                    F.least(i, F.lit(length - 1))).alias("before"),
            F.slice(words, i + 1, F.lit(length)).alias("after")))

    return F.flatten(F.transform(F.array(words), search))


def _literal_table(spark: SparkSession, posts: list[tuple]) -> DataFrame:
    """The notices' prefix words as rows of the plan itself; there are a few dozen."""
    rows = [F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"),
                     F.array(*[F.lit(w) for w in words]).alias("words"),
                     F.lit(n_words).alias("n_words"), F.lit(required).alias("required"),
                     F.lit(length).alias("length"))
            for word, label, words, n_words, required, length in posts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(df: DataFrame, key: str, text: str) -> DataFrame:
    """Phrases and notices of each text; ``key`` must be unique.

    Returns the key, n_words, n_base (places of phrases), first_word and last_word (the smallest
    and largest of their starts, null without any), base_labels, labels (with those of notices;
    both distinct, sorted and joined by commas) and score, the best containment; a phrase counts
    as 1. Null and empty texts have no words, no labels and score 0.
    """
    base = find_phrases(df.select(key, plain_words(F.col(text)).alias("_plain")), "_plain")
    notices = match_notices(df, key, text).groupBy(key).agg(
        F.collect_set("label").alias("_labels"), F.max("containment").alias("_best"))
    none = F.array().cast("array<string>")
    found = F.array_distinct(F.col("places.label"))
    starts = F.col("places.start")
    return base.drop("_plain").join(notices, key, "left").select(
        key, "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(found), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(found, F.coalesce("_labels", none))), ",")
        .alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("_best", F.lit(0.0)))
        .alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for licence phrases and notices."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), "doc_id", "text")
