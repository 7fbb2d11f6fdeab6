"""Quality rules run as a short-circuit cascade.

Each rule looks at one fault of a text. A sample tells what a rule costs and how many texts it
rejects; the rules then run in the order of rejections per cost, and a text leaves the cascade at
the first rule that rejects it. The order changes the time a text takes, never its verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonalis.llm.common import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 2000
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class Text:
    """A text with the parts that several rules share, each made once and only when asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "replace").split()

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.text.count(c) for c in SPACES)

    @cached_property
    def symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered = end = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered


@dataclass(frozen=True)
class Rule:
    """A named fault; ``rejects`` says whether a text has it."""

    name: str
    rejects: Callable[[Text], bool]


def _shouting(t: Text) -> bool:
    letters = sum(map(str.isalpha, t.text))
    return 2 * sum(map(str.isupper, t.text)) > letters > 0


def _few_letters(t: Text) -> bool:
    return 5 * sum(map(str.isalpha, t.text)) < t.word_chars


def _one_word(t: Text) -> bool:
    return bool(t.words) and 2 * max(Counter(t.words).values()) > len(t.words)


RULES = (
    Rule("symbols", lambda t: 10 * t.symbols > len(t.words)),
    Rule("exclamations", lambda t: 2 * t.text.count("!") > len(t.words)),
    Rule("repeated_lines", lambda t: 2 * t.repeated_lines > len(t.lines)),
    Rule("shouting", _shouting),
    Rule("few_letters", _few_letters),
    Rule("one_word", _one_word),
)


def order_rules(df: DataFrame, text: str, rules: tuple[Rule, ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second, highest first, measured on about ``sample_rows`` rows.

    Rules that reject nothing in the sample come last, cheapest first. Only one sum per rule
    reaches the driver. An empty table leaves the order as given.
    """

    @F.pandas_udf("array<struct<seconds: double, rejected: long>>")
    def measure(texts: pd.Series) -> pd.Series:
        found = []
        for value in texts:
            row = []
            for rule in rules:
                text, start = Text(value), time.perf_counter()
                rejected = rule.rejects(text)
                row.append({"seconds": time.perf_counter() - start, "rejected": int(rejected)})
            found.append(row)
        return pd.Series(found)

    rows = df.count()
    if not rows:
        return rules
    sample = df.select(text).sample(min(1.0, sample_rows / rows), seed=1)
    sums = (sample.select(F.posexplode(measure(text)).alias("rule", "found"))
            .groupBy("rule").agg(F.sum("found.seconds").alias("seconds"),
                                 F.sum("found.rejected").alias("rejected")).collect())
    cost = {r.rule: (-r.rejected / max(r.seconds, 1e-9), r.seconds) for r in sums}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: cost.get(i, (0, i))))


def judge_texts(df: DataFrame, text: str, name: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Add a struct column with the text's measures, ``base_failed``, ``kept`` and ``fault``.

    Words are runs of characters other than ASCII space characters. ``base_failed`` is true below
    50 words, or if over half of the words repeat within three-word windows. ``fault`` names the
    first rule that rejected the text, or ``base``; it is null for kept texts. A null text counts
    as an empty one, which fails.
    """

    @F.pandas_udf(f"{MEASURES}, base_failed boolean, kept boolean, fault string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            t = Text(value)
            n = len(t.words)
            failed = n < MIN_WORDS or 100 * t.repeated_words > MAX_REPEATED_PERCENT * n
            fault = "base" if failed else next((r.name for r in rules if r.rejects(t)), None)
            rows.append((n, t.word_chars, t.symbols, t.repeated_lines, t.repeated_words, failed,
                         fault is None, fault))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept", "fault"])

    return df.withColumn(name, judge(text))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document's text and say whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_texts(docs, "text", "quality", order_rules(docs, "text")).select(
        "doc_id", "quality.*")
