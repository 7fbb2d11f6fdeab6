"""Sentiment scoring as Column expressions.

A post's score is built in stages, each a projection, so that no stage repeats the work of an
earlier one:

1. ``cleaned``: lower-cased, URL runs deleted, ends stripped.
2. ``tokens``: cleaned text with everything but word characters, whitespace, '#', '@' and
   emoji code points deleted, split at whitespace.
3. word counts: a token equal to a lexicon word counts for its polarity, or for the other one
   when the token just before it is a negator. Emoji are counted on the raw text.
4. totals, label and confidence.

All of it runs in the JVM; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonalis.functions.text import clean_text, literal_pattern, tokenize
from tonalis.lexicon import Lexicon

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Token kinds produced by ``token_kinds``.
KIND_OTHER, KIND_POSITIVE, KIND_NEGATIVE, KIND_NEGATOR = 0, 1, -1, 2


def token_kinds(tokens: Column, lexicon: Lexicon) -> Column:
    """Map each token to 1 (positive word), -1 (negative word), 2 (negator) or 0."""
    def kind(t):
        return (F.when(t.isin(*lexicon.positive_words), KIND_POSITIVE)
                .when(t.isin(*lexicon.negative_words), KIND_NEGATIVE)
                .when(t.isin(*lexicon.negators), KIND_NEGATOR)
                .otherwise(KIND_OTHER))
    return F.transform(tokens, kind)


def word_scores(kinds: Column) -> Column:
    """struct(wp, wn) from token kinds: one left-to-right fold with a one-token look-behind."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(F.lit(KIND_OTHER).alias("prev"), zero.alias("wp"), zero.alias("wn"))

    def step(acc, k):
        negated = acc["prev"] == KIND_NEGATOR
        to_pos = ((k == KIND_POSITIVE) & ~negated) | ((k == KIND_NEGATIVE) & negated)
        to_neg = ((k == KIND_NEGATIVE) & ~negated) | ((k == KIND_POSITIVE) & negated)
        return F.struct(k.alias("prev"),
                        (acc["wp"] + F.when(to_pos, 1).otherwise(0)).alias("wp"),
                        (acc["wn"] + F.when(to_neg, 1).otherwise(0)).alias("wn"))

    return F.aggregate(kinds, start, step,
                       lambda acc: F.struct(acc["wp"].alias("wp"), acc["wn"].alias("wn")))


def _overlap_free(terms) -> bool:
    """True when no occurrence of one term can overlap an occurrence of another."""
    terms = list(terms)
    for a in terms:
        for b in terms:
            if a == b:
                continue
            if a in b:
                return False
            for i in range(1, min(len(a), len(b))):
                if a[-i:] == b[:i]:
                    return False
    return True


def term_occurrences(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of one literal term, scanning left to right."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))
    return (removed / len(term)).cast("bigint")


def count_terms(text: Column, terms) -> Column:
    """Summed non-overlapping occurrences of every term in ``terms``.

    When the terms cannot overlap each other this is one regex scan over an alternation;
    otherwise each term is counted on its own.
    """
    terms = list(terms)
    if not terms:
        return F.lit(0).cast("bigint")
    if _overlap_free(terms):
        # Longest first, so that a term never loses to a shorter prefix of itself.
        ordered = sorted(terms, key=len, reverse=True)
        pattern = "|".join(literal_pattern(t) for t in ordered)
        if not any(t[0].isascii() for t in terms):
            # Most characters are ASCII, and this passes over them without trying each term.
            pattern = rf"(?![\x00-\x7F])(?:{pattern})"
        return F.regexp_count(text, F.lit(pattern)).cast("bigint")
    total = term_occurrences(text, terms[0])
    for t in terms[1:]:
        total = total + term_occurrences(text, t)
    return total


def div_round_half_even(num: Column, den: Column) -> Column:
    """Exact num / den rounded to an integer, ties to even, for non-negative bigints."""
    r = num % den
    q = ((num - r) / den).cast("bigint")
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 == 1))
    return q + F.when(up, 1).otherwise(0)


def confidence(pos: Column, neg: Column) -> Column:
    """Winner / (pos + neg + 1) rounded to three places; 0.5 on a tie.

    The rounding starts from the exact binary value of the double quotient, ties to even, so
    77/80 (stored just above 0.9625) gives 0.963 while 9/16 (exactly 0.5625) gives 0.562.
    """
    top = F.greatest(pos, neg).cast("double")
    quotient = top / (pos + neg + 1).cast("double")
    return F.when(pos == neg, F.lit(0.5)).otherwise(round_decimal(quotient, 3))


def sentiment_label(pos: Column, neg: Column) -> Column:
    return (F.when(pos > neg, F.lit(POSITIVE)).when(neg > pos, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def confidence_milli(conf: Column) -> Column:
    """A rounded confidence as exact integer thousandths."""
    return F.round(conf * 1000).cast("bigint")


def mood(label: Column) -> Column:
    """A label as a number: 1 positive, 0 neutral, -1 negative."""
    return F.when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)


def confidence_percent(conf: Column) -> Column:
    """Confidence as a whole percentage, halves rounded up."""
    return F.floor(conf * 100 + 0.5).cast("int")


def round_decimal(value: Column, places: int) -> Column:
    """Round the exact binary value of a double, ties to even (as Python's round)."""
    return F.format_number(value, places).cast("double")


def format_two_places(value: Column) -> Column:
    """A double rendered with exactly two decimals, ties to even on the binary value."""
    return F.format_number(value, 2)


# Built scorer columns per (lexicon, text column, Spark context). A Column is an unresolved
# expression, so one built Column serves every DataFrame of the context; building it again
# would repeat a few hundred calls into the JVM for each scored DataFrame.
_SCORER_COLUMNS: dict = {}


def _scorer_columns(lexicon: Lexicon, text: str):
    key = (lexicon, text, id(SparkContext._active_spark_context))
    columns = _SCORER_COLUMNS.get(key)
    if columns is None:
        tokens = tokenize(F.col("cleaned"), lexicon.emoji_code_points)
        columns = (clean_text(F.col(text)),
                   word_scores(token_kinds(tokens, lexicon)),
                   count_terms(F.col(text), lexicon.positive_emoji),
                   count_terms(F.col(text), lexicon.negative_emoji))
        _SCORER_COLUMNS[key] = columns
    return columns


def score(df: DataFrame, lexicon: Lexicon, text: str = "text", keep_cleaned: bool = True,
          keep_emoji_counts: bool = False, counted: bool = False) -> DataFrame:
    """Add cleaned, positive_score, negative_score, emoji_score, sentiment, confidence.

    One row out per row in; no shuffle. Columns of ``df`` are kept. With ``counted``, ``df`` already
    holds the tokens, positive_emoji and negative_emoji of this lexicon; cleaned isn't added then.
    """
    cols = [c for c in df.columns if c != "cleaned"]
    if counted:
        keep_cleaned = keep_emoji_counts = False
        staged = df.withColumn("_words", word_scores(token_kinds(F.col("tokens"), lexicon)))
    else:
        cleaned, words, positive_emoji, negative_emoji = _scorer_columns(lexicon, text)
        staged = df.withColumn("cleaned", cleaned).withColumns({
            "_words": words, "positive_emoji": positive_emoji, "negative_emoji": negative_emoji})
    e = (F.col("positive_emoji") - F.col("negative_emoji")) * 2
    kept = (["cleaned"] if keep_cleaned else []) + (
        ["positive_emoji", "negative_emoji"] if keep_emoji_counts else [])
    staged = staged.select(
        *cols, *kept,
        (F.col("_words.wp") + F.greatest(e, F.lit(0))).alias("positive_score"),
        (F.col("_words.wn") + F.greatest(-e, F.lit(0))).alias("negative_score"),
        e.alias("emoji_score"))
    p, n = F.col("positive_score"), F.col("negative_score")
    # The label and confidence leave through a one-element generator. A later filter on them
    # then stays above it: pushed below a plain projection, it would carry its own copy of the
    # whole scorer (tokenizer, lexicon lookups and fold) into the filter.
    outcome = F.struct(sentiment_label(p, n).alias("sentiment"),
                       confidence(p, n).alias("confidence"))
    return staged.select("*", F.inline(F.array(outcome)))
