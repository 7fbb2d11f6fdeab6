"""The scoring lexicon: sentiment words, negators and emoji.

The lexicon is a small dimension table (term, kind, polarity). Scoring turns it into literal
sets inside the plan, so every post is scored by JVM-side expressions without a join. That is a
broadcast in all but name, so its size is checked before it is collected: a table of more than
``MAX_LITERAL_TERMS`` rows is refused with ``LexiconTooLarge`` instead of being inlined.

A word or emoji without a polarity stays a listed term: it is counted in usage tables and its
emoji is kept in tokens, but it scores for neither side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Lexicons larger than this are not inlined into the plan as literals.
MAX_LITERAL_TERMS = 20_000


class LexiconTooLarge(ValueError):
    """Raised when a lexicon is too large to inline as literals."""


@dataclass(frozen=True)
class Lexicon:
    positive_words: tuple[str, ...]
    negative_words: tuple[str, ...]
    negators: tuple[str, ...]
    positive_emoji: tuple[str, ...]
    negative_emoji: tuple[str, ...]
    unrated_words: tuple[str, ...] = ()
    unrated_emoji: tuple[str, ...] = ()

    @classmethod
    def from_dataframe(cls, df: DataFrame, max_terms: int = MAX_LITERAL_TERMS) -> Lexicon:
        """Collect a (term, kind, polarity) table after checking that it is small."""
        rows = df.select("term", "kind", "polarity").limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise LexiconTooLarge(f"lexicon has more than {max_terms} terms")
        return cls.from_rows((r.term, r.kind, r.polarity) for r in rows)

    @classmethod
    def from_rows(cls, rows) -> Lexicon:
        groups: dict[tuple[str, str | None], list[str]] = {}
        for term, kind, polarity in rows:
            if term is None or kind is None:
                continue
            groups.setdefault((kind, polarity if kind != "negator" else None), []).append(term)

        def terms(kind, polarity):
            return tuple(sorted(set(groups.get((kind, polarity), []))))

        return cls(
            positive_words=terms("word", "POSITIVE"),
            negative_words=terms("word", "NEGATIVE"),
            negators=terms("negator", None),
            positive_emoji=terms("emoji", "POSITIVE"),
            negative_emoji=terms("emoji", "NEGATIVE"),
            unrated_words=terms("word", None),
            unrated_emoji=terms("emoji", None),
        )

    @property
    def emoji(self) -> tuple[str, ...]:
        return self.positive_emoji + self.negative_emoji + self.unrated_emoji

    @property
    def emoji_code_points(self) -> tuple[str, ...]:
        """Every distinct code point that occurs in some emoji term."""
        return tuple(sorted({ch for term in self.emoji for ch in term}))

    def size(self) -> int:
        return (len(self.positive_words) + len(self.negative_words) + len(self.negators)
                + len(self.unrated_words)
                + len(self.emoji))
