"""Text normalisation as Column expressions: lower-casing, URL removal, stripping, tokens.

Spark's ``\\s``, ``\\w`` and ``trim`` are ASCII-only, so whitespace and word characters are
spelled out as explicit Unicode classes that both the JVM regex engine and the scoring rules
agree on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace code points, for use inside a regex character class: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000. U+200B (zero-width space) is not whitespace.
WHITESPACE = (r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
              r"\x{202F}\x{205F}\x{3000}")

# The same whitespace code points as a plain string, for character-wise trimming and mapping.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + [chr(c) for c in (0x85, 0xA0, 0x1680)] + [chr(c) for c in range(0x2000, 0x200B)]
    + [chr(c) for c in (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])

# Word characters: letters and numbers of any script, and the underscore.
WORD = r"\p{L}\p{N}_"

# A URL-like run: 'http' or 'www', then non-whitespace up to the next whitespace.
URL_RUN = rf"(?:http|www)[^{WHITESPACE}]+"
HASHTAG = rf"#([{WORD}]+)"
MENTION = rf"@([{WORD}]+)"


def code_point_escape(ch: str) -> str:
    return r"\x{%X}" % ord(ch)


def literal_pattern(term: str) -> str:
    """A regex that matches ``term`` literally, written with code point escapes."""
    return "".join(code_point_escape(ch) for ch in term)


def strip_whitespace(col: Column) -> Column:
    """Remove Unicode whitespace at both ends (a character-wise trim, no regex)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def clean_text(text: Column) -> Column:
    """Lower-case, delete URL-like runs (even inside a word), strip the ends."""
    return strip_whitespace(F.regexp_replace(F.lower(text), URL_RUN, ""))


def token_filter_pattern(emoji_code_points) -> str:
    """Characters that tokenizing deletes: all but word, whitespace, '#', '@' and emoji.

    The most common kept characters are passed over first, which is quicker than the whole class.
    """
    keep = "".join(code_point_escape(ch) for ch in emoji_code_points)
    return rf"(?![a-zA-Z0-9_ ])[^{WORD}{WHITESPACE}#@{keep}]"


def tokenize(cleaned: Column, emoji_code_points) -> Column:
    """Ordered scoring tokens of a cleaned text; an empty array when nothing is left.

    After the deletion, every whitespace character is mapped to a space and the text is split
    at single spaces; the empty pieces that runs of whitespace leave are dropped. That is the
    same as extracting the runs of non-whitespace, at a fraction of the cost of a regex scan.
    """
    kept = F.regexp_replace(cleaned, token_filter_pattern(emoji_code_points), "")
    return whitespace_pieces(kept)


def whitespace_pieces(text: Column) -> Column:
    """The runs of non-whitespace of a text, in order."""
    spaced = F.translate(text, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.filter(F.split(spaced, " "), lambda piece: piece != "")


def word_count(text: Column) -> Column:
    """Number of non-empty pieces after splitting at runs of whitespace."""
    return F.size(whitespace_pieces(text)).cast("bigint")


def hashtags(cleaned: Column) -> Column:
    """Hashtag words of a cleaned text in order, repeats kept."""
    return F.regexp_extract_all(cleaned, F.lit(HASHTAG), 1)


def mentions(cleaned: Column) -> Column:
    """Mentioned names of a cleaned text in order, repeats kept (e-mail domains match)."""
    return F.regexp_extract_all(cleaned, F.lit(MENTION), 1)
