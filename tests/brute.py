"""A plain-Python scorer that follows the scoring rules literally, one post at a time.

Tests compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

import unicodedata

WHITESPACE = set(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + [chr(c) for c in (0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    + [chr(c) for c in range(0x2000, 0x200B)])


def strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WHITESPACE:
        i += 1
    while j > i and s[j - 1] in WHITESPACE:
        j -= 1
    return s[i:j]


def split_ws(s: str) -> list[str]:
    out, cur = [], []
    for ch in s:
        if ch in WHITESPACE:
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def remove_urls(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        if s.startswith("http", i) or s.startswith("www", i):
            k = i + (4 if s.startswith("http", i) else 3)
            j = k
            while j < len(s) and s[j] not in WHITESPACE:
                j += 1
            if j > k:
                i = j
                continue
        out.append(s[i])
        i += 1
    return "".join(out)


def clean(text: str) -> str:
    return strip(remove_urls(text.lower()))


def is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def tokens(cleaned: str, emoji_terms) -> list[str]:
    keep = {c for t in emoji_terms for c in t}
    kept = "".join(ch for ch in cleaned
                   if is_word_char(ch) or ch in WHITESPACE or ch in "#@" or ch in keep)
    return split_ws(kept)


def word_scores(toks, pos_words, neg_words, negators):
    wp = wn = 0
    for i, t in enumerate(toks):
        negated = i > 0 and toks[i - 1] in negators
        if t in pos_words:
            if negated:
                wn += 1
            else:
                wp += 1
        elif t in neg_words:
            if negated:
                wp += 1
            else:
                wn += 1
    return wp, wn


def score(text: str, lex) -> dict:
    c = clean(text)
    toks = tokens(c, lex["pos_emoji"] + lex["neg_emoji"] + lex["unrated_emoji"])
    wp, wn = word_scores(toks, set(lex["pos_words"]), set(lex["neg_words"]), set(lex["negators"]))
    pe = sum(text.count(e) for e in lex["pos_emoji"])
    ne = sum(text.count(e) for e in lex["neg_emoji"])
    e = 2 * (pe - ne)
    p = wp + max(e, 0)
    n = wn + max(-e, 0)
    if p > n:
        label, conf = "POSITIVE", round(p / (p + n + 1), 3)
    elif n > p:
        label, conf = "NEGATIVE", round(n / (p + n + 1), 3)
    else:
        label, conf = "NEUTRAL", 0.5
    return dict(cleaned=c, tokens=toks, word_positive=wp, word_negative=wn, positive_emoji=pe,
                negative_emoji=ne, positive_score=p, negative_score=n, emoji_score=e,
                sentiment=label, confidence=conf)


def lexicon_dict(rows) -> dict:
    lex = dict(pos_words=[], neg_words=[], negators=[], pos_emoji=[], neg_emoji=[],
               unrated_words=[], unrated_emoji=[])
    for term, kind, polarity in rows:
        if polarity is None and kind != "negator":
            lex["unrated_words" if kind == "word" else "unrated_emoji"].append(term)
            continue
        if kind == "word":
            lex["pos_words" if polarity == "POSITIVE" else "neg_words"].append(term)
        elif kind == "negator":
            lex["negators"].append(term)
        else:
            lex["pos_emoji" if polarity == "POSITIVE" else "neg_emoji"].append(term)
    return lex


def accepted(text) -> bool:
    return text is not None and 1 <= len(text) <= 500


def tags(cleaned: str, sigil: str) -> list[str]:
    """Words after '#' or '@' in a cleaned text, left to right, repeats kept."""
    out, i = [], 0
    while i < len(cleaned):
        if cleaned[i] == sigil:
            j = i + 1
            while j < len(cleaned) and is_word_char(cleaned[j]):
                j += 1
            if j > i + 1:
                out.append(cleaned[i + 1:j])
                i = j
                continue
        i += 1
    return out


def round_half_even(num: int, den: int, places: int) -> float:
    """Exact num / den rounded half to even at ``places`` decimals."""
    from fractions import Fraction
    return float(round(Fraction(num, den), places))
