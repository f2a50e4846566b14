"""Sentence and sentiment expressions.

A post's sentiment is the five-point class (0 very negative .. 4 very
positive) of its longest sentence. Everything here is a built-in Spark
expression (regular expressions and higher-order array functions), so scoring
runs in the JVM without Python and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, LF, VT, FF, CR) around a text.
_OUTER_WHITESPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"

# A sentence ends after '.', '!' or '?' followed by white space; the white space is dropped.
SENTENCE_BREAK = r"(?<=[.!?])[ \t\n\x0B\f\r]+"

# Scoring tokens: maximal runs of Unicode letters and apostrophes.
WORD_TOKEN = r"[\p{L}']+"

# Class of a post whose cleaned text has no sentence at all.
EMPTY_CLASS = 0
NEUTRAL_CLASS = 2


def strip_outer_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def split_sentences(text: Column) -> Column:
    """Ordered sentences of a text; an empty array for blank text, null for null."""
    pieces = F.split(strip_outer_whitespace(text), SENTENCE_BREAK, -1)
    return F.filter(pieces, lambda s: s != F.lit(""))


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def longest_sentence(sentences: Column) -> Column:
    """Struct ``(sentence, length)`` of the longest sentence; the first wins a tie.

    The fold starts from ``(null, 0)`` and replaces only on a strictly greater
    UTF-16 length, so a text without sentences gives ``(null, 0)``.
    """
    start = F.struct(F.lit(None).cast("string").alias("sentence"), F.lit(0).alias("length"))
    measured = F.transform(sentences, lambda s: F.struct(s.alias("sentence"), utf16_length(s).alias("length")))
    return F.aggregate(measured, start, lambda acc, x: F.when(x["length"] > acc["length"], x).otherwise(acc))


def word_tokens(sentence: Column) -> Column:
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD_TOKEN), 0)


def sentence_class(tokens: Column, words: dict[int, list[str]], negators: list[str]) -> Column:
    """Five-point class of one sentence's tokens.

    ``tokens`` must be a column (see :func:`word_tokens`), not an expression:
    it is read once per token to find the predecessor. ``words`` has the words
    of each weight, which are looked up in one hash set per weight. Each token
    adds its weight (0 if absent); a token directly after a negator adds the
    negated weight. The class is 2 + the sum clamped to -2..2.
    """

    def signed(token: Column, i: Column) -> Column:
        weight = F.lit(0)
        for value, members in sorted(words.items()):
            weight = F.when(token.isin(members), F.lit(value)).otherwise(weight)
        if not negators:
            return weight
        negated = F.coalesce((i > 0) & F.try_element_at(tokens, i).isin(negators), F.lit(False))
        return F.when(negated, -weight).otherwise(weight)

    total = F.aggregate(F.transform(tokens, signed), F.lit(0), lambda acc, x: acc + x)
    return clamp_class(total)


def clamp_class(total: Column) -> Column:
    """2 + total clamped to -2..2, as an int."""
    return (F.lit(NEUTRAL_CLASS) + F.greatest(F.lit(-2), F.least(F.lit(2), total))).cast("int")
