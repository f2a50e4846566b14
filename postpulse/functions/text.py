"""Text cleaning and matching expressions for post texts.

Two cleaning profiles exist because the live counting jobs and the CSV export
treat links and punctuation differently; one post can therefore get a
different subject or class under each profile. Both profiles use Java regular
expressions, which is what Spark's ``regexp_replace`` runs, so the semantics
below are exact:

* ``.`` matches any character except the line terminators LF, CR, U+0085,
  U+2028 and U+2029;
* ``\\s`` is space, tab, LF, VT, FF and CR, and ``\\S`` is anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link-like run: 'http' (case-sensitive), the shortest stretch of non-line-
# terminator characters, then one or more non-space characters. It also eats
# 'httpd-..' and a bare 'http' followed by a word, by design.
LINK_PATTERN = r"http.*?[\S]+"

# White space as the cleaning steps understand it.
WHITESPACE_RUN = r"\s+"

# Characters that would break an unquoted CSV line.
CSV_BREAKERS = '[,"\n]'

# Tokens for term matching: maximal runs of Unicode letters, digits and underscore.
TERM_TOKEN = r"[\p{L}\p{N}_]+"


def clean_stream(text: Column) -> Column:
    """Stream profile: each link-like run becomes one space; nothing else changes."""
    return F.regexp_replace(text, LINK_PATTERN, " ")


def clean_csv(text: Column) -> Column:
    """CSV profile, four steps in this order.

    1. remove link-like runs; 2. remove '#'; 3. collapse each white-space run to
    one space, without trimming; 4. turn each comma, double quote and LF into a
    space. Step 4 runs last, so double spaces can remain.
    """
    no_links = F.regexp_replace(text, LINK_PATTERN, "")
    no_hash = F.translate(no_links, "#", "")
    collapsed = F.regexp_replace(no_hash, WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, CSV_BREAKERS, " ")


def term_tokens(text: Column) -> Column:
    """Lower-cased word tokens used to match tracked terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_TOKEN), 0)


def normalise_term(term: Column) -> Column:
    """Terms are matched trimmed (spaces only) and lower-cased."""
    return F.lower(F.trim(term))


def first_matching_label(text: Column, rules: list[tuple[str, str]], fallback: str | None) -> Column:
    """Label of the first rule whose term is a substring of the lower-cased text.

    ``rules`` are ``(term, label)`` pairs in priority order, terms already
    trimmed and lower-cased. Lower-casing is Unicode's, so accented and
    full-width letters stay distinct from their plain forms.
    """
    lowered = F.lower(text)
    expr = None
    for term, label in rules:
        cond = F.contains(lowered, F.lit(term))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(fallback).cast("string")
    return expr.otherwise(F.lit(fallback).cast("string"))
