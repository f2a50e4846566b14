"""The lexicon scorer: resolve the raw lexicon table and score sentences with it.

The raw table has case variants, padded terms, revisions and the same word in
several languages. :func:`effective_lexicon` resolves it to one weight per
normalised word and one row per negator.

The resolved lexicon is collected once and becomes hash-set tests inside the
scoring expression, whatever its size: every sentence is scored by built-in
array functions in the task that holds it, in batch and in streams alike.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import sentence_class, word_tokens


def effective_lexicon(raw: DataFrame) -> DataFrame:
    """One row per normalised ``(term, kind)``: the latest entry wins, then the largest weight.

    Terms are stripped of outer white space and lower-cased; rows without a
    weight are ignored. Multi-word and hyphenated terms stay although no
    scoring token can equal them.
    """
    norm = raw.select(
        F.lower(F.regexp_replace("term", r"^\s+|\s+\z", "")).alias("term"),
        "kind", "weight", "added_at",
    ).where(F.col("weight").isNotNull())
    latest = F.max_by(F.col("weight"), F.struct("added_at", "weight"))
    return norm.groupBy("term", "kind").agg(latest.alias("weight"))


class LexiconScorer:
    """Scores sentences on the five-point scale from an effective lexicon."""

    def __init__(self, lexicon: DataFrame):
        self.words: dict[int, list[str]] = defaultdict(list)
        self.negators: list[str] = []
        for row in lexicon.select("term", "kind", "weight").collect():
            if row["kind"] == "negator":
                self.negators.append(row["term"])
            elif row["kind"] == "word" and row["weight"]:
                self.words[int(row["weight"])].append(row["term"])

    @classmethod
    def from_raw(cls, raw: DataFrame) -> "LexiconScorer":
        return cls(effective_lexicon(raw))

    def add_class(self, rows: DataFrame, sentence_col: str, out_col: str, key: list[str]) -> DataFrame:
        """Add ``out_col``: the class of ``sentence_col`` (null sentence gives null). ``key`` is not needed here."""
        tokens = rows.withColumn("_tokens", word_tokens(F.col(sentence_col)))
        found = sentence_class(F.col("_tokens"), self.words, self.negators)
        return tokens.withColumn(out_col, F.when(F.col(sentence_col).isNotNull(), found)).drop("_tokens")
