"""Sentence tables and post sentiment.

A post's class is the class of its longest sentence (UTF-16 length, the first
wins a tie), or 0 when the cleaned text has no sentence. The longest sentence
is chosen first and only that one is scored, so no work is spent on
sentences that cannot decide the result.

A scorer is any object with ``add_class(rows, sentence_col, out_col, key)``:
the lexicon scorer and the trained-model scorer both fit.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import EMPTY_CLASS, longest_sentence, split_sentences


class SentenceScorer(Protocol):
    def add_class(self, rows: DataFrame, sentence_col: str, out_col: str, key: list[str]) -> DataFrame: ...


def sentence_rows(posts: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per sentence: ``keep`` columns, ``pos`` (0-based) and ``sentence``."""
    return posts.select(*keep, F.posexplode(split_sentences(F.col(text_col))).alias("pos", "sentence"))


def with_longest_sentence(posts: DataFrame, text_col: str) -> DataFrame:
    """Add ``sentence`` (longest, null if none) and ``length`` (UTF-16 units, 0 if none)."""
    best = longest_sentence(split_sentences(F.col(text_col)))
    return posts.withColumn("_best", best).select(
        "*", F.col("_best.sentence").alias("sentence"), F.col("_best.length").alias("length")).drop("_best")


def with_message_sentiment(posts: DataFrame, text_col: str, scorer: SentenceScorer, key: list[str],
                           out_col: str = "sentiment") -> DataFrame:
    """Add ``out_col``: the class of the longest sentence of ``text_col``, 0 without one."""
    best = with_longest_sentence(posts, text_col)
    scored = scorer.add_class(best, "sentence", "_cls", key)
    return (scored.withColumn(out_col, F.coalesce(F.col("_cls"), F.lit(EMPTY_CLASS)).cast("int"))
            .drop("_cls", "sentence", "length"))
