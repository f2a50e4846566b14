"""Subject tagging by ordered substring rules.

A ruleset is an ordered list of ``(term, label)`` rules plus a fallback label
(the rule with a null term). The first rule, by ascending priority, whose
trimmed lower-cased term occurs in the lower-cased text gives the label.

Rules are configuration, collected once. A ruleset is compiled into one
``CASE WHEN``, a per-row JVM expression with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import first_matching_label

DEFAULT_RULESET = "default"


@dataclass(frozen=True)
class Ruleset:
    name: str
    rules: tuple[tuple[str, str], ...]
    fallback: str | None

    def label(self, text: Column) -> Column:
        """The label column for a text column."""
        return first_matching_label(text, list(self.rules), self.fallback)


def load_rulesets(rules: DataFrame) -> dict[str, Ruleset]:
    """Compile the rules table into rulesets.

    Rules with equal ruleset and priority are copies; one is kept.
    """
    rows = (rules.select("ruleset", "priority", "term", "label")
            .dropDuplicates(["ruleset", "priority"]).collect())
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["ruleset"], []).append(r)
    out = {}
    for name, items in by_name.items():
        items.sort(key=lambda r: r["priority"])
        fallback = next((r["label"] for r in items if r["term"] is None), None)
        ordered = tuple((r["term"].strip().lower(), r["label"]) for r in items if r["term"] is not None)
        out[name] = Ruleset(name, ordered, fallback)
    return out


def ruleset(rules: DataFrame, name: str = DEFAULT_RULESET) -> Ruleset:
    sets = load_rulesets(rules.where(F.col("ruleset") == name))
    if name not in sets:
        raise KeyError(f"no ruleset {name!r} in the rules table")
    return sets[name]


def tag_subject(rows: DataFrame, text_col: str, rules: Ruleset, out_col: str = "key_word") -> DataFrame:
    return rows.withColumn(out_col, rules.label(F.col(text_col)))


def tag_all_rulesets(rows: DataFrame, text_col: str, rulesets: dict[str, Ruleset]) -> DataFrame:
    """One row per input row and ruleset, with columns ``ruleset`` and ``key_word``.

    The rulesets become an array of per-row labels that is exploded, so the
    fan-out is bounded by the number of rulesets and nothing is joined.
    """
    labels = F.array(*[F.struct(F.lit(name).alias("ruleset"), rs.label(F.col(text_col)).alias("key_word"))
                       for name, rs in sorted(rulesets.items())])
    return rows.withColumn("_tag", F.explode(labels)).select("*", "_tag.*").drop("_tag")
