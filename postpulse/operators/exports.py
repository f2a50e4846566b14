"""Operators over scored CSV exports read line by line.

An export file has the header ``key_word,tweet,likes,RTs,sentiment`` and one
unquoted comma-joined line per post. The report reads only field 1 (the
subject) and field 5 (the class), and must fail on a short line or a class
outside 0..4. Fields are counted as Java's ``String.split`` does: trailing
empty fields do not count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "key_word,tweet,likes,RTs,sentiment"
LINE_POSITION = ["file_name", "line_no"]


@dataclass(frozen=True)
class ReportSubjects:
    """How the report folds raw subject keys: one matched key, everything else the fallback."""
    key: str = "quorvel"
    label: str = "Quorvel"
    fallback: str = "Tessaly"

    @property
    def labels(self) -> list[str]:
        return [self.label, self.fallback]

    @classmethod
    def from_ruleset(cls, rules) -> "ReportSubjects":
        """The report's folding for exports tagged by a one-rule ruleset (such as ``default``)."""
        if len(rules.rules) != 1 or rules.fallback is None:
            raise ValueError("the report folds exactly one subject and a fallback")
        term, label = rules.rules[0]
        return cls(key=label.lower(), label=label, fallback=rules.fallback)

    def fold(self, raw_key: Column) -> Column:
        """Case-insensitive equality with the key, without trimming."""
        return F.when(F.lower(raw_key) == F.lit(self.key), F.lit(self.label)).otherwise(F.lit(self.fallback))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Rows with equal file name and line number are one line."""
    return lines.dropDuplicates(LINE_POSITION)


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, trailing empty fields not counted."""
    return F.size(_fields(F.regexp_replace(line, r",+\z", "")))


def class_field(line: Column) -> Column:
    """Field 5 as an int when it is 0..4 in plain decimal digits, else null."""
    raw = F.try_element_at(_fields(line), F.lit(5))
    value = F.when(F.regexp_like(raw, F.lit(r"^[0-9]+\z")), raw.try_cast("int"))
    return F.when(value.between(0, 4), value)


def line_problem(line_no: Column, line: Column) -> Column:
    """First problem of a line, or null: bad_header, short_line or bad_class."""
    return (F.when(line_no == 1, F.when(line != F.lit(HEADER), F.lit("bad_header")))
            .when(field_count(line) < 5, F.lit("short_line"))
            .when(class_field(line).isNull(), F.lit("bad_class")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Faulty lines with their first problem: ``file_name, line_no, line, problem``."""
    faulty = lines.withColumn("problem", line_problem(F.col("line_no"), F.col("line"))).where(F.col("problem").isNotNull())
    return dedup_lines(faulty.select("file_name", "line_no", "line", "problem"))


def scan_scored_lines(lines: DataFrame, subjects: ReportSubjects = ReportSubjects(), stored_once: bool = False) -> DataFrame:
    """Typed data lines ``file_name, line_no, raw_key, key_word, sentiment``.

    Lines that may be stored twice are reduced to one each after parsing, so no text is shuffled;
    ``stored_once`` says that there are no such copies, as in files just written.

    Header lines are skipped. A short line or a bad class fails the job with
    an error naming the file and line, as the report requires.
    """
    data = lines.where(F.col("line_no") > 1)
    fields = _fields(F.col("line"))
    where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    short = field_count(F.col("line")) < 5
    cls = class_field(F.col("line"))
    checked = (F.when(short, F.raise_error(F.concat(F.lit("short export line at "), where)))
               .when(cls.isNull(), F.raise_error(F.concat(F.lit("bad sentiment class at "), where)))
               .otherwise(cls))
    raw_key = F.element_at(fields, 1)
    parsed = data.select(
        "file_name", "line_no", raw_key.alias("raw_key"),
        subjects.fold(raw_key).alias("key_word"), checked.cast("int").alias("sentiment"))
    return parsed if stored_once else dedup_lines(parsed)
