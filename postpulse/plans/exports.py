"""Batch jobs around the deduplicated scored export and the export report.

The export keeps each post id once (its first record by log time, partition
and offset), cleans the text with the CSV profile, tags and scores it, and
writes ``key_word, tweet, likes, RTs, sentiment`` as CSV. The report reads
export lines back and summarises them per subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_csv
from ..operators import exports as E
from ..operators import messages as M
from ..operators import reports as R
from ..sources.csv_exports import read_export, read_export_lines, write_export
from ..sources.tables import read_feed, read_table
from ..storage import run_folder, write_table
from .feed import default_labels, default_rules, score_posts, scored_posts, scorer_for


def export_rows_from(posts: DataFrame, rules, scorer, *keep: str) -> DataFrame:
    """Export rows from engagement posts (columns of :func:`messages.dedup_by_id`), after the columns to ``keep``."""
    cleaned = posts.withColumn("tweet", clean_csv(F.col("text")))
    scored = score_posts(cleaned, rules, scorer, ["id_str"], text_col="tweet")
    return scored.select(*keep, "key_word", "tweet", F.col("favorite_count").alias("likes"),
                         F.col("retweet_count").alias("RTs"), "sentiment")


def deduplicated_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the deduplicated scored export, one per distinct ``id_str``."""
    first = M.dedup_by_id(read_feed(spark, tables_dir))
    return export_rows_from(first, default_rules(spark, tables_dir), scorer_for(spark, tables_dir))


def scored_export_backfill(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild the whole export in one run, replacing the output folder's contents.

    Returns the rows as read back from the written files.
    """
    path = output or run_folder(spark, "scored_export")
    write_export(deduplicated_export_rows(spark, tables_dir), path, mode="overwrite")
    return read_export(spark, path)


def feed_polarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: write the deduplicated export as CSV, then report on the written lines.

    The files are read back line by line and go through the same parser as
    :func:`polarity_report` (header skipped, subject folded, class checked).
    """
    path = run_folder(spark, "scored_export")
    write_export(deduplicated_export_rows(spark, tables_dir), path, mode="overwrite")
    subjects = E.ReportSubjects.from_ruleset(default_rules(spark, tables_dir))
    rows = E.scan_scored_lines(read_export_lines(spark, path), subjects, stored_once=True)
    return R.polarity_summary(rows, subjects.labels)


def deduplicated_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export rows without their texts.

    Records are scored before the first one of each id is chosen, so the
    shuffle by id carries a label, a class and two counters instead of a text.
    """
    posts = M.parse_engagement(read_feed(spark, tables_dir), "log_ts", dedup=False)
    rows = export_rows_from(posts, default_rules(spark, tables_dir), scorer_for(spark, tables_dir),
                            "id_str", *M.DELIVERY_ORDER).drop("tweet")
    return M.first_per_key(rows, "id_str", M.DELIVERY_ORDER)


def engagement_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.engagement_by_class(deduplicated_engagement(spark, tables_dir))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_like_quantiles(deduplicated_engagement(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_ids(scored_posts(spark, tables_dir), "id")


# ---------------------------------------------------------------- export lines

def scored_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.scan_scored_lines(read_table(spark, tables_dir, "export_lines"))


def sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    subjects = E.ReportSubjects()
    return R.histogram_by_subject(E.scan_scored_lines(read_table(spark, tables_dir, "export_lines"), subjects),
                                  subjects.labels)


def polarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subject totals of export lines; fails on a short line or a bad class."""
    subjects = E.ReportSubjects()
    rows = E.scan_scored_lines(read_table(spark, tables_dir, "export_lines"), subjects)
    return R.polarity_summary(rows, subjects.labels)


def print_report(report: DataFrame) -> list[str]:
    """Print the report lines (a handful: one per subject) and return them."""
    lines = [r["line"] for r in report.select("line").collect()]
    for line in lines:
        print(line)
    return lines


def export_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty export lines, written to a quarantine table and read back."""
    bad = E.validate_lines(read_table(spark, tables_dir, "export_lines"))
    return write_table(bad, run_folder(spark, "export_quarantine"))
