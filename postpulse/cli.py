"""Command line: run one job over a tables folder and show or save its result.

    python -m postpulse.cli sentiment_counts /data/landed --show 20
    python -m postpulse.cli scored_export_backfill /data/landed --out /data/reports/export.parquet

Settings such as the master, ``spark.checkpoint.dir`` and shuffle partitions
come from ``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import exports, feed, model, opinions, ratings, trends
from .streaming import runs

JOBS = {
    **{name: getattr(feed, name) for name in [
        "payload_decode", "dedup_by_position", "parse_core_tweets", "parse_engagement_tweets",
        "message_kind_census", "quarantine_bad_messages", "dedup_by_id", "redelivered_ids",
        "tracked_term_filter", "clean_stream_profile", "clean_csv_profile", "ruleset_subject_tagging",
        "sentence_split", "sentence_scores", "longest_sentence", "message_sentiment", "scored_records",
        "sentiment_counts", "sentence_class_counts", "ruleset_sentiment_counts", "empty_after_cleaning",
        "profile_disagreements", "count_update_encoding", "polarity_from_counts", "lexicon_confusion",
        "hourly_sentiment_counts", "top_senders_by_subject"]},
    "tag_subject": feed.tag_subject_job,
    "effective_lexicon": feed.effective_lexicon_job,
    **{name: getattr(opinions, name) for name in [
        "negative_surge_watch", "account_polarity_report", "account_opinion_shifts", "subject_issue_words",
        "named_subject_sentiment", "repeated_texts", "coordinated_accounts"]},
    **{name: getattr(ratings, name) for name in ["lexicon_gaps", "human_corrected_counts"]},
    **{name: getattr(trends, name) for name in ["subject_sentiment_trend", "landed_offset_ranges"]},
    **{name: getattr(exports, name) for name in [
        "scored_export_backfill", "feed_polarity_report", "engagement_by_sentiment",
        "approx_engagement_quantiles", "approx_distinct_counts", "scored_csv_scan", "sentiment_histogram",
        "polarity_report", "export_validation"]},
    **{name: getattr(model, name) for name in [
        "sentiment_model_training", "model_confusion", "model_message_sentiment", "model_sentiment_counts"]},
    **{name: getattr(runs, name) for name in [
        "stream_parse_core", "stream_scored_records", "live_sentiment_counts", "live_counts_to_topic",
        "latest_counts_from_updates", "stream_counts_with_dedup", "stream_dedup_by_id",
        "deduplicated_scored_export", "stream_polarity_report", "approx_stream_distinct_counts",
        "filtered_ingest", "topic_replay", "model_scored_export", "current_scored_posts", "top_posts_by_subject",
        "stream_counts_with_dedup", "stream_dedup_by_id", "stream_polarity_report"]},
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.job in ("polarity_report", "feed_polarity_report", "stream_polarity_report", "polarity_from_counts"):
        exports.print_report(result)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
