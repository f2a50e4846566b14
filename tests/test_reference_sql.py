"""Batch and streaming jobs agree with the independent DuckDB reference SQL."""

import os

import pytest

from postpulse.plans import exports, feed, opinions, ratings
from postpulse.plans.reference_sql import reference_sql
from postpulse.streaming import runs
from postpulse.testing.compare import diff, duckdb_for, rows_of_spark, rows_of_sql

JOBS = {
    "parse_core_tweets": feed.parse_core_tweets,
    "parse_engagement_tweets": feed.parse_engagement_tweets,
    "message_kind_census": feed.message_kind_census,
    "quarantine_bad_messages": feed.quarantine_bad_messages,
    "dedup_by_id": feed.dedup_by_id,
    "redelivered_ids": feed.redelivered_ids,
    "tracked_term_filter": feed.tracked_term_filter,
    "clean_stream_profile": feed.clean_stream_profile,
    "clean_csv_profile": feed.clean_csv_profile,
    "tag_subject": feed.tag_subject_job,
    "effective_lexicon": feed.effective_lexicon_job,
    "sentence_split": feed.sentence_split,
    "sentence_scores": feed.sentence_scores,
    "longest_sentence": feed.longest_sentence,
    "message_sentiment": feed.message_sentiment,
    "scored_records": feed.scored_records,
    "sentiment_counts": feed.sentiment_counts,
    "count_update_encoding": feed.count_update_encoding,
    "polarity_from_counts": feed.polarity_from_counts,
    "empty_after_cleaning": feed.empty_after_cleaning,
    "scored_export_backfill": exports.scored_export_backfill,
    "engagement_by_sentiment": exports.engagement_by_sentiment,
    "feed_polarity_report": exports.feed_polarity_report,
    "scored_csv_scan": exports.scored_csv_scan,
    "sentiment_histogram": exports.sentiment_histogram,
    "polarity_report": exports.polarity_report,
    "lexicon_confusion": feed.lexicon_confusion,
    "payload_decode": feed.payload_decode,
    "dedup_by_position": feed.dedup_by_position,
    "ruleset_subject_tagging": feed.ruleset_subject_tagging,
    "ruleset_sentiment_counts": feed.ruleset_sentiment_counts,
    "sentence_class_counts": feed.sentence_class_counts,
    "profile_disagreements": feed.profile_disagreements,
    "export_validation": exports.export_validation,
    "hourly_sentiment_counts": feed.hourly_sentiment_counts,
    "top_senders_by_subject": feed.top_senders_by_subject,
    "negative_surge_watch": opinions.negative_surge_watch,
    "account_polarity_report": opinions.account_polarity_report,
    "account_opinion_shifts": opinions.account_opinion_shifts,
    "subject_issue_words": opinions.subject_issue_words,
    "named_subject_sentiment": opinions.named_subject_sentiment,
    "repeated_texts": opinions.repeated_texts,
    "coordinated_accounts": opinions.coordinated_accounts,
    "lexicon_gaps": ratings.lexicon_gaps,
    "human_corrected_counts": ratings.human_corrected_counts,
}
STREAM_JOBS = {
    "live_sentiment_counts": runs.live_sentiment_counts,
    "stream_parse_core": runs.stream_parse_core,
    "stream_scored_records": runs.stream_scored_records,
    "stream_dedup_by_id": runs.stream_dedup_by_id,
    "deduplicated_scored_export": runs.deduplicated_scored_export,
    "stream_polarity_report": runs.stream_polarity_report,
    "latest_counts_from_updates": runs.latest_counts_from_updates,
    "stream_counts_with_dedup": runs.stream_counts_with_dedup,
    "live_counts_to_topic": runs.live_counts_to_topic,
    "filtered_ingest": runs.filtered_ingest,
    "topic_replay": runs.topic_replay,
    "current_scored_posts": runs.current_scored_posts,
}
SQL = reference_sql()


def test_every_reference_query_has_a_job():
    assert set(SQL) == set(JOBS) | set(STREAM_JOBS)


def _check(spark, tables_dir, name, job):
    con = duckdb_for(tables_dir)
    problem = diff(rows_of_spark(job(spark, tables_dir)), rows_of_sql(con, SQL[name]))
    assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_job_matches_sql(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.01"), name, JOBS[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_job_matches_sql_on_odd_rows(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "odd"), name, JOBS[name])


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_job_final_result_matches_sql(spark, data_dir, name, folder):
    _check(spark, os.path.join(data_dir, folder), name, STREAM_JOBS[name])
