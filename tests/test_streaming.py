"""Streaming jobs over several micro-batches and restarts equal their batch results."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.plans import exports, feed
from postpulse.streaming import runs
from tests.helpers import copy_table, feed_rows, post, write_feed

# Posts made up for the tests: ids repeat across files, one position is stored twice.
FILE_1 = [post(1, "quorvel is good."), post(1, "quorvel is good."), post(2, "tessaly is bad.")]
FILE_2 = [post(1, "quorvel is good."), post(3, "quorvel is great! https://x.co/a")]
FILE_3 = [post(2, "tessaly is bad."), post(4, "Tessaly is terrible. Not good."), "not json", None]


@pytest.fixture
def landing(data_dir, scratch):
    folder = os.path.join(scratch, "landing")
    for name in ("subject_rules", "lexicon_terms", "tracked_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), folder, name)
    write_feed(folder, feed_rows(FILE_1, part_no=0) + feed_rows(FILE_1[:1], part_no=0),
               "feed_messages_1.parquet")
    write_feed(folder, feed_rows(FILE_2, part_no=1, minute=1), "feed_messages_2.parquet")
    return folder


def land_third_file(folder):
    write_feed(folder, feed_rows(FILE_3, part_no=2, minute=2), "feed_messages_3.parquet")


def as_counter(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_running_counts_survive_restart(spark, landing, scratch):
    root = os.path.join(scratch, "run")
    first = runs.live_sentiment_counts(spark, landing, root=root, files_per_batch=1)
    assert as_counter(first, ["key_word", "sentiment", "count"]) == as_counter(
        feed.sentiment_counts(spark, landing), ["key_word", "sentiment", "count"])
    land_third_file(landing)
    again = runs.live_sentiment_counts(spark, landing, root=root, files_per_batch=1)
    want = as_counter(feed.sentiment_counts(spark, landing), ["key_word", "sentiment", "count"])
    assert as_counter(again, ["key_word", "sentiment", "count"]) == want
    assert sum(c for (_, _, c) in want) == 7


def test_counts_with_dedup_count_each_id_once_across_restarts(spark, landing, scratch):
    root = os.path.join(scratch, "run")
    runs.stream_counts_with_dedup(spark, landing, root=root, files_per_batch=1)
    land_third_file(landing)
    got = runs.stream_counts_with_dedup(spark, landing, root=root, files_per_batch=1)
    assert sum(r["count"] for r in got.collect()) == 4


def test_dedup_stream_equals_batch_after_restart(spark, landing, scratch):
    root = os.path.join(scratch, "run")
    runs.stream_dedup_by_id(spark, landing, root=root, files_per_batch=1)
    land_third_file(landing)
    got = runs.stream_dedup_by_id(spark, landing, root=root, files_per_batch=1)
    cols = ["id_str", "text", "favorite_count", "retweet_count", "part_no", "msg_offset"]
    assert as_counter(got, cols) == as_counter(feed.dedup_by_id(spark, landing), cols)


def test_scored_export_stream_equals_backfill(spark, landing, scratch):
    root = os.path.join(scratch, "run")
    runs.deduplicated_scored_export(spark, landing, root=root, files_per_batch=1)
    land_third_file(landing)
    got = runs.deduplicated_scored_export(spark, landing, root=root, files_per_batch=1)
    cols = ["key_word", "tweet", "likes", "RTs", "sentiment"]
    assert as_counter(got, cols) == as_counter(exports.scored_export_backfill(spark, landing), cols)
    files = [os.path.join(d, f) for d, _, names in os.walk(os.path.join(root, "export"))
             for f in names if f.endswith(".csv")]
    assert files
    for path in files:
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "key_word,tweet,likes,RTs,sentiment"


def test_export_takes_a_bounded_number_of_records_at_a_time(spark, landing, scratch):
    # Posts made up for the test: one large file, then a second one after a restart that repeats some ids.
    root, cols = os.path.join(scratch, "run"), ["key_word", "tweet", "likes", "RTs", "sentiment"]
    for start, name in ((100, "feed_messages_4.parquet"), (330, "feed_messages_5.parquet")):
        posts = [post(k, f"quorvel number {k} is good.", favorite_count=start) for k in range(start, start + 250)]
        write_feed(landing, feed_rows(posts, part_no=5, start_offset=start * 10, minute=start), name)
        got = runs.deduplicated_scored_export(spark, landing, root=root)
        assert as_counter(got, cols) == as_counter(exports.scored_export_backfill(spark, landing), cols)
    slices = spark.read.parquet(os.path.join(root, "source", "slices", "cut-*"))
    sizes = [r["count"] for r in slices.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) == 100 and sum(sizes) == 506
    progress = spark.read.text(os.path.join(root, "checkpoint", "commits"))
    batches = {r[0] for r in progress.select(F.input_file_name()).distinct().collect()}
    assert len(batches) == len(sizes)


def test_export_plans_its_scoring_once_for_all_micro_batches(spark, landing, monkeypatch):
    planned, export_rows = [], runs.J.export_rows
    monkeypatch.setattr(runs.J, "export_rows", lambda *args: planned.append(1) or export_rows(*args))
    got = runs.deduplicated_scored_export(spark, landing, records_per_batch=2)
    assert got.count() == 3 and len(planned) == 1


def test_scored_records_and_parse_streams_have_no_loss_or_repeat(spark, landing, scratch):
    root_a, root_b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    runs.stream_scored_records(spark, landing, root=root_a, files_per_batch=1)
    runs.stream_parse_core(spark, landing, root=root_b, files_per_batch=1)
    land_third_file(landing)
    scored = runs.stream_scored_records(spark, landing, root=root_a, files_per_batch=1)
    typed = runs.stream_parse_core(spark, landing, root=root_b, files_per_batch=1)
    cols = ["part_no", "msg_offset", "id", "key_word", "sentiment"]
    assert as_counter(scored, cols) == as_counter(feed.scored_records(spark, landing), cols)
    assert as_counter(typed, ["part_no", "msg_offset", "id", "text"]) == as_counter(
        feed.parse_core_tweets(spark, landing), ["part_no", "msg_offset", "id", "text"])
    quarantined = spark.read.parquet(os.path.join(root_b, "quarantine"))
    assert sorted(r["reason"] for r in quarantined.collect()) == ["invalid_json", "null_value"]


def test_published_count_updates_reduce_to_counts(spark, landing, scratch):
    root = os.path.join(scratch, "run")
    got = runs.latest_counts_from_updates(spark, landing, root=root, files_per_batch=1)
    want = as_counter(feed.sentiment_counts(spark, landing), ["key_word", "sentiment", "count"])
    assert as_counter(got, ["key_word", "sentiment", "count"]) == want
    topic = spark.read.parquet(os.path.join(root, "sentiment-analysis-result"))
    assert topic.count() >= len(want)


def test_stream_report_and_filters(spark, landing, scratch):
    land_third_file(landing)
    report = runs.stream_polarity_report(spark, landing, files_per_batch=1)
    want = exports.feed_polarity_report(spark, landing)
    assert as_counter(report, want.columns) == as_counter(want, want.columns)
    ingested = runs.filtered_ingest(spark, landing, files_per_batch=1)
    assert ingested.count() == 7
    replayed = runs.topic_replay(spark, landing, files_per_batch=1)
    assert replayed.count() == 9


def test_bounded_position_state_gives_the_same_counts(spark, landing, scratch):
    from postpulse.plans.feed import default_rules, scorer_for
    from postpulse.sources.tables import read_feed_stream
    from postpulse.streaming import jobs as J
    land_third_file(landing)
    stream = read_feed_stream(spark, landing, 1)
    counts = J.running_counts(J.scored_record_stream(stream, default_rules(spark, landing),
                                                     scorer_for(spark, landing), position_horizon="1 hour"))
    log = os.path.join(scratch, "log")
    J.start_update_log(counts, log, os.path.join(scratch, "ck"), {"availableNow": True}).awaitTermination()
    got = J.latest_from_log(spark.read.parquet(log), ["key_word", "sentiment"])
    want = feed.sentiment_counts(spark, landing)
    assert as_counter(got, ["key_word", "sentiment", "count"]) == as_counter(want, ["key_word", "sentiment", "count"])


def test_console_sink_runs_every_micro_batch(spark, landing, scratch):
    from postpulse.plans.feed import default_rules, scorer_for
    from postpulse.sources.tables import read_feed_stream
    from postpulse.streaming import jobs as J
    counts = J.running_counts(J.scored_record_stream(read_feed_stream(spark, landing, 1),
                                                     default_rules(spark, landing), scorer_for(spark, landing)))
    q = J.start_console(counts, os.path.join(scratch, "ck"), {"availableNow": True})
    q.awaitTermination()
    progress = q.recentProgress
    assert len(progress) == 2
    assert sum(p["numInputRows"] for p in progress) == 6
    assert "Console" in progress[-1]["sink"]["description"]


def test_kafka_options():
    from postpulse.sources.topics import kafka_sink_options, kafka_source_options
    src = kafka_source_options("broker:9092", "social-posts", max_records_per_trigger=100, min_partitions=48,
                               group_id_prefix="sentiment-export")
    assert src == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "social-posts",
                   "startingOffsets": "earliest", "maxOffsetsPerTrigger": "100", "minPartitions": "48",
                   "groupIdPrefix": "sentiment-export"}
    sink = kafka_sink_options("broker:9092", "sentiment-analysis-result")
    assert sink["topic"] == "sentiment-analysis-result"
    assert sink["kafka.enable.idempotence"] == "true" and sink["kafka.acks"] == "all"
    assert sink["kafka.max.in.flight.requests.per.connection"] == "5"
    assert sink["kafka.compression.type"] == "snappy" and sink["kafka.linger.ms"] == "20"
    assert sink["kafka.batch.size"] == "32768"


def test_hourly_stream_equals_batch_when_lateness_covers_the_delay(spark, data_dir, scratch):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    from postpulse.plans.feed import default_rules, hourly_sentiment_counts, scorer_for
    from postpulse.sources.tables import read_feed_stream
    from postpulse.streaming import jobs as J
    src = os.path.join(data_dir, "sf0.001")
    folder = os.path.join(scratch, "landing")
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(src, folder, name)
    table = pq.read_table(os.path.join(src, "feed_messages.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("log_ts", "ascending")]))
    third = table.num_rows // 3
    for i, (lo, hi) in enumerate([(0, third), (third, 2 * third), (2 * third, table.num_rows)]):
        path = os.path.join(folder, f"feed_messages_{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_800_000_000 + i, 1_800_000_000 + i))
    counts = J.hourly_counts_stream(read_feed_stream(spark, folder, 1), default_rules(spark, folder),
                                    scorer_for(spark, folder), lateness="49 hours")
    log = os.path.join(scratch, "log")
    J.start_update_log(counts, log, os.path.join(scratch, "ck"), {"availableNow": True}).awaitTermination()
    got = J.latest_from_log(spark.read.parquet(log), ["hour", "key_word", "sentiment"])
    want = hourly_sentiment_counts(spark, folder).where("hour IS NOT NULL")
    cols = ["hour", "key_word", "sentiment", "count"]
    assert as_counter(got, cols) == as_counter(want, cols)


def test_feed_written_as_a_folder_streams_too(spark, data_dir, scratch):
    folder = os.path.join(scratch, "tables")
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), folder, name)
    feed_df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "feed_messages.parquet"))
    feed_df.repartition(3).write.parquet(os.path.join(folder, "feed_messages.parquet"))
    got = runs.live_sentiment_counts(spark, folder)
    want = feed.sentiment_counts(spark, folder)
    assert as_counter(got, ["key_word", "sentiment", "count"]) == as_counter(want, ["key_word", "sentiment", "count"])


def test_totals_follow_a_first_record_that_lands_late(spark, data_dir, scratch):
    """Files land in reverse log order and the copies of a post differ in text (made up for the test)."""
    folder = os.path.join(scratch, "landing")
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), folder, name)
    write_feed(folder, feed_rows([post(1, "tessaly is bad."), post(2, "quorvel is good.")], part_no=1, minute=9),
               "feed_messages_1.parquet")
    write_feed(folder, feed_rows([post(1, "quorvel is good.")], part_no=0, minute=5), "feed_messages_2.parquet")
    write_feed(folder, feed_rows([post(1, "quorvel is here."), post(3, "quorvel is good.")], part_no=2, minute=1),
               "feed_messages_3.parquet")
    counts = runs.stream_counts_with_dedup(spark, folder, files_per_batch=1)
    first = feed.score_posts(feed.dedup_by_id(spark, folder), feed.default_rules(spark, folder),
                             feed.scorer_for(spark, folder), ["id_str"])
    want = as_counter(first.groupBy("key_word", "sentiment").count(), ["key_word", "sentiment", "count"])
    assert as_counter(counts, ["key_word", "sentiment", "count"]) == want
    report, batch = runs.stream_polarity_report(spark, folder, files_per_batch=1), exports.feed_polarity_report(spark, folder)
    assert as_counter(report, batch.columns) == as_counter(batch, batch.columns)


def test_jobs_take_another_source_and_trigger(spark, landing):
    stream = spark.readStream.schema(spark.read.parquet(os.path.join(landing, "feed_messages_1.parquet")).schema).parquet(
        os.path.join(landing, "feed_messages_1*"))
    counts = runs.live_counts_to_topic(spark, landing, feed=stream, trigger={"once": True})
    assert sum(r["count"] for r in counts.collect()) == 3
