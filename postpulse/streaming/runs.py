"""Streaming jobs, each a function of ``(spark, tables_dir, **options)``.

By default the feed folder is read as a file stream from its start (every
Parquet file named ``feed_messages*.parquet``) and processed with
``trigger(availableNow=True)``: the job consumes everything that has landed,
in as many micro-batches as the source gives, and stops. Starting it again
on the same checkpoint resumes after the last committed batch. Each function
returns the job's final result as a batch DataFrame read from what the job
wrote, so the result is exactly what a downstream reader would see.

Options of every job (see :class:`Run`): ``root`` resumes an earlier run,
``files_per_batch`` bounds a micro-batch by landed files and
``records_per_batch`` by records, ``feed`` is another
source with the landed-record columns, such as
:func:`postpulse.sources.topics.read_kafka_stream`, and ``trigger`` another
trigger, such as ``{"processingTime": "10 seconds"}``. With a trigger that
never ends, a job runs until it is stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import split_sentences
from ..functions.text import clean_csv
from ..operators import messages as M
from ..operators import reports as R
from ..operators.scoring import with_message_sentiment
from ..operators.subjects import tag_subject
from ..plans.feed import default_labels, default_rules, scorer_for
from ..sources.csv_exports import read_export, write_export
from ..sources.tables import read_feed_stream, read_slices, read_table, start_record_slices
from ..sources.topics import TopicFolder
from ..storage import run_folder
from . import jobs as J
from .keyed import KeyedTable
from .state import FirstRecordLog, RunningTotals, new_first_records

GROUPS = ["key_word", "sentiment"]

#: Records that the scored export takes at a time unless a run says otherwise.
EXPORT_RECORDS = 100
#: Micro-batches bounded below this need no more than one partition of state.
RECORDS_PER_PARTITION = 10_000


class Run:
    """Source, trigger and folders of one run: checkpoints, outputs and topic folders live under one root."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, root: str | None = None,
                 files_per_batch: int | None = None, records_per_batch: int | None = None,
                 feed: DataFrame | None = None, trigger: dict | None = None):
        self.spark, self.tables_dir = spark, tables_dir
        self.root = root or run_folder(spark, job)
        self.trigger = trigger or {"availableNow": True}
        if feed is None and records_per_batch:
            folder = self.path("source")
            slicing = start_record_slices(spark, tables_dir, folder, records_per_batch, self.trigger, files_per_batch)
            if "availableNow" in self.trigger:
                slicing.awaitTermination()
            feed = read_slices(spark, folder)
        self.feed = read_feed_stream(spark, tables_dir, files_per_batch) if feed is None else feed
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if records_per_batch:
            self.partitions = min(self.partitions, 1 + records_per_batch // RECORDS_PER_PARTITION)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def rules_and_scorer(self):
        return default_rules(self.spark, self.tables_dir), scorer_for(self.spark, self.tables_dir)

    def scored(self) -> DataFrame:
        return J.scored_record_stream(self.feed, *self.rules_and_scorer())

    def each_batch(self, stream: DataFrame, write, mode: str = "append") -> None:
        """Hand every micro-batch to ``write(batch, batch_id)`` until the trigger ends."""
        conf, name = self.spark.conf, "spark.sql.shuffle.partitions"
        before = conf.get(name)
        # A query keeps the settings that it starts with.
        conf.set(name, str(self.partitions))
        try:
            query = (stream.writeStream.outputMode(mode).option("checkpointLocation", self.path("checkpoint"))
                     .foreachBatch(write).trigger(**self.trigger).start())
        finally:
            conf.set(name, before)
        query.awaitTermination()

    def counts(self, counts: DataFrame, print_updates: bool = False, publish=None) -> DataFrame:
        log = self.path("updates")
        J.start_update_log(counts, log, self.path("checkpoint"), self.trigger, print_updates, publish).awaitTermination()
        return J.latest_from_log(self.spark.read.parquet(log), GROUPS)


def stream_parse_core(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Typed posts and quarantined records, appended once each; returns the typed table."""
    run = Run(spark, tables_dir, "stream_parse_core", **options)
    fields = M.core_fields(run.feed, *M.POSITION, "log_ts")
    fields = fields.withColumn("reason", M.quarantine_reason(fields))
    # Only quarantined records keep their payload, so no text crosses the shuffle twice.
    payload = F.when(F.col("reason").isNotNull(), F.col("text_value"))
    text = F.when(F.col("reason").isNull(), F.col("text"))
    records = fields.select(*M.POSITION, "log_ts", "created_at", "id", text.alias("text"), payload.alias("value"),
                            "reason").dropDuplicates(M.POSITION)
    typed_dir, bad_dir = run.path("typed_posts"), run.path("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("reason").isNull())
         .select("part_no", "msg_offset", "created_at", "id", "text")
         .write.mode("overwrite").parquet(J.batch_folder(typed_dir, batch_id)))
        (batch.where(F.col("reason").isNotNull())
         .select("part_no", "msg_offset", "log_ts", "value", "reason")
         .write.mode("overwrite").parquet(J.batch_folder(bad_dir, batch_id)))
        batch.unpersist()

    run.each_batch(records, write)
    return spark.read.parquet(typed_dir).drop("batch")


def stream_scored_records(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Scored records appended to a table."""
    run = Run(spark, tables_dir, "stream_scored_records", **options)
    J.start_file_sink(run.scored(), "parquet", run.path("scored"), run.path("checkpoint"), run.trigger).awaitTermination()
    return spark.read.parquet(run.path("scored"))


def live_sentiment_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Running counts per subject and class, changed groups printed each micro-batch."""
    run = Run(spark, tables_dir, "live_sentiment_counts", **options)
    return run.counts(J.running_counts(run.scored()), print_updates=True)


def live_counts_to_topic(spark: SparkSession, tables_dir: str, topic=None, **options) -> DataFrame:
    """Running counts published as ``key_word,sentiment,count`` updates to a topic.

    ``topic`` is a :class:`~postpulse.sources.topics.KafkaTopic` or a
    :class:`~postpulse.sources.topics.TopicFolder`; by default a folder named
    after the result topic in the run folder.
    """
    run = Run(spark, tables_dir, "live_counts_to_topic", **options)
    topic = topic or TopicFolder(run.path("sentiment-analysis-result"))
    counts = J.running_counts(run.scored()).withColumn(
        "value", R.encode_count_update(F.col("key_word"), F.col("sentiment"), F.col("count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic.publish(batch.select("value"), batch_id)

    return run.counts(counts, publish=publish).select("key_word", "sentiment", "count", "value")


def latest_counts_from_updates(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    """Consume the result topic's update log and keep the largest count per group."""
    root = root or run_folder(spark, "latest_counts_from_updates")
    topic = TopicFolder(os.path.join(root, "sentiment-analysis-result"))
    live_counts_to_topic(spark, tables_dir, topic, root=os.path.join(root, "producer"), **options)
    return J.latest_counts(J.parse_count_updates(topic.read(spark)))


def stream_counts_with_dedup(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Running counts where each post id counts once, as its first record is classed.

    Each micro-batch emits the changed groups with their cumulative counts
    to an update log; the result is the latest count of every group. When an
    earlier record of an id arrives late, the counts are corrected.
    """
    run = Run(spark, tables_dir, "stream_counts_with_dedup", **options)
    totals = RunningTotals(spark, run.path("totals"), GROUPS)
    first = FirstRecordLog(spark, run.path("first"), "id", GROUPS)
    log = run.path("updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = totals.advance(first.changes(batch, batch_id), batch_id)
        changed.write.mode("overwrite").parquet(J.batch_folder(log, batch_id))

    run.each_batch(J.first_scored_posts(run.feed, *run.rules_and_scorer()), write, "update")
    return J.latest_from_log(spark.read.parquet(log), GROUPS).where("count > 0")


def stream_polarity_report(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The whole per-subject report after every micro-batch, corrected for late first records; returns the last one."""
    run = Run(spark, tables_dir, "stream_polarity_report", **options)
    labels = default_labels(spark, tables_dir)
    totals = RunningTotals(spark, run.path("totals"), GROUPS)
    first = FirstRecordLog(spark, run.path("first"), "id_str", GROUPS)
    reports = run.path("reports")

    def write(batch: DataFrame, batch_id: int) -> None:
        totals.advance(first.changes(batch, batch_id), batch_id)
        report = R.polarity_summary(totals.snapshot(batch_id), labels, weight=F.col("count"))
        report.write.mode("overwrite").parquet(J.batch_folder(reports, batch_id))

    run.each_batch(J.first_scored_exports(run.feed, *run.rules_and_scorer()), write, "update")
    all_reports = spark.read.parquet(reports)
    last = all_reports.agg(F.max("batch")).first()[0]
    return all_reports.where(F.col("batch") == last).drop("batch")


def stream_dedup_by_id(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Append each post id's first record once to a table, across micro-batches and restarts."""
    run = Run(spark, tables_dir, "stream_dedup_by_id", **options)
    table = run.path("first_records")

    def write(batch: DataFrame, batch_id: int) -> None:
        (new_first_records(batch, "id_str")
         .select("id_str", "text", "favorite_count", "retweet_count", "part_no", "msg_offset")
         .write.mode("overwrite").parquet(J.batch_folder(table, batch_id)))

    run.each_batch(J.first_engagement_posts(run.feed), write, "update")
    return spark.read.parquet(table).drop("batch")


def _export(run: Run, scorer) -> DataFrame:
    rules, out = default_rules(run.spark, run.tables_dir), run.path("export")
    # Scored as part of the stream: rows scored in ``write`` would be planned anew for every micro-batch.
    rows = J.export_rows(new_first_records(J.first_engagement_posts(run.feed), "id_str"), rules, scorer)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_export(batch, J.batch_folder(out, batch_id), mode="overwrite")

    run.each_batch(rows, write, "update")
    return read_export(run.spark, out)


def deduplicated_scored_export(spark: SparkSession, tables_dir: str, records_per_batch: int | None = EXPORT_RECORDS, **options) -> DataFrame:
    """Append the deduplicated scored export as CSV part files; returns the rows read back.

    A micro-batch takes ``records_per_batch`` records at most, so that exported
    rows appear soon and little is repeated after a failure; a backlog is worked
    off faster with a higher bound, or None for whole landed files.

    Each micro-batch's rows go to ``export/batch=<id>/`` as CSV with a
    header; a replayed batch replaces its own files.
    """
    run = Run(spark, tables_dir, "deduplicated_scored_export", records_per_batch=records_per_batch, **options)
    return _export(run, scorer_for(spark, tables_dir))


def model_scored_export(spark: SparkSession, tables_dir: str, model_dir: str | None = None, **options) -> DataFrame:
    """The streaming deduplicated export scored by the trained model instead of the lexicon.

    The model saved in ``model_dir`` is loaded once for the stream; without
    one it is trained and saved first.
    """
    from ..plans.model import trained_scorer
    return _export(Run(spark, tables_dir, "model_scored_export", **options), trained_scorer(spark, tables_dir, model_dir))


def current_scored_posts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The live table of scored posts: each post as its newest record has it, without deleted posts.

    The result is the same for any arrival order; a post that arrives after its
    delete notice stays deleted. Posts are scored when a micro-batch writes them.
    """
    run = Run(spark, tables_dir, "current_scored_posts", **options)
    rules, scorer = run.rules_and_scorer()
    table = KeyedTable(spark, run.path("posts"), "id_str", "at")

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = table.newest(batch).select("id_str", "at", "deleted", "row.*")
        cleaned = newest.withColumn("tweet", clean_csv(F.col("text")))
        scored = with_message_sentiment(tag_subject(cleaned, "tweet", rules), "tweet", scorer, ["id_str"])
        row = F.when(F.col("text").isNotNull(), F.struct("key_word", "tweet", "likes", "RTs", "sentiment"))
        table.append(scored.select("id_str", "at", "deleted", row.alias("row")), batch_id)

    run.each_batch(J.post_changes(run.feed), write)
    return table.current().select("id_str", "key_word", "tweet", "likes", "RTs", "sentiment", F.col("at.log_ts").alias("updated_at"))


def top_posts_by_subject(spark: SparkSession, tables_dir: str, k: int = 10, **options) -> DataFrame:
    """Per subject, the ``k`` negative and the ``k`` positive posts with the most likes and retweets.

    Taken from the live table, so deleted posts are gone and counters are the
    newest. A post without a sentence has no opinion and is left out.
    """
    posts = current_scored_posts(spark, tables_dir, **options).where(F.size(split_sentences(F.col("tweet"))) > 0)
    side = F.when(F.col("sentiment") < 2, "negative").when(F.col("sentiment") > 2, "positive")
    engagement = F.coalesce(F.col("likes").cast("bigint"), F.lit(0)) + F.coalesce(F.col("RTs").cast("bigint"), F.lit(0))
    sides = posts.where(side.isNotNull()).select(F.struct("key_word", side.alias("side")).alias("list"), "id_str", "tweet", engagement.alias("engagement"))
    return R.top_per_group(sides, "list", "id_str", "engagement", k).select("list.*", F.col("rank").cast("int").alias("rank"), "id_str", "tweet", "engagement")


def approx_stream_distinct_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Estimated distinct post ids per subject and class, one sketch of state for each group."""
    run = Run(spark, tables_dir, "approx_stream_distinct_counts", **options)
    return run.counts(J.approx_distinct_stream(run.feed, *run.rules_and_scorer()))


def filtered_ingest(spark: SparkSession, tables_dir: str, topic=None, **options) -> DataFrame:
    """Publish payloads of records that mention a tracked term, unchanged and without key."""
    run = Run(spark, tables_dir, "filtered_ingest", **options)
    topic = topic or TopicFolder(run.path("input-topic"))
    terms = M.tracked_terms_list(read_table(spark, tables_dir, "tracked_terms"))
    log = run.path("published")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = J.batch_folder(log, batch_id)
        batch.select("part_no", "msg_offset", "value").write.mode("overwrite").parquet(path)
        topic.publish(spark.read.parquet(path).select("value"), batch_id)

    run.each_batch(J.tracked_feed_stream(run.feed, terms), write)
    return spark.read.parquet(log).drop("batch")


def topic_replay(spark: SparkSession, tables_dir: str, topic=None, **options) -> DataFrame:
    """Republish every landed record once, in offset order within each source partition.

    A topic folder keeps offsets, so each task publishes a stretch of offsets
    and a hot source partition is spread over many tasks. A Kafka topic has
    only the order of writing, so there one task publishes a source partition;
    bound its load with ``maxOffsetsPerTrigger`` or ``files_per_batch``.
    """
    run = Run(spark, tables_dir, "topic_replay", **options)
    topic = topic or TopicFolder(run.path("replay-topic"))
    records = run.feed.select(*M.POSITION, "value").dropDuplicates(M.POSITION)
    dealt_by = ["part_no", "msg_offset"] if topic.keeps_offsets else ["part_no"]
    log = run.path("published")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = J.batch_folder(log, batch_id)
        (batch.select("part_no", "msg_offset", "value").repartitionByRange(*dealt_by)
         .sortWithinPartitions("part_no", "msg_offset").write.mode("overwrite").parquet(path))
        written = spark.read.parquet(path).withColumn("partition", F.col("part_no"))
        if not topic.keeps_offsets:
            written = written.repartition("part_no").sortWithinPartitions("part_no", "msg_offset")
        topic.publish(written.select("partition", "msg_offset", "value"), batch_id)

    run.each_batch(records, write)
    return spark.read.parquet(log).drop("batch")
