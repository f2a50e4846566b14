"""Structured Streaming jobs over a feed stream.

Each ``*_stream`` function turns a feed stream (landed-record columns, from
Kafka or from files) into a streaming DataFrame; each ``start_*`` function
starts it against a sink with a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating output.

State is kept where the semantics need it and nowhere else:

* stored-twice rows are removed with ``dropDuplicates`` on the position;
* running counts are a streaming aggregate in update mode (at most a few
  dozen groups);
* "first record per post id" is :func:`postpulse.streaming.state.first_records`,
  a JVM aggregate whose update batches ``foreachBatch`` reduces to the ids
  first seen in that batch;
* approximate distinct counts keep one HyperLogLog sketch per group.

Sinks are Spark's file sinks (exactly-once through their commit log) or
``foreachBatch`` writers that write each batch id to its own folder with
overwrite, so a replayed batch replaces its earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import clean_csv, clean_stream
from ..operators import messages as M
from ..operators import reports as R
from ..operators.scoring import with_message_sentiment
from ..operators.subjects import Ruleset, tag_subject
from .state import first_records

POSITION = M.POSITION
ORDER = M.DELIVERY_ORDER

# The console sink takes a row count; this one prints every changed group.
ALL_ROWS = 2**31 - 2


# ---------------------------------------------------------------- stream transforms

def scored_stream(posts: DataFrame, rules: Ruleset, scorer, key: list[str]) -> DataFrame:
    """Stream-profile text, subject label and class for each post."""
    cleaned = posts.withColumn("text", clean_stream(F.col("text")))
    return with_message_sentiment(tag_subject(cleaned, "text", rules), "text", scorer, key)


def scored_record_stream(feed: DataFrame, rules: Ruleset, scorer, position_horizon: str | None = None) -> DataFrame:
    """Label and class of every core post, ``part_no, msg_offset, id, key_word, sentiment``.

    Posts are scored before stored-twice copies are removed, so no text is
    shuffled. The removal keeps a state of every position seen, which grows with
    the feed. ``position_horizon`` (such as ``"2 hours"``) bounds that state
    instead: copies share their log time, so they are caught as long as they land
    within the horizon of the stream's event time; records later than the horizon
    are dropped by the watermark, so use it only where the source delivers in
    log-time order.
    """
    fields = M.core_fields(feed, *POSITION, "log_ts").where(F.col("id").isNotNull() & F.col("text").isNotNull())
    scored = scored_stream(fields.select(*POSITION, "log_ts", "id", "text"), rules, scorer, POSITION).drop("text")
    if position_horizon:
        once = scored.withWatermark("log_ts", position_horizon).dropDuplicatesWithinWatermark(POSITION)
    else:
        once = scored.dropDuplicates(POSITION)
    return once.select("part_no", "msg_offset", "id", "key_word", "sentiment")


def hourly_counts_stream(feed: DataFrame, rules: Ruleset, scorer, lateness: str = "48 hours") -> DataFrame:
    """Posts per hour of post time, subject and class.

    In update mode each micro-batch emits the changed hours with their
    cumulative counts; in append mode an hour is emitted once the post-time
    watermark passes its end. Either way posts older than the watermark
    (``lateness`` behind the newest post time seen) are not counted, and state
    holds only open hours and the copies seen within the watermark. Choose
    ``lateness`` at least as large as the feed's worst delay; the exact batch
    form is :func:`postpulse.plans.feed.hourly_sentiment_counts`.
    """
    from ..functions.payloads import post_time
    fields = M.core_fields(feed, *POSITION)
    posts = (fields.where(F.col("id").isNotNull() & F.col("text").isNotNull())
             .select(*POSITION, post_time(F.col("created_at")).alias("post_ts"), "id", "text")
             .where(F.col("post_ts").isNotNull())
             .withWatermark("post_ts", lateness)
             .dropDuplicatesWithinWatermark(POSITION))
    scored = scored_stream(posts, rules, scorer, POSITION)
    return (scored.groupBy(F.window("post_ts", "1 hour").alias("w"), "key_word", "sentiment")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("hour"), "key_word", "sentiment", "count"))


def running_counts(scored: DataFrame) -> DataFrame:
    return R.count_by_subject_and_class(scored)


def first_scored_posts(feed: DataFrame, rules: Ruleset, scorer) -> DataFrame:
    """Update-mode aggregate of core posts per ``id`` (see :func:`state.first_records`).

    Posts are scored first, so state holds a label and a class for each id, not its text.
    """
    fields = M.core_fields(feed, *POSITION, "log_ts")
    posts = fields.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select(
        "id", *POSITION, "log_ts", "text")
    scored = scored_stream(posts, rules, scorer, POSITION)
    return first_records(scored.select("id", *ORDER, "key_word", "sentiment"), "id", ORDER)


def first_scored_exports(feed: DataFrame, rules: Ruleset, scorer) -> DataFrame:
    """As :func:`first_engagement_posts`, with the export's label and class in place of the text."""
    posts = M.parse_engagement(feed, "log_ts", dedup=False).withColumn("tweet", clean_csv(F.col("text")))
    scored = with_message_sentiment(tag_subject(posts, "tweet", rules), "tweet", scorer, POSITION)
    return first_records(scored.select("id_str", *ORDER, "key_word", "sentiment"), "id_str", ORDER)


def first_engagement_posts(feed: DataFrame) -> DataFrame:
    """Update-mode aggregate of engagement posts per ``id_str`` (see :func:`state.first_records`)."""
    posts = M.parse_engagement(feed, "log_ts", dedup=False).select(
        "id_str", "text", "favorite_count", "retweet_count", "part_no", "msg_offset", "log_ts")
    return first_records(posts, "id_str", ORDER)


def post_changes(feed: DataFrame) -> DataFrame:
    """What each record says about a post: ``id_str``, ``at`` (its place in delivery order), ``row`` and ``deleted``.

    A post gives its text and counters, a delete notice no row. A record that is
    both changes two posts.
    """
    from ..functions import payloads as P
    parsed = M.with_document(feed, *ORDER)
    doc, obj = F.col("doc"), F.col("is_object")
    fields = M.extract(parsed, ORDER, {
        "posted": F.when(obj & P.text_field(doc, "text", F.col("text_value")).isNotNull(), P.text_field(doc, "id_str", F.col("text_value"))),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
        "likes": F.when(obj, P.counter_field(doc, "favorite_count")),
        "RTs": F.when(obj, P.counter_field(doc, "retweet_count")),
        "removed": F.when(obj, P.string_field(doc, "delete.status.id_str")),
    })
    row = F.struct("text", "likes", "RTs")
    post = F.struct(F.col("posted").alias("id_str"), row.alias("row"), F.lit(False).alias("deleted"))
    notice = F.struct(F.col("removed").alias("id_str"), F.when(F.lit(False), row).alias("row"), F.lit(True).alias("deleted"))
    changes = fields.select(F.struct(*ORDER).alias("at"), F.inline(F.array(post, notice)))
    return changes.where(F.col("id_str").isNotNull())


def export_rows(first: DataFrame, rules: Ruleset, scorer) -> DataFrame:
    """Scored export rows ``key_word, tweet, likes, RTs, sentiment`` from first engagement records."""
    cleaned = first.withColumn("tweet", clean_csv(F.col("text")))
    tagged = tag_subject(cleaned, "tweet", rules)
    scored = with_message_sentiment(tagged, "tweet", scorer, ["id_str"])
    return scored.select("key_word", "tweet", F.col("favorite_count").alias("likes"),
                         F.col("retweet_count").alias("RTs"), "sentiment")


def approx_distinct_stream(feed: DataFrame, rules: Ruleset, scorer, relative_error: float = 0.01) -> DataFrame:
    """Distinct-id estimates per subject and class; state is one sketch per group.

    Stored-twice rows need no removal here: a copy repeats an id the sketch has seen.
    """
    scored = scored_stream(M.parse_core(feed, dedup=False), rules, scorer, POSITION)
    return R.approx_distinct_ids(scored, "id", relative_error)


def tracked_feed_stream(feed: DataFrame, terms: list[str]) -> DataFrame:
    """Records whose post text has a token equal to a tracked term; payload unchanged."""
    from ..functions import payloads as P
    parsed = M.with_document(feed, *POSITION, "value")
    text = F.when(F.col("is_object"), P.text_field(F.col("doc"), "text", F.col("text_value")))
    posts = M.extract(parsed, [*POSITION, "value"], {"text": text})
    kept = posts.where(M.mentions_any(F.col("text"), terms))
    return kept.select(*POSITION, "value").dropDuplicates(POSITION)


# ---------------------------------------------------------------- sinks

def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def start_update_log(counts: DataFrame, log_dir: str, checkpoint: str, trigger: dict,
                     print_updates: bool = False, publish=None) -> StreamingQuery:
    """Run an update-mode aggregate; each batch's changed rows go to ``log_dir/batch=<id>``.

    ``print_updates`` prints the changed groups untruncated, as the console
    sink does; ``publish(df, batch_id)`` sends them on (for example to a topic).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is computed once, into the log; printing and publishing read the few
        # written rows back instead of running the stateful plan again.
        path = batch_folder(log_dir, batch_id)
        batch.write.mode("overwrite").parquet(path)
        written = batch.sparkSession.read.parquet(path)
        if print_updates:
            written.show(max(1, written.count()), truncate=False)
        if publish is not None:
            publish(written, batch_id)

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def start_console(counts: DataFrame, checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Print changed groups with their cumulative counts each micro-batch, untruncated."""
    w = (counts.writeStream.outputMode("update").format("console").option("truncate", "false")
         .option("numRows", ALL_ROWS))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_file_sink(stream: DataFrame, fmt: str, path: str, checkpoint: str, trigger: dict,
                    options: dict | None = None) -> StreamingQuery:
    """Append to a file sink; its commit log makes the output exactly-once."""
    w = (stream.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
         .option("path", path))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w.trigger(**trigger).start()


def latest_from_log(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last update of each group in an update log (the row of the highest batch)."""
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    last = F.max_by(F.struct(*cols), F.col("batch"))
    return log.groupBy(*keys).agg(last.alias("_l")).select(*keys, "_l.*")


def parse_count_updates(messages: DataFrame) -> DataFrame:
    """Split ``key_word,sentiment,count`` messages into typed columns."""
    parts = F.split(F.col("value").cast("string"), ",", -1)
    return messages.select(
        F.element_at(parts, 1).alias("key_word"),
        F.element_at(parts, 2).cast("int").alias("sentiment"),
        F.element_at(parts, 3).cast("bigint").alias("count"))


def latest_counts(updates: DataFrame) -> DataFrame:
    """Current count per group from cumulative updates in any order: counts only grow."""
    return updates.groupBy("key_word", "sentiment").agg(F.max("count").alias("count"))
