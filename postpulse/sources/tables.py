"""Readers for the landed tables the jobs work on.

Every table is Parquet and is read with an explicit schema, so nothing is
inferred and a changed file fails loudly instead of silently retyping a column.
Columns are selected by the operators that use them, which lets Spark prune
the scan to those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

RATED_POSTS_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("post_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("rater_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SUBJECT_RULES_SCHEMA = T.StructType([
    T.StructField("ruleset", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("label", T.StringType()),
])

TRACKED_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS = {
    "feed_messages": FEED_SCHEMA,
    "rated_posts": RATED_POSTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "lexicon_terms": LEXICON_SCHEMA,
    "subject_rules": SUBJECT_RULES_SCHEMA,
    "tracked_terms": TRACKED_TERMS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from a folder of ``<name>.parquet`` files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


FEED_FILES = "feed_messages*.parquet"

# Tasks for each core where records are dealt evenly, so that a slow task holds up little.
TASKS_PER_CORE = 4

# Landed files in a micro-batch unless a job says otherwise.
FILES_PER_BATCH = 256


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed file in the folder (``feed_messages*.parquet``), as one table."""
    return spread_small_scan(spark.read.schema(FEED_SCHEMA).parquet(os.path.join(tables_dir, FEED_FILES)))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing and scoring are CPU-bound per record, so a feed landed as one
    large row group would otherwise run in one task. A scan of many files
    (the normal case at scale) already has enough partitions and is left
    alone, so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def spread_records(feed: DataFrame) -> DataFrame:
    """Deal the records of :func:`read_feed` evenly over tasks, for jobs that work long on each record.

    Spark splits files by bytes, but one task reads a whole row group. Files of
    one large row group each thus leave some tasks empty and others with all
    their records. A scan of many files is left alone.
    """
    tasks = TASKS_PER_CORE * feed.sparkSession.sparkContext.defaultParallelism
    if len(feed.inputFiles()) >= tasks:
        return feed
    return feed.repartition(max(tasks, feed.rdd.getNumPartitions()))


def read_feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a file stream, from its start.

    Reads what :func:`read_feed` reads: single files and folders of part files
    named like the feed table. New ones are picked up as new micro-batches of at
    most ``max_files_per_trigger`` files, in the order of their modification
    times; jobs that keep the first record of an id rely on files landing in
    log-time order, as a landing process writes them. Unless a micro-batch has many
    files, its records are dealt evenly over tasks, for the reason in :func:`spread_records`.
    """
    path, cores = os.path.join(tables_dir, FEED_FILES), spark.sparkContext.defaultParallelism
    files_per_batch = max_files_per_trigger or FILES_PER_BATCH
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    try:
        landed = spark.read.schema(FEED_SCHEMA).parquet(path)
    except AnalysisException:  # nothing has landed yet
        return stream
    parts, files = landed.rdd.getNumPartitions(), min(files_per_batch, len(landed.inputFiles()))
    if parts >= cores and files >= TASKS_PER_CORE * cores:
        return stream
    return stream.repartition(max(cores, parts))


def start_record_slices(spark: SparkSession, tables_dir: str, folder: str, records: int, trigger: dict, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cut the landed feed into files of at most ``records`` records, in delivery order.

    A file source counts files, not records. Read with :func:`read_slices`, one
    of these files is one micro-batch, so a stream takes a bounded number of
    records at a time however large the landed files are. The cutting stream has
    its own checkpoint beside the slices and replaces a batch that it repeats.

    Slices are written one after the other, because the stream takes them in the
    order of their modification times. That is one task, which still cuts far more
    records than a stream of such small micro-batches can take.
    """
    def cut(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartitionByRange(1, "log_ts", "part_no", "msg_offset").sortWithinPartitions("log_ts", "part_no", "msg_offset")
        (ordered.write.mode("overwrite").option("maxRecordsPerFile", records)
         .parquet(os.path.join(folder, "slices", f"cut-{batch_id:012d}")))

    return (read_feed_stream(spark, tables_dir, max_files_per_trigger).writeStream
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).foreachBatch(cut).trigger(**trigger).start())


def read_slices(spark: SparkSession, folder: str) -> DataFrame:
    """A stream over the slices in ``folder``, one at a time."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "slices", "cut-*")))
