"""Jobs that follow the feed over time and check that it landed whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payloads import post_time
from ..functions.text import clean_stream
from ..operators import messages as M
from ..sources.tables import read_feed
from .feed import default_rules, score_posts, scorer_for

# Offsets that are put in order together; ranges are joined across these stretches afterwards.
OFFSET_STRETCH = 1_000_000


def subject_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of negative and positive posts per subject and UTC day of writing.

    Each post id counts once, as first delivered. A post without a readable
    time counts under a null day. Posts are scored before the first record is
    chosen, so that no text is shuffled.
    """
    order = ["log_ts", "part_no", "msg_offset"]
    posts = M.core_fields(read_feed(spark, tables_dir), *M.POSITION, "log_ts").where("id IS NOT NULL AND text IS NOT NULL")
    cleaned = posts.withColumn("text", clean_stream(F.col("text")))
    scored = score_posts(cleaned, default_rules(spark, tables_dir), scorer_for(spark, tables_dir), M.POSITION)
    day = F.to_date(F.to_utc_timestamp(post_time(F.col("created_at")), F.current_timezone()))
    first = scored.groupBy("id").agg(F.min_by(F.struct("key_word", "sentiment", day.alias("day")), F.struct(*order)).alias("first"))
    return first.select("first.*").groupBy("key_word", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg((F.col("sentiment") < 2).cast("int")).alias("negative_share"),
        F.avg((F.col("sentiment") > 2).cast("int")).alias("positive_share"),
    )


def landed_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken offset ranges landed per topic partition, and how many offsets are missing before each."""
    log = ["topic", "part_no"]
    records = read_feed(spark, tables_dir).groupBy(*M.POSITION).agg(F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts"))
    stretch = F.floor(F.col("msg_offset") / OFFSET_STRETCH).alias("stretch")
    in_stretch = Window.partitionBy(*log, "stretch").orderBy("msg_offset")

    def ends(rows: DataFrame, first: str, last: str, *keys: str) -> DataFrame:
        return rows.groupBy(*log, *keys).agg(
            F.min(first).alias("first_offset"), F.max(last).alias("last_offset"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

    run = F.col("msg_offset") - F.row_number().over(in_stretch)
    parts = ends(records.select("*", stretch).withColumn("run", run), "msg_offset", "msg_offset", "stretch", "run")
    along = Window.partitionBy(*log).orderBy("first_offset")
    opens = F.coalesce(F.lag("last_offset").over(along) + 1 != F.col("first_offset"), F.lit(True)).cast("int")
    whole = ends(parts.withColumn("opens", opens).withColumn("range", F.sum("opens").over(along)), "first_offset", "last_offset", "range")
    return whole.select(
        *log, "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("records"),
        (F.col("first_offset") - F.lag("last_offset").over(along) - 1).alias("missing_before"), "first_ts", "last_ts")
