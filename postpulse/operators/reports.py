"""Counting and reporting operators.

Subjects and classes are few (a handful of labels, five classes), so every
aggregate here is tiny after Spark's map-side partial aggregation; the only
large exchange in a counting job is whatever deduplication precedes it.

Reports that must list every subject, even one with no rows, compute one
conditional count per (subject, bucket) in a single global aggregate and
unpivot it with ``stack``: no join and no driver-side table of labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_LINE = "There are %d tweets about %s, %d are negative, %d are positive"
NEGATIVE = [0, 1]
POSITIVE = [3, 4]


def count_by_subject_and_class(scored: DataFrame, *extra_keys: str) -> DataFrame:
    """Rows per (extra keys..., key_word, sentiment) that occur, as ``count``."""
    return scored.groupBy(*extra_keys, "key_word", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def encode_count_update(key_word: Column, sentiment: Column, count: Column) -> Column:
    """The text message ``key_word,sentiment,count``; null if any part is null."""
    return F.concat(key_word, F.lit(","), sentiment.cast("string"), F.lit(","), count.cast("string"))


def report_line(key_word: Column, total: Column, negative: Column, positive: Column) -> Column:
    return F.format_string(REPORT_LINE, total, key_word, negative, positive)


def _stack(agg_row: DataFrame, labels: list[str], buckets: list[str]) -> DataFrame:
    """Unpivot a one-row frame with columns ``<i>_<bucket>`` into one row per label."""
    parts = []
    for i, label in enumerate(labels):
        parts.append(f"'{_sql_escape(label)}'")
        parts.extend(f"`{i}_{b}`" for b in buckets)
    expr = f"stack({len(labels)}, {', '.join(parts)}) as (key_word, {', '.join(buckets)})"
    return agg_row.selectExpr(expr)


def _sql_escape(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def histogram_by_subject(rows: DataFrame, labels: list[str], weight: Column | None = None) -> DataFrame:
    """Per label (all of them, zeros if absent): ``total`` and ``s0..s4``.

    ``rows`` has ``key_word`` and ``sentiment``; ``weight`` (default 1 per row)
    lets pre-counted rows be summed instead of counted.
    """
    w = weight if weight is not None else F.lit(1)
    aggs = []
    for i, label in enumerate(labels):
        mine = F.col("key_word") == F.lit(label)
        aggs.append(F.sum(F.when(mine, w).otherwise(0)).cast("bigint").alias(f"{i}_total"))
        for k in range(5):
            hit = mine & (F.col("sentiment") == k)
            aggs.append(F.sum(F.when(hit, w).otherwise(0)).cast("bigint").alias(f"{i}_s{k}"))
    one = rows.agg(*aggs).na.fill(0)
    return _stack(one, labels, ["total", "s0", "s1", "s2", "s3", "s4"])


def polarity_from_histogram(hist: DataFrame) -> DataFrame:
    """``key_word, total, negative, positive, line`` from a histogram."""
    neg = F.col("s0") + F.col("s1")
    pos = F.col("s3") + F.col("s4")
    return hist.select(
        "key_word", "total", neg.alias("negative"), pos.alias("positive"),
    ).withColumn("line", report_line(F.col("key_word"), F.col("total"), F.col("negative"), F.col("positive")))


def polarity_summary(rows: DataFrame, labels: list[str], weight: Column | None = None) -> DataFrame:
    return polarity_from_histogram(histogram_by_subject(rows, labels, weight))


def engagement_by_class(export_rows: DataFrame) -> DataFrame:
    """Per (key_word, sentiment): posts, like and retweet sums, rows missing a counter."""
    return export_rows.groupBy("key_word", "sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(F.col("likes").cast("bigint")), F.lit(0)).alias("likes"),
        F.coalesce(F.sum(F.col("RTs").cast("bigint")), F.lit(0)).alias("rts"),
        F.count_if(F.col("likes").isNull() | F.col("RTs").isNull()).alias("without_counts"),
    )


def approx_distinct_ids(scored: DataFrame, id_col: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct ids per (key_word, sentiment) with HyperLogLog++ (fixed memory per group)."""
    return scored.groupBy("key_word", "sentiment").agg(
        F.approx_count_distinct(F.col(id_col), relative_error).cast("double").alias("distinct_ids"))


def approx_like_quantiles(export_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per subject: posts with likes, and approximate median and 90th percentile of likes.

    ``percentile_approx`` keeps a fixed-size summary per group and merges it
    map-side, so a subject holding most posts costs no more than any other.
    """
    with_likes = export_rows.where(F.col("likes").isNotNull())
    q = F.percentile_approx(F.col("likes"), [0.5, 0.9], accuracy)
    return (with_likes.groupBy("key_word").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("key_word", "posts", F.col("_q")[0].cast("int").alias("likes_p50"),
                    F.col("_q")[1].cast("int").alias("likes_p90")))


def top_per_group(counts: DataFrame, group: str, item: str, value: str, k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` items per group by ``value`` (ties by item), with ``rank`` 1..k.

    Items are first spread over ``buckets`` by a hash of the item and ranked
    within (group, bucket); the global top k of a group is among the bucket
    winners, so the final ranking sees at most ``buckets * k`` rows per group
    and no group's whole item list is ever sorted in one task.
    """
    from pyspark.sql import Window
    order = [F.col(value).desc(), F.col(item).asc()]
    salted = counts.withColumn("_bucket", F.pmod(F.xxhash64(F.col(item)), F.lit(buckets)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_bucket"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
