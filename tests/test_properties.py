"""Laws the jobs must keep: ranges, sums, round trips, approximation bounds, plan shape."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.operators import reports as R
from postpulse.plans import exports, feed, model
from postpulse.operators.exports import scan_scored_lines
from postpulse.streaming import runs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_classes_and_csv_text(spark, tables):
    rows = exports.deduplicated_export_rows(spark, tables)
    bad = rows.where(~F.col("sentiment").between(0, 4) | F.col("tweet").rlike('[#,"\n\r]')).count()
    assert bad == 0
    assert rows.count() == feed.dedup_by_id(spark, tables).count()


def test_histogram_buckets_sum_to_total(spark, tables):
    for r in exports.sentiment_histogram(spark, tables).collect():
        assert r["s0"] + r["s1"] + r["s2"] + r["s3"] + r["s4"] == r["total"]


def test_counts_do_not_depend_on_partitioning(spark, tables):
    base = Counter(tuple(r) for r in feed.sentiment_counts(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = Counter(tuple(r) for r in feed.sentiment_counts(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
    assert sum(c for (_, _, c) in base) == feed.parse_core_tweets(spark, tables).count()


def _exact_distinct(spark, tables):
    scored = feed.scored_posts(spark, tables)
    return {(r["key_word"], r["sentiment"]): r["n"] for r in
            scored.groupBy("key_word", "sentiment").agg(F.count_distinct("id").alias("n")).collect()}


def test_approx_distinct_within_five_percent(spark, tables):
    exact = _exact_distinct(spark, tables)
    for job in (exports.approx_distinct_counts, runs.approx_stream_distinct_counts):
        got = {(r["key_word"], r["sentiment"]): r["distinct_ids"] for r in job(spark, tables).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            assert abs(got[k] - n) <= 0.05 * n, (job.__name__, k, got[k], n)


def test_approx_quantiles_within_one_percent_of_rank(spark, tables):
    rows = exports.deduplicated_export_rows(spark, tables).where(F.col("likes").isNotNull())
    likes = {}
    for r in rows.select("key_word", "likes").collect():
        likes.setdefault(r["key_word"], []).append(r["likes"])
    for r in exports.approx_engagement_quantiles(spark, tables).collect():
        values = sorted(likes[r["key_word"]])
        n = len(values)
        assert r["posts"] == n
        for q, got in ((0.5, r["likes_p50"]), (0.9, r["likes_p90"])):
            assert got in values
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_engagement_sums(spark, tables):
    rows = exports.deduplicated_export_rows(spark, tables)
    got = exports.engagement_by_sentiment(spark, tables)
    assert got.agg(F.sum("posts")).first()[0] == rows.count()
    assert got.agg(F.sum("likes")).first()[0] == rows.agg(F.sum("likes")).first()[0]


def test_model_holdout_beats_majority_share(spark, tables):
    conf = {(r["rating"], r["predicted"]): r["ratings"] for r in model.model_confusion(spark, tables).collect()}
    total = sum(conf.values())
    diagonal = sum(v for (a, b), v in conf.items() if a == b)
    per_rating = Counter()
    for (a, _), v in conf.items():
        per_rating[a] += v
    assert all(0 <= p <= 4 for (_, p) in conf)
    assert diagonal / total > max(per_rating.values()) / total


def test_model_counts_keep_label_totals(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    saved = os.path.join(scratch, "model")
    assert model.sentiment_model_training(spark, tables, saved).first()["model_path"] == saved
    lexicon = feed.sentiment_counts(spark, tables).groupBy("key_word").agg(F.sum("count").alias("n")).collect()
    learned = model.model_sentiment_counts(spark, tables, saved).groupBy("key_word").agg(F.sum("count").alias("n"))
    assert sorted(map(tuple, lexicon)) == sorted(map(tuple, learned.collect()))
    per_post = model.model_message_sentiment(spark, tables, saved)
    assert per_post.count() == feed.parse_core_tweets(spark, tables).count()
    assert per_post.where(~F.col("sentiment").between(0, 4)).count() == 0


def test_flagship_plan_stays_in_the_jvm(spark, tables):
    plan = feed.sentiment_counts(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan


def test_model_export_differs_from_lexicon_export_only_in_class(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    cols = ["key_word", "tweet", "likes", "RTs"]
    learned = model.model_export_rows(spark, tables)
    lexicon = exports.deduplicated_export_rows(spark, tables)
    assert Counter(tuple(r) for r in learned.select(*cols).collect()) == Counter(
        tuple(r) for r in lexicon.select(*cols).collect())
    per_tweet = learned.groupBy("tweet").agg(F.countDistinct("sentiment").alias("n"), F.min("sentiment"),
                                             F.max("sentiment").alias("hi"))
    assert per_tweet.where((F.col("n") > 1) | (F.col("hi") > 4) | (F.col("min(sentiment)") < 0)).count() == 0


def test_top_per_group_is_exact_under_a_hot_item(spark):
    # One item holds a third of all rows in group "a"; many small items share the rest.
    rows = [("a", "hot", 3000)] + [("a", f"u{i}", 1 + i % 7) for i in range(3000)] + \
           [("b", f"u{i}", 10 - i % 10) for i in range(500)]
    counts = spark.createDataFrame(rows, "g string, item string, n bigint")
    got = [tuple(r) for r in R.top_per_group(counts, "g", "item", "n", 5, buckets=16)
           .orderBy("g", "rank").select("g", "rank", "item", "n").collect()]
    want = []
    for g in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(mine)]
    assert got == want
