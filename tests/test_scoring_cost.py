"""Each text is cleaned, split and scored once, by tasks with equal shares of the records."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postpulse.functions.sentiment import SENTENCE_BREAK
from postpulse.functions.text import LINK_PATTERN
from postpulse.operators.model import INPUT_COL, PREDICTION_COL, ModelScorer, train
from postpulse.operators.scoring import with_message_sentiment
from postpulse.plans import feed
from postpulse.sources.tables import read_feed, read_feed_stream, spread_records
from tests.helpers import feed_rows, post, write_feed
from tests.test_edge_cases import lexicon_df, rules_df

# Ratings made up for the tests.
RATED = [("awful awful thing", 0), ("bad thing", 1), ("a thing", 2), ("good thing", 3), ("excellent thing indeed", 4)]


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_profiles_are_compared_without_repeating_the_work(spark, scratch, capsys):
    rules_df(spark).write.parquet(f"{scratch}/subject_rules.parquet")
    lexicon_df(spark).write.parquet(f"{scratch}/lexicon_terms.parquet")
    write_feed(scratch, feed_rows([post(1, "Quor#vel is fine"), post(2, "Quorvel is fine")]))
    found = feed.profile_disagreements(spark, scratch)
    assert plan(found, capsys).count(LINK_PATTERN) == 2  # once for each profile
    assert [(r["id_str"], r["stream_key_word"], r["csv_key_word"]) for r in found.collect()] == [("1", "Tessaly", "Quorvel")]


def test_model_scorer_agrees_with_the_pipeline_and_splits_once(spark, capsys):
    fitted = train(spark.createDataFrame(RATED, "text string, rating int"), "text", "rating")
    texts = [t for t, _ in RATED] + ["unknown words", "!", "", None]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    scored = ModelScorer(fitted).add_class(posts, "text", "found", ["id"])
    expected = fitted.transform(posts.where("text is not null").withColumn(INPUT_COL, F.col("text")))
    classes = {r["id"]: int(r[PREDICTION_COL]) for r in expected.collect()} | {len(texts) - 1: None}
    assert {r["id"]: r["found"] for r in scored.collect()} == classes
    assert scored.columns == ["id", "text", "found"]
    whole = with_message_sentiment(posts, "text", ModelScorer(fitted), ["id"]).select("id", "sentiment")
    assert plan(whole, capsys).count(SENTENCE_BREAK) == 1


def test_records_of_large_row_groups_are_dealt_evenly(spark, scratch):
    path = write_feed(scratch, feed_rows([post(i, f"text {i}") for i in range(4000)]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small splits stand for a large file: one task then reads its only row group and the others nothing.
    pq.write_table(pq.read_table(path), path, row_group_size=4000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        sizes = spread_records(read_feed(spark, scratch)).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 4000 and max(sizes) <= 2 * 4000 / len(sizes) + 10


def test_streamed_records_of_large_row_groups_are_dealt_evenly(spark, scratch):
    path = write_feed(f"{scratch}/landing", feed_rows([post(i, f"text {i}") for i in range(4000)]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    pq.write_table(pq.read_table(path), path, row_group_size=4000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        dealt = read_feed_stream(spark, f"{scratch}/landing").select(F.spark_partition_id().alias("task"))
        (dealt.writeStream.format("parquet").option("path", f"{scratch}/dealt").option("checkpointLocation", f"{scratch}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/dealt").groupBy("task").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 2 * 4000 / len(sizes) + 10 and len(sizes) > 1
