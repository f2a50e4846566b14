"""Jobs that train the sentiment model and score with it.

Training uses human ratings (``rated_posts``): one row per rating id, ratings
0..4 only, the post text cleaned by the stream profile. Ratings whose id is
divisible by ``HOLDOUT_MODULUS`` are held out of training so the model can be
checked on ratings it has never seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_stream
from ..operators import messages as M
from ..operators import reports as R
from ..operators.model import ModelScorer, train
from ..operators.scoring import with_message_sentiment
from ..sources.tables import read_feed, read_table, spread_records
from ..storage import run_folder
from .feed import default_rules, score_posts, valid_ratings
from .exports import export_rows_from

HOLDOUT_MODULUS = 5


def rating_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = valid_ratings(read_table(spark, tables_dir, "rated_posts"))
    return ratings.withColumn("text", clean_stream(F.col("post_text")))


def is_held_out(rating_id) -> F.Column:
    return (rating_id % HOLDOUT_MODULUS) == 0


def sentiment_model_training(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the ratings not held out and save the model.

    Returns a one-row summary: where the model was saved and how many ratings
    trained it.
    """
    path = model_dir or os.path.join(run_folder(spark, "sentiment_model"), "model")
    examples = rating_examples(spark, tables_dir).where(~is_held_out(F.col("rating_id")))
    model = train(examples, "text", "rating")
    model.write().overwrite().save(path)
    trained = examples.count()
    return spark.range(1).select(F.lit(path).alias("model_path"), F.lit(trained).cast("bigint").alias("examples"))


def trained_scorer(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> ModelScorer:
    """Load the model saved in ``model_dir``; without one, train and save it first.

    Scoring jobs that share a saved model train it once and load it once each.
    """
    path = model_dir or sentiment_model_training(spark, tables_dir).first()["model_path"]
    return ModelScorer.load(path)


def model_confusion(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out ratings against model classes: counts of each (rating, predicted) pair."""
    scorer = trained_scorer(spark, tables_dir, model_dir)
    held = rating_examples(spark, tables_dir).where(is_held_out(F.col("rating_id")))
    scored = with_message_sentiment(held, "text", scorer, ["rating_id"], "predicted")
    return scored.groupBy("rating", "predicted").agg(F.count(F.lit(1)).alias("ratings"))


def _model_scored_posts(spark: SparkSession, tables_dir: str, scorer: ModelScorer) -> DataFrame:
    posts = M.parse_core(spread_records(read_feed(spark, tables_dir)), dedup=False).withColumn("text", clean_stream(F.col("text")))
    scored = score_posts(posts, default_rules(spark, tables_dir), scorer, M.POSITION)
    return M.drop_copies(scored.select(*M.POSITION, "id", "key_word", "sentiment")).drop("topic")


def model_message_sentiment(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    scored = _model_scored_posts(spark, tables_dir, trained_scorer(spark, tables_dir, model_dir))
    return scored.select("part_no", "msg_offset", "id", "sentiment")


def model_sentiment_counts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    scorer = trained_scorer(spark, tables_dir, model_dir)
    return R.count_by_subject_and_class(_model_scored_posts(spark, tables_dir, scorer))


def model_export_rows(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The deduplicated export rows with model classes (batch form)."""
    first = M.dedup_by_id(read_feed(spark, tables_dir))
    return export_rows_from(first, default_rules(spark, tables_dir), trained_scorer(spark, tables_dir, model_dir))
