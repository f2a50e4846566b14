"""What human ratings say about the lexicon: words it lacks or weighs wrongly, and counts corrected for its errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sentiment import EMPTY_CLASS, word_tokens
from ..functions.text import clean_stream
from ..operators.lexicon import effective_lexicon
from ..operators.scoring import with_longest_sentence
from ..operators.subjects import tag_subject
from ..sources.tables import read_table
from ..storage import run_folder, write_table
from .feed import default_rules, scorer_for
from .opinions import every_label, first_posts


def scored_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from 0 to 4 with the cleaned ``text``, the ``sentence`` that decides its class, and that class as ``predicted``.

    Rows stored twice are still there: remove copies of ``rating_id`` once the columns are narrow.
    """
    rated = read_table(spark, tables_dir, "rated_posts").where(F.col("rating").between(0, 4))
    best = with_longest_sentence(rated.withColumn("text", clean_stream(F.col("post_text"))), "text")
    scored = scorer_for(spark, tables_dir).add_class(best, "sentence", "predicted", ["rating_id"])
    return scored.withColumn("predicted", F.coalesce("predicted", F.lit(EMPTY_CLASS)))


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of rated posts with the mean of rating less predicted class, and their weight in the lexicon if they have one.

    Only words of the sentence that decided the class count, once for each rating.
    A frequent word is summed up per text first, so its ratings never meet in one task.
    """
    words = scored_ratings(spark, tables_dir).select(
        "rating_id", F.sha2("post_text", 256).alias("digest"),
        (F.col("rating") - F.col("predicted")).alias("gap"), F.array_distinct(word_tokens(F.col("sentence"))).alias("words"))
    each = words.dropDuplicates(["rating_id"]).select("digest", "gap", F.explode("words").alias("word"))
    by_text = each.groupBy("word", "digest").agg(F.count(F.lit(1)).alias("ratings"), F.sum("gap").alias("gap"))
    by_word = by_text.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), F.sum("ratings").alias("ratings"), F.sum("gap").alias("gap"))
    weights = effective_lexicon(read_table(spark, tables_dir, "lexicon_terms")).where("kind = 'word'").select(F.col("term").alias("word"), "weight")
    return by_word.join(weights, "word", "left").select("word", "weight", "texts", "ratings", (F.col("gap") / F.col("ratings")).alias("mean_gap"))


def human_corrected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per subject and class as ``counted`` by the lexicon and as ``corrected`` by what people say of such posts.

    Posts of a subject and predicted class are spread over the classes as the
    ratings of that subject and predicted class are; without ratings they stay.
    """
    rated = tag_subject(scored_ratings(spark, tables_dir), "text", default_rules(spark, tables_dir))
    ratings = rated.select("rating_id", "key_word", "predicted", "rating").dropDuplicates(["rating_id"])
    pairs = ratings.groupBy("key_word", "predicted", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    shares = pairs.withColumn("share", F.col("ratings") / F.sum("ratings").over(Window.partitionBy("key_word", "predicted"))).drop("ratings")

    # Written, so that both columns share one pass over the feed.
    counts = write_table(first_posts(spark, tables_dir).groupBy("key_word", "sentiment").agg(F.count(F.lit(1)).alias("counted")),
                         run_folder(spark, "counted_posts"))
    spread = counts.withColumnRenamed("sentiment", "predicted").join(shares, ["key_word", "predicted"], "left")
    corrected = spread.groupBy("key_word", F.coalesce("rating", "predicted").alias("sentiment")).agg(
        F.sum(F.col("counted") * F.coalesce("share", F.lit(1.0))).alias("corrected"))
    classes = every_label(spark, tables_dir).select("key_word", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("sentiment"))
    return (classes.join(counts, ["key_word", "sentiment"], "left").join(corrected, ["key_word", "sentiment"], "left")
            .na.fill(0, ["counted"]).na.fill(0.0, ["corrected"]).select("key_word", "sentiment", "counted", "corrected"))
