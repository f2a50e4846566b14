"""Batch jobs over a landed feed, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding ``feed_messages.parquet``,
``subject_rules.parquet``, ``lexicon_terms.parquet`` and the other tables.
Every job builds a lazy DataFrame plan; the caller decides when to run it.
Jobs whose purpose includes keeping their output write it under the shared
folder (see :mod:`postpulse.storage`) and return the written table.

The shared pipeline is: parse, clean (stream or CSV profile), tag with a
subject ruleset, score with the lexicon (longest sentence), count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_csv, clean_stream
from ..functions.sentiment import split_sentences
from ..operators import messages as M
from ..operators import reports as R
from ..operators.lexicon import LexiconScorer, effective_lexicon
from ..operators.scoring import sentence_rows, with_longest_sentence, with_message_sentiment
from ..operators.subjects import DEFAULT_RULESET, load_rulesets, ruleset, tag_all_rulesets, tag_subject
from ..sources.tables import read_feed, read_table, spread_records
from ..storage import run_folder, write_table

POST_KEY = ["part_no", "msg_offset"]


# ---------------------------------------------------------------- inputs

def scorer_for(spark: SparkSession, tables_dir: str) -> LexiconScorer:
    return LexiconScorer.from_raw(read_table(spark, tables_dir, "lexicon_terms"))


def default_rules(spark: SparkSession, tables_dir: str):
    return ruleset(read_table(spark, tables_dir, "subject_rules"), DEFAULT_RULESET)


def core_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_core(read_feed(spark, tables_dir))


def stream_cleaned(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    """Core posts with ``text`` cleaned by the stream profile.

    With ``dedup=False`` stored-twice copies and ``topic`` are kept, so a job
    whose output is narrow can remove copies on that output instead of on
    post texts (see :func:`narrow`).
    """
    posts = M.parse_core(read_feed(spark, tables_dir), dedup=dedup)
    return posts.withColumn("text", clean_stream(F.col("text")))


def narrow(rows: DataFrame, *cols: str) -> DataFrame:
    """Remove stored-twice copies on the position and a few output columns, then drop ``topic``."""
    return M.drop_copies(rows.select(*M.POSITION, *cols)).drop("topic")


def score_posts(posts: DataFrame, rules, scorer, key: list[str], text_col: str = "text") -> DataFrame:
    """Add ``key_word`` and ``sentiment`` to posts with a cleaned text column."""
    tagged = tag_subject(posts, text_col, rules)
    return with_message_sentiment(tagged, text_col, scorer, key)


def scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-profile scored posts: ``part_no, msg_offset, id, key_word, sentiment``.

    Records are scored before stored-twice copies are removed, so the copy
    removal shuffles five narrow columns instead of post texts; the copies
    cost one extra scoring each, about one percent.
    """
    posts = M.parse_core(read_feed(spark, tables_dir), dedup=False).withColumn("text", clean_stream(F.col("text")))
    scored = score_posts(posts, default_rules(spark, tables_dir), scorer_for(spark, tables_dir), M.POSITION)
    narrow = scored.select(*M.POSITION, "id", "key_word", "sentiment")
    return M.drop_copies(narrow).drop("topic")


# ---------------------------------------------------------------- decoding and parsing

def payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_payloads(read_feed(spark, tables_dir))


def dedup_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedup_by_position(read_feed(spark, tables_dir)).select(
        "topic", "part_no", "msg_offset", "log_ts", "value")


def parse_core_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts, written to a table under the shared folder and read back."""
    posts = core_posts(spark, tables_dir).select("part_no", "msg_offset", "created_at", "id", "text")
    return write_table(posts, run_folder(spark, "typed_posts"))


def parse_engagement_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_engagement(read_feed(spark, tables_dir)).select(
        "part_no", "msg_offset", "id_str", "text", "favorite_count", "retweet_count")


def message_kind_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_kind_census(read_feed(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable records with their reason, written to a quarantine table and read back."""
    bad = M.quarantine(read_feed(spark, tables_dir)).select("part_no", "msg_offset", "log_ts", "value", "reason")
    return write_table(bad, run_folder(spark, "quarantine"))


def dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedup_by_id(read_feed(spark, tables_dir)).drop("log_ts")


def redelivered_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.redelivered_ids(read_feed(spark, tables_dir))


def tracked_term_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = M.parse_core(read_feed(spark, tables_dir), dedup=False)
    terms = read_table(spark, tables_dir, "tracked_terms")
    return narrow(M.mentions_tracked_term(posts, "text", terms), "id")


# ---------------------------------------------------------------- cleaning and tagging

def clean_stream_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_cleaned(spark, tables_dir).select("part_no", "msg_offset", "id", "text")


def clean_csv_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = M.parse_engagement(read_feed(spark, tables_dir))
    return posts.select("part_no", "msg_offset", "id_str", clean_csv(F.col("text")).alias("text"))


def tag_subject_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tag_subject(stream_cleaned(spark, tables_dir, dedup=False), "text", default_rules(spark, tables_dir))
    return narrow(tagged, "id", "key_word")


def ruleset_subject_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets = load_rulesets(read_table(spark, tables_dir, "subject_rules"))
    tagged = tag_all_rulesets(stream_cleaned(spark, tables_dir, dedup=False), "text", sets)
    return narrow(tagged, "ruleset", "key_word")


# ---------------------------------------------------------------- sentences and sentiment

def effective_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_lexicon(read_table(spark, tables_dir, "lexicon_terms")).select("term", "kind", "weight")


def sentence_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentence_rows(stream_cleaned(spark, tables_dir), "text", ["part_no", "msg_offset", "id"])


def _scored_sentences(spark: SparkSession, tables_dir: str, keep: list[str], posts: DataFrame) -> DataFrame:
    rows = sentence_rows(posts, "text", keep)
    return scorer_for(spark, tables_dir).add_class(rows, "sentence", "sentiment", [*POST_KEY, "pos"])


def sentence_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ["part_no", "msg_offset", "id"]
    return _scored_sentences(spark, tables_dir, keep, stream_cleaned(spark, tables_dir)).select(
        *keep, "pos", "sentence", "sentiment")


def longest_sentence(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = with_longest_sentence(stream_cleaned(spark, tables_dir, dedup=False), "text")
    return narrow(best, "id", "sentence", "length")


def message_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = with_message_sentiment(stream_cleaned(spark, tables_dir, dedup=False), "text",
                                    scorer_for(spark, tables_dir), M.POSITION)
    return narrow(scored, "id", "sentiment")


def scored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records written to a table under the shared folder and read back."""
    rows = scored_posts(spark, tables_dir).select("part_no", "msg_offset", "id", "key_word", "sentiment")
    return write_table(rows, run_folder(spark, "scored_records"))


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per subject and class (stream profile, redeliveries counted again)."""
    return R.count_by_subject_and_class(scored_posts(spark, tables_dir))


def hourly_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per hour of post time, subject and class (stream profile, redeliveries counted again).

    The hour comes from the post's own ``created_at``, not from when it was
    logged, so posts that arrive hours late still count in the hour they were
    written; a post without a readable time counts under a null hour.
    """
    from ..functions.payloads import post_time
    posts = M.parse_core(read_feed(spark, tables_dir), dedup=False).withColumn("text", clean_stream(F.col("text")))
    scored = score_posts(posts, default_rules(spark, tables_dir), scorer_for(spark, tables_dir), M.POSITION)
    hours = scored.select(*M.POSITION, F.date_trunc("hour", post_time(F.col("created_at"))).alias("hour"),
                          "key_word", "sentiment")
    return (M.drop_copies(hours).groupBy("hour", "key_word", "sentiment")
            .agg(F.count(F.lit(1)).alias("count")))


def top_senders_by_subject(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts that sent the most posts per subject, with their share of the subject.

    Shows how far single accounts (such as a bot) move the counts. Posts are
    those of ``sentiment_counts`` (redeliveries count again); posts without a
    readable account id are left out. Counting per (subject, account) is
    pre-aggregated map-side, so one account with a large share of all rows
    costs no more than any other, and the ranking is a salted two-stage top k.
    """
    from ..functions import payloads as P
    feed = read_feed(spark, tables_dir)
    parsed = M.with_document(feed, *M.POSITION)
    doc, obj = F.col("doc"), F.col("is_object")
    posts = M.extract(parsed, M.POSITION, {
        "id": F.when(obj, P.integer_field(doc, "id")),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
        "user_id": F.when(obj, P.integer_field(doc, "user.id")),
    }).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    tagged = tag_subject(posts.withColumn("text", clean_stream(F.col("text"))), "text",
                         default_rules(spark, tables_dir))
    records = M.drop_copies(tagged.select(*M.POSITION, "key_word", "user_id"))
    # Written once, so that the ranking and the totals share one pass over the feed.
    per_user = write_table(records.groupBy("key_word", "user_id").agg(F.count(F.lit(1)).alias("posts")),
                           run_folder(spark, "posts_by_sender"))
    totals = per_user.groupBy("key_word").agg(F.sum("posts").alias("_total"))
    top = R.top_per_group(per_user.where(F.col("user_id").isNotNull()), "key_word", "user_id", "posts", k)
    return (top.join(totals, "key_word")
            .select("key_word", F.col("rank").cast("int").alias("rank"), "user_id", "posts",
                    (F.col("posts") / F.col("_total")).alias("share")))


def sentence_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tag_subject(stream_cleaned(spark, tables_dir, dedup=False), "text", default_rules(spark, tables_dir))
    rows = sentence_rows(tagged, "text", [*M.POSITION, "key_word"])
    scored = scorer_for(spark, tables_dir).add_class(rows, "sentence", "sentiment", [*M.POSITION, "pos"])
    one_each = narrow(scored, "pos", "key_word", "sentiment")
    return one_each.groupBy("key_word", "sentiment").agg(F.count(F.lit(1)).alias("sentences"))


def ruleset_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts under every ruleset in one pass: each post is scored once, then fanned out per ruleset."""
    sets = load_rulesets(read_table(spark, tables_dir, "subject_rules"))
    scored = with_message_sentiment(stream_cleaned(spark, tables_dir, dedup=False), "text",
                                    scorer_for(spark, tables_dir), M.POSITION)
    tagged = narrow(tag_all_rulesets(scored, "text", sets), "ruleset", "key_word", "sentiment")
    return R.count_by_subject_and_class(tagged, "ruleset").select("ruleset", "key_word", "sentiment", "count")


def empty_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tag_subject(stream_cleaned(spark, tables_dir, dedup=False), "text", default_rules(spark, tables_dir))
    flagged = narrow(tagged.withColumn("empty", F.size(split_sentences(F.col("text"))) == 0), "key_word", "empty")
    return flagged.groupBy("key_word").agg(F.count(F.lit(1)).alias("posts"),
                                           F.count_if(F.col("empty")).alias("empty_posts"))


def profile_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose subject or class differs between the stream and CSV profiles.

    The feed is parsed once: both profiles are derived from the same parsed
    record, which must qualify as a core post and as an engagement post, so
    no join is needed.
    """
    feed = spread_records(read_feed(spark, tables_dir))
    rules = default_rules(spark, tables_dir)
    scorer = scorer_for(spark, tables_dir)
    both = M.parse_core_and_engagement(feed, dedup=False)
    stream_side = both.withColumn("s_text", clean_stream(F.col("text"))).withColumn("c_text", clean_csv(F.col("text")))
    s = score_posts(stream_side, rules, scorer, M.POSITION, "s_text").withColumnsRenamed(
        {"key_word": "stream_key_word", "sentiment": "stream_sentiment"})
    c = score_posts(s, rules, scorer, M.POSITION, "c_text").withColumnsRenamed(
        {"key_word": "csv_key_word", "sentiment": "csv_sentiment"})
    # Compared as a generated row: a filter on the expressions themselves would clean, split and score every text again for each use.
    results = M.extract(c, [*M.POSITION, "id_str"], {name: F.col(name) for name in ("stream_key_word", "csv_key_word", "stream_sentiment", "csv_sentiment")})
    differ = (F.col("stream_key_word") != F.col("csv_key_word")) | (F.col("stream_sentiment") != F.col("csv_sentiment"))
    return narrow(results.where(differ), "id_str", "stream_key_word", "csv_key_word", "stream_sentiment", "csv_sentiment")


# ---------------------------------------------------------------- counts and reports

def count_update_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = sentiment_counts(spark, tables_dir)
    return counts.select("key_word", "sentiment",
                         R.encode_count_update(F.col("key_word"), F.col("sentiment"), F.col("count")).alias("value"))


def default_labels(spark: SparkSession, tables_dir: str) -> list[str]:
    """All labels of the default ruleset, in rule order then the fallback."""
    rules = default_rules(spark, tables_dir)
    labels = [label for _, label in rules.rules]
    if rules.fallback is not None:
        labels.append(rules.fallback)
    return list(dict.fromkeys(labels))


def polarity_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = sentiment_counts(spark, tables_dir)
    return R.polarity_summary(counts, default_labels(spark, tables_dir), weight=F.col("count"))


def lexicon_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon classes against human ratings: counts of each (rating, predicted) pair."""
    rated = read_table(spark, tables_dir, "rated_posts").where(F.col("rating").between(0, 4))
    cleaned = rated.select("rating_id", "rating", clean_stream(F.col("post_text")).alias("text"))
    scored = with_message_sentiment(cleaned, "text", scorer_for(spark, tables_dir), ["rating_id"], "predicted")
    # Rows equal in rating_id are copies: drop them after scoring, on three narrow columns.
    one_per_rating = scored.select("rating_id", "rating", "predicted").distinct()
    return one_per_rating.groupBy("rating", "predicted").agg(F.count(F.lit(1)).alias("ratings"))


def valid_ratings(rated: DataFrame) -> DataFrame:
    """One row per rating id, ratings 0..4 only."""
    return rated.dropDuplicates(["rating_id"]).where(F.col("rating").between(0, 4))
