"""Who says what about whom: accounts' leanings, named subjects, issue words, surges and repeated texts.

Posts count once each, as first delivered, and are scored before that first
record is chosen, so a shuffle by post id carries labels and numbers. Only
:func:`subject_issue_words` needs more of a text: its distinct words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions.sentiment import strip_outer_whitespace, word_tokens
from ..functions.text import clean_csv, clean_stream
from ..operators import messages as M
from ..operators import reports as R
from ..operators.groups import connected_groups, link_by_shared_items
from ..operators.lexicon import effective_lexicon
from ..operators.subjects import load_rulesets
from ..sources.tables import read_feed, read_table
from ..storage import run_folder, write_table
from .feed import _scored_sentences, default_labels, default_rules, score_posts, scorer_for, stream_cleaned

NEGATIVE, POSITIVE = "sentiment < 2", "sentiment > 2"


def first_posts(spark: SparkSession, tables_dir: str, **derived: Column) -> DataFrame:
    """One row per post id, its first record: ``id``, ``key_word``, ``sentiment``, ``account``, ``day`` and ``derived``.

    ``account`` is the JSON integer at ``user.id``, ``day`` the UTC date of
    writing; both may be null. ``derived`` names columns made from the cleaned ``text``.
    """
    parsed = M.with_document(read_feed(spark, tables_dir), *M.DELIVERY_ORDER)
    doc, obj = F.col("doc"), F.col("is_object")
    posts = M.extract(parsed, M.DELIVERY_ORDER, {
        "id": F.when(obj, P.integer_field(doc, "id")),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
        "account": F.when(obj, P.integer_field(doc, "user.id")),
        "created_at": F.when(obj, P.string_field(doc, "created_at")),
    }).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    cleaned = posts.withColumn("text", clean_stream(F.col("text")))
    scored = score_posts(cleaned, default_rules(spark, tables_dir), scorer_for(spark, tables_dir), M.DELIVERY_ORDER)
    day = F.to_date(F.to_utc_timestamp(P.post_time(F.col("created_at")), F.current_timezone()))
    narrow = scored.select("id", *M.DELIVERY_ORDER, "key_word", "sentiment", "account", day.alias("day"), *[c.alias(name) for name, c in derived.items()])
    return M.first_per_key(narrow, "id", M.DELIVERY_ORDER)


def every_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each label of the default ruleset, whether a post has it or not."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, default_labels(spark, tables_dir)))).alias("key_word"))


# ---------------------------------------------------------------- over time

def negative_surge_watch(spark: SparkSession, tables_dir: str, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Negative posts per subject and day, and whether they exceed ``factor`` times the mean of the ``days`` before.

    The calendar has no gaps: a day without posts counts 0, for its own row and in
    later means. The first ``days`` days have no mean and no surge.
    """
    # Written, so that the calendar and the counts share one pass over the feed.
    daily = write_table(
        first_posts(spark, tables_dir).where("day IS NOT NULL").groupBy("key_word", "day").agg(F.count_if(F.expr(NEGATIVE)).alias("negative")),
        run_folder(spark, "daily_negative"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).crossJoin(F.broadcast(every_label(spark, tables_dir)))
    filled = calendar.join(daily, ["key_word", "day"], "left").withColumn("negative", F.coalesce("negative", F.lit(0)))
    by_day = Window.partitionBy("key_word").orderBy("day")
    before = by_day.rowsBetween(-days, -1)
    baseline = F.when(F.count(F.lit(1)).over(before) == days, F.avg("negative").over(before))
    return (filled.withColumn("baseline", baseline)
            .select("key_word", "day", "negative", "baseline", F.coalesce(F.col("negative") > factor * F.col("baseline"), F.lit(False)).alias("surge")))


def account_opinion_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per subject by their leaning in one month and in the month before, silence included."""
    posts = first_posts(spark, tables_dir).where("day IS NOT NULL AND account IS NOT NULL")
    month = F.trunc("day", "month").alias("month")
    leanings = write_table(lean(posts, "key_word", "account", month), run_folder(spark, "monthly_leanings"))
    span = leanings.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # A leaning is the later one of its own month and the earlier one of the next.
    each = F.inline(F.array(
        F.struct(F.col("month").alias("month"), F.lit(None).cast("string").alias("before"), F.col("leaning").alias("after")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("leaning").alias("before"), F.lit(None).cast("string").alias("after"))))
    pairs = leanings.select("key_word", "account", each).groupBy("key_word", "account", "month").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    compared = pairs.join(F.broadcast(span), (F.col("month") > F.col("first")) & (F.col("month") <= F.col("last")))
    silent = [F.coalesce(x, F.lit("silent")).alias(x) for x in ("before", "after")]
    return compared.select("key_word", "month", *silent).groupBy("key_word", "month", "before", "after").agg(F.count(F.lit(1)).alias("accounts"))


# ---------------------------------------------------------------- accounts

def lean(posts: DataFrame, *keys: str | Column) -> DataFrame:
    """Per ``keys`` the ``leaning``: ``negative``, ``positive`` or ``even``, by the majority of opinionated posts.

    The balance is pre-aggregated where the posts are, so an account with a large share of them costs no more.
    """
    balance = F.count_if(F.expr(POSITIVE)) - F.count_if(F.expr(NEGATIVE))
    leaning = F.when(balance < 0, "negative").when(balance > 0, "positive").otherwise("even")
    return posts.groupBy(*keys).agg(leaning.alias("leaning"))


def account_polarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per subject and how many of them lean negative or positive; each has one voice, however much it posts."""
    posts = first_posts(spark, tables_dir).where("account IS NOT NULL")
    votes = lean(posts, "key_word", "account").groupBy("key_word").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("leaning") == "negative").alias("negative"),
        F.count_if(F.col("leaning") == "positive").alias("positive"))
    return every_label(spark, tables_dir).join(votes, "key_word", "left").na.fill(0)


def subject_issue_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per subject the ``k`` words most typical of negative and of positive posts, without words of the lexicon.

    A word's lead is the share of a side's accounts that use it less the other
    side's share, compared as whole numbers: ``a/N - b/P`` stands in the order of ``a*P - b*N``.
    """
    terms = [r["term"] for r in effective_lexicon(read_table(spark, tables_dir, "lexicon_terms")).select("term").distinct().collect()]
    words = F.filter(F.array_distinct(word_tokens(F.col("text"))), lambda word: ~word.isin(terms))
    posts = first_posts(spark, tables_dir, words=words).where("sentiment <> 2 AND account IS NOT NULL")
    # The accounts of a side are counted like one more word, the empty one.
    used = posts.select("key_word", "account", F.expr(NEGATIVE).alias("negative"), F.explode(F.array_append("words", F.lit(""))).alias("word"))
    voices = used.groupBy("key_word", "word", "account").agg(F.bool_or("negative").alias("negative"), F.bool_or(~F.col("negative")).alias("positive"))
    counts = write_table(
        voices.groupBy("key_word", "word").agg(F.count_if("negative").alias("negative"), F.count_if("positive").alias("positive")),
        run_folder(spark, "issue_words"))
    sides = counts.where("word = ''").select("key_word", F.col("negative").alias("n"), F.col("positive").alias("p"))

    def times(count: str, total: str) -> Column:
        return F.col(count).cast("decimal(19,0)") * F.greatest(F.col(total), F.lit(1)).cast("decimal(19,0)")

    lead = times("negative", "p") - times("positive", "n")
    led = counts.where("word <> ''").join(F.broadcast(sides), "key_word").withColumn("lead", lead).where("lead <> 0")
    side = F.when(F.col("lead") > 0, "negative").otherwise("positive")
    listed = led.select(F.struct("key_word", side.alias("side")).alias("list"), "word", F.abs("lead").alias("lead"), "negative", "positive")
    top = R.top_per_group(listed, "list", "word", "lead", k)
    return top.select("list.*", F.col("rank").cast("int").alias("rank"), "word", "negative", "positive")


# ---------------------------------------------------------------- sentences and texts

def named_subject_sentiment(spark: SparkSession, tables_dir: str, rules: str = "regional") -> DataFrame:
    """Sentences per subject they name and class, and the posts they come from.

    A sentence counts for every subject it names, whatever the rules' order, and
    for none if it names none. Redelivered posts count again.
    """
    terms: dict[str, list[str]] = {}
    for term, label in load_rulesets(read_table(spark, tables_dir, "subject_rules"))[rules].rules:
        terms.setdefault(label, []).append(term)
    posts = stream_cleaned(spark, tables_dir, dedup=False)
    scored = _scored_sentences(spark, tables_dir, M.POSITION, posts).withColumn("lowered", F.lower("sentence"))
    named = [F.when(F.exists(F.array(*map(F.lit, mine)), lambda term: F.contains(F.col("lowered"), term)), F.lit(label)) for label, mine in terms.items()]
    if not named:
        named = [F.lit(None).cast("string")]
    labelled = scored.select(*M.POSITION, "pos", "sentiment", F.explode(F.array_compact(F.array(*named))).alias("key_word"))
    # Copies of a record repeat the places of its sentences.
    records = labelled.groupBy(*M.POSITION, "key_word", "sentiment").agg(F.size(F.collect_set("pos")).alias("sentences"))
    return records.groupBy("key_word", "sentiment").agg(F.sum("sentences").alias("sentences"), F.count(F.lit(1)).alias("posts"))


def comparable_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with an ``id_str`` and a text, its links removed and in lower case: ``text``, its ``digest`` and ``account`` (may be null)."""
    parsed = M.with_document(read_feed(spark, tables_dir), *M.DELIVERY_ORDER)
    doc, obj = F.col("doc"), F.col("is_object")
    posts = M.extract(parsed, M.DELIVERY_ORDER, {
        "id_str": F.when(obj, P.text_field(doc, "id_str", F.col("text_value"))),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
        "account": F.when(obj, P.integer_field(doc, "user.id")),
    }).where(F.col("id_str").isNotNull() & F.col("text").isNotNull())
    text = F.lower(strip_outer_whitespace(clean_csv(F.col("text"))))
    return posts.withColumn("text", text).withColumn("digest", F.unhex(F.sha2("text", 256)))


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts posted under two or more ids, alike apart from links and case, with their posts and accounts.

    Posts are counted by a digest of their text, first per account, so neither a
    text nor an account with millions of posts meets in one task. Texts are joined to the counts of repeated ones only.
    """
    folder = run_folder(spark, "repeated_texts")
    prepared = write_table(comparable_posts(spark, tables_dir), f"{folder}/posts")
    first = M.first_per_key(prepared.select("id_str", *M.DELIVERY_ORDER, "account", "digest"), "id_str", M.DELIVERY_ORDER)
    by_account = first.groupBy("digest", "account").agg(F.count(F.lit(1)).alias("posts"), F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts"))
    repeated = by_account.groupBy("digest").agg(
        F.sum("posts").alias("posts"), F.count("account").alias("accounts"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).where("posts > 1")
    texts = prepared.where("text <> ''").groupBy("digest").agg(F.first("text").alias("text"))
    return texts.join(repeated, "digest").select("text", "posts", "accounts", "first_ts", "last_ts")


def coordinated_accounts(spark: SparkSession, tables_dir: str, shared: int = 2) -> DataFrame:
    """Accounts that posted at least ``shared`` of the same texts as another one, with the group such links join them to.

    Texts are alike apart from links and case; empty ones and retweets are left out.
    A text that very many accounts post costs each of them a few rows, not one for each pair.
    """
    posts = comparable_posts(spark, tables_dir)
    own_words = (F.col("text") != "") & ~F.startswith("text", F.lit("rt @"))
    first = M.first_per_key(posts.select("id_str", *M.DELIVERY_ORDER, "account", F.when(own_words, F.col("digest")).alias("digest")), "id_str", M.DELIVERY_ORDER)
    folder = run_folder(spark, "coordinated_accounts")
    posted = write_table(first.where("account IS NOT NULL AND digest IS NOT NULL").select("account", "digest").distinct(), f"{folder}/posted")
    # Short numbers for the texts; written, so that they stay the same.
    texts = posted.groupBy("digest").agg(F.count(F.lit(1)).alias("accounts")).where("accounts > 1")
    numbered = write_table(texts.select("digest", F.monotonically_increasing_id().alias("item")), f"{folder}/texts")
    groups = connected_groups(link_by_shared_items(posted.join(numbered, "digest").select(F.col("account").alias("owner"), "item"), shared))
    return groups.select(F.col("id").alias("account"), "group_id", F.col("members").alias("accounts"))
