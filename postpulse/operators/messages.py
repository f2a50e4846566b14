"""DataFrame operators over raw feed records.

Input is a DataFrame (batch or streaming) with the landed-record columns
``topic, part_no, msg_offset, log_ts, value``. A Kafka source gives the same
columns after :func:`postpulse.sources.topics.normalise_kafka_columns`.

Design notes for large feeds:

* Payloads are parsed once per record into VARIANT and only the needed fields
  are extracted; the raw ``value`` is dropped right after, so later shuffles
  carry narrow rows.
* Rows stored twice at one position are removed with a hash shuffle on the
  position, done *after* parsing and projection so the shuffle moves a few
  columns instead of the whole payload.
* Choosing the first record of a post id uses ``min_by`` in an aggregate,
  which Spark pre-aggregates map-side, so a hot id never lands whole in one
  task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions.text import normalise_term, term_tokens

POSITION = ["topic", "part_no", "msg_offset"]
DELIVERY_ORDER = ["log_ts", "part_no", "msg_offset"]


def decode_payloads(feed: DataFrame) -> DataFrame:
    """Every landed row with its payload as text (copies included, null kept)."""
    return feed.select("topic", "part_no", "msg_offset", P.payload_text(F.col("value")).alias("value"))


def dedup_by_position(records: DataFrame) -> DataFrame:
    """One row per topic position; rows stored twice at a position are copies."""
    return records.dropDuplicates(POSITION)


def drop_copies(rows: DataFrame) -> DataFrame:
    """Remove stored-twice copies from rows derived from records, position columns included.

    Copies at one position are the same record, so every column derived from
    them is equal too and ``distinct`` keeps exactly one row per position; it
    runs as a hash aggregate on narrow rows, cheaper than keeping the first of
    each position.
    """
    return rows.distinct()


def with_document(feed: DataFrame, *keep: str) -> DataFrame:
    """Add ``text_value`` (payload text), ``doc`` (VARIANT or null) and ``is_object``.

    Each is computed once per record in its own projection; later steps refer
    to them as columns.
    """
    text = P.payload_text(F.col("value"))
    parsed = (feed.select(*keep, text.alias("text_value"))
              .withColumn("doc", P.parse_document(F.col("text_value"))))
    return parsed.withColumn("is_object", P.is_object(F.col("text_value"), F.col("doc")))


def extract(parsed: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Evaluate typed fields once per record, as one generated row.

    Spark pushes a filter on a projected column below the projection and
    evaluates the expression twice; fields that come out of a generator are
    evaluated once, and filters on them stay above it.
    """
    record = F.struct(*[col.alias(name) for name, col in fields.items()])
    return parsed.select(*keep, F.inline(F.array(record)))


def record_kind(text_value: Column, doc: Column, obj: Column) -> Column:
    """First kind that applies: null, invalid, delete, limit, post, other."""
    return (F.when(text_value.isNull(), F.lit("null"))
            .when(doc.isNull(), F.lit("invalid"))
            .when(obj & P.has_key(doc, "delete"), F.lit("delete"))
            .when(obj & P.has_key(doc, "limit"), F.lit("limit"))
            .when(obj & (P.has_key(doc, "id") | P.has_key(doc, "id_str")), F.lit("post"))
            .otherwise(F.lit("other")))


def message_kind_census(feed: DataFrame) -> DataFrame:
    """Count records by kind; rows stored twice at one position count once."""
    kinds = with_document(feed, *POSITION).select(
        *POSITION, record_kind(F.col("text_value"), F.col("doc"), F.col("is_object")).alias("kind"))
    return drop_copies(kinds).groupBy("kind").agg(F.count(F.lit(1)).alias("records"))


def core_fields(feed: DataFrame, *keep: str) -> DataFrame:
    """Every record with the core-post fields and the facts the quarantine reasons need.

    Columns: ``keep``, ``text_value``, ``is_object``, ``is_notice``,
    ``created_at``, ``id``, ``text``, ``is_json``.
    """
    parsed = with_document(feed, *keep)
    doc, obj = F.col("doc"), F.col("is_object")
    return extract(parsed, list(keep), {
        "text_value": F.col("text_value"),
        "is_object": obj,
        "is_notice": F.when(obj, P.has_key(doc, "delete") | P.has_key(doc, "limit")),
        "created_at": F.when(obj, P.string_field(doc, "created_at")),
        "id": F.when(obj, P.integer_field(doc, "id")),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
        "is_json": doc.isNotNull(),
    })


def parse_core(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed posts ``(part_no, msg_offset, created_at, id, text)`` with id and text present.

    The payload must be one JSON object; ``id`` is a JSON integer with all 64
    bits, ``text`` a string or a number's literal text. Other fields are
    ignored. With ``dedup=False`` stored-twice rows are kept and so is the
    ``topic`` column, so a caller can remove copies later on narrower rows.
    """
    fields = core_fields(feed, *POSITION)
    kept = fields.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select(
        *POSITION, "created_at", "id", "text")
    if not dedup:
        return kept
    return drop_copies(kept).drop("topic")


def quarantine_reason(fields: DataFrame) -> Column:
    is_post = F.col("id").isNotNull() & F.col("text").isNotNull()
    return (F.when(is_post, F.lit(None).cast("string"))
            .when(F.col("text_value").isNull(), F.lit("null_value"))
            .when(~F.col("is_json"), F.lit("invalid_json"))
            .when(~F.col("is_object"), F.lit("not_object"))
            .when(F.col("is_notice"), F.lit("notice"))
            .when(F.col("id").isNull(), F.lit("no_id"))
            .when(F.col("text").isNull(), F.lit("no_text")))


def quarantine(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Records that give no usable post, with the first reason that applies.

    Columns: ``part_no, msg_offset, log_ts, value`` (payload text) and ``reason``.
    Together with :func:`parse_core` it covers every record exactly once.
    """
    fields = core_fields(feed, *POSITION, "log_ts")
    bad = fields.select(*POSITION, "log_ts", F.col("text_value").alias("value"),
                        quarantine_reason(fields).alias("reason")).where(F.col("reason").isNotNull())
    if dedup:
        bad = drop_copies(bad)
    return bad.drop("topic")


def parse_engagement(feed: DataFrame, *extra: str, dedup: bool = True) -> DataFrame:
    """Posts with counters ``(part_no, msg_offset, id_str, text, favorite_count, retweet_count)``.

    ``id_str`` is a string or a number's literal text; the counters are kept
    when they are a JSON integer or a digit string that fits 32 bits, else
    null. Records need ``id_str`` and ``text``; a missing counter keeps the post.
    ``extra`` names further landed columns to carry (such as ``log_ts``).
    With ``dedup=False`` stored-twice rows and the ``topic`` column are kept.
    """
    keep = [*POSITION, *[c for c in extra if c not in POSITION]]
    parsed = with_document(feed, *keep)
    doc, obj = F.col("doc"), F.col("is_object")
    posts = extract(parsed, keep, {
        "id_str": F.when(obj, P.text_field(doc, "id_str", F.col("text_value"))),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
        "favorite_count": F.when(obj, P.counter_field(doc, "favorite_count")),
        "retweet_count": F.when(obj, P.counter_field(doc, "retweet_count")),
    }).where(F.col("id_str").isNotNull() & F.col("text").isNotNull())
    if not dedup:
        return posts
    return drop_copies(posts).drop("topic")


def parse_core_and_engagement(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Records that are both a core post and an engagement post, parsed once.

    Columns: ``part_no, msg_offset, id, id_str, text`` (and ``topic`` with
    ``dedup=False``, which keeps stored-twice copies).
    """
    parsed = with_document(feed, *POSITION)
    doc, obj = F.col("doc"), F.col("is_object")
    posts = extract(parsed, POSITION, {
        "id": F.when(obj, P.integer_field(doc, "id")),
        "id_str": F.when(obj, P.text_field(doc, "id_str", F.col("text_value"))),
        "text": F.when(obj, P.text_field(doc, "text", F.col("text_value"))),
    }).where(F.col("id").isNotNull() & F.col("id_str").isNotNull() & F.col("text").isNotNull())
    if not dedup:
        return posts
    return drop_copies(posts).drop("topic")


def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is smallest by ``order``.

    ``min_by`` is an aggregate, so Spark reduces each key map-side before the
    shuffle; a key that holds a third of all rows costs one small partial row
    per task, not one huge group.
    """
    others = [c for c in rows.columns if c != key]
    winner = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(key).agg(winner.alias("_first")).select(key, "_first.*")


def dedup_by_id(feed: DataFrame) -> DataFrame:
    """One record per ``id_str``, the first by (log_ts, part_no, msg_offset).

    Stored-twice rows need no separate pass: they share id and order key.
    """
    posts = parse_engagement(feed, "log_ts", dedup=False).drop("topic")
    first = first_per_key(posts, "id_str", DELIVERY_ORDER)
    return first.select("id_str", "text", "favorite_count", "retweet_count", "part_no", "msg_offset", "log_ts")


def redelivered_ids(feed: DataFrame) -> DataFrame:
    """Post ids found in two or more records, with record and payload-variant counts.

    Payloads are compared by their SHA-256 digest, which stands for the bytes
    (equal digests mean equal payloads for all practical purposes), so the one
    shuffle carries 32 bytes per record instead of the payload itself.
    """
    keep = [*POSITION, "log_ts"]
    posts = parse_engagement(feed, "log_ts", "value", dedup=False)
    records = drop_copies(posts.select(*keep, "id_str", F.sha2(F.col("value"), 256).alias("digest")))
    per_id = records.groupBy("id_str").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("digest").alias("variants"),
        F.min("log_ts").alias("first_ts"),
        F.max("log_ts").alias("last_ts"),
    )
    return per_id.where(F.col("records") >= 2).select("id_str", "records", "variants", "first_ts", "last_ts")


def tracked_terms_list(terms: DataFrame) -> list[str]:
    """Trimmed, lower-cased tracked terms: configuration that someone keeps by hand."""
    rows = terms.select(normalise_term(F.col("term")).alias("term")).where(F.col("term") != "").distinct().collect()
    return sorted(r["term"] for r in rows)


def mentions_any(text: Column, terms: list[str]) -> Column:
    """Whether a text has a token equal to one of the terms, looked up in a hash set."""
    if not terms:
        return F.lit(False)
    return F.coalesce(F.exists(term_tokens(text), lambda token: token.isin(terms)), F.lit(False))


def mentions_tracked_term(posts: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Rows whose lower-cased text has a token equal to a tracked term."""
    return posts.where(mentions_any(F.col(text_col), tracked_terms_list(terms)))
