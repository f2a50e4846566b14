"""Hand-worked results of the feed's reports; all posts and ratings are made up for the tests."""

import os

import pytest

from postpulse import cli
from postpulse.plans import feed
from tests.helpers import copy_table, feed_rows, post, write_feed

POSTS = [
    post(1, "Quorvel is terrible. Yes, terrible indeed.", user={"id": 7}),  # 0
    post(2, "quorvel is excellent!", user={"id": 7}),  # 1
    post(1, "Quorvel is terrible. Yes, terrible indeed.", user={"id": 7}),  # 2, delivered again
    post(3, "http://a.b", user={"id": 8}),  # 3, nothing left after cleaning
    '{"delete": {"status": {"id": 2, "id_str": "2"}}}',  # 4
    '{"limit": {"track": 5}}',  # 5
    "cut off {",  # 6
    None,  # 7
    post(4, "Marenko is here", user={"id": "9"}),  # 8, no account
]


@pytest.fixture
def landing(data_dir, scratch):
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), scratch, name)
    rows = feed_rows(POSTS)
    write_feed(scratch, [*rows, rows[1], rows[7]])
    return scratch


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_records_stored_twice_count_once(spark, landing):
    assert rows(feed.dedup_by_position(spark, landing), "msg_offset") == [(k,) for k in range(9)]


def test_payloads_are_text_or_null(spark, landing):
    got = rows(feed.payload_decode(spark, landing), "msg_offset", "value")
    assert len(got) == 11 and (6, "cut off {") in got and got.count((7, None)) == 2


def test_kinds_of_messages(spark, landing):
    got = {r[0]: r[1] for r in feed.message_kind_census(spark, landing).collect()}
    assert sum(got.values()) == 9 and sorted(got.values(), reverse=True)[0] == 5


def test_posts_delivered_again(spark, landing):
    got = [r.asDict() for r in feed.redelivered_ids(spark, landing).collect()]
    assert len(got) == 1 and got[0]["id_str"] == "1" and 2 in got[0].values()


def test_sentences_and_empty_posts_per_subject(spark, landing):
    got = rows(feed.sentence_class_counts(spark, landing), "key_word", "sentiment", "sentences")
    assert got == [("Quorvel", 0, 4), ("Quorvel", 4, 1), ("Tessaly", 2, 1)]
    got = rows(feed.empty_after_cleaning(spark, landing), "key_word", "posts", "empty_posts")
    assert got == [("Quorvel", 3, 0), ("Tessaly", 2, 1)]


def test_counts_under_each_ruleset(spark, landing):
    got = rows(feed.ruleset_sentiment_counts(spark, landing), "ruleset", "key_word", "sentiment", "count")
    quorvel = [("Quorvel", 0, 2), ("Quorvel", 4, 1)]
    assert [r[1:] for r in got if r[0] == "default"] == [*quorvel, ("Tessaly", 0, 1), ("Tessaly", 2, 1)]
    assert [r[1:] for r in got if r[0] == "regional"] == [("Marenko", 2, 1), ("Other", 0, 1), *quorvel]


def test_accounts_with_the_most_posts(spark, landing):
    got = rows(feed.top_senders_by_subject(spark, landing), "key_word", "rank", "user_id", "posts", "share")
    assert got == [("Quorvel", 1, 7, 3, 1.0), ("Tessaly", 1, 8, 1, 0.5)]


def test_ratings_against_classes(spark, landing):
    ratings = [(1, "quorvel is terrible", 0), (1, "quorvel is terrible", 0), (2, "quorvel is terrible", 1), (3, "", 2), (4, "fine", None), (5, "fine", -1)]
    spark.createDataFrame(ratings, "rating_id long, post_text string, rating int").write.parquet(os.path.join(landing, "rated_posts.parquet"))
    assert rows(feed.lexicon_confusion(spark, landing), "rating", "predicted", "ratings") == [(0, 0, 1), (1, 0, 1), (2, 0, 1)]


def test_profiles_disagree_where_only_one_removes_a_subject(spark, landing):
    # A hash sign inside a name is cleaned away in exports only.
    write_feed(landing, feed_rows([post(1, "Quor#vel is here"), post(2, "Quorvel is here")]))
    got = rows(feed.profile_disagreements(spark, landing), "id_str", "stream_key_word", "csv_key_word")
    assert got == [("1", "Tessaly", "Quorvel")]


def test_command_line_knows_every_report():
    assert all(callable(job) for job in cli.JOBS.values())
    assert {"coordinated_accounts", "lexicon_gaps", "current_scored_posts", "subject_sentiment_trend"} <= set(cli.JOBS)
