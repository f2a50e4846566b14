"""Hand-worked results of the reports on human ratings; texts and ratings are made up for the tests."""

import os

import pytest

from postpulse.plans import ratings
from tests.helpers import copy_table, feed_rows, post, write_feed


@pytest.fixture
def landing(spark, data_dir, scratch):
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), scratch, name)
    rows = [(1, "Quorvel is excellent excellent. No.", 4), (2, "Quorvel is excellent excellent. No.", 3), (2, "Quorvel is excellent excellent. No.", 3),
            (3, "quorvel EXCELLENT https://a.b", 1), (4, "quorvel excellent", 9), (5, "quorvel excellent", None), (6, " ", 2), (7, None, 0)]
    spark.createDataFrame(rows, "rating_id long, post_text string, rating int").write.parquet(os.path.join(scratch, "rated_posts.parquet"))
    return scratch


def test_gaps_between_ratings_and_words(spark, landing):
    got = {r.word: (r.weight, r.texts, r.ratings, r.mean_gap) for r in ratings.lexicon_gaps(spark, landing).collect()}
    # "excellent" weighs 2, so all three texts are predicted 4.
    assert got == {"quorvel": (None, 2, 3, pytest.approx(-4 / 3)), "is": (None, 1, 2, -0.5), "excellent": (2, 2, 3, pytest.approx(-4 / 3))}


def test_counts_follow_the_ratings_of_such_posts(spark, landing):
    posts = [post(k, "quorvel is excellent") for k in range(6)] + [post(k, "quorvel is terrible") for k in (7, 8)] + [post(9, "tessaly is excellent")]
    write_feed(landing, feed_rows([*posts, post(0, "quorvel is terrible")]))
    got = {(r.key_word, r.sentiment): (r.counted, r.corrected) for r in ratings.human_corrected_counts(spark, landing).collect()}
    assert len(got) == 10
    # One rating each of 4, 3 and 1 for Quorvel's posts of class 4; none for its class 0 or Tessaly's class 4.
    assert {k[1]: v for k, v in got.items() if k[0] == "Quorvel"} == {0: (2, 2), 1: (0, pytest.approx(2)), 2: (0, 0), 3: (0, pytest.approx(2)), 4: (6, pytest.approx(2))}
    assert got["Tessaly", 4] == (1, 1) and sum(v[0] for v in got.values()) == 9
