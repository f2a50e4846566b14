"""Hand-worked results of the reports on accounts, days, words and repeated texts."""

import datetime
import os
import random

import pytest

from postpulse.operators.groups import connected_groups, link_by_shared_items
from postpulse.plans import opinions
from tests.helpers import copy_table, feed_rows, post, write_feed


@pytest.fixture
def landing(data_dir, scratch):
    for name in ("subject_rules", "lexicon_terms"):
        copy_table(os.path.join(data_dir, "sf0.001"), scratch, name)
    return scratch


# Posts made up for the tests. "terrible" and "excellent" are lexicon words of weight -2 and 2.
def said(id_, text, account=1, day=1, **extra):
    return post(id_, text, **{"user": {"id": account}, "created_at": f"Tue Sep {day:02d} 12:00:00 +0000 2026"} | extra)


def test_surges_on_a_calendar_without_gaps(spark, landing):
    # One negative post on each of days 1, 2 and 4, then one on day 8 and two on day 9.
    days = [1, 2, 4, 8, 9, 9]
    posts = [said(k, "quorvel is terrible.", day=day) for k, day in enumerate(days)] + [said(50, "quorvel is terrible.", created_at=None)]
    write_feed(landing, feed_rows([*posts, said(51, "quorvel is excellent.", day=11)]))
    got = {(r.key_word, r.day.day): (r.negative, r.baseline, r.surge) for r in opinions.negative_surge_watch(spark, landing).collect()}
    assert len(got) == 2 * 11 and all(got["Tessaly", day][0] == 0 and not got["Tessaly", day][2] for day in range(1, 12))
    assert [got["Quorvel", day] for day in (1, 3, 7)] == [(1, None, False), (0, None, False), (0, None, False)]
    assert got["Quorvel", 8] == (1, pytest.approx(3 / 7), True)
    assert got["Quorvel", 9] == (2, pytest.approx(3 / 7), True)
    assert got["Quorvel", 11] == (0, pytest.approx(4 / 7), False)


def test_no_days_no_rows(spark, landing):
    write_feed(landing, feed_rows([said(1, "quorvel is terrible.", created_at="yesterday")]))
    assert opinions.negative_surge_watch(spark, landing).count() == 0
    assert opinions.account_opinion_shifts(spark, landing).count() == 0


def test_each_account_has_one_voice(spark, landing):
    posts = [said(k, "quorvel is terrible.", account=7) for k in range(20)]
    posts += [said(20, "quorvel is excellent.", account=8), said(21, "quorvel is excellent.", account=9), said(22, "quorvel is terrible.", account=9)]
    write_feed(landing, feed_rows([*posts, post(23, "quorvel is terrible."), said(24, "quorvel is terrible.", account="8")]))
    got = {tuple(r) for r in opinions.account_polarity_report(spark, landing).collect()}
    assert got == {("Quorvel", 3, 1, 1), ("Tessaly", 0, 0, 0)}


def test_accounts_change_fall_silent_and_join(spark, landing):
    october = "Fri Oct 02 12:00:00 +0000 2026"
    posts = [said(1, "quorvel is terrible.", 1), said(2, "quorvel is excellent.", 1, created_at=october),
             said(3, "quorvel is terrible.", 2), said(4, "quorvel is here.", 3, created_at=october)]
    write_feed(landing, feed_rows(posts))
    got = {tuple(r) for r in opinions.account_opinion_shifts(spark, landing).collect()}
    month = datetime.date(2026, 10, 1)
    assert got == {("Quorvel", month, *x, 1) for x in (("negative", "positive"), ("negative", "silent"), ("silent", "even"))}


def test_issue_words_rank_by_exact_leads(spark, landing):
    posts = [said(1, "quorvel terrible taxes taxes roads", 1), said(2, "quorvel terrible taxes", 2), said(3, "quorvel terrible schools", 3),
             said(4, "quorvel excellent schools", 4), said(5, "quorvel terrible roads", 1), said(6, "tessaly excellent zebra apple", 5)]
    write_feed(landing, feed_rows(posts))
    got = {}
    for r in opinions.subject_issue_words(spark, landing).orderBy("rank").collect():
        got.setdefault((r.key_word, r.side), []).append((r.word, r.negative, r.positive))
    # Shares of three negative accounts and a positive one; "quorvel" has no lead, "roads" counts once.
    assert got["Quorvel", "negative"] == [("taxes", 2, 0), ("roads", 1, 0)]
    assert got["Quorvel", "positive"] == [("schools", 1, 1)]
    # Nobody is negative about Tessaly: that side's share is 0, and equal leads go by the alphabet.
    assert got["Tessaly", "positive"] == [("apple", 0, 1), ("tessaly", 0, 1), ("zebra", 0, 1)]


def test_a_sentence_counts_for_each_subject_it_names(spark, landing):
    rows = feed_rows([post(1, "Quorvel delivers. Tessaly is terrible."), post(2, "Nobody is named."), post(3, "Tessaly or quorvel? quorvel Quorvel terrible.")])
    write_feed(landing, rows + rows[:1])
    got = {tuple(r) for r in opinions.named_subject_sentiment(spark, landing).collect()}
    assert got == {("Quorvel", 2, 2, 2), ("Tessaly", 0, 1, 1), ("Tessaly", 2, 1, 1), ("Quorvel", 0, 1, 1)}


def test_texts_repeat_apart_from_links_and_case(spark, landing):
    posts = [said(1, "Vote NOW https://a.b/c", 1), said(2, " vote now ", 2), said(3, "vote now", 2), said(3, "vote now", 4), said(4, "vote now!", 1),
             said(5, "https://a.b", 1), said(6, "https://c.d", 1), post(7, "vote now")]
    write_feed(landing, feed_rows(posts))
    got = [(r.text, r.posts, r.accounts, (r.last_ts - r.first_ts).seconds) for r in opinions.repeated_texts(spark, landing).collect()]
    assert got == [("vote now", 4, 2, 7)]


def test_accounts_are_grouped_by_texts_they_share(spark, landing):
    # Accounts 1 and 2 share two texts, 2 and 3 two others; 4 shares one with each, 5 and 6 share a text and a retweet.
    texts = {1: "ab", 2: "abcd", 3: "cde", 4: "ae", 5: ["f", "RT @x: g"], 6: ["f", "rt @x: g", "", "https://a.b"], 7: "ffff"}
    posts = [said(10 * account + k, f"{text} https://t.co/{account}", account) for account, mine in texts.items() for k, text in enumerate(mine)]
    write_feed(landing, feed_rows([*posts, said(11, "e", 4)]))
    got = {tuple(r) for r in opinions.coordinated_accounts(spark, landing).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


@pytest.mark.parametrize("shared", [1, 2, 3])
@pytest.mark.parametrize("budget", [1, 1000])
def test_links_by_shared_items_join_the_same_owners_as_all_pairs(spark, shared, budget):
    draw = random.Random(shared)
    owned = {owner: {item for item in range(30) if draw.random() < draw.choice([0.02, 0.1, 0.3])} | ({99} if owner % 3 else set()) for owner in range(40)}
    group = {owner: owner for owner in owned}
    tied = {(a, b) for a in owned for b in owned if a < b and len(owned[a] & owned[b]) >= shared}
    for _ in owned:
        for a, b in tied:
            group[a] = group[b] = min(group[a], group[b])
    ends = {x for pair in tied for x in pair}
    rows = spark.createDataFrame([(owner, item) for owner, items in owned.items() for item in items], "owner long, item long")
    got = connected_groups(link_by_shared_items(rows, shared, budget)).collect()
    assert {(r.id, r.group_id) for r in got} == {(x, group[x]) for x in ends}
    assert all(r.members == sum(group[x] == r.group_id for x in ends) for r in got)
